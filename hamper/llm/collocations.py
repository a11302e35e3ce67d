"""Phrases whose words occur together far more often than apart.

All contiguous phrases of up to three words are counted by sorting. A suffix
pointer stands for a word and those that follow it in its piece of a sentence.
Each task sorts the pointers of its texts with a three-way multikey quicksort:
it splits a partition by one word at a time, and goes on to the next word
where the present one is equal. The sizes of the equal partitions are the
counts of the phrases. Spark then routes the counts by phrase and sums them.

Most pairs of words are rare, and sorting or shipping what follows them would
be wasted. So a first pass routes hashes of all leading pairs across the
cluster and marks the frequent ones in a bitmap of fixed size. Partitions whose
leading pair is unmarked are abandoned. The bitmap lets some rare pairs pass
but never loses a frequent one, so counts stay exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.llm.frames import attach, stored_table
from hamper.llm.text import mix

LEAST = 10
WORDS = 3
BEST = 2000
#: A longer phrase with this percentage of a candidate's occurrences takes its place.
WITHIN_PERCENT = 50
UNKNOWN = "und"
SLICE_BYTES = 4 << 20
#: Hashes of leading pairs are counted by 2**BLOCK_BITS tasks in 2**COUNTER_BITS counters each. Each 2**FOLD_BITS of these share a bit of the filter.
BLOCK_BITS, COUNTER_BITS, FOLD_BITS = 8, 24, 5

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BLANK = np.isin(np.arange(256), list(b" \t"))
_STOP = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_LONG_WORD = 24


class Suffixes(NamedTuple):
    """Words of a slice of texts, and the pointers to those that phrases may begin with."""

    words: list[bytes]
    #: The words' hashes, and for each place the number of its language and of its word.
    hashes: np.ndarray
    langs: np.ndarray
    ids: np.ndarray
    #: How many words a phrase may have from each place on: WORDS, or up to the end of its piece.
    room: np.ndarray


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """Yield (first text, bytes, offsets of its texts, whether the text goes on) of slices of about SLICE_BYTES.

    Long texts are cut after a stop. A piece longer than a slice is cut at a
    word, and the last WORDS - 1 whole words also begin the next slice. Only a
    single word can make a slice longer.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        at, last, size = offsets[first], offsets[end], SLICE_BYTES
        while last - at > size:
            part = data[at:at + size]
            stops = np.flatnonzero(_STOP[part])
            begins = np.flatnonzero(_BLANK[part[:-1]] & ~_BLANK[part[1:]]) + 1 if not len(stops) else stops
            if len(stops):
                yield first, part[:stops[-1] + 1], np.array([0, stops[-1] + 1]), False
                at, size = at + stops[-1] + 1, SLICE_BYTES
            elif len(begins) >= WORDS:
                yield first, part[:begins[-1]], np.array([0, begins[-1]]), True
                at, size = at + begins[-WORDS], SLICE_BYTES
            else:
                size *= 2
        yield first, data[at:last], np.maximum(offsets[first:end + 1] - at, 0), False
        first = end


def _word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of words, taken byte by byte of all words at once."""
    lengths, out = ends - begins, np.zeros(len(begins), np.uint64)
    long = np.flatnonzero(lengths > _LONG_WORD)
    own = np.flatnonzero(lengths <= _LONG_WORD)
    at, left = begins[own], lengths[own]
    for _ in range(_LONG_WORD):
        out[own] = (out[own] + data[at] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        more = left > 1
        own, at, left = own[more], at[more] + 1, left[more] - 1
    for i in long:
        out[i] = int.from_bytes(hashlib.blake2b(data[begins[i]:ends[i]], digest_size=8).digest(), "little")
    return mix(out)


def _suffixes(texts: pa.Array, langs: np.ndarray) -> Iterator[Suffixes]:
    """Suffix pointers of all words of the texts, a slice at a time; langs holds each text's number."""
    for first, data, offsets, goes_on in _slices(texts):
        data = _LOWER[data]
        stop = _STOP[data]
        inside = ~(stop | _BLANK[data])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]])[:len(data)]))
        ends = np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside[1:], [True]])[:len(data)])) + 1
        if not len(begins):
            continue
        text = np.searchsorted(offsets, begins, "right") - 1
        piece = np.cumsum(stop, dtype=np.int32)[begins]
        room = np.ones(len(begins), np.int8)
        for k in range(1, WORDS):
            joined = (piece[k:] == piece[:-k]) & (text[k:] == text[:-k])
            room[:-k][joined] = k + 1
        hashes, where, ids = np.unique(_word_hashes(data, begins, ends), return_index=True, return_inverse=True)
        words = [data[a:b].tobytes() for a, b in zip(begins[where], ends[where])]
        n = len(begins) - (WORDS - 1 if goes_on else 0)
        yield Suffixes(words, hashes, langs[first + text[:n]], ids.astype(np.int32), room[:n])


def _pairs(s: Suffixes, salts: np.ndarray) -> np.ndarray:
    """32-bit hashes of each place's language, word and next word."""
    after = np.append(s.ids[1:], 0)[:len(s.room)]
    return (mix(salts[s.langs] + s.hashes[s.ids[:len(s.room)]] * np.uint64(3) + s.hashes[after] * np.uint64(0xD1342543DE82EF95))
            >> np.uint64(32)).astype(np.uint32)


def _languages(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct languages of a batch, a number for each, and the number of each text's language."""
    coded = batch["lang"].dictionary_encode()
    salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return coded.dictionary, np.array(salts, np.uint64), coded.indices.to_numpy()


def _hashed_pairs(least: int):
    """Task that gives the hashes of the leading pairs of its texts by block, each at most `least` times for a slice."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, salts, langs = _languages(batch)
            for s in _suffixes(batch["text"], langs):
                pairs = np.sort(_pairs(s, salts)[s.room > 1])
                pairs = pairs[np.append(np.ones(min(least, len(pairs)), bool), pairs[least:] != pairs[:-least])]
                cuts = np.searchsorted(pairs >> np.uint32(COUNTER_BITS), np.arange(2**BLOCK_BITS + 1))
                # One byte of all hashes after the other: the first ones hardly change, so they compress.
                packed = [np.ascontiguousarray(pairs[a:b].view(np.uint8).reshape(-1, 4).T).tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(range(2**BLOCK_BITS), pa.int32()), pa.array(packed, pa.binary())], ["block", "pairs"])
    return read


def _marked(least: int):
    """Task that reads the pairs of one block after the other and marks the hashes that occur `least` times."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits() -> pa.RecordBatch:
            some = (seen >= least).reshape(-1, 2**FOLD_BITS).any(1)
            return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([np.packbits(some).tobytes()], pa.binary())], ["block", "bits"])
        block, seen = None, np.zeros(2**COUNTER_BITS, np.uint8)
        for batch in batches:
            for own, packed in zip(batch["block"].to_pylist(), batch["pairs"]):
                if own != block:
                    if block is not None:
                        yield bits()
                    block, seen[:] = own, 0
                pairs = np.ascontiguousarray(np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
                places, counts = np.unique(pairs & np.uint32(2**COUNTER_BITS - 1), return_counts=True)
                seen[places] = np.minimum(seen[places] + counts, least)
        if block is not None:
            yield bits()
    return mark


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """Bitmap, of the same size for any corpus, that marks at least all pairs of words which occur `least` times in a language."""
    hashed = docs.select("lang", "text").mapInArrow(_hashed_pairs(least), "block int, pairs binary")
    marks = hashed.repartition("block").sortWithinPartitions("block").mapInArrow(_marked(least), "block int, bits binary")
    out = np.zeros((2**BLOCK_BITS, 2 ** (COUNTER_BITS - FOLD_BITS) // 8), np.uint8)
    for row in marks.collect():  # one row of 64 KB for each block
        out[row.block] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def equal_partitions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-way multikey quicksort of pointers to the columns of keys, down to the last row.

    Returns (depth, pointer, size) of every group of columns whose first
    `depth` keys are equal, with a pointer to one of them. A negative key ends
    its column. All partitions are split at once, each by the key of its
    middle pointer at its own depth.
    """
    order = np.arange(keys.shape[1], dtype=np.int32)
    sizes, depths = np.array([len(order)] if len(order) else [], np.int64), np.zeros(min(1, len(order)), np.int8)
    found = []
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        middle = order[starts + sizes // 2]
        pivots = keys[depths, middle]
        own = keys[0, order] if not depths.any() else keys[np.repeat(depths, sizes), order]
        split = np.repeat(pivots, sizes)
        below, above = own < split, own > split
        n_below, n_above = (np.add.reduceat(x, starts, dtype=np.int64) for x in (below, above))
        equal = sizes - n_below - n_above
        real = pivots >= 0
        found.append((depths[real] + 1, middle[real], equal[real]))
        deeper = real & (depths + 1 < len(keys))
        order = np.concatenate([order[below], order[~(below | above) & np.repeat(deeper, sizes)], order[above]])
        sizes = np.concatenate([n_below, equal[deeper], n_above])
        depths = np.concatenate([depths, depths[deeper] + 1, depths])
        sizes, depths = sizes[sizes > 0], depths[sizes > 0]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _counted(marks: Broadcast):
    """Task that counts the phrases of its texts, without those behind a pair that is not marked."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, salts, langs = _languages(batch)
            for s in _suffixes(batch["text"], langs):
                n, pairs = len(s.room), _pairs(s, salts) >> np.uint32(FOLD_BITS)
                frequent = (marks.value[pairs >> np.uint32(3)] >> (7 - (pairs & np.uint32(7))).astype(np.uint8)) & 1 == 1
                keys = np.full((WORDS + 1, n), -1, np.int32)
                keys[0], keys[1] = s.langs, s.ids[:n]
                on = np.ones(n, bool)
                for k in range(1, WORDS):
                    # The pair at the last place of the next slice is unknown here; it counts as frequent.
                    on &= (s.room > k) & np.append(frequent[k - 1:], np.ones(k - 1, bool))
                    at = np.flatnonzero(on)
                    keys[k + 1, at] = s.ids[at + k]
                depths, at, sizes = equal_partitions(keys)
                words = pa.array(s.words, pa.binary()).cast(pa.string())
                for d in range(WORDS + 1):
                    some = at[depths == d + 1]
                    phrase = pc.binary_join_element_wise(*[words.take(pa.array(keys[k, some])) for k in range(1, d + 1)], " ") \
                        if d else pa.array([""] * len(some), pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(keys[0, some])), pa.array(np.full(len(some), d, np.int32)), phrase,
                         pa.array(sizes[depths == d + 1].astype(np.int64))], ["lang", "words", "phrase", "n"])
    return count


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, words, phrase, n) of all phrases of up to WORDS words that occur `least` times; for 0 words, the number of all words."""
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    marks = docs.sparkSession.sparkContext.broadcast(frequent_pairs(docs, least))
    counted = docs.mapInArrow(_counted(marks), "lang string, words int, phrase string, n long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("words") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The `best` phrases of each language by how much more often their words occur together than apart.

    Returns lang, rank, phrase, a, l, r, n and score. a is the phrase's number
    of occurrences, l and r are those of its parts at its weakest cut, n is the
    number of words in the language. The score is a * a / (l * r) in
    millionths. Phrases that mostly occur within one longer phrase are left out.

    Texts without a language count as one of their own, `und`. Null and empty
    texts have no phrases, repeated rows count again, and an empty table gives
    no rows. Texts of any length are read in slices. Only lang and text are read.
    """
    counts = stored_table(phrase_counts(docs, least))
    totals = counts.where("words = 0").select(F.col("lang").alias("of"), F.col("n").alias("in_all"))
    candidates = counts.where("words > 1").withColumnRenamed("n", "a")

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice(F.split("phrase", " "), start, size), " ")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(1000000 * cast(a as decimal(18, 0)) * cast(a as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest"))

    inner = candidates.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < WITHIN_PERCENT * F.col("a"))).select("lang", "phrase", "a", "weakest.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each of many shares of a language, so that no task orders all of its phrases.
    share = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    share = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= best)
    ranked = share.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return attach(ranked, totals, {"lang": "of"}, totals.count()).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("in_all").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
