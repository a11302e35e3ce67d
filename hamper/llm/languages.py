"""The language of a text, from n-gram filters that answer for all languages at once.

A language is known by its most frequent runs of 3 to 5 bytes within words,
borders included. They are kept in bit-sliced Bloom filters: each slot is a
bitmask with one bit for each language, and the slots of an n-gram, taken
together by AND, give all languages that have it. A text goes to the language
with the greatest share of the text's n-grams, less the share that the filter
reports by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.llm.frames import small, unused

#: Documents that a language is learned from, and n-grams of each size that are kept of it.
PER_LANGUAGE = 400
GRAMS = 2000
SIZES = (3, 4, 5)
SLOT_BITS = 17
UNKNOWN = "und"
SLICE_BYTES = 1 << 20

_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
_VALUES = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
_SLOTS = [np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)]


class Filters(NamedTuple):
    """Slots with a bit for each language, 64 languages to a row, and each language's share of n-grams reported by mistake."""

    languages: list[str]
    masks: np.ndarray
    mistaken: np.ndarray


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield, for slices of about SLICE_BYTES, the texts' numbers, where each begins, and the hashes of its n-grams.

    There is a hash for each size and place, with whether it is an n-gram of
    one word. Longer texts are cut between words, or within one that is longer
    than a slice.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        at = offsets[first]
        while at < offsets[end] or at == offsets[first]:
            stop = min(offsets[end], at + SLICE_BYTES)
            if stop < offsets[end]:
                blanks = np.flatnonzero(_LETTERS[data[at:stop]] == 32)
                stop = at + blanks[-1] + 1 if len(blanks) else stop
            begins = np.clip(offsets[first:end + 1], at, stop) - at
            letters = np.insert(_LETTERS[data[at:stop]], begins, 32)
            inside, rolled, whole, found = letters != 32, _VALUES[letters], np.ones(len(letters), bool), []
            for n in range(2, max(SIZES) + 1):
                rolled = rolled[:-1] * np.uint32(0x01000193) + _VALUES[letters[n - 1:]]
                whole = whole[:-1] & (inside[n - 2:len(letters) - 1] if n > 2 else True)
                if n in SIZES:
                    found.append((rolled ^ (rolled >> np.uint32(15)), whole))
            yield np.arange(first, end), begins[:-1] + np.arange(end - first), found
            if stop == at:
                break
            at = stop
        first = end


def distinct_grams(texts: pa.Array) -> pa.Array:
    """The distinct n-grams of each text, as hash * 8 + size."""
    out: list[list[np.ndarray]] = [[] for _ in range(len(texts))]
    for own, begins, found in _grams(texts):
        for size, (hashes, whole) in zip(SIZES, found):
            keyed = hashes.astype(np.int64) * 8 + size
            for i, a, b in zip(own, begins, [*begins[1:], len(hashes)]):
                out[i].append(np.unique(keyed[a:b][whole[a:b]]))
    return pa.array([np.unique(np.concatenate(x)) if x else [] for x in out], pa.list_(pa.int64()))


def build_filters(profiles: dict[str, Sequence[int]]) -> Filters:
    """Filters over the n-grams of each language; of languages that fit equally well, the first is chosen."""
    masks = np.zeros((-(-len(profiles) // 64), 1 << SLOT_BITS), np.uint64)
    mistaken = np.zeros(len(profiles))
    for i, grams in enumerate(profiles.values()):
        hashes, own = np.asarray(grams, np.int64).astype(np.uint32), np.zeros(1 << SLOT_BITS, bool)
        for by in _SLOTS:
            own[(hashes * by) >> np.uint32(32 - SLOT_BITS)] = True
        masks[i // 64, own] |= np.uint64(1 << i % 64)
        mistaken[i] = own.mean() ** len(_SLOTS)
    return Filters(list(profiles), masks, mistaken)


def shares(texts: pa.Array, filters: Filters) -> np.ndarray:
    """Share of each text's n-grams that each language has, corrected for what the filter reports by mistake."""
    hits, total = np.zeros((len(texts), len(filters.languages))), np.zeros(len(texts))
    for own, begins, found in _grams(texts):
        for hashes, whole in found:
            starts = np.minimum(begins, len(hashes) - 1) if len(hashes) else begins[:0]
            if not len(starts):
                continue
            filled = begins < len(hashes)
            total[own[filled]] += np.add.reduceat(whole, begins[filled], dtype=np.int64)
            slots = [(hashes * by) >> np.uint32(32 - SLOT_BITS) for by in _SLOTS]
            for row, masks in enumerate(filters.masks):
                having = np.where(whole, masks[slots[0]] & masks[slots[1]], np.uint64(0))
                for i in range(row * 64, min(row * 64 + 64, len(filters.languages))):
                    bits = (having >> np.uint64(i % 64)) & np.uint64(1)
                    hits[own[filled], i] += np.add.reduceat(bits, begins[filled], dtype=np.int64)
    return np.clip((hits / np.maximum(total, 1)[:, None] - filters.mistaken) / (1 - filters.mistaken), 0, 1)


def learn_languages(docs: DataFrame) -> Filters:
    """Filters from the texts of PER_LANGUAGE documents of each language in `lang`, those whose ids have the least hashes.

    Languages come in order of their number of documents, the most frequent first.
    """
    (place,) = unused(docs, "place")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn(place, F.row_number().over(order)).where(F.col(place) <= PER_LANGUAGE)
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    picked = small(picked.select("doc_id", "lang").distinct(), PER_LANGUAGE * len(sizes))
    grams = known.select("doc_id", "lang", "text").join(picked, ["doc_id", "lang"]).select(
        "lang", F.explode(F.arrow_udf(distinct_grams, "array<bigint>")("text")).alias("gram"))
    best = Window.partitionBy("lang", F.col("gram") % 8).orderBy(F.desc("count"), "gram")
    rows = grams.groupBy("lang", "gram").count().withColumn("place", F.row_number().over(best)).where(F.col("place") <= GRAMS)
    profiles = {row.lang: [] for row in sizes}
    for row in rows.select("lang", F.shiftright("gram", 3).alias("gram")).collect():  # at most GRAMS of each size and language
        profiles[row.lang].append(row.gram)
    return build_filters(profiles)


def language(spark: SparkSession, filters: Filters, text: str = "text") -> Column:
    """Column (lang, score) with the language that fits a text best and its share of the text's n-grams.

    A null text and one without letters are `und`, with a score of 0, as is
    every text if no language was learned. Texts of any length are read in
    slices; repeated rows score alike.
    """
    shared = spark.sparkContext.broadcast(filters)

    def rate(texts: pa.Array) -> pa.Array:
        if not shared.value.languages:
            return pa.array([{"lang": UNKNOWN, "score": 0.0}] * len(texts), kind)
        fit = shares(texts, shared.value)
        best = fit.argmax(1) if len(fit) else np.empty(0, np.int64)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(fit[np.arange(len(fit)), best])], fields=list(kind))

    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    found = F.arrow_udf(rate, "struct<lang: string, score: double>")(text)
    return F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = docs.select("doc_id", held_out.alias("held_out"), language(spark, learn_languages(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
