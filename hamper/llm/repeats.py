"""Remove long stretches of bytes that occur earlier in the corpus.

Comparing all suffixes of a corpus is not needed to find every repeat of 100
bytes. Of the 40-byte grams in each 100-byte window the least, by hash, is
its anchor. Windows next to each other with the same anchor form a strip, and
equal windows lie in strips with equal anchors. So strips whose anchor occurs
once are done with, and equal strips repeat as a whole.

What remains are different strips with a common anchor, mostly at the ends of
repeated passages. The suffixes that begin there are sorted: by multikey
sorting to a shallow depth, and below that by blind tries, which skip what a
group has in common and branch on a single byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.llm.frames import stored, with_text_number
from hamper.llm.text import chunks, leftmost_least, mix, prefix_hashes, stretch_hashes

REPEAT_BYTES = 100
GRAM_BYTES = 40
SHALLOW_BYTES = 32


def strips(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, anchor, hash) of each strip of the texts of a chunk."""
    empty = tuple(np.empty(0, t) for t in (int, int, int, np.uint64, np.uint64))
    if len(data) < REPEAT_BYTES:
        return empty
    sums = prefix_hashes(data)
    at = np.arange(len(data) - GRAM_BYTES + 1)
    least, place = leftmost_least(stretch_hashes(sums, at, at + GRAM_BYTES), REPEAT_BYTES - GRAM_BYTES + 1)
    lengths = np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), lengths)[:len(place)]
    begins = np.flatnonzero(np.arange(len(place)) + REPEAT_BYTES <= offsets[1:][text])
    if not len(begins):
        return empty
    new = np.append(True, (place[begins[1:]] != place[begins[:-1]]) | (text[begins[1:]] != text[begins[:-1]]))
    heads = np.flatnonzero(new)
    count, first = np.diff(np.append(heads, len(begins))), begins[heads]
    return text[first], first - offsets[text[first]], count, least[first], \
        stretch_hashes(sums, first, first + count - 1 + REPEAT_BYTES)


#: What is known of a strip from the texts at hand: nothing yet, that it repeats as a whole, or that it may in part.
ASK, AGAIN, LOOK = 0, 1, 2

STRIPS = "array<struct<place: bigint, anchor: bigint, strip: bigint>>"


def text_strips(texts: pa.Array, ids: pa.Array) -> pa.Array:
    """Strips of each text, with what the other texts at hand tell about them.

    A strip's place holds its first window, from bit 16 on, its number of
    windows, from bit 2 on, and what is known of it: one column shuffles
    smaller than three.

    A strip that equals an earlier one repeats. Of the rest two different ones
    for each anchor have to be compared with other texts; if there are more,
    then these may repeat in part whatever comes out. So an anchor that very many texts
    have stays a small group in every later step.
    """
    parts, ids = [], ids.to_numpy(zero_copy_only=False)
    for begin, _, data, offsets in chunks(texts):
        text, *rest = strips(data, offsets)
        parts.append((text + begin, *rest))
    text, first, count, anchor, strip = (np.concatenate(x) for x in zip(*parts)) if parts else strips(np.empty(0, np.uint8), np.zeros(1, int))
    order = np.lexsort((first, text, ids[text], strip))
    key, row, doc = strip[order], text[order], ids[text][order]
    head = np.append(True, key[1:] != key[:-1])[:len(key)]
    least = doc[np.maximum.accumulate(np.where(head, np.arange(len(key)), 0))]
    state = np.full(len(key), ASK, np.int8)
    state[order[(doc > least) | (~head & (row == np.roll(row, 1)))]] = AGAIN
    left = np.flatnonzero(state == ASK)
    left = left[np.lexsort((strip[left], anchor[left]))]
    head, new = (np.append(True, x[left][1:] != x[left][:-1])[:len(left)] for x in (anchor, strip))
    nth = np.cumsum(head | new)
    state[left[nth - np.maximum.accumulate(np.where(head, nth, 0)) >= 2]] = LOOK
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    place = (first.astype(np.int64) << 16) | (count.astype(np.int64) << 2) | state
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(
        [pa.array(x) for x in (place, anchor.view(np.int64), strip.view(np.int64))], ["place", "anchor", "strip"]))


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int = REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by their first `depth` bytes; returns the order and each one's rank, equal ones having the same.

    Every suffix must have `depth` bytes.
    """
    rank, live = np.zeros(len(starts), np.int64), np.arange(len(starts))

    def split(keys: np.ndarray) -> None:
        """Order the members of each live group by key; a group's rank is the place of its first member."""
        nonlocal live
        order = np.lexsort((keys, rank[live]))
        group, key = rank[live][order], keys[order]
        head = np.append(True, group[1:] != group[:-1])
        new = head | np.append(True, key[1:] != key[:-1])
        at = np.arange(len(order))
        offset = at - np.maximum.accumulate(np.where(head, at, 0))
        rank[live[order]] = group + np.maximum.accumulate(np.where(new, at, 0)) - at + offset
        alone = new & np.append(new[1:], True)
        live = live[order[~alone]]

    for d in range(0, min(SHALLOW_BYTES, depth), 8):
        key = np.zeros(len(live), np.uint64)
        for k in range(min(8, depth - d)):
            key = (key << np.uint64(8)) | data[starts[live] + d + k]
        if len(live):
            split(key)

    sums = prefix_hashes(data)
    while len(live):
        live = live[np.argsort(rank[live], kind="stable")]
        head = np.append(True, rank[live][1:] != rank[live][:-1])
        group = np.cumsum(head) - 1
        own, first = starts[live], starts[live[head]][group]
        low, high = np.zeros(len(live), np.int64), np.full(len(live), depth)
        while np.any(low < high):  # common prefix with the group's first member
            middle = (low + high + 1) // 2
            same = stretch_hashes(sums, own, own + middle) == stretch_hashes(sums, first, first + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        branch = np.minimum.reduceat(low, np.flatnonzero(head))[group]
        open_ = branch < depth
        live, own, branch = live[open_], own[open_], branch[open_]
        if len(live):
            split(data[own + branch].astype(np.uint64))
    return np.argsort(rank, kind="stable"), rank


def examine(texts: pa.Array, ids: pa.Array, ranges: pa.Array) -> pa.Array:
    """Windows of the given ranges (first, count) of each text, without repeats.

    A window that also begins earlier, in the same text or one of a lesser id
    that is at hand, is marked by a null hash.
    """
    out, ids = [], ids.to_numpy(zero_copy_only=False)
    for begin, end, data, offsets in chunks(texts, 4 << 20):
        own = [ranges[i].values for i in range(begin, end)]
        first, count = (np.concatenate([x.field(f).to_numpy() for x in own]).astype(np.int64) for f in (0, 1))
        text = np.repeat(np.repeat(np.arange(end - begin), [len(x) for x in own]), count)
        start = np.repeat(first, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = offsets[text] + start
        _, rank = sort_suffixes(data, at)
        doc = ids[begin:end][text]
        order = np.lexsort((start, text, doc, rank))
        r, d, t = rank[order], doc[order], text[order]
        head = np.append(True, r[1:] != r[:-1])
        least = d[np.maximum.accumulate(np.where(head, np.arange(len(r)), 0))]
        again = np.append(False, (r[1:] == r[:-1]) & (t[1:] == t[:-1])) | (d > least)
        known = np.empty(len(order), bool)
        known[order] = again
        hashes = stretch_hashes(prefix_hashes(data), at, at + REPEAT_BYTES).view(np.int64)
        sizes = np.bincount(text, minlength=end - begin)
        windows = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(hashes, mask=known)], ["start", "hash"])
        out.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), windows))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct([("start", pa.int32()), ("hash", pa.int64())])))


def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Sizes, the number of removed runs and the checksum of what is left of each text."""
    out, row = [], 0
    for begin, end, data, offsets in chunks(texts):
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            marks = np.zeros(b - a + 1, np.int32)
            if spans[begin + i].is_valid:
                own = spans[begin + i].values
                np.add.at(marks, own.field(0).to_numpy(), 1)
                np.add.at(marks, own.field(1).to_numpy(), -1)
            gone = np.cumsum(marks[:-1]) > 0
            out.append({"n_bytes": int(b - a), "n_removed": int(gone.sum()),
                        "n_spans": int(np.sum(gone & ~np.append(False, gone[:-1]))) if b > a else 0,
                        "kept_sha256": hashlib.sha256(data[a:b][~gone].tobytes()).hexdigest()})
    return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                    ("kept_sha256", pa.string())]))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, spans) of documents with bytes that belong to an earlier repeat.

    docs has doc_id (not null), text (not null) and text_hash.
    """
    found = docs.select("doc_id", "text_hash", F.inline(F.arrow_udf(text_strips, STRIPS)("text", "doc_id")))
    state = F.col("place").bitwiseAND(3)
    ask = state == ASK
    # Strips that need no comparison are spread by their place.
    asked = found.withColumn("anchor", F.when(ask, F.col("anchor")).otherwise(F.xxhash64("doc_id", "text_hash", "place")))
    same, near = Window.partitionBy("anchor", "strip"), Window.partitionBy("anchor")
    asked = asked.withColumns({"least": F.min(F.when(ask, F.col("doc_id"))).over(same),
                               "lo": F.min(F.when(ask, F.col("strip"))).over(near),
                               "hi": F.max(F.when(ask, F.col("strip"))).over(near)})
    again = (state == AGAIN) | (ask & (F.col("doc_id") > F.col("least")))
    found = stored(asked.withColumn("again", again).where(F.col("again") | (state == LOOK) | (F.col("lo") < F.col("hi"))).select(
        "doc_id", "text_hash", F.shiftright("place", 16).cast("int").alias("first"),
        F.shiftright("place", 2).bitwiseAND(0x3FFF).cast("int").alias("count"), "again"))
    whole = found.where("again").select("doc_id", "text_hash", F.struct(
        F.col("first").alias("start"), (F.col("first") + F.col("count") + REPEAT_BYTES - 1).alias("end")).alias("span"))

    # A set, as repeated rows give the same ranges, and a range listed twice would repeat itself.
    ranges = found.where("not again").groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "count")).alias("ranges"))
    look = F.arrow_udf(examine, "array<struct<start: int, hash: bigint>>")
    windows = docs.join(ranges, ["doc_id", "text_hash"]).select("doc_id", "text_hash", F.inline(look("text", "doc_id", "ranges")))
    same = Window.partitionBy(F.coalesce("hash", F.xxhash64("doc_id", "start")))
    windows = windows.withColumn("least", F.min("doc_id").over(same)).where("hash is null or doc_id > least")
    windows = windows.select("doc_id", "text_hash", F.struct("start", (F.col("start") + REPEAT_BYTES).alias("end")).alias("span"))
    return whole.unionByName(windows).groupBy("doc_id", "text_hash").agg(F.collect_list("span").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document (doc_id, text) without bytes covered by an earlier 100-byte string.

    Earlier means in a document of lesser id, or before in the same one.
    Documents that share an id are not earlier than each other. A null doc_id
    counts as the least, a null text as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), text.alias("text"))
    keyed = with_text_number(keyed)
    spans = repeated_spans(keyed)
    result = F.arrow_udf(cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")("text", "spans")
    return keyed.join(spans, ["doc_id", "text_hash"], "left").select(
        F.when(F.col("doc_id") > -2**63, F.col("doc_id")).alias("doc_id"), result.alias("r")).select(
        "doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document as repeats, and the checksum of the rest."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
