"""Find benchmark passages in training documents by winnowing.

A text's fingerprints are the least 5-word hash of every window of 10 words.
Equal windows have equal fingerprints, so looking up the fingerprints of a
document among those of the benchmark finds every shared run of 10 words; the
hits are then compared as whole windows and extended to the run they cover.
Items of fewer than 10 words are looked up as a whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.frames import stored, unused
from hamper.llm.text import Words, chunks, mix, rolling, words

WINDOW_WORDS = 10
GRAM_WORDS = 5
BLOCK_BYTES = 32 << 20

OVERLAP = "n_words long, hits array<struct<start: int, end: int>>, items array<string>"


class Index(NamedTuple):
    """Windows of a block of benchmark items: by length, their sorted hashes and the items that hold each."""

    fingerprints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[str]


def _windows(found: Words, length: int) -> np.ndarray:
    """Hash of the window that begins at each word; those that leave their text are not windows."""
    return mix(rolling(found.hashes, length))


def _least(found: Words) -> np.ndarray:
    """Fingerprint of the full window that begins at each word."""
    grams = mix(rolling(found.hashes, GRAM_WORDS))
    least = grams.copy()
    for j in range(1, min(WINDOW_WORDS - GRAM_WORDS + 1, len(grams))):
        np.minimum(least[:-j], grams[j:], out=least[:-j])
    return least


def build_index(items: list[tuple[str, str]]) -> Index:
    """Index the windows of (item id, text) pairs."""
    ids = sorted({i for i, _ in items})
    number = {x: i for i, x in enumerate(ids)}
    fingerprints, parts = [np.empty(0, np.uint64)], defaultdict(list)
    at = 0
    for first, end, data, offsets in chunks(pa.array([t for _, t in items], pa.string())):
        found = words(data, offsets)
        counts = np.diff(found.offsets)
        own = np.repeat([number[i] for i, _ in items[first:end]], counts)
        left = np.repeat(found.offsets[1:], counts) - np.arange(len(found.hashes))
        size = np.repeat(np.minimum(counts, WINDOW_WORDS), counts)
        for length in np.unique(size):
            here = np.flatnonzero((size == length) & (left >= length))
            parts[int(length)].append((_windows(found, length)[here], own[here]))
            if length == WINDOW_WORDS:
                fingerprints.append(_least(found)[here])
        at = end
    assert at == len(items)
    windows = {}
    for length, pairs in parts.items():
        hashes, own = (np.concatenate(x) for x in zip(*pairs))
        pairs = np.unique(np.rec.fromarrays([hashes, own], names="hash,own"))
        hashes, starts = np.unique(pairs.hash, return_index=True)
        windows[length] = hashes, np.append(starts, len(pairs)), np.ascontiguousarray(pairs.own)
    return Index(np.unique(np.concatenate(fingerprints)), windows, ids)


def _members(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values are in the sorted table, and where."""
    if not len(table):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return table[at] == values, at


def _hits(found: Words, index: Index) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """First words of the windows that occur in the index, the windows' numbers, and their length."""
    left = np.repeat(found.offsets[1:], np.diff(found.offsets)) - np.arange(len(found.hashes))
    for length, (hashes, _, _) in index.windows.items():
        if length == WINDOW_WORDS:
            least = _least(found)
            new = np.append(True, least[1:] != least[:-1]) if len(least) else np.empty(0, bool)
            heads = np.flatnonzero(new)
            known, _ = _members(least[heads], index.fingerprints)
            here = np.flatnonzero(np.repeat(known, np.diff(np.append(heads, len(least)))))
        else:
            here = np.arange(len(found.hashes))
        here = here[left[here] >= length]
        if len(here):
            equal, at = _members(_windows(found, length)[here], hashes)
            yield here[equal], at[equal], length


def _runs(covered: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def overlap(docs: DataFrame, text: str, index: Index, earlier: str | None = None) -> Column:
    """Column of `OVERLAP`: word count, runs of words shared with the index, and the items they come from.

    earlier names such a column from other blocks of the benchmark; its hits
    and items are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def look(texts: pa.Array, before: pa.Array) -> pa.Array:
        index, out = shared.value, []
        before = before.to_pylist()
        for first, end, data, offsets in chunks(texts):
            found = words(data, offsets)
            marks = np.zeros(len(found.hashes) + 1, np.int64)
            items = defaultdict(set)
            for here, window, length in _hits(found, index):
                np.add.at(marks, here, 1)
                np.add.at(marks, here + length, -1)
                _, starts, own = index.windows[length]
                text_of = np.searchsorted(found.offsets, here, "right") - 1
                pairs = np.unique(text_of * len(starts) + window)
                for doc, w in zip(pairs // len(starts), pairs % len(starts)):
                    items[doc].update(own[starts[w]:starts[w + 1]].tolist())
            covered = np.cumsum(marks[:-1]) > 0
            for i, (a, b) in enumerate(zip(found.offsets, found.offsets[1:])):
                row = {"n_words": int(b - a), "hits": [], "items": []}
                old = before[first + i] if before[first + i] and before[first + i]["hits"] else None
                if i in items or old:
                    own = covered[a:b].copy()
                    names = {index.items[x] for x in items.get(i, ())}
                    if old:
                        names.update(old["items"])
                        for run in old["hits"]:
                            own[run["start"]:run["end"]] = True
                    row |= {"hits": _runs(own), "items": sorted(names)}
                out.append(row)
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))]))

    before = F.col(earlier) if earlier else F.lit(None).cast(f"struct<{_ddl()}>")
    return F.arrow_udf(look, OVERLAP).asNondeterministic()(F.col(text), before)


def _ddl() -> str:
    return "n_words: bigint, hits: array<struct<start: int, end: int>>, items: array<string>"


def find_overlaps(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add `overlap` to each document: its word count, the shared runs of words and the items they come from.

    The benchmark (item_id, text) is indexed in blocks of about block_bytes of
    text. One block is the usual case and takes one pass over the documents;
    each further one takes another pass over what the one before has stored.

    Null and empty texts have no words and share nothing; repeated items count
    once; a null item_id counts as an empty one; a column named overlap is
    replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    docs = docs.drop("overlap")
    (found,) = unused(docs, "found")
    for b in range(blocks):
        block = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b) if blocks > 1 else benchmark
        rows = block.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct().collect()
        new = overlap(docs, "text", build_index([tuple(r) for r in rows]), found if b else None)
        docs = (stored(docs) if b else docs).withColumn(found, new)
    return docs.withColumnRenamed(found, "overlap")


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that benchmark items share, and which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_overlaps(docs, spark.read.parquet(f"{root}/benchmark.parquet")).select("doc_id", "overlap.*")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "hits", "items")
