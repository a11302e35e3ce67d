"""Text quality by gradient-boosted trees over document statistics.

Trees grow level by level from histograms of binned statistics. They are kept
as complete trees in flat arrays, so a whole batch of documents walks down
all of them at once with a few numpy look-ups.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.labelled import held_out, labelled_sample
from hamper.llm.text import chunks, words

PER_CLASS = 10_000
SAMPLE_BYTES = 1 << 20
GOOD = 0.3
BINS = 64

#: Kinds of bytes whose shares are statistics.
KINDS = {"lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58), "blank": (9, 13, 32), "line": (10,),
         "stop": b".,;:", "loud": b"!?", "bar": b"|", "mark": b"#$%&*@^~", "bracket": b"<>{}[]()=/\\", "quote": b"\"'`-_+",
         "beyond": range(128, 256)}
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _members in enumerate(KINDS.values()):
    _KIND[list(_members)] = _i

STATISTICS = (*KINDS, "bytes", "words", "word_bytes", "distinct_words", "distinct_pairs", "repeated_word", "top_word",
              "line_bytes", "distinct_lines", "longest_line")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all are 0 for an empty one."""
    out = []
    for _, _, data, offsets in chunks(texts):
        n = len(offsets) - 1
        found = words(data, offsets)
        kinds = _KIND[data]
        breaks = np.flatnonzero(data == 10)
        cuts = np.searchsorted(breaks, offsets)
        rows = np.zeros((n, len(STATISTICS)))
        for i in range(n):
            a, b = offsets[i], offsets[i + 1]
            if a == b:
                continue
            row, own = rows[i], found.hashes[found.offsets[i]:found.offsets[i + 1]]
            counts = np.bincount(kinds[a:b], minlength=len(KINDS) + 1)[:len(KINDS)]
            row[:len(KINDS)] = counts / (b - a)
            k = len(KINDS)
            row[k:k + 3] = np.log1p(b - a), np.log1p(len(own)), (b - a) / max(1, len(own))
            if len(own):
                _, times = np.unique(own, return_counts=True)
                row[k + 3], row[k + 6] = len(times) / len(own), times.max() / len(own)
            if len(own) > 1:
                row[k + 4] = len(np.unique(own[1:] * np.uint64(3) + own[:-1])) / (len(own) - 1)
                row[k + 5] = np.mean(own[1:] == own[:-1])
            edges = np.concatenate([[a - 1], breaks[cuts[i]:cuts[i + 1]], [b]])
            lengths = np.diff(edges) - 1
            row[k + 7], row[k + 9] = np.log1p(lengths.mean()), np.log1p(lengths.max())
            row[k + 8] = len(np.unique(lengths)) / len(lengths)
        out.append(rows)
    return np.concatenate(out) if out else np.empty((0, len(STATISTICS)))


class Forest(NamedTuple):
    """Complete trees: inner nodes by level, then leaves. A row goes right where its statistic exceeds the threshold."""

    base: float
    depth: int
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaves: np.ndarray  # trees x leaves


def predict(forest: Forest, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row."""
    odds = np.full(len(rows), forest.base)
    if len(forest.feature):
        tree, row = np.arange(len(forest.feature)), np.arange(len(rows))[:, None]
        node = np.zeros((len(rows), len(tree)), np.int64)
        for _ in range(forest.depth):
            node = 2 * node + 1 + (rows[row, forest.feature[tree, node]] > forest.threshold[tree, node])
        odds += forest.leaves[tree, node - forest.feature.shape[1]].sum(1)
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int = 120, depth: int = 5,
        rate: float = 0.1, smoothing: float = 2.0) -> Forest:
    """Boost trees on the logistic loss. Without rows of both labels, the forest is their share alone."""
    inner, n_features = 2**depth - 1, rows.shape[1]
    share = np.clip(np.average(labels, weights=weights), 0.001, 0.999) if len(labels) else 0.5
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Forest(base, depth, np.empty((0, inner), int), np.empty((0, inner)), np.empty((0, 2**depth)))
    bounds = [np.unique(np.quantile(rows[:, f], np.arange(1, BINS) / BINS, method="lower")) for f in range(n_features)]
    binned = np.stack([np.searchsorted(b, rows[:, f], "left") for f, b in enumerate(bounds)], 1)
    at = binned + np.arange(n_features) * BINS
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaves, odds = np.zeros((trees, 2**depth)), np.full(len(rows), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = weights * (chance - labels), weights * chance * (1 - chance)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            start, count = 2**level - 1, 2**level
            cells = ((node - start)[:, None] * (n_features * BINS) + at).ravel()
            sums = [np.bincount(cells, np.repeat(x, n_features), count * n_features * BINS).reshape(count, n_features, BINS)
                    for x in (slope, bend)]
            left = [s.cumsum(2) for s in sums]
            whole = [x[:, :, -1:] for x in left]
            gain = sum((g**2 / (h + smoothing)) for g, h in ((left[0], left[1]), (whole[0] - left[0], whole[1] - left[1])))
            gain -= whole[0] ** 2 / (whole[1] + smoothing)
            best = gain.reshape(count, -1).argmax(1)
            for i, b in enumerate(best):
                f, cut = divmod(int(b), BINS)
                if gain[i, f, cut] > 1e-6 and cut < len(bounds[f]):
                    feature[t, start + i], threshold[t, start + i] = f, bounds[f][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        totals = [np.bincount(leaf, x, 2**depth) for x in (slope, bend)]
        leaves[t] = -rate * totals[0] / (totals[1] + smoothing)
        odds += leaves[t, leaf]
    return Forest(base, depth, feature, threshold, leaves)


def quality_forest(docs: DataFrame, labels: DataFrame) -> Forest:
    """Train on at most PER_CLASS labelled documents of each class, weighted to the labels' true shares."""
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    sample = labelled_sample(docs, labels, "quality", PER_CLASS, SAMPLE_BYTES)
    rows = sample.select(F.arrow_udf(measure, "array<double>")("text").alias("x"), "label").toPandas()
    order = np.lexsort(np.array(rows["x"].tolist() or np.empty((0, len(STATISTICS)))).T)
    x, y = np.array(rows["x"].tolist()).reshape(-1, len(STATISTICS))[order], rows["label"].to_numpy(int)[order]
    true = dict(labels.where(~held_out()).groupBy(F.col("quality").cast("int")).count().collect())
    weights = np.select([y == c for c in (0, 1)], [true.get(c, 0) / max(1, (y == c).sum()) for c in (0, 1)], 1.0)
    return fit(x, y, weights / weights.mean() if len(y) else weights)


def quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """Column with the probability that a document is good, by trees trained on docs and their labels.

    A null text scores like an empty one. Texts alone decide: repeated rows
    score alike, and other columns are not read.
    """
    forest = docs.sparkSession.sparkContext.broadcast(quality_forest(docs, labels))

    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(predict(forest.value, statistics(texts)))

    return F.arrow_udf(rate, "double").asNondeterministic()(text)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rated = docs.select("doc_id", quality(docs, spark.read.parquet(f"{root}/labels.parquet")).alias("score"))
    return rated.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
