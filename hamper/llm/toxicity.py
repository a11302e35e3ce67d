"""Toxic documents, found by averaged subword embeddings under a linear softmax.

Every run of 3 to 5 bytes of a word, its borders included, has an embedding
in a hashed table. The embeddings of a passage are averaged and classified by
a softmax. Embeddings and softmax are trained together, so a misspelt insult
scores by the pieces that it shares with known ones.

A few insults vanish in the average of a long text. Documents are therefore
scored passage by passage and rated by the worst. Since labels speak of whole
documents, training lets the worst passage of a toxic document stand for it,
and takes passages of clean documents as clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.labelled import held_out, labelled_sample
from hamper.llm.text import chunks

PER_CLASS = 1500
SAMPLE_BYTES = 32 << 10
PASSAGE_WORDS = 8
SIZES = range(3, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
EPOCHS = 16
CLEAN_PASSAGES = 4
TOXIC = 0.5

_rng = np.random.default_rng(3)
_VALUES = _rng.integers(0, 1 << 32, 256, dtype=np.uint32)
_POWERS = np.cumprod(np.array([1] + [0x9E3779B1] * (max(SIZES) - 1), np.uint32), dtype=np.uint32)
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class Model(NamedTuple):
    """Embeddings folded into the softmax: each subword's own share of a passage's log odds."""

    weights: np.ndarray
    bias: float


def subwords(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the bucket of the subword that begins at each byte, and whether it lies within one word."""
    inside, values = letters != 32, _VALUES[letters]
    rolled, valid = values, np.ones(len(letters), bool)
    for n in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] + values[n - 1:] * _POWERS[n - 1]
        valid = valid[:-1] & inside[n - 2:len(letters) - 1] if n > 2 else valid[:-1]
        if n in SIZES:
            yield ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - 18), valid


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with blanks between words and texts, where each passage begins, and the number of passages by text.

    Passages have PASSAGE_WORDS words; the last one of a text has up to twice as many.
    """
    letters = np.insert(_LETTERS[data], offsets, 32)
    inside = letters != 32
    begins = np.flatnonzero(inside[1:] & ~inside[:-1])
    first = np.searchsorted(begins, offsets + np.arange(len(offsets)))
    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(1, n_words // PASSAGE_WORDS), 0)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return letters, begins[np.repeat(first[:-1], counts) + PASSAGE_WORDS * nth], counts


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """Probability that each text is toxic; one without words has the odds that the bias gives."""
    out = []
    for _, _, data, offsets in chunks(texts):
        letters, begins, counts = passages(data, offsets)
        odds = np.full(len(counts), model.bias)
        if len(begins):
            total, number = np.zeros(len(letters), np.float32), np.zeros(len(letters), np.float32)
            for ids, valid in subwords(letters):
                total[:len(ids)] += model.weights[ids] * valid
                number[:len(ids)] += valid
            means = np.add.reduceat(total, begins) / np.maximum(np.add.reduceat(number, begins), 1)
            odds[counts > 0] += np.maximum.reduceat(means, (np.cumsum(counts) - counts)[counts > 0])
        out.append(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return np.concatenate(out) if out else np.empty(0)


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> Model:
    """Fit embeddings and softmax together to labelled texts. Without both classes every text scores near 0."""
    rng = np.random.default_rng(seed)
    parts, begins, counts, at = [], [], [], 0
    for _, _, data, offsets in chunks(pa.array(texts, pa.string())):
        letters, own, n = passages(data, offsets)
        ids = np.full((len(SIZES), len(letters)), BUCKETS, np.int32)
        for row, (found, valid) in zip(ids, subwords(letters)):
            row[:len(found)] = np.where(valid, found, BUCKETS)
        parts.append(ids)
        begins.append(own + at)
        counts.append(n)
        at += len(letters)
    counts = np.concatenate(counts) if counts else np.empty(0, np.int64)
    labels = np.asarray(labels)[counts > 0] if len(counts) else np.empty(0)
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(BUCKETS, np.float32), -30.0)
    ids, begins, counts = np.concatenate(parts, 1), np.concatenate(begins), counts[counts > 0]
    del parts
    first = np.cumsum(counts) - counts
    ends = np.append(begins[1:], at)
    number = np.maximum(np.add.reduceat((ids != BUCKETS).sum(0), begins), 1)

    table = rng.normal(0, 0.01, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    table[BUCKETS] = 0
    softmax, bias = rng.normal(0, 0.5, (2, DIMENSIONS)).astype(np.float32), np.zeros(2, np.float32)
    seen, seen_softmax, seen_bias = np.full(BUCKETS + 1, 1e-6, np.float32), np.full((2, DIMENSIONS), 1e-6), np.full(2, 1e-6)
    bad = np.flatnonzero(labels == 1)
    clean = np.flatnonzero(labels == 0)
    for epoch in range(EPOCHS):
        drawn = first + (rng.random(len(counts)) * counts).astype(int)
        if epoch < 3:
            chosen = np.concatenate([drawn, first[bad] + (rng.random(len(bad)) * counts[bad]).astype(int)])
            truth = np.concatenate([labels, np.ones(len(bad), int)])
        else:  # the worst passage of each text, and any passage of the clean ones
            folded = table @ (softmax[1] - softmax[0])
            means = np.add.reduceat(sum(folded[row] for row in ids), begins) / number
            order = np.lexsort((means, np.repeat(np.arange(len(counts)), counts)))
            worst = order[first + counts - 1]
            others = np.repeat(clean, CLEAN_PASSAGES)
            others = first[others] + (rng.random(len(others)) * counts[others]).astype(int)
            chosen = np.concatenate([worst, others])
            truth = np.concatenate([labels, np.zeros(len(others), int)])
        shuffled = rng.permutation(len(chosen))
        for some in np.array_split(shuffled, max(1, len(shuffled) // 128)):
            w, y = chosen[some], truth[some]
            bags = [ids[:, a:b].ravel() for a, b in zip(begins[w], ends[w])]
            flat, sizes = np.concatenate(bags), np.array([len(b) for b in bags])
            mean = np.add.reduceat(table[flat], np.cumsum(sizes) - sizes) / number[w, None]
            logits = mean @ softmax.T + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            error = chances / chances.sum(1, keepdims=True)
            error[np.arange(len(y)), y] -= 1
            # Each subword's gradient is a multiple of the softmax's direction.
            pull = np.bincount(flat, np.repeat(error[:, 1] / number[w], sizes), BUCKETS + 1).astype(np.float32)
            pull[BUCKETS] = 0
            hit = np.flatnonzero(pull)
            direction = softmax[1] - softmax[0]
            seen[hit] += pull[hit] ** 2
            slope, shift = error.T @ mean / len(y), error.mean(0)
            table[hit] -= 0.3 * (pull[hit] / np.sqrt(seen[hit]))[:, None] * direction
            seen_softmax += slope**2
            softmax -= (0.1 * slope / np.sqrt(seen_softmax)).astype(np.float32)
            seen_bias += shift**2
            bias -= (0.1 * shift / np.sqrt(seen_bias)).astype(np.float32)
    return Model((table @ (softmax[1] - softmax[0]))[:BUCKETS].astype(np.float32), float(bias[1] - bias[0]))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most PER_CLASS labelled documents of each class; see `labelled_sample`."""
    rows = labelled_sample(docs, labels, "toxic", PER_CLASS, SAMPLE_BYTES).toPandas().sort_values(["label", "text"])
    return train(rows["text"].tolist(), rows["label"].to_numpy())


def toxicity(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """Column with the probability that a document is toxic, by a model trained on docs and their labels.

    A null text scores like an empty one. Texts alone decide: repeated rows
    score alike, and other columns are not read.
    """
    model = docs.sparkSession.sparkContext.broadcast(toxicity_model(docs, labels))

    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(score(texts, model.value))

    return F.arrow_udf(rate, "double").asNondeterministic()(text)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rated = docs.select("doc_id", toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")).alias("score"))
    return rated.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
