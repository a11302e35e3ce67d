"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring: the checksum of its id is divisible by 5. A null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_bytes: int) -> DataFrame:
    """Up to per_class documents of each class, as (text, label), for training only.

    Takes none that are held out, nor any over max_bytes long, so that the
    sample's size is bounded whatever the corpus holds. The documents are
    those whose ids have the least hashes. Repeated ids count once.
    """
    usable = labels.where(~held_out() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label"))
    picked = [usable.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)]
    ids = picked[0].unionByName(picked[1]).groupBy("doc_id").agg(F.max("label").alias("label"))
    # At most 2 * per_class rows of two numbers.
    found = docs.where(F.octet_length("text") <= max_bytes).select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")).select("text", "label")
