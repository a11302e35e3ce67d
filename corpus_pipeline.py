"""From raw documents to sharded training data, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.decontamination import find_overlaps
from hamper.llm.frames import stored_table, unused
from hamper.llm.mixing import length_preference, mix_sources
from hamper.llm.near_duplicates import first_of_class
from hamper.llm.sharding import hilbert_shards
from hamper.llm.toxicity import TOXIC, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic, by a model trained on the labelled ones."""
    (score,) = unused(docs, "score")
    rated = docs.withColumn(score, toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return rated.where(F.col(score) < TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: that of the least doc_id."""
    return first_of_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of 10 words, nor a whole shorter item, with the benchmark."""
    found = find_overlaps(docs.select(F.struct("*").alias("document"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("overlap.hits") == 0).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it; longer ones are preferred."""
    mixed = mix_sources(docs.select(F.struct("*").alias("document"), "doc_id", "source", "text"),
                        preference=length_preference())
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.select("document", copies).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard along the Hilbert curve, and their slot in it."""
    return hilbert_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, each to what the one before has stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
