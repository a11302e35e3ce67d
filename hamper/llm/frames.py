"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamper.session import work_dir

BROADCAST_ROWS = 50_000
ROWS_A_PART = 100_000


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to the cluster's checkpoint folder and read them from there on."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """Write the rows as Parquet to a new folder beside the checkpoints, and read them again."""
    path = f"{work_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def gathered(df: DataFrame, rows: int) -> DataFrame:
    """The rows in parts of about ROWS_A_PART, given their number at most, so that small tables don't make hundreds of files."""
    return df.coalesce(1 + rows // ROWS_A_PART)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as keep it apart from df's columns."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out


def text_number(text: Column) -> Column:
    """A 64-bit number that tells apart the texts which share a doc_id, of which there may be many where ids are null.

    It is never null, so joins on it add no filter, and several joins of the
    same texts can share one shuffle.
    """
    return F.xxhash64(text)


def with_text_number(docs: DataFrame) -> DataFrame:
    """Add text_hash to (doc_id, text): 0 if all texts of the doc_id are equal, else a number that tells them apart.

    Few ids have several texts, and a constant takes no room where very many
    rows for each text are shuffled.
    """
    number = text_number(F.col("text"))
    several = docs.groupBy("doc_id").agg(F.min(number).alias("low"), F.max(number).alias("high")).where("low < high")
    several = stored(several.select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("several")))
    found = attach(docs, several, {"doc_id": "shared_id"}, several.count())
    return found.withColumn("text_hash", F.when(F.col("several"), number).otherwise(F.lit(0))).drop("several")


def small(table: DataFrame, rows: int) -> DataFrame:
    """The table, to be broadcast in joins if it has at most BROADCAST_ROWS narrow rows."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def attach(df: DataFrame, table: DataFrame, keys: dict[str, str], rows: int) -> DataFrame:
    """Left join with a table that has `rows` narrow rows, one for each key; null keys match.

    keys maps columns of df to columns of the table, which are dropped. Up to
    BROADCAST_ROWS rows the table is broadcast; beyond, Spark picks the join
    and splits hot keys.
    """
    on = [df[a].eqNullSafe(table[b]) for a, b in keys.items()]
    return df.join(small(table, rows), on, "left").drop(*[table[b] for b in keys.values()])
