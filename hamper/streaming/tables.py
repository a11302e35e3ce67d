"""Tables kept as logs of batches.

Each batch writes one folder of its own, `<path>/_batch=<id>`, and changes no
other. So its cost goes with its own rows, a failed write cannot harm earlier
ones, and a replayed batch replaces just what it wrote before. Where a later
batch gives a key new rows, readers leave out the older ones (`latest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hamper.sources import storage

BATCH = "_batch"
THERE = "_there"


def columns(**types: str) -> T.StructType:
    """A schema from names and types."""
    schema = T.StructType()
    for name, kind in types.items():
        schema = schema.add(name, kind)
    return schema


def write_batch(df: DataFrame, path: str, batch: int | str, part: str | None = None) -> None:
    """Write the rows of one batch, in folders by `part` if given."""
    rows = df.hint("rebalance", part) if part else df
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(part) if part else writer).parquet(f"{path}/{BATCH}={batch}")


def read_log(spark: SparkSession, path: str, schema: T.StructType, batch: str = "integer") -> DataFrame:
    """Rows of all batches, with the batch that wrote each; none before the first one."""
    full = T.StructType([*schema.fields, *columns(**{BATCH: batch}).fields])
    if not any(n.startswith(f"{BATCH}=") for n in storage.names(spark, path)):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).select(*full.names)


def write_keys(rows: DataFrame, touched: DataFrame | None, keys: list[str], path: str, batch: int | str) -> None:
    """Write rows that replace all earlier ones with their keys; touched keys without rows are gone."""
    marked = rows.withColumn(THERE, F.lit(True))
    write_batch(marked if touched is None else touched.select(*keys).distinct().join(marked, keys, "full"), path, batch)


def latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None,
           batch: str = "integer") -> DataFrame:
    """For each key the rows of the last batch that touched it, of those before a given one."""
    log = read_log(spark, path, T.StructType([*schema.fields, T.StructField(THERE, T.BooleanType())]), batch)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    last = log.groupBy(*[F.col(k).alias(f"_key_{k}") for k in keys]).agg(F.max(BATCH).alias("_last"))
    same = F.col(BATCH) == F.col("_last")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return log.join(last, same, "left_semi").where(THERE).select(*schema.names)
