"""Parallel reads of relational tables over JDBC, split by key range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the database (one row back)."""
    probe = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties or {}).first()
    return row["lo"], row["hi"]


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int = 16,
              properties: dict[str, str] | None = None, custom_schema: str | None = None,
              fetch_size: int = 10000) -> DataFrame:
    """Every row of a table, read by `partitions` parallel range queries on `key`.

    Bounds come from the database, so the stride matches the data; rows with a
    null key land in the first range. Timestamps without zone are read as
    TIMESTAMP_NTZ so the session time zone cannot shift them, and
    `custom_schema` (for example "items_purchased SMALLINT") restores types
    a driver widens.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    props["preferTimestampNTZ"] = "true"
    if custom_schema:
        props["customSchema"] = custom_schema
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
