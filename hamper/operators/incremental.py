"""Incremental maintenance: keyed upserts with conflict quarantine, line
quarantine with reasons, and refresh of the order-line fact from new rows.

Stored tables are logs of batches (see hamper.streaming.tables): a step
writes only what its input changes, and repeating it after a failure, or on
purpose, leaves the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hamper.operators import marts, staging
from hamper.session import work_dir
from hamper.sources import storage
from hamper.streaming.tables import columns, latest, write_batch, write_keys

# ---------------------------------------------------------------------------
# Keyed upsert with conflict quarantine.


def split_conflicts(increment: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows to apply, conflicting rows) of one increment.

    Identical rows count once; a key with differing rows is a conflict and
    all its rows are set aside. Conflicts are found by counting distinct
    rows per key, an aggregate combined map-side.
    """
    d = increment.distinct()
    per_key = d.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    good = d.join(per_key.where(F.col("_n") == 1).select(key), key, "left_semi")
    bad = increment.join(per_key.where(F.col("_n") > 1).select(key), key, "left_semi")
    return good.select(*increment.columns), bad.select(*increment.columns)


def apply_increment(increment: DataFrame, key: str, target: str, quarantine: str, increment_name: str) -> None:
    """Upsert an increment's clean rows; record its conflicting rows under its name.

    Of the increments that hold a key, the one whose name sorts last counts.
    """
    good, bad = split_conflicts(increment, key)
    write_keys(good, None, [key], target, increment_name)
    write_batch(bad, quarantine, increment_name)


def merged_rows(spark: SparkSession, target: str, schema: T.StructType, key: str) -> DataFrame:
    """The upserted table: whole rows, each key once."""
    return latest(spark, target, schema, [key], batch="string")


# ---------------------------------------------------------------------------
# Line quarantine.

QUARANTINE_REASONS = ["null_order_id", "unknown_order", "unknown_product", "null_price",
                      "bad_primary_flag", "repeated_row", "conflicting_key"]


def line_rejections(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per (order_item_id, reason) that applies to at least one of its rows.

    Row reasons come from two anti-style lookups against distinct order and
    product keys; repeated rows and conflicting keys from aggregates over the
    lines, so no key is gathered into one task by a window.
    """
    order_keys = orders.select(F.col("order_id").alias("_o")).where(F.col("_o").isNotNull()).distinct()
    product_keys = products.select(F.col("product_id").alias("_p")).where(
        F.col("_p").isNotNull()).distinct()
    j = (lines.join(order_keys, lines["order_id"] == order_keys["_o"], "left")
         .join(product_keys, lines["product_id"] == product_keys["_p"], "left"))
    row_reasons = F.array(
        F.when(F.col("order_id").isNull(), F.lit("null_order_id")),
        F.when(F.col("order_id").isNotNull() & F.col("_o").isNull(), F.lit("unknown_order")),
        F.when(F.col("_p").isNull(), F.lit("unknown_product")),
        F.when(F.col("price_usd").isNull() | F.col("cogs_usd").isNull(), F.lit("null_price")),
        F.when(F.col("is_primary_item").isNull() | ~F.col("is_primary_item").isin(0, 1),
               F.lit("bad_primary_flag")),
    )
    per_row = j.select("order_item_id", F.explode(row_reasons).alias("reason")).where(
        F.col("reason").isNotNull())
    cols = lines.columns
    repeated = (lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                .select("order_item_id", F.lit("repeated_row").alias("reason")))
    conflicting = (lines.distinct().groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > 1)
                   .select("order_item_id", F.lit("conflicting_key").alias("reason")))
    return reduce(DataFrame.unionByName, [per_row, repeated, conflicting]).distinct()


def clean_lines(lines: DataFrame, rejections: DataFrame) -> DataFrame:
    """Rows of line ids with no reason, each written once."""
    return lines.join(rejections.select("order_item_id").distinct(), "order_item_id",
                      "left_anti").distinct().select(*lines.columns)


# ---------------------------------------------------------------------------
# Incremental refresh of the order-line fact.

DAY = "_day"
DIGESTS = columns(**{DAY: "date"}, rows="long", digest="decimal(38, 0)")


class FactState:
    """The fact, its inputs as they were last seen, digests of their days and records of the batches applied."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    def applied(self) -> int:
        """Number of batches that are part of the fact; they are numbered from 0."""
        return len(storage.names(self.spark, self.path("applied")))

    def by_day(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of the days of a stored table, as the last batch that changed each left them."""
        return latest(self.spark, self.path(name), schema, [DAY], self.applied())

    def fact(self) -> DataFrame:
        return latest(self.spark, self.path("fact"), fact_schema(self.spark), ["order_item_id"], self.applied())


def _on_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    return rows.join(days, rows[DAY].eqNullSafe(days[DAY]), "left_semi")


def take_changes(state: FactState, name: str, table: DataFrame) -> DataFrame:
    """Rows by which a landed table differs from what was last seen of it: those that came and those that left.

    A row count and a sum of hashes for each day tell which days differ. Only
    their rows are compared, and stored as part of the next batch.
    """
    batch = state.applied()
    table = table.withColumn(DAY, F.col("created_at").cast("date"))
    now = table.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(*table.columns).cast("decimal(38, 0)")).alias("digest"))
    old = state.by_day(f"{name}_days", DIGESTS).toDF("_old", "rows_then", "digest_then")
    both = now.join(old, now[DAY].eqNullSafe(old["_old"]), "full")
    same = F.col("rows").eqNullSafe(F.col("rows_then")) & F.col("digest").eqNullSafe(F.col("digest_then"))
    days = both.where(~same).select(F.coalesce(DAY, "_old").alias(DAY), "rows", "digest").checkpoint()
    write_keys(days.where("rows IS NOT NULL"), days, [DAY], state.path(f"{name}_days"), batch)
    came, left = _on_days(table, days), _on_days(state.by_day(name, table.schema), days)
    changed = came.exceptAll(left).unionByName(left.exceptAll(came)).checkpoint()
    write_keys(came, days, [DAY], state.path(name), batch)
    return changed


def fact_schema(spark: SparkSession) -> T.StructType:
    empty_lines = spark.createDataFrame([], "order_item_id bigint, created_at timestamp_ntz, "
                                        "order_id bigint, product_id bigint, is_primary_item "
                                        "smallint, price_usd double, cogs_usd double")
    empty_refunds = spark.createDataFrame([], "order_item_refund_id bigint, created_at "
                                          "timestamp_ntz, order_item_id bigint, "
                                          "refund_amount_usd double")
    empty_orders = spark.createDataFrame([], "order_id bigint, created_at timestamp_ntz, "
                                         "website_session_id bigint, user_id bigint, "
                                         "primary_product_id bigint, items_purchased smallint, "
                                         "price_usd double, cogs_usd double")
    return fact_rows(empty_lines, empty_refunds, empty_orders).schema


def fact_rows(lines: DataFrame, refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """The fact over raw lines, refunds and orders (as fct_order_items)."""
    with_refunds = marts.order_items_with_refunds(staging.stg_order_items(lines),
                                                  staging.stg_order_item_refunds(refunds))
    return marts.fct_order_items(with_refunds, staging.stg_orders(orders))


def refresh_fact(state: FactState, lines: DataFrame, refunds: DataFrame, orders: DataFrame) -> bool:
    """Bring the stored fact up to date with the landed tables; False if they have not changed.

    1. The changed rows of each table are found, those that are new as well
       as those that are gone; a row with another price is both.
    2. Affected lines: ids of changed lines and of changed refunds, and every
       line of an order with a changed row.
    3. Their fact rows are computed from the landed rows of just those lines,
       and replace the older ones. Lines that are gone leave the fact.
    4. A record of the batch makes all of this count. A batch that failed
       before it has no effect and is written anew.
    """
    spark, batch = state.spark, state.applied()
    work_dir(spark)
    changed = [take_changes(state, name, df) for name, df in (("lines", lines), ("refunds", refunds), ("orders", orders))]
    if all(df.isEmpty() for df in changed):
        return False
    changed_orders = changed[2].select("order_id").where(F.col("order_id").isNotNull()).distinct()
    affected = reduce(DataFrame.unionByName, [
        changed[0].select("order_item_id"),
        changed[1].select("order_item_id"),
        lines.join(changed_orders, "order_id", "left_semi").select("order_item_id"),
    ]).where(F.col("order_item_id").isNotNull()).distinct().checkpoint()
    a_lines = lines.join(affected, "order_item_id", "left_semi")
    a_refunds = refunds.join(affected, "order_item_id", "left_semi")
    a_orders = orders.join(a_lines.select("order_id").distinct(), "order_id", "left_semi")
    write_keys(fact_rows(a_lines, a_refunds, a_orders), affected, ["order_item_id"], state.path("fact"), batch)
    storage.touch(spark, f"{state.path('applied')}/{batch:09d}")
    return True
