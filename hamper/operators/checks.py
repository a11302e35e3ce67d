"""Data tests. Each returns the violating rows (or their counts) as a DataFrame;
an empty result means the test passes.

Row-level tests on one table are fused into a single aggregate with one
count_if per column, so a table is scanned once however many columns are
tested. Uniqueness needs a grouping on the key, which Spark pre-aggregates on
the map side before shuffling, so a hot key costs one partial count per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_counts(one_row: DataFrame, names: Sequence[str], name_col: str,
                 value_col: str) -> DataFrame:
    """Turn a one-row frame of counts into one row per count."""
    if not names:
        raise ValueError("nothing to stack")
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").cast("bigint").alias(value_col))
        for n in names])).alias("_s")).select("_s.*")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per tested column: column_name, null_rows (also when zero)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return stack_counts(agg, list(columns), "column_name", "null_rows")


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values held by two or more rows: key_value, n."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def missing_parents(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row (a left anti join).

    Parent keys are reduced to distinct values first, so a repeated parent
    row cannot change the answer.
    """
    keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
    )


def unaccepted_values(df: DataFrame, column: str, accepted: Iterable) -> DataFrame:
    """Non-null values outside the accepted list, as text, with their row counts."""
    accepted = list(accepted)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def refund_not_negative(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("refund_amount_usd") < 0).select("order_item_id", "refund_amount_usd")


def refund_within_price(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("refund_amount_usd") > F.col("price_usd")).select(
        "order_item_id", "price_usd", "refund_amount_usd")


def one_primary_item(fact: DataFrame) -> DataFrame:
    """Orders whose fact rows do not hold exactly one primary line."""
    return (
        fact.groupBy("order_id")
        .agg(F.count_if(F.coalesce(F.col("is_primary_item"), F.lit(False))).alias("primary_item_count"))
        .where(F.col("primary_item_count") != 1)
    )


def row_count_preserved(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """One row (fct_n, stg_n) when the counts differ, none otherwise.

    Both counts come out of one global aggregate over a tagged union, so no
    cross join is needed.
    """
    tagged = fact.select(F.lit(1).alias("_f")).unionByName(staged.select(F.lit(0).alias("_f")))
    counts = tagged.agg(F.count_if(F.col("_f") == 1).alias("fct_n"),
                        F.count_if(F.col("_f") == 0).alias("stg_n"))
    return counts.where(F.col("fct_n") != F.col("stg_n"))


def order_totals_mismatch(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose header count, price or cost differs from their lines.

    Headers are distinct staged order rows; lines are aggregated per order
    first, so the join is one row per order on each side.
    """
    headers = orders.select(
        "order_id", F.col("items_purchased").alias("header_items"),
        F.col("price_usd").alias("header_price"), F.col("cogs_usd").alias("header_cogs"),
    ).distinct()
    per_order = lines.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("price_usd").alias("line_price"),
        F.sum("cogs_usd").alias("line_cogs"),
    )
    j = headers.join(per_order, "order_id", "left").withColumn(
        "line_count", F.coalesce(F.col("line_count"), F.lit(0)))
    bad = (
        (F.col("line_count") != F.col("header_items").cast("bigint"))
        | ~F.col("line_price").eqNullSafe(F.col("header_price"))
        | ~F.col("line_cogs").eqNullSafe(F.col("header_cogs"))
    )
    return j.where(bad).select("order_id", "header_items", "line_count", "header_price",
                               "line_price", "header_cogs", "line_cogs")


def orphan_summary(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row: orphan_rows and orphan_values of one reference (zero when clean).

    Rows are counted per value first, so a value that many rows refer to is
    one row in the join.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_rows"))
    o = missing_parents(values, column, parent, key)
    return o.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"),
                 F.count(F.lit(1)).alias("orphan_values"))

