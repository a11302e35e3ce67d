"""The star schema: refund-aware lines, calendar, product dimension, order-line
fact, star join and the monthly sales summary.

Inputs are staged relations (see hamper.operators.staging).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.money import MONEY, month_start, money_ratio

CALENDAR_START = "2010-01-01"
CALENDAR_DAYS = 11000


def order_items_with_refunds(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Staged lines with the sum of their staged refunds; 0.00 when none.

    Refunds are summed per order_item_id before the join, so a line with two
    refunds stays one row (no fan-out) and the aggregate shuffles one partial
    sum per key and map task. Refunds of unknown lines drop out at the left
    join; every line row sharing an id gets the same total.
    """
    totals = (
        refunds.where(F.col("order_item_id").isNotNull())
        .groupBy("order_item_id")
        .agg(F.sum("refund_amount_usd").alias("_refund_total"))
    )
    return lines.join(totals, "order_item_id", "left").select(
        "order_item_id", "order_id", "product_id", "is_primary_item",
        "price_usd", "cogs_usd",
        F.coalesce(F.col("_refund_total"), F.lit(0)).cast(MONEY).alias("refund_amount_usd"),
        "created_at",
    )


def date_spine(spark: SparkSession, start: str = CALENDAR_START,
               days: int = CALENDAR_DAYS) -> DataFrame:
    """`days` consecutive dates from `start`, one row each (column full_date)."""
    return spark.range(days).select(
        F.date_add(F.to_date(F.lit(start)), F.col("id").cast("int")).alias("full_date"))


def dim_date(spark: SparkSession, start: str = CALENDAR_START,
             days: int = CALENDAR_DAYS) -> DataFrame:
    """Calendar dimension keyed by the date itself.

    day_of_week is ISO (Monday 1 ... Sunday 7); month and day names are the
    three-letter English forms ('Jan', 'Mon').
    """
    d = F.col("full_date")
    iso_dow = F.weekday(d) + 1
    return date_spine(spark, start, days).select(
        d.alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.monthname(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        iso_dow.alias("day_of_week"),
        F.dayname(d).alias("day_name"),
        iso_dow.isin(6, 7).alias("is_weekend"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Current product attributes (type 1, no history)."""
    return products.select(
        "product_id", "product_name", "product_description",
        F.col("created_at").alias("product_created_at"),
    )


def line_measures(price: Column, cogs: Column, refund: Column) -> list[Column]:
    """Exact profit and net revenue measures; never clamped at zero."""
    return [
        (price - cogs).cast(MONEY).alias("gross_profit_usd"),
        (price - refund).cast(MONEY).alias("net_revenue_usd"),
        (price - cogs - refund).cast(MONEY).alias("net_profit_usd"),
        (refund > 0).alias("has_refund"),
    ]


FACT_COLUMNS = [
    "order_item_id", "order_id", "user_id", "date_key", "product_id",
    "primary_product_id", "price_usd", "cogs_usd", "refund_amount_usd",
    "is_primary_item", "gross_profit_usd", "net_revenue_usd", "net_profit_usd",
    "has_refund", "created_at",
]


def fct_order_items(lines_with_refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order line and matching order row (inner join on order_id).

    Lines with a null or unknown order drop out; products are not joined, so
    unknown products stay. date_key is the line's own date.
    """
    context = orders.select("order_id", "user_id", "primary_product_id")
    j = lines_with_refunds.join(context, "order_id", "inner")
    return j.select(
        "order_item_id", "order_id", "user_id",
        F.col("created_at").cast("date").alias("date_key"),
        "product_id", "primary_product_id", "price_usd", "cogs_usd",
        "refund_amount_usd", "is_primary_item",
        *line_measures(F.col("price_usd"), F.col("cogs_usd"), F.col("refund_amount_usd")),
        "created_at",
    )


def star_rows(fact: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every fact column plus calendar attributes and both product roles.

    Lines whose product or date has no dimension row drop out; an unknown or
    null headline product leaves primary_product_name null. Both dimensions
    are small, so adaptive execution broadcasts them once their measured
    size is below the broadcast threshold, and the fact is never shuffled.
    """
    line_product = products.select("product_id", "product_name")
    headline = products.select(F.col("product_id").alias("primary_product_id"),
                               F.col("product_name").alias("primary_product_name"))
    cal = calendar.select("date_key", "year", "month", "is_weekend")
    return (
        fact.join(line_product, "product_id", "inner")
        .join(cal, "date_key", "inner")
        .join(headline, "primary_product_id", "left")
    )


STAR_COLUMNS = [
    "order_item_id", "order_id", "date_key", "year", "month", "is_weekend",
    "product_id", "product_name", "primary_product_id", "primary_product_name",
    "price_usd", "net_revenue_usd",
]


def star_join(fact: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact lines joined to the calendar and to the product in both roles."""
    return star_rows(fact, products, calendar).select(*STAR_COLUMNS)


#: What the summary's error says when a group would divide by zero.
GROUP_WITHOUT_ORDERS = "monthly summary group without any order_id"


def monthly_sales_summary(lines: DataFrame, products: DataFrame,
                          loaded_at: dt.datetime | str, guarded: bool = True) -> DataFrame:
    """Revenue, distinct orders, average order value and units per month and
    product name, from staged lines (never from the fact).

    Products sharing a name merge. A group whose lines all lack an order_id
    would divide by zero; the job then fails rather than publish a wrong row
    (unguarded, such a group gets a null average, for data tests to report).
    The distinct count is planned as a two-level aggregate, so a product with
    a third of all lines is spread over tasks by order_id first.
    """
    j = lines.join(products.select("product_id", "product_name"), "product_id", "inner")
    g = j.groupBy(month_start("created_at").alias("month"), "product_name").agg(
        F.sum("price_usd").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("total_items_sold"),
    )
    # A filter, unlike a projection, is never pruned away by a consumer that
    # does not read avg_order_value, so the guard holds for every reader.
    guard = F.when(F.col("order_count") > 0, F.lit(True)).otherwise(
        F.raise_error(F.lit(GROUP_WITHOUT_ORDERS)))
    if guarded:
        g = g.where(guard)
    return g.select(
        "month", "product_name", "total_revenue", "order_count",
        F.when(F.col("order_count") > 0, money_ratio("total_revenue", "order_count"))
        .alias("avg_order_value"),
        "total_items_sold",
        stamp(loaded_at).alias("loaded_at"),
    )


def stamp(value: dt.datetime | str) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), independent of time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def monthly_sales_from_star(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly gross revenue and distinct orders per product name, from the fact."""
    return (
        fact.join(products.select("product_id", "product_name"), "product_id", "inner")
        .groupBy(month_start("date_key").alias("month"), "product_name")
        .agg(F.sum("price_usd").alias("total_revenue"),
             F.count_distinct("order_id").alias("order_count"))
    )
