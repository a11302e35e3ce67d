"""Merchandising analyses over the star schema and the monthly summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamper.functions.money import TOTAL, month_start, period_start, ratio
from hamper.functions.web import clean_label
from hamper.operators.baskets import subsets


def top_products(fact: DataFrame, products: DataFrame, as_of: dt.date | str,
                 days: int = 90, k: int = 5) -> DataFrame:
    """Top-k product names by net revenue since as_of - days (inclusive).

    Ties and null revenue (last) are broken by name in code-point order. The
    date filter sits on the fact before the join and aggregation; the final
    ordering plans as a top-k (TakeOrderedAndProject) over one row per name.
    """
    since = F.date_sub(F.to_date(F.lit(str(as_of))), days)
    recent = fact.where(F.col("date_key") >= since)
    g = (
        recent.join(products.select("product_id", "product_name"), "product_id", "inner")
        .groupBy("product_name")
        .agg(F.sum("net_revenue_usd").alias("net_revenue"),
             F.count_distinct("order_id").alias("orders"),
             F.count(F.lit(1)).alias("units"))
    )
    return g.orderBy(F.col("net_revenue").desc_nulls_last(), F.col("product_name").asc()).limit(k)


def refund_coverage(lines_with_refunds: DataFrame) -> DataFrame:
    r = F.col("refund_amount_usd")
    return lines_with_refunds.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(r > 0).alias("lines_with_refund"),
        F.sum(r).alias("total_refunded"),
    )


def measure_totals(fact: DataFrame) -> DataFrame:
    """Fact-wide sums and whether net revenue + refunds equals revenue (to a cent)."""
    t = fact.agg(
        F.sum("price_usd").alias("total_revenue"),
        F.sum("gross_profit_usd").alias("total_gross_profit"),
        F.sum("net_revenue_usd").alias("total_net_revenue"),
        F.sum("refund_amount_usd").alias("total_refunds"),
    )
    gap = (F.coalesce("total_net_revenue", F.lit(0)) + F.coalesce("total_refunds", F.lit(0))
           - F.coalesce("total_revenue", F.lit(0)))
    return t.withColumn("balanced", F.abs(gap) <= F.lit(0.01).cast("decimal(3,2)"))


def calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Row count and first and last date of the calendar."""
    return calendar.agg(F.count(F.lit(1)).alias("days"),
                        F.min("date_key").alias("first_date"),
                        F.max("date_key").alias("last_date"))


def latest_monthly_sales(summary: DataFrame, k: int = 10) -> DataFrame:
    return (
        summary.select("month", "product_name", "total_revenue", "order_count",
                       "avg_order_value", "total_items_sold")
        .orderBy(F.col("month").desc(), F.col("product_name").asc())
        .limit(k)
    )


def reconcile_monthly(summary: DataFrame, from_star: DataFrame) -> DataFrame:
    """(month, product_name) groups where the two monthly views disagree.

    Full outer join on the key; a key on one side only, or revenue or order
    counts that differ (null equals null, null differs from a number), is kept.
    """
    s = summary.select("month", "product_name",
                       F.col("total_revenue").alias("summary_revenue"),
                       F.col("order_count").alias("summary_orders"),
                       F.lit(True).alias("_in_s"))
    f = from_star.select("month", "product_name",
                         F.col("total_revenue").alias("star_revenue"),
                         F.col("order_count").alias("star_orders"),
                         F.lit(True).alias("_in_f"))
    j = s.join(f, ["month", "product_name"], "full")
    differs = (
        F.col("_in_s").isNull() | F.col("_in_f").isNull()
        | ~F.col("summary_revenue").eqNullSafe(F.col("star_revenue"))
        | ~F.col("summary_orders").eqNullSafe(F.col("star_orders"))
    )
    return j.where(differs).select("month", "product_name", "summary_revenue",
                                   "summary_orders", "star_revenue", "star_orders")


def product_performance(star_rows: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue, orders, units and distinct customers per period and product.

    `star_rows` are fact lines with a known product and date (see
    hamper.operators.marts.star_rows). Distinct counts are recomputed per
    group, so they do not add up across products or periods.
    """
    return (
        star_rows.groupBy(period_start("date_key", grain).alias("period_start"),
                          "product_id", "product_name")
        .agg(F.sum("price_usd").alias("revenue"),
             F.sum("net_revenue_usd").alias("net_revenue"),
             F.count_distinct("order_id").alias("orders"),
             F.count(F.lit(1)).alias("units"),
             F.count_distinct("user_id").alias("customers"))
        .select("period_start", "product_id", "product_name", "revenue", "net_revenue",
                "orders", "units", "customers")
    )


def product_pairs(fact: DataFrame, min_orders: int = 1) -> DataFrame:
    """Orders containing each unordered pair of distinct products.

    Each order's lines are reduced to its sorted set of products (a
    map-side-combined collect per order, bounded by the catalog size), the
    pairs of that set are generated inside the row, and pairs are counted
    with a map-side-combined aggregate: one shuffle by order and one by
    pair, no self-join, and repeats or a product listed twice count once.
    """
    basket = (fact.where(F.col("product_id").isNotNull())
              .groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))
              .where(F.size("items") >= 2))
    pairs = basket.select(F.explode(subsets(F.col("items"), 2)).alias("_pair"))
    return (
        pairs.groupBy(F.col("_pair")[0].alias("product_a"), F.col("_pair")[1].alias("product_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def cross_sell(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Non-primary lines per headline product and add-on product.

    Aggregation runs first; product names are attached to the small result.
    """
    addons = fact.where(F.col("is_primary_item") == F.lit(False))
    g = addons.groupBy("primary_product_id", F.col("product_id").alias("addon_product_id")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("units"),
        F.sum("price_usd").alias("revenue"),
    )
    head = products.select(F.col("product_id").alias("primary_product_id"),
                           F.col("product_name").alias("primary_product_name"))
    add = products.select(F.col("product_id").alias("addon_product_id"),
                          F.col("product_name").alias("addon_product_name"))
    return (
        g.join(head, "primary_product_id", "left").join(add, "addon_product_id", "left")
        .select("primary_product_id", "primary_product_name", "addon_product_id",
                "addon_product_name", "orders", "units", "revenue")
    )


def product_margins(fact: DataFrame, products: DataFrame) -> DataFrame:
    g = (
        fact.join(products.select("product_id", "product_name"), "product_id", "inner")
        .groupBy("product_id", "product_name")
        .agg(F.sum("price_usd").alias("revenue"),
             F.sum("gross_profit_usd").alias("gross_profit"),
             F.sum("net_revenue_usd").alias("net_revenue"),
             F.sum("net_profit_usd").alias("net_profit"),
             F.sum("refund_amount_usd").alias("refunded"),
             F.count(F.lit(1)).alias("lines"),
             F.count_if(F.col("has_refund")).alias("refunded_lines"))
    )
    return g.withColumns({
        "refund_line_rate": ratio("refunded_lines", "lines"),
        "refund_amount_rate": ratio("refunded", "revenue"),
    })


def product_revenue_trend(summary: DataFrame) -> DataFrame:
    """Month-over-month revenue change per product name.

    The previous month is matched by calendar (an equi-join on the month one
    earlier), so a gap gives null instead of reaching back further.
    """
    cur = summary.select("product_name", "month", F.col("total_revenue").alias("revenue"))
    prev = summary.select("product_name", F.add_months("month", 1).alias("month"),
                          F.col("total_revenue").alias("prev_revenue"))
    j = cur.join(prev, ["product_name", "month"], "left")
    change = F.col("revenue") - F.col("prev_revenue")
    return j.select("product_name", "month", "revenue", "prev_revenue",
                    change.alias("change"), ratio(change, "prev_revenue").alias("change_ratio"))


def revenue_ytd(summary: DataFrame) -> DataFrame:
    """Monthly revenue with its running total within the calendar year."""
    m = summary.groupBy("month").agg(F.sum("total_revenue").cast(TOTAL).alias("revenue"),
                                     F.sum("order_count").alias("orders_upper"))
    w = (Window.partitionBy(F.year("month")).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select("month", "revenue", F.sum("revenue").over(w).cast(TOTAL).alias("ytd_revenue"),
                    "orders_upper")


def weekday_sales_profile(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, orders and units per ISO weekday with each day's revenue share.

    The share's denominator is a window over the (at most seven) aggregated
    rows, never over the fact.
    """
    g = (
        fact.join(calendar.select("date_key", "day_of_week", "day_name", "is_weekend"),
                  "date_key", "inner")
        .groupBy("day_of_week", "day_name", "is_weekend")
        .agg(F.sum("price_usd").alias("revenue"),
             F.count_distinct("order_id").alias("orders"),
             F.count(F.lit(1)).alias("units"))
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return g.withColumn("revenue_share", ratio("revenue", total))


def daily_product_snapshot(fact: DataFrame) -> DataFrame:
    """Per day and product: units, orders, revenue, refunds, net revenue, gross profit."""
    return fact.groupBy("date_key", "product_id").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum("refund_amount_usd").alias("refunds"),
        F.sum("net_revenue_usd").alias("net_revenue"),
        F.sum("gross_profit_usd").alias("gross_profit"),
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    per_order = fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_in_order"),
                                             F.sum("price_usd").alias("_rev"))
    return (
        per_order.groupBy("lines_in_order")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("_rev").alias("revenue"))
        .withColumn("avg_order_revenue", ratio("revenue", "orders"))
    )


def refund_lag_by_product(lines: DataFrame, refunds: DataFrame) -> DataFrame:
    """Refund counts and days from sale to refund per product.

    A line id maps to its smallest product and earliest time; refunds of
    unknown lines drop out at the inner join.
    """
    line = lines.groupBy("order_item_id").agg(F.min("product_id").alias("product_id"),
                                              F.min("created_at").alias("_sold_at"))
    r = refunds.distinct().select("order_item_id", F.col("created_at").alias("_refund_at"))
    j = r.join(line, "order_item_id", "inner")
    lag = F.datediff(F.col("_refund_at").cast("date"), F.col("_sold_at").cast("date"))
    return j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_distinct("order_item_id").alias("refunded_lines"),
        F.avg(lag).cast("double").alias("avg_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def refund_rate_by_channel(fact: DataFrame, orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Refund rates of order lines per marketing source and device of the
    order's session (labels trimmed and lower-cased; null is its own group).

    Lines of orders without a known session are left out. Orders are reduced
    to one row each and joined to sessions first, so the fact joins a table
    of one row per order.
    """
    order_channel = (
        orders.where(F.col("website_session_id").isNotNull()).dropDuplicates(["order_id"])
        .select("order_id", "website_session_id")
        .join(sessions.select("website_session_id",
                              clean_label("utm_source").alias("utm_source"),
                              clean_label("device_type").alias("device_type")),
              "website_session_id")
        .select("order_id", "utm_source", "device_type")
    )
    per_line = fact.select("order_id", "price_usd", "refund_amount_usd", "has_refund").join(
        order_channel, "order_id")
    g = per_line.groupBy("utm_source", "device_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("has_refund").alias("refunded_lines"),
        F.sum("price_usd").alias("revenue"),
        F.sum("refund_amount_usd").alias("refunded"),
    )
    return g.withColumns({
        "refund_line_rate": ratio("refunded_lines", "lines"),
        "refund_amount_rate": ratio("refunded", "revenue"),
    })


def monthly_refunds(refunds: DataFrame, lines: DataFrame) -> DataFrame:
    """Refunds issued per calendar month of the refund: count, lines, amount,
    and how many refer to a line that exists. Repeated refund rows count once."""
    known = lines.select("order_item_id").where(F.col("order_item_id").isNotNull()).distinct()
    r = refunds.distinct().join(known.withColumn("_known", F.lit(True)), "order_item_id", "left")
    return r.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("refunds"),
        F.count_distinct("order_item_id").alias("refunded_lines"),
        F.sum(F.col("refund_amount_usd").cast("decimal(12,2)")).cast(TOTAL).alias("amount"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("refunds_of_known_lines"),
    )
