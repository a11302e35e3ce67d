"""Reports for planning: sales history, prices over time, refunds to come, products to discontinue and odd load volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamper.functions.money import TOTAL, month_start


def _months_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one month start to another."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (later, earlier))
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def monthly_units(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line rows per known product and month, with a row for every month since the product's first line.

    The series of all products end with the latest month in which anything was sold.
    """
    sold = lines.select("product_id", month_start("created_at").alias("month"))
    counted = sold.join(products.select("product_id").distinct(), "product_id").groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("units"))
    last = sold.agg(F.max("month")).first()[0]
    first = counted.groupBy("product_id").agg(F.min("month").alias("first"))
    months = first.select("product_id", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(counted, ["product_id", "month"], "left").select("product_id", "month", F.coalesce("units", F.lit(0).cast("long")).alias("units"))


def price_history(lines: DataFrame) -> DataFrame:
    """Periods in which a product kept its price, over staged lines.

    A month's price is the one on most of its lines, the lowest of several. A
    period is a run of months with sales and one price; it goes on over months
    without sales.
    """
    priced = lines.where(F.col("price_usd").isNotNull()).distinct().groupBy(
        "product_id", month_start("created_at").alias("month"), "price_usd").agg(F.count(F.lit(1)).alias("n"))
    months = priced.groupBy("product_id", "month").agg(
        F.max_by("price_usd", F.struct("n", -F.col("price_usd"))).alias("price_usd"), F.sum("n").alias("units"))
    by_month = Window.partitionBy("product_id").orderBy("month")
    new = ~F.col("price_usd").eqNullSafe(F.lag("price_usd").over(by_month))
    periods = months.withColumn("_new", new.cast("int")).withColumn("_period", F.sum("_new").over(by_month)).groupBy(
        "product_id", "_period").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.first("price_usd").alias("price_usd"),
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("months_sold"))
    return periods.select("product_id", "first_month", "last_month", "price_usd",
                          F.lag("price_usd").over(Window.partitionBy("product_id").orderBy("_period")).alias("previous_price"),
                          "units", "months_sold")


def expected_refunds(lines: DataFrame, refunds: DataFrame, as_of: dt.date, ages: int = 3) -> DataFrame:
    """What the refunds of each sale month will come to, from how those of earlier months grew with age.

    lines and refunds are staged rows; as_of is the first day of the last month
    to count. Refunds are taken to be complete `ages` months after the sale. A
    younger month's refunds grow by one factor for each month still to come:
    the growth at that age over all months old enough to show it.
    """
    last = F.lit(as_of)
    sold = lines.groupBy("order_item_id").agg(month_start(F.min("created_at")).alias("sale_month")).where(F.col("sale_month") <= last)
    paid = refunds.where(F.col("refund_amount_usd").isNotNull()).distinct().withColumn("_month", month_start("created_at")).where(
        F.col("_month") <= last)
    by_lag = paid.join(sold, "order_item_id").groupBy("sale_month", F.greatest(_months_between("_month", "sale_month"), F.lit(0)).alias("lag")).agg(
        F.sum("refund_amount_usd").alias("amount"))
    age = _months_between(last, "sale_month")
    # One row: for each age the totals of all months older than it, up to that age and one month later.
    sums = [F.sum(F.when((age > a) & (F.col("lag") <= a + more), F.col("amount"))).alias(f"c{a}_{more}") for a in range(ages) for more in (0, 1)]
    grown = by_lag.agg(*sums).first()
    expected = F.col("refunded").cast("double")
    for a in range(ages):
        before, after = (float(grown[f"c{a}_{more}"] or 0) for more in (0, 1))
        expected = expected * F.when(F.col("age") <= a, F.lit(after / before if before else 1.0)).otherwise(1.0)
    totals = by_lag.groupBy("sale_month").agg(F.sum("amount").alias("refunded"))
    return sold.select("sale_month").distinct().join(totals, "sale_month", "left").select(
        "sale_month", age.alias("age"), F.coalesce("refunded", F.lit(0)).cast(TOTAL).alias("refunded")).withColumn("expected_total", expected)


def discontinuation_review(fact: DataFrame, products: DataFrame, year_start: dt.date, year_end: dt.date) -> DataFrame:
    """Profit of each product beside the year before, the profit it leads to, and the customers who buy nothing else.

    Both days belong to the year; the year before has the same days.
    """
    first, last = F.lit(year_start), F.lit(year_end)
    now = F.col("date_key").between(first, last)
    before = F.col("date_key").between(F.add_months(first, -12), F.add_months(last, -12))
    profit = F.col("net_profit_usd")
    own = fact.where(now | before).groupBy("product_id").agg(
        F.sum(F.when(now, profit)).alias("net_profit"), F.sum(F.when(before, profit)).alias("prev_net_profit"))
    current = fact.where(now)
    led = current.where(F.col("product_id") != F.col("primary_product_id")).groupBy(F.col("primary_product_id").alias("product_id")).agg(
        F.sum(profit).alias("led_profit"))
    # A customer's products are counted without gathering them.
    bought = current.where(F.col("user_id").isNotNull()).select("user_id", "product_id").distinct()
    loyal = bought.groupBy("user_id").agg(F.min("product_id").alias("product_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
    counts = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers")).join(
        loyal.groupBy("product_id").agg(F.count(F.lit(1)).alias("only_customers")), "product_id", "left")
    out = products.select("product_id", "product_name")
    for table in (own, led, counts):
        out = out.join(table, "product_id", "left")
    money = [F.coalesce(c, F.lit(0)).cast(TOTAL).alias(c) for c in ("net_profit", "prev_net_profit", "led_profit")]
    return out.select("product_id", "product_name", *money, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("customers", "only_customers")])


def _median(ordered: str) -> str:
    """SQL for the median of a sorted array."""
    return f"({ordered}[int((size({ordered}) - 1) div 2)] + {ordered}[int(size({ordered}) div 2)]) / 2D"


def volume_alerts(tables: dict[str, DataFrame], last_day: dt.date, days: int = 56, spreads: float = 6.0) -> DataFrame:
    """Days on which a table received far fewer or more rows than on the `days` before.

    The expected number is their median, the spread the median distance from
    it, at least 1. Days without rows count 0. Rows are counted by day first,
    so that the windows hold only days.
    """
    counted = None
    for name, table in tables.items():
        own = table.groupBy(F.col("created_at").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "day", "rows")
        counted = own if counted is None else counted.unionByName(own)
    counted = counted.where(F.col("day") <= F.lit(last_day))
    span = counted.groupBy("table_name").agg(F.min("day").alias("first"))
    calendar = span.select("table_name", F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    filled = calendar.join(counted, ["table_name", "day"], "left").select("table_name", "day", F.coalesce("rows", F.lit(0).cast("long")).alias("row_count"))
    before = Window.partitionBy("table_name").orderBy("day").rowsBetween(-days, -1)
    judged = filled.withColumn("_before", F.sort_array(F.collect_list("row_count").over(before))).where(F.size("_before") == days)
    judged = judged.withColumn("expected", F.expr(_median("_before")))
    judged = judged.withColumn("_away", F.expr("sort_array(transform(_before, n -> abs(n - expected)))"))
    judged = judged.withColumn("spread", F.greatest(F.expr(_median("_away")), F.lit(1.0)))
    gap = F.col("row_count") - F.col("expected")
    return judged.where(F.abs(gap) > spreads * F.col("spread")).select(
        "table_name", "day", "row_count", "expected", "spread", F.when(gap < 0, "low").otherwise("high").alias("direction"))
