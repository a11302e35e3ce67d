import datetime as dt

import pytest
from pyspark.sql import functions as F

from hamper.operators import planning as operators
from hamper.plans import planning
from tests.oracle import assert_same_rows, duck

CASES = {
    "monthly_units_by_product": planning.MONTHLY_UNITS_BY_PRODUCT_SQL,
    "product_price_history": planning.PRODUCT_PRICE_HISTORY_SQL,
    "expected_refunds": planning.EXPECTED_REFUNDS_SQL,
    "discontinuation_review": planning.DISCONTINUATION_REVIEW_SQL,
    "load_volume_alerts": planning.LOAD_VOLUME_ALERTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(planning, name)(spark, root), duck(root), CASES[name])


def lines(spark, rows):
    """Made-up lines (order_item_id, product_id, day, price)."""
    return spark.createDataFrame(rows, "order_item_id long, product_id long, day string, price string").select(
        "order_item_id", "product_id", F.col("day").cast("timestamp_ntz").alias("created_at"), F.col("price").cast("decimal(12,2)").alias("price_usd"))


def test_price_that_returns_starts_a_new_period(spark):
    days = ["2024-01-05", "2024-01-06", "2024-01-07", "2024-02-01", "2024-05-01", "2024-06-01", "2024-07-01", "2024-07-02"]
    prices = ["5", "5", "9", "5", "5", "6", "5", "7"]
    got = operators.price_history(lines(spark, [(i, 1, d, p) for i, (d, p) in enumerate(zip(days, prices))])).orderBy("first_month").collect()
    assert [(r.first_month.month, r.last_month.month, int(r.price_usd), r.previous_price and int(r.previous_price), r.units, r.months_sold)
            for r in got] == [(1, 5, 5, None, 5, 3), (6, 6, 6, 5, 1, 1), (7, 7, 5, 6, 2, 1)]


def test_young_months_grow_like_older_ones(spark):
    # One line a month. Each old month got 10 at once and 10 a month later.
    sold = lines(spark, [(m, 1, f"2024-{m:02d}-03", "50") for m in range(1, 7)])
    refunds = [(m, f"2024-{m:02d}-05", "10") for m in range(1, 7)] + [(m, f"2024-{m + 1:02d}-05", "10") for m in range(1, 6)]
    refunds = spark.createDataFrame(refunds, "order_item_id long, day string, amount string").select(
        "order_item_id", F.col("day").cast("timestamp_ntz").alias("created_at"), F.col("amount").cast("decimal(12,2)").alias("refund_amount_usd"))
    got = {r.age: (float(r.refunded), r.expected_total) for r in operators.expected_refunds(sold, refunds, dt.date(2024, 6, 1)).collect()}
    assert got == {0: (10.0, 20.0)} | {a: (20.0, 20.0) for a in range(1, 6)}


def test_missing_and_doubled_days_are_reported(spark):
    first = dt.date(2024, 1, 1)
    counts = {first + dt.timedelta(i): 20 + i % 3 for i in range(80)}
    counts[first + dt.timedelta(60)] = 0
    counts[first + dt.timedelta(70)] = 45
    rows = [(day,) for day, n in counts.items() for _ in range(n)]
    table = spark.createDataFrame(rows, "created_at date")
    got = operators.volume_alerts({"t": table}, first + dt.timedelta(80)).orderBy("day").collect()
    assert [((r.day - first).days, r.row_count, r.expected, r.spread, r.direction) for r in got] == [
        (60, 0, 21.0, 1.0, "low"), (70, 45, 21.0, 1.0, "high"), (80, 0, 21.0, 1.0, "low")]
