"""Small hand-built tables with known answers: the original golden summary and
an edge case set in which every data test has a planted violation."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from hamper.operators import analyses, checks, marts, staging

LINES = ("order_item_id long, created_at string, order_id long, product_id long, "
         "is_primary_item smallint, price_usd double, cogs_usd double")
PRODUCTS = "product_id long, created_at string, product_name string, description string"
ORDERS = ("order_id long, created_at string, website_session_id long, user_id long, "
          "primary_product_id long, items_purchased smallint, price_usd double, cogs_usd double")
REFUNDS = "order_item_refund_id long, created_at string, order_item_id long, refund_amount_usd double"


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz"))


@pytest.fixture(scope="module")
def golden(spark):
    products = _frame(spark, [(1, "2023-03-19 00:00:00", "The Original Gift Basket", None),
                              (2, "2024-01-06 00:00:00", "The Valentine's Gift Basket", None)],
                      PRODUCTS)
    lines = _frame(spark, [(1, "2024-01-15 10:00:00", 1, 1, 1, 49.99, 20.00),
                           (2, "2024-01-20 11:00:00", 2, 2, 1, 64.99, 25.00),
                           (3, "2024-02-10 09:00:00", 3, 1, 1, 49.99, 20.00)], LINES)
    return lines, products


def test_golden_summary(spark, golden):
    lines, products = golden
    out = marts.monthly_sales_summary(staging.stg_order_items(lines), staging.stg_products(products),
                                      "2024-03-01 00:00:00")
    rows = sorted((r.month, r.product_name, r.total_revenue, r.order_count, r.avg_order_value,
                   r.total_items_sold) for r in out.collect())
    assert rows == [
        (dt.date(2024, 1, 1), "The Original Gift Basket", D("49.99"), 1, D("49.99"), 1),
        (dt.date(2024, 1, 1), "The Valentine's Gift Basket", D("64.99"), 1, D("64.99"), 1),
        (dt.date(2024, 2, 1), "The Original Gift Basket", D("49.99"), 1, D("49.99"), 1),
    ]
    assert {r.loaded_at for r in out.collect()} == {dt.datetime(2024, 3, 1)}


@pytest.fixture(scope="module")
def edge(spark):
    products = _frame(spark, [(1, "2020-01-01 00:00:00", "Alpha", None),
                              (2, "2020-01-01 00:00:00", "Beta", None),
                              (3, "2020-01-01 00:00:00", "Beta", None)], PRODUCTS)
    orders = _frame(spark, [(10, "2024-01-31 23:59:59", None, 100, 1, 3, 130.0, 50.0),
                            (11, "2024-01-10 00:00:00", None, 100, 2, 1, 1.0, 0.4),
                            (12, "2024-01-12 00:00:00", None, None, None, 1, 1.01, 0.4),
                            (13, "2009-12-31 00:00:00", None, 101, 1, 2, 55.0, 22.0),
                            (14, "2024-01-05 00:00:00", None, 102, 1, 0, 0.0, 0.0)], ORDERS)
    lines = _frame(spark, [
        (1, "2024-01-31 23:59:59", 10, 1, 1, 50.00, 20.00),
        (2, "2024-01-31 23:59:59", 10, 1, 0, 50.00, 20.00),
        (3, "2024-02-01 00:00:00", 10, 2, 0, 30.00, 10.00),
        (4, "2024-01-10 00:00:00", 11, 2, 1, 1.00, 0.40),
        (5, "2024-01-12 00:00:00", 12, 3, 0, 1.01, 0.40),
        (6, "2009-12-31 00:00:00", 13, 1, 1, 50.00, 20.00),
        (7, "2009-12-31 00:00:00", 13, 9, 1, 5.00, 2.00),
        (8, "2024-01-05 00:00:00", 99, 1, 1, 50.00, 20.00)], LINES)
    refunds = _frame(spark, [(1, "2024-02-05 00:00:00", 1, 10.00), (2, "2024-02-06 00:00:00", 1, 15.00),
                             (3, "2024-02-07 00:00:00", 3, 31.00), (4, "2024-01-20 00:00:00", 4, -0.50),
                             (5, "2024-02-01 00:00:00", 77, 9.00)], REFUNDS)
    stg_lines = staging.stg_order_items(lines)
    with_refunds = marts.order_items_with_refunds(stg_lines, staging.stg_order_item_refunds(refunds))
    fact = marts.fct_order_items(with_refunds, staging.stg_orders(orders))
    dim_product = marts.dim_product(staging.stg_products(products))
    calendar = marts.dim_date(spark)
    summary = marts.monthly_sales_summary(stg_lines, staging.stg_products(products),
                                          "2024-03-01 00:00:00")
    return dict(fact=fact, stg_lines=stg_lines, products=dim_product, calendar=calendar,
                summary=summary, with_refunds=with_refunds)


def test_edge_fact_measures(edge):
    got = {r.order_item_id: (r.refund_amount_usd, r.gross_profit_usd, r.net_revenue_usd,
                             r.net_profit_usd) for r in edge["fact"].collect()}
    assert got == {
        1: (D("25.00"), D("30.00"), D("25.00"), D("5.00")),
        2: (D("0.00"), D("30.00"), D("50.00"), D("30.00")),
        3: (D("31.00"), D("20.00"), D("-1.00"), D("-11.00")),
        4: (D("-0.50"), D("0.60"), D("1.50"), D("1.10")),
        5: (D("0.00"), D("0.61"), D("1.01"), D("0.61")),
        6: (D("0.00"), D("30.00"), D("50.00"), D("30.00")),
        7: (D("0.00"), D("3.00"), D("5.00"), D("3.00")),
    }
    flags = {r.order_item_id: r.has_refund for r in edge["fact"].collect()}
    assert flags[4] is False and flags[1] is True
    assert edge["with_refunds"].count() == 8


def test_edge_summary(edge):
    rows = sorted((r.month, r.product_name, r.total_revenue, r.order_count, r.avg_order_value,
                   r.total_items_sold) for r in edge["summary"].collect())
    assert rows == [
        (dt.date(2009, 12, 1), "Alpha", D("50.00"), 1, D("50.00"), 1),
        (dt.date(2024, 1, 1), "Alpha", D("150.00"), 2, D("75.00"), 3),
        (dt.date(2024, 1, 1), "Beta", D("2.01"), 2, D("1.01"), 2),
        (dt.date(2024, 2, 1), "Beta", D("30.00"), 1, D("30.00"), 1),
    ]


def test_edge_checks(spark, edge):
    fact, products, calendar = edge["fact"], edge["products"], edge["calendar"]
    assert checks.duplicate_keys(fact, "order_item_id").count() == 0
    assert checks.duplicate_keys(fact.unionByName(fact.where("order_item_id = 2")),
                                 "order_item_id").collect()[0].key_value == 2
    nn = checks.null_counts(fact, ["primary_product_id"]).collect()[0]
    assert nn.null_rows == 1
    assert [r.order_item_id for r in fact.where(F.col("primary_product_id").isNull()).collect()] == [5]
    missing_products = checks.missing_parents(fact, "product_id", products, "product_id")
    assert [r.order_item_id for r in missing_products.collect()] == [7]
    missing_dates = checks.missing_parents(fact, "date_key", calendar, "date_key")
    assert sorted(r.order_item_id for r in missing_dates.collect()) == [6, 7]
    bad = checks.unaccepted_values(fact, "product_id", [1, 2, 3]).collect()
    assert [(r.value, r.n) for r in bad] == [("9", 1)]
    assert [r.order_item_id for r in checks.refund_not_negative(fact).collect()] == [4]
    assert [r.order_item_id for r in checks.refund_within_price(fact).collect()] == [3]
    assert sorted((r.order_id, r.primary_item_count)
                  for r in checks.one_primary_item(fact).collect()) == [(12, 0), (13, 2)]
    assert [tuple(r) for r in checks.row_count_preserved(fact, edge["stg_lines"]).collect()] == [(7, 8)]


def test_edge_reconciliation(edge):
    star = marts.monthly_sales_from_star(edge["fact"], edge["products"])
    rows = [tuple(r) for r in analyses.reconcile_monthly(edge["summary"], star).collect()]
    assert rows == [(dt.date(2024, 1, 1), "Alpha", D("150.00"), 2, D("100.00"), 1)]


def test_edge_top_products_and_pairs(edge):
    top = analyses.top_products(edge["fact"], edge["products"], "2024-02-15", days=90, k=5).collect()
    assert [(r.product_name, r.net_revenue, r.orders, r.units) for r in top] == [
        ("Alpha", D("75.00"), 1, 2), ("Beta", D("1.51"), 3, 3)]
    pairs = [tuple(r) for r in analyses.product_pairs(edge["fact"]).collect()]
    assert sorted(pairs) == [(1, 2, 1), (1, 9, 1)]


def test_calendar(spark):
    cal = marts.dim_date(spark)
    cov = analyses.calendar_coverage(cal).collect()[0]
    assert (cov.days, cov.first_date, cov.last_date) == (11000, dt.date(2010, 1, 1),
                                                          dt.date(2040, 2, 12))
    assert cal.where("is_weekend").count() == 3144
    first = cal.orderBy("date_key").first()
    assert (first.day_name, first.month_name, first.day_of_week, first.quarter) == ("Fri", "Jan", 5, 1)
