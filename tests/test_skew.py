"""Hot keys: one session with a third of all pageviews, one order with a third
of all lines. The skew-safe paths must still give exact answers."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from hamper.operators import web
from hamper.plans import star
from hamper.plans import web as web_jobs
from hamper.plans.streams import STREAM_VISIT_SESSIONS_SQL
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def hot_root(spark, tmp_path_factory):
    # Made-up shop data with deliberately hot keys.
    rng = random.Random(11)
    root = str(tmp_path_factory.mktemp("hot"))
    start = dt.datetime(2024, 3, 1)
    pages = ["/home", "/shop", "/p/a-1", "/p/b-2", "/cart", "/billing", "/order-complete", "/Shop/?x=1"]
    views = []
    for i in range(3000):
        session = 7 if i % 3 == 0 else 100 + rng.randrange(400)
        t = start + dt.timedelta(seconds=rng.randrange(0, 3 * 24 * 3600 if session == 7 else 4000))
        views.append((10_000 + i, t, session, rng.choice(pages)))
    views += views[:40]
    spark.createDataFrame(views, "website_pageview_id long, created_at timestamp_ntz, "
                          "website_session_id long, pageview_url string").coalesce(1).write.parquet(
        f"{root}/website_pageviews.parquet")
    lines, orders = [], []
    for o in range(1, 301):
        orders.append((o, start, None, o % 50, 1, 1, 10.0, 4.0))
    for i in range(1500):
        order = 1 if i % 3 == 0 else 2 + rng.randrange(299)
        lines.append((50_000 + i, start + dt.timedelta(hours=rng.randrange(48)), order,
                      1 + rng.randrange(12), int(i % 4 == 0), 10.0 + rng.randrange(30), 4.0))
    spark.createDataFrame(lines, "order_item_id long, created_at timestamp_ntz, order_id long, "
                          "product_id long, is_primary_item smallint, price_usd double, "
                          "cogs_usd double").coalesce(1).write.parquet(f"{root}/order_items.parquet")
    spark.createDataFrame(orders, "order_id long, created_at timestamp_ntz, website_session_id long,"
                          " user_id long, primary_product_id long, items_purchased smallint, "
                          "price_usd double, cogs_usd double").coalesce(1).write.parquet(
        f"{root}/shop_orders.parquet")
    spark.createDataFrame([(1, start, 50_000, 3.0)], "order_item_refund_id long, created_at "
                          "timestamp_ntz, order_item_id long, refund_amount_usd double").write.parquet(
        f"{root}/order_item_refunds.parquet")
    return root


@pytest.fixture(scope="module")
def con(hot_root):
    c = duckdb.connect()
    for t in ("website_pageviews", "order_items", "shop_orders", "order_item_refunds"):
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{hot_root}/{t}.parquet/*.parquet')")
    return c


def test_hot_session_summary_and_transitions(spark, hot_root, con):
    assert_same_rows(web_jobs.session_summary(spark, hot_root), con, web_jobs.SESSION_SUMMARY_SQL)
    assert_same_rows(web_jobs.page_transition_counts(spark, hot_root), con,
                     web_jobs.PAGE_TRANSITION_COUNTS_SQL)


def test_hot_session_visits(spark, hot_root, con):
    views = spark.read.parquet(f"{hot_root}/website_pageviews.parquet")
    assert_same_rows(web.visits(views), con, STREAM_VISIT_SESSIONS_SQL)
    assert views.where(F.col("website_session_id") == 7).count() >= 1000


def test_hot_order_fact_and_pairs(spark, hot_root, con):
    assert_same_rows(star.fct_order_items(spark, hot_root), con, star.FACT_SQL)
    assert_same_rows(star.product_pairs(spark, hot_root), con, star.PRODUCT_PAIRS_SQL)
