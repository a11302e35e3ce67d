"""Streaming jobs over the landed table files.

Each job streams one table's file(s) with the table's own schema and keeps
its checkpoint, state and result under the session's shared work folder, in
a folder named for the job and the source, so running a job again over the
same source resumes it instead of starting over. A file that was replaced
since counts as a new arrival.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from hamper.plans.shop import Shop
from hamper.plans.web import PATH_SQL
from hamper.session import state_dir
from hamper.sources.raw import table_path
from hamper.streaming import carts, jobs
from hamper.streaming.arrivals import land


def stream_paths(spark: SparkSession, name: str, root: str) -> jobs.StreamPaths:
    tag = hashlib.sha1(root.encode()).hexdigest()[:10]
    return jobs.StreamPaths(f"{state_dir(spark)}/streams/{name}-{tag}")


def stream_source(spark: SparkSession, name: str, root: str, table: str) -> str:
    """What has been delivered of a table so far, replaced files included, for the stream of that name to follow."""
    return land(spark, table_path(root, table), f"{stream_paths(spark, name, root).base}/arrivals-{table}")


def _schema(spark: SparkSession, root: str, table: str):
    return Shop(spark, root).raw(table).schema


def stream_ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Land arriving order lines once each, exact repeats collapsed."""
    return jobs.ingest_order_lines(spark, stream_source(spark, "ingest_order_lines", root, "order_items"),
                                   _schema(spark, root, "order_items"),
                                   stream_paths(spark, "ingest_order_lines", root))


def stream_orders_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Keep one row per order current from the order stream."""
    return jobs.upsert_orders(spark, stream_source(spark, "orders_upsert", root, "shop_orders"),
                              _schema(spark, root, "shop_orders"),
                              stream_paths(spark, "orders_upsert", root))


def stream_hourly_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pageviews and sessions per path, kept current from the pageview stream."""
    return jobs.hourly_pageviews(spark, stream_source(spark, "hourly_pageviews", root, "website_pageviews"),
                                 _schema(spark, root, "website_pageviews"),
                                 stream_paths(spark, "hourly_pageviews", root))


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct lines, orders and revenue, kept current from the line stream."""
    return jobs.daily_revenue(spark, stream_source(spark, "daily_revenue", root, "order_items"),
                              _schema(spark, root, "order_items"),
                              stream_paths(spark, "daily_revenue", root))


def stream_refund_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per line at the refund that exceeds its price."""
    return jobs.refund_alerts(spark, stream_source(spark, "refund_alerts", root, "order_item_refunds"),
                              _schema(spark, root, "order_item_refunds"),
                              Shop(spark, root).raw("order_items"),
                              stream_paths(spark, "refund_alerts", root))


def stream_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits split at 30 idle minutes, kept current from the pageview stream."""
    return jobs.visit_sessions(spark, stream_source(spark, "visit_sessions", root, "website_pageviews"),
                               _schema(spark, root, "website_pageviews"),
                               stream_paths(spark, "visit_sessions", root))


def stream_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """Carts left without an order, kept current from the pageview and order streams."""
    streams = [jobs.arriving(spark, stream_source(spark, "abandoned_carts", root, t), _schema(spark, root, t))
               for t in ("website_pageviews", "shop_orders")]
    paths = stream_paths(spark, "abandoned_carts", root)
    carts.follow_carts(*streams, paths)
    return carts.abandoned_carts(spark, paths, Shop(spark, root).raw("website_sessions"))


# ---------------------------------------------------------------------------
# The same final results in plain SQL over the raw tables.

STREAM_INGEST_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_items"

STREAM_ORDERS_UPSERT_SQL = "SELECT DISTINCT * FROM shop_orders"

STREAM_HOURLY_PAGEVIEWS_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, path,
       CAST(COUNT(DISTINCT website_pageview_id) AS BIGINT) AS pageviews,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM (SELECT *, CASE WHEN length(lower(split_part(pageview_url, '?', 1))) > 1
                      AND ends_with(lower(split_part(pageview_url, '?', 1)), '/')
                 THEN left(lower(split_part(pageview_url, '?', 1)),
                           length(lower(split_part(pageview_url, '?', 1))) - 1)
                 ELSE lower(split_part(pageview_url, '?', 1)) END AS path
      FROM website_pageviews)
GROUP BY 1, 2"""

STREAM_DAILY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS sale_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(CAST(price_usd AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
FROM (SELECT DISTINCT * FROM order_items)
GROUP BY 1"""

STREAM_REFUND_ALERTS_SQL = """
WITH p AS (SELECT order_item_id, CAST(MAX(price_usd) AS DECIMAL(12,2)) AS price_usd
           FROM order_items WHERE price_usd IS NOT NULL GROUP BY order_item_id),
     r AS (SELECT DISTINCT order_item_refund_id, order_item_id, created_at,
                  CAST(refund_amount_usd AS DECIMAL(12,2)) AS amount
           FROM order_item_refunds WHERE refund_amount_usd IS NOT NULL),
     s AS (SELECT r.*, p.price_usd,
                  SUM(amount) OVER (PARTITION BY r.order_item_id
                                    ORDER BY created_at, order_item_refund_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
                  SUM(amount) OVER (PARTITION BY r.order_item_id) AS total
           FROM r JOIN p ON r.order_item_id = p.order_item_id),
     f AS (SELECT *, row_number() OVER (PARTITION BY order_item_id
                                        ORDER BY created_at, order_item_refund_id) AS rn
           FROM s WHERE run > price_usd)
SELECT order_item_id, price_usd, order_item_refund_id AS alert_refund_id, created_at AS alert_at,
       CAST(run AS DECIMAL(22,2)) AS refunded_at_alert, CAST(total AS DECIMAL(22,2)) AS total_refunded
FROM f WHERE rn = 1"""

STREAM_VISIT_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at FROM website_pageviews),
     g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                            OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE
                          THEN 1 ELSE 0 END AS start
           FROM v WINDOW w AS (PARTITION BY website_session_id
                               ORDER BY created_at, website_pageview_id)),
     n AS (SELECT *, SUM(start) OVER (PARTITION BY website_session_id
                                      ORDER BY created_at, website_pageview_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
           FROM g)
SELECT website_session_id, MIN(created_at) AS visit_start, MAX(created_at) AS visit_end,
       CAST(COUNT(*) AS BIGINT) AS pageviews
FROM n GROUP BY website_session_id, visit"""


STREAM_ABANDONED_CARTS_SQL = f"""
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at, {PATH_SQL} AS path FROM website_pageviews),
     c AS (SELECT website_session_id, MIN(created_at) FILTER (path = '/cart') AS cart_at FROM v GROUP BY 1
           HAVING COUNT(*) FILTER (path = '/cart') > 0 AND COUNT(*) FILTER (path = '/order-complete') = 0),
     p AS (SELECT c.website_session_id, arg_max(v.path, (v.created_at, v.website_pageview_id)) AS product_path
           FROM c JOIN v ON c.website_session_id = v.website_session_id
           WHERE v.created_at <= c.cart_at AND starts_with(v.path, '/p/') GROUP BY 1)
SELECT c.website_session_id, c.cart_at, s.user_id, p.product_path
FROM c LEFT JOIN website_sessions s ON c.website_session_id = s.website_session_id
LEFT JOIN p ON c.website_session_id = p.website_session_id
WHERE c.website_session_id NOT IN (SELECT website_session_id FROM shop_orders WHERE website_session_id IS NOT NULL)"""
