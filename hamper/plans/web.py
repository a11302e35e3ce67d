"""Jobs over sessions, pageviews and customers, with their SQL restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from hamper.functions.web import url_path
from hamper.operators import approx, customers, graph, web
from hamper.plans.shop import Shop


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: pageviews, landing and exit page, duration and bounce."""
    return web.session_summary(Shop(spark, root).raw("website_pageviews"))


def landing_page_bounce(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and bounce rate per landing page path."""
    return web.landing_page_bounce(session_summary(spark, root))


def landing_page_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders, revenue and conversion per landing page path."""
    shop = Shop(spark, root)
    return web.landing_page_conversion(web.session_summary(shop.raw("website_pageviews")),
                                       shop.raw("shop_orders"))


def session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per device by pageview-count and duration band."""
    shop = Shop(spark, root)
    return web.session_length_distribution(web.session_summary(shop.raw("website_pageviews")),
                                           shop.raw("website_sessions"))


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions reaching each of the seven browse-to-buy steps."""
    return web.conversion_funnel(spark, Shop(spark, root).raw("website_pageviews"))


def page_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Direct moves between page paths within sessions."""
    return web.page_transition_counts(Shop(spark, root).raw("website_pageviews"))


def channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders, conversion and revenue per source, campaign and device."""
    shop = Shop(spark, root)
    return web.channel_conversion(shop.raw("website_sessions"), shop.raw("shop_orders"))


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders and revenue per source of each customer's first session."""
    shop = Shop(spark, root)
    return web.first_touch_attribution(shop.raw("website_sessions"), shop.raw("shop_orders"))


def page_rank_site_graph(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of page paths over observed transitions (self-moves left out)."""
    views = Shop(spark, root).raw("website_pageviews")
    nodes = views.select(url_path("pageview_url").alias("node")).distinct()
    edges = (web.page_transition_counts(views)
             .where(F.col("from_path") != F.col("to_path"))
             .select(F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
                     F.col("transitions").cast("double").alias("weight")))
    return graph.page_rank(nodes, edges).select(F.col("node").alias("path"), "rank")


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers active in each month after their first-order month."""
    return customers.customer_cohorts(Shop(spark, root).raw("shop_orders"))


def repeat_customers(spark: SparkSession, root: str) -> DataFrame:
    """New and returning customers and guest orders per month."""
    return customers.repeat_customers(Shop(spark, root).raw("shop_orders"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders, first and last order, revenue and average order value per customer."""
    return customers.customer_lifetime_value(Shop(spark, root).raw("shop_orders"))


def duplicate_accounts_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts sharing one email once case and surrounding blanks are ignored."""
    return customers.duplicate_accounts_by_email(Shop(spark, root).raw("shop_users"))


def approx_monthly_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sessions and signed-in visitors per month (HyperLogLog++)."""
    return approx.monthly_visitors(Shop(spark, root).raw("website_sessions"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Order counts and approximate median, 90th and 99th percentile order value per month."""
    return approx.order_value_quantiles(Shop(spark, root).raw("shop_orders"))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed page paths, counted in one map-side-combined pass."""
    return approx.top_pages(Shop(spark, root).raw("website_pageviews"))


def sample_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% Bernoulli sample of orders."""
    return approx.sample_orders_by_month(Shop(spark, root).raw("shop_orders"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

PATH_SQL = """CASE WHEN length(lower(split_part(pageview_url, '?', 1))) > 1
                    AND ends_with(lower(split_part(pageview_url, '?', 1)), '/')
               THEN left(lower(split_part(pageview_url, '?', 1)),
                         length(lower(split_part(pageview_url, '?', 1))) - 1)
               ELSE lower(split_part(pageview_url, '?', 1)) END"""

SESSION_SUMMARY_SQL = """
WITH v AS (SELECT DISTINCT * FROM website_pageviews),
     r AS (SELECT *, row_number() OVER (PARTITION BY website_session_id
                                        ORDER BY created_at, website_pageview_id) AS a,
                     row_number() OVER (PARTITION BY website_session_id
                                        ORDER BY created_at DESC, website_pageview_id DESC) AS z
           FROM v)
SELECT website_session_id, CAST(COUNT(*) AS BIGINT) AS pageviews,
       MAX(CASE WHEN a = 1 THEN pageview_url END) AS landing_url,
       MAX(CASE WHEN z = 1 THEN pageview_url END) AS exit_url,
       MIN(created_at) AS first_seen, MAX(created_at) AS last_seen,
       CAST(floor(epoch_us(MAX(created_at) - MIN(created_at)) / 1000000) AS BIGINT)
         AS duration_seconds,
       COUNT(*) = 1 AS bounced
FROM r GROUP BY website_session_id"""

LANDING_PAGE_BOUNCE_SQL = f"""
SELECT landing_path, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(*) FILTER (WHERE bounced) AS BIGINT) AS bounced,
       CAST(COUNT(*) FILTER (WHERE bounced) AS DOUBLE) / COUNT(*) AS bounce_rate
FROM (SELECT {PATH_SQL.replace('pageview_url', 'landing_url')} AS landing_path, bounced
      FROM ({SESSION_SUMMARY_SQL}))
GROUP BY landing_path"""

LANDING_PAGE_CONVERSION_SQL = f"""
WITH s AS (SELECT website_session_id, {PATH_SQL.replace('pageview_url', 'landing_url')} AS landing_path
           FROM ({SESSION_SUMMARY_SQL})),
     o AS (SELECT website_session_id, COUNT(*) AS n, SUM(CAST(price_usd AS DECIMAL(12,2))) AS rev
           FROM (SELECT DISTINCT order_id, website_session_id, price_usd FROM shop_orders
                 WHERE website_session_id IS NOT NULL)
           GROUP BY website_session_id)
SELECT s.landing_path, CAST(COUNT(*) AS BIGINT) AS sessions,
       CAST(COUNT(o.n) AS BIGINT) AS ordering_sessions,
       CAST(COALESCE(SUM(o.n), 0) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(o.rev), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(COUNT(o.n) AS DOUBLE) / COUNT(*) AS conversion_rate
FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
GROUP BY s.landing_path"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS (
  SELECT lower(trim(w.device_type)) AS device_type,
         CASE WHEN m.pageviews >= 10 THEN '10+' WHEN m.pageviews >= 5 THEN '5-9'
              WHEN m.pageviews >= 3 THEN '3-4' WHEN m.pageviews >= 2 THEN '2' ELSE '1' END
           AS pageview_band,
         CASE WHEN m.duration_seconds >= 1800 THEN '30 min+'
              WHEN m.duration_seconds >= 600 THEN '10-30 min'
              WHEN m.duration_seconds >= 60 THEN '1-10 min' ELSE 'under 1 min' END AS duration_band
  FROM ({SESSION_SUMMARY_SQL}) m JOIN website_sessions w
    ON m.website_session_id = w.website_session_id),
     g AS (SELECT device_type, pageview_band, duration_band, CAST(COUNT(*) AS BIGINT) AS sessions
           FROM s GROUP BY 1, 2, 3)
SELECT *, CAST(sessions AS DOUBLE) / SUM(sessions) OVER (PARTITION BY device_type)
            AS share_of_device
FROM g"""

CONVERSION_FUNNEL_SQL = f"""
WITH p AS (SELECT website_session_id, {PATH_SQL} AS path FROM website_pageviews),
     s(step_no, step_name) AS (VALUES (1, 'landing'), (2, 'shop'), (3, 'product'), (4, 'cart'),
                                      (5, 'shipping'), (6, 'billing'), (7, 'complete')),
     c AS (
       SELECT s.step_no, s.step_name, (SELECT COUNT(DISTINCT website_session_id) FROM p
          WHERE s.step_no = 1
             OR (s.step_no = 2 AND path = '/shop')
             OR (s.step_no = 3 AND starts_with(path, '/p/'))
             OR (s.step_no = 4 AND path = '/cart')
             OR (s.step_no = 5 AND path = '/shipping')
             OR (s.step_no = 6 AND path = '/billing')
             OR (s.step_no = 7 AND path = '/order-complete')) AS sessions
       FROM s)
SELECT CAST(step_no AS INT) AS step_no, step_name, CAST(sessions AS BIGINT) AS sessions,
       CAST(sessions AS DOUBLE) / (SELECT sessions FROM c WHERE step_no = 1) AS share_of_landing
FROM c"""

PAGE_TRANSITION_COUNTS_SQL = f"""
WITH v AS (SELECT DISTINCT website_pageview_id, website_session_id, created_at,
                  {PATH_SQL} AS path FROM website_pageviews),
     t AS (SELECT website_session_id,
                  lag(path) OVER (PARTITION BY website_session_id
                                  ORDER BY created_at, website_pageview_id) AS from_path,
                  path AS to_path FROM v)
SELECT from_path, to_path, CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM t WHERE from_path IS NOT NULL GROUP BY 1, 2"""

CHANNEL_CONVERSION_SQL = """
WITH s AS (SELECT website_session_id, lower(trim(utm_source)) AS utm_source,
                  lower(trim(utm_campaign)) AS utm_campaign, lower(trim(device_type)) AS device_type
           FROM website_sessions),
     o AS (SELECT DISTINCT order_id, website_session_id,
                  CAST(price_usd AS DECIMAL(12,2)) AS price FROM shop_orders
           WHERE website_session_id IS NOT NULL),
     g AS (SELECT s.utm_source, s.utm_campaign, s.device_type,
                  COUNT(DISTINCT s.website_session_id) AS sessions,
                  COUNT(DISTINCT o.order_id) AS orders,
                  COALESCE(SUM(o.price), 0) AS revenue
           FROM s LEFT JOIN o ON s.website_session_id = o.website_session_id
           GROUP BY 1, 2, 3)
SELECT utm_source, utm_campaign, device_type, CAST(sessions AS BIGINT) AS sessions,
       CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(orders AS DOUBLE) / sessions AS conversion_rate,
       CAST(revenue AS DOUBLE) / sessions AS revenue_per_session
FROM g"""

FIRST_TOUCH_ATTRIBUTION_SQL = """
WITH f AS (SELECT user_id, lower(trim(utm_source)) AS utm_source FROM (
             SELECT *, row_number() OVER (PARTITION BY user_id
                                          ORDER BY created_at, website_session_id) AS rn
             FROM website_sessions WHERE user_id IS NOT NULL) WHERE rn = 1),
     o AS (SELECT DISTINCT order_id, user_id, CAST(price_usd AS DECIMAL(12,2)) AS price
           FROM shop_orders WHERE user_id IS NOT NULL)
SELECT f.utm_source, CAST(COUNT(DISTINCT f.user_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(SUM(o.price) AS DECIMAL(22,2)) AS revenue
FROM f JOIN o ON f.user_id = o.user_id
GROUP BY f.utm_source"""

CUSTOMER_ORDERS_SQL = """
SELECT DISTINCT order_id, user_id, created_at, price_usd,
       CAST(date_trunc('month', created_at) AS DATE) AS month
FROM shop_orders WHERE user_id IS NOT NULL"""

CUSTOMER_COHORTS_SQL = f"""
WITH o AS ({CUSTOMER_ORDERS_SQL}),
     c AS (SELECT user_id, MIN(month) AS cohort_month FROM o GROUP BY user_id),
     sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, o.month) AS INT) AS months_since,
       CAST(sz.cohort_size AS BIGINT) AS cohort_size,
       CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS active_users,
       CAST(COUNT(DISTINCT o.user_id) AS DOUBLE) / sz.cohort_size AS retention
FROM o JOIN c ON o.user_id = c.user_id JOIN sz ON c.cohort_month = sz.cohort_month
GROUP BY 1, 2, sz.cohort_size"""

REPEAT_CUSTOMERS_SQL = f"""
WITH o AS ({CUSTOMER_ORDERS_SQL}),
     f AS (SELECT user_id, MIN(month) AS first_month FROM o GROUP BY user_id),
     g AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
                  COUNT(DISTINCT order_id) AS guest_orders
           FROM shop_orders WHERE user_id IS NULL GROUP BY 1)
SELECT o.month, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT o.user_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT CASE WHEN f.first_month = o.month THEN o.user_id END) AS BIGINT)
         AS new_customers,
       CAST(COUNT(DISTINCT o.user_id)
            - COUNT(DISTINCT CASE WHEN f.first_month = o.month THEN o.user_id END) AS BIGINT)
         AS returning_customers,
       CAST(COALESCE(MAX(g.guest_orders), 0) AS BIGINT) AS guest_orders
FROM o JOIN f ON o.user_id = f.user_id LEFT JOIN g ON o.month = g.month
GROUP BY o.month"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT user_id, orders, first_order_at, last_order_at, revenue,
       CAST(CAST((2 * CAST(revenue * 100 AS BIGINT) + orders) // (2 * orders) AS DECIMAL(22,2))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(22,2)) AS avg_order_value
FROM (SELECT user_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
             MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at,
             CAST(SUM(CAST(price_usd AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
      FROM ({CUSTOMER_ORDERS_SQL}) GROUP BY user_id)"""

DUPLICATE_ACCOUNTS_BY_EMAIL_SQL = """
SELECT email_key, list_sort(list(user_id)) AS user_ids, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT user_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key
      FROM shop_users)
WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING COUNT(*) > 1"""
