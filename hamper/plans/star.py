"""Jobs over the star schema: staging, models and merchandising analyses.

Each job takes a session and the folder holding the raw tables and returns a
lazy DataFrame. The SQL constants restate what a job returns in plain SQL
over the raw tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamper.operators import analyses, marts
from hamper.plans.shop import AS_OF, SUMMARY_LOADED_AT, Shop


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders with money in exact decimals."""
    return Shop(spark, root).stg_orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Staged order lines: boolean primary flag, money in exact decimals."""
    return Shop(spark, root).stg_order_items


def stg_order_item_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Staged refunds with amounts in exact decimals."""
    return Shop(spark, root).stg_order_item_refunds


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Staged products with description renamed."""
    return Shop(spark, root).stg_products


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers without credentials."""
    return Shop(spark, root).stg_users


def stg_website_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Staged sessions with a boolean repeat flag."""
    return Shop(spark, root).stg_website_sessions


def stg_website_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Staged pageviews."""
    return Shop(spark, root).stg_website_pageviews


def stg_employees(spark: SparkSession, root: str) -> DataFrame:
    """Staged employees with salary in exact decimals."""
    return Shop(spark, root).stg_employees


def int_order_items_with_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Staged lines with their summed refunds (0.00 when none)."""
    return Shop(spark, root).lines_with_refunds


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension: current attributes only."""
    return Shop(spark, root).dim_product


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    """The order-line fact with refunds, order context and profit measures."""
    return Shop(spark, root).fact


def monthly_sales_summary(spark: SparkSession, root: str, loaded_at: str = SUMMARY_LOADED_AT) -> DataFrame:
    """Revenue, orders, average order value and units per month and product name."""
    return Shop(spark, root, loaded_at).summary


def star_join(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines with calendar attributes and both product roles."""
    return Shop(spark, root).star_rows.select(*marts.STAR_COLUMNS)


def monthly_sales_from_star(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and orders per product name from the fact."""
    return Shop(spark, root).monthly_from_star


def reconcile_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Month and product groups where the line-based and star-based sales differ."""
    shop = Shop(spark, root)
    return analyses.reconcile_monthly(shop.summary, shop.monthly_from_star)


def latest_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest monthly summary rows."""
    return analyses.latest_monthly_sales(Shop(spark, root).summary)


def product_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change per product name."""
    return analyses.product_revenue_trend(Shop(spark, root).summary)


def revenue_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue with its year-to-date running total."""
    return analyses.revenue_ytd(Shop(spark, root).summary)


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and units per ISO weekday."""
    shop = Shop(spark, root)
    return analyses.weekday_sales_profile(shop.fact, shop.dim_date)


def top_products(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 90, k: int = 5) -> DataFrame:
    """Top product names by net revenue over the trailing days, by default five over 90."""
    shop = Shop(spark, root)
    return analyses.top_products(shop.fact, shop.dim_product, as_of, days, k)


def refund_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Lines, refunded lines and total refunded amount."""
    return analyses.refund_coverage(Shop(spark, root).lines_with_refunds)


def measure_totals(spark: SparkSession, root: str) -> DataFrame:
    """Fact-wide revenue, profit, net revenue and refunds, and whether they balance."""
    return analyses.measure_totals(Shop(spark, root).fact)


def product_performance(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Revenue, orders, units and customers per product and period, by default month."""
    return analyses.product_performance(Shop(spark, root).star_rows, grain)


def product_pairs(spark: SparkSession, root: str, min_orders: int = 1) -> DataFrame:
    """Orders holding each pair of distinct products."""
    return analyses.product_pairs(Shop(spark, root).fact, min_orders)


def cross_sell(spark: SparkSession, root: str) -> DataFrame:
    """Add-on lines per headline product and add-on product."""
    shop = Shop(spark, root)
    return analyses.cross_sell(shop.fact, shop.dim_product)


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    """Profit, net revenue and refund rates per product."""
    shop = Shop(spark, root)
    return analyses.product_margins(shop.fact, shop.dim_product)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    return analyses.basket_size_distribution(Shop(spark, root).fact)


def refund_lag_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Refund counts and days from sale to refund per product."""
    shop = Shop(spark, root)
    return analyses.refund_lag_by_product(shop.raw("order_items"), shop.raw("order_item_refunds"))


def refund_rate_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Refunded share of lines and revenue per source and device."""
    shop = Shop(spark, root)
    return analyses.refund_rate_by_channel(shop.fact, shop.raw("shop_orders"),
                                           shop.raw("website_sessions"))


def monthly_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Refunds issued per calendar month of the refund."""
    shop = Shop(spark, root)
    return analyses.monthly_refunds(shop.raw("order_item_refunds"), shop.raw("order_items"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

STAGED_ORDERS_SQL = """
SELECT order_id, user_id, website_session_id, primary_product_id, items_purchased,
       CAST(price_usd AS DECIMAL(12,2)) AS price_usd,
       CAST(cogs_usd AS DECIMAL(12,2)) AS cogs_usd, created_at
FROM shop_orders"""

STAGED_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, CAST(is_primary_item AS BOOLEAN) AS is_primary_item,
       CAST(price_usd AS DECIMAL(12,2)) AS price_usd,
       CAST(cogs_usd AS DECIMAL(12,2)) AS cogs_usd, created_at
FROM order_items"""

STAGED_REFUNDS_SQL = """
SELECT order_item_refund_id, order_item_id,
       CAST(refund_amount_usd AS DECIMAL(12,2)) AS refund_amount_usd, created_at
FROM order_item_refunds"""

STAGED_PRODUCTS_SQL = """
SELECT product_id, product_name, description AS product_description, created_at FROM products"""

STAGED_USERS_SQL = """
SELECT user_id, first_name, last_name, email, billing_street_address, billing_city,
       billing_state, billing_postal_code, billing_country,
       shipping_street_ddress AS shipping_street_address, shipping_city, shipping_state,
       shipping_postal_code, shipping_country, created_at
FROM shop_users"""

STAGED_SESSIONS_SQL = """
SELECT website_session_id, user_id, CAST(is_repeat_session AS BOOLEAN) AS is_repeat_session,
       utm_source, utm_campaign, utm_content, device_type, http_referer, created_at
FROM website_sessions"""

STAGED_PAGEVIEWS_SQL = """
SELECT website_pageview_id, website_session_id, pageview_url, created_at FROM website_pageviews"""

STAGED_EMPLOYEES_SQL = """
SELECT employee_id, first_name, last_name, department,
       CAST(salary AS DECIMAL(12,2)) AS salary, email
FROM employees"""

LINES_WITH_REFUNDS_SQL = f"""
SELECT l.order_item_id, l.order_id, l.product_id, l.is_primary_item, l.price_usd, l.cogs_usd,
       CAST(COALESCE(r.total, 0) AS DECIMAL(12,2)) AS refund_amount_usd, l.created_at
FROM ({STAGED_ORDER_ITEMS_SQL}) l
LEFT JOIN (SELECT order_item_id, SUM(refund_amount_usd) AS total
           FROM ({STAGED_REFUNDS_SQL}) GROUP BY order_item_id) r
  ON l.order_item_id = r.order_item_id"""

DIM_PRODUCT_SQL = """
SELECT product_id, product_name, description AS product_description,
       created_at AS product_created_at
FROM products"""

CALENDAR_SQL = """
SELECT d AS date_key, d AS full_date, CAST(year(d) AS INT) AS year,
       CAST(quarter(d) AS INT) AS quarter, CAST(month(d) AS INT) AS month,
       strftime(d, '%b') AS month_name, CAST(day(d) AS INT) AS day_of_month,
       CAST(isodow(d) AS INT) AS day_of_week, strftime(d, '%a') AS day_name,
       isodow(d) IN (6, 7) AS is_weekend
FROM (SELECT CAST(DATE '2010-01-01' + CAST(i AS INT) AS DATE) AS d FROM range(11000) t(i))"""

FACT_SQL = f"""
SELECT l.order_item_id, l.order_id, o.user_id, CAST(l.created_at AS DATE) AS date_key,
       l.product_id, o.primary_product_id, l.price_usd, l.cogs_usd, l.refund_amount_usd,
       l.is_primary_item,
       CAST(l.price_usd - l.cogs_usd AS DECIMAL(12,2)) AS gross_profit_usd,
       CAST(l.price_usd - l.refund_amount_usd AS DECIMAL(12,2)) AS net_revenue_usd,
       CAST(l.price_usd - l.cogs_usd - l.refund_amount_usd AS DECIMAL(12,2)) AS net_profit_usd,
       l.refund_amount_usd > 0 AS has_refund, l.created_at
FROM ({LINES_WITH_REFUNDS_SQL}) l
JOIN ({STAGED_ORDERS_SQL}) o ON l.order_id = o.order_id"""

# Average order value in integer cents: round(total / n) with halves up.
MONTHLY_SUMMARY_SQL = f"""
SELECT month, product_name, total_revenue, order_count,
       CAST(CAST((2 * CAST(total_revenue * 100 AS BIGINT) + order_count)
                 // (2 * order_count) AS DECIMAL(22,2)) * CAST(0.01 AS DECIMAL(3,2))
            AS DECIMAL(22,2)) AS avg_order_value,
       total_items_sold, TIMESTAMP '2026-03-01 00:00:00' AS loaded_at
FROM (
  SELECT CAST(date_trunc('month', l.created_at) AS DATE) AS month, p.product_name,
         CAST(SUM(l.price_usd) AS DECIMAL(22,2)) AS total_revenue,
         CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS order_count,
         CAST(COUNT(*) AS BIGINT) AS total_items_sold
  FROM ({STAGED_ORDER_ITEMS_SQL}) l JOIN products p ON l.product_id = p.product_id
  GROUP BY 1, 2)"""

STAR_JOIN_SQL = f"""
SELECT f.order_item_id, f.order_id, f.date_key, c.year, c.month, c.is_weekend, f.product_id,
       p.product_name, f.primary_product_id, h.product_name AS primary_product_name,
       f.price_usd, f.net_revenue_usd
FROM ({FACT_SQL}) f
JOIN products p ON f.product_id = p.product_id
JOIN ({CALENDAR_SQL}) c ON f.date_key = c.date_key
LEFT JOIN products h ON f.primary_product_id = h.product_id"""

MONTHLY_FROM_STAR_SQL = f"""
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS month, p.product_name,
       CAST(SUM(f.price_usd) AS DECIMAL(22,2)) AS total_revenue,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS order_count
FROM ({FACT_SQL}) f JOIN products p ON f.product_id = p.product_id
GROUP BY 1, 2"""

RECONCILE_MONTHLY_SQL = f"""
SELECT COALESCE(s.month, f.month) AS month, COALESCE(s.product_name, f.product_name) AS product_name,
       s.total_revenue AS summary_revenue, s.order_count AS summary_orders,
       f.total_revenue AS star_revenue, f.order_count AS star_orders
FROM ({MONTHLY_SUMMARY_SQL}) s
FULL JOIN ({MONTHLY_FROM_STAR_SQL}) f ON s.month = f.month AND s.product_name = f.product_name
WHERE s.month IS NULL OR f.month IS NULL
   OR s.total_revenue IS DISTINCT FROM f.total_revenue
   OR s.order_count IS DISTINCT FROM f.order_count"""

LATEST_MONTHLY_SALES_SQL = f"""
SELECT month, product_name, total_revenue, order_count, avg_order_value, total_items_sold
FROM ({MONTHLY_SUMMARY_SQL})
ORDER BY month DESC, product_name COLLATE "C" ASC LIMIT 10"""

PRODUCT_REVENUE_TREND_SQL = f"""
WITH s AS ({MONTHLY_SUMMARY_SQL})
SELECT c.product_name, c.month, c.total_revenue AS revenue, p.total_revenue AS prev_revenue,
       CAST(c.total_revenue - p.total_revenue AS DECIMAL(23,2)) AS change,
       CASE WHEN p.total_revenue IS NULL OR p.total_revenue = 0 THEN NULL
            ELSE CAST(c.total_revenue - p.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE)
       END AS change_ratio
FROM s c LEFT JOIN s p
  ON c.product_name = p.product_name
 AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)"""

REVENUE_YTD_SQL = f"""
WITH m AS (SELECT month, CAST(SUM(total_revenue) AS DECIMAL(22,2)) AS revenue,
                  CAST(SUM(order_count) AS BIGINT) AS orders_upper
           FROM ({MONTHLY_SUMMARY_SQL}) GROUP BY month)
SELECT a.month, a.revenue, CAST(SUM(b.revenue) AS DECIMAL(22,2)) AS ytd_revenue, a.orders_upper
FROM m a JOIN m b ON year(a.month) = year(b.month) AND b.month <= a.month
GROUP BY a.month, a.revenue, a.orders_upper"""

WEEKDAY_SALES_PROFILE_SQL = f"""
WITH g AS (
  SELECT c.day_of_week, c.day_name, c.is_weekend,
         CAST(SUM(f.price_usd) AS DECIMAL(22,2)) AS revenue,
         CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS units
  FROM ({FACT_SQL}) f JOIN ({CALENDAR_SQL}) c ON f.date_key = c.date_key
  GROUP BY 1, 2, 3)
SELECT *, CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS revenue_share FROM g"""

TOP_PRODUCTS_SQL = f"""
SELECT p.product_name, CAST(SUM(f.net_revenue_usd) AS DECIMAL(22,2)) AS net_revenue,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS units
FROM ({FACT_SQL}) f JOIN products p ON f.product_id = p.product_id
WHERE f.date_key >= DATE '2026-03-01' - INTERVAL 90 DAY
GROUP BY p.product_name
ORDER BY net_revenue DESC NULLS LAST, p.product_name COLLATE "C" ASC LIMIT 5"""

REFUND_COVERAGE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_lines,
       CAST(COUNT(*) FILTER (WHERE refund_amount_usd > 0) AS BIGINT) AS lines_with_refund,
       CAST(SUM(refund_amount_usd) AS DECIMAL(22,2)) AS total_refunded
FROM ({LINES_WITH_REFUNDS_SQL})"""

MEASURE_TOTALS_SQL = f"""
SELECT *, abs(COALESCE(total_net_revenue, 0) + COALESCE(total_refunds, 0)
              - COALESCE(total_revenue, 0)) <= 0.01 AS balanced
FROM (SELECT CAST(SUM(price_usd) AS DECIMAL(22,2)) AS total_revenue,
             CAST(SUM(gross_profit_usd) AS DECIMAL(22,2)) AS total_gross_profit,
             CAST(SUM(net_revenue_usd) AS DECIMAL(22,2)) AS total_net_revenue,
             CAST(SUM(refund_amount_usd) AS DECIMAL(22,2)) AS total_refunds
      FROM ({FACT_SQL}))"""

PRODUCT_PERFORMANCE_SQL = f"""
SELECT CAST(date_trunc('month', f.date_key) AS DATE) AS period_start, f.product_id, p.product_name,
       CAST(SUM(f.price_usd) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(f.net_revenue_usd) AS DECIMAL(22,2)) AS net_revenue,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT f.user_id) AS BIGINT) AS customers
FROM ({FACT_SQL}) f
JOIN products p ON f.product_id = p.product_id
JOIN ({CALENDAR_SQL}) c ON f.date_key = c.date_key
GROUP BY 1, 2, 3"""

PRODUCT_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({FACT_SQL}) WHERE product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2"""

CROSS_SELL_SQL = f"""
SELECT f.primary_product_id, h.product_name AS primary_product_name,
       f.product_id AS addon_product_id, a.product_name AS addon_product_name,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS units,
       CAST(SUM(f.price_usd) AS DECIMAL(22,2)) AS revenue
FROM ({FACT_SQL}) f
LEFT JOIN products h ON f.primary_product_id = h.product_id
LEFT JOIN products a ON f.product_id = a.product_id
WHERE f.is_primary_item = false
GROUP BY 1, 2, 3, 4"""

PRODUCT_MARGINS_SQL = f"""
SELECT *, CAST(refunded_lines AS DOUBLE) / lines AS refund_line_rate,
       CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL
            ELSE CAST(refunded AS DOUBLE) / CAST(revenue AS DOUBLE) END AS refund_amount_rate
FROM (SELECT f.product_id, p.product_name,
             CAST(SUM(f.price_usd) AS DECIMAL(22,2)) AS revenue,
             CAST(SUM(f.gross_profit_usd) AS DECIMAL(22,2)) AS gross_profit,
             CAST(SUM(f.net_revenue_usd) AS DECIMAL(22,2)) AS net_revenue,
             CAST(SUM(f.net_profit_usd) AS DECIMAL(22,2)) AS net_profit,
             CAST(SUM(f.refund_amount_usd) AS DECIMAL(22,2)) AS refunded,
             CAST(COUNT(*) AS BIGINT) AS lines,
             CAST(COUNT(*) FILTER (WHERE f.has_refund) AS BIGINT) AS refunded_lines
      FROM ({FACT_SQL}) f JOIN products p ON f.product_id = p.product_id
      GROUP BY 1, 2)"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT lines_in_order, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(SUM(rev) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(rev) AS DOUBLE) / COUNT(*) AS avg_order_revenue
FROM (SELECT order_id, CAST(COUNT(*) AS BIGINT) AS lines_in_order, SUM(price_usd) AS rev
      FROM ({FACT_SQL}) GROUP BY order_id)
GROUP BY lines_in_order"""

REFUND_LAG_BY_PRODUCT_SQL = """
WITH l AS (SELECT order_item_id, MIN(product_id) AS product_id, MIN(created_at) AS sold_at
           FROM order_items GROUP BY order_item_id),
     r AS (SELECT DISTINCT * FROM order_item_refunds)
SELECT l.product_id, CAST(COUNT(*) AS BIGINT) AS refunds,
       CAST(COUNT(DISTINCT r.order_item_id) AS BIGINT) AS refunded_lines,
       AVG(date_diff('day', CAST(l.sold_at AS DATE), CAST(r.created_at AS DATE))) AS avg_lag_days,
       CAST(MAX(date_diff('day', CAST(l.sold_at AS DATE), CAST(r.created_at AS DATE))) AS INT)
         AS max_lag_days
FROM r JOIN l ON r.order_item_id = l.order_item_id
GROUP BY l.product_id"""

REFUND_RATE_BY_CHANNEL_SQL = f"""
WITH oc AS (SELECT DISTINCT o.order_id, lower(trim(s.utm_source)) AS utm_source,
                   lower(trim(s.device_type)) AS device_type
            FROM shop_orders o JOIN website_sessions s ON o.website_session_id = s.website_session_id),
     g AS (SELECT oc.utm_source, oc.device_type, COUNT(*) AS lines,
                  COUNT(*) FILTER (WHERE f.has_refund) AS refunded_lines,
                  SUM(f.price_usd) AS revenue, SUM(f.refund_amount_usd) AS refunded
           FROM ({FACT_SQL}) f JOIN oc ON f.order_id = oc.order_id
           GROUP BY 1, 2)
SELECT utm_source, device_type, CAST(lines AS BIGINT) AS lines,
       CAST(refunded_lines AS BIGINT) AS refunded_lines,
       CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(refunded AS DECIMAL(22,2)) AS refunded,
       CAST(refunded_lines AS DOUBLE) / lines AS refund_line_rate,
       CASE WHEN revenue IS NULL OR revenue = 0 THEN NULL
            ELSE CAST(refunded AS DOUBLE) / CAST(revenue AS DOUBLE) END AS refund_amount_rate
FROM g"""

MONTHLY_REFUNDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_item_refunds),
     k AS (SELECT DISTINCT order_item_id FROM order_items WHERE order_item_id IS NOT NULL)
SELECT CAST(date_trunc('month', r.created_at) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS refunds,
       CAST(COUNT(DISTINCT r.order_item_id) AS BIGINT) AS refunded_lines,
       CAST(SUM(CAST(r.refund_amount_usd AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS amount,
       CAST(COUNT(k.order_item_id) AS BIGINT) AS refunds_of_known_lines
FROM r LEFT JOIN k ON r.order_item_id = k.order_item_id
GROUP BY 1"""
