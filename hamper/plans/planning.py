"""Planning reports: sales history, prices, refunds to come, products to discontinue, odd load volumes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hamper.operators import planning
from hamper.plans.shop import Shop
from hamper.plans.star import FACT_SQL, STAGED_ORDER_ITEMS_SQL, STAGED_REFUNDS_SQL

LOADED_TABLES = ["shop_users", "website_sessions", "website_pageviews", "shop_orders", "order_items", "order_item_refunds"]


def monthly_units_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product and month without gaps, the history from which demand is forecast."""
    shop = Shop(spark, root)
    return planning.monthly_units(shop.raw("order_items"), shop.raw("products"))


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each product kept its price, with the units sold in each."""
    return planning.price_history(Shop(spark, root).stg_order_items)


def expected_refunds(spark: SparkSession, root: str, month: str = "2026-02") -> DataFrame:
    """Refunds of each sale month so far, and what they are expected to come to, as known at the end of a month."""
    shop = Shop(spark, root)
    return planning.expected_refunds(shop.stg_order_items, shop.stg_order_item_refunds, dt.date.fromisoformat(f"{month}-01"))


def discontinuation_review(spark: SparkSession, root: str, year_start: str = "2025-03-01", year_end: str = "2026-02-28") -> DataFrame:
    """What each product earns, leads to and is the only reason for, to decide what to discontinue."""
    shop = Shop(spark, root)
    return planning.discontinuation_review(shop.fact, shop.dim_product, dt.date.fromisoformat(year_start), dt.date.fromisoformat(year_end))


def load_volume_alerts(spark: SparkSession, root: str, last_day: str = "2026-02-28") -> DataFrame:
    """Days on which a raw table received unusually few or many rows."""
    shop = Shop(spark, root)
    return planning.volume_alerts({t: shop.raw(t) for t in LOADED_TABLES}, dt.date.fromisoformat(last_day))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

MONTHLY_UNITS_BY_PRODUCT_SQL = """
WITH l AS (SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM order_items),
     k AS (SELECT * FROM l WHERE product_id IN (SELECT product_id FROM products)),
     m AS (SELECT product_id, CAST(unnest(generate_series(MIN(month), (SELECT MAX(month) FROM l), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM k GROUP BY product_id)
SELECT m.product_id, m.month, COUNT(k.month) AS units
FROM m LEFT JOIN k ON m.product_id = k.product_id AND m.month = k.month GROUP BY 1, 2"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH l AS (SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS month, price_usd
           FROM (SELECT DISTINCT * FROM ({STAGED_ORDER_ITEMS_SQL})) WHERE price_usd IS NOT NULL),
     c AS (SELECT *, row_number() OVER (PARTITION BY product_id, month ORDER BY n DESC, price_usd) AS place,
                  SUM(n) OVER (PARTITION BY product_id, month) AS units
           FROM (SELECT product_id, month, price_usd, COUNT(*) AS n FROM l GROUP BY ALL)),
     m AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY month)
                     - row_number() OVER (PARTITION BY product_id, price_usd ORDER BY month) AS run
           FROM c WHERE place = 1),
     p AS (SELECT product_id, MIN(month) AS first_month, MAX(month) AS last_month, price_usd,
                  CAST(SUM(units) AS BIGINT) AS units, COUNT(*) AS months_sold
           FROM m GROUP BY product_id, price_usd, run)
SELECT product_id, first_month, last_month, price_usd,
       lag(price_usd) OVER (PARTITION BY product_id ORDER BY first_month) AS previous_price, units, months_sold
FROM p"""

EXPECTED_REFUNDS_SQL = f"""
WITH s AS (SELECT order_item_id, date_trunc('month', MIN(created_at)) AS sale_month FROM order_items
           GROUP BY 1 HAVING date_trunc('month', MIN(created_at)) <= DATE '2026-02-01'),
     r AS (SELECT s.sale_month, greatest(0, datediff('month', s.sale_month, r.created_at)) AS lag, r.refund_amount_usd AS amount
           FROM (SELECT DISTINCT * FROM ({STAGED_REFUNDS_SQL})) r JOIN s ON r.order_item_id = s.order_item_id
           WHERE r.refund_amount_usd IS NOT NULL AND r.created_at < DATE '2026-03-01'),
     f AS (SELECT a, COALESCE(CAST(SUM(amount) FILTER (lag <= a + 1) AS DOUBLE)
                              / NULLIF(SUM(amount) FILTER (lag <= a), 0), 1) AS grows
           FROM range(3) t(a) LEFT JOIN r ON datediff('month', sale_month, DATE '2026-02-01') >= a + 1 GROUP BY a),
     m AS (SELECT s.sale_month, CAST(datediff('month', s.sale_month, DATE '2026-02-01') AS INT) AS age,
                  COALESCE((SELECT SUM(amount) FROM r WHERE r.sale_month = s.sale_month), 0) AS refunded
           FROM (SELECT DISTINCT sale_month FROM s) s)
SELECT CAST(sale_month AS DATE) AS sale_month, age, CAST(refunded AS DECIMAL(22,2)) AS refunded,
       CAST(refunded AS DOUBLE) * COALESCE((SELECT product(grows) FROM f WHERE a >= age), 1) AS expected_total
FROM m"""

DISCONTINUATION_REVIEW_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_SQL}) WHERE date_key BETWEEN DATE '2024-03-01' AND DATE '2026-02-28'),
     n AS (SELECT * FROM f WHERE date_key >= DATE '2025-03-01')
SELECT p.product_id, p.product_name,
       CAST(COALESCE((SELECT SUM(net_profit_usd) FROM n WHERE n.product_id = p.product_id), 0) AS DECIMAL(22,2)) AS net_profit,
       CAST(COALESCE((SELECT SUM(net_profit_usd) FROM f WHERE f.product_id = p.product_id
                      AND date_key <= DATE '2025-02-28'), 0) AS DECIMAL(22,2)) AS prev_net_profit,
       CAST(COALESCE((SELECT SUM(net_profit_usd) FROM n WHERE n.primary_product_id = p.product_id
                      AND n.product_id <> p.product_id), 0) AS DECIMAL(22,2)) AS led_profit,
       (SELECT COUNT(DISTINCT user_id) FROM n WHERE n.product_id = p.product_id) AS customers,
       (SELECT COUNT(*) FROM (SELECT user_id, MIN(product_id) AS a, MAX(product_id) AS b FROM n
                              WHERE user_id IS NOT NULL GROUP BY user_id) u
        WHERE a = p.product_id AND b = p.product_id) AS only_customers
FROM products p"""

LOAD_VOLUME_ALERTS_SQL = f"""
WITH c AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(created_at AS DATE) AS day FROM {t}" for t in LOADED_TABLES)}),
     d AS (SELECT table_name, CAST(unnest(generate_series(MIN(day), DATE '2026-02-28', INTERVAL 1 DAY)) AS DATE) AS day
           FROM c GROUP BY table_name),
     n AS (SELECT d.table_name, d.day, COUNT(c.day) AS row_count
           FROM d LEFT JOIN c ON d.table_name = c.table_name AND d.day = c.day GROUP BY 1, 2),
     b AS (SELECT a.table_name, a.day, a.row_count, p.row_count AS earlier, COUNT(*) OVER w AS days, median(p.row_count) OVER w AS expected
           FROM n a JOIN n p ON a.table_name = p.table_name AND p.day BETWEEN a.day - 56 AND a.day - 1
           WINDOW w AS (PARTITION BY a.table_name, a.day)),
     s AS (SELECT table_name, day, row_count, expected, greatest(1.0, median(abs(earlier - expected))) AS spread
           FROM b WHERE days = 56 GROUP BY 1, 2, 3, 4)
SELECT table_name, day, row_count, CAST(expected AS DOUBLE) AS expected, CAST(spread AS DOUBLE) AS spread,
       CASE WHEN row_count < expected THEN 'low' ELSE 'high' END AS direction
FROM s WHERE abs(row_count - expected) > 6 * spread"""
