"""Incremental jobs: two-step order-line upsert, line quarantine and fact refresh."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.operators import incremental
from hamper.plans.shop import Shop
from hamper.session import state_dir
from hamper.sources.warehouse import Warehouse

# Lines stored before this time form the first increment; the rest the second.
MERGE_SPLIT = "2025-01-01 00:00:00"
# Rows stored before this time are the fact's history; later rows refresh it.
REFRESH_CUTOFF = "2025-07-01 00:00:00"
LINES_NS = "lines"             # clean and quarantined order lines


def _folder(spark: SparkSession, name: str, root: str) -> str:
    return f"{state_dir(spark)}/{name}-{hashlib.sha1(root.encode()).hexdigest()[:10]}"


def merge_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the lines stored before 2025 and then the rest into a table unique
    by order_item_id, quarantining keys with conflicting rows in an increment;
    the second increment is applied twice to show it changes nothing."""
    lines = Shop(spark, root).raw("order_items")
    base = _folder(spark, "merged_order_lines", root)
    split = F.lit(MERGE_SPLIT).cast("timestamp_ntz")
    a = lines.where(F.col("created_at") < split)
    b = lines.where(~(F.col("created_at") < split) | F.col("created_at").isNull())
    for name, inc in (("A", a), ("B", b), ("B", b)):
        incremental.apply_increment(inc, "order_item_id", f"{base}/target", f"{base}/quarantine", name)
    return incremental.merged_rows(spark, f"{base}/target", lines.schema, "order_item_id")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Publish the clean lines and the quarantined (id, reason) pairs; return the latter."""
    shop, wh = Shop(spark, root), Warehouse(spark)
    lines = shop.raw("order_items")
    rejected = wh.write_version(incremental.line_rejections(lines, shop.raw("shop_orders"), shop.raw("products")),
                                LINES_NS, "quarantined_lines")
    clean = wh.write_version(incremental.clean_lines(lines, wh.read_version(rejected)), LINES_NS, "clean_lines")
    wh.publish(LINES_NS, "quarantined_lines", rejected)
    wh.publish(LINES_NS, "clean_lines", clean)
    return wh.read_version(rejected)


def incremental_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored fact up to date with the landed rows: first with those from
    before mid-2025, then with all, then again with nothing new. A later run
    takes in what has changed since."""
    shop = Shop(spark, root)
    before = F.col("created_at") < F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")
    state = incremental.FactState(spark, _folder(spark, "order_line_fact", root))
    tables = [shop.raw(t) for t in ("order_items", "order_item_refunds", "shop_orders")]
    if not state.applied():
        incremental.refresh_fact(state, *[t.where(before) for t in tables])
    for _ in range(2):
        incremental.refresh_fact(state, *tables)
    return state.fact()


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

MERGE_ORDER_LINES_SQL = """
WITH inc AS (SELECT DISTINCT *, CASE WHEN created_at < TIMESTAMP '2025-01-01' THEN 'A' ELSE 'B' END
                              AS part FROM order_items),
     ok AS (SELECT * FROM inc WHERE (part, order_item_id) IN (
              SELECT part, order_item_id FROM inc GROUP BY 1, 2 HAVING COUNT(*) = 1))
SELECT order_item_id, created_at, order_id, product_id, is_primary_item, price_usd, cogs_usd
FROM ok WHERE part = 'B'
   OR order_item_id NOT IN (SELECT order_item_id FROM ok WHERE part = 'B')"""

QUARANTINE_BAD_LINES_SQL = """
WITH l AS (SELECT * FROM order_items)
SELECT DISTINCT order_item_id, reason FROM (
  SELECT order_item_id, 'null_order_id' AS reason FROM l WHERE order_id IS NULL
  UNION ALL SELECT order_item_id, 'unknown_order' FROM l
    WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
  UNION ALL SELECT order_item_id, 'unknown_product' FROM l
    WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT order_item_id, 'null_price' FROM l WHERE price_usd IS NULL OR cogs_usd IS NULL
  UNION ALL SELECT order_item_id, 'bad_primary_flag' FROM l
    WHERE is_primary_item IS NULL OR is_primary_item NOT IN (0, 1)
  UNION ALL SELECT order_item_id, 'repeated_row' FROM (
    SELECT order_item_id FROM l
    GROUP BY order_item_id, created_at, order_id, product_id, is_primary_item, price_usd, cogs_usd
    HAVING COUNT(*) > 1)
  UNION ALL SELECT order_item_id, 'conflicting_key' FROM (
    SELECT order_item_id FROM (SELECT DISTINCT * FROM l) GROUP BY order_item_id HAVING COUNT(*) > 1))"""
