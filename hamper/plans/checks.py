"""Jobs that run the shop's declared data tests and integrity reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.operators import checks, marts
from hamper.plans.shop import Shop
from hamper.plans.star import (
    CALENDAR_SQL, FACT_SQL, LINES_WITH_REFUNDS_SQL, STAGED_ORDER_ITEMS_SQL, STAGED_ORDERS_SQL,
)
from hamper.sources import contracts
from hamper.session import work_dir
from hamper.sources.raw import PRIMARY_KEYS, REQUIRED_COLUMNS, drift_report, require_columns

# Not-null tests on raw tables beyond the primary keys.
RAW_NOT_NULL_EXTRA = [
    ("order_item_refunds", "order_item_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("website_pageviews", "website_session_id"),
]

# Raw references, child table and column to parent table and key.
RAW_REFERENCES = [
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("shop_orders", "primary_product_id", "products", "product_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
    ("shop_orders", "user_id", "shop_users", "user_id"),
    ("website_sessions", "user_id", "shop_users", "user_id"),
    ("shop_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raw_not_null_columns() -> dict[str, list[str]]:
    cols: dict[str, list[str]] = {t: [k] for t, k in PRIMARY_KEYS.items()}
    for t, c in RAW_NOT_NULL_EXTRA:
        cols[t].append(c)
    return cols


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw primary-key values stored more than once, with how often."""
    shop = Shop(spark, root)
    return union_all([
        checks.duplicate_keys(shop.raw(t), k).select(F.lit(t).alias("table_name"), "key_value", "n")
        for t, k in PRIMARY_KEYS.items()])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of the tested raw-table columns, one row per column."""
    shop = Shop(spark, root)
    return union_all([
        checks.null_counts(shop.raw(t), cols).select(F.lit(t).alias("table_name"), "column_name",
                                                     "null_rows")
        for t, cols in raw_not_null_columns().items()])


def fact_relationships(fact: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose product, headline product or date has no dimension row."""
    parts = [
        ("product_id", products, "product_id"),
        ("primary_product_id", products, "product_id"),
        ("date_key", calendar, "date_key"),
    ]
    return union_all([
        checks.missing_parents(fact, col, parent, key).select(
            F.lit(col).alias("relationship"), "order_item_id",
            F.col(col).cast("string").alias("missing_value"))
        for col, parent, key in parts])


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose product, headline product or date has no dimension row."""
    shop = Shop(spark, root)
    return fact_relationships(shop.fact, shop.dim_product, shop.dim_date)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Weekend and refund flags outside true/false, with row counts."""
    shop = Shop(spark, root)
    tests = [("dim_date", shop.dim_date, "is_weekend"),
             ("fct_order_items", shop.fact, "has_refund")]
    return union_all([
        checks.unaccepted_values(df, col, [True, False]).select(
            F.lit(t).alias("table_name"), F.lit(col).alias("column_name"), "value", "n")
        for t, df, col in tests])


def check_refund_not_negative(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines whose summed refund is negative."""
    return checks.refund_not_negative(Shop(spark, root).fact)


def check_refund_within_price(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines refunded for more than their price."""
    return checks.refund_within_price(Shop(spark, root).fact)


def check_one_primary_item(spark: SparkSession, root: str) -> DataFrame:
    """Orders in the fact without exactly one primary line."""
    return checks.one_primary_item(Shop(spark, root).fact)


def check_row_count(spark: SparkSession, root: str) -> DataFrame:
    """One row when the fact's row count differs from the staged lines'."""
    shop = Shop(spark, root)
    return checks.row_count_preserved(shop.fact, shop.stg_order_items)


def check_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose header count, price or cost disagrees with their lines."""
    shop = Shop(spark, root)
    return checks.order_totals_mismatch(shop.stg_orders, shop.stg_order_items)


def check_raw_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose reference has no parent row, per relationship."""
    shop = Shop(spark, root)
    return union_all([
        checks.orphan_summary(shop.raw(c), col, shop.raw(p), key).select(
            F.lit(f"{c}.{col}").alias("child"), F.lit(f"{p}.{key}").alias("parent"),
            "orphan_rows", "orphan_values")
        for c, col, p, key in RAW_REFERENCES])


# ---------------------------------------------------------------------------
# The quality report: every declared test, one row each.

MODEL_TESTS = {
    "int_order_items_with_refunds": {
        "unique": ["order_item_id"],
        "not_null": ["order_item_id", "order_id", "product_id", "price_usd", "refund_amount_usd"]},
    "monthly_sales_summary": {
        "not_null": ["month", "product_name", "total_revenue", "order_count"]},
    "dim_date": {
        "unique": ["date_key"],
        "not_null": ["date_key", "full_date", "year", "quarter", "month"],
        "accepted_values": ["is_weekend"]},
    "dim_product": {
        "unique": ["product_id"],
        "not_null": ["product_id", "product_name"]},
    "fct_order_items": {
        "unique": ["order_item_id"],
        "not_null": ["order_item_id", "order_id", "date_key", "product_id", "primary_product_id",
                     "price_usd", "cogs_usd", "refund_amount_usd", "is_primary_item"],
        "relationships": ["date_key", "product_id", "primary_product_id"],
        "accepted_values": ["has_refund"]},
}

SINGULAR_CHECKS = ["check_refund_not_negative", "check_refund_within_price",
                   "check_one_primary_item", "check_row_count"]


def declared_tests() -> dict[str, dict[str, list[str]]]:
    """Every declared test by relation, raw tables first."""
    tests: dict[str, dict[str, list[str]]] = {}
    for t, cols in raw_not_null_columns().items():
        tests[t] = {"unique": [PRIMARY_KEYS[t]], "not_null": cols}
    tests.update(MODEL_TESTS)
    return tests


def _result_rows(table: str, check: str, counts: DataFrame) -> DataFrame:
    """counts has column_name, failures; adds table and check names."""
    return counts.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                         F.col("column_name").cast("string"), F.col("failures").cast("bigint"))


def relation_test_results(name: str, df: DataFrame, tests: dict[str, list[str]],
                          products: DataFrame | None = None,
                          calendar: DataFrame | None = None,
                          singular: bool = False,
                          staged_lines: DataFrame | None = None) -> list[DataFrame]:
    """Failure counts of the declared tests of one relation.

    Every row-level test (not-null, accepted values, relationships, and on
    the fact the two refund rules and the row count) is one count_if in a
    single aggregate over the relation; relationships read a flag from a
    left join with the parent's distinct keys, which are dimension-sized.
    Only key tests need their own grouping.
    """
    parents = {"product_id": (products, "product_id"),
               "primary_product_id": (products, "product_id"),
               "date_key": (calendar, "date_key")}
    rows = df
    preds = []
    for col in tests.get("not_null", []):
        preds.append(("not_null", col, F.col(col).isNull()))
    for col in tests.get("relationships", []):
        parent, key = parents[col]
        flag = f"_has_{col}"
        keys = (parent.select(F.col(key).alias(f"_k_{col}")).where(F.col(f"_k_{col}").isNotNull())
                .distinct().withColumn(flag, F.lit(True)))
        rows = rows.join(keys, rows[col] == keys[f"_k_{col}"], "left")
        preds.append(("relationships", col, F.col(col).isNotNull() & F.col(flag).isNull()))
    for col in tests.get("accepted_values", []):
        preds.append(("accepted_values", col,
                      F.col(col).isNotNull() & ~F.col(col).isin(True, False)))
    if singular:
        preds.append(("check_refund_not_negative", None, F.col("refund_amount_usd") < 0))
        preds.append(("check_refund_within_price", None,
                      F.col("refund_amount_usd") > F.col("price_usd")))
    out = []
    if preds:
        names = [f"_t{i}" for i in range(len(preds))]
        one = rows.agg(*[F.count_if(p).alias(n) for n, (_, _, p) in zip(names, preds)])
        stacked = one.select(F.explode(F.array(*[
            F.struct(F.lit(check).alias("check_name"),
                     F.lit(col).cast("string").alias("column_name"),
                     F.col(n).cast("bigint").alias("failures"))
            for n, (check, col, _) in zip(names, preds)])).alias("_s")).select("_s.*")
        out.append(stacked.select(F.lit(name).alias("table_name"), "check_name", "column_name",
                                  "failures"))
        if singular:
            rc = checks.row_count_preserved(df, staged_lines).agg(
                F.count(F.lit(1)).alias("failures")).select(
                F.lit(None).cast("string").alias("column_name"), "failures")
            out.append(_result_rows(name, "check_row_count", rc))
    for col in tests.get("unique", []):
        u = checks.duplicate_keys(df, col).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(col).alias("column_name"), "failures")
        out.append(_result_rows(name, "unique", u))
    if singular:
        p = checks.one_primary_item(df).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(None).cast("string").alias("column_name"), "failures")
        out.append(_result_rows(name, "check_one_primary_item", p))
    return out


def quality_results(shop: Shop, relations: dict[str, DataFrame]) -> DataFrame:
    """All 58 declared tests over the given relations: failures and passed."""
    parts = []
    for name, tests in declared_tests().items():
        parts += relation_test_results(name, relations[name], tests,
                                       relations["dim_product"], relations["dim_date"],
                                       singular=name == "fct_order_items",
                                       staged_lines=shop.stg_order_items)
    return union_all(parts).withColumn("passed", F.col("failures") == 0)


def model_relations(shop: Shop, summary: DataFrame | None = None) -> dict[str, DataFrame]:
    """Raw tables and models by their published names.

    The summary's not-null tests read the aggregate before its zero-order
    guard, so a bad group is reported as a failure rather than stopping the
    report.
    """
    rel = {t: shop.raw(t) for t in PRIMARY_KEYS}
    rel.update({
        "int_order_items_with_refunds": shop.lines_with_refunds,
        "monthly_sales_summary": summary if summary is not None else marts.monthly_sales_summary(
            shop.stg_order_items, shop.stg_products, shop.loaded_at, guarded=False),
        "dim_date": shop.dim_date,
        "dim_product": shop.dim_product,
        "fct_order_items": shop.fact,
    })
    return rel


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every declared test, one row each. The fact, read by several tests, is
    computed once and checkpointed into the session's checkpoint folder."""
    shop = Shop(spark, root)
    work_dir(spark)
    relations = model_relations(shop)
    relations["fct_order_items"] = relations["fct_order_items"].checkpoint()
    return quality_results(shop, relations)


# ---------------------------------------------------------------------------
# Raw contracts and the drift gate.

def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking the declared raw contract, per table, rule and column."""
    shop = Shop(spark, root)
    return union_all([contracts.contract_violations(shop.raw(t), c)
                      for t, c in contracts.RAW_CONTRACTS.items()])


def contract_conform(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines, or ContractViolation when any line breaks the contract."""
    return contracts.conform(Shop(spark, root).raw("order_items"),
                             contracts.RAW_CONTRACTS["order_items"])


def schema_drift_gate(spark: SparkSession, root: str) -> DataFrame:
    """Missing required columns (none on well-formed tables); raises when any."""
    shop = Shop(spark, root)
    tables = {t: shop.raw(t) for t in REQUIRED_COLUMNS}
    report = drift_report(spark, tables)
    require_columns(tables)
    return report


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables.

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, CAST(COUNT(*) AS BIGINT) AS n "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in PRIMARY_KEYS.items())

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t, cols in raw_not_null_columns().items() for c in cols)

CHECK_RELATIONSHIPS_SQL = f"""
WITH f AS ({FACT_SQL}), c AS ({CALENDAR_SQL})
SELECT 'product_id' AS relationship, order_item_id, CAST(product_id AS VARCHAR) AS missing_value
FROM f WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'primary_product_id', order_item_id, CAST(primary_product_id AS VARCHAR)
FROM f WHERE primary_product_id IS NOT NULL
  AND primary_product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'date_key', order_item_id, strftime(date_key, '%Y-%m-%d')
FROM f WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM c)"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT 'dim_date' AS table_name, 'is_weekend' AS column_name, CAST(is_weekend AS VARCHAR) AS value,
       CAST(COUNT(*) AS BIGINT) AS n
FROM ({CALENDAR_SQL}) WHERE is_weekend IS NOT NULL AND is_weekend NOT IN (true, false) GROUP BY 3
UNION ALL
SELECT 'fct_order_items', 'has_refund', CAST(has_refund AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM ({FACT_SQL}) WHERE has_refund IS NOT NULL AND has_refund NOT IN (true, false) GROUP BY 3"""

CHECK_REFUND_NOT_NEGATIVE_SQL = f"""
SELECT order_item_id, refund_amount_usd FROM ({FACT_SQL}) WHERE refund_amount_usd < 0"""

CHECK_REFUND_WITHIN_PRICE_SQL = f"""
SELECT order_item_id, price_usd, refund_amount_usd FROM ({FACT_SQL})
WHERE refund_amount_usd > price_usd"""

CHECK_ONE_PRIMARY_ITEM_SQL = f"""
SELECT order_id, CAST(COUNT(*) FILTER (WHERE is_primary_item) AS BIGINT) AS primary_item_count
FROM ({FACT_SQL}) GROUP BY order_id
HAVING COUNT(*) FILTER (WHERE is_primary_item) <> 1"""

CHECK_ROW_COUNT_SQL = f"""
SELECT * FROM (SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM ({FACT_SQL})) AS fct_n,
                      (SELECT CAST(COUNT(*) AS BIGINT) FROM order_items) AS stg_n)
WHERE fct_n <> stg_n"""

CHECK_ORDER_TOTALS_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, items_purchased AS header_items, price_usd AS header_price,
                  cogs_usd AS header_cogs FROM ({STAGED_ORDERS_SQL})),
     l AS (SELECT order_id, CAST(COUNT(*) AS BIGINT) AS line_count,
                  CAST(SUM(price_usd) AS DECIMAL(22,2)) AS line_price,
                  CAST(SUM(cogs_usd) AS DECIMAL(22,2)) AS line_cogs
           FROM ({STAGED_ORDER_ITEMS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT h.order_id, h.header_items, COALESCE(l.line_count, 0) AS line_count, h.header_price,
       l.line_price, h.header_cogs, l.line_cogs
FROM h LEFT JOIN l ON h.order_id = l.order_id
WHERE COALESCE(l.line_count, 0) <> h.header_items
   OR l.line_price IS DISTINCT FROM h.header_price
   OR l.line_cogs IS DISTINCT FROM h.header_cogs"""

CHECK_RAW_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS child, '{p}.{key}' AS parent, CAST(COUNT(*) AS BIGINT) AS orphan_rows, "
    f"CAST(COUNT(DISTINCT {col}) AS BIGINT) AS orphan_values FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {key} FROM {p} WHERE {key} IS NOT NULL)"
    for c, col, p, key in RAW_REFERENCES)

CONTRACT_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'shop_orders' AS table_name, 'not_null' AS rule, c AS column_name, n FROM (
    SELECT 'order_id' AS c, COUNT(*) FILTER (WHERE order_id IS NULL) AS n FROM shop_orders
    UNION ALL SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM shop_orders
    UNION ALL SELECT 'items_purchased', COUNT(*) FILTER (WHERE items_purchased IS NULL) FROM shop_orders
    UNION ALL SELECT 'price_usd', COUNT(*) FILTER (WHERE price_usd IS NULL) FROM shop_orders
    UNION ALL SELECT 'cogs_usd', COUNT(*) FILTER (WHERE cogs_usd IS NULL) FROM shop_orders)
  UNION ALL
  SELECT 'shop_orders', 'precision', 'price_usd', COUNT(*) FILTER (WHERE abs(round(price_usd, 2)) >= 10000) FROM shop_orders
  UNION ALL
  SELECT 'shop_orders', 'precision', 'cogs_usd', COUNT(*) FILTER (WHERE abs(round(cogs_usd, 2)) >= 10000) FROM shop_orders
  UNION ALL
  SELECT 'shop_orders', 'primary_key', 'order_id', COALESCE(SUM(k), 0) FROM (
    SELECT COUNT(*) AS k FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'order_items', 'not_null', c, n FROM (
    SELECT 'order_item_id' AS c, COUNT(*) FILTER (WHERE order_item_id IS NULL) AS n FROM order_items
    UNION ALL SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM order_items
    UNION ALL SELECT 'is_primary_item', COUNT(*) FILTER (WHERE is_primary_item IS NULL) FROM order_items
    UNION ALL SELECT 'price_usd', COUNT(*) FILTER (WHERE price_usd IS NULL) FROM order_items
    UNION ALL SELECT 'cogs_usd', COUNT(*) FILTER (WHERE cogs_usd IS NULL) FROM order_items)
  UNION ALL
  SELECT 'order_items', 'precision', 'price_usd', COUNT(*) FILTER (WHERE abs(round(price_usd, 2)) >= 10000) FROM order_items
  UNION ALL
  SELECT 'order_items', 'precision', 'cogs_usd', COUNT(*) FILTER (WHERE abs(round(cogs_usd, 2)) >= 10000) FROM order_items
  UNION ALL
  SELECT 'order_items', 'primary_key', 'order_item_id', COALESCE(SUM(k), 0) FROM (
    SELECT COUNT(*) AS k FROM order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'products', 'not_null', c, n FROM (
    SELECT 'product_id' AS c, COUNT(*) FILTER (WHERE product_id IS NULL) AS n FROM products
    UNION ALL SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM products
    UNION ALL SELECT 'product_name', COUNT(*) FILTER (WHERE product_name IS NULL) FROM products)
  UNION ALL
  SELECT 'products', 'max_length', 'product_name', COUNT(*) FILTER (WHERE length(product_name) > 50) FROM products
  UNION ALL
  SELECT 'products', 'primary_key', 'product_id', COALESCE(SUM(k), 0) FROM (
    SELECT COUNT(*) AS k FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1)
) WHERE n > 0"""


def _quality_report_sql() -> str:
    fact = f"({FACT_SQL})"
    rel = {t: t for t in PRIMARY_KEYS}
    rel.update({
        "int_order_items_with_refunds": f"({LINES_WITH_REFUNDS_SQL})",
        "monthly_sales_summary": (
            "(SELECT CAST(date_trunc('month', l.created_at) AS DATE) AS month, p.product_name, "
            "SUM(l.price_usd) AS total_revenue, COUNT(DISTINCT l.order_id) AS order_count "
            f"FROM ({STAGED_ORDER_ITEMS_SQL}) l JOIN products p ON l.product_id = p.product_id "
            "GROUP BY 1, 2)"),
        "dim_date": f"({CALENDAR_SQL})",
        "dim_product": "(SELECT product_id, product_name FROM products)",
        "fct_order_items": fact,
    })
    parents = {"product_id": ("products", "product_id"),
               "primary_product_id": ("products", "product_id"),
               "date_key": (f"({CALENDAR_SQL})", "date_key")}
    parts = []
    for name, tests in declared_tests().items():
        src = rel[name]
        for c in tests.get("not_null", []):
            parts.append(f"SELECT '{name}', 'not_null', '{c}', "
                         f"COUNT(*) FILTER (WHERE {c} IS NULL) FROM {src} x")
        for c in tests.get("unique", []):
            parts.append(f"SELECT '{name}', 'unique', '{c}', COUNT(*) FROM (SELECT {c} FROM {src} x "
                         f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)")
        for c in tests.get("accepted_values", []):
            parts.append(f"SELECT '{name}', 'accepted_values', '{c}', "
                         f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (true, false)) "
                         f"FROM {src} x")
        for c in tests.get("relationships", []):
            ptable, pkey = parents[c]
            parts.append(f"SELECT '{name}', 'relationships', '{c}', COUNT(*) FROM {src} x "
                         f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pkey} FROM {ptable} y)")
    singular = {
        "check_refund_not_negative": CHECK_REFUND_NOT_NEGATIVE_SQL,
        "check_refund_within_price": CHECK_REFUND_WITHIN_PRICE_SQL,
        "check_one_primary_item": CHECK_ONE_PRIMARY_ITEM_SQL,
        "check_row_count": CHECK_ROW_COUNT_SQL,
    }
    for n, q in singular.items():
        parts.append(f"SELECT 'fct_order_items', '{n}', NULL, COUNT(*) FROM ({q})")
    body = "\nUNION ALL\n".join(parts)
    return ("SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures, "
            f"failures = 0 AS passed FROM ({body}) t(table_name, check_name, column_name, failures)")


QUALITY_REPORT_SQL = _quality_report_sql()
