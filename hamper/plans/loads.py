"""Batch runs that move and publish tables: validated reloads, replication,
gated and atomic publication, and the full star-schema build.

Tables are written as new versions into the session's shared warehouse
folder (hamper.sources.warehouse) and published by repointing a catalog
view, so readers see either the previous or the new rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.operators import analyses, checks, marts, staging
from hamper.plans import checks as check_jobs
from hamper.plans.shop import Shop
from hamper.sources import contracts
from hamper.sources.raw import RAW_TABLES, REQUIRED_COLUMNS, require_columns, table_path
from hamper.sources.replicate import replicate
from hamper.sources.warehouse import Warehouse

SOURCE_NS = "shop_source"      # the landed operational tables, registered in place
RAW_NS = "raw"                 # validated raw copies of the declared tables
REPLICA_NS = "replica_raw"     # first replication hop: every table as is
WAREHOUSE_NS = "warehouse_raw"  # second replication hop, upper-cased names
ANALYTICS_NS = "analytics"     # marts and summaries

# The monthly summary as stored on the analytics side: column types.
SUMMARY_STORED_TYPES = {
    "month": "date", "product_name": "string", "total_revenue": "decimal(12,2)",
    "order_count": "int", "avg_order_value": "decimal(10,2)", "total_items_sold": "int",
    "loaded_at": "timestamp_ntz",
}


class LoadFailed(RuntimeError):
    """A load step refused its input; nothing downstream ran."""


def source_namespace(root: str) -> str:
    """Catalog namespace exposing one folder of landed tables."""
    return f"{SOURCE_NS}_{hashlib.sha1(root.encode()).hexdigest()[:10]}"


def register_source(wh: Warehouse, root: str, namespace: str | None = None) -> str:
    """Expose the landed raw tables as a source namespace, without copying."""
    namespace = namespace or source_namespace(root)
    for t in RAW_TABLES:
        wh.register_files(namespace, t, table_path(root, t))
    return namespace


def scan_source_table(spark: SparkSession, root: str) -> DataFrame:
    """shop_orders as landed: every stored row, its own schema, split for parallel
    reading (hamper.sources.jdbc.read_jdbc does the same against a database)."""
    return Shop(spark, root).raw("shop_orders")


# ---------------------------------------------------------------------------
# Validated reload of the three declared raw tables.

def reload_tables(wh: Warehouse, sources: dict[str, DataFrame],
                  namespace: str = RAW_NS) -> list[tuple[str, int, int, bool]]:
    """Gate, check and replace each declared raw table; failing tables keep
    their previous copy. Returns (table, source_rows, violating_rows, loaded).

    The drift gate runs on all tables before any write. Each table's rule
    checks are one aggregate.
    """
    require_columns(sources)
    wh.ensure_namespace(namespace)
    out = []
    for name, contract in contracts.RAW_CONTRACTS.items():
        rows, violating = contracts.count_violating(sources[name], contract)
        loaded = violating == 0
        if loaded:
            wh.replace(contracts.typed(sources[name], contract), namespace, name)
        out.append((name, rows, violating, loaded))
    return out


def reload_validated_tables(spark: SparkSession, root: str) -> DataFrame:
    """Gate, check and replace the three declared raw tables."""
    wh = Warehouse(spark)
    shop = Shop(spark, root)
    rows = reload_tables(wh, {t: shop.raw(t) for t in REQUIRED_COLUMNS})
    return spark.createDataFrame(
        rows, "table_name string, source_rows bigint, violating_rows bigint, loaded boolean")


def stored_summary(summary: DataFrame) -> DataFrame:
    """The summary in its stored types; a value that does not fit fails the job."""
    return summary.select(*[F.col(c).cast(t).alias(c) for c, t in SUMMARY_STORED_TYPES.items()])


def reload_and_summarize(spark: SparkSession, root: str,
                         started_at: dt.datetime | None = None) -> DataFrame:
    """Validated reload, then an atomic rebuild of the monthly summary from the
    fresh raw copies; any refused table stops the run before the summary."""
    started_at = started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    wh = Warehouse(spark)
    wh.ensure_namespace(RAW_NS)
    wh.ensure_namespace(ANALYTICS_NS)
    shop = Shop(spark, root)
    results = reload_tables(wh, {t: shop.raw(t) for t in REQUIRED_COLUMNS})
    refused = [r[0] for r in results if not r[3]]
    if refused:
        raise LoadFailed(f"tables refused by their contract: {', '.join(refused)}; "
                         "monthly_sales_summary keeps its previous rows")
    lines = staging.stg_order_items(wh.read(RAW_NS, "order_items"))
    products = staging.stg_products(wh.read(RAW_NS, "products"))
    summary = stored_summary(marts.monthly_sales_summary(lines, products, started_at))
    written = wh.write_version(summary, ANALYTICS_NS, "monthly_sales_summary")
    dups = checks.duplicate_keys(
        wh.read_version(written).select(F.concat_ws("|", "month", "product_name").alias("k")), "k")
    if dups.limit(1).count():
        raise LoadFailed("monthly_sales_summary would repeat a (month, product_name) key")
    wh.publish(ANALYTICS_NS, "monthly_sales_summary", written)
    return wh.read(ANALYTICS_NS, "monthly_sales_summary")


# ---------------------------------------------------------------------------
# Replication.

def replicate_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    """Copy every landed table into the replica namespace."""
    wh = Warehouse(spark)
    source = register_source(wh, root)
    rows = replicate(wh, source, REPLICA_NS)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def replicate_upper_case(spark: SparkSession, root: str) -> DataFrame:
    """Second hop: the replica copied again with upper-cased names."""
    wh = Warehouse(spark)
    source = register_source(wh, root)
    replicate(wh, source, REPLICA_NS, only=list(RAW_TABLES))
    rows = replicate(wh, REPLICA_NS, WAREHOUSE_NS, upper=True, only=list(RAW_TABLES))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def replica_parity(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every table in the source, replica and warehouse layers."""
    wh = Warehouse(spark)
    source = register_source(wh, root)
    replicate(wh, source, REPLICA_NS, only=list(RAW_TABLES))
    replicate(wh, REPLICA_NS, WAREHOUSE_NS, upper=True, only=list(RAW_TABLES))
    counts = []
    for t in RAW_TABLES:
        for layer, ns, name in (("source", source, t), ("replica", REPLICA_NS, t),
                                ("warehouse", WAREHOUSE_NS, t.upper())):
            # A global count has a row for an empty table too.
            counts.append(wh.read(ns, name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), F.lit(layer).alias("layer"), "row_count"))
    per = check_jobs.union_all(counts)
    src = per.where(F.col("layer") == "source").select(
        "table_name", F.col("row_count").alias("_src"))
    return per.join(src, "table_name").select(
        "table_name", "layer", "row_count", (F.col("row_count") == F.col("_src")).alias("matches"))


def resume_replication(spark: SparkSession, root: str) -> DataFrame:
    """A replication stopped after half the tables and midway through the next
    one, then run again: the target ends equal to an uninterrupted copy."""
    wh = Warehouse(spark)
    source = register_source(wh, root)
    target = f"{REPLICA_NS}_resumed"
    names = wh.tables(source)
    done = names[: len(names) // 2]
    replicate(wh, source, target, only=done)
    # The stop: the next table's new version is written but never published.
    nxt = names[len(done)]
    wh.write_version(wh.read(source, nxt), target, nxt)
    rows = replicate(wh, source, target)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------------------
# Publication of marts.

FACT_GATE_NOT_NULL = ["order_item_id", "order_id", "date_key", "product_id", "primary_product_id",
                      "price_usd", "cogs_usd", "refund_amount_usd", "is_primary_item"]


def fact_gate_failures(fact: DataFrame) -> int:
    """Number of the fact's gate checks with at least one violation."""
    nn = checks.null_counts(fact, FACT_GATE_NOT_NULL).where(F.col("null_rows") > 0)
    results = [
        nn.select(F.col("column_name").alias("check")),
        checks.duplicate_keys(fact, "order_item_id").limit(1).select(F.lit("unique").alias("check")),
        checks.refund_not_negative(fact).limit(1).select(F.lit("refund_not_negative").alias("check")),
        checks.refund_within_price(fact).limit(1).select(F.lit("refund_within_price").alias("check")),
        checks.one_primary_item(fact).limit(1).select(F.lit("one_primary_item").alias("check")),
    ]
    return check_jobs.union_all(results).count()


def publish_gated_fact(wh: Warehouse, fact: DataFrame,
                       namespace: str = ANALYTICS_NS) -> tuple[int, int, bool, int]:
    """Write the candidate fact, check the written files, publish only if clean.

    Returns (candidate_rows, failed_checks, published, visible_rows).
    """
    written = wh.write_version(fact, namespace, "fct_order_items")
    failed = fact_gate_failures(wh.read_version(written))
    if failed == 0:
        wh.publish(namespace, "fct_order_items", written)
    return written.rows, failed, failed == 0, wh.visible_rows(namespace, "fct_order_items")


def publish_gated(spark: SparkSession, root: str) -> DataFrame:
    """Publish the rebuilt fact only when its checks pass on the written files."""
    wh = Warehouse(spark)
    rows, failed, published, visible = publish_gated_fact(wh, Shop(spark, root).fact)
    return spark.createDataFrame(
        [("fct_order_items", rows, failed, published, visible)],
        "table_name string, candidate_rows bigint, failed_checks bigint, published boolean, "
        "visible_rows bigint")


def rebuild_summary(wh: Warehouse, summary: DataFrame, namespace: str = ANALYTICS_NS) -> None:
    """Replace the stored summary atomically; a failed build keeps the old rows."""
    wh.replace(summary, namespace, "monthly_sales_summary_rebuilt")


def rebuild_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the summary twice with one loaded_at; the table holds one run's rows."""
    wh = Warehouse(spark)
    shop = Shop(spark, root)
    for _ in range(2):
        rebuild_summary(wh, shop.summary)
    return wh.read(ANALYTICS_NS, "monthly_sales_summary_rebuilt")


def daily_product_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per-day, per-product aggregate of the fact, stored as a table."""
    wh = Warehouse(spark)
    wh.replace(analyses.daily_product_snapshot(Shop(spark, root).fact), ANALYTICS_NS,
               "daily_product_snapshot")
    return wh.read(ANALYTICS_NS, "daily_product_snapshot")


# ---------------------------------------------------------------------------
# The layered build.

STAGING_VIEWS = ["stg_orders", "stg_order_items", "stg_order_item_refunds", "stg_products",
                 "stg_users", "stg_website_sessions", "stg_website_pageviews", "stg_employees"]
VIEWS = STAGING_VIEWS + ["int_order_items_with_refunds"]
TABLES = ["dim_date", "dim_product", "fct_order_items", "monthly_sales_summary"]

# What each relation reads directly.
UPSTREAM = {
    "stg_orders": ["shop_orders"], "stg_order_items": ["order_items"],
    "stg_order_item_refunds": ["order_item_refunds"], "stg_products": ["products"],
    "stg_users": ["shop_users"], "stg_website_sessions": ["website_sessions"],
    "stg_website_pageviews": ["website_pageviews"], "stg_employees": ["employees"],
    "int_order_items_with_refunds": ["stg_order_items", "stg_order_item_refunds"],
    "dim_date": [], "dim_product": ["stg_products"],
    "fct_order_items": ["int_order_items_with_refunds", "stg_orders"],
    "monthly_sales_summary": ["stg_order_items", "stg_products"],
}


def lineage(name: str) -> set[str]:
    """Every relation and raw table `name` reads, directly or indirectly."""
    seen: set[str] = set()
    todo = list(UPSTREAM.get(name, []))
    while todo:
        n = todo.pop()
        if n not in seen:
            seen.add(n)
            todo.extend(UPSTREAM.get(n, []))
    return seen


def materialize(shop: Shop, wh: Warehouse, namespace: str = ANALYTICS_NS,
                publish: bool = True) -> dict[str, object]:
    """Register the views and write the marts; returns view frames and mart versions.

    Views are session views recomputed from the raw tables on every read;
    marts are stored versions (published unless `publish` is false).
    """
    out: dict[str, object] = {}
    for v in VIEWS:
        df = shop.relation(v)
        df.createOrReplaceTempView(v)
        out[v] = df
    wh.ensure_namespace(namespace)
    for t in TABLES:
        written = wh.write_version(shop.relation(t), namespace, t)
        if publish:
            wh.publish(namespace, t, written)
        out[t] = written
    return out


def materialize_marts(spark: SparkSession, root: str) -> DataFrame:
    """Register the staging views and store the four marts."""
    materialize(Shop(spark, root), Warehouse(spark))
    rows = [(v, "view") for v in VIEWS] + [(t, "table") for t in TABLES]
    return spark.createDataFrame(rows, "relation_name string, materialization string")


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build every relation, run the declared tests on the written marts, and
    publish each mart only when no test fails on it or anything it reads.

    A summary group without orders fails the summary's build; it is then
    neither counted as built nor published.
    """
    wh = Warehouse(spark)
    shop = Shop(spark, root)
    for v in VIEWS:
        shop.relation(v).createOrReplaceTempView(v)
    written = {}
    for t in TABLES:
        try:
            written[t] = wh.write_version(shop.relation(t), ANALYTICS_NS, t)
        except (PySparkException, Py4JJavaError) as e:
            # Only the summary's own guard leaves a mart unbuilt; any other fault fails the job.
            if marts.GROUP_WITHOUT_ORDERS not in str(e):
                raise
    rel = check_jobs.model_relations(shop)
    for t, w in written.items():
        rel[t] = wh.read_version(w)
    results = check_jobs.quality_results(shop, rel).where(~F.col("passed")).groupBy(
        "table_name").agg(F.count(F.lit(1)).alias("n")).collect()
    failing = {r["table_name"]: int(r["n"]) for r in results}
    view_counts = check_jobs.union_all([
        shop.relation(v).agg(F.count(F.lit(1)).alias("n")).select(F.lit(v).alias("name"), "n")
        for v in VIEWS]).collect()
    counts = {r["name"]: int(r["n"]) for r in view_counts}
    for t in TABLES:
        counts[t] = written[t].rows if t in written else rel[t].count()
    rows = []
    for name in VIEWS + TABLES:
        kind = "view" if name in VIEWS else "table"
        failed = failing.get(name, 0)
        if kind == "view":
            published = True
        else:
            upstream_bad = any(failing.get(u, 0) for u in lineage(name))
            published = name in written and failed == 0 and not upstream_bad
            if published:
                wh.publish(ANALYTICS_NS, name, written[name])
        rows.append((name, kind, counts[name], failed, published))
    return spark.createDataFrame(
        rows, "relation_name string, materialization string, row_count bigint, "
              "failed_tests bigint, published boolean")
