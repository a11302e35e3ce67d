"""Streams fed with table files in pieces, stopped and restarted."""

import datetime
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from hamper.plans import streams
from hamper.streaming import carts, jobs
from tests.oracle import assert_same_rows, duck, duck_of

CASES = {
    "stream_ingest_order_lines": streams.STREAM_INGEST_ORDER_LINES_SQL,
    "stream_orders_upsert": streams.STREAM_ORDERS_UPSERT_SQL,
    "stream_hourly_pageviews": streams.STREAM_HOURLY_PAGEVIEWS_SQL,
    "stream_daily_revenue": streams.STREAM_DAILY_REVENUE_SQL,
    "stream_refund_alerts": streams.STREAM_REFUND_ALERTS_SQL,
    "stream_visit_sessions": streams.STREAM_VISIT_SESSIONS_SQL,
    "stream_abandoned_carts": streams.STREAM_ABANDONED_CARTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_final_result_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = getattr(streams, name)(spark, root)
    assert_same_rows(df, duck(root), CASES[name])
    again = getattr(streams, name)(spark, root)
    assert_same_rows(again, duck(root), CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_replaced_table_file_is_read(spark, odd_dir, tmp_path, name):
    """A table file delivered anew under its old name counts as an arrival."""
    tables = ["shop_orders", "order_items", "order_item_refunds", "website_pageviews", "website_sessions"]
    for share in ("< 2", ">= 0"):
        for t in tables:
            full = spark.read.parquet(f"{odd_dir}/{t}.parquet")
            part = str(tmp_path / f"part-{share[0]}-{t}")
            key = "order_item_id" if t == "order_items" else full.columns[0]
            full.where(f"coalesce({key}, 0) % 3 {share}").coalesce(1).write.parquet(part)
            (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
            # The prices of a line are read as a table, so lines stay whole.
            whole = name == "stream_refund_alerts" and t == "order_items"
            source = f"{odd_dir}/{t}.parquet" if whole else os.path.join(part, file)
            shutil.copyfile(source, tmp_path / f"{t}.parquet")
        got = getattr(streams, name)(spark, str(tmp_path))
        got.count()
    assert_same_rows(got, duck_of(str(tmp_path), tables), CASES[name])


def _split(spark, src, out_dir, parts, seed=5):
    """Cut a table into `parts` files in shuffled order, as late arrivals would come."""
    df = spark.read.parquet(src).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}")
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        files.append(path)
    return files


def _feed(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(f, name), target)


@pytest.mark.parametrize("table,name", [
    ("order_items", "stream_ingest_order_lines"),
    ("order_items", "stream_daily_revenue"),
    ("website_pageviews", "stream_visit_sessions"),
    ("order_item_refunds", "stream_refund_alerts"),
])
def test_restart_in_pieces_equals_one_pass(spark, odd_dir, tmp_path, table, name):
    files = _split(spark, f"{odd_dir}/{table}.parquet", str(tmp_path / "pieces"), 6)
    incoming = str(tmp_path / "incoming")
    paths = jobs.StreamPaths(str(tmp_path / "state"))
    schema = spark.read.parquet(f"{odd_dir}/{table}.parquet").schema

    def run():
        if name == "stream_ingest_order_lines":
            return jobs.ingest_order_lines(spark, incoming, schema, paths, files_per_batch=1)
        if name == "stream_daily_revenue":
            return jobs.daily_revenue(spark, incoming, schema, paths, files_per_batch=1)
        if name == "stream_visit_sessions":
            return jobs.visit_sessions(spark, incoming, schema, paths, files_per_batch=2)
        lines = spark.read.parquet(f"{odd_dir}/order_items.parquet")
        return jobs.refund_alerts(spark, incoming, schema, lines, paths, files_per_batch=1)

    _feed(files, incoming, 2)
    run()
    _feed(files, incoming, 4)
    run()
    _feed(files, incoming, 6)
    out = run()
    assert_same_rows(out, duck(odd_dir), CASES[name])


@pytest.mark.parametrize("table,name", [
    ("order_items", "stream_ingest_order_lines"),
    ("shop_orders", "stream_orders_upsert"),
    ("website_pageviews", "stream_hourly_pageviews"),
    ("order_items", "stream_daily_revenue"),
    ("order_item_refunds", "stream_refund_alerts"),
    ("website_pageviews", "stream_visit_sessions"),
])
def test_replayed_batch_changes_nothing(spark, odd_dir, tmp_path, table, name):
    """A micro-batch applied again, as after a failure, leaves the same result."""
    paths = jobs.StreamPaths(str(tmp_path / "state"))
    batch = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    lines = spark.read.parquet(f"{odd_dir}/order_items.parquet")
    schema = batch.schema
    handle, result = {
        "stream_ingest_order_lines": (jobs.ingest_lines_batch(paths), lambda: jobs.ingested_lines(spark, paths, schema)),
        "stream_orders_upsert": (jobs.upsert_batch(paths, "order_id"), lambda: jobs.upserted_rows(spark, paths, schema, "order_id")),
        "stream_hourly_pageviews": (jobs.hourly_pageviews_batch(paths), lambda: jobs.hourly_counts(spark, paths)),
        "stream_daily_revenue": (jobs.daily_revenue_batch(paths), lambda: jobs.revenue_by_day(spark, paths)),
        "stream_refund_alerts": (jobs.refund_alerts_batch(paths, jobs.line_prices(lines)), lambda: jobs.current_alerts(spark, paths)),
        "stream_visit_sessions": (jobs.visits_batch(paths, 30), lambda: jobs.current_visits(spark, paths)),
    }[name]
    for batch_id in (0, 0, 1):
        handle(batch, batch_id)
    assert_same_rows(result(), duck(odd_dir), CASES[name])


def test_order_that_arrives_later_withdraws_a_cart(spark, tmp_path):
    # Made-up session 5: product, cart, and an order that arrives two batches later.
    paths = carts.StreamPaths(str(tmp_path / "state"))
    row = "website_session_id long, at string, website_pageview_id long, path string"
    sessions = spark.createDataFrame([(5, 50)], "website_session_id long, user_id long")
    seen = []
    for batch_id, rows in enumerate([
            [(5, "2024-01-01 10:10:00", 3, "/cart"), (5, "2024-01-01 10:20:00", 4, "/p/late")],
            [(5, "2024-01-01 10:00:00", 1, "/p/first"), (5, "2024-01-01 10:05:00", 2, "/p/second"), (6, "2024-01-01 10:00:00", 9, "/cart")],
            [(5, "2024-01-01 10:02:00", 5, "/cart")],
            [(5, "2024-01-02 00:00:00", None, None)]]):
        batch = spark.createDataFrame(rows, row).withColumn("created_at", F.col("at").cast("timestamp_ntz")).drop("at")
        for _ in range(2):  # replayed, as after a failure
            carts.carts_batch(paths)(batch, batch_id)
        seen.append(sorted((r.website_session_id, r.user_id, r.product_path) for r in carts.abandoned_carts(spark, paths, sessions).collect()))
    assert seen == [[(5, 50, None)], [(5, 50, "/p/second"), (6, None, None)], [(5, 50, "/p/first"), (6, None, None)], [(6, None, None)]]


def test_micro_batches_are_cut_into_small_tasks(spark, tmp_path):
    # Made-up numbers, enough for several tasks of the size asked for here.
    source, seen = str(tmp_path / "in"), []
    spark.range(0, 6_000_000, 1, 1).selectExpr("id", "xxhash64(id) AS number").write.parquet(source)
    before = {name: spark.conf.get(name, None) for name in jobs.PARTS}

    def handle(batch, batch_id):
        rows = jobs.once(batch, "number").withColumn("task", F.spark_partition_id())
        seen.extend(r["count"] for r in rows.groupBy("task").count().collect())

    jobs.run_stream(spark, source, spark.read.parquet(source).schema, jobs.StreamPaths(str(tmp_path / "state")), handle)
    assert sum(seen) == 6_000_000 and max(seen) < 1_000_000
    assert {name: spark.conf.get(name, None) for name in jobs.PARTS} == before


def test_late_hit_moves_a_visit_to_the_month_before(spark, tmp_path):
    # Made-up hits: one just after midnight on 1 March, then a late one from the evening before.
    paths = jobs.StreamPaths(str(tmp_path / "state"))
    for batch_id, row in enumerate([(1, "2024-03-01 00:05:00"), (2, "2024-02-29 23:50:00")]):
        hit = spark.createDataFrame([row], "website_pageview_id long, at string").select(
            "website_pageview_id", F.col("at").cast("timestamp_ntz").alias("created_at"),
            F.lit(5).cast("long").alias("website_session_id"), F.lit("/home").alias("pageview_url"))
        jobs.visits_batch(paths, 30)(hit, batch_id)
    (visit,) = jobs.current_visits(spark, paths).collect()
    assert (str(visit.visit_start), str(visit.visit_end), visit.pageviews) == ("2024-02-29 23:50:00", "2024-03-01 00:05:00", 2)


def test_visits_are_rebuilt_without_the_text_of_addresses(spark, odd_dir, tmp_path, monkeypatch):
    seen, visits = [], jobs.web.visits
    monkeypatch.setattr(jobs.web, "visits", lambda rows, gap: seen.append(rows.columns) or visits(rows, gap))
    jobs.visits_batch(jobs.StreamPaths(str(tmp_path / "state")), 30)(spark.read.parquet(f"{odd_dir}/website_pageviews.parquet").limit(99), 0)
    assert [sorted(columns) for columns in seen] == [["created_at", "website_pageview_id", "website_session_id"]]


def test_batches_write_and_read_only_what_they_touch(spark, tmp_path):
    # Made-up lines, one for each of ten months.
    paths = jobs.StreamPaths(str(tmp_path / "state"))
    for i in range(10):
        line = spark.range(1).select(F.lit(i).alias("order_id"), F.lit(2.5).alias("price_usd"),
                                     F.lit(f"2024-{i + 1:02d}-05").cast("timestamp_ntz").alias("created_at"))
        jobs.daily_revenue_batch(paths)(line, i)
        assert len(list((tmp_path / "state/landed" / f"_batch={i}").rglob("*.parquet"))) == 1
    assert jobs.revenue_by_day(spark, paths).count() == 10
    schema = line.withColumn("_month", F.lit(None).cast("date")).schema
    plan = jobs._landed(spark, paths, schema, [datetime.date(2024, 3, 1)])._jdf.queryExecution().toString()
    assert re.search(r"PartitionFilters: \[.*_month.*2024-03-01", plan) or "19783" in plan.split("PartitionFilters")[1]
