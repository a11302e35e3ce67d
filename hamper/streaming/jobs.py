"""Structured Streaming jobs over arriving table files.

Each job reads a folder (or glob) of Parquet files as a stream with the
table's declared schema, processes micro-batches with foreachBatch, and
records progress in a checkpoint folder, so a stopped job restarted with the
same folders resumes where it stopped: files already committed are not read
again, and a batch cut off midway is replayed over what it wrote itself.

Landed rows and results are Parquet logs of batches (hamper.streaming.tables),
not entries of the streaming state store, so they are shared by all executors,
survive their loss and do not grow a per-key in-memory state without bound.
Each job is a batch handler and a reader of the result that it keeps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hamper.functions.money import MONEY, TOTAL
from hamper.functions.web import url_path
from hamper.operators import web
from hamper.operators.sequences import running_total
from hamper.session import work_dir
from hamper.streaming.tables import BATCH, columns, latest, read_log, write_batch, write_keys


@dataclass
class StreamPaths:
    """Folders of one stream job: progress checkpoint, state and result tables."""
    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def landed(self) -> str:
        return f"{self.base}/landed"

    @property
    def result(self) -> str:
        return f"{self.base}/result"


#: How a micro-batch is cut into tasks. A first run may find years of rows, so tasks get more, not larger.
PARTS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
         "spark.sql.files.maxPartitionBytes": "16m"}


def run_stream(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths,
               handle: Callable[[DataFrame, int], None], files_per_batch: int | None = None) -> None:
    """Process everything available in `source` now, in micro-batches, then stop."""
    follow(arriving(spark, source, schema, files_per_batch), paths, handle)


def arriving(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The rows of a folder's files as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def follow(stream: DataFrame, paths: StreamPaths, handle: Callable[[DataFrame, int], None]) -> None:
    """Process what a stream holds now, in micro-batches, then stop."""
    def in_parts(batch: DataFrame, batch_id: int) -> None:
        # Each stream has a session of its own, so the caller's settings stay.
        for name, value in PARTS.items():
            batch.sparkSession.conf.set(name, value)
        handle(batch, batch_id)

    (stream.writeStream.foreachBatch(in_parts).option("checkpointLocation", paths.checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def once(batch: DataFrame, key: str | None = None) -> DataFrame:
    """The batch without repeated rows, or with one row for each key.

    Rows are dealt out first, as a task that reads a large file would else
    gather all its rows to look for repeats.
    """
    keys = [key] if key else batch.columns
    return batch.repartition(*keys).dropDuplicates(keys)


def _month(time: str) -> F.Column:
    return F.trunc(F.col(time).cast("date"), "month")


# ---------------------------------------------------------------------------
# Raw line ingestion: every distinct row once.

def ingest_lines_batch(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: write_batch(once(batch), paths.result, batch_id)


def ingested_lines(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    return read_log(spark, paths.result, schema).drop(BATCH).distinct()


def ingest_order_lines(spark: SparkSession, source: str, schema: T.StructType,
                       paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    """Append arriving order lines to the raw lines table; repeats, however late, are read once."""
    run_stream(spark, source, schema, paths, ingest_lines_batch(paths), files_per_batch)
    return ingested_lines(spark, paths, schema)


# ---------------------------------------------------------------------------
# Order upsert by key.

def upsert_batch(paths: StreamPaths, key: str) -> Callable[[DataFrame, int], None]:
    return lambda batch, batch_id: write_keys(once(batch, key), None, [key], paths.result, batch_id)


def upserted_rows(spark: SparkSession, paths: StreamPaths, schema: T.StructType, key: str) -> DataFrame:
    return latest(spark, paths.result, schema, [key])


def upsert_orders(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths,
                  files_per_batch: int | None = None) -> DataFrame:
    """Merge arriving order rows by order_id: new keys inserted, known keys replaced."""
    run_stream(spark, source, schema, paths, upsert_batch(paths, "order_id"), files_per_batch)
    return upserted_rows(spark, paths, schema, "order_id")


# ---------------------------------------------------------------------------
# Aggregates by month: land the rows, recompute the months a batch touched.

def _land_by_month(batch: DataFrame, batch_id: int, paths: StreamPaths) -> DataFrame:
    """Add the batch to the landed rows; returns those of its months, of which there are few."""
    rows = once(batch).withColumn("_month", _month("created_at"))
    write_batch(rows, paths.landed, batch_id, part="_month")
    return _landed(batch.sparkSession, paths, rows.schema, [r[0] for r in rows.select("_month").distinct().collect()])


def _landed(spark: SparkSession, paths: StreamPaths, schema: T.StructType, months: list) -> DataFrame:
    wanted = F.col("_month").isin([m for m in months if m])
    if None in months:
        wanted |= F.col("_month").isNull()
    return read_log(spark, paths.landed, schema).where(wanted).drop(BATCH)


HOURLY = columns(hour_start="timestamp_ntz", path="string", pageviews="long", sessions="long", _month="date")


def hourly_pageviews_batch(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        views = _land_by_month(batch, batch_id, paths).dropDuplicates(["website_pageview_id"])
        agg = views.groupBy("_month", F.date_trunc("hour", "created_at").cast("timestamp_ntz")
                            .alias("hour_start"), url_path("pageview_url").alias("path")).agg(
            F.count(F.lit(1)).alias("pageviews"),
            F.count_distinct("website_session_id").alias("sessions"))
        write_keys(agg, None, ["_month"], paths.result, batch_id)
    return handle


def hourly_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(spark, paths.result, HOURLY, ["_month"]).drop("_month")


def hourly_pageviews(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths,
                     files_per_batch: int | None = None) -> DataFrame:
    """Pageviews and sessions per hour and page path; late rows update their month."""
    run_stream(spark, source, schema, paths, hourly_pageviews_batch(paths), files_per_batch)
    return hourly_counts(spark, paths)


DAILY = columns(sale_date="date", lines="long", orders="long", revenue="decimal(22,2)", _month="date")


def daily_revenue_batch(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = _land_by_month(batch, batch_id, paths).distinct()
        agg = lines.groupBy("_month", F.col("created_at").cast("date").alias("sale_date")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("price_usd").cast(MONEY)).cast(TOTAL).alias("revenue"))
        write_keys(agg, None, ["_month"], paths.result, batch_id)
    return handle


def revenue_by_day(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(spark, paths.result, DAILY, ["_month"]).drop("_month")


def daily_revenue(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths,
                  files_per_batch: int | None = None) -> DataFrame:
    """Distinct lines, distinct orders and exact revenue per sale date."""
    run_stream(spark, source, schema, paths, daily_revenue_batch(paths), files_per_batch)
    return revenue_by_day(spark, paths)


# ---------------------------------------------------------------------------
# Refund alerts: recompute the alert of every line a batch touched.

def line_prices(lines: DataFrame) -> DataFrame:
    """Largest non-null price per line, rounded to cents."""
    return (lines.where(F.col("price_usd").isNotNull()).groupBy("order_item_id")
            .agg(F.max("price_usd").cast(MONEY).alias("price_usd")))


def refund_alerts_from(refunds: DataFrame, prices: DataFrame) -> DataFrame:
    """The first refund of each line whose running total exceeds the line's price.

    Running totals come from running_total (per line and day, plus earlier
    days' totals), and the alert is the earliest exceeding refund found by
    an aggregate, so a line with very many refunds is never one task's work.
    """
    r = refunds.where(F.col("refund_amount_usd").isNotNull()).select(
        "order_item_id", "order_item_refund_id", "created_at",
        F.col("refund_amount_usd").cast(MONEY).alias("amount"))
    j = r.join(prices, "order_item_id")
    run = running_total(j, "order_item_id", ["created_at", "order_item_refund_id"], "amount",
                        F.col("created_at").cast("date"), out="_run")
    first = (run.where(F.col("_run") > F.col("price_usd"))
             .groupBy("order_item_id", "price_usd")
             .agg(F.min(F.struct("created_at", "order_item_refund_id", "_run")).alias("_a")))
    totals = j.groupBy("order_item_id").agg(F.sum("amount").alias("_total"))
    return first.join(totals, "order_item_id").select(
        "order_item_id", "price_usd",
        F.col("_a.order_item_refund_id").alias("alert_refund_id"),
        F.col("_a.created_at").alias("alert_at"),
        F.col("_a._run").cast(TOTAL).alias("refunded_at_alert"),
        F.col("_total").cast(TOTAL).alias("total_refunded"))


ALERTS = columns(order_item_id="long", price_usd="decimal(12,2)", alert_refund_id="long", alert_at="timestamp_ntz",
                 refunded_at_alert="decimal(22,2)", total_refunded="decimal(22,2)")


def refund_alerts_batch(paths: StreamPaths, prices: DataFrame) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(once(batch), paths.landed, batch_id)
        touched = batch.select("order_item_id").distinct()
        refunds = read_log(batch.sparkSession, paths.landed, batch.schema).drop(BATCH)
        refunds = refunds.join(touched, "order_item_id", "left_semi").distinct()
        write_keys(refund_alerts_from(refunds, prices), touched, ["order_item_id"], paths.result, batch_id)
    return handle


def current_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(spark, paths.result, ALERTS, ["order_item_id"])


def refund_alerts(spark: SparkSession, source: str, schema: T.StructType, lines: DataFrame,
                  paths: StreamPaths, files_per_batch: int | None = None) -> DataFrame:
    """One alert per line at the refund that pushes its refunds above its price.

    Each batch recomputes the alerts of its lines from all their refunds, so
    arrival order cannot change the result.
    """
    work_dir(spark)
    prices = line_prices(lines).checkpoint()
    run_stream(spark, source, schema, paths, refund_alerts_batch(paths, prices), files_per_batch)
    return current_alerts(spark, paths)


# ---------------------------------------------------------------------------
# Visits: sessions split at more than 30 idle minutes.

VISIT = ["website_session_id", "visit_start"]
VISITS = columns(website_session_id="long", visit_start="timestamp_ntz", visit_end="timestamp_ntz", pageviews="long")


def visits_batch(paths: StreamPaths, gap_minutes: int) -> Callable[[DataFrame, int], None]:
    """Fold a batch of pageviews into the visits table, touching only what changes.

    A new pageview can only change the visits within `gap` of it. Per
    session, the window [earliest new hit - gap, latest new hit + gap] is
    widened to cover the stored visits it overlaps. The visits inside are
    rebuilt from the landed pageviews of that window alone, read from the
    months it spans, and replace the old ones, which are gone if no new one
    begins when they did. Pageviews meet windows by session and day, which
    spreads a session that never ends over many tasks.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        work_dir(spark)
        b = once(batch, "website_pageview_id").withColumn("_month", _month("created_at"))
        write_batch(b, paths.landed, batch_id, part="_month")
        windows = b.groupBy("website_session_id").agg(
            (F.min("created_at") - gap).alias("_lo"), (F.max("created_at") + gap).alias("_hi"))
        hit = latest(spark, paths.result, VISITS, VISIT, before=batch_id).join(windows, "website_session_id").where(
            (F.col("visit_end") >= F.col("_lo")) & (F.col("visit_start") <= F.col("_hi"))).drop("_lo", "_hi").checkpoint()
        span = windows.unionByName(hit.select("website_session_id", F.col("visit_start").alias("_lo"), F.col("visit_end").alias("_hi")))
        span = span.groupBy("website_session_id").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        days = span.withColumn("_day", F.explode(F.sequence(F.col("_lo").cast("date"), F.col("_hi").cast("date")))).checkpoint()
        months = [r[0] for r in days.select(_month("_day")).distinct().collect()]
        rows = (_landed(spark, paths, b.schema, months).withColumn("_day", F.col("created_at").cast("date"))
                .join(days, ["website_session_id", "_day"])
                .where(F.col("created_at").between(F.col("_lo"), F.col("_hi")))
                .select("website_pageview_id", "website_session_id", "created_at"))
        write_keys(web.visits(rows, gap_minutes), hit, VISIT, paths.result, batch_id)
    return handle


def current_visits(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest(spark, paths.result, VISITS, VISIT)


def visit_sessions(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths,
                   gap_minutes: int = 30, files_per_batch: int | None = None) -> DataFrame:
    """Visits per tracked session, maintained incrementally from the pageview stream.

    Visit boundaries are found with the bucketed, time-ordered neighbour
    search of hamper.operators.web.visits.
    """
    run_stream(spark, source, schema, paths, visits_batch(paths, gap_minutes), files_per_batch)
    return current_visits(spark, paths)
