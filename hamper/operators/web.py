"""Web-traffic analytics over sessions and pageviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.functions.money import MONEY, ratio
from hamper.functions.web import clean_label, url_path
from hamper.operators.sequences import with_previous

# Funnel steps in order: number, name and the page path that marks it.
FUNNEL_STEPS = [
    (1, "landing", None),
    (2, "shop", "/shop"),
    (3, "product", "/p/"),
    (4, "cart", "/cart"),
    (5, "shipping", "/shipping"),
    (6, "billing", "/billing"),
    (7, "complete", "/order-complete"),
]


def session_summary(pageviews: DataFrame) -> DataFrame:
    """Per session: pageviews, landing and exit url, first and last hit, duration.

    One aggregate: repeated pageview rows count once through a distinct count
    of the pageview id, and the landing and exit rows are the minimum and
    maximum of (created_at, id, url). Partial aggregation keeps the monitor
    session from landing whole in one task.
    """
    hit = F.struct("created_at", "website_pageview_id", "pageview_url")
    g = pageviews.groupBy("website_session_id").agg(
        F.count_distinct("website_pageview_id").alias("pageviews"),
        F.min(hit).alias("_first"), F.max(hit).alias("_last"),
    )
    return g.select(
        "website_session_id", "pageviews",
        F.col("_first.pageview_url").alias("landing_url"),
        F.col("_last.pageview_url").alias("exit_url"),
        F.col("_first.created_at").alias("first_seen"),
        F.col("_last.created_at").alias("last_seen"),
        F.expr("timestampdiff(SECOND, _first.created_at, _last.created_at)").cast("bigint")
        .alias("duration_seconds"),
        (F.col("pageviews") == 1).alias("bounced"),
    )


def landing_page_bounce(summary: DataFrame) -> DataFrame:
    return (
        summary.groupBy(url_path("landing_url").alias("landing_path"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("bounced").alias("bounced"))
        .withColumn("bounce_rate", ratio("bounced", "sessions"))
    )


def funnel_step(path_col) -> F.Column:
    """Step number (2-7) a page path marks, or null."""
    expr = None
    for no, _, path in FUNNEL_STEPS[1:]:
        cond = path_col.startswith(path) if path.endswith("/") else path_col == path
        expr = F.when(cond, F.lit(no)) if expr is None else expr.when(cond, F.lit(no))
    return expr


def conversion_funnel(spark: SparkSession, pageviews: DataFrame) -> DataFrame:
    """Distinct sessions reaching each of the seven funnel steps.

    Each pageview yields step 1 and at most one later step; the distinct
    count per step is planned over (step, session), so no session or step is
    gathered into one task.
    """
    p = url_path("pageview_url")
    steps = pageviews.select("website_session_id", F.explode(F.array(
        F.lit(1), funnel_step(p))).alias("step_no")).where(F.col("step_no").isNotNull())
    counts = steps.groupBy("step_no").agg(F.count_distinct("website_session_id").alias("sessions"))
    names = spark.createDataFrame([(n, s) for n, s, _ in FUNNEL_STEPS],
                                  "step_no int, step_name string")
    j = names.join(counts, "step_no", "left").withColumn(
        "sessions", F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint"))
    landing = F.max(F.when(F.col("step_no") == 1, F.col("sessions"))).over(Window.partitionBy())
    return j.select("step_no", "step_name", "sessions",
                    ratio("sessions", landing).alias("share_of_landing"))


def page_transition_counts(pageviews: DataFrame, bucket_unit: str = "hour") -> DataFrame:
    """Transitions between consecutive page paths within a session.

    Order is (created_at, pageview id) over distinct pageviews; the previous
    hit comes from with_previous, which spreads a long session over time
    buckets instead of one window partition.
    """
    views = pageviews.dropDuplicates(["website_pageview_id"]).select(
        "website_session_id", "created_at", "website_pageview_id",
        url_path("pageview_url").alias("path"))
    pairs = with_previous(views, "website_session_id", ["created_at", "website_pageview_id"],
                          ["path"], F.date_trunc(bucket_unit, "created_at"))
    t = pairs.where(F.col("prev_path").isNotNull())
    return t.groupBy(F.col("prev_path").alias("from_path"), F.col("path").alias("to_path")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("website_session_id").alias("sessions"))


def channel_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, orders, conversion and revenue per source, campaign and device.

    Orders are reduced to one row per order, aggregated per session, and
    joined to the session rows; the final grouping then sums per-session
    figures, so every shuffle is keyed by session id or by the small channel
    key, and no cross join or null-safe group join is needed.
    """
    per_session = (
        orders.where(F.col("website_session_id").isNotNull())
        .dropDuplicates(["order_id"])
        .groupBy("website_session_id")
        .agg(F.count(F.lit(1)).alias("_orders"),
             F.sum(F.col("price_usd").cast(MONEY)).alias("_revenue"))
    )
    s = sessions.select("website_session_id",
                        clean_label("utm_source").alias("utm_source"),
                        clean_label("utm_campaign").alias("utm_campaign"),
                        clean_label("device_type").alias("device_type"))
    j = s.join(per_session, "website_session_id", "left")
    g = j.groupBy("utm_source", "utm_campaign", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    return g.withColumns({
        "conversion_rate": ratio("orders", "sessions"),
        "revenue_per_session": ratio("revenue", "sessions"),
    })


def first_touch_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue per marketing source of each customer's first session."""
    first = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min(F.struct("created_at", "website_session_id", "utm_source")).alias("_first"))
    channel = first.select("user_id", clean_label(F.col("_first.utm_source")).alias("utm_source"))
    per_user = (
        orders.where(F.col("user_id").isNotNull()).dropDuplicates(["order_id"])
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_orders"),
             F.sum(F.col("price_usd").cast(MONEY)).alias("_revenue"))
    )
    j = channel.join(per_user, "user_id", "inner")
    return j.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_revenue").cast("decimal(22,2)").alias("revenue"),
    )


def visits(pageviews: DataFrame, gap_minutes: int = 30, bucket_unit: str = "hour") -> DataFrame:
    """Split sessions into visits separated by more than `gap_minutes` idle.

    A pageview starts a visit when its previous hit (over distinct pageview
    ids, ordered by time then id) is more than the gap earlier. Each row then
    takes the latest visit start at or before it, carried forward within
    (session, time bucket) windows and across buckets through a table of one
    row per bucket, so no session is gathered into one task.
    """
    views = pageviews.dropDuplicates(["website_pageview_id"]).select(
        "website_session_id", "created_at", "website_pageview_id")
    p = with_previous(views, "website_session_id", ["created_at", "website_pageview_id"], [],
                      F.date_trunc(bucket_unit, "created_at"))
    gap = F.expr(f"timestampadd(MINUTE, {gap_minutes}, prev_created_at)")
    starts = p.withColumn("_start", F.col("prev_created_at").isNull() | (F.col("created_at") > gap))
    # A visit is named by the time and id of its first pageview: the latest
    # start at or before each row, carried forward within the session.
    s = starts.withColumn("_start_key", F.when(F.col("_start"), F.struct("created_at", "website_pageview_id")))
    tagged = _carry_forward(s, "website_session_id", ["created_at", "website_pageview_id"],
                            "_start_key", F.date_trunc(bucket_unit, "created_at"))
    return tagged.groupBy("website_session_id", F.col("_visit.created_at").alias("visit_start")).agg(
        F.max("created_at").alias("visit_end"), F.count(F.lit(1)).alias("pageviews"))


def _carry_forward(df: DataFrame, group: str, order: list[str], value: str, bucket) -> DataFrame:
    """Fill `value` forward (last non-null by `order`) within each group, as `_visit`."""
    d = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(group, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in_bucket", F.last(value, ignorenulls=True).over(w))
    edges = d.groupBy(group, "_bucket").agg(F.max(value).alias("_bucket_last"))
    we = (Window.partitionBy(group).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.withColumn("_before", F.last("_bucket_last", ignorenulls=True).over(we)).select(
        group, "_bucket", "_before")
    known = d.where(F.col("_in_bucket").isNotNull()).withColumn("_visit", F.col("_in_bucket"))
    # Only rows ahead of their bucket's first start look back across buckets.
    early = d.where(F.col("_in_bucket").isNull()).join(edges, [group, "_bucket"], "left")
    early = early.withColumn("_visit", F.col("_before")).drop("_before")
    return known.unionByName(early)


def landing_page_conversion(summary: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, ordering sessions, orders and revenue per landing page path.

    Orders are reduced to one row per order and summed per session before
    they meet the session summary, so the join is one row per session.
    """
    per_session = (
        orders.where(F.col("website_session_id").isNotNull()).dropDuplicates(["order_id"])
        .groupBy("website_session_id")
        .agg(F.count(F.lit(1)).alias("_orders"),
             F.sum(F.col("price_usd").cast(MONEY)).alias("_revenue"))
    )
    s = summary.select("website_session_id", url_path("landing_url").alias("landing_path"))
    g = s.join(per_session, "website_session_id", "left").groupBy("landing_path").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("_orders").alias("ordering_sessions"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    return g.withColumn("conversion_rate", ratio("ordering_sessions", "sessions"))


# Bands for session length: (label, lower bound inclusive) in ascending order.
PAGEVIEW_BANDS = [("1", 1), ("2", 2), ("3-4", 3), ("5-9", 5), ("10+", 10)]
DURATION_BANDS = [("under 1 min", 0), ("1-10 min", 60), ("10-30 min", 600), ("30 min+", 1800)]


def _band(c: F.Column, bands: list[tuple[str, int]]) -> F.Column:
    expr = F.lit(bands[0][0])
    for label, low in bands[1:]:
        expr = F.when(c >= low, F.lit(label)).otherwise(expr)
    return expr


def session_length_distribution(summary: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions per device by pageview-count band and duration band, with each
    band's share of the device's sessions.

    Pageviews are summarised per session first; the device comes from the
    session row (trimmed and lower-cased; pageview sessions without a session
    row are left out). The share uses a window per device over the few
    aggregated band rows.
    """
    dev = sessions.select("website_session_id", clean_label("device_type").alias("device_type"))
    j = summary.join(dev, "website_session_id")
    g = j.groupBy("device_type",
                  _band(F.col("pageviews"), PAGEVIEW_BANDS).alias("pageview_band"),
                  _band(F.col("duration_seconds"), DURATION_BANDS).alias("duration_band")).agg(
        F.count(F.lit(1)).alias("sessions"))
    per_device = F.sum("sessions").over(Window.partitionBy("device_type"))
    return g.withColumn("share_of_device", ratio("sessions", per_device))
