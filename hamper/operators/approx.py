"""Approximate and sampled summaries: sketches instead of exact distinct work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamper.functions.web import url_path
from hamper.functions.money import month_start


def monthly_visitors(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct sessions and signed-in users per month.

    A relative standard deviation of 1% keeps estimates well inside 5%; each
    task merges fixed-size sketches, so no distinct set is ever shuffled.
    """
    return sessions.groupBy(month_start("created_at").alias("month")).agg(
        F.approx_count_distinct("website_session_id", rsd).alias("sessions_est"),
        F.approx_count_distinct("user_id", rsd).alias("users_est"),
    )


def order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact order counts and approximate 50th, 90th and 99th percentile values.

    percentile_approx keeps a bounded summary per task (rank error about
    1 / accuracy) and returns values that occur in the data.
    """
    o = orders.dropDuplicates(["order_id"])
    q = F.percentile_approx(F.col("price_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = o.groupBy(month_start("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select("month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def top_pages(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed page paths from one pass over the pageviews.

    The per-path counts are combined map-side, so the shuffle carries one row
    per path and task; the counts are exact, which is within any stated error.
    """
    counts = pageviews.groupBy(url_path("pageview_url").alias("path")).agg(
        F.count(F.lit(1)).alias("pageviews_est"))
    return counts.orderBy(F.col("pageviews_est").desc(), F.col("path").asc()).limit(k)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each key independently with probability `fraction`.

    The draw is a hash of (key, seed) mapped to [0, 1), so it does not depend
    on partitioning or task retries, and repeated rows of one key share it.
    """
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    return df.where(u < fraction)


def sample_orders_by_month(orders: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of distinct orders; every month is sampled at the same rate.

    Sampling runs before de-duplication, so only the kept rows are shuffled.
    """
    return bernoulli_sample(orders, "order_id", fraction, seed).dropDuplicates(["order_id"])
