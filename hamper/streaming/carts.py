"""Abandoned carts, from pageviews and orders that arrive as streams.

Each micro-batch stores what it tells of a session: when a cart was first
seen, whether an order page was reached, whether an order came in, and which
products were viewed. These facts can be put together in any order, so late
rows, repeats and replayed batches change nothing, and a batch costs no more
than its own rows. The list of abandoned carts is drawn from the facts when it
is read; an order that arrives later thus withdraws its cart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.functions.web import url_path
from hamper.session import work_dir
from hamper.streaming.jobs import StreamPaths, follow
from hamper.streaming.tables import columns, read_log, write_batch

FACTS = columns(website_session_id="long", cart_at="timestamp_ntz", done="boolean")
VIEWS = columns(website_session_id="long", created_at="timestamp_ntz", website_pageview_id="long", product_path="string")


def joined(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Both streams as one, so that a micro-batch holds what has arrived on either."""
    views = pageviews.select("website_session_id", "created_at", "website_pageview_id", url_path("pageview_url").alias("path"))
    placed = orders.select("website_session_id", "created_at", F.lit(None).cast("long").alias("website_pageview_id"),
                           F.lit(None).cast("string").alias("path"))
    return views.unionByName(placed).where(F.col("website_session_id").isNotNull())


def carts_batch(paths: StreamPaths) -> Callable[[DataFrame, int], None]:
    """Store the facts of one batch of `joined` rows: one row for each session, and its views of products."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = F.col("path")
        facts = batch.groupBy("website_session_id").agg(
            F.min(F.when(path == "/cart", F.col("created_at"))).alias("cart_at"),
            F.bool_or(path.isNull() | (path == "/order-complete")).alias("done"))
        write_batch(facts.where("cart_at IS NOT NULL OR done"), paths.result, batch_id)
        views = batch.where(path.startswith("/p/")).withColumnRenamed("path", "product_path")
        write_batch(views.select(*VIEWS.names), paths.landed, batch_id)
    return handle


def abandoned_carts(spark: SparkSession, paths: StreamPaths, sessions: DataFrame) -> DataFrame:
    """Sessions with a cart and no order by now, with their customer and the product last viewed before the cart."""
    work_dir(spark)
    facts = read_log(spark, paths.result, FACTS).groupBy("website_session_id").agg(
        F.min("cart_at").alias("cart_at"), F.max("done").alias("done"))
    # Stored first, so that the session with most of the views can be split in the join.
    carts = facts.where("cart_at IS NOT NULL AND NOT done").drop("done").checkpoint()
    last = read_log(spark, paths.landed, VIEWS).join(carts, "website_session_id").where("created_at <= cart_at").groupBy(
        "website_session_id").agg(F.max_by("product_path", F.struct("created_at", "website_pageview_id")).alias("product_path"))
    customer = sessions.select("website_session_id", "user_id").distinct()
    return carts.join(customer, "website_session_id", "left").join(last, "website_session_id", "left").select(
        "website_session_id", "cart_at", "user_id", "product_path")


def follow_carts(pageviews: DataFrame, orders: DataFrame, paths: StreamPaths) -> None:
    """Take in what has arrived on both streams, then stop; a later call resumes."""
    follow(joined(pageviews, orders), paths, carts_batch(paths))
