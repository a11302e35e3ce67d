"""Ordered neighbours within a group, without gathering a group into one task.

A window partitioned by the group alone sends a whole group to one task; the
shop's uptime-monitor session owns a tenth of all pageviews, so that would be
one task holding a tenth of the table. Instead rows are ordered within
(group, time bucket) windows, and the first row of each bucket is stitched to
the last row of the group's previous non-empty bucket through a bucket-level
table that holds one row per (group, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, group: str, order: Sequence[str], carry: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add the previous row's `carry` columns (by `order`) within each group.

    `bucket` must be non-decreasing in the first order column (for example
    the hour of a timestamp). The first row of a group gets nulls.
    """
    ordered = df.withColumn("_bucket", bucket)
    key = F.struct(*[F.col(c) for c in list(order) + list(carry)])
    w = Window.partitionBy(group, "_bucket").orderBy(*order)
    inner = ordered.withColumn("_prev", F.lag(key).over(w))
    edges = ordered.groupBy(group, "_bucket").agg(F.max(key).alias("_last"))
    w_edges = Window.partitionBy(group).orderBy("_bucket")
    edges = edges.withColumn("_edge_prev", F.lag("_last").over(w_edges)).select(
        group, "_bucket", "_edge_prev")
    firsts = inner.where(F.col("_prev").isNull()).join(edges, [group, "_bucket"], "left").withColumn(
        "_prev", F.col("_edge_prev")).drop("_edge_prev")
    rest = inner.where(F.col("_prev").isNotNull())
    both = rest.unionByName(firsts)
    return both.select(*df.columns, *[F.col(f"_prev.{c}").alias(prefix + c)
                                      for c in list(order) + list(carry)])


def running_total(df: DataFrame, group: str, order: Sequence[str], value: str,
                  bucket: Column, out: str = "running") -> DataFrame:
    """Add the running sum of `value` (by `order`, inclusive) within each group.

    Sums run inside (group, bucket) windows; each bucket then adds the total
    of the group's earlier buckets, taken from a table with one row per
    (group, bucket). `bucket` must be non-decreasing in the first order
    column. Null values add nothing.
    """
    d = df.withColumn("_bucket", bucket)
    w = (Window.partitionBy(group, "_bucket").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in_bucket", F.sum(value).over(w))
    totals = d.groupBy(group, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    wb = (Window.partitionBy(group).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(group, "_bucket", F.sum("_bucket_total").over(wb).alias("_before"))
    j = d.join(offsets, [group, "_bucket"], "left")
    running = F.coalesce(F.col("_in_bucket"), F.lit(0)) + F.coalesce(F.col("_before"), F.lit(0))
    return j.withColumn(out, running).drop("_bucket", "_in_bucket", "_before")
