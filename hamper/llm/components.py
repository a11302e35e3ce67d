"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamper.llm.frames import gathered, small, stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a, b: long), root being the least node that it is connected to.

    Alternates two steps until nothing changes: every node tells its larger
    neighbours, then its smaller ones, of the least node it knows. Edges thus
    turn into stars around the roots in a few rounds, and no step gathers a
    node's neighbours.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = both.where("b > a").join(small(least, state[0]), "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        edges = stored(gathered(edges, state[0]))
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        star = F.when(F.col("b") == F.col("root"), F.col("a")).otherwise(F.col("b"))
        edges = edges.join(small(least, state[0]), "a").select(star.alias("a"), F.col("root").alias("b")).distinct()
        edges = stored(gathered(edges, state[0]))
