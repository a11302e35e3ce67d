"""Mix sources to target weights by Pareto order sampling.

A source's target share of the mix is first met with whole copies of all its
documents. What is left is a sample without replacement in which documents
have unequal chances: they are ranked by random odds divided by their
inclusion odds, and the first ones are taken until the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.llm.frames import attach, stored, unused

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
BLOCK_ROWS = 50_000


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def length_preference(text: str = "text") -> Column:
    """Chances that grow with the logarithm of a text's length, as scraps of a few words teach a model little."""
    return F.log2(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(2.0))


def source_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's target to rows of (source, source_size).

    Sources take the weights in turn, in order of their code points, null
    last, and share the sum of all sizes. No target exceeds max_copies times
    its source's size: with sources in order of the share at which they reach
    that limit, those before the first one that stays below it are full, and
    the others divide the rest by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    s = sources.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")),
                             "full": F.col("source_size") * F.lit(float(max_copies))})
    by_limit = Window.orderBy(F.col("full") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    everything = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum("full").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("level", (F.sum("source_size").over(everything) - before) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("full"), F.col("level"))).over(everything)
    return s.withColumn("target", F.coalesce(F.least(level * F.col("weight"), F.col("full")), F.col("full"))).drop(
        "weight", "full", "level")


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES,
                preference: Column | str | None = None, seed: int = 1) -> DataFrame:
    """Add `source_size` and `target` (words) and `copies`, the times that the mix takes a document.

    preference is a column of positive numbers to which the inclusion
    chances within a source are proportional, null counting as 1; without it
    they are equal. Random numbers derive from the seed, doc_id and text:
    reruns agree, and exact repeats of a row are taken or left together.

    A null text has no words, a null source is a source of its own, an empty
    table stays empty, and columns named like the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    parts, fraction, whole, scale, edge, cut, gap, fill, rank, liking = unused(
        docs, "parts", "fraction", "whole", "scale", "edge", "cut", "gap", "fill", "rank", "liking")
    likes = F.lit(1.0) if preference is None else F.coalesce(
        (F.col(preference) if isinstance(preference, str) else preference).cast("double"), F.lit(1.0))
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) + 0.5) / 2.0**52
    rows = stored(docs.select("source", word_count().alias("size"), likes.alias(liking), chance.alias("u")))

    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col(liking)).alias("liked"),
        F.ceil(F.count("*") / BLOCK_ROWS).alias(parts))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = source_targets(sources, weights, max_copies).withColumn("rate", rate).withColumns({
        whole: F.floor("rate"), fraction: F.col("rate") - F.floor("rate"),
        scale: F.when(F.col("liked") > 0, F.col("source_size") / F.col("liked")).otherwise(1.0)}).drop("liked", "rate")
    sources = stored(sources.withColumnRenamed("source", "of"))
    n = sources.count()

    def ranked(df: DataFrame, u: Column) -> DataFrame:
        """Order of the draw within a source, as a number from 0 to 1 that is even if chances are equal."""
        inclusion = F.least(F.col(fraction) * F.col(scale) * F.col(liking), F.lit(1.0))
        odds = u / (1 - u) * (1 - inclusion) / inclusion * F.col(fraction) / (1 - F.col(fraction))
        return df.withColumn(rank, F.when(F.col(fraction) > 0, odds / (1 + odds)))

    # Words by source and block of ranks lead to the block in which the sample ends; only its rows are ordered.
    drawn = ranked(attach(rows, sources, {"source": "of"}, n), F.col("u")).where(F.col(rank).isNotNull())
    drawn = drawn.withColumn("block", F.least(F.floor(F.col(rank) * F.col(parts)), F.col(parts) - 1))
    need = F.col("target") - F.col(whole) * F.col("source_size")
    blocks = drawn.groupBy("source", "block").agg(F.sum("size").alias("words"), F.first(need).alias("need"))
    running = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    last = (blocks.withColumn("before", running - F.col("words")).where(F.col("before") <= F.col("need"))
            .groupBy("source").agg(F.max_by(F.struct("block", "before", "need"), "block").alias("last"))
            .select(F.col("source").alias("of"), "last.*").withColumnRenamed("block", edge))
    # The sample ends before the first document that is too long for what is left; shorter ones after it fill the gap.
    inside = attach(drawn, stored(last), {"source": "of"}, n).where(F.col("block") == F.col(edge))
    by_rank = Window.partitionBy("source").orderBy(rank).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("taken", F.col("before") + F.sum("size").over(by_rank))
    fits = F.col("taken") <= F.col("need")
    everything = Window.partitionBy("source")
    inside = inside.withColumns({
        cut: F.coalesce(F.max(F.when(fits, F.col(rank))).over(everything), F.lit(-1.0)),
        gap: F.col("need") - F.coalesce(F.max(F.when(fits, F.col("taken"))).over(everything), F.col("before"))})
    small = inside.where((F.col(rank) > F.col(cut)) & (F.col("size") <= F.col(gap)))
    small = small.withColumn("filled", F.sum("size").over(by_rank)).where(F.col("filled") - F.col("size") / 2 <= F.col(gap))
    ends = inside.select("source", edge, cut, gap).distinct().join(
        small.groupBy(F.col("source").alias("own")).agg(F.max(rank).alias(fill)),
        F.col("source").eqNullSafe(F.col("own")), "left").drop("own").withColumnRenamed("source", "own")
    sources = stored(sources.join(ends, sources["of"].eqNullSafe(ends["own"]), "left").drop("own"))

    mixed = ranked(attach(docs.withColumn(liking, likes), sources, {"source": "of"}, n), chance)
    block = F.least(F.floor(F.col(rank) * F.col(parts)), F.col(parts) - 1)
    in_gap = (F.col(rank) <= F.col(fill)) & (word_count() <= F.col(gap))
    extra = (block < F.col(edge)) | ((block == F.col(edge)) & ((F.col(rank) <= F.col(cut)) | in_gap))
    extra = F.coalesce(extra, F.lit(False))
    return mixed.withColumn("copies", (F.col(whole) + extra.cast("int")).cast("int")).select(
        *docs.columns, "source_size", "target", "copies")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from every document, longer ones being preferred."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, preference=length_preference()).withColumn("size", word_count()).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
