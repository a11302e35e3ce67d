"""Shards that follow a Hilbert curve through the documents' metadata.

Files cut along the curve hold narrow ranges of every dimension at once, so a
reader that filters by language, source or length skips most of them by their
minimum and maximum alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hamper.llm.frames import attach, stored, unused

SHARDS = 24
DIMENSIONS = ("lang", "source", "n_chars")


def _steps(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Each dimension as a step from 0 to 2**bits - 1, with about equally many rows in each.

    Nulls stand on the first step.
    """
    texts = [d for d in dimensions if isinstance(docs.schema[d].dataType, T.StringType)]
    bounds = _text_bounds(docs, texts, 2**bits) if texts else {}
    numbers = [d for d in dimensions if d not in texts]
    if numbers:
        parts = [i / 2**bits for i in range(1, 2**bits)]
        found = docs.agg(*[F.percentile_approx(F.col(d).cast("double"), parts, 10_000).alias(f"b{i}")
                           for i, d in enumerate(numbers)]).first()
        bounds |= {d: found[f"b{i}"] or [] for i, d in enumerate(numbers)}
    return [F.coalesce(reduce(add, [(F.col(d) > b).cast("int") for b in sorted(set(bounds[d]))], F.lit(0)), F.lit(0))
            for d in dimensions]


def _text_bounds(docs: DataFrame, dimensions: Sequence[str], steps: int) -> dict[str, list[str]]:
    """The last value of each step but the last, for text dimensions.

    Whole values are ordered, each weighing its number of rows. They are
    sorted in ranges, so even a dimension with a value for each row is spread
    over many tasks.
    """
    values = docs.groupBy(*[F.col(d).alias(f"value{i}") for i, d in enumerate(dimensions)]).agg(F.count("*").alias("n"))
    values = values.select("n", F.inline(F.array(*[
        F.struct(F.lit(i).alias("axis"), F.col(f"value{i}").alias("value")) for i in range(len(dimensions))])))
    values = values.where("value is not null").groupBy("axis", "value").agg(F.sum("n").alias("n"))
    values = stored(values.repartitionByRange("axis", "value").withColumn("range", F.spark_partition_id()))
    ranges = values.groupBy(F.col("axis").alias("of"), F.col("range").alias("own")).agg(F.sum("n").alias("size"))
    everything = Window.partitionBy("of")
    ranges = ranges.select("of", "own", F.sum("size").over(everything).alias("total"),
                           (F.sum("size").over(everything.orderBy("own")) - F.col("size")).alias("before"))
    placed = values.join(F.broadcast(ranges), (F.col("axis") == F.col("of")) & (F.col("range") == F.col("own")))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("axis", "range").orderBy("value"))
    # The middle of a value's rows decides on its step.
    placed = placed.select("axis", "value", F.floor((end - F.col("n") / 2) * steps / F.col("total")).alias("step"))
    last = placed.groupBy("axis", "step").agg(F.max("value").alias("value")).collect()
    found = {d: sorted(r.value for r in last if r.axis == i) for i, d in enumerate(dimensions)}
    return {d: ends[:-1] for d, ends in found.items()}


def curve_index(steps: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by one step for each dimension.

    Undoes the curve's reflections from the coarsest bit to the finest, then
    Gray-codes the coordinates and interleaves their bits.
    """
    n = len(steps)
    moves = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def undo(x: Column, move: Column) -> Column:
        low, own = move["bit"] - 1, x[move["axis"]]
        swap = (x[0].bitwiseXOR(own)).bitwiseAND(low)
        return F.when(own.bitwiseAND(move["bit"]) != 0,
                      F.transform(x, lambda v, i: F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                      ).otherwise(F.transform(x, lambda v, i: F.when((i == 0) | (i == move["axis"]),
                                                                     v.bitwiseXOR(swap)).otherwise(v)))

    def gray(x: Column) -> Column:
        coded = F.transform(x, lambda v, i: F.aggregate(F.slice(x, F.lit(1), i + 1), F.lit(0),
                                                        lambda a, b: a.bitwiseXOR(b)))
        last = coded[n - 1]
        flips = reduce(lambda a, b: a.bitwiseXOR(b),
                       [F.when(last.bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0))
                        for b in range(1, bits)], F.lit(0))
        return F.transform(coded, lambda v: v.bitwiseXOR(flips))

    def woven(x: Column) -> Column:
        return reduce(add, [F.shiftleft(F.shiftright(x[i], b).bitwiseAND(F.lit(1)).cast("long"), b * n + n - 1 - i)
                            for b in range(bits) for i in range(n)])

    cell = F.aggregate(moves, F.array(*[s.cast("int") for s in steps]), undo)
    # One-element arrays give the intermediate coordinates a name.
    coded = F.transform(F.array(cell), gray)
    return F.transform(coded, woven)[0]


def hilbert_shards(docs: DataFrame, shards: int = SHARDS, dimensions: Sequence[str] = DIMENSIONS,
                   bits: int = 4, block_rows: int = 1_000_000) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (place in the shard, from 0) to each document.

    Documents are ordered by their cell's place on a Hilbert curve through
    the quantised dimensions and cut into runs whose lengths differ by one at
    most. Cells are ordered and counted in blocks of about block_rows rows,
    so that a cell which holds much of the corpus is spread over many tasks.

    Nulls count as the lowest value of a dimension; repeated rows each get a
    slot of their own; an empty table stays empty; columns named shard or slot
    are replaced.
    """
    docs = docs.drop("shard", "slot")
    curve, tie, block, before, rows, cell, parts, size = unused(
        docs, "curve", "tie", "block", "before", "rows", "cell", "parts", "size")
    steps = _steps(docs, dimensions, bits)
    keyed = docs.withColumns({curve: curve_index(steps, bits), tie: F.xxhash64("doc_id", *dimensions)})
    cells = stored(keyed.groupBy(curve).agg(F.ceil(F.count("*") / block_rows).alias(parts))
                   .withColumnRenamed(curve, cell))
    keyed = attach(keyed, cells, {curve: cell}, rows=2 ** (bits * len(dimensions)))
    keyed = keyed.withColumn(block, F.pmod(F.col(tie), F.col(parts))).drop(parts)
    order = Window.orderBy(curve, block)
    blocks = keyed.groupBy(curve, block).agg(F.count("*").alias(size))
    blocks = blocks.select(curve, block,
                           (F.sum(size).over(order) - F.col(size)).alias(before),
                           F.sum(size).over(order.rowsBetween(Window.unboundedPreceding,
                                                                    Window.unboundedFollowing)).alias(rows))
    place = F.row_number().over(Window.partitionBy(curve, block).orderBy(tie, "doc_id")) - 1
    placed = keyed.join(blocks, [curve, block]).withColumn(before, F.col(before) + place)
    # The first `longer` shards hold one row more than the others.
    at, length = F.col(before), F.floor(F.col(rows) / shards)
    longer = F.col(rows) % shards
    early = at < longer * (length + 1)
    shard = F.when(early, F.floor(at / (length + 1))).otherwise(longer + F.floor((at - longer * (length + 1)) / length))
    placed = placed.withColumn("shard", shard.cast("int"))
    start = F.col("shard") * length + F.least(F.col("shard"), longer)
    return placed.withColumn("slot", (at - start).cast("long")).select(*docs.columns, "shard", "slot")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, with its size in bytes and the checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), *DIMENSIONS)
    return hilbert_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"), *DIMENSIONS)
