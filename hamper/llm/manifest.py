"""A Merkle tree over a dataset's rows, and proofs that a row belongs to it.

Every row is a leaf. The leaves of a part (a language, say) form a binary tree
in order of their ids, and the roots of the parts form another one, whose root
stands for the whole dataset. Whoever keeps that root can check a single row
with the hashes beside its way up, and finds any changed value.

The tree is stored as pages: a row holds eight levels above 256 nodes and names
the page and place above it. A recursive query then climbs from each leaf,
page by page, to the root. It folds the row's hash as received and collects
the hashes beside the way. Pages high up serve very many leaves; they are
stored once for every 65,536 of them, and leaves spread over these copies.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.llm.frames import attach, gathered, stored_table

PAGE_LEVELS = 8
PAGE = 2**PAGE_LEVELS
LEAVES_A_COPY = 1 << 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the parts' roots; the parts themselves are numbered from 0.
TOP = -1
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


class Manifest(NamedTuple):
    """Leaves (doc_id, leaf, received, tree, size, at), the pages right above them, and the far fewer ones above those."""

    leaves: DataFrame
    first_pages: DataFrame
    upper_pages: DataFrame


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value; a null as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _digest(joined: str) -> str:
    """SQL for the hash of binary hashes that are joined; it is taken over their hexadecimal text."""
    return f"unhex(sha2(lower(hex({joined})), 256))"


def _steps(count: str) -> str:
    """SQL for the numbers from 0 to count - 1."""
    return f"slice(sequence(0, {PAGE}), 1, int({count}))"


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with the number of their part (`tree`), its `size` and their place in it (`at`).

    Leaves are dealt by ranges of (part, doc_id) and counted in each range,
    so that no task orders more than one range.
    """
    # Finding the ranges takes a pass of its own, which should not hash the texts again.
    leaves = stored_table(leaves)
    dealt = stored_table(leaves.repartitionByRange("part", "doc_id", "leaf").withColumn("range", F.spark_partition_id()))
    ranges = dealt.groupBy("part", "range").agg(F.count("*").alias("rows"))
    parts = stored_table(ranges.groupBy("part").agg(F.sum("rows").alias("size")).withColumn(
        "tree", F.row_number().over(Window.orderBy("part")).cast("long") - 1))
    before = F.sum("rows").over(Window.partitionBy("part").orderBy("range")) - F.col("rows")
    ranges = ranges.select(F.col("part").alias("of"), F.col("range").alias("in_range"), before.alias("before"))
    ranges = stored_table(attach(ranges, parts.withColumnRenamed("part", "named"), {"of": "named"}, parts.count()))
    placed = attach(dealt, ranges, {"part": "of", "range": "in_range"}, ranges.count())
    nth = F.row_number().over(Window.partitionBy("tree", "range").orderBy("doc_id", "leaf")) - 1
    return placed.select("doc_id", "leaf", "received", "tree", "size", (F.col("before") + nth).alias("at"))


def _pages(nodes: DataFrame, level: int, copies: int, copies_above: int, copies_at_top: int) -> DataFrame:
    """Pages over nodes (tree, size, at, hash), `size` being the number of nodes that the tree has on this level.

    A tree's last page ends with a single node. Its parent is a page over the roots of all trees.
    """
    pages = nodes.groupBy("tree", "size", F.expr(f"at div {PAGE}").alias("page")).agg(
        F.expr("transform(sort_array(collect_list(struct(at, hash))), x -> x.hash)").alias("nodes"))
    above = "transform({steps}, i -> {digest})".format(
        steps=_steps("(size(x[size(x) - 1]) + 1) div 2"),
        digest=_digest("concat(x[size(x) - 1][2 * i], coalesce(get(x[size(x) - 1], 2 * i + 1), X''))"))
    height = f"if(size > {PAGE}, {PAGE_LEVELS}, ceil(log2(size)))"
    levels = f"aggregate({_steps(height)}, array(nodes), (x, j) -> concat(x, array({above})))"
    inner, root = F.col("size") > PAGE, F.col("tree") == TOP
    pages = pages.withColumn("levels", F.expr(levels)).select(
        "tree", F.lit(level).alias("level"), "page", "size", "levels", F.expr("levels[size(levels) - 1][0]").alias("hash"),
        F.when(inner, F.col("tree")).when(~root, F.lit(TOP)).cast("long").alias("tree_above"),
        F.when(inner, F.lit(level + 1)).otherwise(F.lit(0)).alias("level_above"),
        F.when(inner, F.col("page")).otherwise(F.col("tree")).alias("at_above"),
        F.when(inner, F.lit(copies_above)).otherwise(F.lit(copies_at_top)).alias("copies_above"))
    return pages.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))


def _grown(nodes: DataFrame, largest: int, leaves: int, spread: int | None = None) -> list[DataFrame]:
    """Stored pages of all levels over the nodes, of which a tree has at most `largest`.

    spread is the number of copies of each page, where the number of leaves below does not follow from its level.
    """
    def copies(level: int) -> int:
        return spread or -(-min(leaves, PAGE ** (level + 1)) // LEAVES_A_COPY)

    out, level = [], 0
    while True:
        pages = _pages(nodes, level, copies(level), copies(level + 1), -(-leaves // LEAVES_A_COPY))
        out.append(stored_table(gathered(pages, leaves // PAGE**level)))
        if largest <= PAGE:
            return out
        nodes = out[-1].where(f"copy = 0 AND size > {PAGE}").select(
            "tree", F.expr(f"(size + {PAGE - 1}) div {PAGE}").alias("size"), F.col("page").alias("at"), "hash")
        largest, level = -(-largest // PAGE), level + 1


def build_manifest(leaves: DataFrame) -> Manifest:
    """Store the tree over leaves (doc_id, part, leaf, received).

    leaf is the row's hash, received that of the row to be checked. Leaves are
    ordered by doc_id and, where it repeats, by their hashes; nulls come first,
    as do those among the parts.
    """
    leaves = stored_table(_placed(leaves))
    total, trees, largest = leaves.agg(F.count("*"), F.coalesce(F.max("tree") + 1, F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    pages = _grown(leaves.select("tree", "size", "at", F.col("leaf").alias("hash")), largest, total)
    roots = reduce(DataFrame.unionByName, pages).where(f"copy = 0 AND size <= {PAGE}").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("at"), "hash")
    pages += _grown(roots, trees, total, spread=max(1, -(-total // LEAVES_A_COPY)))
    return Manifest(leaves, pages[0], reduce(DataFrame.unionByName, pages[1:]))


_NODE = f"int(shiftright(c.at % {PAGE}, j))"
_BESIDE = f"coalesce(get(levels[j], {_NODE} ^ 1), X'')"
_FOLD = _digest(f"if({_NODE} % 2 = 1, concat({_BESIDE}, x), concat(x, {_BESIDE}))")
_STEP = f"""
    SELECT doc_id, leaf, own,
           aggregate({_steps("size(levels) - 1")}, folded, (x, j) -> {_FOLD}) AS folded,
           aggregate({_steps("size(levels) - 1")}, siblings, (x, j) -> concat(x, {_BESIDE})) AS siblings,
           if(c.tree <> {TOP} AND tree_above = {TOP}, hash, subroot) AS subroot, if(tree_above IS NULL, hash, NULL) AS root,
           tree_above AS tree, level_above AS level, at_above AS at, own % copies_above AS copy
    FROM {{source}} c JOIN {{pages}} p
      ON c.tree = p.tree AND c.level = p.level AND c.at div {PAGE} = p.page AND c.copy = p.copy"""
# The first step joins leaves that carry nothing yet. The others need only the upper pages, which Spark can mostly broadcast.
_CLIMB = f"""
WITH RECURSIVE climb AS (
    {_STEP.format(source="""(SELECT doc_id, leaf, at AS own, received AS folded, X'' AS siblings, CAST(NULL AS BINARY) AS subroot,
                                    tree, 0 AS level, at, 0L AS copy FROM {leaves})""", pages="{first_pages}")}
  UNION ALL
    {_STEP.format(source="climb", pages="{upper_pages}")}
)
SELECT doc_id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(root)) AS root,
       sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = root AS verified
FROM climb WHERE tree IS NULL"""


@contextmanager
def _any_number_of_rows(spark: SparkSession):
    """Lift the limit on a recursive query's rows, which is not meant for one row and more for each document."""
    before = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(_ROW_LIMIT, before)


def check_rows(manifest: Manifest) -> DataFrame:
    """For each leaf its way to the root, and whether the received row leads there too.

    Returns doc_id, leaf, subroot (root of its part), root, proof_sha256 (hash
    of all hashes beside the way, joined), folded_root and verified. All
    hashes are lower-case hexadecimal text.
    """
    spark = manifest.leaves.sparkSession
    with _any_number_of_rows(spark):
        checked = spark.sql(_CLIMB, **manifest._asdict())
        return stored_table(gathered(checked, manifest.leaves.count()))


def verify_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Check each document against the Merkle tree of all of them, as `check_rows` returns it.

    received replaces columns by the values that arrived; without it every
    row verifies. Repeated rows are leaves of their own; an empty table gives
    no rows; of very long texts only the hash is kept; columns other than
    COLUMNS are not read.
    """
    arrived = [(received or {}).get(c, F.col(c)) for c in COLUMNS]
    return check_rows(build_manifest(docs.select(
        "doc_id", F.col("lang").alias("part"), row_digest(*COLUMNS).alias("leaf"), row_digest(*arrived).alias("received"))))


def damaged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the documents whose length was altered, every seventh or so, by the tree of the unaltered ones."""
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    return verify_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            {"n_chars": F.col("n_chars") + F.when(altered, 1).otherwise(0)})
