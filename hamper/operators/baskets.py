"""Market-basket analysis: frequent product sets and association rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamper.session import work_dir


def order_baskets(lines: DataFrame) -> DataFrame:
    """One row per non-null order: the set of its non-null products.

    A basket holds distinct products, so its size is bounded by the catalog.
    """
    return (
        lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def subsets(items: Column, k: int, together: Column | None = None) -> Column:
    """All k-element subsets of a sorted array, as arrays, produced inside each row.

    together maps an item to the later ones that it may share a subset with;
    without it, all subsets are listed.
    """
    def extended(found: Column, left: int) -> Column:
        """Add an item to each (subset, items that may follow), `left` times."""
        if not left:
            return F.transform(found, lambda x: x["chosen"])
        longer = F.flatten(F.transform(found, lambda x: F.transform(x["after"], lambda y, i: F.struct(
            F.concat(x["chosen"], F.array(y)).alias("chosen"), following(x["after"], y, i).alias("after")))))
        return extended(longer, left - 1)

    def following(after: Column, item: Column, place: Column) -> Column:
        rest = F.slice(after, place + 2, F.size(after))
        return rest if together is None else F.array_intersect(rest, F.coalesce(together[item], F.array().cast("array<bigint>")))

    return extended(F.array(F.struct(F.array().cast("array<bigint>").alias("chosen"), items.alias("after"))), k)


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01, max_size: int = 4) -> DataFrame:
    """Product sets of size 1..max_size in at least ceil(min_support * B) baskets.

    Level by level: a basket keeps only products that occur in some frequent
    set of the previous level (Apriori), its k-element subsets are generated
    inside the row, from the third level on without those that hold a rare
    pair, and the subsets are counted with a map-side-combined aggregate.
    The support bounds the number of frequent pairs, which the plan holds. A product in most baskets therefore costs one partial count
    per task, never one task holding its baskets. A basket's subsets are
    bounded by the catalog size, not by the data. The minimum count is
    computed exactly from the basket count B.
    """
    spark = lines.sparkSession
    work_dir(spark)
    baskets = order_baskets(lines).checkpoint()
    b = baskets.count()
    schema = "items array<bigint>, size int, orders bigint, support double"
    if b == 0:
        return spark.createDataFrame([], schema)
    min_count = -(-int(round(min_support * 1_000_000)) * b // 1_000_000)
    levels = []
    keep = together = None
    for k in range(1, max_size + 1):
        items = baskets.select(F.col("items") if keep is None else F.array_sort(
            F.array_intersect("items", F.array(*[F.lit(x).cast("bigint") for x in keep])))
            .alias("items")).where(F.size("items") >= k)
        sets = items.select(F.explode(subsets(F.col("items"), k, together)).alias("items"))
        counted = (sets.groupBy("items").agg(F.count(F.lit(1)).alias("orders"))
                   .where(F.col("orders") >= min_count)).checkpoint()
        found = sorted({x for r in counted.select(F.explode("items")).distinct().collect()
                        for x in r})
        if not found:
            break
        levels.append(counted.select("items", F.lit(k).alias("size"), "orders"))
        keep = found
        if k == 2:
            together = _pairs(counted)
    if not levels:
        return spark.createDataFrame([], schema)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("items", "size", "orders", (F.col("orders") / F.lit(b)).alias("support"))


def _pairs(counted: DataFrame) -> Column:
    """A map from each product to the later ones with which it forms a frequent pair."""
    later: dict[int, list[int]] = {}
    for (a, b), in counted.select("items").collect():
        later.setdefault(a, []).append(b)
    return F.create_map(*[x for a, b in sorted(later.items()) for x in (
        F.lit(a).cast("bigint"), F.array(*[F.lit(y).cast("bigint") for y in sorted(b)]))])


def association_rules(itemsets: DataFrame, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent from frequent itemsets of size 2 and more.

    Each itemset is exploded into one rule per member; the antecedent's and
    the consequent's counts come from equi-joins on the (small) itemset table.
    """
    multi = itemsets.where(F.col("size") >= 2).select("items", "support", F.col("orders").alias("_n_s"))
    rules = multi.select("items", "support", "_n_s", F.explode("items").alias("consequent")).withColumn(
        "antecedent", F.array_except("items", F.array("consequent")))
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("orders").alias("_n_a"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("_share"))
    j = rules.join(ante, "antecedent").join(single, "consequent")
    confidence = F.col("_n_s") / F.col("_n_a")
    out = j.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent",
        "support",
        confidence.alias("confidence"),
        (confidence / F.col("_share")).alias("lift"),
    )
    return out.where(F.col("confidence") >= min_confidence)
