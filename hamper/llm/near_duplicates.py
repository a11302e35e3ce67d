"""Near-duplicate documents by weighted MinHash signatures over bags of shingles.

A text is a bag of 5-word shingles, in which repeats count. Two texts are
near duplicates if their bags overlap by at least 0.8: the sum of the lesser
counts over that of the greater ones. Classes join all texts that a chain of
such links connects.

Signatures (BagMinHash) come from Poisson processes, one for each shingle and
each dyadic range of counts, whose points carry a time, a signature place and
a height within the range. A place keeps the earliest point that lies below
the text's own count of the shingle. Two signatures then agree at a place with
the probability of the overlap, and a text of n shingles needs about n points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamper.llm.components import components
from hamper.llm.frames import small, stored, unused
from hamper.llm.text import chunks, mix, shingles, words

OVERLAP = 0.8
PLACES = 128
#: Texts that overlap by 0.8 agree on all places of at least one band but for about one pair in a thousand.
BANDS, BAND_PLACES = 64, 8

_rng = np.random.default_rng(9)
_IN_BAND = np.stack([_rng.permutation(PLACES)[:BAND_PLACES] for _ in range(BANDS)])
_FACTORS = _rng.integers(0, 1 << 63, (BANDS, BAND_PLACES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) of each distinct shingle of each text of a chunk, in order of text and shingle."""
    found = shingles(words(data, offsets))
    n = len(offsets) - 1
    bits = np.uint64(max(1, n.bit_length()))
    own = np.repeat(np.arange(n, dtype=np.uint64), np.diff(found.offsets))
    keys, counts = np.unique((own << (np.uint64(64) - bits)) | (found.hashes >> bits), return_counts=True)
    # 48 bits of the hash are left for any chunk, so that a shingle is the same in all of them.
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), \
        (keys << bits) >> np.uint64(16), counts


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """n x PLACES signatures of the texts that `bags` gave; infinite for a text without shingles."""
    levels = np.ceil(np.log2(count)).astype(int) + 1
    own = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(own)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.maximum(low, 1.0)
    key, text, count = mix(shingle[own] * np.uint64(64) + level.astype(np.uint64)), text[own], count[own]
    time, times = np.zeros(len(own)), np.full(n * PLACES, np.inf)
    step = 0
    while len(key):
        step = (step + 0x9E3779B97F4A7C15) % 2**64
        dice = mix(key + np.uint64(step))
        time = time - np.log(((dice >> np.uint64(12)).astype(float) + 0.5) / 2.0**52) / (PLACES * length)
        dice = mix(dice)
        height = low + length * ((dice >> np.uint64(32)).astype(float) / 2.0**32)
        below = height < count
        place = text * PLACES + (dice & np.uint64(PLACES - 1)).astype(np.int64)
        np.minimum.at(times, place[below], time[below])
        going = time < times.reshape(n, PLACES).max(1)[text]
        key, text, count, time, low, length = (x[going] for x in (key, text, count, time, low, length))
    return times.reshape(n, PLACES).astype(np.float32)


def bands(texts: pa.Array) -> pa.Array:
    """Hashes of each text's BANDS bands; none for a text without words."""
    out = []
    for _, _, data, offsets in chunks(texts):
        text, shingle, count = bags(data, offsets)
        n = len(offsets) - 1
        found = signatures(text, shingle, count, n).view(np.uint32).astype(np.uint64)
        hashes = np.stack([mix((found[:, at] * by).sum(1) + np.uint64(i)) for i, (at, by) in enumerate(zip(_IN_BAND, _FACTORS))], 1)
        some = np.bincount(text, minlength=n) > 0
        ends = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))]).astype(np.int32)
        out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[some].ravel().view(np.int64))))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int64()))


def elements(texts: pa.Array) -> pa.Array:
    """Each text's bag as a sorted set: the hash of each shingle with its first, second, ... occurrence."""
    out = []
    for _, _, data, offsets in chunks(texts):
        text, shingle, count = bags(data, offsets)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        values = mix(np.repeat(shingle, count) * np.uint64(0x2545F4914F6CDD1D) + nth.astype(np.uint64)).view(np.int64)
        ends = np.searchsorted(np.repeat(text, count), np.arange(len(offsets)))
        out += [np.sort(values[a:b]) for a, b in zip(ends, ends[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def common(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of elements that two bags, given as `elements`, have in common."""
    return pa.array([len(np.intersect1d(a.values.to_numpy(), b.values.to_numpy(), assume_unique=True))
                     for a, b in zip(left, right)], pa.int64())


def _compared(pairs: DataFrame, bag: DataFrame) -> DataFrame:
    """Pairs (a, b) with the size of what their texts have in `common`, and whether that makes them `linked`."""
    left, right = (bag.select(F.col("n").alias(x), F.col("elements").alias(f"{x}_bag")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.arrow_udf(common, "bigint")("a_bag", "b_bag"))
    total = F.size("a_bag") + F.size("b_bag") - F.col("common")
    return both.select("a", "b", "common", (F.col("common") >= OVERLAP * total).alias("linked"))


def _may_link(a: str, b: str) -> Column:
    """Whether two texts of a band can overlap enough.

    What both have in common lies either in what each has in common with the
    band's centre, or in what each shares with any text besides.
    """
    inside = F.least(F.col(f"{a}.common"), F.col(f"{b}.common"))
    outside = F.least(*[F.col(f"{x}.shared") - F.col(f"{x}.common") for x in (a, b)])
    return inside + outside >= OVERLAP * (F.col(f"{a}.size") + F.col(f"{b}.size") - inside - outside)


def text_links(texts: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """Enough links (a, b) between the numbered texts (n, key, doc_id, bands) to connect every class.

    Texts that share a band are candidates. Those of a band are first compared
    with one of them only: the one with the least share of shingles of its
    own, to which nearly all links of a group of edited copies lead. Then
    every remaining pair of a band whose texts are not yet connected is
    compared too, unless the counts known by then rule out a link.
    """
    member = texts.select("n", F.explode("bands").alias("band"))
    shared = member.groupBy("band").agg(F.min("n").alias("lo"), F.max("n").alias("hi")).where("lo < hi").select("band")
    member = stored(member.join(shared, "band"))
    wanted = texts.join(member.select("n").distinct(), "n").select("n", F.col(key).alias("text_key"), F.col("doc_id").alias("first_id"))
    wanted = stored(wanted)
    bag = docs.join(small(wanted, wanted.count()), (docs[key] == wanted["text_key"]) & docs["doc_id"].eqNullSafe(wanted["first_id"]))
    bag = stored(bag.select("n", F.arrow_udf(elements, "array<bigint>")("text").alias("elements")).dropDuplicates(["n"]))

    single = bag.select("n", F.explode("elements").alias("e")).groupBy("e").agg(F.count("*").alias("c"), F.min("n").alias("n"))
    single = single.where("c = 1").groupBy("n").agg(F.count("*").alias("single"))
    sizes = bag.select("n", F.size("elements").alias("size")).join(single, "n", "left")
    sizes = sizes.withColumn("shared", F.col("size") - F.coalesce("single", F.lit(0))).where(F.col("shared") >= OVERLAP * F.col("size"))
    # Numbers that follow the order make the least number of a band its best centre.
    ranked = stored(sizes.orderBy(F.col("shared") / F.col("size"), ascending=False).select(
        F.monotonically_increasing_id().alias("rank"), "n", "size", "shared"))
    bag = bag.join(ranked.select("n", "rank"), "n").select(F.col("rank").alias("n"), "elements")
    member = member.join(ranked, "n").select("band", F.col("rank").alias("n"), "size", "shared")

    centre = member.groupBy("band").agg(F.min("n").alias("centre"))
    pairs = member.join(centre, "band").where("n <> centre").select(F.col("n").alias("a"), F.col("centre").alias("b")).distinct()
    pairs = stored(_compared(pairs, bag))
    links = pairs.where("linked").select("a", "b")

    roots = components(links)
    member = member.join(roots, member["n"] == roots["node"], "left").select(
        "band", "n", "size", "shared", F.coalesce("root", "n").alias("root"))
    mixed = member.groupBy("band").agg(F.min("root").alias("main"), F.max("root").alias("last"), F.min("n").alias("centre"))
    member = member.join(mixed.where("main < last").drop("last"), "band").where("n <> centre")
    member = stored(member.join(pairs.select(F.col("a").alias("n"), F.col("b").alias("centre"), "common"), ["n", "centre"]))
    member = stored(member.join(member.groupBy("n").agg(F.collect_list("band").alias("bands")), "n"))
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.root") != F.col("y.root")) & _may_link("x", "y")
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.n") < F.col("y.n"))
    # Two texts that share several bands meet in the least of them alone.
    once &= F.col("x.band") == F.array_min(F.array_intersect("x.bands", "y.bands"))
    rest = member.where("root <> main").alias("x").join(member.alias("y"), apart & once)
    rest = rest.select(F.col("x.n").alias("a"), F.col("y.n").alias("b"))
    links = links.unionByName(_compared(rest, bag).where("linked").select("a", "b"))
    back = ranked.select(F.col("rank"), F.col("n"))
    for end in "ab":
        links = links.join(back.withColumnsRenamed({"rank": end, "n": f"{end}_n"}), end)
    return links.select(F.col("a_n").alias("a"), F.col("b_n").alias("b"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Add `class_number` and `class_id`, the least doc_id among a document's near duplicates and copies; its own if it has none.

    Equal texts are handled as one, however many there are. Null and empty
    texts are copies of each other; texts without words have only exact
    copies. Null doc_ids are passed over for class_id unless a class has no
    others. class_number tells apart classes whose texts share a doc_id; it may
    differ between runs. Columns named like these two are replaced.
    """
    docs = docs.drop("class_id", "class_number")
    (key,) = unused(docs, "text_key")
    keyed = docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        F.unhex(F.md5(F.col("text"))).alias(key), "doc_id", "text")
    texts = keyed.withColumn("bands", F.arrow_udf(bands, "array<bigint>")("text")).groupBy(key).agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    texts = stored(texts.withColumn("n", F.monotonically_increasing_id()))
    roots = components(text_links(texts, keyed, key))
    linked = roots.join(texts.select(F.col("n").alias("node"), "doc_id", key), "node")
    classes = linked.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    linked = linked.join(classes, "root").select(F.col(key).alias("node_key"), "class_id", "root")
    classes = texts.select(key, "doc_id", "n").join(linked, F.col(key) == F.col("node_key"), "left").select(
        F.col(key).alias("node_key"), F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("root", "n").alias("class_number"))
    docs = docs.withColumn(key, F.unhex(F.md5(F.coalesce("text", F.lit("")))))
    # Stored first, so that Spark can split the join on a text with very many copies.
    classes = stored(classes)
    return docs.join(classes, F.col(key) == F.col("node_key")).drop(key, "node_key")


def first_of_class(docs: DataFrame) -> DataFrame:
    """One document of each class: the one whose doc_id names the class. Of repeated rows one stays."""
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    kept = duplicate_classes(packed).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    # Rows of one doc_id may hold different texts of the class.
    return kept.dropDuplicates(["class_number"]).select("document.*")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return duplicate_classes(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select("doc_id", "class_id")
