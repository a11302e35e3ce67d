"""Bottom-k sketches of documents.

A text's sketch holds the k least hashes of its 5-word shingles. The sketch
of a union is the k least values of both sketches, so sketches merge across
parts, and they estimate resemblance, containment and the number of distinct
shingles without the texts.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamper.llm.frames import unused
from hamper.llm.text import chunks, shingles, words

K = 128
RUN_BYTES = 16 << 20
MAX_RUNS = 10_000


def text_sketches(texts: pa.Array, k: int = K) -> list[np.ndarray]:
    """The k least distinct shingle hashes of each text, ascending; none for a text without words."""
    out = []
    for _, _, data, offsets in chunks(texts):
        found = shingles(words(data, offsets))
        for a, b in zip(found.offsets, found.offsets[1:]):
            own = found.hashes[a:b]
            if len(own) > 8 * k:  # the least ones suffice, unless they repeat
                least = np.unique(np.partition(own, 2 * k)[:2 * k])
                own = least if len(least) >= k else own
            out.append(np.unique(own)[:k])
    return out


def merged(a: np.ndarray, b: np.ndarray, k: int = K) -> np.ndarray:
    """Sketch of the union of two sets of shingles."""
    return np.union1d(a, b)[:k]


def distinct_shingles(sketch: np.ndarray, k: int = K) -> float:
    """Estimated number of distinct shingles; exact below k."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / ((float(sketch[-1]) + 1) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of the union's shingles that both have; 1 for two empty sketches."""
    union = merged(a, b, k)
    if not len(union):
        return 1.0
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True).sum() / len(union))


def containment(a: np.ndarray, b: np.ndarray, k: int = K) -> float:
    """Estimated share of a's shingles that b has too; 1 for an empty a."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k) / distinct_shingles(a, k))


def encoded(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype(">u8").tobytes()).decode()


def decoded(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def fingerprint(text: Column) -> Column:
    """A text's sketch as a string; equal texts have equal ones, texts without words the empty one."""
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(map(encoded, text_sketches(texts)), pa.string())

    return F.arrow_udf(encode, "string")(text)


COMPARED = "fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compared(texts: pa.Array, following: pa.Array, edited: pa.Array) -> pa.Array:
    own, changed = text_sketches(texts), text_sketches(edited)
    # The next text mostly is the next row's, whose sketch is there already.
    same = pc.fill_null(pc.equal(following[:-1], texts[1:]), False).to_numpy(zero_copy_only=False)
    other = np.flatnonzero(np.append(~same, True)) if len(texts) else np.empty(0, np.int64)
    after = dict(zip(other.tolist(), text_sketches(following.take(pa.array(other)))))
    after = [after[i] if i in after else own[i + 1] for i in range(len(own))]
    return pa.StructArray.from_arrays(
        [pa.array(map(encoded, own), pa.string()), pa.array(map(encoded, changed), pa.string()),
         pa.array(map(resemblance, own, changed), pa.float64()), pa.array(map(resemblance, own, after), pa.float64())],
        ["fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def with_next_text(docs: DataFrame, name: str) -> DataFrame:
    """Add the next document's text, by ascending doc_id; after the last comes the first.

    Documents are dealt out in runs of doc_ids of about RUN_BYTES of text, at
    most MAX_RUNS of them. The first document of each run is also sent to the
    end of the run before it. Equal doc_ids are ordered by text; a null doc_id
    comes first.
    """
    key, run, guest = unused(docs, "key", "run", "guest")
    docs = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = int(min(MAX_RUNS, size // RUN_BYTES + 1))
    parts = [i / runs for i in range(runs)]
    bounds = docs.agg(F.min(key), F.percentile_approx(key, parts, 100 * runs)).first()
    firsts = np.unique([bounds[0], *bounds[1]]) if bounds[1] else np.zeros(1, np.int64)

    def places(keys: pa.Array) -> pa.Array:
        at = np.searchsorted(firsts, keys.to_numpy(), "right") - 1
        leads = firsts[at] == keys.to_numpy()
        return pa.array([[{"run": a, "guest": False}] + [{"run": (a - 1) % len(firsts), "guest": True}] * lead
                         for a, lead in zip(at.tolist(), leads.tolist())],
                        pa.list_(pa.struct([("run", pa.int32()), ("guest", pa.bool_())])))

    places = F.arrow_udf(places, "array<struct<run: int, guest: boolean>>")
    dealt = docs.withColumn(run, F.explode(places(key))).withColumn(guest, F.col(f"{run}.guest"))
    order = Window.partitionBy(f"{run}.run").orderBy(guest, key, "text")
    return dealt.withColumn(name, F.lead("text").over(order)).where(~F.col(guest)).drop(key, run, guest)


def edited_text(text: Column, following: Column) -> Column:
    """The text with its last quarter replaced by as many characters from the start of the following one."""
    n = F.length(text)
    quarter = F.floor(n / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - quarter), F.substring(following, F.lit(1), quarter))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, with their likeness and that to the next document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next_text(docs, "following").withColumn("edited", edited_text(F.col("text"), F.col("following")))
    return docs.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"),
                       F.arrow_udf(_compared, COMPARED)("text", "following", "edited").alias("c")).select(
        "doc_id", "n_chars", "edited_sha256", "c.*")
