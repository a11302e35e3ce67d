"""Language filters against plain sets of n-grams, and on documents that they were not learned from."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hamper.llm import languages

SCHEMA = "doc_id long, text string, lang string, place int, found string"


def plain_grams(text):
    letters = "".join(c if c > "\x7f" or c.isalpha() else " " for c in (text or "").translate({i: i + 32 for i in range(65, 91)}))
    out = []
    for word in letters.split(" "):
        b = b" " + word.encode() + b" "
        out += [b[i:i + n] for n in languages.SIZES for i in range(len(b) - n + 1) if word]
    return out


def prose(rng, parts, n):
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ö"], "cc": ["ção", "lho", "mi", "tu"]}


def test_shares_equal_plain_sets(monkeypatch):
    rng = random.Random(2)
    texts = [prose(rng, PARTS[x], n) for x in PARTS for n in (1, 5, 300)] + ["", None, "12 !", "a", "é", "x" * 5000, "Ab-cd  EF"]
    profiles = {x: prose(rng, PARTS[x], 30) for x in PARTS}
    hashed = {}
    for name, text in profiles.items():
        (grams,) = languages.distinct_grams(pa.array([text])).to_pylist()
        assert len(grams) == len(set(plain_grams(text)))
        hashed[name] = [g >> 3 for g in grams]
    filters = languages.build_filters(hashed)
    want = np.array([[np.mean([g in set(plain_grams(p)) for g in plain_grams(t)] or [0]) for p in profiles.values()] for t in texts])
    for size in (1 << 20, 400):
        monkeypatch.setattr(languages, "SLICE_BYTES", size)
        got = languages.shares(pa.array(texts, pa.string()), filters)
        assert abs(got - want).max() < 0.03


def test_many_languages_share_the_filters():
    rng = np.random.default_rng(3)
    profiles = {f"l{i}": rng.integers(0, 1 << 32, 50) for i in range(70)}
    filters = languages.build_filters(profiles)
    for i, grams in enumerate(profiles.values()):
        slots = [(grams.astype(np.uint32) * by) >> np.uint32(32 - languages.SLOT_BITS) for by in languages._SLOTS]
        masks = filters.masks[i // 64]
        assert ((masks[slots[0]] & masks[slots[1]]) >> np.uint64(i % 64) & np.uint64(1)).all()


def test_unseen_documents_are_recognised(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, PARTS[x], rng.randint(3, 60)), x, 1, "x") for i, x in enumerate(rng.choices(list(PARTS), k=300))]
    odd = [(900, None, "aa", 1, "x"), (901, "", None, 1, "x"), (902, "12 - ?", "bb", 1, "x"), (903, "語", None, 1, "x"), (None, "kalo mitu kaka", "aa", 1, "x"), rows[0]]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    filters = languages.learn_languages(docs.where("doc_id % 2 = 0"))
    assert sorted(filters.languages) == sorted(PARTS)
    got = docs.withColumn("best", languages.language(spark, filters)).collect()
    assert all(r.best.lang == r.lang for r in got if r.doc_id is None or r.doc_id < 900)
    special = {r.doc_id: r.best for r in got if r.doc_id and r.doc_id >= 900}
    assert all(special[i].lang == "und" and special[i].score == 0 for i in (900, 901, 902))
    assert special[903].lang == filters.languages[0]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, 1, "x")], SCHEMA)
    for some in (docs, docs.limit(0)):
        filters = languages.learn_languages(some)
        assert [r.best.lang for r in docs.select(languages.language(spark, filters).alias("best")).collect()] == ["und"]


def test_held_out_accuracy(spark, sf001):
    got = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
