"""Corpus operators against brute force, on small tables with nulls, repeats, empty and long texts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hamper.llm import decontamination, fingerprints, mixing, near_duplicates, quality, repeats, revisits, sharding, toxicity
from hamper.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, overlap int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered_words(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def bag(text):
    w = lowered_words(text)
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def prose(rng, n):
    return " ".join("".join(rng.choices("aeioubdfgklmnprst", k=rng.randint(2, 8))) for _ in range(n))


def rows():
    """Invented documents: copies, edited copies, a shared passage, and rows that lack something."""
    rng = random.Random(4)
    base, shared = prose(rng, 300), prose(rng, 60)
    out = [(i, prose(rng, rng.randint(1, 200)), "en", f"s{i % 3}") for i in range(40)]
    out += [(100 + i, base, "en", "s0") for i in range(6)]
    for i in range(12):
        words = base.split()
        for _ in range(i):
            words[rng.randrange(300)] = prose(rng, 1)
        out.append((120 + i, " ".join(words), "de", "s1"))
    out += [(150 + i, f"{prose(rng, 30)} {shared} {prose(rng, 40)}", None, "s2") for i in range(5)]
    out += [(200, None, None, None), (201, "", "en", "s0"), (202, "?!", "en", None), (203, "la " * 3000, "fr", "s1"),
            (204, "Ünïcode\nçà ñ " * 30, "fr", "s1"), (None, base, "en", "s0"), (7, "another text of id seven", "en", "s9"), out[3], out[3]]
    return [(i, t, lang, source, len(t) if t is not None else None, "x", 1) for i, t, lang, source in out]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    texts = {r[0]: r[1] for r in rows()}
    items = [(1, " ".join(texts[150].split()[40:70])), (2, "id seven"), (3, None), (3, "not to be found anywhere at all"), (None, "")]
    return spark.createDataFrame(items, "item_id long, text string")


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(512).selectExpr("int(id % 8) a", "int(id / 8) % 8 b", "int(id / 64) c")
    path = [tuple(r)[:3] for r in cells.withColumn("at", sharding.curve_index([F.col(x) for x in "abc"], 3)).orderBy("at").collect()]
    assert len(set(path)) == 512
    assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


@pytest.mark.parametrize("shards", [7, 500])
def test_shards_hold_equally_many_rows(docs, shards):
    found = sharding.hilbert_shards(docs, shards, block_rows=10)
    assert set(found.columns) == set(docs.columns) | {"slot"}
    places = Counter((r.shard, r.slot) for r in found.collect())
    counts = Counter(s for s, _ in places)
    assert len(places) == docs.count() and max(counts.values()) - min(counts.get(s, 0) for s in range(shards)) <= 1
    assert all((s, i) in places for s, n in counts.items() for i in range(n))


def test_shards_keep_columns_of_any_name(docs):
    names = ["curve", "tie", "block", "before", "rows", "cell", "parts", "size", "in_block"]
    found = sharding.hilbert_shards(docs.select("*", *[F.lit(n).alias(n) for n in names]))
    assert {tuple(r) for r in found.select(names).collect()} == {tuple(names)}


def test_text_values_are_ranked_whole(spark):
    """Sources that begin alike still get steps of their own if one begins otherwise."""
    names = ["a"] + [f"https://news.example/{c}" for c in "bcdefg"] + [None]
    docs = spark.createDataFrame([(i, names[i % 8], "x") for i in range(800)], "doc_id long, source string, lang string")
    source, lang = sharding._steps(docs, ["source", "lang"], 4)
    found = {r[0]: (r[1], r[2]) for r in docs.select("source", source, lang).distinct().collect()}
    assert [found[n] for n in names] == [(i, 0) for i in range(7)] + [(0, 0)]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    many = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "b", "c", None]), float(rng.randint(1, 9))) for i in range(3000)]
    docs = spark.createDataFrame(many, "doc_id long, text string, source string, liking double")
    for preference in (None, "liking"):
        mixed = mixing.mix_sources(docs, preference=preference).withColumn("size", mixing.word_count()).toPandas()
        by = mixed.assign(taken=mixed.copies * mixed["size"]).groupby("source", dropna=False)
        assert (by.taken.sum() - by.target.first()).abs().max() <= 60
        assert mixed.copies.max() <= 3 and abs(by.target.first().sum() - mixed["size"].sum()) < 1
    liked = mixed[mixed.source == "a"].groupby("liking").copies.mean()
    assert liked[9.0] > liked[1.0]


def test_source_limits_are_shared_out(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 780.0, "b": 30.0, "c": 300.0, None: 0.0})


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_words_are_found(docs, benchmark, block_bytes):
    items = {}
    for r in benchmark.collect():
        w = lowered_words(r.text)
        for i in range(max(0, len(w) - 9) or bool(w)):
            items.setdefault(tuple(w[i:i + 10]), set()).add("" if r.item_id is None else str(r.item_id))
    expected = []
    for r in docs.collect():
        w, hit, found = lowered_words(r.text), set(), set()
        for key, ids in items.items():
            for i in range(len(w) - len(key) + 1):
                if tuple(w[i:i + len(key)]) == key:
                    hit |= set(range(i, i + len(key)))
                    found |= ids
        expected.append((str(r.doc_id), len(w), len(hit), sorted(found)))
    got = decontamination.find_overlaps(docs, benchmark, block_bytes).collect()
    assert sorted((str(r.doc_id), r.overlap.n_words, sum(h.end - h.start for h in r.overlap.hits), r.overlap["items"]) for r in got) == sorted(expected)
    assert any(n for _, _, n, _ in expected)


def test_next_text_and_edit(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "RUN_BYTES", 2000)
    filled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = sorted(((-1 if r.doc_id is None else r.doc_id), r.text) for r in filled.collect())
    expected = Counter((i, t, ordered[(k + 1) % len(ordered)][1]) for k, (i, t) in enumerate(ordered))
    got = Counter((-1 if r.doc_id is None else r.doc_id, r.text, r.following) for r in fingerprints.with_next_text(filled, "following").collect())
    assert got == expected


def test_sketches_estimate_and_merge():
    rng = random.Random(2)
    a, b = prose(rng, 4000), prose(rng, 2000)
    x, y, both = fingerprints.text_sketches(pa.array([a, a + " " + b, b]))
    assert fingerprints.resemblance(x, y) == pytest.approx(2 / 3, abs=0.13)
    assert fingerprints.containment(x, y) == pytest.approx(1, abs=0.2)
    assert fingerprints.distinct_shingles(y) == pytest.approx(6000, rel=0.3)
    assert len(np.setdiff1d(fingerprints.merged(x, both), y)) <= 4
    assert np.array_equal(fingerprints.decoded(fingerprints.encoded(x)), x)


def test_near_duplicate_classes(docs):
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.text or "", []).append(r.doc_id)
    keys, parent = list(texts), {t: t for t in texts}

    def top(t):
        return t if parent[t] == t else top(parent[t])

    bags = {t: bag(t) for t in keys}
    for i, a in enumerate(keys):
        for b in keys[:i]:
            common = sum((bags[a] & bags[b]).values())
            if common and common >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - common):
                parent[top(a)] = top(b)
    classes = {}
    for t in keys:
        classes.setdefault(top(t), []).extend(i for i in texts[t] if i is not None)
    got = near_duplicates.duplicate_classes(docs).collect()
    assert len(got) == docs.count()
    assert all(r.class_id == min(classes[top(r.text or "")]) for r in got)
    assert near_duplicates.first_of_class(docs).count() == len(classes)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    assert dict(components(links).collect()) == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_suffixes_are_sorted():
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    data[1000:1400], data[2000:2300] = data[200:600], 97
    starts = np.arange(2900)
    order, rank = repeats.sort_suffixes(data, starts)
    texts = [data[s:s + 100].tobytes() for s in starts]
    assert [texts[i] for i in order] == sorted(texts) and len(set(rank)) == len(set(texts))


def assert_repeats_are_removed(docs):
    seen, expected = {}, []
    everything = sorted(((-1 if r.doc_id is None else r.doc_id), r.text or "") for r in docs.collect())
    for i, text in everything:
        data, marks, own = text.encode(), np.zeros(len(text.encode()), bool), set()
        for j in range(len(data) - 99):
            s = data[j:j + 100]
            if s in own or seen.get(s, i) < i:
                marks[j:j + 100] = True
            own.add(s)
            seen.setdefault(s, i)
        left = np.frombuffer(data, np.uint8)[~marks].tobytes()
        expected.append((i, len(data), int(marks.sum()), hashlib.sha256(left).hexdigest()))
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_repeats_are_removed(docs):
    assert_repeats_are_removed(docs)


@pytest.mark.parametrize("first, copies", [(1, 2), (1, 3), (None, 2)])
def test_repeats_of_a_repeated_first_row_are_removed(spark, first, copies):
    rng = random.Random(6)
    shared = prose(rng, 60)
    texts = [(first, f"{prose(rng, 9)} {shared} {prose(rng, 9)}")] * copies + [(i, f"{prose(rng, 9)} {shared} {prose(rng, 9)}") for i in (2, 3)]
    assert_repeats_are_removed(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1))


def test_texts_of_one_id_are_told_apart(spark):
    """Two of these texts agree in the last 24 bits of their hash; one repeats within itself."""
    digits = [F.sha2((F.col("id") * 4 + i).cast("string"), 512) for i in range(2)]
    texts = spark.range(40_000).select("id", F.concat(digits[0], F.when(F.col("id") % 2 == 0, digits[0]).otherwise(digits[1])).alias("text"))
    short = texts.withColumn("short", F.pmod(F.xxhash64("text"), F.lit(2**24)))
    alike = short.groupBy("short").agg(F.collect_list("text").alias("texts"), F.sum(F.col("id") % 2).alias("odd")).where("odd = 1 and size(texts) = 2")
    alike = alike.orderBy("short").select(F.lit(None).cast("long").alias("doc_id"), F.explode("texts").alias("text"))
    assert alike.count() >= 2
    assert_repeats_are_removed(alike)


def test_toxicity_learns_misspelt_insults():
    """The insults are invented syllables."""
    rng = random.Random(3)
    labels = np.arange(800) % 2
    texts = [" ".join(f"{prose(rng, 15)} {rng.choice(['zorgwix', 'vekquaz']) if y else ''}" for _ in range(rng.randint(1, 9)))
             for y in labels]
    model = toxicity.train(texts[:600], labels[:600])
    assert np.mean((toxicity.score(pa.array(texts[600:]), model) >= 0.5) == labels[600:]) > 0.95
    assert toxicity.score(pa.array(["you zorgwixx", None, ""]), model)[0] >= 0.5
    assert toxicity.score(pa.array(["a", None]), toxicity.train([], np.empty(0))).max() < 0.01


def test_trees_learn_from_statistics():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(int)
    forest = quality.fit(x[:1500], y[:1500], np.ones(1500), trees=40)
    assert np.mean((quality.predict(forest, x[1500:]) >= 0.5) == y[1500:]) > 0.97
    assert quality.statistics(pa.array(["", None, "a b\nc"])).shape == (3, len(quality.STATISTICS))


def test_classifiers_score_every_row(spark, docs, none):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(40)] + [(None, None, 1), (3, 1, 0)], "doc_id long, quality int, toxic int")
    for rate in (toxicity.toxicity, quality.quality):
        scores = docs.select(rate(docs, labels).alias("s")).collect()
        assert len(scores) == docs.count() and all(0 <= r.s <= 1 for r in scores)
        assert none.select(rate(none, labels.limit(0)).alias("s")).count() == 0


@pytest.mark.parametrize("score, label, least", [(toxicity.score_toxicity, "toxic", 0.93), (quality.score_quality, "quality", 0.98)])
def test_held_out_accuracy(spark, data_dir, score, label, least):
    root = f"{data_dir}/sf0.1"
    found = score(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0] > least


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour):
        return f"2024-01-{day:02} {hour:02}:00:00"

    records = [(1, "HTTP://Shop.example:80", at(1, 1), "response", {"ETag": '"a"', "Content-Type": "text/html", "Date": "1"}, "one"),
               (2, "http://shop.example/#top", at(3, 1), "revisit", {"etag": 'W/"a"', "date": "2", "Content-Type": "none"}, None),
               (3, "http://shop.example/", at(3, 2), "response", {"ETag": '"b"'}, "two"),
               (4, "http://shop.example/", at(3, 3), "revisit", {"ETag": '"a"'}, None),
               (5, "http://shop.example/", at(9, 3), "revisit", None, None),
               (6, "http://shop.example/other", at(9, 3), "revisit", {}, None), (7, None, None, "revisit", {}, None), (8, None, None, None, None, None)]
    records = spark.createDataFrame(records, "record_id long, url string, time string, kind string, headers map<string,string>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(records.withColumn("time", F.to_timestamp("time"))).collect()}
    assert {i: (r.state, r.response_id, r.body) for i, r in got.items()} == {
        2: ("resolved", 1, "one"), 4: ("changed", 3, None), 5: ("resolved", 3, "two"), 6: ("missing", None, None), 7: ("missing", None, None)}
    assert got[2].headers == {"etag": 'W/"a"', "content-type": "text/html", "date": "2"}


def test_pipeline_keeps_the_columns(spark, docs, benchmark, tmp_path):
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    benchmark.write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    left = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, root)
        assert left.columns == docs.columns, name
    final = corpus_pipeline.run(spark, root)
    assert final.where("text like '%id seven%'").count() == 0 < final.count()
