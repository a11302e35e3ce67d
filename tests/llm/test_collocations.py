"""Collocations against counting every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hamper.llm import collocations

SCHEMA = "doc_id long, text string, lang string, words int, phrase string, n int"


def expected(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            w = re.findall("[^ \t]+", piece)
            total[lang] += len(w)
            for k in (1, 2, 3):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
                   for q, b in candidates.items() if p[0] in q):
                continue
            cut = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-cut[0], -a, " ".join(p).encode(), cut))
        for i, (_, a, phrase, cut) in enumerate(sorted(found)[:best]):
            out.append((lang, i + 1, phrase.decode(), -a, cut[2], cut[3], total[lang], cut[0]))
    return sorted(out)


def rows():
    """Made-up texts over few words, so that phrases repeat, with odd blanks, stops and long words."""
    rng = random.Random(8)
    vocabulary = ["the", "New", "York", "of", "été", "a", "b", "x y", "z" * 30, "=" * 50, "in", "to"]
    out = []
    for i in range(300):
        n = rng.randint(0, 60)
        text = "".join(rng.choices(vocabulary, weights=range(1, 13))[0] + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(n))
        out.append((text, rng.choice(["en", "en", "de", None, "und", ""])))
    return out + [(None, "en"), ("", "en"), (" ., ", "de"), ("la " * 50_000, "fr"), ("no stop here at all " * 9000, "fr"), ("q" * 100_000, "fr"), out[0], out[0]]


@pytest.mark.parametrize("best", [2000, 9])
def test_equals_counting_in_memory(spark, best):
    docs = spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, (t, lang) in enumerate(rows())], SCHEMA).repartition(3)
    got = collocations.collocations(docs, best=best)
    assert sorted(map(tuple, got.collect())) == expected(rows(), 10, best)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("slice_bytes", [40, 64, 1000])
def test_slices_keep_every_phrase(monkeypatch, slice_bytes):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    text = "aa bb cc dd ee ff gg hh ii jj kk ll mm nn oo pp qq rr. ss tt " + "u" * 200 + " vv ww"
    found = Counter()
    for s in collocations._suffixes(pa.array([text, None, "xx yy"]), np.array([0, 0, 1])):
        for i, room in enumerate(s.room):
            found[tuple(s.words[j].decode() for j in s.ids[i:i + room])] += 1
    pieces = [p.split() for p in text.split(".")] + [["xx", "yy"]]
    assert found == Counter(tuple(p[i:i + 3]) for p in pieces for i in range(len(p)))


def test_quicksort_counts_equal_columns():
    keys = np.random.default_rng(1).integers(-1, 4, (3, 2000)).astype(np.int32)
    keys[0] = abs(keys[0])
    keys[2][keys[1] < 0] = -1
    depths, at, sizes = collocations.equal_partitions(keys)
    got = {tuple(keys[:d, i]): n for d, i, n in zip(depths, at, sizes)}
    want = Counter(tuple(c[:d]) for c in keys.T.tolist() for d in (1, 2, 3) if min(c[:d]) >= 0)
    assert got == want and len(sizes) == len(want)
