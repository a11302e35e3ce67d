"""Merkle proofs against a plain tree built in memory."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from hamper.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, level string, tree int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, more=0):
    doc_id, source, lang, n_chars, text = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(nodes, paths):
    """Root of the nodes; paths[i] gathers, for each leaf below node i, (siblings, whether they stand left)."""
    owners = [[p] for p in paths]
    while len(nodes) > 1:
        for i, own in enumerate(owners):
            beside = i ^ 1
            for path in [p for group in own for p in group]:
                path.append((nodes[beside] if beside < len(nodes) else "", i % 2))
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        owners = [sum(owners[i:i + 2], []) for i in range(0, len(owners), 2)]
    return nodes[0]


def expected(rows):
    trees = {}
    for r in rows:
        trees.setdefault(r[2], []).append(r)
    out, roots, below = [], [], []
    for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        paths = [[] for _ in own]
        roots.append(climbed([leaf(r) for r in own], [[p] for p in paths]))
        below.append(paths)
        out += [[r, roots[-1], p] for r, p in zip(own, paths)]
    root = climbed(roots, below)
    found = []
    for r, subroot, path in out:
        folded = leaf(r, int(r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0))
        for sibling, left in path:
            folded = digest(sibling + folded if left else folded + sibling)
        found.append((r[0], leaf(r), subroot, root, digest("".join(s for s, _ in path)), folded, folded == root))
    return found


def rows():
    """Made-up rows: parts of very different sizes, a null part, repeated rows and ids, nulls in each column."""
    out = [(i * 3, f"s{i % 4}", "en", i, f"text {i}") for i in range(4200)]
    out += [(i, "s", "de", 5, "ü" * (i % 9)) for i in range(65)] + [(i, None, "fr", None, "x") for i in range(64)]
    out += [(1, "s", None, 3, "none"), (2, "s", "", 3, "empty"), (9, "s", "zz", 3, None), (9, "s", "zz", 3, None), (9, "s", "zz", 4, "other"),
            (None, "s", "zz", 7, ""), (5, "s", "long", 9, "la " * 700_000)]
    return out


@pytest.mark.parametrize("some", [slice(None), slice(0, 1), slice(60, 63), slice(0, 257)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, some):
    monkeypatch.setattr(manifest, "LEAVES_A_COPY", 100)
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows()[some]], SCHEMA).repartition(5)
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    got = manifest.verify_documents(docs, {"n_chars": F.col("n_chars") + F.when(altered, 1).otherwise(0)})
    def order(r):
        return tuple(str(x) for x in r)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(expected(rows()[some]), key=order)


def test_untouched_rows_verify_and_no_rows_give_none(spark):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows()[:130]], SCHEMA)
    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    assert manifest.verify_documents(docs).where("verified").count() == 130
    assert manifest.verify_documents(docs.limit(0)).count() == 0
    assert spark.conf.get("spark.sql.cteRecursionRowLimit") == limit
