from datetime import date
from itertools import combinations
import math

import numpy as np
import pytest
from hamper.plans import web
from tests.oracle import duck


def _baskets(con):
    rows = con.execute("SELECT order_id, list(DISTINCT product_id) FROM order_items "
                       "WHERE order_id IS NOT NULL AND product_id IS NOT NULL "
                       "GROUP BY order_id").fetchall()
    return [sorted(items) for _, items in rows]


def _brute_itemsets(baskets, max_size=4):
    counts = {}
    for b in baskets:
        for k in range(1, max_size + 1):
            for s in combinations(b, k):
                counts[s] = counts.get(s, 0) + 1
    need = math.ceil(0.01 * len(baskets))
    return {s: c for s, c in counts.items() if c >= need}


def test_page_rank_is_the_fixed_point(spark, sf001):
    con = duck(sf001)
    nodes = [p for (p,) in con.execute(
        f"SELECT DISTINCT {web.PATH_SQL} FROM website_pageviews").fetchall()]
    edges = con.execute(f"SELECT from_path, to_path, transitions FROM "
                        f"({web.PAGE_TRANSITION_COUNTS_SQL}) WHERE from_path <> to_path").fetchall()
    ix = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    mn = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (mn @ r + r[out == 0].sum() / n)
    got = {row.path: row.rank for row in web.page_rank_site_graph(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for p in nodes:
        assert got[p] == pytest.approx(r[ix[p]], abs=1e-9)
