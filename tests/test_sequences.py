"""Bucketed neighbour search and running totals against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from hamper.operators.sequences import running_total, with_previous


def _rows(seed=3):
    # Made-up events: three groups, one of them far larger and spread over many hours,
    # with tied timestamps and null values.
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        g = 1 if i % 3 else rng.choice([2, 3])
        t = start + dt.timedelta(minutes=rng.randrange(0, 60 * 30))
        v = None if i % 17 == 0 else rng.randrange(-5, 20)
        rows.append((g, t, i, v))
    return rows


def test_with_previous_matches_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, t timestamp_ntz, id long, v long")
    out = with_previous(df, "g", ["t", "id"], ["v"], F.date_trunc("hour", "t"))
    got = {r.id: (r.prev_id, r.prev_v) for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        prev = None
        for r in seq:
            want[r[2]] = (prev[2], prev[3]) if prev else (None, None)
            prev = r
    assert got == want


def test_running_total_matches_python(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g long, t timestamp_ntz, id long, v long")
    out = running_total(df, "g", ["t", "id"], "v", F.col("t").cast("date"))
    got = {r.id: r.running for r in out.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        total = 0
        for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2])):
            total += r[3] or 0
            want[r[2]] = total
    assert got == want


def test_subsets_match_itertools(spark):
    from itertools import combinations

    from hamper.operators.baskets import subsets
    arrays = [[], [4], [1, 2], [1, 3, 5, 8], list(range(1, 9))]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "i int, items array<bigint>")
    for k in (1, 2, 3, 4):
        got = {r.i: sorted(tuple(x) for x in r.s)
               for r in df.select("i", subsets(F.col("items"), k).alias("s")).collect()}
        assert got == {i: sorted(combinations(a, k)) for i, a in enumerate(arrays)}


def test_subsets_with_a_rare_pair_are_left_out(spark):
    from hamper.operators.baskets import subsets

    df = spark.createDataFrame([([1, 2, 3, 4],)], "items array<bigint>")
    together = F.expr("map(1L, array(2L, 3L, 4L), 2L, array(3L))")
    assert df.select(subsets(F.col("items"), 3, together)).first()[0] == [[1, 2, 3]]
