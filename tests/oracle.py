"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SHOP_TABLES = ["shop_orders", "order_items", "order_item_refunds", "products",
               "shop_users", "website_sessions", "website_pageviews", "employees"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    return duck_of(root, SHOP_TABLES)


def duck_of(root: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v).__name__), v if not isinstance(v, tuple) else str(v))) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (dt.date, str)) or isinstance(b, (dt.date, str)):
            return False
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql, ordered=False):
    left = rows_of_spark(spark_df)
    right = rows_of_sql(con, sql)
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
