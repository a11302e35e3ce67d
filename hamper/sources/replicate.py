"""Whole-namespace replication: every table copied as is, one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hamper.sources.warehouse import Warehouse


class NameCollision(ValueError):
    """Two names become equal once upper-cased."""


def _upper_columns(df: DataFrame, table: str) -> DataFrame:
    upper = [c.upper() for c in df.columns]
    if len(set(upper)) != len(upper):
        raise NameCollision(f"columns of {table} collide when upper-cased: {df.columns}")
    return df.toDF(*upper)


def replicate(wh: Warehouse, source: str, target: str, upper: bool = False,
              only: list[str] | None = None) -> list[tuple[str, int]]:
    """Copy every table of `source` into `target`; returns (table, rows written).

    Tables are discovered at run time. Each table is written whole into a new
    version and then published, so a reader never sees it half written and a
    re-run after a stop replaces, never doubles, what was copied. The first
    failure stops the job; tables already replaced stay replaced. With
    `upper`, table and column names are upper-cased, values and types kept.
    Target tables with no source counterpart are left alone.
    """
    wh.ensure_namespace(target)
    names = wh.tables(source)
    if only is not None:
        names = [n for n in names if n in only]
    out: list[tuple[str, int]] = []
    if upper:
        folded = [n.upper() for n in names]
        seen: dict[str, str] = {}
        for n, f in zip(names, folded):
            if f in seen:
                raise NameCollision(f"tables {seen[f]} and {n} collide as {f}")
            seen[f] = n
    for name in names:
        df = wh.read(source, name)
        out_name = name
        if upper:
            df = _upper_columns(df, name)
            out_name = name.upper()
        written = wh.replace(df, target, out_name)
        out.append((out_name, written.rows))
    return out
