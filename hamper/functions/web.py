"""Page-path normalisation for pageview URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamper.functions.money import col_of


def url_path(url: str | Column) -> Column:
    """The path of a stored pageview url.

    Text before any '?', lower-cased, with one trailing '/' removed unless the
    path is '/' itself. '/Shop/?ref=x' and '/shop' give the same path.
    """
    base = F.lower(F.substring_index(col_of(url), "?", 1))
    return F.when((F.length(base) > 1) & base.endswith("/"),
                  F.substring(base, F.lit(1), F.length(base) - 1)).otherwise(base)


def clean_label(c: str | Column) -> Column:
    """Marketing label trimmed of surrounding blanks and lower-cased; null stays null."""
    return F.lower(F.trim(col_of(c)))
