"""Money, flag and calendar expressions shared by every layer.

Money is exact: raw doubles are rounded to cents once per row (halves away
from zero) and every later sum, difference and ratio stays decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Staged money: two decimal places, wide enough for any single line or order.
MONEY = T.DecimalType(12, 2)
# Totals: the type Spark gives a sum of MONEY values.
TOTAL = T.DecimalType(22, 2)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: str | Column) -> Column:
    """Round a number to cents as DECIMAL(12,2); null stays null."""
    return col_of(c).cast(MONEY)


def to_flag(c: str | Column) -> Column:
    """0/1 flag to boolean: 0 is false, any other number true, null stays null."""
    return col_of(c).cast("boolean")


def month_start(c: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE.

    The value is cast to a date first, so the session time zone plays no part
    for TIMESTAMP_NTZ input.
    """
    return F.trunc(col_of(c).cast("date"), "month")


def period_start(c: str | Column, grain: str) -> Column:
    """First day of the day, ISO week (Monday), month, quarter or year."""
    d = col_of(c).cast("date")
    if grain == "day":
        return d
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return F.trunc(d, grain)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when the divisor is null or zero."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def money_ratio(total: str | Column, n: str | Column) -> Column:
    """Exact decimal total / count rounded to cents, halves up, as DECIMAL(22,2)."""
    return F.round(col_of(total) / col_of(n), 2).cast(TOTAL)
