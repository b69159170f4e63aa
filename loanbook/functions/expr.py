"""Null-safe column expressions shared by the operators.

Spark's ``greatest``/``least`` skip NULLs (``greatest(NULL, 1)`` is 1), which
would turn an unknown input into a confident number. Every clip here keeps
NULL instead. Division goes through ``try_divide`` so a zero divisor gives
NULL rather than an ANSI error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def floor_at(x: ColumnOrName, lo) -> Column:
    """max(x, lo), NULL when x is NULL."""
    x = col(x)
    return F.when(x.isNull(), F.lit(None)).when(x < lit(lo), lit(lo)).otherwise(x)


def cap_at(x: ColumnOrName, hi) -> Column:
    """min(x, hi), NULL when x is NULL."""
    x = col(x)
    return F.when(x.isNull(), F.lit(None)).when(x > lit(hi), lit(hi)).otherwise(x)


def clip(x: ColumnOrName, lo, hi) -> Column:
    """min(max(x, lo), hi), NULL when x is NULL."""
    return cap_at(floor_at(x, lo), hi)


def div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den; NULL when den is 0 or either side is NULL."""
    return F.try_divide(col(num), col(den))


def nz(x: ColumnOrName, default=0.0) -> Column:
    return F.coalesce(col(x), lit(default))


def flag(cond: Column, yes="Y", no="N") -> Column:
    """Y/N flag; a NULL condition counts as false."""
    return F.when(cond, F.lit(yes)).otherwise(F.lit(no))


def ladder(value: ColumnOrName, cuts: Sequence[tuple[float, str]], otherwise: str | None) -> Column:
    """Right-closed first-match ladder: value <= cut gives label; the rest, NULL included, ``otherwise``."""
    v = col(value)
    expr = None
    for cut, label in cuts:
        expr = F.when(v <= F.lit(cut), F.lit(label)) if expr is None else expr.when(v <= F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def md5_prefix_int(text: ColumnOrName) -> Column:
    """Integer value of the first 8 hex digits of the MD5 of ``text``."""
    return F.conv(F.substring(F.md5(col(text).cast("string")), 1, 8), 16, 10).cast("long")


def trim_upper(x: ColumnOrName) -> Column:
    return F.upper(F.trim(col(x)))
