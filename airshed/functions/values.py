"""Missing-value encodings: NaN, the −1 sentinel and nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; everything else passes through."""
    return F.nanvl(col_(c), F.lit(None).cast("double"))


def is_present(c: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x)


def is_valid(c: str | Column) -> Column:
    """True when the value is present and not the −1 sentinel."""
    x = col_(c)
    return is_present(x) & (x != F.lit(-1.0))


def mask_sentinel(c: str | Column) -> Column:
    """NULL for NULL, NaN and −1; the value otherwise."""
    x = col_(c)
    return F.when(is_valid(x), x)


def try_ratio(num: Column, den: Column) -> Column:
    """Division that yields NULL for a zero denominator, even in ANSI mode."""
    return F.try_divide(num, den)
