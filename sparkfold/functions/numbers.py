"""Null-safe numeric helpers: NaN and NULL in, NULL out; never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(x: Column) -> Column:
    """``x`` when it is a number that is not NaN, else NULL."""
    return F.when(~F.isnan(x), x)


def safe_ln(x: Column) -> Column:
    """Natural log of positive numbers; NULL otherwise."""
    return F.when(x > 0, F.ln(x))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL for a zero or missing denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def safe_corr(x: Column, y: Column) -> Column:
    """Aggregate Pearson correlation of ``x`` and ``y`` over a group: sample
    covariance over the product of sample standard deviations. NULL below
    two rows or when either side is constant, where ``corr`` would raise
    under ANSI arithmetic."""
    xd, yd = x.cast("double"), y.cast("double")
    return F.try_divide(F.covar_samp(xd, yd), F.stddev_samp(xd) * F.stddev_samp(yd))


def all_distinct(cols: list[Column]) -> Column:
    """No two of the columns are equal (pairwise comparison)."""
    conds = [a != b for i, a in enumerate(cols) for b in cols[i + 1:]]
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def all_nonzero(cols: list[Column]) -> Column:
    """None of the columns is zero."""
    out = F.lit(True)
    for c in cols:
        out = out & (c != 0)
    return out


def floor_div(a: Column, b) -> Column:
    """Exact floor(a / b) for integer columns with b > 0: the remainder is
    removed first, so the double division is of an exact multiple."""
    bb = b if isinstance(b, Column) else F.lit(b)
    return ((a - F.pmod(a, bb)) / bb).cast("long")


def ceil_div(a: Column, b) -> Column:
    """Exact ceil(a / b) for integer columns with b > 0."""
    return -floor_div(-a, b)
