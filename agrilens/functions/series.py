"""Aggregate Column builders that reduce one yearly series to a number.

Each builder returns an aggregate expression, so a whole feature row is a single
``groupBy(...).agg(...)``: Spark runs it as partial + final hash aggregation and
never needs the series in year order or collected into an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def volatility(value: str | Column) -> Column:
    """Coefficient of variation: sample standard deviation over mean.

    0 when fewer than two values are present or the mean is within 1e-6 of 0.
    """
    v = _col(value)
    n = F.count(v)
    mean = F.avg(v)
    return F.when((n < 2) | (F.abs(mean) < 1e-6), F.lit(0.0)).otherwise(F.stddev_samp(v) / mean)


def cagr(value: str | Column, year: str | Column) -> Column:
    """Compound annual growth between the earliest and latest strictly positive values.

    Elapsed calendar years are the exponent's divisor, not the number of rows.
    0 when fewer than two positive values exist.
    """
    v, t = _col(value), _col(year)
    t_pos = F.when(v > 0, t)
    first = F.min_by(v, t_pos)
    last = F.max_by(v, t_pos)
    span = F.max(t_pos) - F.min(t_pos)
    return (
        F.when((F.count(t_pos) < 2) | (span <= 0), F.lit(0.0))
        .otherwise(F.pow(last / first, F.lit(1.0) / span) - 1.0)
    )


def trend_slope(value: str | Column, year: str | Column) -> Column:
    """Least-squares slope of value on calendar year over non-NULL pairs; 0 if under two."""
    v, t = _col(value), _col(year)
    return F.coalesce(F.regr_slope(v, t.cast("double")), F.lit(0.0))


def relative_slope(value: str | Column, year: str | Column) -> Column:
    """Slope divided by the mean, when the mean is positive; else 0."""
    v = _col(value)
    mean = F.avg(v)
    return F.when(mean > 0, trend_slope(v, year) / mean).otherwise(F.lit(0.0))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-NULL.

    NULL with fewer than two such rows or when either side is constant; the
    built-in ``corr`` raises on a constant column under ANSI mode.
    """
    a, b = _col(x).cast("double"), _col(y).cast("double")
    sxx = F.regr_sxx(a, b)  # regr_sxx(y, x) is the x variance sum: here over b
    syy = F.regr_syy(a, b)  # and here over a
    sxy = F.regr_sxy(a, b)
    denominator = F.sqrt(sxx * syy)
    # rounding error can push |r| a hair past 1; clamp inside the branch, since
    # least/greatest skip NULL and would turn a missing r into a bound
    clamped = F.greatest(F.least(sxy / denominator, F.lit(1.0)), F.lit(-1.0))
    return F.when((F.regr_count(a, b) >= 2) & (denominator > 0), clamped)
