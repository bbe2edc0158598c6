"""Exact, linearly interpolated quantiles per group, at any group size.

The quantile at probability p of n sorted values is the value at 0-based
position h = (n - 1) * p, interpolated between positions floor(h) and
ceil(h).  Spark's ``percentile`` aggregate computes this exactly but merges
every distinct value of a group in one task, so it is used only when the
largest group is within a checked bound.  Beyond it, values are numbered
within their group by range partitioning (``number_within``), and only the
rows at the wanted positions are kept and interpolated: no task holds a whole
group, however large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import small_side
from agrilens.operators.ordering import number_within

# Largest group whose distinct values one aggregation task may hold.
MAX_GROUP_VALUES = 1_000_000


def _long(df: DataFrame, by: list[str], cols) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(c).alias("_feature"), F.col(c).cast("double").alias("_value")) for c in cols])
    rows = df.select(*by, F.inline(stacked))
    return rows.where(F.col("_value").isNotNull())


def _largest_group(df: DataFrame, by: list[str], cols) -> int:
    counts = df.groupBy(*by).agg(*[F.count(c).alias(f"_n{i}") for i, c in enumerate(cols)])
    row = counts.agg(F.max(F.greatest(*[F.col(f"_n{i}") for i in range(len(cols))], F.lit(0)))).first()
    return int(row[0] or 0)


def _aggregate_path(df: DataFrame, by: list[str], cols, probs, name) -> DataFrame:
    aggs = []
    for c in cols:
        q = F.percentile(F.col(c).cast("double"), list(probs))
        aggs += [q[i].alias(name(c, i)) for i in range(len(probs))]
    return df.groupBy(*by).agg(*aggs)


def _join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str, also: Column | None = None) -> DataFrame:
    """Join on group keys, where NULL is a group like any other; the right side's copies of shared columns go."""
    shared = [c for c in right.columns if c in left.columns]
    right = right.withColumnsRenamed({c: f"_right_{c}" for c in shared})
    same = [F.col(c).eqNullSafe(F.col(f"_right_{c}")) for c in keys] + ([] if also is None else [also])
    return left.join(right, reduce(Column.__and__, same), how).drop(*(f"_right_{c}" for c in shared))


def _distributed_path(df: DataFrame, by: list[str], cols, probs, name) -> DataFrame:
    keys = [*by, "_feature"]
    long = _long(df, by, cols)
    numbered = number_within(long, keys, [F.col("_value").asc()], name="_pos")
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    wanted_rows = []
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        wanted_rows.append(F.struct(
            F.lit(i).alias("_q"),
            (F.floor(h) + 1).cast("bigint").alias("_lo"),
            (F.ceil(h) + 1).cast("bigint").alias("_hi"),
            (h - F.floor(h)).alias("_frac"),
        ))
    wanted = counts.select(*keys, F.inline(F.array(*wanted_rows)))
    both_ends = F.array(
        F.struct(F.lit("lo").alias("_end"), F.col("_lo").alias("_pos")),
        F.struct(F.lit("hi").alias("_end"), F.col("_hi").alias("_pos")),
    )
    ends = wanted.select(*keys, "_q", "_frac", F.inline(both_ends))
    picked = _join_groups(numbered, small_side(ends), keys, "inner", F.col("_pos") == F.col("_right__pos"))
    per_q = picked.groupBy(*keys, "_q").agg(
        F.max(F.when(F.col("_end") == "lo", F.col("_value"))).alias("_lo_v"),
        F.max(F.when(F.col("_end") == "hi", F.col("_value"))).alias("_hi_v"),
        F.max("_frac").alias("_frac"),
    )
    value = F.col("_lo_v") + F.col("_frac") * (F.col("_hi_v") - F.col("_lo_v"))
    cells = per_q.select(*by, "_feature", "_q", value.alias("_v"))
    aggs = [
        F.max(F.when((F.col("_feature") == c) & (F.col("_q") == i), F.col("_v"))).alias(name(c, i))
        for c in cols for i in range(len(probs))
    ]
    groups = df.select(*by).distinct()
    return _join_groups(groups, cells.groupBy(*by).agg(*aggs), by, "left") if by else cells.agg(*aggs)


def exact_quantiles(df: DataFrame, by, cols, probs, name=None, max_group_values: int = MAX_GROUP_VALUES) -> DataFrame:
    """One row per group of ``by``: the quantiles ``probs`` of every column in ``cols``.

    Column ``name(col, i)`` (default ``_q{i}_{col}``) holds the quantile at
    ``probs[i]``; NULL values are skipped (NaN sorts above every number, as in
    ``percentile``), and a column with no value in a group gives NULL.  Exact
    at any group size (see the module notes).
    """
    by = list(by)
    cols = list(cols)
    name = name or (lambda c, i: f"_q{i}_{c}")
    if _largest_group(df, by, cols) <= max_group_values:
        return _aggregate_path(df, by, cols, probs, name)
    return _distributed_path(df, by, cols, probs, name)
