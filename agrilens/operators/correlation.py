"""Pearson correlation matrices of the features, pooled and per product.

Every feature row is stacked into one row per unordered feature pair, and one
grouped aggregate of co-moment sums (``regr_sxx``, ``regr_syy``,
``regr_sxy``) serves all pairs: the plan stays small however many features
are compared, and sums merge partially on every task.  Each pair is mirrored
into (feature_a, feature_b, r) and (feature_b, feature_a, r).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.constants import CORRELATION_FEATURES
from agrilens.functions.series import pearson


def correlation_by_group(features: DataFrame, cols=CORRELATION_FEATURES, by=("product",)) -> DataFrame:
    """One row per (group, feature_a, feature_b): Pearson r over rows where both are non-NULL.

    r is NULL with fewer than two such rows or a constant side.  Each row is
    stacked into one row per unordered feature pair, so a single small
    aggregate (three co-moment functions) serves every pair and group, with
    partial aggregation on every task; each pair is then mirrored.
    """
    by = list(by)
    cols = list(cols)
    stacked = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                F.lit(b).alias("feature_b"),
                F.col(a).cast("double").alias("_x"),
                F.col(b).cast("double").alias("_y"),
            )
            for i, a in enumerate(cols)
            for b in cols[i:]
        ]
    )
    long = features.select(*by, F.inline(stacked))
    grouped = long.groupBy(*by, "feature_a", "feature_b").agg(
        pearson("_x", "_y").alias("_r"), F.count("_x").alias("_n"), F.var_pop("_x").alias("_v")
    )
    a, b = F.col("feature_a"), F.col("feature_b")
    # a column correlates 1 with itself unless it is constant or too short
    self_r = F.when((F.col("_n") >= 2) & (F.col("_v") > 0), F.lit(1.0))
    r = F.when(a == b, self_r).otherwise(F.col("_r"))
    one = F.struct(a.alias("feature_a"), b.alias("feature_b"), r.alias("r"))
    mirrored = F.struct(b.alias("feature_a"), a.alias("feature_b"), r.alias("r"))
    rows = F.when(a == b, F.array(one)).otherwise(F.array(one, mirrored))
    return grouped.select(*by, F.inline(rows))


def correlation_matrix(features: DataFrame, cols=CORRELATION_FEATURES) -> DataFrame:
    """The pooled matrix over all products together."""
    return correlation_by_group(features, cols, by=())
