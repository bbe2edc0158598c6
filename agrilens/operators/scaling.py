"""Per-product feature scaling: robust (median / IQR), approximate robust, standard.

Each scaler is one grouped aggregate per product (a handful of rows, one per
product) joined back to the features by broadcast, so the feature table is
scanned twice and never shuffled as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import small_side
from agrilens.constants import FEATURE_KEYS, MODEL_FEATURES
from agrilens.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def scale_by(df: DataFrame, stats: DataFrame, by: list[str], cols, centre: str = "centre", spread: str = "iqr") -> DataFrame:
    """Apply (x - centre) / spread per group; a zero spread is replaced by 1."""
    joined = df.join(small_side(stats), by, "left")
    scaled = {}
    for c in cols:
        divisor = F.when(F.col(f"_{spread}_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_{spread}_{c}"))
        scaled[c] = (F.col(c) - F.col(f"_{centre}_{c}")) / divisor
    return joined.withColumns(scaled).select(*df.columns)


def robust_stats(
    df: DataFrame, by: list[str], cols, approximate: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """Per group and column: the median (``_centre_``) and the interquartile range (``_iqr_``)."""
    if approximate:
        aggs = []
        for c in cols:
            q = F.percentile_approx(F.col(c).cast("double"), QUARTILES, accuracy)
            aggs += [q[1].alias(f"_centre_{c}"), (q[2] - q[0]).alias(f"_iqr_{c}")]
        return df.groupBy(*by).agg(*aggs)
    q = exact_quantiles(df, by, cols, QUARTILES)
    stats = []
    for c in cols:
        stats += [F.col(f"_q1_{c}").alias(f"_centre_{c}"), (F.col(f"_q2_{c}") - F.col(f"_q0_{c}")).alias(f"_iqr_{c}")]
    return q.select(*by, *stats)


def robust_scale(
    df: DataFrame, cols=MODEL_FEATURES, by=("product",), approximate: bool = False, accuracy: int = 10_000
) -> DataFrame:
    """(x - median) / (Q3 - Q1) per group and column, quartiles linearly interpolated.

    The divisor is 1 when the IQR is 0, so the column is centred and kept.
    NULL stays NULL.  Exact quartiles come from ``exact_quantiles``, which
    never holds a whole group in one task; with ``approximate=True`` a
    fixed-size sketch (``percentile_approx``, rank error about n /
    ``accuracy``) is used instead, in one pass.
    """
    by = list(by)
    stats = robust_stats(df, by, cols, approximate, accuracy)
    return scale_by(df, stats, by, cols, "centre", "iqr")


def standard_scale(df: DataFrame, cols=MODEL_FEATURES, by=("product",)) -> DataFrame:
    """(x - mean) / population standard deviation per group and column; a zero deviation becomes 1."""
    by = list(by)
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}")]
    stats = df.groupBy(*by).agg(*aggs)
    return scale_by(df, stats, by, cols, "mean", "sd")


def scaled_features(features: DataFrame, approximate: bool = False) -> DataFrame:
    """Keys plus the seven model features, robust-scaled within each product."""
    return robust_scale(features.select(*FEATURE_KEYS, *MODEL_FEATURES), approximate=approximate)


def _long(df: DataFrame, cols, by: list[str]) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*by, F.inline(stacked)).where(F.col("value").isNotNull())


def scaling_summary(features: DataFrame, cols=MODEL_FEATURES, by=("product",)) -> DataFrame:
    """Per group and feature: median and deviation after robust scaling, mean and deviation after standard.

    Deviations are population deviations.
    """
    by = list(by)
    robust_long = _long(robust_scale(features, cols, by), cols, by)
    medians = exact_quantiles(robust_long, [*by, "feature"], ["value"], [0.5], name=lambda c, i: "robust_median")
    robust = robust_long.groupBy(*by, "feature").agg(F.stddev_pop("value").alias("robust_std")).join(
        medians, [*by, "feature"], "left"
    )
    standard = _long(standard_scale(features, cols, by), cols, by).groupBy(*by, "feature").agg(
        F.avg("value").alias("standard_mean"), F.stddev_pop("value").alias("standard_std")
    )
    return robust.join(standard, [*by, "feature"], "full").select(
        *by, "feature", "robust_median", "robust_std", "standard_mean", "standard_std"
    )
