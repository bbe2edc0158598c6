"""Sketch-based robust scaling: exact where the sketch is exact, within its rank error otherwise."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from agrilens.constants import FEATURE_KEYS, MODEL_FEATURES
from agrilens.operators import scaling


def _stats(df, approximate, accuracy=10_000):
    return {r["g"]: r.asDict() for r in scaling.robust_stats(df, ["g"], ["x"], approximate, accuracy).collect()}


def test_sketch_equals_exact_on_odd_counts(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 1002)] + [("b", 3.0)], "g string, x double")
    exact, approx = _stats(df, False), _stats(df, True)
    assert exact["a"]["_centre_x"] == approx["a"]["_centre_x"] == 501.0
    assert exact["a"]["_iqr_x"] == approx["a"]["_iqr_x"] == 500.0
    assert approx["b"]["_centre_x"] == 3.0 and approx["b"]["_iqr_x"] == 0.0


def test_sketch_rank_error_is_bounded(spark):
    values = list(range(10_000))
    random.Random(7).shuffle(values)
    df = spark.createDataFrame([("a", float(v)) for v in values], "g string, x double")
    approx = _stats(df, True, accuracy=100)
    # rank error at most n / accuracy = 100 positions; values are their own ranks
    assert abs(approx["a"]["_centre_x"] - 4999.5) <= 101


def test_sketch_scaling_keeps_rows_keys_and_nulls(spark, small_dir):
    from agrilens.plans import jobs

    feats = jobs.features(spark, small_dir)
    exact = scaling.scaled_features(feats)
    approx = scaling.scaled_features(feats, approximate=True)
    assert approx.columns == exact.columns == [*FEATURE_KEYS, *MODEL_FEATURES]
    joined = exact.alias("e").join(approx.alias("a"), list(FEATURE_KEYS), "full")
    assert joined.count() == exact.count() == feats.count()
    for c in MODEL_FEATURES:
        assert joined.where(F.col(f"e.{c}").isNull() != F.col(f"a.{c}").isNull()).count() == 0
