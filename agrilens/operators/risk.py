"""Production risk per product from volatility and mean area loss.

Product maxima and means are a small per-product aggregate joined back by
broadcast: no window holds a whole product on one task, and because the
statistics come from every row of the product before any filter, filtering
never changes a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import small_side
from agrilens.constants import FEATURE_KEYS, QUADRANTS
from agrilens.operators.ordering import number_within


def _risk_inputs(features: DataFrame, extra=()) -> DataFrame:
    return features.select(
        *FEATURE_KEYS,
        *extra,
        F.coalesce(F.col("volatility"), F.lit(0.0)).alias("volatility"),
        F.coalesce(F.col("mean_area_loss"), F.lit(0.0)).alias("mean_area_loss"),
    )


def _product_stats(rows: DataFrame) -> DataFrame:
    return small_side(
        rows.groupBy("product").agg(
            F.max("volatility").alias("_vmax"),
            F.max("mean_area_loss").alias("_lmax"),
            F.avg("volatility").alias("_vmean"),
            F.avg("mean_area_loss").alias("_lmean"),
        )
    )


def _score() -> Column:
    vmax = F.when(F.col("_vmax") > 0, F.col("_vmax")).otherwise(F.lit(1.0))
    lmax = F.when(F.col("_lmax") > 0, F.col("_lmax")).otherwise(F.lit(1.0))
    return (F.col("volatility") / vmax + F.col("mean_area_loss") / lmax) / 2


def _quadrant() -> Column:
    hv = F.col("volatility") > F.col("_vmean")
    hl = F.col("mean_area_loss") > F.col("_lmean")
    return (
        F.when(hv & hl, F.lit("high_both"))
        .when(hv, F.lit("high_volatility"))
        .when(hl, F.lit("high_loss"))
        .otherwise(F.lit("low_both"))
    )


def risk_score(features: DataFrame) -> DataFrame:
    """(volatility / product max + loss / product max) / 2; a non-positive max becomes 1."""
    rows = _risk_inputs(features)
    scored = rows.join(_product_stats(rows), "product")
    return scored.select(*FEATURE_KEYS, "volatility", "mean_area_loss", _score().alias("risk_score"))


def risk_quadrant(features: DataFrame) -> DataFrame:
    """Quadrant by strict comparison with the product's mean volatility and mean loss."""
    rows = _risk_inputs(features)
    placed = rows.join(_product_stats(rows), "product")
    return placed.select(*FEATURE_KEYS, "volatility", "mean_area_loss", _quadrant().alias("quadrant"))


def risk_quadrant_counts(features: DataFrame) -> DataFrame:
    """Per product and each of the four quadrants: entity count (0 allowed) and the splitting means."""
    rows = _risk_inputs(features)
    stats = _product_stats(rows)
    placed = rows.join(stats, "product").withColumn("quadrant", _quadrant())
    counts = placed.groupBy("product").agg(
        *[F.count_if(F.col("quadrant") == q).alias(f"_n_{q}") for q in QUADRANTS],
        F.first("_vmean").alias("mean_volatility"),
        F.first("_lmean").alias("mean_loss"),
    )
    entries = F.array(
        *[
            F.struct(F.lit(q).alias("quadrant"), F.col(f"_n_{q}").cast("bigint").alias("entities"))
            for q in QUADRANTS
        ]
    )
    return counts.select("product", F.inline(entries), "mean_volatility", "mean_loss")


def in_ranges(volatility_pct=(0, None), loss_pct=(0, None)) -> Column:
    """Inclusive percent ranges on volatility and mean area loss; an omitted bound sets no condition."""
    cond = F.lit(True)
    for column, (lo, hi) in (("volatility", volatility_pct), ("mean_area_loss", loss_pct)):
        if lo is not None:
            cond = cond & (F.col(column) >= F.lit(lo / 100.0))
        if hi is not None:
            cond = cond & (F.col(column) <= F.lit(hi / 100.0))
    return cond


def risk_filter(features: DataFrame, volatility_pct=(0, None), loss_pct=(0, None)) -> DataFrame:
    """Rows whose volatility and loss (NULL as 0) lie inside the percent ranges."""
    return _risk_inputs(features).where(in_ranges(volatility_pct, loss_pct))


def risk_kpis(features: DataFrame, volatility_pct=(0, None), loss_pct=(0, None)) -> DataFrame:
    """Per product: mean and max volatility and loss, rows passing the ranges, all rows."""
    rows = _risk_inputs(features)
    return rows.groupBy("product").agg(
        F.avg("volatility").alias("mean_volatility"),
        F.max("volatility").alias("max_volatility"),
        F.avg("mean_area_loss").alias("mean_loss"),
        F.max("mean_area_loss").alias("max_loss"),
        F.count_if(in_ranges(volatility_pct, loss_pct)).cast("bigint").alias("passing"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )


def risk_table(segments: DataFrame, names: DataFrame, volatility_pct=(0, None), loss_pct=(0, None)) -> DataFrame:
    """Entities inside the ranges, ranked per product by risk score, with segment names.

    Scores use every row of the product before filtering.  Positions come from
    a range-partitioned sort, so a large product is not ranked on one task.
    """
    rows = _risk_inputs(
        segments,
        extra=(
            F.coalesce(F.col("mean_quantity"), F.lit(0.0)).alias("mean_quantity"),
            F.coalesce(F.col("median_yield"), F.lit(0.0)).alias("median_yield"),
            F.col("cluster").cast("int").alias("cluster"),
        ),
    )
    scored = rows.join(_product_stats(rows), "product").withColumn("risk_score", _score())
    kept = scored.where(in_ranges(volatility_pct, loss_pct))
    lookup = small_side(names.select(F.col("cluster").cast("int").alias("cluster"), "cluster_name"))
    named = kept.join(lookup, "cluster", "left")
    numbered = number_within(
        named.select(*FEATURE_KEYS, "mean_quantity", "median_yield", "volatility", "mean_area_loss", "risk_score", "cluster_name"),
        ["product"],
        [F.col("risk_score").desc(), F.col("entity_id").asc(), F.col("entity_name").asc()],
    )
    return numbered.select(
        "product", "position", "entity_id", "entity_name", "mean_quantity", "median_yield",
        "volatility", "mean_area_loss", "risk_score", "cluster_name",
    )
