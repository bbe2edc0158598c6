"""Per-entity features of the panel: scale, growth, trend, volatility, share and loss.

``build_features`` is one aggregate over the panel keyed by
(entity_id, entity_name, product).  The yearly product totals behind market
share are a tiny aggregate (products x years rows) joined back by broadcast, so
no window ever holds a whole product on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrilens.config import small_side
from agrilens.constants import FEATURE_COLUMNS, FEATURE_KEYS
from agrilens.functions.series import cagr, trend_slope, volatility


def area_loss_expr(planted: Column, harvested: Column) -> Column:
    """(planted - harvested) / planted, clipped at 0; 0 when planted is 0 or an input is NULL."""
    ratio = F.try_divide(planted - harvested, planted)
    return F.greatest(F.coalesce(ratio, F.lit(0.0)), F.lit(0.0))


def panel_area_loss(panel: DataFrame) -> DataFrame:
    """Every panel row plus ``area_loss``, the share of planted area not harvested."""
    return panel.withColumn("area_loss", area_loss_expr(F.col("planted_area"), F.col("harvested_area")))


def yearly_totals(panel: DataFrame) -> DataFrame:
    """Sum of non-NULL quantity per (product, year): one row per product and year."""
    return panel.groupBy("product", "year").agg(F.sum("quantity").alias("_total"))


def with_share(panel: DataFrame) -> DataFrame:
    """Panel rows plus ``share`` = quantity over the (product, year) total.

    0 when quantity is NULL or the total is 0.  Every row counts toward the
    total: all entities, name variants and territorial levels.
    """
    totals = small_side(yearly_totals(panel))
    joined = panel.join(totals, ["product", "year"], "left")
    share = F.coalesce(F.try_divide(F.col("quantity"), F.nullif(F.col("_total"), F.lit(0.0))), F.lit(0.0))
    return joined.withColumn("share", share).drop("_total")


def market_share(panel: DataFrame) -> DataFrame:
    """Key, quantity and share of the product's yearly total for every panel row."""
    return with_share(panel).select("product", "year", "entity_id", "entity_name", "quantity", "share")


def features_from_rows(rows: DataFrame) -> DataFrame:
    """Reduce panel rows that already carry ``share`` and ``area_loss`` to one feature row per series."""
    q, year = F.col("quantity"), F.col("year")
    mean_q = F.avg(q)
    slope = trend_slope(q, year)
    keyed = rows.where(F.col("entity_id").isNotNull() & F.col("entity_name").isNotNull() & F.col("product").isNotNull())
    # A series has a row a year, which is far smaller than the aggregates' state with its exact median, so rows are dealt as they are.
    grouped = keyed.repartition(*FEATURE_KEYS).groupBy(*FEATURE_KEYS)
    features = grouped.agg(
        mean_q.alias("mean_quantity"),
        F.avg("planted_area").alias("mean_area"),
        F.median("yield_rate").alias("median_yield"),
        F.avg("output_value").alias("mean_value"),
        volatility(q).alias("volatility"),
        cagr(q, year).alias("cagr_quantity"),
        cagr(F.col("yield_rate"), year).alias("cagr_yield"),
        slope.alias("slope"),
        F.when(mean_q > 0, slope / mean_q).otherwise(F.lit(0.0)).alias("relative_slope"),
        F.avg("share").alias("mean_share"),
        F.avg("area_loss").alias("mean_area_loss"),
    )
    return features.select(*FEATURE_COLUMNS)


def build_features(panel: DataFrame) -> DataFrame:
    """The feature table: one row per (entity_id, entity_name, product) of the panel."""
    return features_from_rows(panel_area_loss(with_share(panel)))
