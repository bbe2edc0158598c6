"""Estimates for suppressed and unreadable measures, from the other measures of a row and from the series.

The measures of a row are tied to each other: quantity is yield times harvested area, value is quantity times price, and
the planted area is little more than the harvested one. So a missing measure follows from the known ones, and where too few
are known, the series' own averages stand in for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrilens.config import small_side
from agrilens.constants import MEASURES, PANEL_COLUMNS, PANEL_KEYS, SERIES_KEYS


def _over(a: Column, b: Column) -> Column:
    """``a / b`` where both are positive, else NULL."""
    return F.when((a > 0) & (b > 0), a / b)


def product_ratios(panel: DataFrame) -> DataFrame:
    """Per product: the median price of a tonne, planted area per harvested area, and yield."""
    return panel.groupBy(F.col("product").alias("_product")).agg(
        F.percentile_approx(_over(F.col("output_value"), F.col("quantity")), 0.5, 10_000).alias("_price"),
        F.percentile_approx(_over(F.col("planted_area"), F.col("harvested_area")), 0.5, 10_000).alias("_sown"),
        F.percentile_approx("yield_rate", 0.5, 10_000).alias("_yield"),
    )


def estimated_measures(panel: DataFrame) -> DataFrame:
    """``panel`` with ``estimates``, a struct of what every measure would be by the others. Never NULL or negative.

    A measure's estimate doesn't use its own value in that row.
    """
    series = Window.partitionBy(*SERIES_KEYS)
    rows = panel.select(
        *PANEL_COLUMNS, *(F.avg(m).over(series).alias(f"_mean_{m}") for m in MEASURES),
        F.avg(_over(F.col("output_value"), F.col("quantity"))).over(series).alias("_own_price"),
    )
    rows = rows.join(small_side(product_ratios(panel)), F.col("product").eqNullSafe(F.col("_product")), "left")
    planted, harvested, quantity, yields, value = (F.col(m) for m in MEASURES)
    price = F.coalesce("_own_price", "_price")
    usual_yield = F.coalesce("_mean_yield_rate", "_yield")
    sown = F.coalesce("_sown", F.lit(1.0))
    area = F.coalesce(harvested, planted / sown, "_mean_harvested_area")
    sold = _over(value, price)
    ways = {
        "planted_area": [harvested * sown, 1000 * _over(quantity, yields) * sown, "_mean_planted_area"],
        "harvested_area": [1000 * _over(quantity, yields), planted / sown, 1000 * _over(sold, usual_yield), "_mean_harvested_area"],
        "quantity": [yields * area / 1000, sold, usual_yield * area / 1000, "_mean_quantity"],
        "yield_rate": [1000 * _over(quantity, area), 1000 * _over(sold, area), usual_yield],
        "output_value": [quantity * price, yields * area / 1000 * price, usual_yield * area / 1000 * price, "_mean_output_value"],
    }
    estimates = F.struct(*(F.greatest(F.coalesce(*ways[m], F.lit(0.0)), F.lit(0.0)).alias(m) for m in MEASURES))
    return rows.select(*PANEL_COLUMNS, estimates.alias("estimates"))


def filled_panel(panel: DataFrame) -> DataFrame:
    """The panel with estimates in place of missing measures; ``estimated`` names the measures they stand for.

    Known values stay as they are.
    """
    return estimated_measures(panel).select(
        *(F.coalesce(F.col(c), F.col("estimates")[c]).alias(c) if c in MEASURES else F.col(c) for c in PANEL_COLUMNS),
        F.array_compact(F.array(*(F.when(F.col(m).isNull(), F.lit(m)) for m in MEASURES))).alias("estimated"),
    )


def checked_estimates(panel: DataFrame) -> DataFrame:
    """Estimates of all missing measures, and of known ones that are held out to show how good the estimates are.

    One measure of every second row is held out, by entity and year, and hidden from everything that estimates are made of. Returns a
    row for each such cell: its measure, actual value (NULL if missing) and estimate.
    """
    place = F.pmod(F.col("entity_id") + F.col("year"), F.lit(10))
    hidden = {m: F.when(place != i, F.col(m)).alias(m) for i, m in enumerate(MEASURES)}
    estimates = estimated_measures(panel.select(*(hidden.get(c, F.col(c)) for c in PANEL_COLUMNS)))
    # The hidden value comes back by key; rows of a panel are unique.
    both = estimates.select(*PANEL_KEYS, "estimates").join(panel, [*PANEL_KEYS])
    cells = [
        F.struct(
            F.lit(m).alias("measure"), F.col(m).alias("actual"), F.col("estimates")[m].alias("estimate"),
            (F.col(m).isNull() | (place == i)).alias("wanted"),
        )
        for i, m in enumerate(MEASURES)
    ]
    return both.select(*PANEL_KEYS, F.inline(F.array(*cells))).where("wanted").drop("wanted")


def estimate_quality(cells: DataFrame) -> DataFrame:
    """Per measure, the number of held-out cells and the median error relative to their mean size."""
    tested = cells.where(F.col("actual").isNotNull())
    return tested.groupBy("measure").agg(
        F.count(F.lit(1)).alias("cells"),
        (F.percentile_approx(F.abs(F.col("estimate") - F.col("actual")), 0.5, 10_000) / F.avg(F.abs("actual"))).alias("median_error"),
    )
