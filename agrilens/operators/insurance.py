"""Yield insurance: what an insurer would have paid on each entity's harvests, as a share of what was insured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.constants import SERIES_KEYS


def insurance_rates(panel: DataFrame, coverage: float = 0.7) -> DataFrame:
    """Per entity and product: premium rate and worst loss if ``coverage`` of the expected yield is insured.

    Yields count per planted hectare, so area that wasn't harvested is lost. The expected yield is the median over the
    years. A year's loss is the part of the insured yield that is missing, and the premium rate is the mean loss. Without a
    positive expected yield nothing can be insured, and rates and losses are NULL. Of equal worst losses, the latest year is named.
    """
    yields = panel.where((F.col("planted_area") > 0) & F.col("quantity").isNotNull()).select(
        *SERIES_KEYS, F.struct((1000 * F.col("quantity") / F.col("planted_area")).alias("amount"), "year").alias("harvest")
    )
    # A series has one harvest a year, so its list is short.
    series = yields.groupBy(*SERIES_KEYS).agg(F.array_sort(F.collect_list("harvest")).alias("harvests"))
    years = F.size("harvests")
    middle = [F.get("harvests", F.floor(at).cast("int"))["amount"] for at in ((years - 1) / 2, years / 2)]
    expected = series.select("*", years.cast("bigint").alias("years"), ((middle[0] + middle[1]) / 2).alias("expected_yield"))
    insured = F.lit(coverage) * F.col("expected_yield")
    losses = F.transform("harvests", lambda h: F.struct(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - h["amount"] / insured)).alias("loss"), h["year"].alias("year")
    ))
    rated = expected.select("*", F.when(F.col("expected_yield") > 0, losses).alias("losses"))
    worst = F.array_max("losses")
    total = F.aggregate("losses", F.lit(0.0), lambda total, year: total + year["loss"])
    return rated.select(
        *SERIES_KEYS, "years", "expected_yield", (total / F.col("years")).alias("premium_rate"),
        worst["loss"].alias("worst_loss"), F.when(worst["loss"] > 0, worst["year"]).alias("worst_year"),
    )
