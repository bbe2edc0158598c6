"""Past states of the panel: what was known on each delivery date, kept as versions of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrilens.constants import MEASURES, PANEL_COLUMNS, PANEL_KEYS


def panel_versions(delivered: DataFrame) -> DataFrame:
    """One row per version of a panel row, valid from one delivery until before another.

    ``delivered`` holds what each delivery says on a panel row, with the record behind each measure (see
    ``provenance.traced_panel``). At a delivery, a measure has the value of the earliest record, by (file, position), of
    that and all earlier deliveries. Deliveries are ordered as text. ``valid_to`` is NULL while a version stands.
    """
    in_order = Window.partitionBy(*PANEL_KEYS).orderBy("delivery")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = delivered.select(
        *PANEL_KEYS, "delivery", *(F.min_by(m, f"{m}_from").over(so_far).alias(m) for m in MEASURES)
    )
    known = F.struct(*MEASURES)
    changes = states.withColumn("_before", F.lag(known).over(in_order)).where(~known.eqNullSafe(F.col("_before")))
    return changes.select(
        *PANEL_KEYS, F.col("delivery").alias("valid_from"), F.lead("delivery").over(in_order).alias("valid_to"), *MEASURES
    )


def panel_on(versions: DataFrame, delivery: str) -> DataFrame:
    """The panel as it was known when ``delivery`` had come in."""
    stands = F.col("valid_to").isNull() | (F.col("valid_to") > delivery)
    return versions.where((F.col("valid_from") <= delivery) & stands).select(*PANEL_COLUMNS)


def changes_of(versions: DataFrame, delivery: str) -> DataFrame:
    """The panel rows that ``delivery`` added or changed, as they were then."""
    return versions.where(F.col("valid_from") == delivery).select(*PANEL_COLUMNS)
