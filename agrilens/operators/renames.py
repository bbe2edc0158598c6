"""One series per entity, although its name changed or was delivered with stray blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.config import small_side
from agrilens.constants import MEASURES, PANEL_COLUMNS


def latest_names(panel: DataFrame) -> DataFrame:
    """Per entity_id, the name of its latest year, without blanks around it; of several, the last in code-point order."""
    name = F.trim("entity_name")
    return panel.groupBy("entity_id").agg(F.max(F.struct("year", name.alias("name")))["name"].alias("entity_name"))


def continuous_panel(traced: DataFrame) -> DataFrame:
    """The panel with a row per product, entity and year under the entity's latest name, and the names it was reported under.

    ``traced`` has the record behind each measure. Where several names report a measure of the same year, the earliest
    record counts, as it does in the panel for a single name.
    """
    series = traced.groupBy("product", "entity_id", "year").agg(
        *[F.min_by(m, f"{m}_from").alias(m) for m in MEASURES],
        F.array_sort(F.collect_set("entity_name")).alias("reported_names"),
    )
    return series.join(small_side(latest_names(traced)), "entity_id").select(*PANEL_COLUMNS, "reported_names")
