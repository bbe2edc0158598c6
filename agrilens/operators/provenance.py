"""Panel rows that remember which record each measure came from, so that later files merge right.

Files land out of path order, but the panel keeps the value of the smallest (file, position). With that
pair stored beside every measure, merging a file gives what a full rebuild would, whatever the order
of arrival and however often a file is merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.config import hold
from agrilens.constants import MEASURES, PANEL_KEYS
from agrilens.operators import ingest
from agrilens.sources.store import PANEL_SCHEMA

RECORD = T.StructType([T.StructField("file", T.StringType()), T.StructField("pos", T.LongType())])
#: The panel's columns and, for each measure, the record it came from.
TRACED_SCHEMA = T.StructType([*PANEL_SCHEMA.fields, *(T.StructField(f"{m}_from", RECORD) for m in MEASURES)])
#: The same for each delivery.
DELIVERED_SCHEMA = T.StructType([*TRACED_SCHEMA.fields, T.StructField("delivery", T.StringType())])


def traced_panel(
    archive: DataFrame, codes: list[tuple[str, str]], validity: DataFrame | None = None, by_delivery: bool = False
) -> DataFrame:
    """The panel of all valid files in ``archive``, with the record behind each measure.

    ``validity`` is the archive's ``file_validity``, if the caller has it. With ``by_delivery`` there is a row, and a column
    ``delivery``, for each delivery that has something on a panel row; files without a delivery in their path are left out. Aggregation buffers hold numbers only (a file's
    rank in path order instead of its path), so the archive is hashed, not sorted. The finished rows look the paths up
    in the broadcast list of files, so they are neither kept nor shuffled for it.
    """
    validity = hold(ingest.file_validity(archive)) if validity is None else validity
    files, bits = ingest.numbered_files(validity.where("valid").select("file")), ingest.position_bits(validity)
    cells = ingest.usable_cells(ingest.decode_records(archive, files, ordered=True, bits=bits), codes)
    keys = [*PANEL_KEYS]
    if by_delivery:
        cells = cells.withColumn("delivery", ingest.delivery_of(F.col("file"))).where(F.col("delivery").isNotNull())
        keys.append("delivery")
    code_of = {name: code for code, name in codes}
    firsts = []
    for m in MEASURES:
        at = F.when(F.col("variable_code") == F.lit(code_of.get(m)), F.col("_order"))
        firsts.append(F.min_by("value", at).alias(m))
        if bits is None:
            firsts += [F.min_by("_file_order", at).alias(f"{m}_file"), F.min_by("pos", at).alias(f"{m}_pos")]
        else:
            firsts.append(F.min(at).alias(f"{m}_at"))
    panel = cells.groupBy(*keys).agg(*firsts)
    if bits is not None:
        panel = panel.withColumns({
            f"{m}_{part}": value for m in MEASURES for part, value in (
                ("file", F.shiftright(f"{m}_at", bits)), ("pos", F.col(f"{m}_at").bitwiseAND(F.lit((1 << bits) - 1).cast("bigint")))
            )
        })
    for m in MEASURES:
        path = files.select(F.col("_file_order").cast("bigint").alias(f"{m}_file"), F.col("file").alias(f"{m}_path"))
        panel = panel.withColumn(f"{m}_file", F.col(f"{m}_file").cast("bigint")).join(path, f"{m}_file", "left")

    def traced(m: str) -> Column:
        record = F.struct(F.col(f"{m}_path").alias("file"), F.col(f"{m}_pos").cast("bigint").alias("pos"))
        return F.when(F.col(f"{m}_path").isNotNull(), record)

    return panel.select(
        *(f.name for f in PANEL_SCHEMA), *(traced(m).alias(f"{m}_from") for m in MEASURES), *keys[len(PANEL_KEYS) :]
    )


def merge_traced(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per key and measure, the value of the smaller (file, position); ``changed`` marks rows that differ from ``stored``."""
    keys = [c for c in stored.columns if c in (*PANEL_KEYS, "delivery")]
    renamed = new.select(*keys, *(F.col(c).alias(f"_{c}") for c in new.columns if c not in keys))
    joined = stored.join(renamed, keys, "full")
    wins = {
        m: F.col(f"_{m}_from").isNotNull() & (F.col(f"{m}_from").isNull() | (F.col(f"_{m}_from") < F.col(f"{m}_from")))
        for m in MEASURES
    }
    chosen = {
        c: F.when(wins[m], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for m in MEASURES for c in (m, f"{m}_from")
    }
    return joined.select(
        *(chosen.get(c, F.col(c)) for c in stored.columns), reduce(Column.__or__, wins.values()).alias("changed")
    )
