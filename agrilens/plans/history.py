"""The stored history of the panel: written once, then kept up to date delivery by delivery.

Layout under an output folder ``out``::

    out/deliveries   what each delivery says on each panel row, with the record behind every measure
    out/history      versions of panel rows with the deliveries they are valid from and to

New files are merged into ``deliveries``, and the history of the products they change is computed anew from there. The raw archive
isn't read again, and the result is that of a full rebuild whatever the order in which files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agrilens.config import fresh_folder
from agrilens.operators import history, ingest
from agrilens.operators.provenance import DELIVERED_SCHEMA, traced_panel
from agrilens.plans import jobs, refresh
from agrilens.sources import store, tables

HISTORY_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()), T.StructField("entity_id", T.LongType()),
    T.StructField("entity_name", T.StringType()), T.StructField("year", T.LongType()),
    T.StructField("valid_from", T.StringType()), T.StructField("valid_to", T.StringType()),
    *(f for f in store.PANEL_SCHEMA if isinstance(f.dataType, T.DoubleType)),
])


def _refreshed(spark: SparkSession, out: str) -> DataFrame:
    refresh.refresh_by_product(spark, (f"{out}/deliveries", DELIVERED_SCHEMA), f"{out}/history", history.panel_versions)
    return stored_history(spark, out)


def stored_history(spark: SparkSession, out: str) -> DataFrame:
    """All versions of all panel rows; ``history.panel_on`` picks those of a date."""
    return store.read_table(spark, f"{out}/history", HISTORY_SCHEMA)


def store_history(spark: SparkSession, records: DataFrame, codes: list[tuple[str, str]], out: str) -> DataFrame:
    """Write the history that archive records give, replacing a stored one."""
    store.write_table(traced_panel(records, codes, by_delivery=True), f"{out}/deliveries")
    return _refreshed(spark, out)


def add_to_history(spark: SparkSession, records: DataFrame, codes: list[tuple[str, str]], out: str) -> DataFrame:
    """Add the records of new files to the stored history; adding them again changes nothing."""
    refresh.merge_table(spark, f"{out}/deliveries", traced_panel(records, codes, by_delivery=True), DELIVERED_SCHEMA)
    return _refreshed(spark, out)


def panel_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the history of the panel over all archived and landed files."""
    codes = ingest.measure_codes(tables.read_variable_codes(spark, source_dir))
    return store_history(spark, jobs.raw_records(spark, source_dir), codes, fresh_folder(spark, "history"))
