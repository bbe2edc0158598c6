"""The stored history of the panel: reading back past dates, and adding deliveries one by one."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from agrilens.constants import PANEL_COLUMNS, RAW_KEYS
from agrilens.operators import history, ingest
from agrilens.plans import history as stored
from agrilens.sources.tables import ARCHIVE_SCHEMA, VARIABLE_CODES_SCHEMA

CODES = [("6101", "planted_area"), ("6103", "quantity")]


@pytest.fixture(scope="module")
def archive(spark):
    """Made-up records: three deliveries that repeat, revise and fill cells, and a file without a delivery."""
    rng = random.Random(8)
    rows = []
    for file in ("in/2025-01/soy/a.json", "in/2025-01/soy/b.json", "in/2025-02/corn/a.json", "in/2025-02/soy/a.json", "in/2025-10/soy/a.json",
                 "early/2025-10/soy/late.json", "nowhere.json"):
        for pos in range(1, 40):
            record = dict.fromkeys(RAW_KEYS, "1") | {
                "V": rng.choice(["..", "-", "1", "2", "3"]), "D1N": rng.choice(["2020", "2021"]), "D2C": rng.choice(["6101", "6103", "9"]),
                "D3C": rng.choice(["1", "2", "3", "4"]), "D3N": rng.choice(["A", "B"]),
            }
            product = "corn" if "corn" in file else "soy"
            rows.append((file, pos, product, *[record[k] for k in RAW_KEYS]))
    rows += rows[:50]  # archived twice
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA).cache()


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_past_states_read_back_and_deliveries_add_up(spark, archive):
    lookup = spark.createDataFrame([(code, name, None, None, None) for code, name in CODES], VARIABLE_CODES_SCHEMA)
    delivery = ingest.delivery_of(F.col("file"))
    full = stored.store_history(spark, archive, CODES, tempfile.mkdtemp(prefix="history-"))
    previous = []
    for date in ("2025-01", "2025-02", "2025-10"):
        then = rows_of(ingest.build_panel(archive.where(delivery <= date), lookup).select(*PANEL_COLUMNS))
        assert rows_of(history.panel_on(full, date)) == then
        assert rows_of(history.changes_of(full, date)) == sorted((r for r in then if r not in previous), key=str)
        previous = then
    assert rows_of(history.panel_on(full, "2024-12")) == []

    # The latest delivery first, then the others, one of them twice: as if all had been there from the start.
    out = tempfile.mkdtemp(prefix="history-")
    stored.store_history(spark, archive.where(delivery == "2025-10"), CODES, out)
    for date in ("2025-01", "2025-02", "2025-01"):
        grown = stored.add_to_history(spark, archive.where(delivery == date), CODES, out)
    assert rows_of(grown) == rows_of(full)
