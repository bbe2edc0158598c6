"""The panel's earliest-value rule under both file-numbering paths.

Files are numbered in path order either by one small window (few files) or by
range partitioning with offsets (many files); both must give the order of
(file, pos), so the panel is the same either way.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agrilens.constants import RAW_KEYS
from agrilens.operators import features, ingest, provenance
from agrilens.sources.tables import ARCHIVE_SCHEMA

CODES = [("6101", "planted_area"), ("6102", "harvested_area"), ("6103", "quantity"),
         ("6104", "yield_rate"), ("6105", "output_value")]


def _record(file, pos, product, entity, name, year, code, value):
    rec = dict.fromkeys(RAW_KEYS)
    rec.update({"V": value, "D1N": year, "D2C": code, "D3C": entity, "D3N": name, "D4C": "1", "D4N": product})
    return (file, pos, product, *[rec[k] for k in RAW_KEYS])


@pytest.fixture(scope="module")
def archive(spark):
    # made-up records: paths whose string order differs from their numeric suffix order,
    # a repeated file, a later revision, sentinels and a high position
    rows = []
    for f in ("landed/2025-01-01/soy/a10.json", "landed/2025-01-01/soy/a9.json", "landed/2025-03-01/soy/a1.json"):
        rows.append(_record(f, 0, "soy", "D3C", "D3N", "D1N", "D2C", "V"))
    rows += [
        _record("landed/2025-01-01/soy/a10.json", 1, "soy", "41", "Alpha", "2020", "6103", "100"),
        _record("landed/2025-01-01/soy/a10.json", 5_000_000_000, "soy", "41", "Alpha", "2021", "6103", ".."),
        _record("landed/2025-01-01/soy/a9.json", 1, "soy", "41", "Alpha", "2020", "6103", "200"),
        _record("landed/2025-01-01/soy/a9.json", 2, "soy", "41", "Alpha", "2021", "6103", "7"),
        _record("landed/2025-03-01/soy/a1.json", 1, "soy", "41", "Alpha", "2021", "6103", "9"),
        _record("landed/2025-03-01/soy/a1.json", 2, "soy", "41", "Alpha", "2021", "6101", "-"),
        _record("landed/2025-03-01/soy/a1.json", 3, "soy", "41", "Alpha", "2020", "6101", "50"),
        _record("landed/2025-03-01/soy/a1.json", 4, "soy", "41", "Alpha", "2020", "6101", "60"),
    ]
    rows.append(rows[3])  # an archived copy of a record
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def _panel(archive, max_rows):
    real = ingest.numbered_files

    def numbered(files, max_rows_=max_rows):
        return real(files, max_rows=max_rows_)

    ingest.numbered_files = numbered
    try:
        panel = ingest.pivot_cells(ingest.decode_records(archive, ordered=True), CODES)
        return {(r["year"], r["entity_id"]): r.asDict() for r in panel.collect()}
    finally:
        ingest.numbered_files = real


@pytest.mark.parametrize("max_rows", [1_000, 1])
def test_earliest_value_by_file_then_position(archive, max_rows):
    panel = _panel(archive, max_rows)
    # 'a10.json' sorts before 'a9.json', so its 100 is the first 2020 quantity
    assert panel[(2020, 41)]["quantity"] == 100.0
    # 2021: a10's value is a sentinel (missing), so a9's 7 comes before a1's 9
    assert panel[(2021, 41)]["quantity"] == 7.0
    assert panel[(2021, 41)]["planted_area"] == 0.0
    assert panel[(2020, 41)]["planted_area"] == 50.0
    assert panel[(2020, 41)]["yield_rate"] is None


def test_numbering_paths_agree(spark):
    files = spark.createDataFrame([(f"landed/d/{i % 7}/{i:04d}.json",) for i in range(60)], "file string")
    small = ingest.numbered_files(files, max_rows=1_000).orderBy("file").collect()
    large = ingest.numbered_files(files, max_rows=1).orderBy("file").collect()
    assert [r["_file_order"] for r in small] == list(range(1, 61))
    assert [(r["file"], r["_file_order"]) for r in large] == [(r["file"], r["_file_order"]) for r in small]
    assert [r["file"] for r in small] == sorted(r["file"] for r in small)


def test_order_key_is_exact_for_large_positions(spark):
    df = spark.createDataFrame([(1, 9_223_372_036_854_775_807), (2, 1)], "f long, pos long")
    keys = [r["k"] for r in df.select(ingest.record_order(F.col("f"), F.col("pos")).alias("k")).orderBy("f").collect()]
    assert keys[0] < keys[1]
    assert str(df.select(ingest.record_order(F.col("f"), F.col("pos"))).schema[0].dataType) == "DecimalType(38,0)"


def _steps(df):
    """The first word of each step of a query's plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line.split("(")[0].strip(" +-:").split(" ")[0] for line in plan.splitlines()]


def test_records_are_not_shuffled_to_meet_many_files(spark, archive):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = ingest.numbered_files(ingest.valid_files(archive), max_rows=1)
        plan = _steps(ingest.decode_records(archive, files, ordered=True))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_cells_are_dealt_once_for_conflicts(spark, archive):
    files = ingest.numbered_files(ingest.valid_files(archive))
    found = ingest.conflicting_cells(ingest.decode_records(archive, files, ordered=True), files)
    assert len(_shuffles(found)) == 1
    rows = [(r["year"], r["kept"], r["kept_file"], r["distinct_values"], r["deliveries"]) for r in found.collect()]
    assert sorted(rows) == [
        (2020, 50.0, "landed/2025-03-01/soy/a1.json", 2, 1), (2020, 100.0, "landed/2025-01-01/soy/a10.json", 2, 1),
        (2021, 7.0, "landed/2025-01-01/soy/a9.json", 2, 2),
    ]


def _shuffles(df):
    """The shuffles of a query that hasn't run yet, without the one that makes the list of files."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [s for s in plan if "Exchange hashpartitioning(" in s and "hashpartitioning(file#" not in s]


def test_cells_are_dealt_once_for_delivery_impact(archive):
    impact = ingest.delivery_impact(ingest.decode_records(archive, ordered=True), CODES)
    # by panel row, then the counts of each delivery and product
    assert len(_shuffles(impact)) == 2
    assert {(r["delivery"], r["cells"], r["added"], r["revised"]) for r in impact.collect()} == {
        ("2025-01-01", 2, 2, 0), ("2025-03-01", 3, 2, 1)
    }


def test_panel_is_not_kept_to_find_paths(archive, monkeypatch):
    kept, hold = [], provenance.hold
    monkeypatch.setattr(provenance, "hold", lambda df: kept.append(df.columns) or hold(df))
    rows = {r["year"]: r for r in provenance.traced_panel(archive, CODES).collect()}
    assert tuple(rows[2021]["quantity_from"]) == ("landed/2025-01-01/soy/a9.json", 2)
    assert rows[2020]["yield_rate_from"] is None
    assert not any("quantity" in columns for columns in kept)


def test_series_are_dealt_before_their_medians(archive):
    plan = features.build_features(ingest.pivot_cells(ingest.decode_records(archive, ordered=True), CODES))
    above, _, below = plan._jdf.queryExecution().executedPlan().toString().partition("Exchange hashpartitioning(entity_id")
    assert "ObjectHashAggregate" in above and "ObjectHashAggregate" not in below
