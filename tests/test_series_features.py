"""Feature formulas, cleaning rules and panel pivots on small hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from agrilens.functions.cleaning import decode_value, is_plain_number, parse_digits
from agrilens.operators import features as feat
from agrilens.operators import ingest

PANEL_DDL = (
    "year bigint, entity_id bigint, entity_name string, product string, planted_area double, "
    "harvested_area double, quantity double, yield_rate double, output_value double"
)


def _series_rows(entity_id, values, start=2010, yields=None):
    rows = []
    for i, v in enumerate(values):
        if v == "gap":
            continue
        y = None if yields is None else yields[i]
        rows.append((start + i, entity_id, f"E{entity_id}", "soy", 10.0, 8.0, v, y, 1.0))
    return rows


def _features(spark, rows):
    panel = spark.createDataFrame(rows, PANEL_DDL)
    return {r["entity_id"]: r for r in feat.build_features(panel).collect()}


@pytest.mark.parametrize(
    "values, mean, median, vol, cagr, slope, rel",
    [
        ([100.0, 110.0, 121.0], 110.333333, 110.0, 0.095202, 0.1, 10.5, 0.095166),
        ([0.0, 100.0, None, 121.0, 0.0], 55.25, 50.0, 1.165080, 0.1, 2.1, 0.038009),
        ([100.0, "gap", 25.0], 62.5, 62.5, 0.848528, -0.5, -37.5, -0.6),
        ([50.0], 50.0, 50.0, 0.0, 0.0, 0.0, 0.0),
        ([0.0, 0.0, 0.0], 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ([None, None], None, None, 0.0, 0.0, 0.0, 0.0),
    ],
)
def test_series_edge_cases(spark, values, mean, median, vol, cagr, slope, rel):
    rows = _series_rows(1, values, yields=values)
    f = _features(spark, rows)[1]

    def close(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-6))

    assert close(f["mean_quantity"], mean)
    assert close(f["median_yield"], median)
    assert close(f["volatility"], vol)
    assert close(f["cagr_quantity"], cagr)
    assert close(f["cagr_yield"], cagr)
    assert close(f["slope"], slope)
    assert close(f["relative_slope"], rel)


def test_features_invariant_under_positive_rescaling(spark):
    base = [3.0, 5.0, None, 8.0, 13.0]
    a = _features(spark, _series_rows(1, base))[1]
    b = _features(spark, _series_rows(1, [None if v is None else 7.5 * v for v in base]))[1]
    for c in ("volatility", "cagr_quantity", "relative_slope"):
        assert math.isclose(a[c], b[c], rel_tol=1e-9)


def test_area_loss_rules(spark):
    df = spark.createDataFrame(
        [(100.0, 80.0), (100.0, 120.0), (0.0, 0.0), (100.0, None), (None, 5.0)], "p double, h double"
    )
    got = [r[0] for r in df.select(feat.area_loss_expr(F.col("p"), F.col("h"))).collect()]
    assert got == [pytest.approx(0.2), 0.0, 0.0, 0.0, 0.0]


def test_market_share_sums_to_one(spark):
    rows = [
        (2010, 1, "a", "soy", None, None, 30.0, None, None),
        (2010, 2, "b", "soy", None, None, 70.0, None, None),
        (2010, 3, "c", "soy", None, None, None, None, None),
        (2011, 1, "a", "soy", None, None, 0.0, None, None),
        (2011, 2, "b", "soy", None, None, 0.0, None, None),
    ]
    share = feat.market_share(spark.createDataFrame(rows, PANEL_DDL))
    got = {(r["year"], r["entity_id"]): r["share"] for r in share.collect()}
    assert got[(2010, 1)] == pytest.approx(0.3)
    assert got[(2010, 2)] == pytest.approx(0.7)
    assert got[(2010, 3)] == 0.0
    assert got[(2011, 1)] == 0.0 and got[(2011, 2)] == 0.0


@pytest.mark.parametrize(
    "text, expected",
    [
        ("-", 0.0), ("0", 0.0), ("-5", -5.0), ("12.5", 12.5), ("6880", 6880.0),
        ("..", None), ("...", None), ("X", None), ("x", None), ("A", None), ("1,5", None),
        ("1d", None), ("", None), ("n/a", None), ("NaN", None), ("inf", None), (" 12", None), (None, None),
    ],
)
def test_decode_value(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(decode_value(F.col("v"))).first()[0] == expected


def test_digit_codes_and_plain_numbers(spark):
    df = spark.createDataFrame([("2010",), ("",), ("2010.0",), ("41x0",), (None,)], "v string")
    assert [r[0] for r in df.select(parse_digits(F.col("v"))).collect()] == [2010, None, None, None, None]
    tokens = spark.createDataFrame([("6880",), ("12.5",), ("-5",), ("1.2.3",), ("",), (".",)], "v string")
    assert [r[0] for r in tokens.select(is_plain_number(F.col("v"))).collect()] == [True, True, False, False, False, False]


ARCHIVE_DDL = (
    "file string, pos bigint, product string, NC string, NN string, MC string, MN string, V string, "
    "D1C string, D1N string, D2C string, D2N string, D3C string, D3N string, D4C string, D4N string"
)


def _record(file, pos, v, year="2010", code="6103", entity="100", name="Alpha", crop="7310"):
    return (file, pos, "soy", "6", "Municipality", "402", "t", v, year, year, code, "q", entity, name, crop, "Soy")


def test_pivot_takes_first_non_null_value_by_file_and_position(spark):
    variable_codes = spark.createDataFrame(
        [("6103", "quantity", "402", "tonnes", "Quantity produced")],
        "variable_code string, column_name string, unit_code string, unit string, caption string",
    )
    f1, f2, bad = "landed/2025-01-01/soy/a.json", "landed/2025-06-01/soy/a.json", "landed/2025-01-01/soy/b.json"
    rows = [
        _record(f1, 0, "Value", year="Year", code="Variable", entity="Municipality", name="Municipality"),
        _record(f1, 1, None),              # missing value: skipped, not first
        _record(f1, 2, "2"),               # first value wins
        _record(f2, 1, "3"),               # later delivery: ignored
        _record(f1, 3, "7", year=""),      # NULL year: no row
        _record(f1, 4, "..", year="2011"), # key whose only value is NULL: no row
        _record(f1, 5, "9", name="Alpha "),  # trailing space: its own key
        _record(bad, 1, "5", crop=None),   # file without crop code in any record: skipped
    ]
    rows.append(rows[2])  # an exact repeat changes nothing
    archive = spark.createDataFrame(rows, ARCHIVE_DDL)
    panel = ingest.build_panel(archive, variable_codes).collect()
    got = {(r["entity_name"], r["year"]): r["quantity"] for r in panel}
    assert got == {("Alpha", 2010): 2.0, ("Alpha ", 2010): 9.0}
    assert all(r["planted_area"] is None for r in panel)


def test_archive_audit_flags_missing_keys(spark):
    rows = [_record("f/a", 0, "Value"), _record("f/a", 1, "1"), _record("f/b", 1, "1", crop=None)]
    audit = {r["file"]: r for r in ingest.audit_archive_files(spark.createDataFrame(rows, ARCHIVE_DDL)).collect()}
    assert audit["f/a"]["status"] == "ok" and audit["f/a"]["has_caption"]
    assert audit["f/b"]["missing_keys"] == ["D4C"] and audit["f/b"]["status"] == "invalid"
