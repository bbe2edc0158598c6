"""Exact quantiles: the one-pass aggregate and the distributed numbering path agree."""

from __future__ import annotations

import math

from agrilens.operators.quantiles import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _rows(df, by):
    return {tuple(r[c] for c in by): r.asDict() for r in df.collect()}


def test_paths_agree_with_ties_nulls_and_tiny_groups(spark):
    rows = [("a", float(v), None if v % 5 == 0 else float(v % 3)) for v in range(1, 42)]
    rows += [("b", 7.0, None), ("b", 7.0, None), ("b", 7.0, 1.0)]  # ties, one value in y
    rows += [("c", None, None)]  # a group with no values
    rows += [(None, 1.0, 2.0), (None, 4.0, None)]  # a group without a name
    df = spark.createDataFrame(rows, "g string, x double, y double")
    one_pass = _rows(exact_quantiles(df, ["g"], ["x", "y"], PROBS), ["g"])
    spread = _rows(exact_quantiles(df, ["g"], ["x", "y"], PROBS, max_group_values=0), ["g"])
    assert set(one_pass) == set(spread) == {("a",), ("b",), ("c",), (None,)}
    for key, expected in one_pass.items():
        for col, value in expected.items():
            if col == "g":
                continue
            got = spread[key][col]
            if value is None:
                assert got is None, (key, col)
            else:
                assert math.isclose(got, value, rel_tol=1e-12, abs_tol=1e-12), (key, col, got, value)


def test_interpolation_matches_definition(spark):
    df = spark.createDataFrame([("a", v) for v in (0.0, 1.0, 4.0, 6.0)], "g string, x double")
    got = exact_quantiles(df, ["g"], ["x"], [0.25, 0.5, 0.75], max_group_values=0).first()
    # positions 0.75, 1.5, 2.25 of [0, 1, 4, 6]
    assert [got["_q0_x"], got["_q1_x"], got["_q2_x"]] == [0.75, 2.5, 4.5]


def test_no_group_columns(spark):
    df = spark.createDataFrame([(float(v),) for v in range(10)], "x double")
    got = exact_quantiles(df, [], ["x"], [0.5], max_group_values=0).first()
    assert got["_q0_x"] == 4.5
