"""Queries over labelled segments, requests and stored tables, on small made-up rows with known answers."""

from __future__ import annotations

import datetime
import tempfile

import numpy as np
import pytest

from agrilens.config import hold, materialize, release, temporary_tables
from agrilens.constants import  PANEL_COLUMNS
from agrilens.operators import ingest
from agrilens.sources import store, tables

PANEL = [  # year, entity, name, product, planted, harvested, quantity, yield, value
    (2020, 1, "Alpha", "soy", 10.0, 9.0, 100.0, 2.0, 5.0),
    (2021, 1, "Alpha", "soy", 10.0, None, None, 2.0, 5.0),
    (2020, 2, "Beta", "soy", 5.0, 5.0, 300.0, 2.0, 5.0),
    (2020, 3, "Gamma", "corn", 5.0, 5.0, 50.0, 2.0, 5.0),
]


def _panel(spark):
    return spark.createDataFrame(PANEL, store.PANEL_SCHEMA).select(*PANEL_COLUMNS)


def _segments(spark):
    rows = [(1, "Alpha", "soy", *[0.1] * 11, 0), (2, "Beta", "soy", *[None] * 11, 7)]
    return spark.createDataFrame(rows, store.SEGMENTS_SCHEMA)


def _names(spark):
    return spark.createDataFrame([(0, "Low scale"), (1, "Middle")], tables.CLUSTER_NAMES_SCHEMA)


REQUESTS = [  # route, parameters, the status each should get
    ("/series", {}, 200), ("/series", {"product": " SOY\t"}, 200), ("/series", {"entity_id": "1", "product": "soy"}, 200),
    ("/series", {"entity_id": "x"}, 422), ("/series", {"product": "rice"}, 400), ("/series", {"entity_id": "99"}, 200),
    ("/ranking", {"product": "soy", "year": "2020"}, 200), ("/ranking", {"product": "soy"}, 422),
    ("/ranking", {"product": "soy", "year": "20.5"}, 422), ("/ranking", {"product": "soy", "year": "1999"}, 400),
    ("/ranking", {"product": "soy", "year": "2020", "metric": "Yield_Rate "}, 200),
    ("/ranking", {"product": "soy", "year": "2020", "metric": "size"}, 400), ("/clusters", {"product": "soy"}, 200),
    ("/clusters", {}, 422), ("/clusters", {"product": "corn"}, 404), ("/metadata", {}, 200), ("/health", {}, 404),
]


def _requests(spark):
    at = datetime.datetime(2026, 2, 1)
    rows = [(i, at, at, route, params) for i, (route, params, _) in enumerate(REQUESTS)]
    return spark.createDataFrame(rows + rows[:3], tables.REQUEST_SCHEMA)


def test_conflicts_and_impact_of_deliveries(spark):
    cells = [  # file, pos, value of one cell; then a cell that never changes
        ("landed/d1/a", 1, 41, 10.0), ("landed/d1/b", 1, 41, 12.0), ("landed/d2/a", 1, 41, 15.0), ("landed/d3/a", 1, 41, 10.0),
        ("landed/d1/a", 2, 42, 7.0), ("landed/d2/a", 2, 42, 7.0), ("landed/d2/a", 2, 42, 7.0), ("alone", 1, 42, 9.0),
    ]
    order = {f: i for i, f in enumerate(sorted({c[0] for c in cells}))}
    rows = [(f, p, "soy", e, "A", 2020, "q", v, order[f], order[f] * 100 + p) for f, p, e, v in cells]
    table = spark.createDataFrame(
        rows, "file string, pos long, product string, entity_id long, entity_name string, year long, variable_code string, value double, _file_order long, _order long"
    )
    files = spark.createDataFrame([*order.items()], "file string, _file_order long")
    conflicts = {r["entity_id"]: (r["kept"], r["kept_file"], r["distinct_values"], r["deliveries"]) for r in ingest.conflicting_cells(table, files).collect()}
    assert conflicts == {41: (10.0, "landed/d1/a", 3, 3), 42: (9.0, "alone", 2, 2)}
    impact = {r["delivery"]: tuple(r)[2:] for r in ingest.delivery_impact(table, [("q", "quantity")]).collect()}
    assert impact == {"d1": (2, 2, 0, 0, 0.0), "d2": (2, 0, 1, 1, 5.0), "d3": (1, 0, 1, 0, 0.0)}


def test_intermediates_are_released(spark):
    def cached():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    release()
    before = cached()
    with temporary_tables():
        hold(spark.range(9)).count()
        path = materialize(spark.range(9), "kept-for-a-while").inputFiles()[0].rpartition("/")[0]
        assert cached() == before + 1 and store.path_exists(spark, path)
    assert cached() == before and not store.path_exists(spark, path)
