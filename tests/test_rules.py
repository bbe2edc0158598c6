"""Argument rules, tie rules and worked examples of the query operators."""

from __future__ import annotations

import pytest

from agrilens.operators import correlation, panel_queries, risk, scaling

PANEL_DDL = (
    "year bigint, entity_id bigint, entity_name string, product string, planted_area double, "
    "harvested_area double, quantity double, yield_rate double, output_value double"
)


@pytest.fixture(scope="module")
def tiny_panel(spark):
    rows = [
        (2020, 410010, "Londrina", "soy", 1000.0, 980.0, 3000.0, 3000.0, 5000.0),
        (2021, 410010, "Londrina", "soy", 1000.0, 980.0, 3100.0, 3000.0, 5000.0),
        (2022, 410010, "Londrina", "soy", 1000.0, 980.0, 3200.0, 3000.0, 5000.0),
        (2020, 410020, "Maringa", "corn", 1000.0, 980.0, 1500.0, 3000.0, 5000.0),
        (2021, 410020, "Maringa", "corn", 1000.0, 980.0, 1600.0, 3000.0, 5000.0),
        (2022, 410020, "Maringa", "corn", 1000.0, 980.0, 1700.0, 3000.0, 5000.0),
        (2020, 410030, "Cascavel", "wheat", 1000.0, 980.0, 800.0, 3000.0, 5000.0),
        (2021, 410030, "Cascavel", "wheat", 1000.0, 980.0, 900.0, 3000.0, 5000.0),
        (2022, 410030, "Cascavel", "wheat", 1000.0, 980.0, 1000.0, 3000.0, 5000.0),
    ]
    return spark.createDataFrame(rows, PANEL_DDL)


def test_series_filters_and_argument_errors(tiny_panel):
    assert panel_queries.entity_series(tiny_panel, product="soy").count() == 3
    assert panel_queries.entity_series(tiny_panel, entity_id=410020, product=" Corn\t").count() == 3
    assert panel_queries.entity_series(tiny_panel, entity_id=410020).count() == 3
    assert panel_queries.entity_series(tiny_panel, entity_id=1).count() == 0
    with pytest.raises(ValueError, match="corn, soy, wheat"):
        panel_queries.entity_series(tiny_panel, product="rice")


def test_ranking_single_row_and_argument_order(tiny_panel):
    rows = panel_queries.production_ranking(tiny_panel, "quantity", "soy", 2021).collect()
    assert [(r["position"], r["entity_name"], r["metric_value"]) for r in rows] == [(1, "Londrina", 3100.0)]
    with pytest.raises(ValueError, match="metric"):
        panel_queries.production_ranking(tiny_panel, "profit", "rice", 1990)
    with pytest.raises(ValueError, match="product"):
        panel_queries.production_ranking(tiny_panel, "quantity", "rice", 1990)
    with pytest.raises(ValueError, match="year"):
        panel_queries.production_ranking(tiny_panel, "quantity", "soy", 1990)


def test_ranking_puts_missing_below_zero(spark):
    rows = [(2020, i, f"E{i}", "soy", None, None, q, None, None) for i, q in [(1, None), (2, 5.0), (3, 0.0), (4, 5.0)]]
    ranked = panel_queries.production_ranking(spark.createDataFrame(rows, PANEL_DDL)).orderBy("position").collect()
    assert [r["entity_id"] for r in ranked] == [2, 4, 3, 1]
    assert [r["metric_value"] for r in ranked] == [5.0, 5.0, 0.0, 0.0]
    top = panel_queries.top_producers(spark.createDataFrame(rows, PANEL_DDL), k=2).orderBy("position").collect()
    assert [r["entity_id"] for r in top] == [2, 4]


def test_ranking_positions_span_partitions(spark):
    rows = [(2020, i, f"E{i % 7}", "soy", None, None, float(i % 13), None, None) for i in range(1, 2001)]
    ranked = panel_queries.production_ranking(spark.createDataFrame(rows, PANEL_DDL).repartition(9)).toPandas()
    expected = ranked.sort_values(["metric_value", "entity_id"], ascending=[False, True])
    assert list(expected["position"]) == list(range(1, 2001))


def test_directory_orders_by_code_point(spark):
    rows = [(2020, 3, "Ângulo", "soy"), (2020, 1, "Xambrê", "soy"), (2020, 2, "Alvorada", "soy"), (2021, 2, "Alvorada", "soy")]
    panel = spark.createDataFrame([r + (None,) * 5 for r in rows], PANEL_DDL)
    got = [(r["position"], r["entity_name"]) for r in panel_queries.entity_directory(panel).orderBy("position").collect()]
    assert got == [(1, "Alvorada"), (2, "Xambrê"), (3, "Ângulo")]


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame(
        [("p", 1.0, 1.0, 5.0), ("p", 2.0, 3.0, 5.0), ("p", 3.0, 2.0, 5.0), ("p", 9.0, None, 5.0)],
        "product string, x double, y double, c double",
    )
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in correlation.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert got[("x", "y")] == pytest.approx(0.5)
    assert got[("y", "x")] == pytest.approx(0.5)
    assert got[("x", "x")] == 1.0
    assert got[("x", "c")] is None and got[("c", "c")] is None


def test_robust_and_standard_scaling_examples(spark):
    df = spark.createDataFrame(
        [("p", i, float(a), float(b)) for i, (a, b) in enumerate(zip([1, 2, 3, 4, 5, 100], [0, 0, 0, 0, 0, 7]))],
        "product string, entity_id bigint, a double, b double",
    )
    out = scaling.robust_scale(df, ["a", "b"]).orderBy("entity_id").collect()
    assert [r["a"] for r in out] == pytest.approx([-1, -0.6, -0.2, 0.2, 0.6, 38.6])
    assert [r["b"] for r in out] == pytest.approx([0, 0, 0, 0, 0, 7])
    approx = scaling.robust_scale(df, ["a"], approximate=True).orderBy("entity_id").collect()
    assert approx[-1]["a"] > 20
    std = spark.createDataFrame([("p", float(v)) for v in [0, 1, 4, 6]], "product string, a double")
    out = [r["a"] for r in scaling.standard_scale(std, ["a"]).collect()]
    assert sorted(out) == pytest.approx(sorted((v - 2.75) / 2.384848 for v in [0, 1, 4, 6]), rel=1e-6)


SEGMENT_DDL = (
    "entity_id bigint, entity_name string, product string, cluster int, mean_quantity double, median_yield double, "
    "cagr_quantity double, cagr_yield double, slope double, volatility double, mean_area_loss double"
)


@pytest.fixture(scope="module")
def tiny_segments(spark):
    return spark.createDataFrame(
        [
            (410010, "Londrina", "soy", 0, 1000.0, 2500.0, 0.02, -0.01, 10.0, 0.8, 0.01),
            (410020, "Maringa", "soy", 1, 15000.0, 2900.0, 0.25, 0.0, 200.0, 1.2, 0.02),
            (410030, "Cascavel", "soy", 2, 90000.0, 3300.0, 0.05, 0.01, 3000.0, 0.25, 0.001),
        ],
        SEGMENT_DDL,
    )


def test_risk_examples(tiny_segments):
    scores = {r["entity_name"]: r["risk_score"] for r in risk.risk_score(tiny_segments).collect()}
    assert scores["Londrina"] == pytest.approx(0.583333, abs=1e-6)
    assert scores["Maringa"] == pytest.approx(1.0)
    assert scores["Cascavel"] == pytest.approx(0.129167, abs=1e-6)
    quads = {r["entity_name"]: r["quadrant"] for r in risk.risk_quadrant(tiny_segments).collect()}
    assert quads == {"Londrina": "high_volatility", "Maringa": "high_both", "Cascavel": "low_both"}
    leaders = {r["metric"]: r["entity_name"] for r in panel_queries.leaders(tiny_segments).collect()}
    assert leaders == {"slope": "Cascavel", "mean_area_loss": "Maringa", "volatility": "Maringa"}


def test_risk_scores_ignore_filtering(spark, tiny_segments):
    names = spark.createDataFrame([(0, "Low")], "cluster int, cluster_name string")
    full = {r["entity_name"]: r["risk_score"] for r in risk.risk_table(tiny_segments, names).collect()}
    kept = risk.risk_table(tiny_segments, names, volatility_pct=(50, 100)).collect()
    assert {r["entity_name"] for r in kept} == {"Londrina"}
    assert kept[0]["risk_score"] == pytest.approx(full["Londrina"])
    assert kept[0]["cluster_name"] == "Low" and kept[0]["position"] == 1
