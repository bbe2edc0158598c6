"""Level changes, insurance rates, forecasts and estimates on small made-up panels."""

from __future__ import annotations

import math
import random
from itertools import combinations
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from agrilens.constants import MEASURES, PANEL_COLUMNS
from agrilens.operators import estimates, insurance
from agrilens.operators.trend_breaks import trend_breaks
from agrilens.sources.store import PANEL_SCHEMA


def panel_of(spark, series):
    """Panel rows from {(product, entity_id): {year: quantity}}; each hectare planted gives 2 tonnes in a normal year."""
    rows = [
        (year, entity, f"E{entity}", product, 100.0, 90.0, q, None, None)
        for (product, entity), values in series.items() for year, q in values.items()
    ]
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def split_at_least_cost(values, min_run=3):
    n = len(values)
    step = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    ways = []
    for k in range(n // min_run):
        for breaks in combinations(range(min_run, n - min_run + 1), k):
            runs = [values[i:j] for i, j in zip((0, *breaks), (*breaks, n))]
            if all(len(run) >= min_run for run in runs):
                cost = sum((v - fmean(run)) ** 2 for run in runs for v in run) + k * 3 * math.log(n) * step
                ways.append((cost, k, breaks, runs))
    least = min(w[0] for w in ways)
    return min((w for w in ways if w[0] <= least * (1 + 1e-9) + 1e-9), key=lambda w: w[1:3])


def test_level_changes_match_trying_every_split(spark):
    rng = random.Random(1)
    series = {("soy", 0): dict(zip(range(2010, 2018), [100.0, 110.0, 90.0, 100.0, 300.0, 310.0, 290.0, 300.0]))}
    for i in range(1, 150):
        years = sorted(rng.sample(range(2005, 2025), rng.randint(1, 13)))
        steps = [rng.choice([0, 50, 80, 1000, 1e7]) for _ in range(3)]
        series["soy", i] = {y: float(steps[(y - 2005) // 7] + rng.choice([0, rng.randint(0, 30)])) for y in years}
    series["soy", 500] = {y: 0.1 for y in range(2000, 2012)}
    series["soy", 501] = {y: v * 0.3 for y, v in series["soy", 0].items()}
    expected = set()
    for (_, entity), values in series.items():
        if len(values) >= 6:
            _, _, breaks, runs = split_at_least_cost([*values.values()])
            expected |= {(entity, [*values][b], round(fmean(x), 4), round(fmean(y), 4)) for b, x, y in zip(breaks, runs, runs[1:])}
    got = {(r.entity_id, r.year, round(r.level_before, 4), round(r.level_after, 4)) for r in trend_breaks(panel_of(spark, series)).collect()}
    assert (0, 2014, 100.0, 300.0) in got and got == expected
    assert trend_breaks(panel_of(spark, {})).count() == 0


def test_insurance_pays_for_what_is_missing(spark):
    values = {("soy", 1): [100.0, 100.0, 100.0, 35.0], ("soy", 2): [0.0, 0.0, 5.0], ("soy", 3): [50.0, 0.0, 0.0, 60.0, 70.0, 80.0, None]}
    series = {key: dict(enumerate(v, 2010)) for key, v in values.items()}
    got = {r.entity_id: r for r in insurance.insurance_rates(panel_of(spark, series)).collect()}
    assert tuple(got[1])[3:] == (4, 1000.0, 0.125, 0.5, 2013)
    assert tuple(got[2])[3:] == (3, 0.0, None, None, None)
    assert (got[3].years, got[3].expected_yield, got[3].worst_loss, got[3].worst_year) == (6, 550.0, 1.0, 2012)
    higher = {r.entity_id: r.premium_rate for r in insurance.insurance_rates(panel_of(spark, series), 0.9).collect()}
    assert all(higher[i] >= got[i].premium_rate for i in (1, 3))


@pytest.fixture(scope="module")
def noisy_series():
    rng = random.Random(2)
    return {
        ("soy" if i % 3 else "corn", i): {y: round(1000 * (1 + i % 5) * math.exp(rng.gauss(0, 0.25)), 1) for y in range(2010, 2025) if rng.random() < 0.9}
        for i in range(300)
    } | {("soy", 900): {2024: 5.0}, ("rice", 901): {2023: 0.0}, ("rice", 902): {2022: -5.0, 2024: 1.0}}


def test_estimates_use_the_other_measures_and_leave_known_ones_alone(spark):
    rng = random.Random(3)
    rows = []
    for entity in range(60):
        size = rng.randint(10, 5000)
        for year in range(2010, 2022):
            area, y = size * rng.uniform(0.6, 1.4), rng.uniform(2000, 4000)
            values = [area, area, area * y / 1000, y, area * y / 1000 * rng.uniform(1.9, 2.1)]
            rows.append((year, entity, f"E{entity}", "soy", *(None if rng.random() < 0.1 else v for v in values)))
    rows += [(2020, 900, "alone", "soy", None, None, None, None, 3.0), (2020, 901, "alone", "rice", None, None, None, None, None)]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    cells = estimates.checked_estimates(panel).collect()
    known = {(r[0], r[1], m): v for r in rows for m, v in zip(MEASURES, r[4:])}
    assert {(c.year, c.entity_id, c.measure): c.actual for c in cells} == {
        key: v for key, v in known.items() if v is None or MEASURES.index(key[2]) == (key[0] + key[1]) % 10
    }
    assert all(c.estimate is not None and c.estimate >= 0 for c in cells)
    for m in MEASURES:
        held = [c for c in cells if c.measure == m and c.actual is not None]
        others = {c.entity_id: [v for (_, e, n), v in known.items() if (e, n) == (c.entity_id, m) and v is not None] for c in held}
        plain = [abs((sum(others[c.entity_id]) - c.actual) / max(len(others[c.entity_id]) - 1, 1) - c.actual) for c in held]
        assert median(abs(c.estimate - c.actual) for c in held) <= median(plain) / 2, m

    # A held-out value has no say in its own estimate.
    place = F.pmod(F.col("entity_id") + F.col("year"), F.lit(10))
    moved = {m: F.when(place == i, F.col(m) * 9 + 1).otherwise(F.col(m)).alias(m) for i, m in enumerate(MEASURES)}
    again = estimates.checked_estimates(panel.select(*(moved.get(c, F.col(c)) for c in PANEL_COLUMNS))).collect()
    key = lambda c: (c.year, c.entity_id, c.measure)
    assert {key(c): pytest.approx(c.estimate) for c in again} == {key(c): c.estimate for c in cells}

    filled = {(r.year, r.entity_id): r for r in estimates.filled_panel(panel).collect()}
    for row in rows:
        got = filled[row[0], row[1]]
        assert got.estimated == [m for m, v in zip(MEASURES, row[4:]) if v is None]
        assert all(got[m] == v if v is not None else got[m] is not None for m, v in zip(MEASURES, row[4:]))
