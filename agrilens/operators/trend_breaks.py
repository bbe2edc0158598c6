"""Years in which a series moved to a new level, found by splitting it into runs at the least cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.constants import SERIES_KEYS

#: Series split at the same time, which bounds the working arrays.
SERIES_AT_A_TIME = 4096


def best_splits(values: np.ndarray, min_run: int, penalty: float) -> list[list[int]]:
    """Where each row of ``values`` is split, as the first positions of the runs after the first.

    A split costs the squared deviations from the runs' means, plus for each break ``penalty * ln(n)`` times half the mean
    squared step from value to value. Costs that differ by rounding count as equal; of those, the fewest runs and then the earliest
    breaks are taken. Costs of the rest of a series, from each position on, are tabled for every number of runs.
    """
    n = values.shape[1]
    level = values.mean(1, keepdims=True)
    apart = values - level
    size = np.abs(apart).max(1, keepdims=True)
    apart = np.where(size > 1e-12 * np.abs(level), apart / np.where(size > 0, size, 1), 0)
    deviation = {
        (i, j): apart[:, i:j].var(1) * (j - i) for i in range(n) for j in range(i + min_run, n + 1) if i == 0 or i >= min_run
    }
    runs = n // min_run
    rest = {(1, i): deviation[i, n] for i in range(n) if (i, n) in deviation}
    for k in range(2, runs + 1):
        for i in range(n - k * min_run + 1):
            ways = [deviation[i, j] + rest[k - 1, j] for j in range(i + min_run, n + 1) if (i, j) in deviation and (k - 1, j) in rest]
            if ways:
                rest[k, i] = np.min(ways, axis=0)
    price = penalty * np.log(n) * (np.diff(apart, axis=1) ** 2).mean(1) / 2
    costs = np.array([rest[k, 0] + (k - 1) * price for k in range(1, runs + 1)])
    margin = 1e-9 * costs.min(0) + 1e-12
    chosen = (costs <= costs.min(0) + margin).argmax(0) + 1
    out = []
    for s, k in enumerate(chosen):
        breaks, i = [], 0
        while k > 1:
            i = next(
                j for j in range(i + min_run, n)
                if (k - 1, j) in rest and deviation[i, j][s] + rest[k - 1, j][s] <= rest[k, i][s] + margin[s]
            )
            breaks.append(i)
            k -= 1
        out.append(breaks)
    return out


def trend_breaks(panel: DataFrame, min_run: int = 3, penalty: float = 3.0) -> DataFrame:
    """Per entity and product, the years in which the quantity moved to a new level, with the levels before and after.

    Missing years are skipped. A level lasts ``min_run`` values at least; a higher ``penalty`` finds fewer breaks. Series without
    a break give no row.
    """
    series = panel.where(F.col("quantity").isNotNull()).groupBy(*SERIES_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("year", "quantity"))).alias("points")
    ).where(F.size("points") >= 2 * min_run).select(*SERIES_KEYS, "points.year", "points.quantity")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            years, values = batch.column("year").to_pylist(), batch.column("quantity").to_pylist()
            by_length: dict[int, list[int]] = {}
            for row, points in enumerate(values):
                by_length.setdefault(len(points), []).append(row)
            found = []
            for rows in by_length.values():
                for at in range(0, len(rows), SERIES_AT_A_TIME):
                    some = rows[at : at + SERIES_AT_A_TIME]
                    for row, breaks in zip(some, best_splits(np.array([values[r] for r in some]), min_run, penalty)):
                        edges = [0, *breaks, len(values[row])]
                        levels = [float(np.mean(values[row][i:j])) for i, j in zip(edges, edges[1:])]
                        found += [(row, years[row][i], *pair) for i, *pair in zip(breaks, levels, levels[1:])]
            rows, year, before, after = zip(*found) if found else ((),) * 4
            named = batch.select([*SERIES_KEYS]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*named.columns, pa.array(year, pa.int64()), pa.array(before, pa.float64()), pa.array(after, pa.float64())],
                names=[*SERIES_KEYS, "year", "level_before", "level_after"],
            )

    return series.mapInArrow(
        split, "product string, entity_id long, entity_name string, year long, level_before double, level_after double"
    )
