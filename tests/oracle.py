"""Compare a Spark result with the reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = ("survey_cells", "wide_cells", "payloads", "api_requests", "variable_codes", "crop_codes", "cluster_names")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Row-for-row equality on ``key``, doubles within tolerance, NULL equal to NULL."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert cols == list(expected.columns), f"columns {cols} != {list(expected.columns)}"
    g = [tuple(_norm(v) for v in row) for row in got.itertuples(index=False)]
    e = [tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False)]
    idx = [cols.index(k) for k in key]

    def sort_key(row):
        return tuple((row[i] is None, "" if row[i] is None else str(row[i])) for i in idx)

    g.sort(key=sort_key)
    e.sort(key=sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    gk = [tuple(r[i] for i in idx) for r in g]
    assert len(set(gk)) == len(gk), "key is not unique in the result"
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b, rel, abs_), f"{c}: {a!r} != {b!r} in row {rg}"
