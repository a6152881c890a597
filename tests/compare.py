"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = (
    "txn_history",
    "outlet_master",
    "outlet_coords",
    "dist_seasonality",
    "holiday_list",
    "poi_nodes",
    "submission_template",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row, float_digits):
    """Sort key: exact columns first, then floats rounded (they may differ in the last digits)."""
    exact = [v for v in row if not isinstance(v, float)]
    floats = [v for v in row if isinstance(v, float)]
    out = []
    for v in exact + floats:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, f"{round(float(v), float_digits):.{float_digits}f}"))
        else:
            out.append((3, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def assert_same_rows(spark_rows, columns, expected: pd.DataFrame, rel=1e-6, abs_tol=2e-4, float_digits=3):
    """Same columns in the same order and the same multiset of rows (floats within tolerance)."""
    assert list(columns) == list(expected.columns), f"columns {list(columns)} != {list(expected.columns)}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: _key(r, float_digits))
    want = sorted(rows_of(expected), key=lambda r: _key(r, float_digits))
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{c}: {a} vs {b} in {g} / {w}"
                if a is not None:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), f"{c}: {a} vs {b} in {g} / {w}"
            else:
                assert a == b, f"{c}: {a!r} vs {b!r} in {g} / {w}"
