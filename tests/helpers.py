"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("offer_catalog", "profiles", "customer_events")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not hasattr(v, "item"):
        return str(list(v))
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, round(float(v), 4), "")
        return (2, 0.0, str(v))

    return tuple(one(v) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, abs_tol: float = 1e-6, rel_tol: float = 1e-9, col_tol=None):
    """Same columns and the same multiset of rows, floats within tolerance."""
    col_tol = col_tol or {}
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            if x is None or y is None:
                assert x is None and y is None, (c, ra, re_)
            elif isinstance(x, float) or isinstance(y, float):
                tol = col_tol.get(c, abs_tol)
                assert math.isclose(float(x), float(y), abs_tol=tol, rel_tol=rel_tol), (c, x, y, ra, re_)
            else:
                assert str(x) == str(y), (c, x, y, ra, re_)
