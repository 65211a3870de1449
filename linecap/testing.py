"""Comparing Spark results with reference SQL evaluated by DuckDB."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import pandas as pd

PROJECT_TABLES = (
    "lines",
    "tag_map",
    "sensor_frames",
    "tag_payloads",
    "control_front",
    "control_behind",
    "batch_reports",
)


def duckdb_frame(sql: str, base: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in PROJECT_TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is date:
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9) -> list[str]:
    """Differences between two results as a bag of rows (order ignored)."""
    cols = list(want.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(want, cols), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if x is None and y is None:
                continue
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or abs(float(x) - float(y)) > tol * max(1.0, abs(float(y))):
                    problems.append(f"{c}: {x!r} != {y!r} in {ra}")
            elif x != y:
                problems.append(f"{c}: {x!r} != {y!r} in {ra}")
        if len(problems) > 10:
            break
    return problems
