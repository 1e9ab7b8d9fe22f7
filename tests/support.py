"""Helpers for the tests: locating query functions and comparing a Spark
result with plain SQL of that result run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from finspark.plans import banking, customers, forecasting, payroll, retrieval, wealth
from finspark.sources.tables import SCHEMAS, table_path

PLAN_MODULES = (banking, customers, forecasting, payroll, retrieval, wealth)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def query_function(name: str):
    for mod in PLAN_MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """Plain Python value: NULL-likes to None, numbers to float, times to text."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist") and not hasattr(v, "item"):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6,
                   ordered: bool = False, key_cols: list[str] | None = None) -> list[str]:
    """Differences between two results, compared as multisets of rows with a
    numeric tolerance (empty list when equal)."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
        return problems
    g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)]
    if key_cols:
        idx = [list(got.columns).index(k) for k in key_cols]
        def kf(r):
            return _key([r[i] for i in idx]) + _key(r)
    else:
        kf = _key
    if not ordered:
        g, w = sorted(g, key=kf), sorted(w, key=kf)
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got.columns, a, b):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    problems.append(f"row {i} {col}: {x!r} vs {y!r}")
            elif isinstance(x, float) and isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"row {i} {col}: {x!r} vs {y!r}")
            elif x != y:
                problems.append(f"row {i} {col}: {x!r} vs {y!r}")
            if len(problems) > 8:
                return problems
    return problems
