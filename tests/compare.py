"""Compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["equity_curve", "trade_list", "csv_exports", "regimes", "systems"]


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the folder's tables as views."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                rel: float = 1e-9, abs_tol: float = 1e-9, max_report: int = 5) -> list[str]:
    """Differences between two frames joined on ``keys`` (empty list when equal)."""
    problems = []
    if sorted(actual.columns) != sorted(expected.columns):
        problems.append(f"columns differ: {sorted(actual.columns)} vs {sorted(expected.columns)}")
        return problems
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} vs {len(expected)}")
    a = actual.set_index(keys).sort_index()
    e = expected.set_index(keys).sort_index()
    if a.index.has_duplicates:
        problems.append("duplicate keys in actual")
        return problems
    common = a.index.intersection(e.index)
    missing = e.index.difference(a.index)
    extra = a.index.difference(e.index)
    if len(missing):
        problems.append(f"{len(missing)} keys missing, e.g. {list(missing[:3])}")
    if len(extra):
        problems.append(f"{len(extra)} extra keys, e.g. {list(extra[:3])}")
    a, e = a.loc[common], e.loc[common]
    for col in a.columns:
        bad = [k for k, x, y in zip(common, a[col].tolist(), e[col].tolist())
               if not close(x, y, rel, abs_tol)]
        if bad:
            k = bad[0]
            problems.append(f"{col}: {len(bad)} rows differ, e.g. {k}: {a.at[k, col]!r} vs {e.at[k, col]!r}")
        if len(problems) > max_report:
            break
    return problems
