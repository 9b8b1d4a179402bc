"""Comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["stations", "air_readings", "param_payloads", "array_payloads", "forecast_requests",
          "forecast_cache", "metric_log", "aqi_advice"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, dt.date):
        return pd.Timestamp(v)
    return v


def frames_match(spark_df: pd.DataFrame, ref: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                 abs_tol: float = 1e-6) -> list[str]:
    """Row-by-row comparison on ``keys``; returns a list of differences (empty when equal)."""
    problems = []
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    if len(spark_df) != len(ref):
        problems.append(f"row count {len(spark_df)} vs {len(ref)}")
    a = {tuple(_norm(r[k]) for k in keys): r for _, r in spark_df.iterrows()}
    b = {tuple(_norm(r[k]) for k in keys): r for _, r in ref.iterrows()}
    if set(a) != set(b):
        only_a = list(set(a) - set(b))[:3]
        only_b = list(set(b) - set(a))[:3]
        problems.append(f"keys differ: spark-only {only_a} ref-only {only_b}")
    for k in set(a) & set(b):
        for c in cols:
            x, y = _norm(a[k][c]), _norm(b[k][c])
            if isinstance(x, pd.Timestamp) or isinstance(y, pd.Timestamp):
                x, y = pd.Timestamp(x) if x is not None else None, pd.Timestamp(y) if y is not None else None
                x = x.tz_localize(None) if x is not None and x.tzinfo else x
                y = y.tz_localize(None) if y is not None and y.tzinfo else y
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        problems.append(f"{k} {c}: {x} vs {y}")
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{k} {c}: {x} vs {y}")
            elif x != y and not (hasattr(x, "__eq__") and str(x) == str(y)):
                problems.append(f"{k} {c}: {x!r} vs {y!r}")
        if len(problems) > 20:
            break
    return problems
