"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "stations", "climate_zones", "zone_months", "observations", "observation_lines",
    "forecast_archive", "model_runs", "feature_scores",
)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True) if getattr(s.dt, "tz", None) is not None else pd.to_datetime(s)
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            s = s.map(_plain)
            s = s.where(df[c].notna(), None)
        out[c] = s
    return out


def _plain(v):
    """Dates as epoch microseconds (as DuckDB dates arrive), lists joined, the rest as text."""
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return int((v - datetime.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, datetime.date):
        return int((v - datetime.date(1970, 1, 1)).days) * 86_400_000_000
    if isinstance(v, (list, np.ndarray)):
        return "|".join(map(str, v))
    return v


def _isnull(v) -> bool:
    if v is None:
        return True
    if isinstance(v, (str, list, tuple, np.ndarray)):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _sort_key(v):
    if _isnull(v):
        return (0, "")
    if isinstance(v, (float, np.floating)):
        return (1, f"{round(float(v), 6) + 0.0:.6f}")
    return (1, str(v))


def compare(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results as sets of rows (empty when they agree)."""
    problems = []
    a, b = _normalise(spark_df), _normalise(sql_df)
    if list(a.columns) != list(b.columns):
        return [f"columns differ: {list(a.columns)} vs {list(b.columns)}"]
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
        return problems
    ra = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_sort_key(v) for v in r))
    rb = sorted((tuple(r) for r in b.itertuples(index=False)), key=lambda r: tuple(_sort_key(v) for v in r))
    for i, (x, y) in enumerate(zip(ra, rb)):
        for col, u, v in zip(a.columns, x, y):
            nu, nv = _isnull(u), _isnull(v)
            if nu or nv:
                if nu != nv:
                    problems.append(f"row {i} col {col}: {u!r} vs {v!r}")
            elif isinstance(u, (float, np.floating)) or isinstance(v, (float, np.floating)):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"row {i} col {col}: {u!r} vs {v!r}")
            elif str(u) != str(v) and not (_num(u) is not None and _num(u) == _num(v)):
                problems.append(f"row {i} col {col}: {u!r} vs {v!r}")
            if len(problems) > 10:
                return problems
    return problems


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None
