"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "entity_events", "decision_keys", "outcome_labels", "score_requests", "model_registry",
    "model_promotions", "online_features", "scored_runs",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize("UTC")
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df: pd.DataFrame, duck_df: pd.DataFrame, float_cols=(), limit: int = 5):
    """Rows of the two results compared as multisets (floats within tolerance)."""
    cols = list(spark_df.columns)
    assert set(cols) == set(duck_df.columns), (cols, list(duck_df.columns))
    exact = [c for c in cols if c not in float_cols]
    a = sorted(_rows(spark_df, exact + list(float_cols)), key=lambda r: _key(r[: len(exact)]))
    b = sorted(_rows(duck_df, exact + list(float_cols)), key=lambda r: _key(r[: len(exact)]))
    bad = []
    if len(a) != len(b):
        bad.append(("row count", len(a), len(b)))
    for x, y in zip(a, b):
        if not _close(x, y):
            bad.append((x, y))
            if len(bad) >= limit:
                break
    return bad
