"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("raw_prices", "raw_tickers", "vendor_bars", "vendor_info", "universe_groups",
          "benchmark_map", "benchmark_overrides", "legacy_prices", "legacy_tickers", "news_feed", "load_log", "delivery_attempts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_df, sql: str, tables_dir: str, keys=None, rel=1e-9, abs_=1e-9,
                ordered=False):
    """Spark rows equal DuckDB rows (as multisets, or in order)."""
    left = spark_df.toPandas()
    right = duck(tables_dir).execute(sql).df()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lr, rr = rows(left), rows(right)
    assert len(lr) == len(rr), (len(lr), len(rr))
    if not ordered:
        if keys:
            idx = [list(left.columns).index(k) for k in keys]
            lr.sort(key=lambda r: _key([r[i] for i in idx]))
            rr.sort(key=lambda r: _key([r[i] for i in idx]))
        else:
            lr.sort(key=_key)
            rr.sort(key=_key)
    bad = [(a, b) for a, b in zip(lr, rr) if not all(close(x, y, rel, abs_) for x, y in zip(a, b))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
