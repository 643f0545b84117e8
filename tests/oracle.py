"""Compare a Spark result with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.date()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(cols)].itertuples(index=False)]


def _sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-9, abs_=1e-6) -> None:
    got = spark_df.toPandas()
    cols = list(got.columns)
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"
    g = sorted(rows(got, cols), key=_sort_key)
    e = sorted(rows(expected, cols), key=_sort_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for x, y in zip(g, e):
        for c, a, b in zip(cols, x, y):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in {x} vs {y}"
