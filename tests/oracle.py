"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["gl_postings", "ledger_files", "period_labels", "cm_targets"]


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return str(a) == str(b)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, sql: str, base_dir: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, base_dir)
    cols = list(got.columns)
    assert list(want.columns) == cols, (list(want.columns), cols)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    g = sorted(rows_of(got, cols), key=key)
    w = sorted(rows_of(want, cols), key=key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row differs:\n spark  {a}\n duckdb {b}"
    return len(g)
