"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["institutions", "charges", "workbooks", "fact_pages", "peppers", "roster",
          "list_samples", "customer", "orders", "part", "supplier"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(v):
    if isinstance(v, float):
        v = float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_sort_key(x) for x in v)
    return (v is None, str(type(v)), str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when equal as unordered bags (floats within 1e-9 relative); else a short report."""
    cols, expected = duckdb_rows(sql, folder)
    got = spark_df.collect()
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalise(got), normalise(expected)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:limit]
    return f"rows {len(a)} vs {len(b)}; first differing (spark, duckdb): {bad}"


def exact_diff(spark_df, sql: str, folder: str) -> list:
    """Rows that differ when floats are compared bit for bit."""
    _, expected = duckdb_rows(sql, folder)
    a = normalise(spark_df.collect())
    b = normalise(expected)
    return [(x, y) for x, y in zip(a, b) if x != y]
