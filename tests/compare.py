"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = ["pageviews", "tenants", "catalog_snapshots", "trace_lines", "daily_lines", "dictionary"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple(repr(_round(x)) for x in row)


def _round(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        return round(v[1], 6)
    if isinstance(v, tuple):
        return tuple(_round(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f":
        if not (isinstance(b, tuple) and len(b) == 2 and b[0] == "f"):
            return False
        if math.isnan(a[1]) and math.isnan(b[1]):
            return True
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, name: str = "") -> int:
    """Both engines give the same multiset of rows under the same column names."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, expected {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert _close(g, e), f"{name}: {g!r} != {e!r}"
    return len(got)
