"""Compare Spark results with DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
        return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual: list, expected: list, ordered: bool = False, tol: float = 1e-9) -> None:
    act = [tuple(_norm(x) for x in r) for r in actual]
    exp = [tuple(_norm(x) for x in r) for r in expected]
    assert len(act) == len(exp), f"row count {len(act)} != {len(exp)}"
    if not ordered:
        act = sorted(act, key=_key)
        exp = sorted(exp, key=_key)
    for i, (a, e) in enumerate(zip(act, exp)):
        assert len(a) == len(e) and all(_same(x, y, tol) for x, y in zip(a, e)), f"row {i}: {a} != {e}"


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False, tol: float = 1e-9) -> None:
    assert_rows_equal(df.collect(), duckdb_rows(data_dir, sql), ordered=ordered, tol=tol)
