"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame

IGNORED = {"_updated_at"}


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_matches(df: DataFrame, data_dir: str, sql: str, ignore: set[str] = IGNORED) -> int:
    """Assert that ``df`` and ``sql`` return the same multiset of rows (ignoring ``ignore`` columns)."""
    cols, rows = duckdb_rows(data_dir, sql)
    keep = [c for c in df.columns if c not in ignore]
    assert keep == [c for c in cols if c not in ignore], (keep, cols)
    idx = [cols.index(c) for c in keep]
    expected = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    actual = sorted((tuple(_norm(v) for v in r) for r in df.select(*keep).collect()), key=_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    diffs = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diffs, diffs[:5]
    return len(actual)
