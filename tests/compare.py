"""Compare a Spark result with a DuckDB result of the same SQL over the same tables.

Rows are compared as multisets: both sides are normalized (timestamps to naive
UTC, maps to sorted pairs, structs to tuples, decimals to floats), sorted, and
then matched pairwise with a small tolerance on doubles.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

ABS_TOL = 1e-6
REL_TOL = 1e-9


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    """A comparable plain-Python form: structs become tuples, maps sorted pairs."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return normalize(value.tolist())
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def normalize_map(value):
    if value is None:
        return None
    if isinstance(value, dict) and set(value) == {"key", "value"} and isinstance(value["key"], list):
        value = dict(zip(value["key"], value["value"]))
    return tuple(sorted((normalize(k), normalize(v)) for k, v in value.items()))


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            if math.isnan(v):
                return (1, "nan")
            return (2, round(v, 5))
        if isinstance(v, (int, bool)):
            return (2, float(v))
        if isinstance(v, tuple):
            return (3, tuple(k(x) for x in v))
        return (4, str(v))
    return tuple(k(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def _rows(records, names, map_columns):
    return [tuple(normalize_map(v) if n in map_columns else normalize(v)
                  for n, v in zip(names, r)) for r in records]


def assert_same_rows(df: DataFrame, con, sql: str, map_columns=(), ignore_columns=()) -> int:
    """Assert the Spark DataFrame equals the DuckDB result; returns the row count."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = _rows(cur.fetchall(), names, map_columns)
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    got = _rows(df.collect(), df.columns, map_columns)
    keep = [i for i, n in enumerate(names) if n not in ignore_columns]
    got = [tuple(r[i] for i in keep) for r in got]
    expected = [tuple(r[i] for i in keep) for r in expected]
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
    return len(got)
