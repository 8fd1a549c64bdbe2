"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ["films", "film_lines", "rating_events", "rating_lines", "spine_exams", "exam_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    return v


def rows_of(df, places: int = 6):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def sql_rows(folder: str, sql: str, places: int = 6):
    con = duck(folder)
    try:
        res = con.execute(sql).fetchall()
    finally:
        con.close()
    return [tuple(_norm(v, places) for v in r) for r in res]


def assert_same(df, folder: str, sql: str, places: int = 6):
    """Multiset equality of rows, doubles rounded; column order must agree."""
    got = Counter(rows_of(df, places))
    want = Counter(sql_rows(folder, sql, places))
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"rows differ: {sum(got.values())} vs {sum(want.values())}; missing {missing}; extra {extra}")
