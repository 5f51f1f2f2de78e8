"""Order-insensitive comparison of result rows with a floating-point tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("hourly_readings", "hourly_archives", "file_listing", "parameter_catalog", "alert_limits", "aqi_breakpoints")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{round(v, 9):.9g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(base: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df: DataFrame):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(actual_cols, actual, expected_cols, expected, close=True):
    assert list(actual_cols) == list(expected_cols), (actual_cols, expected_cols)
    a, e = normalized(actual), normalized(expected)
    if a == e:
        return
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{sum(a.values())} rows vs {sum(e.values())} expected; missing {missing}; unexpected {extra}"
    )
