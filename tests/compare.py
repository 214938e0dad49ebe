"""Normalise Spark and DuckDB results to comparable row lists."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("ticks", "topic_records", "feed_frames", "delivery_reports", "consumer_offsets",
          "schema_versions", "gauge_thresholds")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_arrow(table, columns) -> list[tuple]:
    data = table.to_pylist()
    return [tuple(_norm(r[c]) for c in columns) for r in data]


def spark_rows(df) -> list[tuple]:
    return rows_of_arrow(df.toArrow(), df.columns)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    return rows_of_arrow(con.sql(sql).to_arrow_table(), columns)


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def first_difference(a: list[tuple], b: list[tuple]):
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for x, y in zip(sa, sb):
        if x != y:
            return x, y
    return len(sa), len(sb)
