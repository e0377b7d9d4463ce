"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ("patients", "stays", "treatments", "service_orders", "voucher_lines", "stock_lots",
          "departments", "services", "staff", "beds", "change_log", "inbox", "settings", "transfers", "exams", "film_lots")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, Row):
        return {k: norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def sort_key(row: dict, keys: list[str]):
    return tuple((row[k] is None, str(row[k])) for k in keys)


def spark_rows(df) -> list[dict]:
    return [norm(r.asDict()) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, (norm(x) for x in row))) for row in cur.fetchall()]


def assert_same(df, con, sql: str, keys: list[str], ordered: bool = False):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert list(df.columns) and want is not None
    if got and want:
        assert set(got[0].keys()) == set(want[0].keys()), (sorted(got[0].keys()), sorted(want[0].keys()))
    if not ordered:
        got = sorted(got, key=lambda r: sort_key(r, keys))
        want = sorted(want, key=lambda r: sort_key(r, keys))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
