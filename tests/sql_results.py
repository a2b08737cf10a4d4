"""Compare DataFrames with the rows DuckDB gives for the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = [
    "film",
    "film_category",
    "inventory",
    "rental",
    "payment",
    "patron",
    "address",
    "city",
    "country",
    "staff",
    "actor",
    "film_actor",
    "store",
    "till_payment",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def oracle_rows(folder: str, sql: str) -> list[tuple]:
    con = duck(folder)
    try:
        return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a = sorted(actual, key=lambda r: repr(r))
    e = sorted(expected, key=lambda r: repr(r))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    assert a == e


def assert_matches_sql(df, folder: str, sql: str):
    assert_same_rows(rows_of(df), oracle_rows(folder, sql))
