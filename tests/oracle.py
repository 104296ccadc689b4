"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import collections
import decimal
import math
import os

import duckdb

TABLES = (
    "bookings booking_tests customers customer_family_members customer_addresses promocodes "
    "promocode_categories lab_tests phlebos phlebo_limits manages labs cities"
).split()


def duck(sf_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(sf_path, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(sf_path: str, sql: str):
    con = duck(sf_path)
    try:
        return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(df, sf_path: str, sql: str):
    got = collections.Counter(rows_of_spark(df))
    want = collections.Counter(rows_of_sql(sf_path, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}"
    )
