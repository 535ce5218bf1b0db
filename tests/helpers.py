"""Comparison helpers: DataFrames and DuckDB results as bags of rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float):
        # Sums and products in another order differ in their last digits.
        value = float(f"{value:.9g}")
        return int(value) if value.is_integer() else value
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(df.collect())


def duckdb_rows(folder: str, sql: str, tables=("drive_days", "snapshot_files", "run_requests")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_bag(df, folder: str, sql: str):
    cols, rows = duckdb_rows(folder, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got, want = spark_bag(df), bag(rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
