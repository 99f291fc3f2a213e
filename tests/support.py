"""Helpers for comparing Spark results with SQL run on DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

FEED_NAMES = ["sale_records", "customer_feed", "franchise_feed", "geo_lookup", "client_master", "client_updates"]

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd data sets."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return columns, rows


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        aware = value if value.tzinfo is not None else value.astimezone()
        return ("ts", (aware - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, int) and not isinstance(value, bool):
        return int(value)
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, sql: str, folder: str, digits: int = 9) -> None:
    """The Spark DataFrame and the DuckDB statement give the same columns and rows (as multisets)."""
    columns, expected = duckdb_rows(sql, folder)
    assert spark_df.columns == columns, f"columns {spark_df.columns} != {columns}"
    got = normalized(spark_df.collect(), digits)
    want = normalized(expected, digits)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())} rows; "
            f"unexpected {extra}; missing {missing}"
        )
