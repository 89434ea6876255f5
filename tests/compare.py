"""Run a job and its reference SQL (DuckDB over views of the same tables) and
compare them as multisets, ignoring row order."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("order_feed", "user_snapshots", "product_snapshots", "feed_files", "load_marks", "late_order_feed")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    result = con.execute(sql)
    columns = [c[0] for c in result.description]
    expected = normalised(result.fetchall())
    got = normalised(spark_df.collect())
    assert spark_df.columns == columns
    if expected != got:
        want, have = Counter(expected), Counter(got)
        missing = list((want - have).elements())[:3]
        extra = list((have - want).elements())[:3]
        raise AssertionError(f"{len(expected)} expected rows, {len(got)} rows; missing {missing}, extra {extra}")
