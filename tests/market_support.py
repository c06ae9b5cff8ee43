"""Helpers of the table tests: test folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLE_NAMES = [
    "stocks",
    "stock_indexes",
    "memberships",
    "stock_bars",
    "index_bars",
    "bar_records",
    "quote_documents",
    "quote_pages",
    "watchlist_lines",
    "legacy_observations",
    "membership_periods",
    "share_counts",
]


def data_dir(name: str) -> str:
    """A folder of the test tables: sf0.001, sf0.01, sf0.1 or odd."""
    root = os.environ["TEST_DATA_DIR"]
    return f"{root.rstrip('/')}/{name}"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same_rows(df, con, sql):
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
