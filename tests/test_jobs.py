"""Queries whose result SQL cannot state exactly: estimates, top-k cuts,
appends, streams and multi-day refreshes. Each is checked against an exact
or brute-force computation, a round trip, or a property the job promises."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from capindex import jobs, session
from capindex.functions.sql import trim_sql
from capindex.operators.keys import latest_per_key
from capindex.plans import loads
from capindex.plans.maintenance import cascade_delete
from capindex.sources.documents import SERIES_KEY
from capindex.sources.store import TableStore
from capindex.sources.tables import Tables
from capindex.sources.sql import HISTORY_SORTED_SQL
from market_support import norm, data_dir, duck, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_symbols_approx_within_five_percent(spark, folder):
    got = {r["received_date"]: r["approx_symbols"] for r in jobs.distinct_symbols_approx(spark, folder).collect()}
    exact = dict(
        duck(folder)
        .sql(
            f"""SELECT CAST(timezone('UTC', received_at) AS DATE) AS d, count(DISTINCT {trim_sql('marketsymbol')})
                FROM bar_records WHERE received_at IS NOT NULL GROUP BY 1"""
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_volume_quantiles_approx_ranks(spark, folder):
    rows = duck(folder).sql(
        """SELECT stock_id, volume FROM (
             SELECT *, row_number() OVER (PARTITION BY stock_id, observation_date ORDER BY id DESC) AS rn
             FROM stock_bars WHERE observation_date IS NOT NULL AND volume IS NOT NULL)
           WHERE rn = 1"""
    ).fetchall()
    volumes = defaultdict(list)
    for stock_id, v in rows:
        volumes[stock_id].append(v)
    got = {r["stock_id"]: r for r in jobs.volume_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(volumes)

    def rank_ok(sorted_vols, value, q):
        n = len(sorted_vols)
        target = math.ceil(q * n)
        slack = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(sorted_vols) if v == value]
        return any(abs(r - target) <= slack for r in ranks)

    for stock_id, vols in volumes.items():
        vols.sort()
        row = got[stock_id]
        assert row["bars"] == len(vols)
        assert rank_ok(vols, row["median_volume"], 0.5), (stock_id, row)
        assert rank_ok(vols, row["p90_volume"], 0.9), (stock_id, row)


def test_history_head_keys(spark, folder):
    got = [(r["observation_date"], r["marketsymbol"], r["fetched_at"]) for r in jobs.history_head(spark, folder).collect()]
    want = duck(folder).sql(
        f"""SELECT observation_date, marketsymbol, fetched_at FROM ({HISTORY_SORTED_SQL})
            ORDER BY observation_date NULLS FIRST, marketsymbol NULLS FIRST, fetched_at NULLS FIRST LIMIT 5"""
    ).fetchall()
    assert [tuple(norm(v) for v in row) for row in got] == [tuple(norm(v) for v in row) for row in want]


def test_append_bars_adds_new_keys_once(spark, folder):
    stored = Tables(spark, folder).stock_bars
    first = jobs.append_bars(spark, folder)
    base = rows_of_spark(stored, stored.columns)
    after = rows_of_spark(first, stored.columns)
    assert not (base - after), "stored rows must stay as they are"
    added = after - base
    max_id = stored.agg(F.max("id")).first()[0] or 0
    ids = [row[0] for row in added.elements()]
    assert len(ids) == len(set(ids)) and all(i > max_id for i in ids)
    stored_keys = {(r["stock_id"], r["observation_date"]) for r in stored.select("stock_id", "observation_date").collect()}
    added_keys = [(row[6], row[7]) for row in added.elements()]
    assert len(added_keys) == len(set(added_keys))
    assert not {(s, dt.date.fromisoformat(d) if isinstance(d, str) else d) for s, d in added_keys} & stored_keys


def test_append_bars_twice_changes_nothing(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    store = TableStore(spark, folder, session.work_dir(spark, "append-twice"))
    once = loads.append_bars(t.bar_records, t.stocks, store)
    once_rows = rows_of_spark(once, once.columns)
    twice = loads.append_bars(t.bar_records, t.stocks, store)
    assert rows_of_spark(twice, twice.columns) == once_rows


def test_feed_stream_upsert_equals_latest_per_key(spark, folder):
    got = jobs.feed_stream_upsert(spark, folder)
    want = latest_per_key(Tables(spark, folder).bar_records)
    assert rows_of_spark(got, want.columns) == rows_of_spark(want, want.columns)


def test_form_encode_odd_symbols(spark):
    from capindex.functions import form_encode

    values = ["NXT:AB.C", "a b", "x*y~z", "é/+", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(form_encode("s")).collect()]
    assert got == ["NXT%3AAB.C", "a+b", "x*y%7Ez", "%C3%A9%2F%2B", "", None]


# -- multi-day refreshes -----------------------------------------------------------------


def _snapshot_rows(store: TableStore, name: str) -> Counter:
    df = store.snapshot(name)
    return rows_of_spark(df, df.columns)


def _history_keys(store: TableStore, name: str, key: str) -> Counter:
    df = store.history_with_days(name)
    return Counter((r[key], r["observation_date"]) for r in df.select(key, "observation_date").collect())


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _document(symbol: str, fetched: str, closes: dict[str, int]):
    """A made-up quote document with one entry per day."""
    entries = {
        day: {"1. open": "10", "2. high": "90", "3. low": "5", "4. close": str(close), "5. volume": "100"}
        for day, close in closes.items()
    }
    at = dt.datetime.fromisoformat(fetched).replace(tzinfo=dt.timezone.utc)
    return symbol, at, json.dumps({SERIES_KEY: entries})
