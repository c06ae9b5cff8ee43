"""Corrections, compaction, rebuilds, launches, live levels and audited replays."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from market_support import data_dir, norm
from pyspark.sql import functions as F

from capindex.operators import audit
from capindex.operators.keys import feed_winners
from capindex.operators.revisions import index_level_revisions
from capindex.plans import relisting, restatement
from capindex.plans.loads import as_stored_bars
from capindex.session import work_dir
from capindex.sources.documents import daily_quote_extract, quote_history_explode
from capindex.sources.store import TableStore
from capindex.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    return Tables(spark, data_dir(request.param))


def new_store(tables):
    return TableStore(tables.spark, tables.dir, work_dir(tables.spark, "test"))


def rows(df, *columns):
    return sorted((tuple(norm(v) for v in r) for r in df.select(*columns or df.columns).collect()), key=repr)


def documents(spark, *entries):
    """Quote documents made up for the test, from (symbol, fetch time, payload)."""
    return spark.createDataFrame(entries, "marketsymbol string, fetched_at timestamp, payload string")


def bar(close, volume="10"):
    return {"1. open": "1", "2. high": "9999", "3. low": "1", "4. close": close, "5. volume": volume}


def test_payloads_must_be_one_whole_json_value(spark):
    good = json.dumps({"Time Series (Daily)": {"2024-01-02": bar("5")}})
    bad = [good + "] junk", good + ' ,"x"', "NaN", '{"Time Series (Daily)": {"2024-01-02": NaN}}', "", good[:-1], "{'a': 1}"]
    docs = documents(spark, *[(str(i), dt.datetime(2024, 1, 3, 9), text) for i, text in enumerate([good, *bad])])
    got = {r.marketsymbol: r.reason for r in daily_quote_extract(docs).collect()}
    assert got == {"0": None} | {str(i): "malformed_json" for i in range(1, 8)}


def test_documents_beside_the_last_stored_close(tables):
    t = tables
    got = rows(audit.documents_as_of_close(t.quote_documents, t.stocks, t.stock_bars))
    ids = {}
    for r in t.stocks.collect():
        ids[r.marketsymbol] = max(r.id, ids.get(r.marketsymbol, 0))
    bars = {}
    for r in t.stock_bars.where("observation_date is not null and close_price is not null").orderBy("id").collect():
        bars.setdefault(r.stock_id, {})[r.observation_date] = r.close_price
    closes = {(r.marketsymbol, r.fetched_at, r.observation_date): r.close_price for r in quote_history_explode(t.quote_documents).collect()}
    want = []
    for r in t.quote_documents.collect():
        stock = ids.get(r.marketsymbol)
        day = max((d for d in bars.get(stock, {}) if d < r.fetched_at.date()), default=None)
        want.append((r.marketsymbol, r.fetched_at, stock, day, bars[stock][day] if day else None, closes.get((r.marketsymbol, r.fetched_at, day))))
    assert got == sorted((tuple(map(norm, w)) for w in want), key=repr)


def test_compaction_drops_pure_copies_and_nothing_else(tables):
    t, store = tables, new_store(tables)
    store.append_new("stock_bars", as_stored_bars(feed_winners(t.bar_records, t.stocks)))
    before = store.history("stock_bars")
    values = [c for c in before.columns if c != "id"]
    dated = before.where("observation_date is not null").groupBy(*values).agg(F.max("id").alias("id"))
    want = rows(dated.select("id", *values).unionByName(before.where("observation_date is null").select("id", *values)))
    assert rows(store.compact("stock_bars"), "id", *values) == want
    versions = store._children(f"{store.root}/compacted/stock_bars")
    # An unfinished version is never read; a second run writes nothing.
    before.limit(1).write.parquet(f"{store.root}/compacted/stock_bars/v=00000009_top=1_rev=/month=2024-01")
    done = t.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.root}/compacted/stock_bars/v=00000009_top=1_rev=/_SUCCESS")
    assert not done.getFileSystem(t.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)
    assert rows(store.compact("stock_bars"), "id", *values) == want
    assert len(store._children(f"{store.root}/compacted/stock_bars")) == len(versions) + 1
    new = t.spark.createDataFrame([(1, dt.date(2031, 1, 1))], "stock_id long, observation_date date")
    store.append_new("stock_bars", before.limit(0).unionByName(new, allowMissingColumns=True))
    assert store.history("stock_bars").count() == len(want) + 1


def test_rebuilt_history_takes_each_bar_from_one_source(tables):
    t, store = tables, new_store(tables)
    bars = restatement.rebuild_history(t.quote_documents, t.bar_records, t.legacy_observations, t.stocks, store)
    got = {(r.stock_id, r.observation_date): r for r in bars.collect()}
    assert len(got) == bars.count()
    offered = {"document": restatement.history_winners(t.quote_documents, t.stocks), "feed": feed_winners(t.bar_records, t.stocks)}
    offered = {name: {(r.stock_id, r.observation_date): r.close_price for r in df.collect()} for name, df in offered.items()}
    for key, row in got.items():
        source = next((name for name in ("document", "feed") if key in offered[name]), "legacy")
        assert row.source == source and (source == "legacy" or row.close_price == offered[source][key])
    legacy = {(r[0], r[1].date()) for r in t.legacy_observations.select("stock_id_id", "observation_date").collect()}
    assert set(got) == set(offered["document"]) | set(offered["feed"]) | legacy
    ids = t.spark.read.parquet(f"{store.root}/rebuilt/stock_bars").select("id")
    assert ids.distinct().count() == len(got)


def test_launching_watchlists_twice_adds_nothing(tables):
    t, store = tables, new_store(tables)
    first = rows(restatement.launch_watchlists(store, t.watchlist_lines))
    names = ("stock_indexes", "memberships")
    state = [rows(store.snapshot(n)) for n in names] + [rows(store.history("index_bars"))]
    assert first and rows(restatement.launch_watchlists(store, t.watchlist_lines.orderBy(F.desc("line_no")))) == first
    assert [rows(store.snapshot(n)) for n in names] + [rows(store.history("index_bars"))] == state
    for known, old in zip(state, (t.stock_indexes, t.memberships, t.index_bars)):
        assert set(rows(old)) <= set(known)
    launched = store.snapshot("stock_indexes").join(t.stock_indexes, "id", "left_anti")
    assert launched.select("id").distinct().count() == len({r[0] for r in first}) == launched.count()
    last = {r[0]: r[5] for r in sorted(first, key=lambda r: r[1])}
    assert {r.name: norm(r.current_value) for r in launched.collect()} == last


def test_each_unusable_document_counts_once_in_a_replay(spark):
    t = Tables(spark, data_dir("sf0.001"))
    store = new_store(t)
    run = lambda: rows(restatement.audited_replay(store, t.quote_documents, t.quote_pages, "2024-12-16", "2024-12-18"))
    audited = run()
    unusable = restatement.unusable_for_any_day(t.quote_documents, t.stocks).count()
    assert audited and sum(r[4] for r in audited) == unusable
    for day, appended, refreshed, indexes, _ in audited:
        assert appended == store.day_rows("stock_bars", day).count() and refreshed <= appended
        assert indexes == store.day_rows("index_bars", day).count()
    assert run() == audited


def test_relisted_stocks_become_one(tables):
    t, store = tables, new_store(tables)
    # Relistings made up for the test: stocks 0 to 2 share a symbol, as do 3 to 5, and so on.
    symbol = F.when(F.col("id") < 18, F.floor(F.col("id") / 3).cast("string")).otherwise(F.col("marketsymbol"))
    relisted = store.replace_tables({"stocks": t.stocks.withColumn("marketsymbol", symbol)})
    kept = {}
    for r in relisted.snapshot("stocks").collect():
        kept.setdefault(r.marketsymbol, []).append(r.id)
    kept = {i: max(ids) for ids in kept.values() if len(ids) > 1 for i in ids}
    best, undated = {}, []
    for r in t.stock_bars.where(F.col("stock_id").isin(list(kept))).orderBy("stock_id", "id").collect():
        row = (r.id, kept[r.stock_id], r.stock_id, r.observation_date, r.open_price, r.high_price, r.low_price, r.close_price, r.volume)
        if r.observation_date is None:
            undated.append(row)
        else:
            best[row[1], row[3]] = row
    want = sorted((tuple(map(norm, r)) for r in [*best.values(), *undated]), key=repr)
    assert kept and rows(relisting.merge_relistings(store)) == want
    new, gone = store.current(), {i for i, k in kept.items() if i != k}
    assert {r.id for r in new.snapshot("stocks").collect()} == {r.id for r in t.stocks.collect()} - gone
    pairs = lambda df: {(r.index_id, kept.get(r.stock_id, r.stock_id)) for r in df.collect()}
    merged = [(r.index_id, r.stock_id) for r in new.snapshot("memberships").collect()]
    assert set(merged) == pairs(t.memberships)
    assert len([p for p in merged if p[1] in kept]) == len({p for p in merged if p[1] in kept})
    others = t.stock_bars.where(~F.col("stock_id").isin(list(kept)))
    assert new.history("stock_bars").count() == len(want) + others.count()
    assert rows(new.history("index_bars")) == rows(t.index_bars)
    assert relisting.merge_relistings(store).isEmpty() and store.current().root == new.root
    # A set without its mark was never finished and isn't read.
    t.stocks.limit(1).write.parquet(f"{new.root}/table_sets/v=00000001/stocks.parquet")
    assert store.current().root == new.root
