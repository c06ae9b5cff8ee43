"""Runnable jobs: each takes a session and the folder of the market tables.

Every job reads the stored tables with their declared schemas, runs one
operator or plan over the whole tables and returns a DataFrame. Jobs that
write (appends, snapshot versions, quarantines, exports, streams) write
under a fresh folder inside the session's shared checkpoint folder and
return what they read back, so the input folder is never modified.

The day parameters default to the last days the stored history covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capindex import session
from capindex.operators import audit, history, in_force, indexes, keys, reports, revisions, stocks
from capindex.plans import loads, maintenance, refresh, relisting, restatement
from capindex.sources import documents, pages, watchlist
from capindex.sources.feed import bars_from_records as _bars_from_records
from capindex.sources.store import TableStore
from capindex.sources.tables import Tables, read_table
from capindex.streaming import feed_upsert, incremental, live_levels

AS_OF = "2024-12-13"
ENTRY_AS_OF = "2024-06-28"
NEXT_DAY = "2024-12-16"
REPLAY_END = "2024-12-31"
LOOKBACK = stocks.LOOKBACK_DAYS
DIVISOR = indexes.DIVISOR


def _store(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    return TableStore(spark, tables_dir, session.work_dir(spark, job))


# -- scans and sources -----------------------------------------------------------


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stocks read with their declared schema, five columns selected."""
    return read_table(spark, tables_dir, "stocks", ["id", "symbol", "marketsymbol", "shares_outstanding", "inactive"])


def bars_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bars_from_records(Tables(spark, tables_dir).bar_records)


def daily_quote_extract(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return documents.daily_quote_extract(Tables(spark, tables_dir).quote_documents, day)


def quote_history_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.quote_history_explode(Tables(spark, tables_dir).quote_documents)


def document_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.document_coverage(Tables(spark, tables_dir).quote_documents)


def shares_outstanding_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.shares_outstanding_extract(Tables(spark, tables_dir).quote_pages)


def quote_page_price_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.quote_page_price_extract(Tables(spark, tables_dir).quote_pages)


def detailed_quote_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.detailed_quote_extract(Tables(spark, tables_dir).quote_pages)


def watchlist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist.watchlist_scan(Tables(spark, tables_dir).watchlist_lines)


# -- filters, keys and scalar functions -------------------------------------------------


def active_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.active_filter(Tables(spark, tables_dir).stocks)


def active_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.active_symbols(Tables(spark, tables_dir).stocks)


def trailing_52_week_filter(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return stocks.trailing_52_week_filter(Tables(spark, tables_dir).stock_bars, as_of, LOOKBACK)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.latest_per_key(Tables(spark, tables_dir).bar_records)


def resolve_stock_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keys.resolve_stock_key(t.bar_records, t.stocks)


def lookup_stock_key_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keys.lookup_stock_key_all(t.quote_documents, t.stocks)


def symbol_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stock symbol in page form and back again."""
    from capindex.functions import from_page_symbol, to_page_symbol

    s = Tables(spark, tables_dir).stocks
    page = to_page_symbol("symbol")
    return s.select("id", "symbol", page.alias("page_symbol"), from_page_symbol(page).alias("round_trip_symbol"))


def display_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display labels of every index and stock."""
    from capindex.functions import display_label as label

    t = Tables(spark, tables_dir)
    idx = t.stock_indexes.select(F.lit("index").alias("kind"), F.col("id").alias("entity_id"), label("short_name", "name").alias("label"))
    stk = t.stocks.select(F.lit("stock").alias("kind"), F.col("id").alias("entity_id"), F.col("symbol").alias("label"))
    return idx.unionByName(stk)


def request_manifest(
    spark: SparkSession,
    tables_dir: str,
    quote_base: str = "https://quotes.invalid/query",
    page_base: str = "https://pages.invalid/quote",
    output_size: str = "compact",
) -> DataFrame:
    """One quote request URL and one page URL per active stock; no key is held."""
    from capindex.functions import form_encode, to_page_symbol

    if output_size not in ("compact", "full"):
        raise ValueError("output_size must be 'compact' or 'full'")
    active = stocks.active_filter(Tables(spark, tables_dir).stocks)
    return active.select(
        "id",
        "marketsymbol",
        F.concat(
            F.lit(quote_base + "?function=TIME_SERIES_DAILY&symbol="),
            form_encode("marketsymbol"),
            F.lit("&outputsize=" + output_size),
        ).alias("url"),
        F.concat(F.lit(page_base + "?symbol="), form_encode(to_page_symbol("symbol"))).alias("page_url"),
    )


def market_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stocks.market_caps(Tables(spark, tables_dir).stocks)


# -- stocks ---------------------------------------------------------------------------------


def latest_bar_as_of(spark: SparkSession, tables_dir: str, as_of: str = ENTRY_AS_OF) -> DataFrame:
    return stocks.latest_bar_as_of(Tables(spark, tables_dir).stock_bars, as_of)


def stock_52_week_range(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return stocks.stock_52_week_range(Tables(spark, tables_dir).stock_bars, as_of, LOOKBACK)


def roll_stock_prices(spark: SparkSession, tables_dir: str, day: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stocks.roll_stock_prices(t.stocks, t.stock_bars, day)


def attach_shares_outstanding(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stocks.attach_shares_outstanding(t.stocks, t.quote_pages)


def stock_metrics_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stocks.stock_metrics_as_of(t.stocks, t.stock_bars, as_of, LOOKBACK)


def stock_refresh(spark: SparkSession, tables_dir: str, day: str = AS_OF) -> DataFrame:
    """Refreshed stock rows for ``day``, written as a new stocks version."""
    t = Tables(spark, tables_dir)
    refreshed = stocks.stock_refresh(t.stocks, t.stock_bars, t.quote_pages, day, LOOKBACK)
    store = _store(spark, tables_dir, "stock_refresh")
    merged = t.stocks.join(refreshed.select("id"), "id", "left_anti").unionByName(refreshed)
    written = store.write_snapshot("stocks", merged, str(day))
    return written.join(refreshed.select("id"), "id", "left_semi")


# -- indexes ---------------------------------------------------------------------------------


def index_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return indexes.index_members(t.stock_indexes, t.memberships)


def index_member_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return indexes.index_member_points(t.stock_indexes, t.memberships, t.stocks, DIVISOR)


def index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return indexes.index_levels(t.stock_indexes, t.memberships, t.stocks, DIVISOR)


def index_levels_as_of(spark: SparkSession, tables_dir: str, as_of: str = ENTRY_AS_OF) -> DataFrame:
    """Close, high and low of every active index as of a day, from history."""
    t = Tables(spark, tables_dir)
    return indexes.index_levels_as_of(t.stocks, t.memberships, t.stock_indexes, t.stock_bars, as_of, DIVISOR)


def index_member_weights(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each member's share of its index's close as of a day, from history."""
    t = Tables(spark, tables_dir)
    return indexes.index_member_weights(t.stocks, t.memberships, t.stock_indexes, t.stock_bars, as_of, DIVISOR)


def index_bar(spark: SparkSession, tables_dir: str, day: str = NEXT_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return indexes.index_bar(t.stock_indexes, t.memberships, t.stocks, day, DIVISOR)


def roll_index_values(spark: SparkSession, tables_dir: str, day: str = NEXT_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    bars = indexes.index_bar(t.stock_indexes, t.memberships, t.stocks, day, DIVISOR)
    return indexes.roll_index_values(t.stock_indexes, bars)


def index_52_week_range(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return indexes.index_52_week_range(Tables(spark, tables_dir).index_bars, as_of, LOOKBACK)


def index_refresh(spark: SparkSession, tables_dir: str, day: str = NEXT_DAY) -> DataFrame:
    """Refreshed index rows for ``day``; bars appended and snapshot versioned."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "index_refresh")
    tag = str(day)
    new_bars, rows = indexes.index_refresh(
        t.stocks, t.memberships, t.stock_indexes, store.history_with_days("index_bars", exclude=tag), day, LOOKBACK, DIVISOR
    )
    store.write_day("index_bars", new_bars, tag)
    merged = t.stock_indexes.join(rows.select("id"), "id", "left_anti").unionByName(rows)
    written = store.write_snapshot("stock_indexes", merged, tag)
    # Bars that are already stored are not written again, but their indexes are
    # refreshed all the same.
    return written.join(new_bars.select(F.col("index_id").alias("id")), "id", "left_semi")


# -- history --------------------------------------------------------------------------------


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.price_change_history(t.stock_bars, t.index_bars)


def rolling_52_week_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.rolling_52_week_range(t.stock_bars, t.index_bars, LOOKBACK)


def stock_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled stock metrics, written as a table partitioned by month."""
    from capindex.functions import month_of

    t = Tables(spark, tables_dir)
    result = history.stock_history_backfill(t.stock_bars, t.stocks, LOOKBACK)
    store = _store(spark, tables_dir, "stock_history_backfill")
    path = store.write_table("stock_history", result.withColumn("month", month_of("observation_date")), ["month"])
    return spark.read.parquet(path).drop("month").select(*result.columns)


def index_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restated index history, written as a table partitioned by month."""
    from capindex.functions import month_of

    t = Tables(spark, tables_dir)
    result = history.index_history(t.stock_bars, t.stocks, t.memberships, t.stock_indexes, DIVISOR, LOOKBACK)
    store = _store(spark, tables_dir, "index_history")
    path = store.write_table("index_history", result.withColumn("month", month_of("observation_date")), ["month"])
    return spark.read.parquet(path).drop("month").select(*result.columns)


def index_change_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points that each member added to or took from its index, by trading day."""
    t = Tables(spark, tables_dir)
    return history.index_change_attribution(t.stock_bars, t.stocks, t.memberships, t.stock_indexes, DIVISOR)


def new_52_week_highs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.new_52_week_highs(Tables(spark, tables_dir).stock_bars, LOOKBACK)


# -- audits and reports ------------------------------------------------------------------------


def duplicate_bar_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.duplicate_bar_audit(t.stock_bars, t.index_bars)


def bar_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing bars with their rules; quarantine and clean tables are written."""
    t = Tables(spark, tables_dir)
    checked = audit.bar_rule_checks(t.stock_bars, t.stocks)
    store = _store(spark, tables_dir, "bar_quality_check")
    store.write_table("quarantine/stock_bars", checked.where(F.size("rules") > 0))
    store.write_table("clean/stock_bars", checked.where(F.size("rules") == 0).drop("rules"))
    quarantined = spark.read.parquet(f"{store.root}/quarantine/stock_bars")
    return quarantined.select("id", "stock_id", "observation_date", "rules")


def feed_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.feed_reject_report(t.bar_records, t.stocks)


def late_record_detect(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.late_record_detect(t.bar_records, t.stocks, t.stock_bars)


def feed_history_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.feed_history_mismatch(t.bar_records, t.stocks, t.stock_bars)


def stale_members(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.stale_members(t.memberships, t.stock_indexes, t.stocks, t.stock_bars, as_of)


def watchlist_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.watchlist_reconcile(t.watchlist_lines, t.stocks)


def share_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.share_count_changes(t.stocks, t.quote_pages)


def snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.snapshot_drift(t.stocks, t.stock_bars)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.orphan_references(t.stock_bars, t.index_bars, t.memberships, t.stocks, t.stock_indexes)


def repeated_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.repeated_symbols(Tables(spark, tables_dir).stocks)


def trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.trading_days(Tables(spark, tables_dir).stock_bars)


def stock_bar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.stock_bar_gaps(t.stock_bars, t.stocks)


def distinct_symbols_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.distinct_symbols_approx(Tables(spark, tables_dir).bar_records)


def volume_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.volume_quantiles_approx(Tables(spark, tables_dir).stock_bars)


def documents_as_of_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote document beside its stock's last stored close before the fetch."""
    t = Tables(spark, tables_dir)
    return audit.documents_as_of_close(t.quote_documents, t.stocks, t.stock_bars)


def index_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each index's day: its move, how its members traded and who moved it most."""
    t = Tables(spark, tables_dir)
    return reports.index_daily_report(t.stock_bars, t.stocks, t.memberships, t.stock_indexes, DIVISOR, LOOKBACK)


def index_history_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index history with the members and share counts of each day."""
    t = Tables(spark, tables_dir)
    return in_force.index_history_in_force(t.membership_periods, t.share_counts, t.stock_bars, t.stock_indexes, DIVISOR)


def index_level_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's polls changed in the index levels known so far."""
    session.checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    return revisions.index_level_revisions(t.bar_records, t.stocks, t.stock_bars, t.memberships, t.stock_indexes, DIVISOR)


def index_bar_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.index_bar_drift(t.index_bars, t.stock_bars, t.stocks, t.memberships, t.stock_indexes)


# -- loads --------------------------------------------------------------------------------------


def feed_bar_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New final feed bars; appended, with rejects quarantined."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "feed_bar_load")
    loads.feed_bar_load(t.bar_records, t.stocks, t.stock_bars, store)
    return store.appended("stock_bars").select(*loads.BAR_OUT)


def document_bar_load(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """New bars from each document's own day; appended, rejects quarantined."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "document_bar_load")
    loads.document_bar_load(t.quote_documents, t.stocks, t.stock_bars, day, store)
    return store.appended("stock_bars").select(*loads.BAR_OUT)


def quote_history_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New bars from whole histories, appended in date order."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "quote_history_import")
    loads.quote_history_import(t.quote_documents, t.stocks, t.stock_bars, store)
    return store.appended("stock_bars").orderBy("observation_date", "stock_id").select(*loads.BAR_OUT)


def append_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history after appending the feed's latest bars."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "append_bars")
    return loads.append_bars(t.bar_records, t.stocks, store)


def conform_legacy_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy bars in the stored layout; new keys appended to history."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "conform_legacy_schema")
    return loads.merge_legacy_bars(t.legacy_observations, store)


def history_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.history_sorted(Tables(spark, tables_dir).quote_documents)


def history_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.history_head(Tables(spark, tables_dir).quote_documents)


def source_bar_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loads.source_bar_union(t.bar_records, t.quote_documents)


def close_price_export(spark: SparkSession, tables_dir: str, day: str = AS_OF) -> DataFrame:
    """Watchlist closes for ``day``, written as CSV; missing symbols reported."""
    t = Tables(spark, tables_dir)
    root = session.work_dir(spark, "close_price_export")
    closes, missing = loads.close_price_export(t.watchlist_lines, t.quote_documents, day, f"{root}/closes")
    missing.write.mode("overwrite").parquet(f"{root}/missing")
    return closes


# -- corrections, rebuilds and launches ------------------------------------------------------------


def correction_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index days that later fetched quote histories change, with old and new values."""
    store = _store(spark, tables_dir, "correction_restatement")
    return restatement.restate_corrections(store, Tables(spark, tables_dir).quote_documents, DIVISOR)


def history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock history rebuilt from documents, feed and legacy export alone."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "history_rebuild")
    return restatement.rebuild_history(t.quote_documents, t.bar_records, t.legacy_observations, t.stocks, store)


def watchlist_index_launch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new index from each watchlist; its bars for every trading day."""
    store = _store(spark, tables_dir, "watchlist_index_launch")
    return restatement.launch_watchlists(store, Tables(spark, tables_dir).watchlist_lines, DIVISOR, LOOKBACK)


def relisting_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge stocks stored twice under one market symbol; the bars they then have."""
    return relisting.merge_relistings(_store(spark, tables_dir, "relisting_merge"))


# -- maintenance --------------------------------------------------------------------------------


def update_stock_snapshot(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stocks with metrics as of a day merged in by id, as a new version."""
    t = Tables(spark, tables_dir)
    updates = stocks.stock_metrics_as_of(t.stocks, t.stock_bars, as_of, LOOKBACK).join(
        t.stocks.select("id", "shares_outstanding"), "id"
    )
    merged = maintenance.update_stock_snapshot(t.stocks, updates)
    store = _store(spark, tables_dir, "update_stock_snapshot")
    return store.write_snapshot("stocks", merged, str(as_of))


def update_index_snapshot(spark: SparkSession, tables_dir: str, as_of: str = ENTRY_AS_OF) -> DataFrame:
    """Indexes with restated bars of a day merged in by id, as a new version."""
    t = Tables(spark, tables_dir)
    restated = history.index_history(t.stock_bars, t.stocks, t.memberships, t.stock_indexes, DIVISOR, LOOKBACK)
    updates = restated.where(F.col("observation_date") == F.lit(dt.date.fromisoformat(as_of))).withColumnRenamed("index_id", "id")
    merged = maintenance.update_index_snapshot(t.stock_indexes, updates)
    store = _store(spark, tables_dir, "update_index_snapshot")
    return store.write_snapshot("stock_indexes", merged, str(as_of))


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete inactive stocks and indexes with their bars and memberships."""
    store = _store(spark, tables_dir, "cascade_delete")
    return maintenance.cascade_delete(store)


# -- daily runs and streams ------------------------------------------------------------------------


def daily_refresh(spark: SparkSession, tables_dir: str, day: str = NEXT_DAY) -> DataFrame:
    """Apply one trading day end to end; the refreshed index rows."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "daily_refresh")
    return refresh.daily_refresh(store, t.quote_documents, t.quote_pages, day, LOOKBACK, DIVISOR)


def daily_replay(spark: SparkSession, tables_dir: str, start: str = NEXT_DAY, end: str = REPLAY_END) -> DataFrame:
    """Apply every document day of a range in order; the final index snapshot."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "daily_replay")
    return refresh.daily_replay(store, t.quote_documents, t.quote_pages, start, end, LOOKBACK, DIVISOR)


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the quote documents through the daily refresh; the final index snapshot."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "incremental_refresh")
    return incremental.run_incremental_refresh(
        spark, store, tables_dir, t.quote_pages, file_glob="quote_documents.parquet"
    )


def replay_audit(spark: SparkSession, tables_dir: str, start: str = NEXT_DAY, end: str = REPLAY_END) -> DataFrame:
    """What each day of a replay appended, refreshed and quarantined."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "replay_audit")
    return restatement.audited_replay(store, t.quote_documents, t.quote_pages, start, end, LOOKBACK, DIVISOR)


def delisting_refresh(
    spark: SparkSession, tables_dir: str, first_day: str = NEXT_DAY, next_day: str = "2024-12-17", market: str = "QMX"
) -> DataFrame:
    """Refresh a day, delete the stocks of a market with all that refers to them, and
    refresh the next day; the indexes that then got a bar. What the delete removed from
    each table is written to ``deleted_rows``."""
    t = Tables(spark, tables_dir)
    store = _store(spark, tables_dir, "delisting_refresh")
    refresh.daily_refresh(store, t.quote_documents, t.quote_pages, first_day, LOOKBACK, DIVISOR)
    stocks = t.stocks.where(F.col("market") == market).select("id")
    store.write_table("deleted_rows", maintenance.cascade_delete(store, stocks, t.stock_indexes.select("id").limit(0)))
    return refresh.daily_refresh(store, t.quote_documents, t.quote_pages, next_day, LOOKBACK, DIVISOR)


def live_index_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into index levels for the days after stored history."""
    store = _store(spark, tables_dir, "live_index_levels")
    return live_levels.run_live_levels(spark, store, tables_dir, file_glob="bar_records.parquet")


def feed_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into the latest-bar-per-key table; the final table."""
    root = session.work_dir(spark, "feed_stream_upsert")
    return feed_upsert.run_feed_upsert(spark, tables_dir, root, file_glob="bar_records.parquet")
