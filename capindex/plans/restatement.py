"""Whole-history jobs: corrections, rebuilds, new indexes and audited replays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.functions import month_of, utc_date
from capindex.operators.history import index_history, revised_index_history
from capindex.operators.indexes import DIVISOR
from capindex.operators.keys import active_symbol_keys, feed_winners, latest_bar_per_entity_day, pick_max
from capindex.operators.stocks import LOOKBACK_DAYS
from capindex.plans.loads import BAR_OUT, VALUES, as_stored_bars, conform_legacy_schema, feed_rejects, history_winners
from capindex.plans.refresh import MonthlyExtremes, ParsedDocuments, ParsedPages, daily_refresh
from capindex.schemas import INDEX_COLUMNS, STOCK_BAR_COLUMNS
from capindex.sources.documents import BAR_VALUES, document_entries, documents_without_history
from capindex.sources.store import TableStore
from capindex.sources.watchlist import watchlist_scan

AUDIT_SCHEMA = "observation_date date, bars_appended long, stocks_refreshed long, indexes_refreshed long, documents_quarantined long"

# -- corrections ----------------------------------------------------------------------


def revised_bars(docs: DataFrame, stocks: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Bars of quote histories, up to the last stored day, that the stored history lacks
    or holds with another value."""
    last_day = stock_bars.agg(F.max("observation_date")).scalar()
    offered = history_winners(docs, stocks).where(F.col("observation_date") <= last_day)
    stored = latest_bar_per_entity_day(stock_bars, "stock_id")
    stored = stored.select("stock_id", "observation_date", F.struct(*VALUES).alias("stored"))
    joined = offered.join(stored, ["stock_id", "observation_date"], "left")
    return joined.where(~F.struct(*VALUES).eqNullSafe(F.col("stored"))).select(*BAR_OUT)


def restate_corrections(store: TableStore, docs: DataFrame, divisor: int = DIVISOR) -> DataFrame:
    """Carry revised bars into stored history and restate the index days they change.

    Returns those days with old and new close, high and low. Their restated bars replace
    the stored ones, one per index and day. A second run finds nothing left to revise."""
    stocks, memberships, indexes = (store.snapshot(name) for name in ("stocks", "memberships", "stock_indexes"))
    stock_bars = store.history("stock_bars")
    read = store.spark.read
    revised = read.parquet(store.write_table("corrections/stock_bars", revised_bars(docs, stocks, stock_bars)))
    changed = revised_index_history(stock_bars, revised, stocks, memberships, indexes, divisor)
    changed = read.parquet(store.write_table("corrections/index_days", changed))
    if revised.isEmpty():
        return changed
    store.revise("stock_bars", as_stored_bars(revised))
    restated = index_history(store.history("stock_bars"), stocks, memberships, indexes, divisor)
    days = restated.join(changed.select("index_id", "observation_date"), ["index_id", "observation_date"], "left_semi")
    store.revise("index_bars", days)
    return changed


# -- rebuilding history from its sources ---------------------------------------------------


def rebuild_history(
    docs: DataFrame, records: DataFrame, legacy: DataFrame, stocks: DataFrame, store: TableStore | None = None
) -> DataFrame:
    """One bar per stock and day from the first source that offers it: quote documents,
    the polled feed, then the legacy export. Values of different sources never mix.

    With a store, the bars are written as a new ``stock_bars`` table by month, and
    unusable documents and feed records to quarantines."""
    old = conform_legacy_schema(legacy).where(F.col("observation_date").isNotNull())
    old = pick_max(old, ["stock_id", "observation_date"], ["id"], VALUES)
    sources = [("document", history_winners(docs, stocks)), ("feed", feed_winners(records, stocks)), ("legacy", old)]
    offered = [bars.select(*BAR_OUT, F.lit(rank).alias("rank"), F.lit(name).alias("source")) for rank, (name, bars) in enumerate(sources)]
    every = offered[0].unionByName(offered[1]).unionByName(offered[2])
    best = every.groupBy("stock_id", "observation_date").agg(F.min_by(F.struct(*VALUES, "source"), "rank").alias("best"))
    bars = best.select("stock_id", "observation_date", "best.*")
    if store is None:
        return bars
    store.write_table("quarantine/history_documents", documents_without_history(docs))
    store.write_table("quarantine/feed_records", feed_rejects(records, stocks))
    rows = bars.withColumns({"id": F.monotonically_increasing_id() + 1, "month": month_of("observation_date")})
    path = store.write_table("rebuilt/stock_bars", rows.select(*STOCK_BAR_COLUMNS, "source", "month"), ["month"])
    return store.spark.read.parquet(path).select(*bars.columns)


# -- indexes from watchlists ------------------------------------------------------------------


def launch_watchlists(store: TableStore, lines: DataFrame, divisor: int = DIVISOR, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Launch an index from each watchlist: its snapshot row, memberships and bars for
    every trading day of stock history, which are returned by list name.

    The store remembers which index each list became, so launching a list again adds
    nothing. Lines that match no active stock go to ``unmatched_lines``."""
    spark, stocks = store.spark, store.snapshot("stocks")
    symbols = watchlist_scan(lines).select("list_name", "marketsymbol").distinct()
    keys = active_symbol_keys(stocks)
    members = symbols.join(keys, "marketsymbol").select("list_name", "stock_id").distinct()
    store.write_table("unmatched_lines", symbols.join(keys, "marketsymbol", "left_anti"))

    launched = store.read_version("launched_indexes", "list_name string, index_id long")
    new_lists = members.select("list_name").distinct().join(launched, "list_name", "left_anti")
    indexes, memberships = store.snapshot("stock_indexes"), store.snapshot("memberships")
    top = indexes.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = new_lists.select("list_name", (top + 1 + F.monotonically_increasing_id()).alias("index_id"))
    names = spark.read.parquet(store.write_table("launched_now", launched.unionByName(numbered)))

    own = members.join(names, "list_name").select("index_id", "stock_id")
    as_indexes = names.select(F.col("index_id").alias("id"), F.lit(False).alias("inactive"))
    bars = index_history(store.history("stock_bars"), stocks, own, as_indexes, divisor, lookback_days)
    bars = spark.read.parquet(store.write_table("launched_bars", bars))

    fresh = names.join(launched, "list_name", "left_anti")
    if not fresh.isEmpty():
        new_bars = bars.join(fresh.select("index_id"), "index_id", "left_semi")
        last = new_bars.groupBy("index_id").agg(F.max_by(F.struct(*new_bars.columns), "observation_date").alias("last"))
        values = {c: F.col(f"last.{c}") for c in new_bars.columns} | {
            "id": F.col("index_id"),
            "name": F.col("list_name"),
            "short_name": F.col("list_name"),
            "current_value": F.col("last.close_value"),
            "prior_close_value": F.col("last.open_value"),
            "inactive": F.lit(False),
        }
        rows = fresh.join(last, "index_id", "left").select(*[values[c].alias(c) for c in INDEX_COLUMNS])
        tag = f"{store.latest_tag('stock_indexes')}+launch"
        top_member = memberships.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
        joining = own.join(fresh.select("index_id"), "index_id", "left_semi")
        joining = joining.select((top_member + 1 + F.monotonically_increasing_id()).alias("id"), "index_id", "stock_id")
        store.append_new("index_bars", new_bars)
        store.write_snapshot("memberships", memberships.unionByName(joining), tag)
        store.write_snapshot("stock_indexes", indexes.unionByName(rows), tag)
        # Last, so that a launch that stopped midway is done again.
        store.write_version("launched_indexes", names)
    return bars.join(names, "index_id").select("list_name", *[c for c in bars.columns if c != "index_id"])


# -- audited replays --------------------------------------------------------------------------


def unusable_for_any_day(docs: DataFrame, stocks: DataFrame) -> DataFrame:
    """Documents that can give no stock a bar on any day, with the reason."""
    entries = document_entries(docs, dt.date(1000, 1, 1))
    # Adding up gives null unless every value is known.
    whole = lambda entry: sum(entry[c] for c in BAR_VALUES).isNotNull()
    usable = F.coalesce(F.exists(F.map_values("entries"), whole), F.lit(False))
    known = active_symbol_keys(stocks).select("marketsymbol", F.lit(True).alias("known"))
    reason = (
        F.when(~F.col("valid_json"), "malformed_json")
        .when(~F.col("has_series"), "no_series")
        .when(~usable, "no_usable_entry")
        .when(F.col("known").isNull(), "unknown_symbol")
    )
    judged = entries.join(known, "marketsymbol", "left").withColumn("reason", reason)
    return judged.where(F.col("reason").isNotNull()).select("marketsymbol", "fetched_at", "reason")


def audited_replay(
    store: TableStore,
    docs: DataFrame,
    pages: DataFrame,
    start: str,
    end: str,
    lookback_days: int = LOOKBACK_DAYS,
    divisor: int = DIVISOR,
) -> DataFrame:
    """Replay the days of a range and keep one audit row for each: bars appended, stocks
    and indexes refreshed, and documents quarantined.

    A document that can give no bar counts once, on the first applied day from the day
    before its fetch on, or on the last applied day. Applying a day again replaces its
    row."""
    stocks = store.snapshot("stocks")
    parsed = ParsedDocuments(store, docs, start, end)
    days = parsed.days(stocks)
    if not days:
        return store.spark.createDataFrame([], AUDIT_SCHEMA)
    wanted = F.date_sub(utc_date("fetched_at"), 1)
    # The days of a replay are a short calendar.
    later = F.filter(F.array(*map(F.lit, days)), lambda day: day >= wanted)
    counted_on = F.coalesce(F.get(later, 0), F.lit(days[-1]))
    unusable = unusable_for_any_day(docs, stocks).withColumn("observation_date", counted_on)
    unusable = store.spark.read.parquet(store.write_table("quarantine/replay_documents", unusable))
    quarantined = {r["observation_date"]: r["count"] for r in unusable.groupBy("observation_date").count().collect()}
    parsed_pages, extremes = ParsedPages(store, pages), MonthlyExtremes(store, days[0])
    for day in days:
        tag = day.isoformat()
        daily_refresh(store, parsed, parsed_pages, day, lookback_days, divisor, extremes, keep_refreshed=True)
        counts = [store.count(path) for path in (f"stock_bars_by_day/day={tag}", f"refreshed/stocks/day={tag}", f"built/index_bars/day={tag}")]
        row = [(day, *counts, quarantined.get(day, 0))]
        store.write_table(f"audit/day={tag}", store.spark.createDataFrame(row, AUDIT_SCHEMA).coalesce(1))
    return store.spark.read.schema(AUDIT_SCHEMA).parquet(*[f"{store.root}/audit/day={day.isoformat()}" for day in days])
