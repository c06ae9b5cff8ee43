"""Loads into stored history: the feed, quote documents, imports and exports.

Each load returns the bars it would add and, given a ``TableStore``, appends
them. Appends skip keys already stored, so a rerun adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.operators.keys import active_symbol_keys, all_symbol_keys, feed_winners, pick_max
from capindex.schemas import PRICE, STOCK_BAR_COLUMNS
from capindex.sources.documents import daily_quote_extract, documents_without_history, quote_history_explode
from capindex.sources.feed import bars_from_records, record_problem
from capindex.sources.store import TableStore
from capindex.sources.watchlist import watchlist_scan

BAR_OUT = ["stock_id", "observation_date", "open_price", "high_price", "low_price", "close_price", "volume"]
VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]


def not_yet_stored(bars: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Rows whose (stock_id, observation_date) has no stored bar."""
    keys = stock_bars.where(F.col("observation_date").isNotNull()).select("stock_id", "observation_date").distinct()
    return bars.join(keys, ["stock_id", "observation_date"], "left_anti")


def as_stored_bars(bars: DataFrame) -> DataFrame:
    """Bars in the stored layout, ``id`` left for the store to assign."""
    return bars.select(F.lit(None).cast("long").alias("id"), *[c for c in STOCK_BAR_COLUMNS if c != "id"])


# -- the polled feed --------------------------------------------------------------


def feed_rejects(records: DataFrame, stocks: DataFrame) -> DataFrame:
    """Feed records that give no bar, with the first reason that applies:
    ``unknown_symbol``, ``bad_date`` or ``bad_value``."""
    typed = record_problem(bars_from_records(records))
    known = active_symbol_keys(stocks).select("marketsymbol", F.lit(True).alias("_known"))
    joined = typed.join(known, "marketsymbol", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_symbol")).otherwise(F.col("problem"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_known", "problem", "valid")


def feed_bar_load(
    records: DataFrame, stocks: DataFrame, stock_bars: DataFrame, store: TableStore | None = None
) -> DataFrame:
    """The feed's final bar per (stock, day) not yet stored.

    With a store, the bars are appended to ``stock_bars`` and rejected
    records are written to ``quarantine/feed_records``.
    """
    new = not_yet_stored(feed_winners(records, stocks), stock_bars).select(*BAR_OUT)
    if store is not None:
        store.write_table("quarantine/feed_records", feed_rejects(records, stocks))
        store.append_new("stock_bars", as_stored_bars(new))
    return new


def append_bars(
    records: DataFrame, stocks: DataFrame, store: TableStore
) -> DataFrame:
    """Append the feed's latest value per (symbol, day) to stored history and
    return the whole history after the append."""
    from capindex.operators.keys import latest_per_key

    batch = latest_per_key(records).join(active_symbol_keys(stocks), "marketsymbol").select(*BAR_OUT)
    store.append_new("stock_bars", as_stored_bars(batch))
    return store.history("stock_bars")


# -- quote documents ------------------------------------------------------------------


def document_bar_load(
    docs: DataFrame,
    stocks: DataFrame,
    stock_bars: DataFrame,
    day: str | dt.date | None = None,
    store: TableStore | None = None,
) -> DataFrame:
    """One day's bar from each quote document, keyed to its active stock.

    Documents that give no bar, or name no active stock, are rejected with a
    reason. Among documents giving the same (stock, day) the latest fetched
    wins. Returns the bars whose key is not stored yet; with a store, appends
    them and writes the rejects to ``quarantine/documents``.
    """
    extracted = daily_quote_extract(docs, day)
    keys = active_symbol_keys(stocks)
    joined = extracted.join(keys, "marketsymbol", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("stock_id").isNull(), F.lit("unknown_symbol")))
    judged = joined.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull())
    best = pick_max(accepted, ["stock_id", "observation_date"], ["fetched_at", "close_price", "volume"], VALUES)
    new = not_yet_stored(best, stock_bars).select(*BAR_OUT)
    if store is not None:
        store.write_table(
            "quarantine/documents", judged.where(F.col("reason").isNotNull()).select("marketsymbol", "fetched_at", "reason")
        )
        store.append_new("stock_bars", as_stored_bars(new))
    return new


def history_winners(docs: DataFrame, stocks: DataFrame) -> DataFrame:
    """One complete bar per stock and date from whole quote histories, keyed over all
    stocks; the latest fetched document wins."""
    complete = F.lit(True)
    for c in VALUES:
        complete = complete & F.col(c).isNotNull()
    entries = quote_history_explode(docs).where(complete & F.col("observation_date").isNotNull())
    keyed = entries.join(all_symbol_keys(stocks), "marketsymbol")
    return pick_max(keyed, ["stock_id", "observation_date"], ["fetched_at", "close_price", "volume"], VALUES)


def quote_history_import(
    docs: DataFrame, stocks: DataFrame, stock_bars: DataFrame, store: TableStore | None = None
) -> DataFrame:
    """Whole date-keyed histories as new stored bars, in date order.

    Every complete entry of every document (bare maps included) is keyed over
    all stocks, inactive ones too; the latest fetched document wins a key.
    Returns the new bars ordered by date, then stock; with a store, appends
    them in that order and writes the documents holding no date map to
    ``quarantine/history_documents``.
    """
    new = not_yet_stored(history_winners(docs, stocks), stock_bars).select(*BAR_OUT).orderBy("observation_date", "stock_id")
    if store is not None:
        store.write_table("quarantine/history_documents", documents_without_history(docs))
        store.append_new("stock_bars", as_stored_bars(new), order_by=["observation_date", "stock_id"])
    return new


def history_sorted(docs: DataFrame) -> DataFrame:
    """Imported history ordered by date, symbol (by code point) and fetch time."""
    return quote_history_explode(docs).orderBy("observation_date", "marketsymbol", "fetched_at")


def history_head(docs: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the date-sorted imported history."""
    return history_sorted(docs).limit(n)


def source_bar_union(records: DataFrame, docs: DataFrame) -> DataFrame:
    """Bars offered by the feed and by documents in one batch, repeats kept."""
    from capindex.operators.keys import latest_per_key

    feed = latest_per_key(records).select(
        F.lit("feed").alias("source"), "marketsymbol", "observation_date", *VALUES, F.col("received_at").alias("seen_at")
    )
    complete = F.lit(True)
    for c in VALUES:
        complete = complete & F.col(c).isNotNull()
    documents = quote_history_explode(docs).where(complete).select(
        F.lit("document").alias("source"), "marketsymbol", "observation_date", *VALUES, F.col("fetched_at").alias("seen_at")
    )
    return feed.unionByName(documents)


# -- legacy layout ----------------------------------------------------------------------


def conform_legacy_schema(legacy: DataFrame) -> DataFrame:
    """Stock bars from the older export layout in the current stored layout.

    Renames the old key column, drops the per-bar share count, reads the
    naive timestamp's date part with no zone shift and widens the prices.
    """
    return legacy.select(
        "id",
        *[F.col(c).cast(PRICE).alias(c) for c in ["open_price", "high_price", "low_price", "close_price"]],
        F.col("volume").cast("long").alias("volume"),
        F.col("stock_id_id").alias("stock_id"),
        F.col("observation_date").cast("date").alias("observation_date"),
    )


def merge_legacy_bars(legacy: DataFrame, store: TableStore) -> DataFrame:
    """Append conformed legacy bars whose key is not stored yet (the latest
    export of a repeated key, under a new id); returns the conformed rows."""
    conformed = conform_legacy_schema(legacy)
    one_per_key = pick_max(
        conformed.where(F.col("observation_date").isNotNull()),
        ["stock_id", "observation_date"],
        ["id"],
        ["id", *VALUES],
    )
    store.append_new("stock_bars", as_stored_bars(one_per_key))
    return conformed


# -- exports ----------------------------------------------------------------------------


def close_price_export(
    lines: DataFrame, docs: DataFrame, day: str | dt.date, out_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Each watchlist symbol's close for ``day``, rounded to cents.

    The close comes from the latest-fetched document for exactly that symbol
    that gives a bar for the day. Returns ``(closes, missing)``; with
    ``out_path``, writes (marketsymbol, date, close) as CSV with a header.
    """
    symbols = watchlist_scan(lines).where(F.col("marketsymbol") != "").select("list_name", "marketsymbol").distinct()
    extracted = daily_quote_extract(docs, day).where(F.col("reason").isNull())
    best = pick_max(extracted, ["marketsymbol"], ["fetched_at"], ["observation_date", "close_price"])
    closes = symbols.join(best, "marketsymbol").select(
        "list_name",
        "marketsymbol",
        "observation_date",
        F.bround("close_price", 2).cast("decimal(14,2)").alias("close_price"),
    )
    missing = symbols.join(best, "marketsymbol", "left_anti")
    if out_path is not None:
        closes.select("marketsymbol", "observation_date", "close_price").write.mode("overwrite").option(
            "header", "true"
        ).csv(out_path)
    return closes, missing
