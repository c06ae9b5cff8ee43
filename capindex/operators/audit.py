"""Data-quality checks, reconciliations and monitoring reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capindex.functions import as_date, differs, strip_space, to_page_symbol, utc_date
from capindex.operators.history import index_history
from capindex.operators.indexes import member_pairs
from capindex.operators.keys import (
    active_stocks,
    active_symbol_keys,
    all_symbol_keys,
    feed_winners,
    latest_bar_per_entity_day,
    pick_max,
)
from capindex.operators.stocks import attach_shares_outstanding
from capindex.sources.documents import dated_closes
from capindex.sources.feed import bars_from_records, record_problem
from capindex.sources.watchlist import watchlist_scan

OHLC = ["open_price", "high_price", "low_price", "close_price"]
OHLCV = OHLC + ["volume"]


def _names_where(pairs: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs]))


def duplicate_bar_audit(stock_bars: DataFrame, index_bars: DataFrame) -> DataFrame:
    """Stock and index bars stored more than once for the same entity and day.

    Copies agree when the smallest and largest value tuples are equal, which
    is decided inside the aggregation without comparing rows pairwise.
    """

    def audit(bars: DataFrame, kind: str, entity: str, values: list[str]) -> DataFrame:
        vals = F.struct(*values)
        grouped = bars.where(F.col("observation_date").isNotNull()).groupBy(entity, "observation_date").agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("id")).alias("ids"),
            F.min(vals).alias("lo"),
            F.max(vals).alias("hi"),
        )
        return grouped.where(F.col("copies") > 1).select(
            F.lit(kind).alias("kind"),
            F.col(entity).alias("entity_id"),
            "observation_date",
            "copies",
            "ids",
            F.col("lo").eqNullSafe(F.col("hi")).alias("values_agree"),
        )

    return audit(stock_bars, "stock", "stock_id", OHLCV).unionByName(
        audit(index_bars, "index", "index_id", ["open_value", "high_value", "low_value", "close_value"])
    )


BAR_RULES = [
    "null_date",
    "null_price",
    "null_volume",
    "nonpositive_price",
    "low_above_high",
    "open_outside_range",
    "close_outside_range",
    "negative_volume",
    "unknown_stock",
]


def bar_rule_checks(stock_bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Every stored bar with ``rules``: the names of the price rules it breaks.

    A rule that needs a null value is not checked.
    """
    known = stocks.select(F.col("id").alias("stock_id"), F.lit(True).alias("_known")).distinct()
    bars = stock_bars.join(known, "stock_id", "left")
    o, h, l, c, v = (F.col(x) for x in ["open_price", "high_price", "low_price", "close_price", "volume"])
    checks = [
        ("null_date", F.col("observation_date").isNull()),
        ("null_price", o.isNull() | h.isNull() | l.isNull() | c.isNull()),
        ("null_volume", v.isNull()),
        ("nonpositive_price", (o <= 0) | (h <= 0) | (l <= 0) | (c <= 0)),
        ("low_above_high", l > h),
        ("open_outside_range", (o < l) | (o > h)),
        ("close_outside_range", (c < l) | (c > h)),
        ("negative_volume", v < 0),
        ("unknown_stock", F.col("_known").isNull()),
    ]
    checks = [(name, F.coalesce(cond, F.lit(False))) for name, cond in checks]
    return bars.withColumn("rules", _names_where(checks)).drop("_known")


def bar_quality_check(stock_bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Bars breaking at least one rule, with every rule they break."""
    checked = bar_rule_checks(stock_bars, stocks)
    return checked.where(F.size("rules") > 0).select("id", "stock_id", "observation_date", "rules")


def feed_reject_report(records: DataFrame, stocks: DataFrame) -> DataFrame:
    """Raw feed records per receiving day by reject reason.

    Records are first counted per (day, symbol, parse problem) on the map
    side, so the join with the symbol list sees one row per group rather
    than one per poll of a heavily polled symbol.
    """
    typed = record_problem(bars_from_records(records)).withColumn("received_date", utc_date("received_at"))
    grouped = typed.groupBy("received_date", "marketsymbol", "problem").agg(F.count(F.lit(1)).alias("n"))
    known = active_stocks(stocks).select("marketsymbol", F.lit(True).alias("_known")).distinct()
    joined = grouped.join(known, "marketsymbol", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_symbol"))
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .otherwise(F.lit("ok"))
    )
    return (
        joined.withColumn("reason", reason)
        .groupBy("received_date", "reason")
        .agg(F.sum("n").cast("long").alias("records"))
    )


def stored_latest_per_key(stock_bars: DataFrame) -> DataFrame:
    """Stored bars with a date, the highest id per (stock_id, date)."""
    return latest_bar_per_entity_day(stock_bars, "stock_id")


def late_record_detect(records: DataFrame, stocks: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Stocks whose feed brings new or changed bars for days before their
    latest stored day, and the earliest day history must be recomputed from."""
    winners = feed_winners(records, stocks)
    latest_stored = (
        stock_bars.where(F.col("observation_date").isNotNull())
        .groupBy("stock_id")
        .agg(F.max("observation_date").alias("latest_stored"))
    )
    stored = stored_latest_per_key(stock_bars).select(
        "stock_id", "observation_date", *[F.col(c).alias(f"s_{c}") for c in OHLCV], F.lit(True).alias("_stored")
    )
    joined = winners.join(latest_stored, "stock_id").join(stored, ["stock_id", "observation_date"], "left")
    changed = F.lit(False)
    for c in OHLCV:
        changed = changed | differs(c, f"s_{c}")
    late = joined.where(
        (F.col("observation_date") < F.col("latest_stored")) & (F.col("_stored").isNull() | changed)
    )
    return late.groupBy("stock_id").agg(
        F.min("observation_date").alias("recompute_from"), F.count(F.lit(1)).alias("late_bars")
    )


def feed_history_mismatch(records: DataFrame, stocks: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Keys on both the feed's final bars and stored bars whose values differ."""
    winners = feed_winners(records, stocks)
    stored = stored_latest_per_key(stock_bars).select(
        "stock_id", "observation_date", *[F.col(c).alias(f"s_{c}") for c in OHLCV]
    )
    joined = winners.join(stored, ["stock_id", "observation_date"])
    fields = _names_where([(c, differs(c, f"s_{c}")) for c in OHLCV])
    return (
        joined.withColumn("fields", fields)
        .where(F.size("fields") > 0)
        .select(
            "stock_id",
            "observation_date",
            F.col("close_price").alias("feed_close_price"),
            F.col("s_close_price").alias("stored_close_price"),
            F.col("volume").alias("feed_volume"),
            F.col("s_volume").alias("stored_volume"),
            "fields",
        )
    )


def stale_members(
    memberships: DataFrame, indexes: DataFrame, stocks: DataFrame, stock_bars: DataFrame, as_of: str | dt.date
) -> DataFrame:
    """Active members with no bar on ``as_of``, with their last bar date."""
    day = as_date(as_of)
    pairs = member_pairs(indexes, memberships, stocks)
    traded = stock_bars.where(F.col("observation_date") == day).select("stock_id").distinct()
    last = (
        stock_bars.where(F.col("observation_date").isNotNull() & (F.col("observation_date") <= day))
        .groupBy("stock_id")
        .agg(F.max("observation_date").alias("last_bar_date"))
    )
    stale = pairs.join(traded, "stock_id", "left_anti").join(last, "stock_id", "left")
    return stale.select(
        "index_id", "stock_id", "last_bar_date", F.datediff(day, F.col("last_bar_date")).alias("days_stale")
    )


def watchlist_reconcile(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each watchlist symbol as carried by an active stock, only by inactive
    ones, or by none, with the id a lookup would pick."""
    symbols = (
        watchlist_scan(lines)
        .where(F.col("marketsymbol") != "")
        .groupBy("list_name", "marketsymbol")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    carried = stocks.groupBy("marketsymbol").agg(
        F.max(F.when(~F.col("inactive"), F.col("id"))).alias("active_id"),
        F.max(F.when(F.col("inactive"), F.col("id"))).alias("inactive_id"),
    )
    joined = symbols.join(carried, "marketsymbol", "left")
    status = (
        F.when(F.col("active_id").isNotNull(), F.lit("active"))
        .when(F.col("inactive_id").isNotNull(), F.lit("inactive"))
        .otherwise(F.lit("unknown"))
    )
    return joined.select(
        "list_name",
        "marketsymbol",
        status.alias("status"),
        F.coalesce("active_id", "inactive_id").alias("stock_id"),
        "lines",
    )


def share_count_changes(stocks: DataFrame, pages: DataFrame) -> DataFrame:
    """Active stocks whose quote-page share count differs from the stored one."""
    attached = attach_shares_outstanding(stocks, pages)
    return attached.where(differs("shares_outstanding", "previous_shares")).select(
        "id",
        "symbol",
        F.col("previous_shares").alias("stored_shares"),
        F.col("shares_outstanding").alias("page_shares"),
        (F.col("shares_outstanding") - F.col("previous_shares")).alias("change"),
    )


def snapshot_drift(stocks: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Stocks whose stored current price is not the close of their latest bar."""
    dedup = latest_bar_per_entity_day(stock_bars, "stock_id", ["close_price"])
    latest = pick_max(dedup, ["stock_id"], ["observation_date"], ["observation_date", "close_price"]).select(
        F.col("stock_id").alias("id"),
        F.col("close_price").alias("latest_close"),
        F.col("observation_date").alias("latest_date"),
    )
    joined = stocks.select("id", "current_price").join(latest, "id")
    return joined.where(F.col("current_price").isNull() | (F.col("current_price") != F.col("latest_close")))


def orphan_references(
    stock_bars: DataFrame, index_bars: DataFrame, memberships: DataFrame, stocks: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Rows naming a stock or index id that neither snapshot holds."""
    stock_ids = stocks.select(F.col("id").alias("stock_id"))
    index_ids = indexes.select(F.col("id").alias("index_id"))

    def orphans(df: DataFrame, table: str, key: str, ids: DataFrame, missing: str) -> DataFrame:
        return df.join(ids, key, "left_anti").select(
            F.lit(table).alias("table_name"),
            F.col("id").alias("row_id"),
            F.lit(missing).alias("missing"),
            F.col(key).alias("missing_id"),
        )

    return (
        orphans(stock_bars, "stock_bars", "stock_id", stock_ids, "stock")
        .unionByName(orphans(index_bars, "index_bars", "index_id", index_ids, "index"))
        .unionByName(orphans(memberships, "memberships", "stock_id", stock_ids, "stock"))
        .unionByName(orphans(memberships, "memberships", "index_id", index_ids, "index"))
    )


def repeated_symbols(stocks: DataFrame) -> DataFrame:
    """Market symbols carried by more than one stock row."""
    grouped = stocks.groupBy("marketsymbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("id")).alias("ids"),
        F.sort_array(F.collect_list(F.when(~F.col("inactive"), F.col("id")))).alias("active_ids"),
        F.max("id").alias("chosen_id"),
    )
    return grouped.where(F.col("rows") >= 2)


def trading_days(stock_bars: DataFrame) -> DataFrame:
    """Every date with a stored stock bar, with its stock and row counts."""
    return (
        stock_bars.where(F.col("observation_date").isNotNull())
        .groupBy("observation_date")
        .agg(F.countDistinct("stock_id").alias("stocks"), F.count(F.lit(1)).alias("bars"))
    )


def stock_bar_gaps(stock_bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Runs of trading days on which an active stock has no stored bar,
    between two days on which it has one.

    Trading days are the dates with any stored stock bar. Each is numbered in
    date order; the numbering runs over the distinct dates alone (a few
    hundred a year), so its single ordered window stays small. Each stock's
    dated bars then carry the number of their next bar's day, and a jump of
    more than one is a gap: ``after_date`` and ``before_date`` are the bars
    around it and ``missing_days`` the trading days between them. No stock
    is ever paired with every day.
    """
    dated = stock_bars.where(F.col("observation_date").isNotNull())
    calendar = dated.select("observation_date").distinct()
    numbered = calendar.withColumn("day_no", F.row_number().over(Window.orderBy("observation_date")))
    active_ids = stocks.where(~F.col("inactive")).select(F.col("id").alias("stock_id"))
    days = dated.join(active_ids, "stock_id", "left_semi").select("stock_id", "observation_date").distinct()
    w = Window.partitionBy("stock_id").orderBy("observation_date")
    steps = days.join(numbered, "observation_date").select(
        "stock_id",
        F.col("observation_date").alias("after_date"),
        F.lead("observation_date").over(w).alias("before_date"),
        (F.lead("day_no").over(w) - F.col("day_no") - 1).alias("missing_days"),
    )
    return steps.where(F.col("missing_days") > 0).select(
        "stock_id", "after_date", "before_date", F.col("missing_days").cast("int").alias("missing_days")
    )


def distinct_symbols_approx(records: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct symbols received per UTC day (HyperLogLog++)."""
    typed = records.select(
        utc_date("received_at").alias("received_date"),
        strip_space("marketsymbol").alias("s"),
    )
    return typed.groupBy("received_date").agg(
        F.approx_count_distinct("s", relative_error).cast("double").alias("approx_symbols")
    )


def volume_quantiles_approx(stock_bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile daily volume per stock."""
    bars = latest_bar_per_entity_day(stock_bars, "stock_id", ["volume"])
    q = bars.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("bars"),
        F.percentile_approx("volume", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("stock_id", "bars", F.col("q")[0].alias("median_volume"), F.col("q")[1].alias("p90_volume"))


def index_bar_drift(
    index_bars: DataFrame, stock_bars: DataFrame, stocks: DataFrame, memberships: DataFrame, indexes: DataFrame
) -> DataFrame:
    """Days where stored index bars and bars restated from stock history differ."""
    stored = latest_bar_per_entity_day(index_bars, "index_id").select(
        "index_id",
        "observation_date",
        F.col("close_value").alias("stored_close"),
        F.col("high_value").alias("stored_high"),
        F.col("low_value").alias("stored_low"),
        F.lit(True).alias("_s"),
    )
    restated = index_history(stock_bars, stocks, memberships, indexes).select(
        "index_id",
        "observation_date",
        F.col("close_value").alias("restated_close"),
        F.col("high_value").alias("restated_high"),
        F.col("low_value").alias("restated_low"),
        F.lit(True).alias("_r"),
    )
    joined = stored.join(restated, ["index_id", "observation_date"], "full")
    drift = (
        F.col("_s").isNull()
        | F.col("_r").isNull()
        | differs("stored_close", "restated_close")
        | differs("stored_high", "restated_high")
        | differs("stored_low", "restated_low")
    )
    return joined.where(drift).select(
        "index_id",
        "observation_date",
        "stored_close",
        "restated_close",
        "stored_high",
        "restated_high",
        "stored_low",
        "restated_low",
    )


def documents_as_of_close(docs: DataFrame, stocks: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Each quote document beside its stock's last stored close before the fetch date,
    and the document's own close for that day.

    Bars and documents of a stock are merged in date order in one pass, so the work
    doesn't grow with bars times fetch dates. Documents travel as their dates and closes,
    without the payload. Every document gives a row, repeats included."""
    keyed = dated_closes(docs).join(all_symbol_keys(stocks), "marketsymbol", "left")
    known = latest_bar_per_entity_day(stock_bars, "stock_id", ["close_price"])
    bars = known.select("stock_id", F.col("observation_date").alias("day"), F.struct("observation_date", "close_price").alias("bar"))
    fetched = keyed.withColumn("day", utc_date("fetched_at")).withColumn("is_document", F.lit(True))
    # Of one date, documents come first: only earlier bars count.
    order = Window.partitionBy("stock_id").orderBy("day", F.desc_nulls_last("is_document"))
    merged = fetched.where("stock_id is not null").unionByName(bars, allowMissingColumns=True)
    merged = merged.withColumn("last_bar", F.last("bar", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    every = merged.where("is_document").unionByName(fetched.where("stock_id is null"), allowMissingColumns=True)
    same_day = F.filter("closes", lambda entry: entry["day"] == F.col("last_bar.observation_date"))
    return every.select(
        "marketsymbol",
        "fetched_at",
        "stock_id",
        F.col("last_bar.observation_date").alias("stored_date"),
        F.col("last_bar.close_price").alias("stored_close"),
        F.get(same_day, 0)["close"].alias("document_close"),
    )
