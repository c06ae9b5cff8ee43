"""Keys: symbols to stock ids, and one winning row per natural key.

Feeds repeat themselves: the same (symbol, day) is polled many times and
documents overlap. These operators pick one row per key with a grouped
``max`` over an ordering struct, which Spark aggregates partially on each
map task before the shuffle, so a heavily polled symbol is collapsed
locally instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.sources.feed import bars_from_records

BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume"]
# Of several records for one symbol and day, the greatest in this order counts.
RECORD_ORDER = ["received_at", "close_price", "volume", "open_price", "high_price", "low_price"]


def pick_max(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (compared left to
    right), carrying the ``carry`` columns of that row."""
    fields = [F.col(c) for c in order] + [F.col(c).alias(f"_c_{c}") for c in carry if c not in order]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    out = [F.col(k) for k in keys]
    for c in carry:
        src = c if c in order else f"_c_{c}"
        out.append(F.col(f"_best.{src}").alias(c))
    return best.select(*out)


def latest_bar_per_entity_day(bars: DataFrame, entity: str, require: list[str] | None = None) -> DataFrame:
    """Stored bars with a date (and non-null ``require`` columns), keeping the
    highest id for a repeated (entity, date)."""
    cond = F.col("observation_date").isNotNull()
    for c in require or []:
        cond = cond & F.col(c).isNotNull()
    cols = bars.columns
    return pick_max(bars.where(cond), [entity, "observation_date"], ["id"], [c for c in cols if c not in (entity, "observation_date")]).select(*cols)


def active_stocks(stocks: DataFrame) -> DataFrame:
    """Stocks whose inactive flag is false."""
    return stocks.where(~F.col("inactive"))


def active_symbol_keys(stocks: DataFrame) -> DataFrame:
    """(marketsymbol, stock_id): each active symbol keyed to its highest active id."""
    return active_stocks(stocks).groupBy("marketsymbol").agg(F.max("id").alias("stock_id"))


def all_symbol_keys(stocks: DataFrame) -> DataFrame:
    """(marketsymbol, stock_id) over all stocks, the highest id winning."""
    return stocks.groupBy("marketsymbol").agg(F.max("id").alias("stock_id"))


def latest_per_key(records: DataFrame) -> DataFrame:
    """The last valid value received per (marketsymbol, observation_date).

    Latest ``received_at`` wins; ties go to the greater close, then volume,
    open, high and low. Exact repeats collapse into one.
    """
    typed = bars_from_records(records).where(F.col("valid"))
    best = pick_max(typed, ["marketsymbol", "observation_date"], RECORD_ORDER, RECORD_ORDER)
    return best.select(
        "marketsymbol",
        "observation_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "received_at",
    )


def resolve_stock_key(records: DataFrame, stocks: DataFrame) -> DataFrame:
    """Valid typed records keyed to every active stock carrying their symbol.

    Records of unknown or inactive symbols are dropped; a symbol carried by
    two active rows gives one row per row.
    """
    typed = bars_from_records(records).where(F.col("valid"))
    active = active_stocks(stocks).select(F.col("marketsymbol"), F.col("id").alias("stock_id"))
    return typed.join(active, "marketsymbol").select(
        "stock_id", "observation_date", *BAR_VALUES[:4], "volume", "received_at"
    )


def lookup_stock_key_all(docs: DataFrame, stocks: DataFrame) -> DataFrame:
    """Document symbols that some stock carries exactly, with the highest id
    over all stocks, inactive ones included."""
    symbols = docs.select("marketsymbol").distinct()
    return symbols.join(all_symbol_keys(stocks), "marketsymbol")


def feed_winners(records: DataFrame, stocks: DataFrame) -> DataFrame:
    """The feed's final bar per (stock_id, observation_date).

    Valid records are first reduced to one per (symbol, day), then keyed to
    the highest active stock id carrying the symbol; unknown symbols drop out.
    """
    best = latest_per_key(records)
    return best.join(active_symbol_keys(stocks), "marketsymbol").select(
        "stock_id", "observation_date", "open_price", "high_price", "low_price", "close_price", "volume"
    )
