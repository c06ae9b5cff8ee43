"""Stock snapshot operators: filters, as-of lookups, price rolls, ranges and caps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capindex.functions import (
    as_date,
    in_trailing_window,
    market_cap,
    price_change,
    to_day,
    to_page_symbol,
)
from capindex.operators.keys import active_stocks, latest_bar_per_entity_day, pick_max
from capindex.schemas import PRICE, STOCK_BAR_COLUMNS, STOCK_COLUMNS
from capindex.sources.pages import latest_page_shares

LOOKBACK_DAYS = 362


def active_filter(stocks: DataFrame) -> DataFrame:
    """Active stocks, all columns as stored."""
    return active_stocks(stocks)


def active_symbols(stocks: DataFrame) -> DataFrame:
    """Market symbols of active stocks, one per row, repeats kept."""
    return active_stocks(stocks).select("marketsymbol")


def trailing_52_week_filter(bars: DataFrame, as_of: str | dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Bars dated from ``as_of - lookback_days`` to ``as_of`` inclusive; the
    bounds reach the Parquet scan as pushed filters."""
    return bars.where(in_trailing_window("observation_date", as_of, lookback_days))


def latest_bar_as_of(bars: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Each stock's latest stored bar on or before ``as_of`` (highest id on a
    repeated date), all columns as stored."""
    cand = bars.where(F.col("observation_date").isNotNull() & (F.col("observation_date") <= as_date(as_of)))
    rest = [c for c in STOCK_BAR_COLUMNS if c not in ("stock_id", "observation_date", "id")]
    best = pick_max(cand, ["stock_id"], ["observation_date", "id"], ["observation_date", "id", *rest])
    return best.select(*STOCK_BAR_COLUMNS)


def stock_52_week_range(bars: DataFrame, as_of: str | dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Highest high and lowest low per stock over the trailing window."""
    return (
        trailing_52_week_filter(bars, as_of, lookback_days)
        .groupBy("stock_id")
        .agg(F.max("high_price").alias("high_price_52_weeks"), F.min("low_price").alias("low_price_52_weeks"))
    )


def bar_on_day(bars: DataFrame, day: str | dt.date) -> DataFrame:
    """Each stock's bar dated ``day``, the highest id when repeated."""
    on_day = bars.where(F.col("observation_date") == as_date(day))
    return latest_bar_per_entity_day(on_day, "stock_id")


def roll_stock_prices(stocks: DataFrame, bars: DataFrame, day: str | dt.date) -> DataFrame:
    """Move each active stock's current price to prior close and take close,
    high and low from its bar for ``day``; stocks without that bar drop out."""
    bar = bar_on_day(bars, day).select(
        F.col("stock_id").alias("id"), "close_price", F.col("high_price").alias("bar_high"), F.col("low_price").alias("bar_low")
    )
    rolled = active_stocks(stocks).join(bar, "id")
    return rolled.select(
        "id",
        "symbol",
        "marketsymbol",
        F.col("current_price").alias("prior_close_price"),
        F.col("close_price").alias("current_price"),
        F.col("bar_high").alias("high_price"),
        F.col("bar_low").alias("low_price"),
        price_change("close_price", "current_price").cast(PRICE).alias("change_price"),
    )


def attach_shares_outstanding(stocks: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace each active stock's share count with its quote page's count.

    A stock matches the page whose symbol equals its own with '-' read as '.'
    (market ignored, case kept); the latest page per symbol wins.
    """
    return attach_page_shares(stocks, latest_page_shares(pages))


def attach_page_shares(stocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``attach_shares_outstanding`` from per-symbol page counts
    (``page_symbol``, ``page_shares``)."""
    active = active_stocks(stocks).withColumn("page_symbol", to_page_symbol("symbol"))
    return active.join(counts, "page_symbol").select(
        "id",
        "symbol",
        F.col("page_shares").alias("shares_outstanding"),
        F.col("shares_outstanding").alias("previous_shares"),
    )


def market_caps(stocks: DataFrame) -> DataFrame:
    """Current, high and low caps from the stored prices and share count."""
    return stocks.select(
        "id",
        market_cap("current_price", "shares_outstanding").alias("market_cap"),
        market_cap("high_price", "shares_outstanding").alias("high_market_cap"),
        market_cap("low_price", "shares_outstanding").alias("low_market_cap"),
    )


def stock_refresh(
    stocks: DataFrame,
    bars: DataFrame,
    pages: DataFrame | None,
    day: str | dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    page_shares: DataFrame | None = None,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Refreshed snapshot rows of the active stocks that traded on ``day``.

    Share counts come from the quote ``pages``, or from ``page_shares``
    (``latest_page_shares`` rows) when a caller has extracted them already;
    the 52-week range from ``ranges`` (``stock_52_week_range`` rows) when a
    caller has it from a cheaper source.

    A stock is refreshed when it has a bar dated ``day`` with close, high and
    low, and a share count from its quote page. The bar sets the prices, the
    stored current price becomes the prior close, the 52-week range spans the
    trailing window and the caps use the page count. Other columns keep their
    stored values. Stocks without a refresh are not returned.
    """
    bar = bar_on_day(bars, day).where(
        F.col("close_price").isNotNull() & F.col("high_price").isNotNull() & F.col("low_price").isNotNull()
    )
    bar = bar.select(
        F.col("stock_id").alias("id"),
        F.col("close_price").alias("new_close"),
        F.col("high_price").alias("new_high"),
        F.col("low_price").alias("new_low"),
    )
    counts = page_shares if page_shares is not None else latest_page_shares(pages)
    shares = attach_page_shares(stocks, counts).select("id", F.col("shares_outstanding").alias("new_shares"))
    if ranges is None:
        ranges = stock_52_week_range(bars, day, lookback_days)
    ranges = ranges.select(
        F.col("stock_id").alias("id"),
        F.col("high_price_52_weeks").alias("new_high_52"),
        F.col("low_price_52_weeks").alias("new_low_52"),
    )
    joined = active_stocks(stocks).join(bar, "id").join(shares, "id").join(ranges, "id", "left")
    new = {
        "shares_outstanding": F.col("new_shares"),
        "current_price": F.col("new_close"),
        "prior_close_price": F.col("current_price"),
        "change_price": price_change("new_close", "current_price").cast(PRICE),
        "high_price": F.col("new_high"),
        "low_price": F.col("new_low"),
        "high_price_52_weeks": F.col("new_high_52"),
        "low_price_52_weeks": F.col("new_low_52"),
        "market_cap": market_cap("new_close", "new_shares"),
        "high_market_cap": market_cap("new_high", "new_shares"),
        "low_market_cap": market_cap("new_low", "new_shares"),
    }
    out = []
    for c in STOCK_COLUMNS:
        out.append(new[c].alias(c) if c in new else F.col(c))
    return joined.select(*out)


def with_prior_close(bars: DataFrame, entity: str) -> DataFrame:
    """Add ``prior_close``: the close of the same entity's previous bar by date.

    Bars must already be one per (entity, date), so each window partition is
    bounded by the length of the calendar.
    """
    w = Window.partitionBy(entity).orderBy("observation_date")
    return bars.withColumn("prior_close", F.lag("close").over(w))


def with_trailing_range(bars: DataFrame, entity: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Add ``high_52`` and ``low_52`` over the entity's bars dated within
    ``lookback_days`` before each bar, inclusive; nulls are ignored."""
    w = Window.partitionBy(entity).orderBy(F.unix_date("observation_date")).rangeBetween(-lookback_days, 0)
    return bars.withColumn("high_52", F.max("high").over(w)).withColumn("low_52", F.min("low").over(w))


def stock_metrics_as_of(
    stocks: DataFrame, bars: DataFrame, as_of: str | dt.date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Each active stock's metrics as of a day, from history alone.

    Latest bar on or before ``as_of``, the close of the bar before it, the
    rounded change, the trailing 52-week range over the window ending on
    ``as_of`` and the caps with the stored share count.
    """
    day = to_day(as_of)
    cand = bars.where(
        F.col("observation_date").isNotNull() & (F.col("observation_date") <= F.lit(day)) & F.col("close_price").isNotNull()
    )
    dedup = latest_bar_per_entity_day(cand, "stock_id")
    last_two = dedup.withColumn(
        "rank", F.row_number().over(Window.partitionBy("stock_id").orderBy(F.col("observation_date").desc()))
    ).where(F.col("rank") <= 2)
    latest = last_two.where(F.col("rank") == 1).select(
        F.col("stock_id").alias("id"),
        F.col("observation_date").alias("last_date"),
        "close_price",
        "high_price",
        "low_price",
    )
    prior = last_two.where(F.col("rank") == 2).select(F.col("stock_id").alias("id"), F.col("close_price").alias("prior_close_price"))
    ranges = (
        dedup.where(in_trailing_window("observation_date", day, lookback_days))
        .groupBy("stock_id")
        .agg(F.max("high_price").alias("high_price_52_weeks"), F.min("low_price").alias("low_price_52_weeks"))
        .withColumnRenamed("stock_id", "id")
    )
    base = active_stocks(stocks).select("id", "shares_outstanding")
    joined = base.join(latest, "id").join(prior, "id", "left").join(ranges, "id", "left")
    return joined.select(
        "id",
        "last_date",
        "close_price",
        "high_price",
        "low_price",
        "prior_close_price",
        price_change("close_price", "prior_close_price").cast(PRICE).alias("change_price"),
        "high_price_52_weeks",
        "low_price_52_weeks",
        market_cap("close_price", "shares_outstanding").alias("market_cap"),
        market_cap("high_price", "shares_outstanding").alias("high_market_cap"),
        market_cap("low_price", "shares_outstanding").alias("low_market_cap"),
    )
