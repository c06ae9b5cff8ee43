"""Index operators: members, points, levels, bars and the index snapshot roll.

An index level is the sum of its members' points, each member's cap divided
by a fixed divisor and floored *before* summing. High and low levels are the
sums of member high and low points, so the day's open (yesterday's level)
may lie outside low..high.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.functions import as_date, in_trailing_window, index_points, market_cap
from capindex.operators.keys import active_stocks, pick_max
from capindex.operators.stocks import LOOKBACK_DAYS
from capindex.schemas import INDEX_COLUMNS, LEVEL

DIVISOR = 1_000_000


def active_indexes(indexes: DataFrame) -> DataFrame:
    return indexes.where(~F.col("inactive"))


def index_members(indexes: DataFrame, memberships: DataFrame) -> DataFrame:
    """(index_id, stock_id) rows of active indexes, exactly as stored."""
    ids = active_indexes(indexes).select(F.col("id").alias("index_id"))
    return memberships.join(ids, "index_id", "left_semi").select("index_id", "stock_id")


def member_pairs(indexes: DataFrame, memberships: DataFrame, stocks: DataFrame) -> DataFrame:
    """Distinct (index_id, stock_id) pairs of an active index and an active stock."""
    ids = active_indexes(indexes).select(F.col("id").alias("index_id"))
    stock_ids = active_stocks(stocks).select(F.col("id").alias("stock_id"))
    return (
        memberships.select("index_id", "stock_id")
        .join(ids, "index_id", "left_semi")
        .join(stock_ids, "stock_id", "left_semi")
        .distinct()
    )


def index_member_points(
    indexes: DataFrame, memberships: DataFrame, stocks: DataFrame, divisor: int = DIVISOR
) -> DataFrame:
    """Each member's stored caps and its points (cap / divisor, floored).

    Members need all three stored caps; a stale cap still counts.
    """
    caps = active_stocks(stocks).where(
        F.col("market_cap").isNotNull() & F.col("high_market_cap").isNotNull() & F.col("low_market_cap").isNotNull()
    )
    caps = caps.select(F.col("id").alias("stock_id"), "market_cap", "high_market_cap", "low_market_cap")
    pairs = member_pairs(indexes, memberships, stocks).join(caps, "stock_id")
    return pairs.select(
        "index_id",
        "stock_id",
        "market_cap",
        "high_market_cap",
        "low_market_cap",
        index_points("market_cap", divisor).alias("close_points"),
        index_points("high_market_cap", divisor).alias("high_points"),
        index_points("low_market_cap", divisor).alias("low_points"),
    )


def sum_levels(points: DataFrame) -> DataFrame:
    """Per index: sums of member close, high and low points and the member count."""
    return points.groupBy("index_id").agg(
        F.sum("close_points").cast("long").alias("close_value"),
        F.sum("high_points").cast("long").alias("high_value"),
        F.sum("low_points").cast("long").alias("low_value"),
        F.count(F.lit(1)).alias("member_count"),
    )


def index_levels(indexes: DataFrame, memberships: DataFrame, stocks: DataFrame, divisor: int = DIVISOR) -> DataFrame:
    """Each active index's level from its members' stored caps."""
    return sum_levels(index_member_points(indexes, memberships, stocks, divisor))


def member_points_as_of(
    stocks: DataFrame,
    memberships: DataFrame,
    indexes: DataFrame,
    bars: DataFrame,
    as_of: str | dt.date,
    divisor: int = DIVISOR,
) -> DataFrame:
    """(index_id, stock_id, close_points, high_points, low_points) of every
    member of an active index as of a day, from history.

    Every active stock with a share count takes its latest bar on or before
    ``as_of`` that has close, high and low (highest id on a repeated date);
    its caps are exact truncated products and its points are floored per
    member. Stored snapshot metrics are not used.
    """
    cand = bars.where(
        F.col("observation_date").isNotNull()
        & (F.col("observation_date") <= as_date(as_of))
        & F.col("close_price").isNotNull()
        & F.col("high_price").isNotNull()
        & F.col("low_price").isNotNull()
    )
    latest = pick_max(cand, ["stock_id"], ["observation_date", "id"], ["close_price", "high_price", "low_price"])
    shares = active_stocks(stocks).where(F.col("shares_outstanding").isNotNull()).select(
        F.col("id").alias("stock_id"), "shares_outstanding"
    )
    caps = latest.join(shares, "stock_id").select(
        "stock_id",
        market_cap("close_price", "shares_outstanding").alias("c"),
        market_cap("high_price", "shares_outstanding").alias("h"),
        market_cap("low_price", "shares_outstanding").alias("l"),
    )
    ids = active_indexes(indexes).select(F.col("id").alias("index_id"))
    pairs = memberships.select("index_id", "stock_id").join(ids, "index_id", "left_semi").distinct()
    return pairs.join(caps, "stock_id").select(
        "index_id",
        "stock_id",
        index_points("c", divisor).alias("close_points"),
        index_points("h", divisor).alias("high_points"),
        index_points("l", divisor).alias("low_points"),
    )


def index_levels_as_of(
    stocks: DataFrame,
    memberships: DataFrame,
    indexes: DataFrame,
    bars: DataFrame,
    as_of: str | dt.date,
    divisor: int = DIVISOR,
) -> DataFrame:
    """Each active index's close, high and low as of a day, from history:
    the sums of its members' points (see ``member_points_as_of``)."""
    return sum_levels(member_points_as_of(stocks, memberships, indexes, bars, as_of, divisor))


def index_member_weights(
    stocks: DataFrame,
    memberships: DataFrame,
    indexes: DataFrame,
    bars: DataFrame,
    as_of: str | dt.date,
    divisor: int = DIVISOR,
) -> DataFrame:
    """Each member's share of its index's close as of a day.

    ``weight`` is the member's close points over the index's close (the sum
    of its members' close points), null when that sum is zero. The index
    totals are one grouped sum joined back, so an index with many members
    never gathers its rows in one place.
    """
    points = member_points_as_of(stocks, memberships, indexes, bars, as_of, divisor)
    totals = points.groupBy("index_id").agg(F.sum("close_points").cast("long").alias("index_close"))
    return points.join(totals, "index_id").select(
        "index_id",
        "stock_id",
        F.col("close_points").cast("long").alias("close_points"),
        "index_close",
        F.when(F.col("index_close") != 0, F.col("close_points") / F.col("index_close")).alias("weight"),
    )


def index_bar(
    indexes: DataFrame, memberships: DataFrame, stocks: DataFrame, day: str | dt.date, divisor: int = DIVISOR
) -> DataFrame:
    """Each active index's bar for ``day``: open is the stored level, close,
    high and low are the member point sums. Indexes without members get none."""
    levels = index_levels(indexes, memberships, stocks, divisor)
    opens = active_indexes(indexes).select(F.col("id").alias("index_id"), F.col("current_value").alias("open_value"))
    return opens.join(levels, "index_id").select(
        "index_id",
        as_date(day).alias("observation_date"),
        "open_value",
        F.col("high_value").cast(LEVEL).alias("high_value"),
        F.col("low_value").cast(LEVEL).alias("low_value"),
        F.col("close_value").cast(LEVEL).alias("close_value"),
    )


def roll_index_values(indexes: DataFrame, bars: DataFrame) -> DataFrame:
    """Roll each index's snapshot with its new bar: the stored level becomes
    the prior close and the bar's close the current value."""
    bar = bars.select(
        F.col("index_id").alias("id"),
        F.col("close_value").alias("bar_close"),
        F.col("high_value").alias("bar_high"),
        F.col("low_value").alias("bar_low"),
    )
    return indexes.join(bar, "id").select(
        "id",
        F.col("current_value").alias("prior_close_value"),
        F.col("bar_close").alias("current_value"),
        F.col("bar_high").alias("high_value"),
        F.col("bar_low").alias("low_value"),
        (F.col("bar_close") - F.col("current_value")).cast(LEVEL).alias("change_value"),
    )


def index_52_week_range(index_bars: DataFrame, as_of: str | dt.date, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Highest high and lowest low of each index's stored bars in the window."""
    return (
        index_bars.where(in_trailing_window("observation_date", as_of, lookback_days))
        .groupBy("index_id")
        .agg(F.max("high_value").alias("high_value_52_weeks"), F.min("low_value").alias("low_value_52_weeks"))
    )


def roll_index_snapshot(
    indexes: DataFrame,
    index_bars: DataFrame,
    new_bars: DataFrame,
    day: str | dt.date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """The refreshed snapshot rows of the indexes with a bar in ``new_bars``.

    The new close becomes the current value and the stored value the prior
    close; the 52-week range covers stored bars in the window plus the new
    bar, a stored bar dated ``day`` being replaced by the new one.
    """
    window = index_bars.where(
        in_trailing_window("observation_date", day, lookback_days) & (F.col("observation_date") != as_date(day))
    ).select("index_id", "high_value", "low_value")
    ranges = (
        window.unionByName(new_bars.select("index_id", "high_value", "low_value"))
        .groupBy("index_id")
        .agg(F.max("high_value").alias("hi52"), F.min("low_value").alias("lo52"))
    )
    bar = new_bars.select(
        F.col("index_id").alias("id"),
        F.col("close_value").alias("bar_close"),
        F.col("high_value").alias("bar_high"),
        F.col("low_value").alias("bar_low"),
    )
    joined = indexes.join(bar, "id").join(ranges.withColumnRenamed("index_id", "id"), "id", "left")
    new = {
        "current_value": F.col("bar_close"),
        "prior_close_value": F.col("current_value"),
        "change_value": (F.col("bar_close") - F.col("current_value")).cast(LEVEL),
        "high_value": F.col("bar_high"),
        "low_value": F.col("bar_low"),
        "high_value_52_weeks": F.col("hi52"),
        "low_value_52_weeks": F.col("lo52"),
    }
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in INDEX_COLUMNS])


def index_refresh(
    stocks: DataFrame,
    memberships: DataFrame,
    indexes: DataFrame,
    index_bars: DataFrame,
    day: str | dt.date,
    lookback_days: int = LOOKBACK_DAYS,
    divisor: int = DIVISOR,
) -> tuple[DataFrame, DataFrame]:
    """The day's index bars and the refreshed index snapshot rows.

    Returns ``(new_bars, refreshed_rows)``; indexes without a bar are not
    returned. See ``roll_index_snapshot`` for how the rows are rolled.
    """
    new_bars = index_bar(indexes, memberships, stocks, day, divisor)
    return new_bars, roll_index_snapshot(indexes, index_bars, new_bars, day, lookback_days)
