"""Index history with the members and share counts that were in force on each day.

A stock's points are a step function of time: they change when it trades and when its
share count does. A membership cuts a piece out of that function. Each piece adds its
points on its first day and takes them away after its last, so the sums per index and
day stay as sparse as bars and members are, and a running sum gives the levels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capindex.functions import index_points, market_cap
from capindex.operators.history import POINTS, full_bars, index_days, trading_calendar
from capindex.operators.indexes import DIVISOR, active_indexes
from capindex.operators.keys import pick_max
from capindex.schemas import LEVEL

FOREVER = dt.date(9999, 12, 31)


def membership_spans(periods: DataFrame, indexes: DataFrame) -> DataFrame:
    """When each stock was a member of an active index: index_id, stock_id, joined and
    left (exclusive). Overlapping periods of a pair become one; empty ones drop out."""
    index_ids = active_indexes(indexes).select(F.col("id").alias("index_id"))
    spans = periods.select(
        "index_id", "stock_id", F.col("valid_from").alias("joined"), F.coalesce("valid_to", F.lit(FOREVER)).alias("left")
    )
    spans = spans.where("joined < left").join(index_ids, "index_id", "left_semi")
    in_order = Window.partitionBy("index_id", "stock_id").orderBy("joined", "left")
    covered = F.max("left").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", F.coalesce(F.col("joined") > covered, F.lit(True)).cast("int"))
    numbered = apart.withColumn("span", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("index_id", "stock_id", "span").agg(F.min("joined").alias("joined"), F.max("left").alias("left"))
    return merged.drop("span")


def stock_states(stock_bars: DataFrame, share_counts: DataFrame) -> DataFrame:
    """Each stock's latest prices and share count from ``since`` until ``until``
    (exclusive), and the close before a bar dated ``since``, if there is one."""
    bars = full_bars(stock_bars).select("stock_id", F.col("observation_date").alias("since"), F.struct(*POINTS.values()).alias("bar"))
    known = share_counts.where(F.col("shares_outstanding").isNotNull())
    counts = pick_max(known, ["stock_id", "effective_date"], ["id"], ["shares_outstanding"]).withColumnRenamed("effective_date", "since")
    events = bars.join(counts, ["stock_id", "since"], "full")
    in_order = Window.partitionBy("stock_id").orderBy("since")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return events.select(
        "stock_id",
        "since",
        F.coalesce(F.lead("since").over(in_order), F.lit(FOREVER)).alias("until"),
        F.last("bar", ignorenulls=True).over(in_order).alias("latest"),
        F.last("shares_outstanding", ignorenulls=True).over(in_order).alias("shares"),
        F.when(F.col("bar").isNotNull(), F.last("bar.close_price", ignorenulls=True).over(before)).alias("prior_close"),
    ).select("*", "latest.*").drop("latest")


def index_history_in_force(
    periods: DataFrame, share_counts: DataFrame, stock_bars: DataFrame, indexes: DataFrame, divisor: int = DIVISOR
) -> DataFrame:
    """Index bars for every trading day, with each day's own members and share counts.

    The move since the index's previous row is split in two: ``price_change`` is what new
    closes of the day's members made of it, ``composition_change`` what members who came
    or went and changed share counts did, at the previous closes.
    """
    def points(price: str | Column) -> Column:
        return index_points(market_cap(price, "shares"), divisor)

    spans, states = membership_spans(periods, indexes), stock_states(stock_bars, share_counts)
    counted = states.where(F.col("close_price").isNotNull() & F.col("shares").isNotNull())
    by_price = F.coalesce(points("close_price") - points("prior_close"), F.lit(0))
    counted = counted.select("stock_id", "since", "until", *[points(p).alias(c) for c, p in POINTS.items()], by_price.alias("by_price"))
    pieces = spans.join(counted, "stock_id").where("since < left AND joined < until")
    # A piece that begins with the membership holds no trade of its first day.
    first = F.struct(
        F.greatest("since", "joined").alias("observation_date"),
        F.lit(1).alias("sign"),
        F.when(F.col("since") >= F.col("joined"), F.col("by_price")).otherwise(0).alias("by_price"),
    )
    after = F.struct(F.least("until", "left").alias("observation_date"), F.lit(-1).alias("sign"), F.lit(0).cast("long").alias("by_price"))
    steps = pieces.select("index_id", *POINTS, F.inline(F.array(first, after))).where(F.col("observation_date") < F.lit(FOREVER))
    per_day = steps.groupBy("index_id", "observation_date").agg(
        *[F.sum(F.col(c) * F.col("sign")).alias(c) for c in POINTS],
        F.sum("sign").alias("members"),
        F.sum("by_price").alias("by_price"),
    )
    # Members and share counts also change on days without trading.
    days = index_days(per_day, trading_calendar(stock_bars)).withColumn("trading", F.lit(True))
    filled = days.join(per_day, ["index_id", "observation_date"], "full").na.fill(0, [*POINTS, "members", "by_price"])
    in_order = Window.partitionBy("index_id").orderBy("observation_date")
    run = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select(
        "index_id", "observation_date", "trading", "by_price", *[F.sum(c).over(run).alias(c) for c in (*POINTS, "members")]
    )
    trading = totals.where("trading").withColumn("day_before", F.lag("observation_date").over(in_order))
    levels = trading.where("members > 0").withColumns(
        {"row_before": F.lag("observation_date").over(in_order), "open": F.lag("close").over(in_order)}
    )

    # After days without any member, prices have moved since the last row, not the last day.
    resumed = levels.where("row_before < day_before").select("index_id", "observation_date", "row_before")
    present = resumed.join(spans, "index_id").where("joined <= observation_date AND observation_date < left")
    valued = present.join(states, "stock_id").where("since <= observation_date AND observation_date < until AND shares IS NOT NULL AND close_price IS NOT NULL")
    then = states.select(F.col("stock_id").alias("of"), F.col("since").alias("from"), F.col("until").alias("to"), F.col("close_price").alias("close_then"))
    matches = (F.col("stock_id") == F.col("of")) & (F.col("from") <= F.col("row_before")) & (F.col("row_before") < F.col("to"))
    moved = points("close_price") - points(F.coalesce("close_then", "close_price"))
    over_gap = valued.join(then, matches, "left").groupBy("index_id", "observation_date").agg(F.sum(moved).alias("over_gap"))

    price_change = F.when(F.col("open").isNotNull(), F.coalesce("over_gap", "by_price"))
    return levels.join(over_gap, ["index_id", "observation_date"], "left").select(
        "index_id",
        "observation_date",
        F.col("open").cast(LEVEL).alias("open_value"),
        *[F.col(c).cast(LEVEL).alias(f"{c}_value") for c in ("high", "low", "close")],
        (F.col("close") - F.col("open") - price_change).cast(LEVEL).alias("composition_change"),
        price_change.cast(LEVEL).alias("price_change"),
    )
