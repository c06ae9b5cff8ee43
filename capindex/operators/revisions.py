"""Which index levels were known when: how late and corrected polls revised them.

Levels depend on two dates, the trading day and the day by whose end a poll had arrived.
Each stock states its changes of points along both, they are summed per index, and a
running sum in each direction gives every level as it was known on every date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capindex.functions import utc_date
from capindex.operators.history import POINTS, full_bars, index_pairs, stock_points
from capindex.operators.indexes import DIVISOR
from capindex.operators.keys import RECORD_ORDER, active_symbol_keys, pick_max
from capindex.schemas import LEVEL
from capindex.sources.feed import bars_from_records

REVISION_SCHEMA = (
    "index_id long, observation_date date, known_on date, close_value decimal(20,2), high_value decimal(20,2), "
    "low_value decimal(20,2), previous_close decimal(20,2)"
)


def live_bar_versions(records: DataFrame, stocks: DataFrame, stock_bars: DataFrame) -> DataFrame:
    """Per stock, day after stored history and UTC date of arrival, the bar that counted
    at the end of that date. Dates on which nothing arrived have no row."""
    last_day = stock_bars.agg(F.max("observation_date")).scalar()
    typed = bars_from_records(records).where("valid").withColumn("known_on", utc_date("received_at"))
    live = typed.where(last_day.isNull() | (F.col("observation_date") > last_day))
    # Later arrivals always win, so the best record of a date beats all earlier dates.
    best = pick_max(live, ["marketsymbol", "observation_date", "known_on"], RECORD_ORDER, list(POINTS.values()))
    return best.join(active_symbol_keys(stocks), "marketsymbol").drop("marketsymbol")


def index_level_revisions(
    records: DataFrame, stocks: DataFrame, stock_bars: DataFrame, memberships: DataFrame, indexes: DataFrame, divisor: int = DIVISOR
) -> DataFrame:
    """Per index and day after stored history, every date on which its known close, high
    or low changed, with the new values and the close known before (null at first).

    A stock restates its live days on each date that brought it a record, so rows grow
    with the live days, which are few, and not with stored history. The calendars of live
    days and arrival dates are the only rows that reach the driver. The feed is read once;
    its reduced bars are kept in the session's checkpoint folder.
    """
    versions = live_bar_versions(records, stocks, stock_bars).checkpoint()
    first_known = versions.groupBy("observation_date").agg(F.min("known_on").alias("first"), F.max("known_on").alias("last")).collect()
    if not first_known:
        return records.sparkSession.createDataFrame([], REVISION_SCHEMA)

    # Each stock's bars as known on each of its dates of arrival.
    replaced = F.lead("known_on").over(Window.partitionBy("stock_id", "observation_date").orderBy("known_on"))
    versions = versions.withColumn("replaced_on", replaced)
    arrivals = versions.select("stock_id", F.col("known_on").alias("as_known")).distinct()
    arrivals = arrivals.withColumn("until", F.lead("as_known").over(Window.partitionBy("stock_id").orderBy("as_known")))
    known = versions.join(arrivals, "stock_id").where("known_on <= as_known AND (replaced_on IS NULL OR as_known < replaced_on)")
    stored = pick_max(full_bars(stock_bars), ["stock_id"], ["observation_date"], list(POINTS.values()))
    stored = stock_points(stored, stocks, divisor).select("stock_id", *[F.col(c).alias(f"stored_{c}") for c in POINTS])
    by_day = Window.partitionBy("stock_id", "as_known").orderBy("observation_date")
    points = stock_points(known, stocks, divisor).join(stored, "stock_id", "left")
    changes = points.select(
        "stock_id",
        "observation_date",
        "as_known",
        "until",
        *[(F.col(c) - F.coalesce(F.lag(c).over(by_day), f"stored_{c}", F.lit(0))).alias(c) for c in POINTS],
        F.when(F.lag("close").over(by_day).isNull() & F.col("stored_close").isNull(), 1).otherwise(0).alias("members"),
    )
    begin = F.struct(F.col("as_known").alias("known_on"), F.lit(1).alias("sign"))
    end = F.struct(F.col("until").alias("known_on"), F.lit(-1).alias("sign"))
    measures = [*POINTS, "members"]
    steps = changes.select("stock_id", "observation_date", *measures, F.inline(F.array(begin, end))).where("known_on IS NOT NULL")
    pairs = index_pairs(memberships, indexes)
    cells = ["index_id", "observation_date", "known_on"]
    revised = pairs.join(steps, "stock_id").groupBy(*cells).agg(*[F.sum(F.col(m) * F.col("sign")).alias(m) for m in measures])

    # Every live day on every date from its first record on.
    last = max(r["last"] for r in first_known)
    days = F.array(*[F.struct(F.lit(r["observation_date"]).alias("observation_date"), F.lit(r["first"]).alias("first")) for r in first_known])
    grid = pairs.select("index_id").distinct().select("index_id", F.inline(days))
    grid = grid.select("index_id", "observation_date", F.explode(F.sequence("first", F.lit(last))).alias("known_on"))
    started = pairs.join(stored, "stock_id").groupBy("index_id").agg(
        *[F.sum(f"stored_{c}").alias(f"stored_{c}") for c in POINTS], F.count("*").alias("stored_members")
    )
    filled = grid.join(revised, cells, "left").join(started, "index_id", "left")
    filled = filled.na.fill(0, [*measures, *[f"stored_{m}" for m in measures]])
    over_dates = Window.partitionBy("index_id", "observation_date").orderBy("known_on")
    over_days = Window.partitionBy("index_id", "known_on").orderBy("observation_date")
    for window in (over_dates, over_days):
        filled = filled.withColumns({m: F.sum(m).over(window) for m in measures})
    values = [F.col(c) + F.col(f"stored_{c}") for c in POINTS]
    levels = filled.where("members + stored_members > 0").select(*cells, *[v.cast(LEVEL).alias(f"{c}_value") for c, v in zip(POINTS, values)])
    now = F.struct(*[f"{c}_value" for c in POINTS])
    before = F.lag(now).over(over_dates)
    changed = levels.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != now))
    return changed.select(*levels.columns, F.col("before.close_value").alias("previous_close"))
