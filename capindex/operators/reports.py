"""The daily market report of each index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capindex.operators.history import full_bars, index_history, index_pairs, stock_points
from capindex.operators.indexes import DIVISOR
from capindex.operators.stocks import LOOKBACK_DAYS

COUNTS = ["advancers", "decliners", "unchanged", "new_highs", "new_lows", "volume"]


def index_daily_report(
    stock_bars: DataFrame,
    stocks: DataFrame,
    memberships: DataFrame,
    indexes: DataFrame,
    divisor: int = DIVISOR,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Per index and trading day: its close and change, how many members rose, fell, stood
    still or left their 52-week range, the shares traded, and the members that added most
    points to the index or took most from it.

    What a stock did is worked out once per bar, before its indexes share it. Only
    members that traded count. A stock's first bar neither rises nor falls, but sets a
    new high and a new low. On an index's first day no member has moved it.
    """
    by_day = Window.partitionBy("stock_id").orderBy("observation_date")
    earlier = Window.partitionBy("stock_id").orderBy(F.unix_date("observation_date")).rangeBetween(-lookback_days, -1)
    traded = stock_points(full_bars(stock_bars), stocks, divisor).select(
        "stock_id",
        "observation_date",
        "volume",
        F.signum(F.col("close_price") - F.lag("close_price").over(by_day)).alias("direction"),
        F.coalesce(F.col("high_price") > F.max("high_price").over(earlier), F.lit(True)).alias("new_high"),
        F.coalesce(F.col("low_price") < F.min("low_price").over(earlier), F.lit(True)).alias("new_low"),
        (F.col("close") - F.coalesce(F.lag("close").over(by_day), F.lit(0))).alias("moved"),
    )
    # The lowest id wins a tie on either side.
    most = F.max(F.when(F.col("moved") > 0, F.struct("moved", (-F.col("stock_id")).alias("negative_id"))))
    least = F.min(F.when(F.col("moved") < 0, F.struct("moved", "stock_id")))
    per_day = (
        index_pairs(memberships, indexes)
        .join(traded, "stock_id")
        .groupBy("index_id", "observation_date")
        .agg(
            F.count_if(F.col("direction") > 0).alias("advancers"),
            F.count_if(F.col("direction") < 0).alias("decliners"),
            F.count_if(F.col("direction") == 0).alias("unchanged"),
            F.count_if("new_high").alias("new_highs"),
            F.count_if("new_low").alias("new_lows"),
            F.sum("volume").alias("volume"),
            (-most["negative_id"]).alias("top"),
            least["stock_id"].alias("bottom"),
        )
    )
    levels = index_history(stock_bars, stocks, memberships, indexes, divisor, lookback_days)
    levels = levels.select("index_id", "observation_date", "close_value", "change_value")
    has_change = F.col("change_value").isNotNull()
    return levels.join(per_day, ["index_id", "observation_date"], "left").select(
        *levels.columns,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS],
        F.when(has_change, F.col("top")).alias("top_stock_id"),
        F.when(has_change, F.col("bottom")).alias("bottom_stock_id"),
    )
