"""Merging stocks that a relisting stored twice under one market symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.operators.keys import pick_max
from capindex.schemas import STOCK_BAR_COLUMNS
from capindex.sources.store import TableStore

VALUES = [c for c in STOCK_BAR_COLUMNS if c not in ("stock_id", "observation_date")]


def relisted_stocks(stocks: DataFrame) -> DataFrame:
    """(stock_id, kept_id) of every stock whose market symbol several rows carry; the
    highest id is kept."""
    symbols = stocks.groupBy("marketsymbol").agg(F.max("id").alias("kept_id"), F.count("*").alias("rows")).where("rows > 1")
    return stocks.join(symbols, "marketsymbol").select(F.col("id").alias("stock_id"), "kept_id")


def merged_bars(stock_bars: DataFrame, relisted: DataFrame) -> DataFrame:
    """The bars of relisted stocks under their kept id, with the stock they came from.
    Of bars with the same date, that of the latest listing stays, then the highest id."""
    bars = stock_bars.join(relisted, "stock_id").withColumnsRenamed({"stock_id": "merged_from", "kept_id": "stock_id"})
    dated = bars.where(F.col("observation_date").isNotNull())
    best = pick_max(dated, ["stock_id", "observation_date"], ["merged_from", "id"], ["merged_from", *VALUES])
    return best.unionByName(bars.where(F.col("observation_date").isNull()))


def merge_relistings(store: TableStore) -> DataFrame:
    """Carry bars and memberships of relisted stocks over to the kept one and remove the
    others; the bars that the merged stocks then have.

    All tables are replaced at once (``TableStore.replace_tables``). Merging again finds
    no symbol twice, changes nothing and returns no rows."""
    root, store = store, store.current()
    stocks, stock_bars, memberships = store.snapshot("stocks"), store.history_with_days("stock_bars"), store.snapshot("memberships")
    relisted = store.spark.read.parquet(root.write_table("relisted/stocks", relisted_stocks(stocks)))
    merged = store.spark.read.parquet(root.write_table("relisted/stock_bars", merged_bars(stock_bars, relisted)))
    if not relisted.isEmpty():
        others = stock_bars.join(relisted, "stock_id", "left_anti")
        passed = memberships.join(relisted, "stock_id").groupBy("index_id", "kept_id").agg(F.min("id").alias("id"))
        gone = relisted.where("stock_id <> kept_id").select(F.col("stock_id").alias("id"))
        store.replace_tables(
            {
                "stocks": stocks.join(gone, "id", "left_anti"),
                "stock_bars": others.unionByName(merged.drop("merged_from")),
                "memberships": memberships.join(relisted, "stock_id", "left_anti").unionByName(
                    passed.withColumnRenamed("kept_id", "stock_id")
                ),
            }
        )
    return merged.select("id", "stock_id", "merged_from", "observation_date", "open_price", "high_price", "low_price", "close_price", "volume")
