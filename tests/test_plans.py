"""Physical plans: date windows and column selections reach the Parquet scan."""

from __future__ import annotations

from capindex.operators.stocks import stock_52_week_range
from capindex.sources.tables import Tables, read_table
from market_support import data_dir


def _plan(df) -> str:
    spark = df.sparkSession
    # Show scan metadata in full rather than cut at 100 characters.
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_window_filter_is_pushed_to_the_scan(spark):
    bars = Tables(spark, data_dir("sf0.01")).stock_bars
    plan = _plan(stock_52_week_range(bars, "2024-12-13", 362))
    assert "PushedFilters: [IsNotNull(observation_date), GreaterThanOrEqual(observation_date,2023-12-17)" in plan
    assert "LessThanOrEqual(observation_date,2024-12-13)" in plan
    # Only the columns the range needs are read.
    assert "ReadSchema: struct<high_price:decimal(14,4),low_price:decimal(14,4),stock_id:bigint,observation_date:date>" in plan


def test_selected_columns_are_pruned_at_the_scan(spark):
    df = read_table(spark, data_dir("sf0.01"), "stocks", ["id", "symbol"])
    assert "ReadSchema: struct<id:bigint,symbol:string>" in _plan(df)
