"""capindex: daily market data and capitalisation-weighted stock indexes on Spark.

Typed daily bars from raw feeds, quote documents and quote pages; stock
price changes, 52-week ranges and market caps; index levels, bars and
history; as a one-day refresh, a replay, a backfill or a stream.
"""

__version__ = "0.1.0"
