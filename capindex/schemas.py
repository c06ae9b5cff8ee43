"""Explicit schemas of every table the library reads or writes.

No reader infers a schema: stored tables, raw feeds and documents are all read
with the struct types below, so a stray value can never change a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(14, 4)
LEVEL = T.DecimalType(20, 2)
WIDE = T.DecimalType(20, 4)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


STOCKS = _fields(
    ("id", T.LongType()),
    ("market", T.StringType()),
    ("symbol", T.StringType()),
    ("marketsymbol", T.StringType()),
    ("company", T.StringType()),
    ("shares_outstanding", T.LongType()),
    ("current_price", PRICE),
    ("prior_close_price", PRICE),
    ("change_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("high_price_52_weeks", PRICE),
    ("low_price_52_weeks", PRICE),
    ("market_cap", T.LongType()),
    ("high_market_cap", T.LongType()),
    ("low_market_cap", T.LongType()),
    ("logo", T.StringType()),
    ("inactive", T.BooleanType()),
)

# The eleven stock metric columns a refresh overwrites.
STOCK_METRICS = [
    "shares_outstanding",
    "current_price",
    "prior_close_price",
    "change_price",
    "high_price",
    "low_price",
    "high_price_52_weeks",
    "low_price_52_weeks",
    "market_cap",
    "high_market_cap",
    "low_market_cap",
]

STOCK_INDEXES = _fields(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("short_name", T.StringType()),
    ("current_value", LEVEL),
    ("prior_close_value", LEVEL),
    ("change_value", LEVEL),
    ("high_value", LEVEL),
    ("low_value", LEVEL),
    ("high_value_52_weeks", LEVEL),
    ("low_value_52_weeks", LEVEL),
    ("inactive", T.BooleanType()),
)

# The seven index metric columns a refresh overwrites.
INDEX_METRICS = [
    "current_value",
    "prior_close_value",
    "change_value",
    "high_value",
    "low_value",
    "high_value_52_weeks",
    "low_value_52_weeks",
]

MEMBERSHIPS = _fields(
    ("id", T.LongType()),
    ("index_id", T.LongType()),
    ("stock_id", T.LongType()),
)

STOCK_BARS = _fields(
    ("id", T.LongType()),
    ("open_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("close_price", PRICE),
    ("volume", T.LongType()),
    ("stock_id", T.LongType()),
    ("observation_date", T.DateType()),
)

INDEX_BARS = _fields(
    ("id", T.LongType()),
    ("index_id", T.LongType()),
    ("observation_date", T.DateType()),
    ("open_value", LEVEL),
    ("high_value", LEVEL),
    ("low_value", LEVEL),
    ("close_value", LEVEL),
)

# The raw polled feed is all text, exactly as sent.
BAR_RECORDS = _fields(
    ("marketsymbol", T.StringType()),
    ("observation_date", T.StringType()),
    ("volume", T.StringType()),
    ("open_price", T.StringType()),
    ("high_price", T.StringType()),
    ("low_price", T.StringType()),
    ("close_price", T.StringType()),
    ("received_at", T.TimestampType()),
)

QUOTE_DOCUMENTS = _fields(
    ("marketsymbol", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("payload", T.StringType()),
)

QUOTE_PAGES = _fields(
    ("symbol", T.StringType()),
    ("page_kind", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("html", T.StringType()),
)

WATCHLIST_LINES = _fields(
    ("list_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)

# Stock bars exported in the older layout: naive local timestamps, cent
# prices, a per-bar share count and the old foreign-key column name.
LEGACY_OBSERVATIONS = _fields(
    ("id", T.LongType()),
    ("observation_date", T.TimestampNTZType()),
    ("open_price", T.DecimalType(10, 2)),
    ("high_price", T.DecimalType(10, 2)),
    ("low_price", T.DecimalType(10, 2)),
    ("close_price", T.DecimalType(10, 2)),
    ("volume", T.IntegerType()),
    ("shares_outstanding", T.IntegerType()),
    ("stock_id_id", T.LongType()),
)

# Dated index members: from ``valid_from`` until the day before ``valid_to``.
MEMBERSHIP_PERIODS = _fields(
    ("id", T.LongType()),
    ("index_id", T.LongType()),
    ("stock_id", T.LongType()),
    ("valid_from", T.DateType()),
    ("valid_to", T.DateType()),
)

SHARE_COUNTS = _fields(
    ("id", T.LongType()),
    ("stock_id", T.LongType()),
    ("effective_date", T.DateType()),
    ("shares_outstanding", T.LongType()),
)

TABLES: dict[str, T.StructType] = {
    "stocks": STOCKS,
    "stock_indexes": STOCK_INDEXES,
    "memberships": MEMBERSHIPS,
    "stock_bars": STOCK_BARS,
    "index_bars": INDEX_BARS,
    "bar_records": BAR_RECORDS,
    "quote_documents": QUOTE_DOCUMENTS,
    "quote_pages": QUOTE_PAGES,
    "watchlist_lines": WATCHLIST_LINES,
    "legacy_observations": LEGACY_OBSERVATIONS,
    "membership_periods": MEMBERSHIP_PERIODS,
    "share_counts": SHARE_COUNTS,
}

STOCK_BAR_COLUMNS = [f.name for f in STOCK_BARS.fields]
INDEX_BAR_COLUMNS = [f.name for f in INDEX_BARS.fields]
STOCK_COLUMNS = [f.name for f in STOCKS.fields]
INDEX_COLUMNS = [f.name for f in STOCK_INDEXES.fields]
