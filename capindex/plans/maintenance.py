"""Table maintenance: keyed snapshot updates and cascading deletes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.schemas import INDEX_COLUMNS, STOCK_COLUMNS
from capindex.sources.store import TableStore


def merge_by_id(snapshot: DataFrame, updates: DataFrame, columns: list[str], mapping: dict[str, str]) -> DataFrame:
    """Overwrite mapped columns of the snapshot rows whose id has an update.

    ``mapping`` names, for each overwritten column, the update column that
    feeds it. The choice is made on a match flag, not ``coalesce``, so a
    null in an update replaces the stored value. Updates for unknown ids are
    ignored and no row is inserted.
    """
    upd = updates.select(
        F.col("id"), F.lit(True).alias("_matched"), *[F.col(src).alias(f"_u_{dst}") for dst, src in mapping.items()]
    )
    joined = snapshot.join(upd, "id", "left")
    out = []
    for c in columns:
        if c in mapping:
            out.append(F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


# Update columns of a stock metrics row, by the snapshot column each feeds.
STOCK_UPDATE = {
    "current_price": "close_price",
    "prior_close_price": "prior_close_price",
    "change_price": "change_price",
    "high_price": "high_price",
    "low_price": "low_price",
    "high_price_52_weeks": "high_price_52_weeks",
    "low_price_52_weeks": "low_price_52_weeks",
    "market_cap": "market_cap",
    "high_market_cap": "high_market_cap",
    "low_market_cap": "low_market_cap",
    "shares_outstanding": "shares_outstanding",
}

# Update columns of a restated index bar, by the snapshot column each feeds.
INDEX_UPDATE = {
    "current_value": "close_value",
    "prior_close_value": "open_value",
    "change_value": "change_value",
    "high_value": "high_value",
    "low_value": "low_value",
    "high_value_52_weeks": "high_value_52_weeks",
    "low_value_52_weeks": "low_value_52_weeks",
}


def update_stock_snapshot(stocks: DataFrame, updates: DataFrame) -> DataFrame:
    """The stock snapshot with eleven metric columns overwritten by id."""
    return merge_by_id(stocks, updates, STOCK_COLUMNS, STOCK_UPDATE)


def update_index_snapshot(indexes: DataFrame, updates: DataFrame) -> DataFrame:
    """The index snapshot with seven metric columns overwritten by id."""
    return merge_by_id(indexes, updates, INDEX_COLUMNS, INDEX_UPDATE)


def cascade_delete(
    store: TableStore,
    stock_ids: DataFrame | None = None,
    index_ids: DataFrame | None = None,
) -> DataFrame:
    """Delete stocks and indexes with their bars and memberships.

    ``stock_ids`` and ``index_ids`` are frames with a column ``id``; by default
    every inactive stock and index. The store leaves the deleted rows out of
    every later read, and each table is written without them under
    ``remaining/<run>``. Returns per table the rows before, deleted and after;
    a rerun deletes nothing more.
    """
    readers = {
        "stocks": store.snapshot,
        "stock_indexes": store.snapshot,
        "stock_bars": store.history_with_days,
        "index_bars": store.history_with_days,
        "memberships": store.snapshot,
    }
    before = {name: read(name) for name, read in readers.items()}
    if stock_ids is None:
        stock_ids = before["stocks"].where(F.col("inactive"))
    if index_ids is None:
        index_ids = before["stock_indexes"].where(F.col("inactive"))
    # Frames made before these deletes don't know of them, so they still count all rows.
    store.delete("stocks", stock_ids)
    store.delete("stock_indexes", index_ids)
    run = uuid.uuid4().hex
    counts = []
    for name, read in readers.items():
        written = store.spark.read.parquet(store.write_table(f"remaining/{run}/{name}", read(name)))
        counts.append(
            before[name].agg(F.count(F.lit(1)).alias("rows_before"))
            .select(F.lit(name).alias("table_name"), "rows_before")
            .join(written.agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(name).alias("table_name"), "rows_after"), "table_name")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.select(
        "table_name",
        F.col("rows_before").cast("long"),
        (F.col("rows_before") - F.col("rows_after")).cast("long").alias("rows_deleted"),
        F.col("rows_after").cast("long"),
    )
