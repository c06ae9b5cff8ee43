"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from capindex import jobs
from capindex.operators import sql as op_sql
from capindex.plans import sql as plan_sql
from capindex.sources import sql as source_sql
from market_support import assert_same_rows, data_dir, duck

CHECKED = [
    "table_scan",
    "active_filter",
    "active_symbols",
    "market_caps",
    "display_label",
    "symbol_normalize",
    "trailing_52_week_filter",
    "latest_bar_as_of",
    "stock_52_week_range",
    "roll_stock_prices",
    "stock_metrics_as_of",
    "index_members",
    "index_member_points",
    "index_levels",
    "index_levels_as_of",
    "index_bar",
    "roll_index_values",
    "index_52_week_range",
    "price_change_history",
    "rolling_52_week_range",
    "stock_history_backfill",
    "new_52_week_highs",
    "index_history",
    "index_daily_report",
    "index_history_in_force",
    "index_bar_drift",
    "trading_days",
    "duplicate_bar_audit",
    "orphan_references",
    "repeated_symbols",
    "snapshot_drift",
    "stale_members",
    "bar_quality_check",
    "bars_from_records",
    "latest_per_key",
    "resolve_stock_key",
    "feed_bar_load",
    "feed_reject_report",
    "late_record_detect",
    "feed_history_mismatch",
    "watchlist_reconcile",
    "lookup_stock_key_all",
    "daily_quote_extract",
    "quote_history_explode",
    "history_sorted",
    "document_coverage",
    "shares_outstanding_extract",
    "detailed_quote_extract",
    "watchlist_scan",
    "attach_shares_outstanding",
    "share_count_changes",
    "document_bar_load",
    "quote_history_import",
    "source_bar_union",
    "close_price_export",
    "conform_legacy_schema",
    "cascade_delete",
    "update_stock_snapshot",
    "update_index_snapshot",
    "stock_refresh",
    "index_refresh",
    "request_manifest",
    "index_member_weights",
    "stock_bar_gaps",
]


def reference_sql(name: str) -> str:
    for module in (op_sql, source_sql, plan_sql):
        text = getattr(module, f"{name.upper()}_SQL", None)
        if text is not None:
            return text
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(df, duck(folder), reference_sql(name))
