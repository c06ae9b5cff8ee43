"""Column functions shared by every operator."""

from capindex.functions.dates import as_date, in_trailing_window, month_of, to_day, utc_date
from capindex.functions.numeric import (
    differs,
    floor_div,
    index_points,
    market_cap,
    parse_day,
    parse_price,
    parse_volume,
    price_change,
)
from capindex.functions.text import (
    display_label,
    form_encode,
    from_page_symbol,
    strip_space,
    strip_tags,
    strip_trailing_space,
    to_page_symbol,
)

__all__ = [
    "as_date",
    "differs",
    "display_label",
    "floor_div",
    "form_encode",
    "from_page_symbol",
    "in_trailing_window",
    "index_points",
    "market_cap",
    "month_of",
    "parse_day",
    "parse_price",
    "parse_volume",
    "price_change",
    "strip_space",
    "strip_tags",
    "strip_trailing_space",
    "to_day",
    "to_page_symbol",
    "utc_date",
]
