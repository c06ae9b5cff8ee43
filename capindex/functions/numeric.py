"""Parsing and arithmetic on prices, volumes, caps and index points.

Arithmetic is exact: prices are ``decimal(14,4)``, a price times a share
count is an exact decimal product, and truncations are explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capindex.functions.text import strip_space
from capindex.schemas import PRICE

PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,4})?$"
VOLUME_PATTERN = r"^[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(c: Column | str) -> Column:
    """Trimmed text of an optional minus, digits and up to four decimals that
    fits ``decimal(14,4)``; anything else (``''``, ``N/A``, ``-``, ``1e3``) is null."""
    t = strip_space(_col(c))
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast(PRICE))


def parse_volume(c: Column | str) -> Column:
    """Trimmed text of digits only that fits a long; ``-1`` and blanks are null."""
    t = strip_space(_col(c))
    return F.when(t.rlike(VOLUME_PATTERN), t.try_cast("long"))


def parse_day(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text, optionally followed by one space and
    ``HH:mm:ss``, naming a real date and time; the date part, else null."""
    t = strip_space(_col(c))
    full = F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t)
    ts = F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(t.rlike(DATE_PATTERN), F.to_date(ts))


def price_change(current: Column | str, prior: Column | str) -> Column:
    """Current minus prior, rounded to two places with ties to even; null when
    either side is null."""
    return F.bround(_col(current) - _col(prior), 2)


def market_cap(price: Column | str, shares: Column | str) -> Column:
    """Exact price times share count, truncated toward zero to whole units."""
    return (_col(price) * _col(shares).cast("decimal(20,0)")).cast("long")


def floor_div(value: Column | str, divisor: int) -> Column:
    """``floor(value / divisor)`` on integers, exact for any sign."""
    v = _col(value).cast("long")
    d = F.lit(divisor).cast("long")
    # The numerator is an exact multiple of the divisor, so the decimal
    # quotient is a whole number and the cast back to long loses nothing.
    whole = (v - F.pmod(v, d)).cast("decimal(38,0)")
    return (whole / d.cast("decimal(38,0)")).cast("long")


def index_points(cap: Column | str, divisor: int) -> Column:
    """A member's index points: its cap divided by the divisor, floored."""
    return floor_div(cap, divisor)


def differs(a: Column | str, b: Column | str) -> Column:
    """True when two values differ, a null being equal only to a null."""
    return ~_col(a).eqNullSafe(_col(b))
