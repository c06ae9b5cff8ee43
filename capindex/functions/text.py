"""String column functions: white space, symbols, tags, URLs and labels.

Every function takes and returns a ``Column`` and is built from Spark's own
expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Unicode defines it, as a set of characters to trim: the ASCII
# controls U+0009-000D and U+001C-001F, NEL (U+0085), then every separator:
# U+0020, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_space(c: Column | str) -> Column:
    """Remove every trailing white-space character, keeping leading ones."""
    return F.rtrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.trim(_col(c), F.lit(WHITE_SPACE_CHARS))


def to_page_symbol(c: Column | str) -> Column:
    """Stock symbol in quote-page form: every '-' written as '.'."""
    return F.translate(_col(c), "-", ".")


def from_page_symbol(c: Column | str) -> Column:
    """Quote-page symbol back in stored form: every '.' written as '-'."""
    return F.translate(_col(c), ".", "-")


def strip_tags(c: Column | str) -> Column:
    """Remove every markup tag, leaving character entities as they are."""
    return F.regexp_replace(_col(c), "<[^>]*>", "")


def form_encode(c: Column | str) -> Column:
    """application/x-www-form-urlencoded encoding of the UTF-8 text."""
    return F.url_encode(_col(c))


def display_label(short_name: Column | str, name: Column | str) -> Column:
    """An index is shown as its short name and its name, separated by a space."""
    return F.concat(_col(short_name), F.lit(" "), _col(name))
