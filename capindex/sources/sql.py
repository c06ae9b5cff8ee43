"""Reference SQL (DuckDB) for the document, page and watchlist sources."""

from capindex.functions.sql import day_sql, form_encode_sql, price_sql, rtrim_sql, trim_sql, utc_date_sql, volume_sql

_DATE_KEY = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _field(entry: str, name: str) -> str:
    return f"json_extract_string({entry}, '$.\"{name}\"')"


def _fields(entry: str) -> str:
    return ", ".join(
        [
            f"{price_sql(_field(entry, '1. open'))} AS open_price",
            f"{price_sql(_field(entry, '2. high'))} AS high_price",
            f"{price_sql(_field(entry, '3. low'))} AS low_price",
            f"{price_sql(_field(entry, '4. close'))} AS close_price",
            f"{volume_sql(_field(entry, '5. volume'))} AS volume",
        ]
    )


# Parse state of every document: valid JSON, the envelope's date map and
# whether the payload itself is a bare date map.
_PARSED = f"""
(SELECT marketsymbol, fetched_at, payload, json_valid(payload) AS ok,
        CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                  AND json_type(payload, '$."Time Series (Daily)"') = 'OBJECT'
             THEN json_extract(payload, '$."Time Series (Daily)"') END AS series,
        coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT' AND len(json_keys(payload)) > 0
                 AND list_bool_and(list_transform(json_keys(payload),
                     lambda k: regexp_full_match(k, {_DATE_KEY}) AND TRY_CAST(k AS DATE) IS NOT NULL)), false) AS bare
 FROM quote_documents)
"""

def daily_quote_extract_sql(day: str | None = None) -> str:
    """Reference SQL of the one-day extract; ``day`` is a SQL date expression,
    by default each document's UTC fetch date minus one day."""
    day_expr = day or f"{utc_date_sql('fetched_at')} - 1"
    return f"""
WITH e AS (
  SELECT *, json_extract(series, '$."' || strftime(day, '%Y-%m-%d') || '"') AS entry
  FROM (SELECT *, {day_expr} AS day FROM {_PARSED})
),
v AS (SELECT marketsymbol, fetched_at, ok, series, entry, day, {_fields('entry')} FROM e),
r AS (
  SELECT *, CASE WHEN NOT ok THEN 'malformed_json' WHEN series IS NULL THEN 'no_series'
                 WHEN entry IS NULL THEN 'no_entry_for_day'
                 WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
                      OR volume IS NULL THEN 'bad_value' END AS reason
  FROM v
)
SELECT marketsymbol, fetched_at,
       CASE WHEN reason IS NULL THEN day END AS observation_date,
       CASE WHEN reason IS NULL THEN open_price END AS open_price,
       CASE WHEN reason IS NULL THEN high_price END AS high_price,
       CASE WHEN reason IS NULL THEN low_price END AS low_price,
       CASE WHEN reason IS NULL THEN close_price END AS close_price,
       CASE WHEN reason IS NULL THEN volume END AS volume, reason
FROM r
"""


DAILY_QUOTE_EXTRACT_SQL = daily_quote_extract_sql()

QUOTE_HISTORY_EXPLODE_SQL = f"""
WITH m AS (
  SELECT marketsymbol, fetched_at, CASE WHEN bare THEN payload::JSON ELSE series END AS dmap FROM {_PARSED}
),
k AS (SELECT marketsymbol, fetched_at, dmap, unnest(json_keys(dmap)) AS key FROM m WHERE dmap IS NOT NULL),
e AS (SELECT marketsymbol, fetched_at, key, json_extract(dmap, '$."' || key || '"') AS entry FROM k)
SELECT marketsymbol, fetched_at, {day_sql('key')} AS observation_date, {_fields('entry')} FROM e
"""

HISTORY_SORTED_SQL = QUOTE_HISTORY_EXPLODE_SQL

DOCUMENT_COVERAGE_SQL = f"""
WITH f AS (
  SELECT marketsymbol, fetched_at,
         CASE WHEN NOT ok THEN 'malformed' WHEN series IS NOT NULL THEN 'envelope' WHEN bare THEN 'bare'
              ELSE 'message' END AS form,
         CASE WHEN series IS NOT NULL THEN series WHEN bare THEN payload::JSON END AS dmap
  FROM {_PARSED}
)
SELECT marketsymbol, fetched_at, form,
       CASE WHEN dmap IS NOT NULL THEN CAST(len(json_keys(dmap)) AS BIGINT) END AS entries,
       list_min(list_transform(json_keys(dmap), lambda k: CASE WHEN regexp_full_match(k, {_DATE_KEY}) THEN TRY_CAST(k AS DATE) END)) AS first_date,
       list_max(list_transform(json_keys(dmap), lambda k: CASE WHEN regexp_full_match(k, {_DATE_KEY}) THEN TRY_CAST(k AS DATE) END)) AS last_date
FROM f
"""

_TD = r"<(?i:td)(?:\s[^>]*)?>"
_TD_END = r"</(?i:td)\s*>"
_LABEL = "(?s)" + _TD + r"Shares Out\.:" + _TD_END

SHARES_OUTSTANDING_EXTRACT_SQL = f"""
WITH x AS (
  SELECT symbol, fetched_at,
         regexp_matches(html, '{_LABEL}') AS has_label,
         regexp_matches(html, '{_LABEL}.*?{_TD}') AS has_cell,
         {trim_sql(f"replace(regexp_replace(regexp_extract(html, '{_LABEL}.*?{_TD}(.*?){_TD_END}', 1), '<[^>]*>', '', 'g'), ',', '')")} AS txt
  FROM quote_pages WHERE page_kind = 'quote'
),
y AS (SELECT *, CASE WHEN regexp_full_match(txt, '[0-9]+') THEN TRY_CAST(txt AS BIGINT) END AS n FROM x)
SELECT symbol, fetched_at,
       CASE WHEN has_label AND has_cell THEN n END AS shares_outstanding,
       CASE WHEN NOT has_label THEN 'no_label' WHEN NOT has_cell THEN 'no_value_cell'
            WHEN n IS NULL THEN 'bad_number' END AS reason
FROM y
"""

_TABLE = (
    r"""(?s)<(?i:table)\b[^>]*\b(?i:id)\s*=\s*(?:"detailedquote"|''detailedquote''|detailedquote)"""
    r"""(?:\s[^>]*)?>(.*?)</(?i:table)\s*>"""
)

DETAILED_QUOTE_EXTRACT_SQL = f"""
WITH x AS (
  SELECT symbol, fetched_at, regexp_matches(html, '{_TABLE}') AS has_table,
         {trim_sql(f"regexp_replace(regexp_extract(html, '{_TABLE}', 1), '<[^>]*>', '', 'g')")} AS txt
  FROM quote_pages WHERE page_kind = 'detailed'
),
y AS (SELECT symbol, fetched_at,
             CASE WHEN has_table THEN regexp_replace(string_split(txt, ' ')[23], '[^\\p{{L}}\\p{{N}}]', '', 'g') END AS token
      FROM x)
SELECT symbol, fetched_at, token,
       CASE WHEN regexp_full_match(token, '[0-9]+') THEN TRY_CAST(token AS BIGINT) END AS shares_outstanding
FROM y
"""

WATCHLIST_SCAN_SQL = f"SELECT list_name, line_no, {rtrim_sql('line')} AS marketsymbol FROM watchlist_lines"

_PAGE_COUNTS = f"""
(SELECT symbol AS page_symbol, arg_max(shares_outstanding, (fetched_at, shares_outstanding)) AS page_shares
 FROM ({SHARES_OUTSTANDING_EXTRACT_SQL}) WHERE reason IS NULL GROUP BY symbol)
"""

ATTACH_SHARES_OUTSTANDING_SQL = f"""
SELECT s.id, s.symbol, c.page_shares AS shares_outstanding, s.shares_outstanding AS previous_shares
FROM stocks s JOIN {_PAGE_COUNTS} c ON c.page_symbol = replace(s.symbol, '-', '.')
WHERE NOT s.inactive
"""

SHARE_COUNT_CHANGES_SQL = f"""
SELECT id, symbol, previous_shares AS stored_shares, shares_outstanding AS page_shares,
       shares_outstanding - previous_shares AS change
FROM ({ATTACH_SHARES_OUTSTANDING_SQL}) WHERE shares_outstanding IS DISTINCT FROM previous_shares
"""


REQUEST_MANIFEST_SQL = f"""
SELECT id, marketsymbol,
       'https://quotes.invalid/query?function=TIME_SERIES_DAILY&symbol=' || {form_encode_sql('marketsymbol')}
           || '&outputsize=compact' AS url,
       'https://pages.invalid/quote?symbol=' || {form_encode_sql("replace(symbol, '-', '.')")} AS page_url
FROM stocks WHERE NOT inactive
"""
