"""Reference SQL (DuckDB) for the stock, index, history and audit operators.

Each constant states, over the stored tables registered as views under
their own names, what the query of the same name returns.
"""

from capindex.functions.sql import cap_sql, change_sql, day_sql, points_sql, price_sql, trim_sql, utc_date_sql, volume_sql

TABLE_SCAN_SQL = "SELECT id, symbol, marketsymbol, shares_outstanding, inactive FROM stocks"

ACTIVE_FILTER_SQL = "SELECT * FROM stocks WHERE NOT inactive"

ACTIVE_SYMBOLS_SQL = "SELECT marketsymbol FROM stocks WHERE NOT inactive"

MARKET_CAPS_SQL = f"""
SELECT id,
       {cap_sql('current_price', 'shares_outstanding')} AS market_cap,
       {cap_sql('high_price', 'shares_outstanding')} AS high_market_cap,
       {cap_sql('low_price', 'shares_outstanding')} AS low_market_cap
FROM stocks
"""

DISPLAY_LABEL_SQL = """
SELECT 'index' AS kind, id AS entity_id, short_name || ' ' || name AS label FROM stock_indexes
UNION ALL
SELECT 'stock' AS kind, id AS entity_id, symbol AS label FROM stocks
"""

SYMBOL_NORMALIZE_SQL = """
SELECT id, symbol, replace(symbol, '-', '.') AS page_symbol,
       replace(replace(symbol, '-', '.'), '.', '-') AS round_trip_symbol
FROM stocks
"""

TRAILING_52_WEEK_FILTER_SQL = """
SELECT * FROM stock_bars
WHERE observation_date BETWEEN DATE '2024-12-13' - INTERVAL 362 DAY AND DATE '2024-12-13'
"""

LATEST_BAR_AS_OF_SQL = """
SELECT id, open_price, high_price, low_price, close_price, volume, stock_id, observation_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY observation_date DESC, id DESC) AS rn
  FROM stock_bars WHERE observation_date IS NOT NULL AND observation_date <= DATE '2024-06-28'
) WHERE rn = 1
"""

STOCK_52_WEEK_RANGE_SQL = """
SELECT stock_id, max(high_price) AS high_price_52_weeks, min(low_price) AS low_price_52_weeks
FROM stock_bars
WHERE observation_date BETWEEN DATE '2024-12-13' - INTERVAL 362 DAY AND DATE '2024-12-13'
GROUP BY stock_id
"""

_DEDUP_BARS = """
(SELECT * FROM (
   SELECT *, row_number() OVER (PARTITION BY stock_id, observation_date ORDER BY id DESC) AS rn_dedup
   FROM stock_bars WHERE observation_date IS NOT NULL {extra}
 ) WHERE rn_dedup = 1)
"""


def dedup_bars(extra: str = "") -> str:
    return _DEDUP_BARS.format(extra=extra)


ROLL_STOCK_PRICES_SQL = f"""
SELECT s.id, s.symbol, s.marketsymbol, s.current_price AS prior_close_price, b.close_price AS current_price,
       b.high_price, b.low_price, {change_sql('b.close_price', 's.current_price')} AS change_price
FROM stocks s JOIN {dedup_bars("AND observation_date = DATE '2024-12-13'")} b ON b.stock_id = s.id
WHERE NOT s.inactive
"""

STOCK_METRICS_AS_OF_SQL = f"""
WITH b AS {dedup_bars("AND observation_date <= DATE '2024-12-13' AND close_price IS NOT NULL")},
r AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY observation_date DESC) AS k FROM b),
rng AS (SELECT stock_id, max(high_price) AS hi, min(low_price) AS lo FROM b
        WHERE observation_date >= DATE '2024-12-13' - INTERVAL 362 DAY GROUP BY stock_id)
SELECT s.id, l.observation_date AS last_date, l.close_price, l.high_price, l.low_price,
       p.close_price AS prior_close_price, {change_sql('l.close_price', 'p.close_price')} AS change_price,
       rng.hi AS high_price_52_weeks, rng.lo AS low_price_52_weeks,
       {cap_sql('l.close_price', 's.shares_outstanding')} AS market_cap,
       {cap_sql('l.high_price', 's.shares_outstanding')} AS high_market_cap,
       {cap_sql('l.low_price', 's.shares_outstanding')} AS low_market_cap
FROM stocks s JOIN r l ON l.stock_id = s.id AND l.k = 1
LEFT JOIN r p ON p.stock_id = s.id AND p.k = 2
LEFT JOIN rng ON rng.stock_id = s.id
WHERE NOT s.inactive
"""

INDEX_MEMBERS_SQL = """
SELECT m.index_id, m.stock_id FROM memberships m JOIN stock_indexes i ON i.id = m.index_id WHERE NOT i.inactive
"""

INDEX_MEMBER_POINTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT m.index_id, m.stock_id FROM memberships m
  JOIN stock_indexes i ON i.id = m.index_id AND NOT i.inactive
)
SELECT p.index_id, p.stock_id, s.market_cap, s.high_market_cap, s.low_market_cap,
       {points_sql('s.market_cap')} AS close_points,
       {points_sql('s.high_market_cap')} AS high_points,
       {points_sql('s.low_market_cap')} AS low_points
FROM pairs p JOIN stocks s ON s.id = p.stock_id
WHERE NOT s.inactive AND s.market_cap IS NOT NULL AND s.high_market_cap IS NOT NULL AND s.low_market_cap IS NOT NULL
"""

INDEX_LEVELS_SQL = f"""
SELECT index_id, CAST(sum(close_points) AS BIGINT) AS close_value, CAST(sum(high_points) AS BIGINT) AS high_value,
       CAST(sum(low_points) AS BIGINT) AS low_value, count(*) AS member_count
FROM ({INDEX_MEMBER_POINTS_SQL}) GROUP BY index_id
"""

INDEX_LEVELS_AS_OF_SQL = f"""
WITH b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY observation_date DESC, id DESC) AS rn
    FROM stock_bars WHERE observation_date IS NOT NULL AND observation_date <= DATE '2024-06-28'
      AND close_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
  ) WHERE rn = 1
),
caps AS (
  SELECT s.id AS stock_id,
         {cap_sql('b.close_price', 's.shares_outstanding')} AS c,
         {cap_sql('b.high_price', 's.shares_outstanding')} AS h,
         {cap_sql('b.low_price', 's.shares_outstanding')} AS l
  FROM stocks s JOIN b ON b.stock_id = s.id WHERE NOT s.inactive AND s.shares_outstanding IS NOT NULL
),
pairs AS (
  SELECT DISTINCT m.index_id, m.stock_id FROM memberships m JOIN stock_indexes i ON i.id = m.index_id AND NOT i.inactive
)
SELECT p.index_id, CAST(sum({points_sql('c')}) AS BIGINT) AS close_value,
       CAST(sum({points_sql('h')}) AS BIGINT) AS high_value, CAST(sum({points_sql('l')}) AS BIGINT) AS low_value,
       count(*) AS member_count
FROM pairs p JOIN caps ON caps.stock_id = p.stock_id GROUP BY p.index_id
"""

INDEX_BAR_SQL = f"""
SELECT i.id AS index_id, DATE '2024-12-16' AS observation_date, i.current_value AS open_value,
       CAST(l.high_value AS DECIMAL(20,2)) AS high_value, CAST(l.low_value AS DECIMAL(20,2)) AS low_value,
       CAST(l.close_value AS DECIMAL(20,2)) AS close_value
FROM stock_indexes i JOIN ({INDEX_LEVELS_SQL}) l ON l.index_id = i.id WHERE NOT i.inactive
"""

ROLL_INDEX_VALUES_SQL = f"""
SELECT i.id, i.current_value AS prior_close_value, b.close_value AS current_value, b.high_value, b.low_value,
       CAST(b.close_value - i.current_value AS DECIMAL(20,2)) AS change_value
FROM stock_indexes i JOIN ({INDEX_BAR_SQL}) b ON b.index_id = i.id
"""

INDEX_52_WEEK_RANGE_SQL = """
SELECT index_id, max(high_value) AS high_value_52_weeks, min(low_value) AS low_value_52_weeks
FROM index_bars
WHERE observation_date BETWEEN DATE '2024-12-13' - INTERVAL 362 DAY AND DATE '2024-12-13'
GROUP BY index_id
"""

_ENTITY_BARS = """
(SELECT 'stock' AS kind, stock_id AS entity_id, observation_date, CAST(close_price AS DECIMAL(20,4)) AS close,
        CAST(high_price AS DECIMAL(20,4)) AS high, CAST(low_price AS DECIMAL(20,4)) AS low
 FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, observation_date ORDER BY id DESC) AS rn FROM stock_bars
       WHERE observation_date IS NOT NULL AND close_price IS NOT NULL) WHERE rn = 1
 UNION ALL
 SELECT 'index', index_id, observation_date, CAST(close_value AS DECIMAL(20,4)), CAST(high_value AS DECIMAL(20,4)),
        CAST(low_value AS DECIMAL(20,4))
 FROM (SELECT *, row_number() OVER (PARTITION BY index_id, observation_date ORDER BY id DESC) AS rn FROM index_bars
       WHERE observation_date IS NOT NULL AND close_value IS NOT NULL) WHERE rn = 1)
"""

PRICE_CHANGE_HISTORY_SQL = f"""
SELECT kind, entity_id, observation_date, close, prior_close,
       {change_sql('close', 'prior_close', 'DECIMAL(20,4)')} AS change
FROM (SELECT *, lag(close) OVER (PARTITION BY kind, entity_id ORDER BY observation_date) AS prior_close
      FROM {_ENTITY_BARS})
"""

ROLLING_52_WEEK_RANGE_SQL = f"""
SELECT kind, entity_id, observation_date,
       max(high) OVER w AS high_52_weeks, min(low) OVER w AS low_52_weeks
FROM {_ENTITY_BARS}
WINDOW w AS (PARTITION BY kind, entity_id ORDER BY observation_date
             RANGE BETWEEN INTERVAL 362 DAY PRECEDING AND CURRENT ROW)
"""

STOCK_HISTORY_BACKFILL_SQL = f"""
WITH b AS {dedup_bars("AND close_price IS NOT NULL")}
SELECT b.stock_id, b.observation_date, b.close_price,
       lag(b.close_price) OVER (PARTITION BY b.stock_id ORDER BY b.observation_date) AS prior_close_price,
       {change_sql('b.close_price', 'lag(b.close_price) OVER (PARTITION BY b.stock_id ORDER BY b.observation_date)')} AS change_price,
       max(b.high_price) OVER w AS high_price_52_weeks, min(b.low_price) OVER w AS low_price_52_weeks,
       {cap_sql('b.close_price', 's.shares_outstanding')} AS market_cap,
       {cap_sql('b.high_price', 's.shares_outstanding')} AS high_market_cap,
       {cap_sql('b.low_price', 's.shares_outstanding')} AS low_market_cap
FROM b LEFT JOIN stocks s ON s.id = b.stock_id
WINDOW w AS (PARTITION BY b.stock_id ORDER BY b.observation_date RANGE BETWEEN INTERVAL 362 DAY PRECEDING AND CURRENT ROW)
"""

NEW_52_WEEK_HIGHS_SQL = f"""
WITH b AS {dedup_bars("AND high_price IS NOT NULL")},
p AS (SELECT stock_id, observation_date, high_price,
             max(high_price) OVER (PARTITION BY stock_id ORDER BY observation_date
                                   RANGE BETWEEN INTERVAL 362 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_high
      FROM b)
SELECT * FROM p WHERE previous_high IS NULL OR high_price > previous_high
"""

# Index history by an as-of join: each member's latest bar on or before
# every trading day, summed per index and day.
INDEX_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT observation_date AS d FROM stock_bars WHERE observation_date IS NOT NULL),
b AS {dedup_bars("AND close_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL")},
pts AS (
  SELECT b.stock_id, b.observation_date,
         {points_sql(cap_sql('b.close_price', 's.shares_outstanding'))} AS pc,
         {points_sql(cap_sql('b.high_price', 's.shares_outstanding'))} AS ph,
         {points_sql(cap_sql('b.low_price', 's.shares_outstanding'))} AS pl
  FROM b JOIN stocks s ON s.id = b.stock_id WHERE NOT s.inactive AND s.shares_outstanding IS NOT NULL
),
pairs AS (
  SELECT DISTINCT m.index_id, m.stock_id FROM memberships m JOIN stock_indexes i ON i.id = m.index_id AND NOT i.inactive
),
grid AS (SELECT p.index_id, p.stock_id, days.d FROM pairs p, days),
asof_pts AS (
  SELECT g.index_id, g.d, x.pc, x.ph, x.pl
  FROM grid g ASOF JOIN pts x ON x.stock_id = g.stock_id AND x.observation_date <= g.d
),
lv AS (
  SELECT index_id, d AS observation_date, CAST(sum(pc) AS DECIMAL(20,2)) AS close_value,
         CAST(sum(ph) AS DECIMAL(20,2)) AS high_value, CAST(sum(pl) AS DECIMAL(20,2)) AS low_value
  FROM asof_pts GROUP BY index_id, d
)
SELECT index_id, observation_date,
       lag(close_value) OVER o AS open_value, high_value, low_value, close_value,
       CAST(close_value - lag(close_value) OVER o AS DECIMAL(20,2)) AS change_value,
       max(high_value) OVER r AS high_value_52_weeks, min(low_value) OVER r AS low_value_52_weeks
FROM lv
WINDOW o AS (PARTITION BY index_id ORDER BY observation_date),
       r AS (PARTITION BY index_id ORDER BY observation_date RANGE BETWEEN INTERVAL 362 DAY PRECEDING AND CURRENT ROW)
"""

INDEX_BAR_DRIFT_SQL = f"""
WITH st AS (
  SELECT index_id, observation_date, close_value, high_value, low_value FROM (
    SELECT *, row_number() OVER (PARTITION BY index_id, observation_date ORDER BY id DESC) AS rn
    FROM index_bars WHERE observation_date IS NOT NULL) WHERE rn = 1
),
re AS ({INDEX_HISTORY_SQL})
SELECT coalesce(st.index_id, re.index_id) AS index_id, coalesce(st.observation_date, re.observation_date) AS observation_date,
       st.close_value AS stored_close, re.close_value AS restated_close,
       st.high_value AS stored_high, re.high_value AS restated_high,
       st.low_value AS stored_low, re.low_value AS restated_low
FROM st FULL OUTER JOIN re ON st.index_id = re.index_id AND st.observation_date = re.observation_date
WHERE st.index_id IS NULL OR re.index_id IS NULL
   OR st.close_value IS DISTINCT FROM re.close_value OR st.high_value IS DISTINCT FROM re.high_value
   OR st.low_value IS DISTINCT FROM re.low_value
"""

TRADING_DAYS_SQL = """
SELECT observation_date, count(DISTINCT stock_id) AS stocks, count(*) AS bars
FROM stock_bars WHERE observation_date IS NOT NULL GROUP BY observation_date
"""

DUPLICATE_BAR_AUDIT_SQL = """
SELECT 'stock' AS kind, stock_id AS entity_id, observation_date, count(*) AS copies, list(id ORDER BY id) AS ids,
       count(DISTINCT (open_price, high_price, low_price, close_price, volume)) = 1 AS values_agree
FROM stock_bars WHERE observation_date IS NOT NULL GROUP BY stock_id, observation_date HAVING count(*) > 1
UNION ALL
SELECT 'index', index_id, observation_date, count(*), list(id ORDER BY id),
       count(DISTINCT (open_value, high_value, low_value, close_value)) = 1
FROM index_bars WHERE observation_date IS NOT NULL GROUP BY index_id, observation_date HAVING count(*) > 1
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'stock_bars' AS table_name, id AS row_id, 'stock' AS missing, stock_id AS missing_id FROM stock_bars
WHERE stock_id NOT IN (SELECT id FROM stocks)
UNION ALL
SELECT 'index_bars', id, 'index', index_id FROM index_bars WHERE index_id NOT IN (SELECT id FROM stock_indexes)
UNION ALL
SELECT 'memberships', id, 'stock', stock_id FROM memberships WHERE stock_id NOT IN (SELECT id FROM stocks)
UNION ALL
SELECT 'memberships', id, 'index', index_id FROM memberships WHERE index_id NOT IN (SELECT id FROM stock_indexes)
"""

REPEATED_SYMBOLS_SQL = """
SELECT marketsymbol, count(*) AS rows, list(id ORDER BY id) AS ids,
       coalesce(list(id ORDER BY id) FILTER (WHERE NOT inactive), []) AS active_ids, max(id) AS chosen_id
FROM stocks GROUP BY marketsymbol HAVING count(*) >= 2
"""

SNAPSHOT_DRIFT_SQL = f"""
WITH b AS {dedup_bars("AND close_price IS NOT NULL")},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY observation_date DESC) AS k FROM b) WHERE k = 1)
SELECT s.id, s.current_price, l.close_price AS latest_close, l.observation_date AS latest_date
FROM stocks s JOIN l ON l.stock_id = s.id
WHERE s.current_price IS NULL OR s.current_price <> l.close_price
"""

STALE_MEMBERS_SQL = """
WITH pairs AS (
  SELECT DISTINCT m.index_id, m.stock_id FROM memberships m
  JOIN stock_indexes i ON i.id = m.index_id AND NOT i.inactive
  JOIN stocks s ON s.id = m.stock_id AND NOT s.inactive
),
last AS (SELECT stock_id, max(observation_date) AS d FROM stock_bars
         WHERE observation_date IS NOT NULL AND observation_date <= DATE '2024-12-13' GROUP BY stock_id)
SELECT p.index_id, p.stock_id, last.d AS last_bar_date, CAST(DATE '2024-12-13' - last.d AS INTEGER) AS days_stale
FROM pairs p LEFT JOIN last ON last.stock_id = p.stock_id
WHERE p.stock_id NOT IN (SELECT stock_id FROM stock_bars WHERE observation_date = DATE '2024-12-13')
"""

BAR_QUALITY_CHECK_SQL = """
SELECT id, stock_id, observation_date, rules FROM (
  SELECT id, stock_id, observation_date, list_filter([
    CASE WHEN observation_date IS NULL THEN 'null_date' END,
    CASE WHEN open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL THEN 'null_price' END,
    CASE WHEN volume IS NULL THEN 'null_volume' END,
    CASE WHEN open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 THEN 'nonpositive_price' END,
    CASE WHEN low_price > high_price THEN 'low_above_high' END,
    CASE WHEN open_price < low_price OR open_price > high_price THEN 'open_outside_range' END,
    CASE WHEN close_price < low_price OR close_price > high_price THEN 'close_outside_range' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END,
    CASE WHEN stock_id NOT IN (SELECT id FROM stocks) THEN 'unknown_stock' END
  ], lambda x: x IS NOT NULL) AS rules
  FROM stock_bars
) WHERE len(rules) > 0
"""

BARS_FROM_RECORDS_SQL = f"""
SELECT *, observation_date IS NOT NULL AND volume IS NOT NULL AND open_price IS NOT NULL AND high_price IS NOT NULL
          AND low_price IS NOT NULL AND close_price IS NOT NULL AS valid
FROM (
  SELECT {trim_sql('marketsymbol')} AS marketsymbol, {day_sql('observation_date')} AS observation_date,
         {volume_sql('volume')} AS volume, {price_sql('open_price')} AS open_price, {price_sql('high_price')} AS high_price,
         {price_sql('low_price')} AS low_price, {price_sql('close_price')} AS close_price, received_at
  FROM bar_records
)
"""

LATEST_PER_KEY_SQL = f"""
SELECT marketsymbol, observation_date, open_price, high_price, low_price, close_price, volume, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY marketsymbol, observation_date
                               ORDER BY received_at DESC, close_price DESC, volume DESC, open_price DESC,
                                        high_price DESC, low_price DESC) AS rn
  FROM ({BARS_FROM_RECORDS_SQL}) WHERE valid
) WHERE rn = 1
"""

RESOLVE_STOCK_KEY_SQL = f"""
SELECT s.id AS stock_id, r.observation_date, r.open_price, r.high_price, r.low_price, r.close_price, r.volume, r.received_at
FROM ({BARS_FROM_RECORDS_SQL}) r JOIN stocks s ON s.marketsymbol = r.marketsymbol AND NOT s.inactive
WHERE r.valid
"""

_ACTIVE_KEYS = "(SELECT marketsymbol, max(id) AS stock_id FROM stocks WHERE NOT inactive GROUP BY marketsymbol)"

FEED_WINNERS_SQL = f"""
SELECT k.stock_id, w.observation_date, w.open_price, w.high_price, w.low_price, w.close_price, w.volume
FROM ({LATEST_PER_KEY_SQL}) w JOIN {_ACTIVE_KEYS} k ON k.marketsymbol = w.marketsymbol
"""

FEED_BAR_LOAD_SQL = f"""
SELECT * FROM ({FEED_WINNERS_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM stock_bars b WHERE b.stock_id = f.stock_id AND b.observation_date = f.observation_date)
"""

FEED_REJECT_REPORT_SQL = f"""
SELECT {utc_date_sql('received_at')} AS received_date,
       CASE WHEN marketsymbol NOT IN (SELECT marketsymbol FROM stocks WHERE NOT inactive) THEN 'unknown_symbol'
            WHEN observation_date IS NULL THEN 'bad_date'
            WHEN NOT valid THEN 'bad_value' ELSE 'ok' END AS reason,
       count(*) AS records
FROM ({BARS_FROM_RECORDS_SQL}) GROUP BY ALL
"""

_STORED_LATEST = """
(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, observation_date ORDER BY id DESC) AS rn
                FROM stock_bars WHERE observation_date IS NOT NULL) WHERE rn = 1)
"""

LATE_RECORD_DETECT_SQL = f"""
WITH f AS ({FEED_WINNERS_SQL}),
ls AS (SELECT stock_id, max(observation_date) AS latest_stored FROM stock_bars WHERE observation_date IS NOT NULL GROUP BY stock_id)
SELECT f.stock_id, min(f.observation_date) AS recompute_from, count(*) AS late_bars
FROM f JOIN ls ON ls.stock_id = f.stock_id
LEFT JOIN {_STORED_LATEST} s ON s.stock_id = f.stock_id AND s.observation_date = f.observation_date
WHERE f.observation_date < ls.latest_stored
  AND (s.id IS NULL OR f.open_price IS DISTINCT FROM s.open_price OR f.high_price IS DISTINCT FROM s.high_price
       OR f.low_price IS DISTINCT FROM s.low_price OR f.close_price IS DISTINCT FROM s.close_price
       OR f.volume IS DISTINCT FROM s.volume)
GROUP BY f.stock_id
"""

FEED_HISTORY_MISMATCH_SQL = f"""
SELECT * FROM (
  SELECT f.stock_id, f.observation_date, f.close_price AS feed_close_price, s.close_price AS stored_close_price,
         f.volume AS feed_volume, s.volume AS stored_volume,
         list_filter([
           CASE WHEN f.open_price IS DISTINCT FROM s.open_price THEN 'open_price' END,
           CASE WHEN f.high_price IS DISTINCT FROM s.high_price THEN 'high_price' END,
           CASE WHEN f.low_price IS DISTINCT FROM s.low_price THEN 'low_price' END,
           CASE WHEN f.close_price IS DISTINCT FROM s.close_price THEN 'close_price' END,
           CASE WHEN f.volume IS DISTINCT FROM s.volume THEN 'volume' END], lambda x: x IS NOT NULL) AS fields
  FROM ({FEED_WINNERS_SQL}) f JOIN {_STORED_LATEST} s ON s.stock_id = f.stock_id AND s.observation_date = f.observation_date
) WHERE len(fields) > 0
"""

WATCHLIST_RECONCILE_SQL = """
WITH w AS (
  SELECT list_name, regexp_replace(line, '[\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x{85}\\p{Z}]+$', '') AS marketsymbol FROM watchlist_lines
),
g AS (SELECT list_name, marketsymbol, count(*) AS lines FROM w WHERE marketsymbol <> '' GROUP BY ALL),
c AS (SELECT marketsymbol, max(id) FILTER (WHERE NOT inactive) AS a, max(id) FILTER (WHERE inactive) AS i FROM stocks GROUP BY ALL)
SELECT g.list_name, g.marketsymbol,
       CASE WHEN c.a IS NOT NULL THEN 'active' WHEN c.i IS NOT NULL THEN 'inactive' ELSE 'unknown' END AS status,
       coalesce(c.a, c.i) AS stock_id, g.lines
FROM g LEFT JOIN c ON c.marketsymbol = g.marketsymbol
"""

LOOKUP_STOCK_KEY_ALL_SQL = """
SELECT d.marketsymbol, max(s.id) AS stock_id
FROM (SELECT DISTINCT marketsymbol FROM quote_documents) d JOIN stocks s ON s.marketsymbol = d.marketsymbol
GROUP BY d.marketsymbol
"""


INDEX_MEMBER_WEIGHTS_SQL = f"""
WITH b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY observation_date DESC, id DESC) AS rn
    FROM stock_bars WHERE observation_date IS NOT NULL AND observation_date <= DATE '2024-12-13'
      AND close_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
  ) WHERE rn = 1
),
caps AS (
  SELECT s.id AS stock_id, {cap_sql('b.close_price', 's.shares_outstanding')} AS c
  FROM stocks s JOIN b ON b.stock_id = s.id WHERE NOT s.inactive AND s.shares_outstanding IS NOT NULL
),
pairs AS (
  SELECT DISTINCT m.index_id, m.stock_id FROM memberships m JOIN stock_indexes i ON i.id = m.index_id AND NOT i.inactive
),
pts AS (
  SELECT p.index_id, p.stock_id, CAST({points_sql('c')} AS BIGINT) AS close_points
  FROM pairs p JOIN caps ON caps.stock_id = p.stock_id
),
tot AS (SELECT index_id, CAST(sum(close_points) AS BIGINT) AS index_close FROM pts GROUP BY index_id)
SELECT pts.index_id, pts.stock_id, pts.close_points, tot.index_close,
       CASE WHEN tot.index_close <> 0 THEN pts.close_points / tot.index_close END AS weight
FROM pts JOIN tot USING (index_id)
"""

STOCK_BAR_GAPS_SQL = """
WITH cal AS (
  SELECT observation_date, row_number() OVER (ORDER BY observation_date) AS day_no
  FROM (SELECT DISTINCT observation_date FROM stock_bars WHERE observation_date IS NOT NULL)
),
b AS (
  SELECT DISTINCT stock_id, observation_date FROM stock_bars
  WHERE observation_date IS NOT NULL AND stock_id IN (SELECT id FROM stocks WHERE NOT inactive)
),
n AS (
  SELECT b.stock_id, b.observation_date, c.day_no,
         lead(b.observation_date) OVER w AS next_date, lead(c.day_no) OVER w AS next_no
  FROM b JOIN cal c USING (observation_date)
  WINDOW w AS (PARTITION BY b.stock_id ORDER BY b.observation_date)
)
SELECT stock_id, observation_date AS after_date, next_date AS before_date,
       CAST(next_no - day_no - 1 AS INTEGER) AS missing_days
FROM n WHERE next_no - day_no > 1
"""

# What each bar did, judged bar by bar, and the greatest moves by sorted lists.
INDEX_DAILY_REPORT_SQL = f"""
WITH b AS {dedup_bars("AND close_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL")},
p AS (
  SELECT b.*, {points_sql(cap_sql('b.close_price', 's.shares_outstanding'))} AS pts
  FROM b JOIN stocks s ON s.id = b.stock_id WHERE NOT s.inactive AND s.shares_outstanding IS NOT NULL
),
t AS (
  SELECT *, sign(close_price - lag(close_price) OVER o) AS direction, pts - coalesce(lag(pts) OVER o, 0) AS moved,
    NOT EXISTS (FROM b x WHERE x.stock_id = p.stock_id AND x.observation_date BETWEEN p.observation_date - 362 AND p.observation_date - 1
                AND x.high_price >= p.high_price) AS new_high,
    NOT EXISTS (FROM b x WHERE x.stock_id = p.stock_id AND x.observation_date BETWEEN p.observation_date - 362 AND p.observation_date - 1
                AND x.low_price <= p.low_price) AS new_low
  FROM p WINDOW o AS (PARTITION BY stock_id ORDER BY observation_date)
),
m AS (SELECT DISTINCT index_id, stock_id FROM memberships),
h AS ({INDEX_HISTORY_SQL})
SELECT h.index_id, h.observation_date, any_value(h.close_value) AS close_value, any_value(h.change_value) AS change_value,
  count(*) FILTER (direction > 0) AS advancers, count(*) FILTER (direction < 0) AS decliners,
  count(*) FILTER (direction = 0) AS unchanged, count(*) FILTER (new_high) AS new_highs, count(*) FILTER (new_low) AS new_lows,
  coalesce(sum(volume), 0) AS volume,
  (list(x.stock_id ORDER BY moved DESC, x.stock_id) FILTER (moved > 0 AND h.change_value IS NOT NULL))[1] AS top_stock_id,
  (list(x.stock_id ORDER BY moved, x.stock_id) FILTER (moved < 0 AND h.change_value IS NOT NULL))[1] AS bottom_stock_id
FROM h LEFT JOIN (SELECT m.index_id, t.* FROM m JOIN t USING (stock_id)) x
  ON x.index_id = h.index_id AND x.observation_date = h.observation_date
GROUP BY h.index_id, h.observation_date
"""

# Every member on every day it was one, with its latest bar and share count by as-of joins.
INDEX_HISTORY_IN_FORCE_SQL = f"""
WITH days AS (SELECT DISTINCT observation_date AS d FROM stock_bars WHERE observation_date IS NOT NULL),
b AS {dedup_bars("AND close_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL")},
counts AS (
  SELECT stock_id, effective_date, arg_max(shares_outstanding, id) AS shares
  FROM share_counts WHERE shares_outstanding IS NOT NULL GROUP BY stock_id, effective_date
),
members AS (
  SELECT DISTINCT p.index_id, p.stock_id, days.d
  FROM membership_periods p JOIN stock_indexes i ON i.id = p.index_id AND NOT i.inactive
  JOIN days ON days.d >= p.valid_from AND (p.valid_to IS NULL OR days.d < p.valid_to)
),
priced AS (
  SELECT m.*, b.close_price, b.high_price, b.low_price
  FROM members m ASOF JOIN b ON b.stock_id = m.stock_id AND b.observation_date <= m.d
),
valued AS (SELECT p.*, c.shares FROM priced p ASOF JOIN counts c ON c.stock_id = p.stock_id AND c.effective_date <= p.d),
index_rows AS (SELECT index_id, d, lag(d) OVER (PARTITION BY index_id ORDER BY d) AS before FROM (SELECT DISTINCT index_id, d FROM valued)),
dated AS (SELECT v.*, coalesce(r.before, DATE '0001-01-01') AS before FROM valued v JOIN index_rows r ON r.index_id = v.index_id AND r.d = v.d),
compared AS (
  SELECT v.*, coalesce(b.close_price, v.close_price) AS old_close
  FROM dated v ASOF LEFT JOIN b ON b.stock_id = v.stock_id AND b.observation_date <= v.before
),
sums AS (
  SELECT index_id, d AS observation_date, sum({points_sql(cap_sql('close_price', 'shares'))}) AS c,
    sum({points_sql(cap_sql('high_price', 'shares'))}) AS h, sum({points_sql(cap_sql('low_price', 'shares'))}) AS l,
    sum({points_sql(cap_sql('old_close', 'shares'))}) AS old
  FROM compared GROUP BY index_id, d
)
SELECT index_id, observation_date, CAST(lag(c) OVER o AS DECIMAL(20,2)) AS open_value, CAST(h AS DECIMAL(20,2)) AS high_value,
  CAST(l AS DECIMAL(20,2)) AS low_value, CAST(c AS DECIMAL(20,2)) AS close_value,
  CAST(old - lag(c) OVER o AS DECIMAL(20,2)) AS composition_change,
  CAST(CASE WHEN lag(c) OVER o IS NOT NULL THEN c - old END AS DECIMAL(20,2)) AS price_change
FROM sums WINDOW o AS (PARTITION BY index_id ORDER BY observation_date)
"""
