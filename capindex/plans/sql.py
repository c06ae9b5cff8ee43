"""Reference SQL (DuckDB) for the loads, refreshes and maintenance jobs.

The loads return the bars they append, without the ids the store assigns,
so the SQL states those bars. Refresh SQL states the refreshed rows.
"""

from capindex.functions.sql import cap_sql, change_sql, points_sql
from capindex.operators.sql import INDEX_HISTORY_SQL, LATEST_PER_KEY_SQL, STOCK_METRICS_AS_OF_SQL, dedup_bars
from capindex.sources.sql import (
    ATTACH_SHARES_OUTSTANDING_SQL,
    DAILY_QUOTE_EXTRACT_SQL,
    daily_quote_extract_sql,
    QUOTE_HISTORY_EXPLODE_SQL,
    WATCHLIST_SCAN_SQL,
)

_ACTIVE_KEYS = "(SELECT marketsymbol, max(id) AS stock_id FROM stocks WHERE NOT inactive GROUP BY marketsymbol)"
_ALL_KEYS = "(SELECT marketsymbol, max(id) AS stock_id FROM stocks GROUP BY marketsymbol)"
_NOT_STORED = """NOT EXISTS (SELECT 1 FROM stock_bars b WHERE b.stock_id = x.stock_id
                                                 AND b.observation_date = x.observation_date)"""

DOCUMENT_BAR_LOAD_SQL = f"""
WITH a AS (
  SELECT k.stock_id, d.* FROM ({DAILY_QUOTE_EXTRACT_SQL}) d JOIN {_ACTIVE_KEYS} k ON k.marketsymbol = d.marketsymbol
  WHERE d.reason IS NULL
),
x AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, observation_date
                                              ORDER BY fetched_at DESC, close_price DESC, volume DESC) AS rn FROM a)
  WHERE rn = 1
)
SELECT stock_id, observation_date, open_price, high_price, low_price, close_price, volume FROM x WHERE {_NOT_STORED}
"""

QUOTE_HISTORY_IMPORT_SQL = f"""
WITH a AS (
  SELECT k.stock_id, e.* FROM ({QUOTE_HISTORY_EXPLODE_SQL}) e JOIN {_ALL_KEYS} k ON k.marketsymbol = e.marketsymbol
  WHERE e.observation_date IS NOT NULL AND e.open_price IS NOT NULL AND e.high_price IS NOT NULL
    AND e.low_price IS NOT NULL AND e.close_price IS NOT NULL AND e.volume IS NOT NULL
),
x AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, observation_date
                                              ORDER BY fetched_at DESC, close_price DESC, volume DESC) AS rn FROM a)
  WHERE rn = 1
)
SELECT stock_id, observation_date, open_price, high_price, low_price, close_price, volume FROM x WHERE {_NOT_STORED}
"""

SOURCE_BAR_UNION_SQL = f"""
SELECT 'feed' AS source, marketsymbol, observation_date, open_price, high_price, low_price, close_price, volume,
       received_at AS seen_at
FROM ({LATEST_PER_KEY_SQL})
UNION ALL
SELECT 'document', marketsymbol, observation_date, open_price, high_price, low_price, close_price, volume, fetched_at
FROM ({QUOTE_HISTORY_EXPLODE_SQL})
WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
  AND volume IS NOT NULL
"""

CLOSE_PRICE_EXPORT_SQL = f"""
WITH w AS (SELECT DISTINCT list_name, marketsymbol FROM ({WATCHLIST_SCAN_SQL}) WHERE marketsymbol <> ''),
d AS (
  SELECT marketsymbol, fetched_at, close_price FROM ({daily_quote_extract_sql("DATE '2024-12-13'")})
  WHERE reason IS NULL
),
best AS (SELECT marketsymbol, arg_max(close_price, fetched_at) AS close_price FROM d GROUP BY marketsymbol)
SELECT w.list_name, w.marketsymbol, DATE '2024-12-13' AS observation_date,
       CAST(round_even(b.close_price, 2) AS DECIMAL(14,2)) AS close_price
FROM w JOIN best b ON b.marketsymbol = w.marketsymbol
"""

CONFORM_LEGACY_SCHEMA_SQL = """
SELECT id, CAST(open_price AS DECIMAL(14,4)) AS open_price, CAST(high_price AS DECIMAL(14,4)) AS high_price,
       CAST(low_price AS DECIMAL(14,4)) AS low_price, CAST(close_price AS DECIMAL(14,4)) AS close_price,
       CAST(volume AS BIGINT) AS volume, stock_id_id AS stock_id, CAST(observation_date AS DATE) AS observation_date
FROM legacy_observations
"""

CASCADE_DELETE_SQL = """
WITH ds AS (SELECT id FROM stocks WHERE inactive), di AS (SELECT id FROM stock_indexes WHERE inactive)
SELECT 'stocks' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE id IN (SELECT id FROM ds)) AS rows_deleted,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM ds)) AS rows_after FROM stocks
UNION ALL
SELECT 'stock_indexes', count(*), count(*) FILTER (WHERE id IN (SELECT id FROM di)),
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM di)) FROM stock_indexes
UNION ALL
SELECT 'stock_bars', count(*), count(*) FILTER (WHERE stock_id IN (SELECT id FROM ds)),
       count(*) FILTER (WHERE stock_id NOT IN (SELECT id FROM ds)) FROM stock_bars
UNION ALL
SELECT 'index_bars', count(*), count(*) FILTER (WHERE index_id IN (SELECT id FROM di)),
       count(*) FILTER (WHERE index_id NOT IN (SELECT id FROM di)) FROM index_bars
UNION ALL
SELECT 'memberships', count(*),
       count(*) FILTER (WHERE stock_id IN (SELECT id FROM ds) OR index_id IN (SELECT id FROM di)),
       count(*) FILTER (WHERE NOT (stock_id IN (SELECT id FROM ds) OR index_id IN (SELECT id FROM di))) FROM memberships
"""

UPDATE_STOCK_SNAPSHOT_SQL = f"""
WITH u AS ({STOCK_METRICS_AS_OF_SQL})
SELECT s.id, s.market, s.symbol, s.marketsymbol, s.company,
       CASE WHEN u.id IS NULL THEN s.shares_outstanding ELSE s.shares_outstanding END AS shares_outstanding,
       CASE WHEN u.id IS NULL THEN s.current_price ELSE u.close_price END AS current_price,
       CASE WHEN u.id IS NULL THEN s.prior_close_price ELSE u.prior_close_price END AS prior_close_price,
       CASE WHEN u.id IS NULL THEN s.change_price ELSE u.change_price END AS change_price,
       CASE WHEN u.id IS NULL THEN s.high_price ELSE u.high_price END AS high_price,
       CASE WHEN u.id IS NULL THEN s.low_price ELSE u.low_price END AS low_price,
       CASE WHEN u.id IS NULL THEN s.high_price_52_weeks ELSE u.high_price_52_weeks END AS high_price_52_weeks,
       CASE WHEN u.id IS NULL THEN s.low_price_52_weeks ELSE u.low_price_52_weeks END AS low_price_52_weeks,
       CASE WHEN u.id IS NULL THEN s.market_cap ELSE u.market_cap END AS market_cap,
       CASE WHEN u.id IS NULL THEN s.high_market_cap ELSE u.high_market_cap END AS high_market_cap,
       CASE WHEN u.id IS NULL THEN s.low_market_cap ELSE u.low_market_cap END AS low_market_cap,
       s.logo, s.inactive
FROM stocks s LEFT JOIN u ON u.id = s.id
"""

UPDATE_INDEX_SNAPSHOT_SQL = f"""
WITH u AS (SELECT * FROM ({INDEX_HISTORY_SQL}) WHERE observation_date = DATE '2024-06-28')
SELECT i.id, i.name, i.short_name,
       CASE WHEN u.index_id IS NULL THEN i.current_value ELSE u.close_value END AS current_value,
       CASE WHEN u.index_id IS NULL THEN i.prior_close_value ELSE u.open_value END AS prior_close_value,
       CASE WHEN u.index_id IS NULL THEN i.change_value ELSE u.change_value END AS change_value,
       CASE WHEN u.index_id IS NULL THEN i.high_value ELSE u.high_value END AS high_value,
       CASE WHEN u.index_id IS NULL THEN i.low_value ELSE u.low_value END AS low_value,
       CASE WHEN u.index_id IS NULL THEN i.high_value_52_weeks ELSE u.high_value_52_weeks END AS high_value_52_weeks,
       CASE WHEN u.index_id IS NULL THEN i.low_value_52_weeks ELSE u.low_value_52_weeks END AS low_value_52_weeks,
       i.inactive
FROM stock_indexes i LEFT JOIN u ON u.index_id = i.id
"""

STOCK_REFRESH_SQL = f"""
WITH bar AS {dedup_bars("AND observation_date = DATE '2024-12-13'")},
rng AS (SELECT stock_id, max(high_price) AS hi, min(low_price) AS lo FROM stock_bars
        WHERE observation_date BETWEEN DATE '2024-12-13' - INTERVAL 362 DAY AND DATE '2024-12-13' GROUP BY stock_id),
sh AS ({ATTACH_SHARES_OUTSTANDING_SQL})
SELECT s.id, s.market, s.symbol, s.marketsymbol, s.company, sh.shares_outstanding,
       b.close_price AS current_price, s.current_price AS prior_close_price,
       {change_sql('b.close_price', 's.current_price')} AS change_price,
       b.high_price, b.low_price, rng.hi AS high_price_52_weeks, rng.lo AS low_price_52_weeks,
       {cap_sql('b.close_price', 'sh.shares_outstanding')} AS market_cap,
       {cap_sql('b.high_price', 'sh.shares_outstanding')} AS high_market_cap,
       {cap_sql('b.low_price', 'sh.shares_outstanding')} AS low_market_cap,
       s.logo, s.inactive
FROM stocks s JOIN bar b ON b.stock_id = s.id JOIN sh ON sh.id = s.id LEFT JOIN rng ON rng.stock_id = s.id
WHERE NOT s.inactive AND b.close_price IS NOT NULL AND b.high_price IS NOT NULL AND b.low_price IS NOT NULL
"""

INDEX_REFRESH_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT m.index_id, m.stock_id FROM memberships m
  JOIN stock_indexes i ON i.id = m.index_id AND NOT i.inactive
  JOIN stocks s ON s.id = m.stock_id AND NOT s.inactive
  WHERE s.market_cap IS NOT NULL AND s.high_market_cap IS NOT NULL AND s.low_market_cap IS NOT NULL
),
lv AS (
  SELECT p.index_id, CAST(sum({points_sql('s.market_cap')}) AS DECIMAL(20,2)) AS c,
         CAST(sum({points_sql('s.high_market_cap')}) AS DECIMAL(20,2)) AS h,
         CAST(sum({points_sql('s.low_market_cap')}) AS DECIMAL(20,2)) AS l
  FROM pairs p JOIN stocks s ON s.id = p.stock_id GROUP BY p.index_id
),
win AS (
  SELECT index_id, high_value AS h, low_value AS l FROM index_bars
  WHERE observation_date BETWEEN DATE '2024-12-16' - INTERVAL 362 DAY AND DATE '2024-12-16'
    AND observation_date <> DATE '2024-12-16'
  UNION ALL SELECT index_id, h, l FROM lv
),
rng AS (SELECT index_id, max(h) AS hi, min(l) AS lo FROM win GROUP BY index_id)
SELECT i.id, i.name, i.short_name, lv.c AS current_value, i.current_value AS prior_close_value,
       CAST(lv.c - i.current_value AS DECIMAL(20,2)) AS change_value, lv.h AS high_value, lv.l AS low_value,
       rng.hi AS high_value_52_weeks, rng.lo AS low_value_52_weeks, i.inactive
FROM stock_indexes i JOIN lv ON lv.index_id = i.id JOIN rng ON rng.index_id = i.id
WHERE NOT i.inactive
"""
