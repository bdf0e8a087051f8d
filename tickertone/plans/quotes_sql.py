"""DuckDB statements of what the quote jobs compute, used to test them."""

from tickertone.plans.posts_sql import minute_start_sql

NUMBER_RE = r"^-?[0-9,]*[0-9][0-9,]*(\.[0-9]+)?$"


def number_sql(c: str) -> str:
    """Comma-group number rule: the number, or null for any other text."""
    return (f"CASE WHEN regexp_matches({c}, '{NUMBER_RE}') "
            f"THEN TRY_CAST(replace({c}, ',', '') AS DOUBLE) END")


PATH_RE = r"([0-9]{4})_([0-9]{2})_([0-9]{2})/stock_data_([0-9]{1,2})_([0-9]{1,2})\.csv$"

CURATED_CTE = r"""
parts AS (
  SELECT *,
    TRY_CAST(regexp_extract(file_path, '""" + PATH_RE + r"""', 1) || '-' ||
             regexp_extract(file_path, '""" + PATH_RE + r"""', 2) || '-' ||
             regexp_extract(file_path, '""" + PATH_RE + r"""', 3) AS DATE) AS d,
    TRY_CAST(regexp_extract(file_path, '""" + PATH_RE + r"""', 4) AS INTEGER) AS h,
    TRY_CAST(regexp_extract(file_path, '""" + PATH_RE + r"""', 5) AS INTEGER) AS m
  FROM quote_snapshots
),
quotes AS (
  SELECT replace(symbol, '&amp;', '&') AS symbol, companyName AS company_name,
    to_timestamp((d - DATE '1970-01-01') * 86400 + h * 3600 + m * 60 - 19800) AS quote_ts,
    d AS trade_date, h AS hour, m AS minute, row_index,
    """ + number_sql("lastPrice") + r""" AS last_price,
    """ + number_sql('"open"') + r""" AS "open",
    """ + number_sql("dayHigh") + r""" AS day_high,
    """ + number_sql("dayLow") + r""" AS day_low,
    """ + number_sql("closePrice") + r""" AS close_price
  FROM parts
)"""

CURATED_QUOTES_SQL = "WITH " + CURATED_CTE + "\nSELECT * FROM quotes"

HOURLY_ROLLUP_SQL = "WITH " + CURATED_CTE + r"""
SELECT symbol, trade_date, hour, max(day_high) AS high, min(day_low) AS low,
  sum(last_price::DECIMAL(30, 8))::DOUBLE / count(last_price) AS avg_price
FROM quotes GROUP BY symbol, trade_date, hour"""

ZERO_FILLED_ROLLUP_SQL = "WITH " + CURATED_CTE + r"""
SELECT symbol, trade_date, hour, max(coalesce(day_high, 0)) AS high, min(coalesce(day_low, 0)) AS low,
  sum(coalesce(last_price, 0)::DECIMAL(30, 8))::DOUBLE / count(*) AS avg_price
FROM quotes GROUP BY symbol, trade_date, hour"""

RUNNING_RANGE_SQL = "WITH " + CURATED_CTE + r"""
SELECT symbol, quote_ts, row_index, trade_date, last_price,
  first(last_price IGNORE NULLS) OVER w AS run_open,
  max(last_price) OVER w AS run_high, min(last_price) OVER w AS run_low
FROM quotes
WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY quote_ts, row_index
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

CANDLES_SQL = "WITH " + CURATED_CTE + r"""
SELECT symbol, to_timestamp(floor(epoch(quote_ts) / 300) * 300) AS bar_start,
  arg_min(last_price, (quote_ts, row_index)) FILTER (WHERE last_price IS NOT NULL) AS "open",
  max(last_price) AS high, min(last_price) AS low,
  arg_max(last_price, (quote_ts, row_index)) FILTER (WHERE last_price IS NOT NULL) AS "close",
  count(*) AS n_snapshots
FROM quotes GROUP BY ALL"""

RECENT_QUOTES_SQL = "WITH " + CURATED_CTE + r"""
SELECT * FROM quotes
WHERE quote_ts > (SELECT max(quote_ts) FROM quotes) - INTERVAL 10 MINUTE
  AND quote_ts <= (SELECT max(quote_ts) FROM quotes)"""

PREVIOUS_HOUR_SQL = "WITH " + CURATED_CTE + r""",
bound AS (
  SELECT to_timestamp(floor((epoch(max(quote_ts)) + 3600 + 19800) / 3600) * 3600 - 19800) AS h
  FROM quotes
)
SELECT q.* FROM quotes q, bound
WHERE q.quote_ts >= bound.h - INTERVAL 1 HOUR AND q.quote_ts < bound.h"""

UNPIVOT_PRICES_SQL = "WITH " + CURATED_CTE + r"""
SELECT symbol, quote_ts, row_index, field, value FROM (
  SELECT symbol, quote_ts, row_index, 'open' AS field, "open" AS value FROM quotes
  UNION ALL SELECT symbol, quote_ts, row_index, 'day_high', day_high FROM quotes
  UNION ALL SELECT symbol, quote_ts, row_index, 'day_low', day_low FROM quotes
  UNION ALL SELECT symbol, quote_ts, row_index, 'last_price', last_price FROM quotes
  UNION ALL SELECT symbol, quote_ts, row_index, 'close_price', close_price FROM quotes)"""

WATCHLIST_QUOTES_SQL = "WITH " + CURATED_CTE + r"""
SELECT * FROM quotes q
WHERE symbol IN (SELECT trim(replace(company_name, '&amp;', '&')) FROM watchlist)
  AND upper(symbol) IN (SELECT symbol FROM securities WHERE symbol IS DISTINCT FROM 'SYMBOL')"""

QUOTE_PAGES_SQL = r"""
WITH pages AS (
  SELECT source_path, fetched_at,
    regexp_extract(body, '(?s)<div[^>]*id="responseDiv"[^>]*>(.*?)</div>', 1) AS j
  FROM market_feeds WHERE feed = 'quote_page'
),
firsts AS (
  SELECT source_path, fetched_at, json_extract(j, '$.data[0]') AS q
  FROM pages WHERE json_valid(j) AND j <> ''
)
SELECT source_path, fetched_at,
  json_extract_string(q, '$.symbol') AS symbol,
  json_extract_string(q, '$.companyName') AS company_name,
  """ + number_sql("json_extract_string(q, '$.lastPrice')") + r""" AS last_price,
  """ + number_sql("json_extract_string(q, '$.open')") + r""" AS "open",
  """ + number_sql("json_extract_string(q, '$.dayHigh')") + r""" AS day_high,
  """ + number_sql("json_extract_string(q, '$.dayLow')") + r""" AS day_low,
  """ + number_sql("json_extract_string(q, '$.previousClose')") + r""" AS previous_close
FROM firsts WHERE q IS NOT NULL AND json_type(q) = 'OBJECT'"""

MINUTE_PRICES_CTE = r""",
minute_prices AS (
  SELECT symbol, minute_ts, last_price, day_high, day_low FROM (
    SELECT *, """ + minute_start_sql("quote_ts") + r""" AS minute_ts,
      row_number() OVER (PARTITION BY symbol, """ + minute_start_sql("quote_ts") + r"""
                         ORDER BY quote_ts DESC, row_index DESC) AS rn
    FROM quotes) WHERE rn = 1
)"""

PRICE_QUANTILE_GROUPS_SQL = "WITH " + CURATED_CTE + r"""
SELECT symbol, trade_date, count(last_price) AS n_prices FROM quotes
WHERE last_price IS NOT NULL GROUP BY ALL"""


QUOTE_LOOKUP_SQL = "WITH " + CURATED_CTE + r"""
SELECT * FROM quotes WHERE symbol = 'VAYU'
  AND quote_ts = (SELECT max(quote_ts) FROM quotes WHERE symbol = 'VAYU')"""

HISTORY_APPEND_SQL = "WITH " + CURATED_CTE + r""",
pages AS (""" + QUOTE_PAGES_SQL + r""")
SELECT 'file' AS route, symbol, company_name, quote_ts, NULL::TIMESTAMPTZ AS fetched_at, last_price,
  "open", day_high, day_low, close_price, NULL::DOUBLE AS previous_close FROM quotes
UNION ALL
SELECT 'page', symbol, company_name, NULL::TIMESTAMPTZ, fetched_at, last_price, "open", day_high,
  day_low, NULL::DOUBLE, previous_close FROM pages"""
