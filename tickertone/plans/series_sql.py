"""DuckDB statements of what the price series jobs compute, used to test them."""

from tickertone.plans.market_sql import EOD_CTE, MEMBERS_CTE, day_month_year_sql
from tickertone.plans.posts_sql import DECODED_POSTS_CTE, MENTIONS_CTE, SCORED_CTE, local_date_sql
from tickertone.plans.quotes_sql import CURATED_CTE

PRICE_IMPACT_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + MENTIONS_CTE + "," + CURATED_CTE + r""",
priced AS (SELECT * FROM quotes WHERE last_price IS NOT NULL),
around AS (
  SELECT m."partition", m."offset", m.symbol, m.ts, m.polarity,
    arg_max(q.last_price, (q.quote_ts, q.row_index, q.last_price)) FILTER (WHERE q.quote_ts <= m.ts) AS price_before,
    arg_max(q.last_price, (q.quote_ts, q.row_index, q.last_price))
      FILTER (WHERE q.quote_ts > m.ts AND q.quote_ts <= m.ts + INTERVAL 15 MINUTE) AS price_after
  FROM mentions m LEFT JOIN priced q ON q.symbol = m.symbol AND q.trade_date = """ + local_date_sql("m.ts") + r"""
  GROUP BY ALL
)
SELECT *, CASE WHEN price_before <> 0 THEN price_after / price_before - 1 END AS price_return FROM around"""

TIME_RE = "'^([0-9]{2}-[A-Za-z]{3}-[0-9]{4}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$'"


def _time_part(place: int) -> str:
    return f"CAST(regexp_extract(lastUpdateTime, {TIME_RE}, {place}) AS INTEGER)"


MINUTE_SERIES_SQL = "WITH " + CURATED_CTE.replace("row_index,\n", """row_index,
    CASE WHEN regexp_matches(lastUpdateTime, """ + TIME_RE + """) THEN to_timestamp(
      (""" + day_month_year_sql(f"regexp_extract(lastUpdateTime, {TIME_RE}, 1)") + """ - DATE '1970-01-01') * 86400
      + """ + _time_part(2) + " * 3600 + " + _time_part(3) + " * 60 + " + _time_part(4) + """ - 19800) END AS updated_at,
""", 1) + r""",
spans AS (SELECT symbol, trade_date, min(quote_ts) AS a, max(quote_ts) AS b FROM quotes GROUP BY ALL),
spine AS (SELECT symbol, trade_date, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute_ts FROM spans),
newest AS (
  SELECT s.symbol, s.minute_ts, s.trade_date,
    max((q.updated_at, q.quote_ts, q.row_index, q.last_price))
      FILTER (WHERE q.last_price IS NOT NULL AND q.updated_at IS NOT NULL) AS best,
    count(*) FILTER (WHERE q.quote_ts = s.minute_ts) AS n_snapshots
  FROM spine s JOIN quotes q ON q.symbol = s.symbol AND q.trade_date = s.trade_date AND q.quote_ts <= s.minute_ts
  GROUP BY ALL
)
SELECT symbol, minute_ts, trade_date, best[4] AS last_price, best[1] AS updated_at, n_snapshots FROM newest"""

CORRELATIONS_SQL = "WITH " + EOD_CTE + MEMBERS_CTE + r""",
returns AS (
  SELECT universe, symbol, trade_date, "close" / prev_close - 1 AS ret
  FROM changes JOIN members USING (symbol) WHERE "close" IS NOT NULL AND prev_close <> 0
)
SELECT universe, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
  CASE WHEN count(*) >= 3 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation
FROM returns a JOIN returns b USING (universe, trade_date) WHERE a.symbol < b.symbol GROUP BY ALL"""
