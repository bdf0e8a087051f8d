"""DuckDB statements of what the briefs, the backtest and the price check compute, used to test them."""

from tickertone.plans.market_sql import EOD_CTE
from tickertone.plans.posts_sql import DECODED_POSTS_CTE, MENTIONS_CTE, SCORED_CTE, local_date_sql
from tickertone.plans.quotes_sql import CURATED_CTE

DAILY_BRIEF_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + MENTIONS_CTE + "," + EOD_CTE + r""",
dated AS (SELECT m.*, t.t, """ + local_date_sql("m.ts") + r""" AS trade_date FROM mentions m JOIN toks t USING ("partition", "offset")),
days AS (SELECT symbol, trade_date, count(*) AS p, avg(polarity::VARCHAR::DECIMAL(38, 18))::DOUBLE AS mean_polarity FROM dated GROUP BY ALL),
words AS (
  SELECT symbol, trade_date, word, count(*) AS n
  FROM (SELECT symbol, trade_date, unnest(list_distinct(t)) AS word FROM dated) GROUP BY ALL
),
past AS (
  SELECT d.symbol, d.trade_date, d.p, sum(e.p) AS p_past
  FROM days d JOIN days e ON e.symbol = d.symbol AND e.trade_date BETWEEN d.trade_date - 30 AND d.trade_date GROUP BY ALL
),
shares AS (
  SELECT w.symbol, w.trade_date, w.word, w.n, sum(v.n) AS n_past
  FROM words w JOIN words v ON v.symbol = w.symbol AND v.word = w.word AND v.trade_date BETWEEN w.trade_date - 30 AND w.trade_date
  GROUP BY ALL
),
scored_words AS (
  SELECT symbol, trade_date, word, round(n * ln((n / p) / (n_past / p_past)), 9) AS score
  FROM shares JOIN past USING (symbol, trade_date) WHERE n * p_past > n_past * p
),
best AS (
  SELECT symbol, trade_date, list(word ORDER BY score DESC, word) AS keywords FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY score DESC, word) AS place FROM scored_words)
  WHERE place <= 10 GROUP BY ALL
),
tracked AS (SELECT * FROM changes WHERE symbol IN (SELECT symbol FROM symbols) AND trade_date IS NOT NULL)
SELECT symbol, trade_date, "close", pct_change, coalesce(p, 0) AS n_posts, mean_polarity, coalesce(keywords, []) AS keywords
FROM tracked FULL JOIN days USING (symbol, trade_date) LEFT JOIN best USING (symbol, trade_date)"""

BACKTEST_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + MENTIONS_CTE + "," + EOD_CTE + r""",
priced AS (SELECT symbol, trade_date, "close" / "open" - 1 AS rise FROM eq WHERE "open" > 0 AND "close" IS NOT NULL),
calendar AS (SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS previous FROM (SELECT DISTINCT trade_date FROM priced)),
bounds AS (
  SELECT trade_date, to_timestamp((previous - DATE '1970-01-01') * 86400 + 32400 - 19800) AS a,
    to_timestamp((trade_date - DATE '1970-01-01') * 86400 + 32400 - 19800) AS b FROM calendar
),
moods AS (
  SELECT symbol, trade_date, avg(polarity) AS mood FROM mentions JOIN bounds ON ts >= a AND ts < b GROUP BY ALL
),
held AS (
  SELECT trade_date, count(*) FILTER (WHERE mood > 0) AS n_long, count(*) FILTER (WHERE mood < 0) AS n_short,
    avg(CASE WHEN mood > 0 THEN rise ELSE -rise END) AS day_return
  FROM moods JOIN priced USING (symbol, trade_date) WHERE abs(mood) > 1e-9 GROUP BY ALL
)
SELECT trade_date, coalesce(n_long, 0) AS n_long, coalesce(n_short, 0) AS n_short, coalesce(day_return, 0) AS day_return,
  product(1 + coalesce(day_return, 0)) OVER (ORDER BY trade_date) AS growth
FROM calendar LEFT JOIN held USING (trade_date) WHERE trade_date >= (SELECT min(trade_date) FROM held)"""

RECONCILIATION_SQL = "WITH " + CURATED_CTE + "," + EOD_CTE + r""",
landed AS (
  SELECT symbol, trade_date,
    arg_max("open", (quote_ts, row_index, "open")) FILTER (WHERE "open" IS NOT NULL) AS landed_open,
    max(day_high) AS landed_high, min(day_low) AS landed_low,
    arg_max(last_price, (quote_ts, row_index, last_price)) FILTER (WHERE last_price IS NOT NULL) AS landed_last, true AS here
  FROM quotes WHERE trade_date IS NOT NULL GROUP BY ALL
),
official AS (
  SELECT symbol, trade_date, "open" AS official_open, high AS official_high, low AS official_low, "last" AS official_last, true AS there
  FROM eq WHERE symbol IN (SELECT symbol FROM landed) AND trade_date IN (SELECT trade_date FROM landed)
)
SELECT symbol, trade_date,
  CASE WHEN here IS NULL THEN 'no_quotes' WHEN there IS NULL THEN 'no_eod'
    WHEN greatest(abs(landed_open - official_open), abs(landed_high - official_high), abs(landed_low - official_low),
                  abs(landed_last - official_last)) > 0.005 THEN 'differs' ELSE 'agrees' END AS status,
  landed_open, landed_high, landed_low, landed_last, official_open, official_high, official_low, official_last
FROM landed FULL JOIN official USING (symbol, trade_date)"""
