"""DuckDB statements of what the market, feed and dimension jobs compute."""

from tickertone.plans.quotes_sql import number_sql

MONTHS = "'JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC'"


def day_month_year_sql(c: str) -> str:
    """``dd-MMM-yyyy`` text, month name in any case, to a date; else null."""
    pat = r"'^([0-9]{2})-([A-Za-z]{3})-([0-9]{4})$'"
    mon = f"upper(regexp_extract({c}, {pat}, 2))"
    month_no = f"CASE WHEN (instr({MONTHS}, {mon}) - 1) % 3 = 0 THEN (instr({MONTHS}, {mon}) + 2) // 3 END"
    return (f"CASE WHEN regexp_matches({c}, {pat}) AND instr({MONTHS}, {mon}) > 0 THEN "
            f"try(make_date(CAST(regexp_extract({c}, {pat}, 3) AS INTEGER), {month_no}, "
            f"CAST(regexp_extract({c}, {pat}, 1) AS INTEGER))) END")


EOD_CTE = r"""
eod AS (
  SELECT symbol, series, """ + day_month_year_sql('"timestamp"') + r""" AS trade_date,
    "open", high, low, "close", "last", prevclose AS prev_close, tottrdqty AS volume,
    tottrdval AS traded_value, totaltrades AS total_trades, isin
  FROM (SELECT DISTINCT * FROM eod_rows)
),
eq AS (SELECT * FROM eod WHERE series = 'EQ'),
changes AS (
  SELECT symbol, trade_date, "close", prev_close,
    round_even(("close"::DECIMAL(24, 6) - prev_close::DECIMAL(24, 6)), 2)::DOUBLE AS change,
    CASE WHEN prev_close <> 0 THEN round_even(
      (("close"::DECIMAL(24, 6) - prev_close::DECIMAL(24, 6)) * 100)::DECIMAL(38, 10)
      / prev_close::DECIMAL(24, 6), 2)::DOUBLE END AS pct_change
  FROM (SELECT symbol, trade_date, "close",
          lag("close") OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM eq)
)"""

EOD_SQL = "WITH " + EOD_CTE + "\nSELECT * FROM eod"

PRICE_CHANGES_SQL = "WITH " + EOD_CTE + "\nSELECT * FROM changes"

YEAR_HIGHS_SQL = "WITH " + EOD_CTE + r"""
SELECT symbol, trade_date, high, prior_high FROM (
  SELECT symbol, trade_date, high, max(high) OVER (PARTITION BY symbol ORDER BY trade_date
    RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_high
  FROM eq) WHERE high > prior_high"""

YEAR_LOWS_SQL = "WITH " + EOD_CTE + r"""
SELECT symbol, trade_date, low, prior_low FROM (
  SELECT symbol, trade_date, low, min(low) OVER (PARTITION BY symbol ORDER BY trade_date
    RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS prior_low
  FROM eq) WHERE low < prior_low"""

MEMBERS_CTE = r""",
members AS (SELECT DISTINCT universe, upper(trim(symbol)) AS symbol FROM index_members)"""

TOP_GAINERS_SQL = "WITH " + EOD_CTE + MEMBERS_CTE + r"""
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, "close", prev_close, pct_change FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY pct_change DESC, symbol) AS rank
  FROM changes WHERE pct_change > 0
    AND symbol IN (SELECT symbol FROM members WHERE universe = 'MAIN 50'))
WHERE rank <= 10"""

TOP_LOSERS_SQL = "WITH " + EOD_CTE + MEMBERS_CTE + r"""
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, "close", prev_close, pct_change FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY pct_change ASC, symbol) AS rank
  FROM changes WHERE pct_change < 0
    AND symbol IN (SELECT symbol FROM members WHERE universe = 'MAIN 50'))
WHERE rank <= 10"""

BREADTH_SQL = "WITH " + EOD_CTE + MEMBERS_CTE + r"""
SELECT universe, trade_date, count(*) FILTER (WHERE change > 0) AS advances,
  count(*) FILTER (WHERE change < 0) AS declines, count(*) FILTER (WHERE change = 0) AS unchanged
FROM changes JOIN members USING (symbol) WHERE change IS NOT NULL GROUP BY ALL"""

MOST_ACTIVE_SQL = "WITH " + EOD_CTE + r"""
SELECT month, CAST(rank AS INTEGER) AS rank, symbol, traded_value FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY traded_value DESC, symbol) AS rank
  FROM (SELECT date_trunc('month', trade_date)::DATE AS month, symbol,
          sum(traded_value::DECIMAL(30, 6))::DOUBLE AS traded_value
        FROM eq WHERE traded_value IS NOT NULL GROUP BY ALL))
WHERE rank <= 10"""

TRADING_CALENDAR_SQL = "WITH " + EOD_CTE + r""",
bounds AS (SELECT min(trade_date) AS a, max(trade_date) AS b FROM eod),
every AS (
  SELECT d::DATE AS d, strftime(d, '%m%d') IN ('0126', '0501', '0815', '1002', '1225') AS is_holiday
  FROM (SELECT unnest(generate_series(a - INTERVAL 14 DAY, b::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM bounds)
),
flagged AS (SELECT *, isodow(d) < 6 AND NOT is_holiday AS open FROM every),
rolled AS (SELECT *, max(CASE WHEN open THEN d END) OVER (ORDER BY d) AS trading_day FROM flagged)
SELECT d AS calendar_date, is_holiday, open AS is_trading_day, trading_day,
  CASE WHEN open THEN 'cm' || upper(strftime(d, '%d%b%Y')) || 'bhav.csv' END AS file_name
FROM rolled WHERE d >= (SELECT r.trading_day FROM rolled r JOIN bounds ON r.d = a)"""

MISSING_DAYS_SQL = "WITH " + EOD_CTE + r""",
days AS (
  SELECT unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE AS d FROM eod
)
SELECT d AS trade_date, 'cm' || upper(strftime(d, '%d%b%Y')) || 'bhav.csv' AS file_name
FROM days
WHERE dayofweek(d) NOT IN (0, 6)
  AND NOT (month(d) * 100 + day(d)) IN (126, 501, 815, 1002, 1225)
  AND d NOT IN (SELECT trade_date FROM eod WHERE trade_date IS NOT NULL)"""


def feed_rows_cte(feeds: str, fields) -> str:
    """Parsable ``{"data": [...]}`` bodies of the named feeds, one row per element."""
    return (f"""
rows AS (
  SELECT feed, source_path, fetched_at, unnest(json_extract(body, '$.data[*]')) AS r
  FROM market_feeds
  WHERE feed IN ({feeds}) AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
)""")


def text_sql(field: str) -> str:
    return f"json_extract_string(r, '$.{field}')"


WATCH_BOARD_CTE = feed_rows_cte("'watch'", []) + r""",
board AS (
  SELECT source_path, fetched_at, """ + text_sql("symbol") + r""" AS symbol,
    """ + number_sql(text_sql("open")) + r""" AS "open",
    """ + number_sql(text_sql("high")) + r""" AS high,
    """ + number_sql(text_sql("low")) + r""" AS low,
    """ + number_sql(text_sql("ltP")) + r""" AS "last"
  FROM rows
)"""

WATCH_BOARD_SQL = "WITH " + WATCH_BOARD_CTE + "\nSELECT * FROM board"

WHOLE_RE = r"^-?[0-9,]*[0-9][0-9,]*(\.0+)?$"


def whole_sql(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{WHOLE_RE}') "
            f"THEN TRY_CAST(TRY_CAST(replace({c}, ',', '') AS DECIMAL(38, 6)) AS BIGINT) END")


BREADTH_FEED_SQL = "WITH " + feed_rows_cte("'breadth'", []) + r"""
SELECT source_path, fetched_at, """ + text_sql("indice") + r""" AS indice,
  """ + whole_sql(text_sql("advances")) + r""" AS advances,
  """ + whole_sql(text_sql("declines")) + r""" AS declines,
  """ + whole_sql(text_sql("unchanged")) + r""" AS unchanged
FROM rows"""

INDEX_FEED_CTE = feed_rows_cte("'indices'", []) + r""",
idx AS (
  SELECT source_path, fetched_at, """ + text_sql("name") + r""" AS name,
    """ + number_sql(text_sql("lastPrice")) + r""" AS last_price,
    """ + number_sql(text_sql("change")) + r""" AS change,
    """ + number_sql(text_sql("pChange")) + r""" AS p_change,
    """ + text_sql("imgFileName") + r""" AS img_file_name
  FROM rows
)"""

INDEX_FEED_SQL = "WITH " + INDEX_FEED_CTE + "\nSELECT * FROM idx"

LIST_INDICES_SQL = "WITH " + INDEX_FEED_CTE + "\nSELECT DISTINCT name FROM idx WHERE name IS NOT NULL"

INDEX_QUOTE_SQL = "WITH " + INDEX_FEED_CTE + "\nSELECT * FROM idx WHERE upper(name) = 'MAIN 50'"

BOARD_IN_UNIVERSE_SQL = "WITH " + WATCH_BOARD_CTE + r"""
SELECT * FROM board WHERE symbol IN (
  SELECT upper(trim(symbol)) FROM index_members WHERE universe = 'MAIN 50')"""

SYMBOL_MASTER_SQL = r"""
SELECT symbol, name_of_company AS name FROM securities WHERE symbol IS DISTINCT FROM 'SYMBOL'"""

LOT_SIZES_SQL = r"""
SELECT symbol, lot_size FROM (
  SELECT trim(split_part(line, ',', 2)) AS symbol,
    CASE WHEN regexp_matches(trim(split_part(line, ',', 3)), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(split_part(line, ',', 3)) AS BIGINT) END AS lot_size,
    row_number() OVER (PARTITION BY trim(split_part(line, ',', 2)) ORDER BY line_no DESC) AS rn
  FROM lot_size_lines
  WHERE line <> '' AND contains(line, ',') AND NOT contains(lower(line), 'symbol'))
WHERE rn = 1"""

VALIDATE_SYMBOLS_SQL = r"""
SELECT universe, symbol,
  CASE WHEN symbol = '' THEN NULL
       ELSE upper(symbol) IN (SELECT symbol FROM securities WHERE symbol IS DISTINCT FROM 'SYMBOL')
            AND upper(symbol) IS NOT NULL END AS is_valid
FROM index_members"""

SCREEN_CTE = WATCH_BOARD_CTE + r""",
dated AS (
  SELECT *, (DATE '1970-01-01' + CAST(floor((epoch(fetched_at) + 19800) / 86400) AS INTEGER)) AS trade_date,
    (floor(epoch(fetched_at))::BIGINT + 19800) % 86400 AS tod
  FROM board
),
entry AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY fetched_at DESC, source_path DESC) AS rn
    FROM dated WHERE tod < 43200) WHERE rn = 1
    AND "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND "last" IS NOT NULL
),
sides AS (
  SELECT *, 'long' AS side,
    CASE WHEN high <> low THEN ("last" - low) * 100 / (high - low) END AS p FROM entry WHERE "open" = low
  UNION ALL
  SELECT *, 'short' AS side,
    CASE WHEN high <> low THEN (high - "last") * 100 / (high - low) END AS p FROM entry WHERE "open" = high
),
sized AS (
  SELECT trade_date, side, symbol, fetched_at, "open", high, low, "last",
    round_even(p * 100, 0) / 100 AS pir,
    round_even(CASE WHEN "last" <> 0 THEN 10000.0 / "last" END * 100, 0) / 100 AS qty,
    round_even(CASE WHEN "last" <> 0 THEN 10000.0 / "last" END * "last" * 100, 0) / 100 AS amount
  FROM sides
),
screen AS (
  SELECT trade_date, side, CAST(row_number() OVER (PARTITION BY trade_date, side
           ORDER BY pir DESC NULLS LAST, symbol) AS INTEGER) AS rank,
    symbol, fetched_at, "open", high, low, "last", pir, qty, amount
  FROM sized
),
later AS (
  SELECT trade_date, symbol, high AS later_high, low AS later_low, "last" AS later_last FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
                                 ORDER BY fetched_at DESC, source_path DESC) AS rn
    FROM dated) WHERE rn = 1
),
marked AS (
  SELECT s.trade_date, s.side, s.symbol, s."last", s.qty, later_high, later_low, later_last,
    CASE WHEN s.side = 'long' THEN later_low < s.low ELSE later_high > s.high END AS hit,
    s.low, s.high
  FROM screen s LEFT JOIN later l USING (trade_date, symbol)
),
marks AS (
  SELECT trade_date, side, symbol, "last", qty, later_high, later_low, later_last,
    CASE WHEN hit IS NOT NULL AND (hit OR later_last IS NOT NULL) THEN hit END AS stopped,
    CASE WHEN hit IS NOT NULL AND (hit OR later_last IS NOT NULL) THEN
      CASE WHEN side = 'long' THEN
             CASE WHEN hit THEN (low - "last") * qty ELSE (later_last - "last") * qty END
           ELSE CASE WHEN hit THEN ("last" - high) * qty ELSE ("last" - later_last) * qty END
      END END AS pnl
  FROM marked
)"""

OHL_SCREEN_SQL = "WITH " + SCREEN_CTE + "\nSELECT * FROM screen"

SCREEN_COUNTS_SQL = "WITH " + SCREEN_CTE + "\nSELECT trade_date, side, count(*) AS n FROM screen GROUP BY ALL"

MARKS_SQL = "WITH " + SCREEN_CTE + "\nSELECT * FROM marks"

INTRADAY_MARKS_SQL = "WITH " + SCREEN_CTE + r""",
later_boards AS (
  SELECT s.*, d.source_path, d.fetched_at AS marked_at, d."last" AS board_last, d.low AS board_low, d.high AS board_high
  FROM screen s JOIN dated d ON d.symbol = s.symbol AND d.trade_date = s.trade_date AND d.fetched_at > s.fetched_at
),
so_far AS (
  SELECT *, coalesce(CASE WHEN side = 'long' THEN min(board_low) OVER w < low ELSE max(board_high) OVER w > high END, false) AS stopped
  FROM later_boards WINDOW w AS (PARTITION BY trade_date, side, symbol ORDER BY marked_at RANGE UNBOUNDED PRECEDING)
)
SELECT trade_date, side, symbol, source_path, marked_at, board_last, stopped,
  CASE WHEN side = 'long' THEN (CASE WHEN stopped THEN low ELSE board_last END) - "last"
       ELSE "last" - (CASE WHEN stopped THEN high ELSE board_last END) END * qty AS pnl
FROM so_far"""

NET_PNL_SQL = "WITH " + SCREEN_CTE + r"""
SELECT trade_date, side, coalesce(sum(pnl), 0.0) AS net_pnl, count(*) AS n_positions,
  count(*) FILTER (WHERE stopped) AS n_stopped
FROM marks GROUP BY ALL"""

VALIDATE_INDICES_SQL = "WITH " + INDEX_FEED_CTE + r""",
cands AS (
  SELECT DISTINCT json_extract_string(r, '$.indice') AS indice FROM (
    SELECT unnest(json_extract(body, '$.data[*]')) AS r FROM market_feeds
    WHERE feed = 'breadth' AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.data') = 'ARRAY')
)
SELECT indice, CASE WHEN indice = '' THEN NULL
  ELSE upper(indice) IN (SELECT upper(name) FROM idx WHERE name IS NOT NULL) END AS is_valid
FROM cands"""

MOVERS_SQL = "WITH " + feed_rows_cte("'gainers', 'losers'", []) + r"""
SELECT feed, source_path, fetched_at,
  nullif(""" + text_sql("symbol") + r""", '-') AS symbol,
  nullif(""" + text_sql("series") + r""", '-') AS series,
  """ + number_sql(text_sql("openPrice")) + r""" AS open_price,
  """ + number_sql(text_sql("highPrice")) + r""" AS high_price,
  """ + number_sql(text_sql("lowPrice")) + r""" AS low_price,
  """ + number_sql(text_sql("ltp")) + r""" AS ltp,
  """ + number_sql(text_sql("previousPrice")) + r""" AS previous_price,
  """ + number_sql(text_sql("netPrice")) + r""" AS net_price,
  """ + whole_sql(text_sql("tradedQuantity")) + r""" AS traded_quantity,
  """ + number_sql(text_sql("turnoverInLakhs")) + r""" AS turnover_in_lakhs,
  """ + day_month_year_sql(text_sql("lastCorpAnnouncementDate")) + r""" AS last_corp_announcement_date,
  nullif(""" + text_sql("lastCorpAnnouncement") + r""", '-') AS last_corp_announcement
FROM rows"""

LISTING_DATES_SQL = r"""
SELECT symbol, date_of_listing,
  CASE lower(trim(date_of_listing))
    WHEN 'today' THEN DATE '2024-03-31'
    WHEN 'yesterday' THEN DATE '2024-03-30'
    WHEN 'day before yesterday' THEN DATE '2024-03-29'
    ELSE coalesce(
      CASE WHEN regexp_matches(trim(date_of_listing), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
           THEN try_strptime(trim(date_of_listing), '%Y-%m-%d')::DATE END,
      """ + day_month_year_sql("trim(date_of_listing)") + r""",
      CASE WHEN regexp_matches(trim(date_of_listing), '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
           THEN try_strptime(trim(date_of_listing), '%d-%m-%Y')::DATE END,
      CASE WHEN regexp_matches(trim(date_of_listing), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
           THEN try_strptime(trim(date_of_listing), '%d/%m/%Y')::DATE END)
  END AS listing_date
FROM securities"""

WATCHLIST_SQL = r"""
SELECT trim(replace(company_name, '&amp;', '&')) AS symbol, last_price, pct_chg, wk52_high, wk52_low,
  market_cap_cr
FROM watchlist"""
