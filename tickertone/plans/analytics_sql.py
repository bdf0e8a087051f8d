"""DuckDB statements of the composite post and price jobs, used to test them."""

from tickertone.plans.posts_sql import (DECODED_POSTS_CTE, DIGEST_CTE, MENTIONS_CTE, SCORED_CTE,
                                        SYMBOLS_CTE, local_date_sql, local_hour_sql,
                                        minute_start_sql)
from tickertone.plans.quotes_sql import CURATED_CTE, MINUTE_PRICES_CTE

TOP_POSTS_DAILY_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + MENTIONS_CTE + r""",
ranked AS (
  SELECT *, """ + local_date_sql("ts") + r""" AS trade_date,
    (favorite_count + retweet_count) AS support_count
  FROM mentions
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date
    ORDER BY polarity DESC, ts, post_id NULLS LAST, text, support_count) AS rn
  FROM ranked
)
SELECT symbol, trade_date,
  list({'post_id': post_id, 'ts': ts, 'text': text, 'support_count': support_count,
        'sentiment': sentiment, 'polarity': polarity} ORDER BY rn) AS top_posts
FROM top WHERE rn <= 10 GROUP BY symbol, trade_date"""

FLAT_DIGESTS_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + DIGEST_CTE + r""",
flat AS (
  SELECT symbol, minute_ts, unnest(range(1, len(top_posts) + 1)) AS position, top_posts
  FROM digests
)
SELECT symbol, minute_ts, CAST(position AS INTEGER) AS position,
  top_posts[position].post_id AS post_id, top_posts[position].ts AS ts,
  top_posts[position].text AS text, top_posts[position].support_count AS support_count,
  top_posts[position].sentiment AS sentiment, top_posts[position].polarity AS polarity
FROM flat"""

HOURLY_SENTIMENT_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + MENTIONS_CTE + "," + CURATED_CTE + r""",
counts AS (
  SELECT symbol, """ + local_date_sql("ts") + r""" AS trade_date, """ + local_hour_sql("ts") + r""" AS hour,
    count(*) AS n_mentions, count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
    count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
    count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral,
    avg(polarity::VARCHAR::DECIMAL(38, 18))::DOUBLE AS mean_polarity
  FROM mentions GROUP BY ALL
),
rollup AS (
  SELECT symbol, trade_date, hour, max(day_high) AS high, min(day_low) AS low,
    sum(last_price::DECIMAL(30, 8))::DOUBLE / count(last_price) AS avg_price
  FROM quotes GROUP BY ALL
)
SELECT coalesce(c.symbol, r.symbol) AS symbol, coalesce(c.trade_date, r.trade_date) AS trade_date,
  coalesce(c.hour, r.hour) AS hour, coalesce(n_mentions, 0) AS n_mentions,
  coalesce(n_positive, 0) AS n_positive, coalesce(n_negative, 0) AS n_negative,
  coalesce(n_neutral, 0) AS n_neutral, mean_polarity, high, low, avg_price
FROM counts c FULL OUTER JOIN rollup r
  ON c.symbol = r.symbol AND c.trade_date = r.trade_date AND c.hour = r.hour"""

MENTION_SPIKES_SQL = "WITH " + DECODED_POSTS_CTE + SYMBOLS_CTE + r""",
m AS (
  SELECT s.symbol, p.ts FROM good_posts p JOIN symbols s
    ON contains(lower(replace(p.text, '&amp;', '&')), lower(s.symbol))
),
c AS (
  SELECT symbol, """ + minute_start_sql("ts") + r""" AS minute_ts, count(*) AS n_mentions
  FROM m GROUP BY ALL
),
b AS (
  SELECT c1.symbol, c1.minute_ts, c1.n_mentions,
    coalesce((SELECT sum(c2.n_mentions) FROM c c2 WHERE c2.symbol = c1.symbol
              AND c2.minute_ts >= c1.minute_ts - INTERVAL 60 MINUTE
              AND c2.minute_ts < c1.minute_ts), 0) / 60.0 AS baseline
  FROM c c1 WHERE c1.n_mentions >= 5
)
SELECT symbol, minute_ts, n_mentions, baseline FROM b WHERE n_mentions >= 4 * baseline"""

HASHTAGS_DAILY_SQL = "WITH " + DECODED_POSTS_CTE + SYMBOLS_CTE + r""",
mp AS (
  SELECT * FROM good_posts p WHERE EXISTS (
    SELECT 1 FROM symbols s WHERE contains(lower(replace(p.text, '&amp;', '&')), lower(s.symbol)))
),
tags AS (
  SELECT DISTINCT "partition", "offset", """ + local_date_sql("ts") + r""" AS trade_date,
    lower(unnest(regexp_extract_all(text, '#[A-Za-z][A-Za-z0-9_]*'))) AS hashtag
  FROM mp
),
counts AS (SELECT trade_date, hashtag, count(*) AS n_posts FROM tags GROUP BY ALL)
SELECT trade_date, CAST(rank AS INTEGER) AS rank, hashtag, n_posts FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY n_posts DESC, hashtag) AS rank
  FROM counts) WHERE rank <= 10"""

POPULAR_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + SYMBOLS_CTE + r""",
terms AS (
  SELECT symbol AS term FROM symbols
  UNION ALL SELECT unnest(['finance', 'india', 'business', 'nse', 'sensex', 'bank', 'investment',
                           'stock', 'money', 'funds'])
),
m AS (
  SELECT t.term, """ + local_date_sql("p.ts") + r""" AS trade_date, """ + local_hour_sql("p.ts") + r""" AS hour,
    p."partition", p."offset", p.post_id, p.favorite_count + p.retweet_count AS support_count
  FROM good_posts p JOIN terms t ON contains(lower(replace(p.text, '&amp;', '&')), lower(t.term))
  WHERE p.lang = 'en'
)
SELECT term, trade_date, hour, CAST(rank AS INTEGER) AS rank, "partition", "offset", post_id,
  support_count FROM (
  SELECT *, row_number() OVER (PARTITION BY term, trade_date, hour
    ORDER BY support_count DESC, post_id NULLS LAST, "partition", "offset") AS rank FROM m)
WHERE rank <= 100"""

TIMELINE_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + DIGEST_CTE + "," + CURATED_CTE + MINUTE_PRICES_CTE + r""",
j AS (
  SELECT coalesce(q.symbol, d.symbol) AS symbol, coalesce(q.minute_ts, d.minute_ts) AS minute_ts,
    q.last_price, q.day_high, q.day_low, d.top_posts
  FROM minute_prices q FULL OUTER JOIN digests d
    ON q.symbol = d.symbol AND q.minute_ts = d.minute_ts
)
SELECT symbol, minute_ts, """ + local_date_sql("minute_ts") + r""" AS trade_date,
  """ + local_hour_sql("minute_ts") + r""" AS hour,
  CAST(floor(((floor(epoch(minute_ts))::BIGINT + 19800) % 3600) / 60) AS INTEGER) AS minute,
  last_price, day_high, day_low, CAST(coalesce(len(top_posts), 0) AS INTEGER) AS n_posts,
  list_sum([p.polarity FOR p IN top_posts]) / len(top_posts) AS mean_polarity, top_posts
FROM j"""
