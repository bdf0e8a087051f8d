"""DuckDB statements of what the post jobs compute, used to test them.

Each constant is a complete query over the raw tables registered as views
under their own names.  They restate the jobs' definitions in another
engine's dialect (RE2 regular expressions, DuckDB JSON functions) so that a
test can compare both results row by row.
"""

# Unicode white space as Java's \p{IsWhite_Space} knows it.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def local_date_sql(ts: str) -> str:
    """Local (UTC+05:30) date of a timestamp, independent of the zone setting."""
    return f"(DATE '1970-01-01' + CAST(floor((epoch({ts}) + 19800) / 86400) AS INTEGER))"


def local_hour_sql(ts: str) -> str:
    return f"CAST(floor(((floor(epoch({ts}))::BIGINT + 19800) % 86400) / 3600) AS INTEGER)"


def local_minute_sql(ts: str) -> str:
    return f"CAST(floor(((floor(epoch({ts}))::BIGINT + 19800) % 3600) / 60) AS INTEGER)"


def minute_start_sql(ts: str) -> str:
    return f"to_timestamp(floor(epoch({ts}) / 60) * 60)"


DECODED_POSTS_CTE = r"""
rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM post_records
),
js AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v::JSON END AS j
  FROM (SELECT *, try(decode(value)) AS v FROM rec)
),
posts AS (
  SELECT "partition", "offset", "timestamp" AS ts,
    CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS post_id,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN json_extract_string(j, '$.text') END AS text,
    CASE WHEN json_type(j, '$.lang') = 'VARCHAR' THEN json_extract_string(j, '$.lang') END AS lang,
    CASE WHEN json_type(j, '$.favorite_count') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.favorite_count') AS INTEGER)::BIGINT END AS favorite_count,
    CASE WHEN json_type(j, '$.retweet_count') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.retweet_count') AS INTEGER)::BIGINT END AS retweet_count,
    CASE WHEN json_type(j, '$.user.id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) END AS author_id
  FROM js WHERE j IS NOT NULL
),
good_posts AS (
  SELECT * FROM posts
  WHERE text IS NOT NULL AND favorite_count IS NOT NULL AND retweet_count IS NOT NULL
)"""

DECODED_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + r"""
SELECT "partition", "offset", ts, post_id, text, lang, favorite_count, retweet_count, author_id
FROM good_posts"""

CLEAN_TEXT_EXPR = (
    "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "trim(regexp_replace(regexp_replace(text, 'http[^" + WS + "]+', '', 'g'), "
    "'bit.ly/[^" + WS + "]+', '', 'g'), '[]link'), "
    "'RT[" + WS + "]@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), "
    "'@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), "
    "'[!\"$%&''()*+,\\-./:;<=>?@\\[\\]^_`{|}~•â]+', ' ', 'g'), "
    "'[0-9]', '', 'g'), "
    "'#[A-Za-z][A-Za-z0-9_-]+', '', 'g')")

CLEANED_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + r"""
SELECT "partition", "offset", text, """ + CLEAN_TEXT_EXPR + r""" AS clean_text FROM good_posts"""

SCORED_CTE = r""",
cleaned AS (
  SELECT *, """ + CLEAN_TEXT_EXPR + r""" AS clean_text FROM good_posts
),
toks AS (
  SELECT "partition", "offset",
    list_filter(regexp_split_to_array(lower(clean_text), '[""" + WS + r"""]+'), lambda x: x <> '') AS t
  FROM cleaned
),
units AS (
  SELECT "partition", "offset",
    w.weight::BIGINT * CASE WHEN i > 1 AND t[i - 1] IN ('no', 'not', 'never') THEN -1 ELSE 2 END AS u
  FROM (SELECT "partition", "offset", t, unnest(range(1, len(t) + 1)) AS i FROM toks) x
  JOIN sentiment_words w ON w.word = x.t[x.i]
),
sums AS (SELECT "partition", "offset", sum(u) AS s, count(*) AS n FROM units GROUP BY ALL),
scored AS (
  SELECT c.*, CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE s::DOUBLE / (n * 200.0) END AS polarity
  FROM cleaned c LEFT JOIN sums USING ("partition", "offset")
),
labelled AS (
  SELECT *, CASE WHEN polarity < 0 THEN 'Negative' WHEN polarity = 0 THEN 'Neutral'
                 ELSE 'Positive' END AS sentiment
  FROM scored
)"""

SCORED_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + r"""
SELECT "partition", "offset", clean_text, polarity, sentiment FROM labelled"""

SYMBOLS_CTE = r""",
symbols AS (
  SELECT DISTINCT trim(replace(company_name, '&amp;', '&')) AS symbol FROM watchlist
  WHERE company_name IS NOT NULL AND trim(replace(company_name, '&amp;', '&')) <> ''
)"""

MENTIONS_CTE = SYMBOLS_CTE + r""",
mentions AS (
  SELECT p.*, s.symbol FROM labelled p JOIN symbols s
    ON contains(lower(replace(p.text, '&amp;', '&')), lower(s.symbol))
)"""

TAGGED_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + SYMBOLS_CTE + r"""
SELECT p."partition", p."offset", p.post_id, s.symbol FROM good_posts p JOIN symbols s
  ON contains(lower(replace(p.text, '&amp;', '&')), lower(s.symbol))"""

WHOLE_WORD_TAGGED_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + SYMBOLS_CTE + r"""
SELECT p."partition", p."offset", p.post_id, s.symbol FROM good_posts p JOIN symbols s
  ON regexp_matches(lower(replace(p.text, '&amp;', '&')),
                    '(^|[^a-z0-9_])\Q' || lower(s.symbol) || '\E([^a-z0-9_]|$)')"""

LOCAL_PARTS_SQL = "WITH " + DECODED_POSTS_CTE + r"""
SELECT "partition", "offset", ts,
  """ + local_date_sql("ts") + """ AS local_date,
  """ + local_hour_sql("ts") + """ AS hour,
  """ + local_minute_sql("ts") + """ AS minute
FROM good_posts"""

SESSION_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + r"""
SELECT "partition", "offset", ts, post_id, text, lang, favorite_count, retweet_count, author_id
FROM good_posts
WHERE (floor(epoch(ts))::BIGINT + 19800) % 86400 >= 32400
  AND (floor(epoch(ts))::BIGINT + 19800) % 86400 < 57600"""

DIGEST_CTE = MENTIONS_CTE + r""",
ranked AS (
  SELECT *, """ + minute_start_sql("ts") + """ AS minute_ts,
    (favorite_count + retweet_count) AS support_count
  FROM mentions
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, minute_ts
    ORDER BY polarity DESC, ts, post_id NULLS LAST, text, support_count) AS rn
  FROM ranked
),
digests AS (
  SELECT symbol, minute_ts,
    list({'post_id': post_id, 'ts': ts, 'text': text, 'support_count': support_count,
          'sentiment': sentiment, 'polarity': polarity} ORDER BY rn) AS top_posts
  FROM top WHERE rn <= 10 GROUP BY symbol, minute_ts
)"""

MINUTE_DIGESTS_SQL = "WITH " + DECODED_POSTS_CTE + SCORED_CTE + DIGEST_CTE + r"""
SELECT symbol, minute_ts, """ + local_date_sql("minute_ts") + """ AS trade_date,
  """ + local_hour_sql("minute_ts") + """ AS hour, """ + local_minute_sql("minute_ts") + """ AS minute,
  top_posts
FROM digests"""

SEARCH_TERMS_SQL = "WITH " + SYMBOLS_CTE.lstrip(",") + r"""
SELECT symbol AS term, 'symbol' AS kind FROM symbols
UNION ALL
SELECT unnest(['finance', 'india', 'business', 'nse', 'sensex', 'bank', 'investment', 'stock',
               'money', 'funds']) AS term, 'keyword' AS kind"""

TRACKED_POSTS_SQL = "WITH " + DECODED_POSTS_CTE + SYMBOLS_CTE + r""",
terms AS (
  SELECT symbol AS term FROM symbols
  UNION ALL SELECT unnest(['finance', 'india', 'business', 'nse', 'sensex', 'bank', 'investment',
                           'stock', 'money', 'funds'])
)
SELECT "partition", "offset", ts, post_id, text, lang, favorite_count, retweet_count, author_id
FROM good_posts p
WHERE lang = 'en' AND EXISTS (
  SELECT 1 FROM terms WHERE contains(lower(replace(p.text, '&amp;', '&')), lower(term)))"""

LATE_RECORDS_SQL = r"""
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM post_records),
prior AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM rec
)
SELECT "partition", "offset", "timestamp" AS ts, """ + minute_start_sql('"timestamp"') + """ AS minute_ts,
  prior_max_ts, (epoch_us(prior_max_ts) - epoch_us("timestamp")) / 1000000.0 AS lag_seconds
FROM prior WHERE epoch_us(prior_max_ts) - epoch_us("timestamp") > 60000000"""

DIGEST_LOOKUP_SQL = MINUTE_DIGESTS_SQL.replace(
    "\nFROM digests",
    "\nFROM digests WHERE symbol = 'VAYU'"
    " AND minute_ts = (SELECT max(minute_ts) FROM digests WHERE symbol = 'VAYU')")
