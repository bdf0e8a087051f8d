"""DuckDB statements of what the archive jobs compute, used to test them."""

ARCHIVE_POSTS_CTE = r"""
docs AS (
  SELECT path, content::JSON AS j FROM archive_files
  WHERE json_valid(content) AND json_type(content) = 'OBJECT'
),
outer_entries AS (
  SELECT path, k AS outer_key, json_extract(j, '$."' || k || '"') AS v
  FROM docs, unnest(json_keys(j)) AS t(k)
),
lists AS (
  SELECT path, outer_key AS hour_key, v AS lst FROM outer_entries WHERE json_type(v) = 'ARRAY'
  UNION ALL
  SELECT path, ik AS hour_key, json_extract(v, '$."' || ik || '"') AS lst
  FROM outer_entries, unnest(json_keys(v)) AS t2(ik) WHERE json_type(v) = 'OBJECT'
),
elems AS (
  SELECT path, hour_key, unnest(json_extract(lst, '$[*]')) AS p FROM lists
  WHERE json_type(lst) = 'ARRAY'
),
archived AS (
  SELECT regexp_extract(path, '([^/]+)/post_data/[^/]*$', 1) AS collector,
    try_strptime(regexp_extract(path, '([0-9]{4}_[0-9]{2}_[0-9]{2})\.json$', 1), '%Y_%m_%d')::DATE AS pull_date,
    TRY_CAST(hour_key AS INTEGER) AS pull_hour,
    TRY_CAST(json_extract_string(p, '$.id') AS BIGINT) AS post_id,
    try_strptime(json_extract_string(p, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at,
    json_extract_string(p, '$.full_text') AS text,
    json_extract_string(p, '$.lang') AS lang,
    TRY_CAST(json_extract_string(p, '$.user.id') AS BIGINT) AS author_id,
    json_extract_string(p, '$.user.screen_name') AS screen_name,
    TRY_CAST(json_extract_string(p, '$.user.followers_count') AS BIGINT) AS followers_count,
    TRY_CAST(json_extract_string(p, '$.favorite_count') AS BIGINT) AS favorite_count,
    TRY_CAST(json_extract_string(p, '$.retweet_count') AS BIGINT) AS retweet_count,
    make_timestamp(CAST(round(TRY_CAST(json_extract_string(p, '$.timestamp') AS DOUBLE) * 1000000) AS BIGINT))::TIMESTAMPTZ AS pulled_at
  FROM elems
)"""

ARCHIVE_POSTS_SQL = "WITH " + ARCHIVE_POSTS_CTE + "\nSELECT * FROM archived"

LATEST_PULLS_SQL = "WITH " + ARCHIVE_POSTS_CTE + r"""
SELECT post_id, created_at, text, lang, author_id, favorite_count, retweet_count, pulled_at,
  first_pulled_at, n_pulls FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id
      ORDER BY pulled_at DESC NULLS LAST, pull_date DESC NULLS LAST, pull_hour DESC NULLS LAST) AS rn,
    min(pulled_at) OVER (PARTITION BY post_id) AS first_pulled_at,
    count(*) OVER (PARTITION BY post_id) AS n_pulls
  FROM archived WHERE post_id IS NOT NULL)
WHERE rn = 1"""
