"""Jobs over the post stream: decoding, cleaning, scoring, tagging, digests.

Each job is a function of ``(spark, root)`` that reads the raw tables under
``root`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions import timeparts
from tickertone.functions.text import clean_text
from tickertone.operators import digest, lateness
from tickertone.operators.joins import semi_join
from tickertone.operators.mentions import tag_mentions as tag
from tickertone.operators.topk import rank_within
from tickertone.plans.common import decoded_posts, lexicon, post_records, symbols
from tickertone.sources import dims, posts as post_source
from tickertone.sources.tables import read_table

POST_COLUMNS = post_source.POST_COLUMNS


def post_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts: one row per distinct readable, complete record."""
    return decoded_posts(spark, root)


def post_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The records post_decode sets aside, each with its reason."""
    return post_source.rejected_records(read_table(spark, root, "post_records"))


def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Each post's text beside its cleaned form used for scoring."""
    return decoded_posts(spark, root).select(
        "partition", "offset", "text", clean_text(F.col("text")).alias("clean_text"))


def score_posts(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon polarity and its label for every post."""
    cleaned = clean_post_text(spark, root)
    scored = digest.score_table(cleaned, lexicon(spark, root))
    return scored.select("partition", "offset", "clean_text", "polarity", "sentiment")


def tag_mentions(spark: SparkSession, root: str) -> DataFrame:
    """(post, tracked symbol) pairs by case-insensitive substring match."""
    tagged = tag(decoded_posts(spark, root), symbols(spark, root))
    return tagged.select("partition", "offset", "post_id", "symbol")


def tag_mentions_whole_word(spark: SparkSession, root: str) -> DataFrame:
    """(post, tracked symbol) pairs where the symbol stands as a whole word."""
    tagged = tag(decoded_posts(spark, root), symbols(spark, root), whole_word=True)
    return tagged.select("partition", "offset", "post_id", "symbol")


def watchlist_load(spark: SparkSession, root: str) -> DataFrame:
    """Tracked companies with the ticker un-escaped."""
    return dims.load_watchlist(read_table(spark, root, "watchlist"))


def local_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Local exchange date, hour and minute of each post's record time."""
    return decoded_posts(spark, root).select(
        "partition", "offset", "ts",
        timeparts.local_date("ts").alias("local_date"),
        timeparts.local_hour("ts").alias("hour"),
        timeparts.local_minute("ts").alias("minute"))


def mentions(spark: SparkSession, root: str, whole_word: bool = False, hours: DataFrame | None = None) -> DataFrame:
    """Scored mentions of tracked symbols; with ``hours``, only those made in these hours since 1970 (hour)."""
    said = decoded_posts(spark, root)
    if hours is not None:
        # Posts of other hours are left out before their texts are cleaned and scored.
        said = semi_join(said.withColumn("hour", timeparts.utc_hour("ts")), hours, "hour").drop("hour")
    return digest.scored_mentions(said, symbols(spark, root), lexicon(spark, root), whole_word=whole_word)


def post_digest_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Ten best posts per tracked symbol and UTC minute, over all records."""
    return digest.minute_digests(mentions(spark, root))


def top_posts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ten best posts per tracked symbol and local day."""
    return digest.daily_digests(mentions(spark, root))


def flatten_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests unnested to one row per kept post with its position."""
    return digest.flatten(post_digest_backfill(spark, root))


# Market hours on the local clock, [start, end).
SESSION_START_SECONDS = 9 * 3600
SESSION_END_SECONDS = 16 * 3600


def session_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts made between 09:00 and 16:00 local time, any day."""
    tod = timeparts.local_second_of_day("ts")
    return decoded_posts(spark, root).where(
        (tod >= SESSION_START_SECONDS) & (tod < SESSION_END_SECONDS))


def digest_lookup(spark: SparkSession, root: str, symbol: str = "VAYU",
                  trade_date: str | None = None, hour: int | None = None,
                  minute: int | None = None) -> DataFrame:
    """The digest of one symbol and local minute (default: its latest).

    Only that minute's records are scored; finding the latest takes a pass over the texts.
    """
    records, wanted = post_records(spark, root), symbols(spark, root).where(F.col("symbol") == F.lit(symbol))
    if trade_date is not None and hour is not None and minute is not None:
        start = timeparts.local_wall_to_utc(F.lit(trade_date).cast("date"), F.lit(hour), F.lit(minute))
    else:
        latest = tag(decoded_posts(spark, root), wanted).agg(F.max(F.unix_seconds("ts"))).first()[0]
        start = timeparts.minute_start(F.timestamp_seconds(F.lit(latest).cast("long")))
    of_minute = records.where((F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr("INTERVAL 1 MINUTE")))
    return digest.minute_digests(digest.scored_mentions(post_source.decode_posts(of_minute), wanted, lexicon(spark, root)))


# Business words pulled beside the tracked symbols.
SEARCH_KEYWORDS = ["finance", "india", "business", "nse", "sensex", "bank",
                   "investment", "stock", "money", "funds"]


def terms(spark: SparkSession, root: str) -> DataFrame:
    """Search terms: tracked symbols (kind 'symbol') and the keywords."""
    syms = symbols(spark, root).select(F.col("symbol").alias("term"),
                                       F.lit("symbol").alias("kind"))
    words = spark.createDataFrame([(w, "keyword") for w in SEARCH_KEYWORDS], "term string, kind string")
    return syms.unionByName(words)


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return terms(spark, root)


def english_posts(spark: SparkSession, root: str) -> DataFrame:
    return decoded_posts(spark, root).where(F.col("lang") == F.lit("en"))


def track_posts(spark: SparkSession, root: str) -> DataFrame:
    """English posts that contain any search term, each once."""
    needles = terms(spark, root).select(F.lower("term").alias("_needle"))
    en = english_posts(spark, root).withColumn("_mtext", F.lower(F.replace(
        F.col("text"), F.lit("&amp;"), F.lit("&"))))
    kept = en.join(F.broadcast(needles), F.col("_mtext").contains(F.col("_needle")), "left_semi")
    return kept.select(*POST_COLUMNS)


POPULAR_POSTS = 100


def popular_posts_hourly(spark: SparkSession, root: str, n: int = POPULAR_POSTS) -> DataFrame:
    """Per search term and local hour, the n most-supported English posts."""
    tagged = tag(english_posts(spark, root),
                 terms(spark, root).select(F.col("term").alias("symbol")))
    keyed = tagged.select(
        F.col("symbol").alias("term"),
        timeparts.local_date("ts").alias("trade_date"),
        timeparts.local_hour("ts").alias("hour"),
        "partition", "offset", "post_id",
        (F.col("favorite_count") + F.col("retweet_count")).alias("support_count"))
    ranked = rank_within(keyed, ["term", "trade_date", "hour"],
                         [F.col("support_count").desc(), F.col("post_id").asc_nulls_last(),
                          F.col("partition").asc(), F.col("offset").asc()], n)
    return ranked.select("term", "trade_date", "hour", F.col("rank").cast("int"),
                         "partition", "offset", "post_id", "support_count")


def late_post_report(spark: SparkSession, root: str, block: int = lateness.OFFSET_BLOCK) -> DataFrame:
    """Records stamped more than a minute before a record earlier in their partition."""
    records = (read_table(spark, root, "post_records").select("topic", "partition", "offset", "timestamp")
               .dropDuplicates(["topic", "partition", "offset"]))
    return lateness.late_records(lateness.with_prior_max(records, block))


# Jobs this module offers, by name.
JOB_NAMES = [
    "post_rejects",
    "post_decode",
    "clean_post_text",
    "score_posts",
    "tag_mentions",
    "tag_mentions_whole_word",
    "watchlist_load",
    "local_time_parts",
    "post_digest_backfill",
    "top_posts_daily",
    "flatten_digests",
    "session_posts",
    "digest_lookup",
    "search_terms",
    "track_posts",
    "popular_posts_hourly",
    "late_post_report",
]
