"""Declared schemas shared by readers, jobs and streams.

Every input is read under a declared schema so that a column cannot change
type between files or micro-batches.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Payload of a post record on the topic.  Fields that are absent or of
# another JSON type (a count written as a string) read as null.
POST_PAYLOAD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("favorite_count", T.IntegerType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
])

# A record as a message topic delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One kept post inside a digest.
DIGEST_POST = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("support_count", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
])

# Landed minute quote snapshot: every value is text.
QUOTE_SNAPSHOT_FIELDS = [
    "symbol", "companyName", "series", "open", "dayHigh", "dayLow", "lastPrice",
    "previousClose", "change", "pChange", "closePrice", "totalTradedVolume",
    "totalTradedValue", "lastUpdateTime", "high52", "low52",
]
QUOTE_SNAPSHOT = T.StructType(
    [T.StructField("row_index", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in QUOTE_SNAPSHOT_FIELDS])

# Curated quote columns, in output order.
QUOTE_COLUMNS = [
    "symbol", "company_name", "quote_ts", "trade_date", "hour", "minute",
    "row_index", "last_price", "open", "day_high", "day_low", "close_price",
]

# Post inside an archive document.
ARCHIVE_POST = T.StructType([
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("id_str", T.StringType()),
    T.StructField("full_text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("hour", T.LongType()),
])


def feed_schema(fields) -> T.StructType:
    """``{"data": [ {field: text, ...} ]}``: feed values are read as text."""
    return T.StructType([T.StructField("data", T.ArrayType(T.StructType(
        [T.StructField(f, T.StringType()) for f in fields])))])


WATCH_FIELDS = ["symbol", "open", "high", "low", "ltP", "previousClose"]
MOVER_FIELDS = ["symbol", "series", "openPrice", "highPrice", "lowPrice", "ltp",
                "previousPrice", "netPrice", "tradedQuantity", "turnoverInLakhs",
                "lastCorpAnnouncementDate", "lastCorpAnnouncement"]
BREADTH_FIELDS = ["indice", "advances", "declines", "unchanged"]
INDEX_FIELDS = ["name", "lastPrice", "change", "pChange", "imgFileName"]
QUOTE_PAGE_FIELDS = ["symbol", "companyName", "lastPrice", "open", "dayHigh",
                     "dayLow", "previousClose", "closePrice"]
