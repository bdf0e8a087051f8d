"""Post records from the message topic, decoded into typed posts.

The topic delivers records with a binary JSON ``value``.  Decoding uses a
declared payload schema; records that do not parse, or that lack the text or
either count, are set aside with a reason instead of failing the job.
Producer retries and overlapping exports repeat whole records, so a record is
identified by (topic, partition, offset) and counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.functions.dates import parse_post_time
from tickertone.functions.jsondocs import with_object
from tickertone.schemas import POST_PAYLOAD, TOPIC_RECORD

POST_COLUMNS = ["partition", "offset", "ts", "post_id", "text", "lang",
                "favorite_count", "retweet_count", "author_id"]

# Text fields keep their JSON type, since a declared string would also take numbers and objects.
TYPED_PAYLOAD = T.StructType([
    T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType) for f in POST_PAYLOAD])
# The same with the name of the author's account, for jobs about accounts.
NAMED_PAYLOAD = T.StructType([f for f in TYPED_PAYLOAD if f.name != "user"] + [T.StructField("user", T.StructType(
    [*POST_PAYLOAD["user"].dataType, T.StructField("screen_name", T.VariantType())]))])

REASON_NULL_VALUE = "null value"
REASON_UNREADABLE = "unreadable payload"
REASON_INCOMPLETE = "incomplete payload"


def read_post_topic(spark: SparkSession, servers: str, topic: str,
                    starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the post topic as a stream (needs the Kafka connector).

    Lost offsets (retention ran past the checkpoint) do not stop the stream.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", "false")
            .load())


def read_record_files(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read topic records exported as Parquet files, as a batch or a stream."""
    if not streaming:
        return spark.read.schema(TOPIC_RECORD).parquet(path)
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_post_json(spark: SparkSession, path: str, streaming: bool = False,
                   multi_line: bool = False) -> DataFrame:
    """Posts from JSON files of payloads (one per line, or one document per file).

    The post time is the payload's ``created_at`` (``EEE MMM dd HH:mm:ss
    +0000 yyyy``); rows lacking text or a count are dropped.
    """
    schema = T.StructType(POST_PAYLOAD.fields + [T.StructField("created_at", T.StringType())])
    reader = (spark.readStream if streaming else spark.read).schema(schema)
    if multi_line:
        reader = reader.option("multiLine", "true")
    raw = reader.json(path)
    return (raw.where(F.col("text").isNotNull() & F.col("favorite_count").isNotNull()
                      & F.col("retweet_count").isNotNull())
            .select(F.col("id").alias("post_id"), parse_post_time("created_at").alias("ts"),
                    "text", "lang", F.col("favorite_count").cast("long").alias("favorite_count"),
                    F.col("retweet_count").cast("long").alias("retweet_count"),
                    F.col("user.id").alias("author_id")))


def _string_only(field: Column) -> Column:
    """A JSON field's text, or null if it isn't a string."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def parse_records(records: DataFrame, author_names: bool = False) -> DataFrame:
    """Parse every record; adds ``reject_reason`` (null for good posts).

    Columns: topic, partition, offset, ts, the post fields, reject_reason.  A payload is
    one JSON object in valid UTF-8, with nothing after it.  A field of another type than
    declared is null.  ``author_names`` adds author_name, the account's name in the payload.
    """
    value = F.col("value").cast("string")
    # Read as the only element of an array, an object followed by anything else is an error.
    p = F.from_json(F.when(F.is_valid_utf8(value), F.concat(F.lit("["), value, F.lit("]"))),
                    T.ArrayType(NAMED_PAYLOAD if author_names else TYPED_PAYLOAD))
    # The parsed payload leaves a generator, which later filters on its fields
    # cannot be pushed beneath; each payload is therefore parsed exactly once.
    parsed = records.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"),
        F.col("value").isNull().alias("_null_value"),
        F.explode(F.array(p)).alias("_p"))
    payload = F.when(F.size("_p") == 1, F.col("_p")[0])
    text, lang = _string_only(payload["text"]), _string_only(payload["lang"])
    unreadable = payload.isNull() | (
        payload["id"].isNull() & payload["text"].isNull() & payload["lang"].isNull()
        & payload["favorite_count"].isNull() & payload["retweet_count"].isNull()
        & payload["user"].isNull())
    incomplete = (text.isNull() | payload["favorite_count"].isNull()
                  | payload["retweet_count"].isNull())
    reason = (F.when(F.col("_null_value"), F.lit(REASON_NULL_VALUE))
              .when(unreadable, F.lit(REASON_UNREADABLE))
              .when(incomplete, F.lit(REASON_INCOMPLETE)))
    return parsed.select(
        "topic", "partition", "offset", "ts",
        payload["id"].alias("post_id"),
        text.alias("text"),
        lang.alias("lang"),
        payload["favorite_count"].cast("long").alias("favorite_count"),
        payload["retweet_count"].cast("long").alias("retweet_count"),
        payload["user"]["id"].alias("author_id"),
        *([_string_only(payload["user"]["screen_name"]).alias("author_name")] if author_names else []),
        reason.alias("reject_reason"))


def creation_times(records: DataFrame) -> DataFrame:
    """Each record's ``created_at`` as its payload spells it; null if it isn't text."""
    payloads = with_object(records.select("partition", "offset", F.col("value").cast("string").alias("value")),
                           "value", "struct<created_at: variant>", "_p")
    return payloads.groupBy("partition", "offset").agg(F.max(_string_only(F.col("_p.created_at"))).alias("created_at"))


REASONS = [REASON_NULL_VALUE, REASON_UNREADABLE, REASON_INCOMPLETE]


def unique_records(df: DataFrame) -> DataFrame:
    """Count each (topic, partition, offset) once.

    Repeats of a record are whole copies, so grouping on the decoded columns
    removes them with a hash aggregate that also drops local copies before
    the shuffle.  The reject reason travels as a small code aggregated with
    ``max``, so filters on it stay above the aggregate and each payload is
    parsed once.
    """
    code = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in REASONS]),
                                       F.col("reject_reason")), F.lit(0)).cast("byte")
    keys = [c for c in df.columns if c != "reject_reason"]
    grouped = df.withColumn("_code", code).groupBy(*keys).agg(F.max("_code").alias("_code"))
    reason = F.element_at(F.array(*[F.lit(r) for r in REASONS]), F.col("_code").cast("int"))
    return grouped.withColumn("reject_reason", F.when(F.col("_code") > 0, reason)).drop("_code")


def decode_posts(records: DataFrame, author_names: bool = False) -> DataFrame:
    """Typed posts: one row per distinct record whose payload is complete."""
    parsed = unique_records(parse_records(records, author_names))
    return parsed.where(F.col("reject_reason").isNull()).select(*POST_COLUMNS, *(["author_name"] if author_names else []))


def rejected_records(records: DataFrame) -> DataFrame:
    """The quarantine: distinct records that could not become posts."""
    parsed = unique_records(parse_records(records))
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "ts", "reject_reason")
