"""Shuffle records into shards in two passes.

The first pass scatters records by seeded hashes: into shards, and within a shard into
buckets that fit in a task's memory.  The second pass puts each bucket into one array,
applies a seeded Fisher-Yates shuffle to it, and lays the buckets end to end.

A record's shard is the one with the greatest hash of (id, shard).  It depends on the
id and the number of shards alone, and one more shard takes records only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.session import fresh_folder
from tickertone.sources.tables import read_table

SHARDS = 8
SEED = 20240117
# Size of the records that one task shuffles at a time.
BUCKET_BYTES = 64 << 20


def shard_of(record_id: Column, shards: int, seed: int = SEED) -> Column:
    """The shard, from 0, that an id belongs to."""
    weights = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                          lambda shard: F.struct(F.xxhash64(record_id, shard, F.lit(seed)).alias("weight"),
                                                 shard.alias("shard")))
    return F.array_max(weights)["shard"]


def shuffle_into_shards(records: DataFrame, size: Column, id_col: str = "doc_id", shards: int = SHARDS,
                        seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``records`` with the columns ``shard`` and ``slot``, their place in the shard.

    ``size`` is a record's size in bytes; the buckets' number follows from the largest
    shard's.  Slots run from 0 without gaps.  The same records, seed and number of shuffle
    partitions give the same order again.  Repeated rows get a slot each.  Rows without an
    id, or with the same one, share a shard but spread over its buckets by all that they
    hold; only wholly equal rows share a bucket.  Columns named ``shard`` or ``slot`` are
    replaced.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot")
    shard = shard_of(F.col(id_col), shards, seed).alias("shard")
    largest = records.groupBy(shard).agg(F.sum(size).alias("bytes")).agg(F.max("bytes")).first()[0] or 0
    buckets = max(1, -(-int(largest) // bucket_bytes))
    place = [shard, F.pmod(F.xxhash64(*map(F.col, records.columns), F.lit(seed + 1)), F.lit(buckets)).alias("bucket")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    gathered = (records.select(*place, F.struct(*map(F.col, records.columns)).alias("record"))
                .repartition(tasks, "shard", "bucket")
                .groupBy("shard", "bucket").agg(F.array_sort(F.collect_list("record")).alias("held"))
                .sortWithinPartitions("shard", "bucket"))
    shuffled = gathered.select("shard", "bucket", F.posexplode(F.shuffle("held", F.lit(seed))).alias("at", "record"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (records.select(*place).groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    # One row a bucket: joined where the records lie, so they are shuffled once.
    return shuffled.join(F.broadcast(offsets), ["shard", "bucket"]).select(
        "record.*", "shard", (F.col("offset") + F.col("at")).alias("slot"))


def write_shards(records: DataFrame, size: Column, path: str, **options) -> None:
    """Write ``shuffle_into_shards`` as Parquet folders ``shard=N``, each file in slot order.

    The tasks that shuffle buckets write them, so a shard has a file for each task that
    holds some of its buckets.
    """
    (shuffle_into_shards(records, size, **options)
     .sortWithinPartitions("shard", "slot").write.mode("errorifexists").partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into shard files, and describe each document as its file holds it.

    The files lie in a new folder under the shared checkpoint folder.
    """
    docs = read_table(spark, root, "documents")
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    path = fresh_folder(spark, "document-shards")
    write_shards(docs, size, path)
    held = spark.read.schema(T.StructType([*docs.schema, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])).parquet(path)
    return held.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
