"""Minute digests and late records, written side by side from a stream of post records.

Each micro-batch replaces what an earlier attempt at the same batch wrote, so a replay
leaves every digest and every late record once.  A minute may spread over batches: each
writes its own best posts, and reading merges them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators import digest, lateness
from tickertone.operators.topk import top_n_array
from tickertone.session import cut_lineage
from tickertone.sinks.tables import overwrite_partitions, read_if_present
from tickertone.sources.posts import decode_posts


def batch_writer(out: str, symbols: DataFrame, lexicon: DataFrame) -> Callable[[DataFrame, int], None]:
    """A function for ``start_foreach_batch`` over post records.

    Under ``out``: ``digests`` of the records in time; ``late``, those more than a minute
    behind newer ones of their topic partition; and ``newest``, how far each partition has
    come, from which the next batch goes on.  All are partitioned by batch.
    """
    def save(rows: DataFrame, name: str, batch_id: int) -> None:
        overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), f"{out}/{name}", ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = read_if_present(batch.sparkSession, f"{out}/newest") if batch_id else None
        earlier = None if stored is None else stored.where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        records = batch.dropDuplicates([*lateness.PART, "offset"])
        marked = cut_lineage(lateness.with_prior_max(records, earlier=earlier))
        save(lateness.late_records(marked), "late", batch_id)
        in_time = marked.where(F.coalesce(lateness.lag_seconds() <= lateness.LATE_AFTER_SECONDS, F.lit(True)))
        mentions = digest.scored_mentions(decode_posts(in_time.drop("prior_max_ts")), symbols, lexicon)
        save(digest.minute_digests(mentions), "digests", batch_id)
        newest = lateness.newest_times(marked)
        if earlier is not None:
            newest = newest.unionByName(earlier).groupBy(*lateness.PART).agg(F.max("newest").alias("newest"))
        save(newest, "newest", batch_id)

    return write


def read_merged_digests(spark: SparkSession, out: str) -> DataFrame:
    """The digests of all batches, with the best posts of each symbol and minute."""
    stored = spark.read.parquet(f"{out}/digests")
    posts = stored.select("symbol", "minute_ts", "trade_date", "hour", "minute", F.explode("top_posts").alias("post")).select(
        "symbol", "minute_ts", "trade_date", "hour", "minute", "post.*")
    return top_n_array(posts, ["symbol", "minute_ts", "trade_date", "hour", "minute"], digest.digest_order(), digest.TOP_POSTS,
                       digest.DIGEST_FIELDS, "top_posts")
