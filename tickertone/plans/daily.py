"""The scheduled batch run: land-to-curated for one table root.

``run_daily`` writes each curated output with the idempotent writers, so a
rerun over the same inputs replaces exactly the dates and hours it covers:

* ``quotes/``      curated quotes by trade_date;
* ``rollup/``      hourly roll-up by (trade_date, hour);
* ``posts/``       decoded posts by local post date;
* ``digests/``     minute digests by trade_date;
* ``eod/``         daily prices by trade_date;
* ``quarantine/``  records, feeds and archive files that could not be read.

Digests are built from the stored posts, so the record dedup shuffle runs
once per run rather than once per job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tickertone.operators import digest
from tickertone.operators import quotes as quote_ops
from tickertone.plans.common import curated_quotes, lexicon, post_records, symbols
from tickertone.sinks import tables
from tickertone.sources import archive, eod, feeds, posts
from tickertone.sources.tables import read_table

OUTPUTS = ["quotes", "rollup", "posts", "digests", "eod", "quarantine"]


def run_daily(spark: SparkSession, root: str, out: str) -> dict:
    """Curate the raw tables under ``root`` into ``out``; returns row counts."""
    out = out.rstrip("/")
    quotes = curated_quotes(spark, root)
    tables.write_quotes(quotes, f"{out}/quotes")
    stored_quotes = spark.read.parquet(f"{out}/quotes")
    tables.write_rollup(quote_ops.hourly_rollup(stored_quotes), f"{out}/rollup")

    records = post_records(spark, root)
    tables.write_posts(posts.decode_posts(records), f"{out}/posts")
    stored_posts = spark.read.parquet(f"{out}/posts").drop("post_date")
    mentions = digest.scored_mentions(stored_posts, symbols(spark, root), lexicon(spark, root))
    tables.write_digests(digest.minute_digests(mentions), f"{out}/digests")

    tables.write_eod(eod.load_eod(read_table(spark, root, "eod_rows")), f"{out}/eod")

    rejects = (posts.rejected_records(records)
               .select(F.lit("post_records").alias("source"),
                       F.concat_ws("/", "topic", F.col("partition").cast("string"),
                                   F.col("offset").cast("string")).alias("item"),
                       F.col("reject_reason").alias("reason"))
               .unionByName(feeds.unreadable_feeds(read_table(spark, root, "market_feeds"))
                            .select(F.lit("market_feeds").alias("source"),
                                    F.col("source_path").alias("item"),
                                    F.lit("unreadable body").alias("reason")))
               .unionByName(archive.unreadable_archives(read_table(spark, root, "archive_files"))
                            .select(F.lit("archive_files").alias("source"),
                                    F.col("path").alias("item"),
                                    F.lit("unreadable document").alias("reason"))))
    rejects.write.mode("overwrite").parquet(f"{out}/quarantine")
    return {name: spark.read.parquet(f"{out}/{name}").count() for name in OUTPUTS}
