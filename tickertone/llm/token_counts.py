"""Exact document lengths in tokens, for choosing a context limit.

Documents are aggregated by encoded length.  Suffix sums over that histogram answer,
for every limit, how many documents exceed it, how many tokens remain when longer
ones are cut there, and which share of documents fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.llm import bpe
from tickertone.session import cut_lineage
from tickertone.sources.tables import read_table

# Lengths that share a partial sum; suffix sums run within blocks and over blocks.
BLOCK_LENGTHS = 1024


def length_histogram(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(n_tokens, n_docs) over the whole texts; null and empty texts have length 0."""
    return bpe.count_tokens(docs.select(text_col), text_col, "n_tokens").groupBy("n_tokens").agg(
        F.count(F.lit(1)).alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """One row per occurring length, read as a context limit.

    ``docs_longer``: documents beyond the limit; ``tokens_kept``: all tokens when longer
    documents are cut at it; ``tokens_cut``: those lost; ``share_fitting``: documents
    within it, so the least length whose share reaches q is the q-quantile.
    """
    rows = histogram.withColumn("tokens", F.col("n_tokens") * F.col("n_docs")).withColumn(
        "block", F.floor(F.col("n_tokens") / BLOCK_LENGTHS))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_above"),
                      F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_above")))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.join(blocks, "block")
            .withColumn("docs_longer", F.col("docs_above") + F.coalesce(F.sum("n_docs").over(within), F.lit(0)))
            .withColumn("tokens_longer", F.col("tokens_above") + F.coalesce(F.sum("tokens").over(within), F.lit(0))))
    total = histogram.agg(F.sum("n_docs").alias("all_docs"), F.sum(F.col("n_tokens") * F.col("n_docs")).alias("all_tokens"))
    cut = F.col("tokens_longer") - F.col("n_tokens") * F.col("docs_longer")
    return sums.join(F.broadcast(total)).select(
        "n_tokens", "n_docs", "docs_longer", (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_fitting"))


def at_limits(histogram: DataFrame, limits: DataFrame, limit_col: str = "limit") -> DataFrame:
    """The answers of ``limit_table`` for any limits, whether a document has that length or not.

    One row per different limit in ``limits``, which should be few; null limits are left out.
    """
    asked = limits.select(F.col(limit_col).cast("long").alias("limit")).where("limit is not null").distinct()
    beyond = F.greatest(F.col("n_tokens") - F.col("limit"), F.lit(0))
    return histogram.crossJoin(F.broadcast(asked)).groupBy("limit").agg(
        F.sum(F.when(beyond > 0, F.col("n_docs")).otherwise(0)).alias("docs_longer"),
        F.sum((F.col("n_tokens") - beyond) * F.col("n_docs")).alias("tokens_kept"),
        F.sum(beyond * F.col("n_docs")).alias("tokens_cut"), F.sum("n_docs").alias("all_docs")).select(
        F.col("limit").alias(limit_col), "docs_longer", "tokens_kept", "tokens_cut",
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_fitting"))


def context_limits(spark: SparkSession, root: str) -> DataFrame:
    """The limit table of the ``documents`` table."""
    return limit_table(cut_lineage(length_histogram(read_table(spark, root, "documents"))))
