"""Inputs shared by the jobs: each derives a typed view from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.sources import dims, posts, quotes
from tickertone.sources.tables import read_table


def post_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "post_records")


def decoded_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.decode_posts(post_records(spark, root))


def symbols(spark: SparkSession, root: str) -> DataFrame:
    return dims.tracked_symbols(read_table(spark, root, "watchlist"))


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_words")


def curated_quotes(spark: SparkSession, root: str) -> DataFrame:
    return quotes.curate_snapshots(read_table(spark, root, "quote_snapshots"))
