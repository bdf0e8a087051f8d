"""Prepare a document corpus for training, stage by stage.

Each stage reads what the one before it kept and returns documents in the same columns;
the last adds token ids.  ``run`` writes every stage's result to the shared folder and
reads it again, so a lost executor costs a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.llm import bpe, decontaminate, ngram_join, quality, secrets
from tickertone.session import fresh_folder
from tickertone.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.accepted(docs, read_table(spark, root, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return decontaminate.decontaminate(docs, read_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by the name of their kind."""
    return secrets.redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text."""
    return bpe.encode(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
