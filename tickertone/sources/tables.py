"""Access to the raw tables a deployment lands under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored at ``{root}/{name}.parquet``.

    Column pruning and filter pushdown reach the scan through Catalyst, so
    callers simply select what they need.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
