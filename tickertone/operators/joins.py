"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be shipped whole to every executor.
BROADCAST_ROW_LIMIT = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is within ``limit``, else ``df``.

    Without the hint, Catalyst and adaptive execution pick the strategy from
    statistics (sort-merge or shuffled hash for equi-joins).
    """
    return F.broadcast(df) if row_count_at_most(df, limit) else df


def semi_join(df: DataFrame, keys: DataFrame, on, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` with a match in ``keys`` (each row once)."""
    return df.join(bounded_broadcast(keys, limit), on, "left_semi")


def sieve_by(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``df`` with ``_sifted``: false only where ``key`` is certainly not in the one column of ``keys``.

    The sieve has a bit for each of 2**24 hashes, so its size is fixed and it can be
    broadcast whatever the number of keys.  Rows that fall through need no shuffle.
    """
    hashed = F.xxhash64(F.col(keys.columns[0]))
    sieve = (keys.select(F.shiftrightunsigned(hashed, 46).alias("_cell"), F.expr("1L").alias("_one"), hashed.bitwiseAND(F.lit(63)).cast("int").alias("_bit"))
             .groupBy("_cell").agg(F.bit_or(F.expr("shiftleft(_one, _bit)")).alias("_bits")))
    own = F.xxhash64(F.col(key))
    return (df.withColumn("_cell", F.shiftrightunsigned(own, 46)).join(F.broadcast(sieve), "_cell", "left")
            .withColumn("_sifted", F.coalesce(F.getbit("_bits", own.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False)))
            .drop("_cell", "_bits"))
