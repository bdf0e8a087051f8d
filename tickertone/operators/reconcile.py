"""Checking the prices collected during a day against the official ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import semi_join

# The largest difference that still counts as agreement: half of the smallest price step.
TOLERANCE = 0.005

PRICES = ["open", "high", "low", "last"]


def _newest(price: str) -> Column:
    """The latest price that isn't null."""
    return F.max(F.when(F.col(price).isNotNull(), F.struct("quote_ts", "row_index", price)))[price]


def landed_days(quotes: DataFrame) -> DataFrame:
    """What the collected quotes say about each symbol's day."""
    return quotes.where("symbol is not null and trade_date is not null").groupBy("symbol", "trade_date").agg(
        _newest("open").alias("landed_open"), F.max("day_high").alias("landed_high"),
        F.min("day_low").alias("landed_low"), _newest("last_price").alias("landed_last"))


def reconcile(quotes: DataFrame, official: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Each symbol's day on either side, with what is missing or differs.

    Official rows count only for symbols that were ever collected, on dates when anything was.
    """
    landed = landed_days(quotes)
    expected = official.select("symbol", "trade_date", *[F.col(p).alias(f"official_{p}") for p in PRICES], F.lit(True).alias("known"))
    for key in ("symbol", "trade_date"):
        expected = semi_join(expected, landed.select(key).distinct(), key)
    both = landed.withColumn("collected", F.lit(True)).join(expected, ["symbol", "trade_date"], "full_outer")
    apart = [F.coalesce(F.abs(F.col(f"landed_{p}") - F.col(f"official_{p}")) > tolerance, F.lit(False)) for p in PRICES]
    status = (F.when(F.col("collected").isNull(), "no_quotes").when(F.col("known").isNull(), "no_eod")
              .when(apart[0] | apart[1] | apart[2] | apart[3], "differs").otherwise("agrees"))
    return both.select("symbol", "trade_date", status.alias("status"),
                       *[f"{side}_{p}" for side in ("landed", "official") for p in PRICES])
