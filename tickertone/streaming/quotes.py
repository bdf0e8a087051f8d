"""Streaming forms of the quote jobs.

Landed minute files are read as a file stream under the declared column
list; the checkpoint records which files were converted, so a restart skips
them and each file is converted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions import timeparts
from tickertone.operators.quotes import PRICE_DECIMAL
from tickertone.sources.quotes import curate_snapshots

ROLLUP_LATENESS = "1 minute"


def curate_stream(raw: DataFrame) -> DataFrame:
    """Curated quotes of each newly landed file; no state, no wall clock."""
    return curate_snapshots(raw)


def hourly_rollup_stream(raw: DataFrame, lateness: str = ROLLUP_LATENESS) -> DataFrame:
    """Each local hour's roll-up, emitted once when the hour has passed.

    Windows are one hour long and start 30 minutes past the UTC hour, which
    is the top of the hour at UTC+05:30.
    """
    q = curate_snapshots(raw).withWatermark("quote_ts", lateness)
    grouped = (q.groupBy(F.window("quote_ts", "1 hour", "1 hour", "30 minutes").alias("w"), "symbol")
               .agg(F.max("day_high").alias("high"), F.min("day_low").alias("low"),
                    F.sum(F.col("last_price").cast(PRICE_DECIMAL)).alias("_sum"),
                    F.count("last_price").alias("_n")))
    return grouped.select(
        "symbol", timeparts.local_date("w.start").alias("trade_date"),
        timeparts.local_hour("w.start").alias("hour"), "high", "low",
        (F.col("_sum").cast("double") / F.col("_n")).alias("avg_price"))
