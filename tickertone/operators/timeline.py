"""The company timeline: minute price and minute digest on one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions import timeparts

TIMELINE_COLUMNS = ["symbol", "minute_ts", "trade_date", "hour", "minute", "last_price",
                    "day_high", "day_low", "n_posts", "mean_polarity", "top_posts"]


def timeline(minute_quotes: DataFrame, digests: DataFrame) -> DataFrame:
    """Full outer join of kept minute snapshots and digests on (symbol, minute_ts)."""
    q = minute_quotes.select("symbol", "minute_ts", "last_price", "day_high", "day_low")
    d = digests.select("symbol", "minute_ts", "top_posts")
    return finish_timeline(q.join(d, ["symbol", "minute_ts"], "full_outer"))


def finish_timeline(j: DataFrame) -> DataFrame:
    """Local parts, post count and mean polarity of joined (quote, digest) rows."""
    pol = F.transform("top_posts", lambda p: p["polarity"])
    mean_pol = F.aggregate(pol, F.lit(0.0), lambda a, x: a + x) / F.size("top_posts")
    return j.select(
        "symbol", "minute_ts",
        timeparts.local_date("minute_ts").alias("trade_date"),
        timeparts.local_hour("minute_ts").alias("hour"),
        timeparts.local_minute("minute_ts").alias("minute"),
        "last_price", "day_high", "day_low",
        F.when(F.col("top_posts").isNull(), F.lit(0)).otherwise(F.size("top_posts")).cast("int").alias("n_posts"),
        F.when(F.col("top_posts").isNotNull(), mean_pol).alias("mean_polarity"),
        "top_posts")
