"""Would trading on the mood of posts have paid?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions import timeparts
from tickertone.functions.sentiment import exact_mean
from tickertone.operators.joins import bounded_broadcast

# Posts from this local time on belong to the next trading day.
OPENING_SECONDS = 9 * 3600
# A mood nearer to neutral gives no position.
NEUTRAL = 1e-9


def opening_moods(mentions: DataFrame, days: DataFrame) -> DataFrame:
    """Mean polarity per symbol from one trading day's opening to just before the next one's.

    The calendar ``days`` (distinct trade_date) is spread over the days between, so posts find
    their trading day by an equal date.
    """
    spans = days.select("trade_date", F.lag("trade_date").over(Window.orderBy("trade_date")).alias("previous"))
    dated = spans.where("previous is not null").select(
        "trade_date", F.explode(F.sequence("previous", F.date_sub("trade_date", 1))).alias("opened"))
    opened = timeparts.local_date("ts", timeparts.LOCAL_OFFSET_SECONDS - OPENING_SECONDS)
    return (mentions.select("symbol", "polarity", opened.alias("opened")).join(bounded_broadcast(dated), "opened")
            .groupBy("symbol", "trade_date").agg(exact_mean("polarity").alias("mood")))


def backtest(mentions: DataFrame, prices: DataFrame) -> DataFrame:
    """Hold each share for the day, long after a good mood and short after a bad one.

    ``prices`` are daily rows with open and close; those without a positive open or a close
    are passed over.  Every trading day from the first position on has a row.
    """
    usable = prices.where("open > 0 and close is not null and trade_date is not null").select("symbol", "trade_date", "open", "close")
    days = usable.select("trade_date").distinct()
    held = opening_moods(mentions, days).where(F.abs("mood") > NEUTRAL).join(usable, ["symbol", "trade_date"])
    earned = (F.col("close") / F.col("open") - 1) * F.signum("mood")
    daily = held.groupBy("trade_date").agg(F.count_if(F.col("mood") > 0).alias("n_long"), F.count_if(F.col("mood") < 0).alias("n_short"),
                                           exact_mean(earned).alias("day_return"))
    # One row a trading day, so a single ordered window is small.
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(daily, "trade_date", "left").withColumn("started", F.count("day_return").over(so_far)).fillna(
        0, ["n_long", "n_short", "day_return"])
    return filled.withColumn("growth", F.product(1 + F.col("day_return")).over(so_far)).where("started > 0").drop("started")
