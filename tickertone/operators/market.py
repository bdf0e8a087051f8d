"""Market boards derived from daily prices: changes, 52-week extremes,
movers, breadth and most-active lists.

Windows are partitioned by symbol, so a task holds one symbol's daily
history, whose size is bounded by the number of trading days, not by the
table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.joins import bounded_broadcast
from tickertone.operators.topk import rank_within

EXACT = "decimal(24,6)"


def price_changes(eq_rows: DataFrame) -> DataFrame:
    """Close against the previous close of the same symbol, exact to 2 places.

    ``change`` and ``pct_change`` are computed on decimals and rounded half
    to even; pct_change is null when the previous close is 0.
    """
    w = Window.partitionBy("symbol").orderBy("trade_date")
    with_prev = eq_rows.withColumn("prev_close", F.lag("close").over(w))
    close_d = F.col("close").cast(EXACT)
    prev_d = F.col("prev_close").cast(EXACT)
    change = close_d - prev_d
    pct = F.when(prev_d != 0, F.try_divide(change * 100, prev_d))
    return with_prev.select(
        "symbol", "trade_date", "close", "prev_close",
        F.bround(change, 2).cast("double").alias("change"),
        F.bround(pct, 2).cast("double").alias("pct_change"))


YEAR_FRAME_DAYS = 364


def year_extremes(eq_rows: DataFrame, highs: bool = True) -> DataFrame:
    """Rows beating the extreme of the previous 52 weeks (d-364 .. d-1)."""
    value = "high" if highs else "low"
    prior = "prior_high" if highs else "prior_low"
    w = (Window.partitionBy("symbol").orderBy(F.unix_date("trade_date"))
         .rangeBetween(-YEAR_FRAME_DAYS, -1))
    agg = F.max(value) if highs else F.min(value)
    ranked = eq_rows.select("symbol", "trade_date", value, agg.over(w).alias(prior))
    beats = F.col(value) > F.col(prior) if highs else F.col(value) < F.col(prior)
    return ranked.where(beats)


def movers(changes: DataFrame, members: DataFrame, n: int = 10, gainers: bool = True) -> DataFrame:
    """Each day's n largest percentage rises (or falls) among the members."""
    member_rows = changes.join(bounded_broadcast(members.select("symbol").distinct()),
                               "symbol", "left_semi")
    if gainers:
        moved = member_rows.where(F.col("pct_change") > 0)
        order = [F.col("pct_change").desc(), F.col("symbol").asc()]
    else:
        moved = member_rows.where(F.col("pct_change") < 0)
        order = [F.col("pct_change").asc(), F.col("symbol").asc()]
    ranked = rank_within(moved, ["trade_date"], order, n)
    return ranked.select("trade_date", F.col("rank").cast("int"), "symbol", "close",
                         "prev_close", "pct_change")


def breadth(changes: DataFrame, members: DataFrame) -> DataFrame:
    """Rising, falling and unchanged member counts per universe and day."""
    joined = (changes.where(F.col("change").isNotNull())
              .join(bounded_broadcast(members), "symbol"))
    return (joined.groupBy("universe", "trade_date")
            .agg(F.count_if(F.col("change") > 0).alias("advances"),
                 F.count_if(F.col("change") < 0).alias("declines"),
                 F.count_if(F.col("change") == 0).alias("unchanged")))


def most_active_monthly(eq_rows: DataFrame, n: int = 10) -> DataFrame:
    """Each month's n symbols with the largest total traded value."""
    monthly = (eq_rows.where(F.col("traded_value").isNotNull())
               .groupBy(F.trunc("trade_date", "month").alias("month"), "symbol")
               .agg(F.sum(F.col("traded_value").cast("decimal(30,6)")).cast("double")
                    .alias("traded_value")))
    ranked = rank_within(monthly, ["month"],
                         [F.col("traded_value").desc(), F.col("symbol").asc()], n)
    return ranked.select("month", F.col("rank").cast("int"), "symbol", "traded_value")
