"""Quote series operators: hourly roll-up, bars, running range, quantiles,
time slices and long form.

Prices are summed as exact decimals and divided once as doubles, so a mean
does not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions import timeparts

PRICE_DECIMAL = "decimal(30,8)"


def exact_mean(c) -> Column:
    """Mean of non-null values, summed as decimals; null for no value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(PRICE_DECIMAL)).cast("double") / F.count(col)


def hourly_rollup(quotes: DataFrame, zero_fill: bool = False) -> DataFrame:
    """Per (symbol, trade_date, hour): highest day high, lowest day low and
    mean last price of the hour's snapshots.

    These are day-to-date extremes, not the hour's own range.  With
    ``zero_fill`` a missing price counts as 0, for consumers that expect
    gaps filled with zeros.
    """
    df = quotes
    if zero_fill:
        df = df.fillna(0.0, subset=["last_price", "day_high", "day_low"])
    return (df.groupBy("symbol", "trade_date", "hour")
            .agg(F.max("day_high").alias("high"), F.min("day_low").alias("low"),
                 exact_mean("last_price").alias("avg_price")))


def last_snapshot_per_minute(quotes: DataFrame) -> DataFrame:
    """One snapshot per (symbol, minute_ts): latest quote_ts, then row_index."""
    w = Window.partitionBy("symbol", "minute_ts").orderBy(
        F.col("quote_ts").desc(), F.col("row_index").desc())
    return (quotes.withColumn("minute_ts", timeparts.minute_start("quote_ts"))
            .withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn"))


def candles(quotes: DataFrame, seconds: int = 300) -> DataFrame:
    """Price bars of ``seconds`` per symbol, UTC-aligned.

    open/close are the first/last priced snapshot by (quote_ts, row_index);
    high/low the extremes; n_snapshots counts every row of the bar.
    """
    bar = timeparts.floor_ts("quote_ts", seconds)
    order_key = F.struct(F.col("quote_ts"), F.col("row_index"))
    priced = F.col("last_price").isNotNull()
    return (quotes.withColumn("bar_start", bar)
            .groupBy("symbol", "bar_start")
            .agg(F.min_by(F.when(priced, F.col("last_price")), F.when(priced, order_key)).alias("open"),
                 F.max("last_price").alias("high"),
                 F.min("last_price").alias("low"),
                 F.max_by(F.when(priced, F.col("last_price")), F.when(priced, order_key)).alias("close"),
                 F.count(F.lit(1)).alias("n_snapshots")))


def running_day_range(quotes: DataFrame) -> DataFrame:
    """Each snapshot with the day's opening price and running high and low."""
    order = [F.col("quote_ts"), F.col("row_index")]
    frame = (Window.partitionBy("symbol", "trade_date").orderBy(*order)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return quotes.select(
        "symbol", "quote_ts", "row_index", "trade_date", "last_price",
        F.first("last_price", ignorenulls=True).over(frame).alias("run_open"),
        F.max("last_price").over(frame).alias("run_high"),
        F.min("last_price").over(frame).alias("run_low"))


def price_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of last_price per symbol and day.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches before the shuffle; an accuracy of 10,000 bounds the rank error
    by 0.01% of the group size.
    """
    return (quotes.where(F.col("last_price").isNotNull())
            .groupBy("symbol", "trade_date")
            .agg(F.count("last_price").alias("n_prices"),
                 F.percentile_approx("last_price", [0.5, 0.9], accuracy).alias("_q"))
            .select("symbol", "trade_date", "n_prices",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def recent(quotes: DataFrame, as_of: Column, minutes: int = 10) -> DataFrame:
    """Rows with quote_ts in (as_of - minutes, as_of]."""
    lo = as_of - F.expr(f"INTERVAL {int(minutes)} MINUTES")
    return quotes.where((F.col("quote_ts") > lo) & (F.col("quote_ts") <= as_of))


def local_hour_start(ts: Column) -> Column:
    """Start of the local (UTC+05:30) hour that holds ``ts``, as a UTC instant."""
    secs = F.unix_seconds(ts) + F.lit(timeparts.LOCAL_OFFSET_SECONDS)
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600 - F.lit(timeparts.LOCAL_OFFSET_SECONDS))


def previous_hour(quotes: DataFrame, as_of: Column) -> DataFrame:
    """Rows of the last complete local hour before ``as_of``."""
    h = local_hour_start(as_of)
    return quotes.where((F.col("quote_ts") >= h - F.expr("INTERVAL 1 HOUR"))
                        & (F.col("quote_ts") < h))


PRICE_FIELDS = ["open", "day_high", "day_low", "last_price", "close_price"]


def unpivot_prices(quotes: DataFrame) -> DataFrame:
    """Long form: one row per snapshot and price field, nulls kept."""
    return quotes.unpivot(["symbol", "quote_ts", "row_index"], PRICE_FIELDS,
                          "field", "value")
