"""Trading calendar: weekdays less fixed yearly holidays.

The calendar is generated as a date dimension with ``sequence``; every
operation on it is a join, so date columns of any size are handled on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Market holidays that fall on the same (month, day) every year:
# 26 January, 1 May, 15 August, 2 October, 25 December.
FIXED_HOLIDAYS = [(1, 26), (5, 1), (8, 15), (10, 2), (12, 25)]


def is_holiday(d: Column, holidays=FIXED_HOLIDAYS) -> Column:
    md = F.month(d) * 100 + F.dayofmonth(d)
    return md.isin(*[m * 100 + day for m, day in holidays])


def is_trading_day(d: Column, holidays=FIXED_HOLIDAYS) -> Column:
    # dayofweek: 1 = Sunday ... 7 = Saturday
    return ~F.dayofweek(d).isin(1, 7) & ~is_holiday(d, holidays)


def days_between(start: Column, end: Column) -> Column:
    """Array of dates from start to end inclusive; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))


def trading_days(ranges: DataFrame, start_col: str = "start", end_col: str = "end",
                 holidays=FIXED_HOLIDAYS) -> DataFrame:
    """Trading days of each (start, end) range, both ends rolled back first."""
    s = roll_back(F.col(start_col), holidays)
    e = roll_back(F.col(end_col), holidays)
    return (ranges.withColumn("trade_date", F.explode(days_between(s, e)))
            .where(is_trading_day(F.col("trade_date"), holidays)))


def roll_back(d: Column, holidays=FIXED_HOLIDAYS) -> Column:
    """The latest trading day on or before ``d``, however long a closure is."""
    # Every week has five weekdays, so this many weeks hold more weekdays than there are holidays.
    weeks = len(holidays) // 5 + 1
    candidates = F.sequence(F.date_sub(d, 7 * weeks - 1), d)
    trading = F.filter(candidates, lambda x: is_trading_day(x, holidays))
    return F.element_at(trading, -1)


def eod_file_name(d: Column) -> Column:
    """End-of-day file name of a day, such as ``cm08NOV2011bhav.csv``."""
    return F.concat(F.lit("cm"), F.upper(F.date_format(d, "ddMMMyyyy")), F.lit("bhav.csv"))


def trading_calendar(loaded_dates: DataFrame, date_col: str = "trade_date", holidays=FIXED_HOLIDAYS) -> DataFrame:
    """Every day from the first loaded one, rolled back to a trading day, to the last.

    ``trading_day`` is the latest trading day on or before the date; days that are no
    trading days have no ``file_name``.
    """
    day = F.col("calendar_date")
    bounds = loaded_dates.agg(roll_back(F.min(date_col), holidays).alias("start"), F.max(date_col).alias("end"))
    return (bounds.select(F.explode(days_between(F.col("start"), F.col("end"))).alias("calendar_date"))
            .select("calendar_date", is_holiday(day, holidays).alias("is_holiday"), is_trading_day(day, holidays).alias("is_trading_day"),
                    roll_back(day, holidays).alias("trading_day"), F.when(is_trading_day(day, holidays), eod_file_name(day)).alias("file_name")))


def missing_days(loaded_dates: DataFrame, date_col: str = "trade_date",
                 holidays=FIXED_HOLIDAYS) -> DataFrame:
    """Trading days between the first and last loaded day that have no data."""
    bounds = loaded_dates.agg(F.min(date_col).alias("start"), F.max(date_col).alias("end"))
    calendar = bounds.select(F.explode(days_between(F.col("start"), F.col("end"))).alias("trade_date"))
    calendar = calendar.where(is_trading_day(F.col("trade_date"), holidays))
    loaded = loaded_dates.select(F.col(date_col).alias("trade_date")).distinct()
    return (calendar.join(loaded, "trade_date", "left_anti")
            .select("trade_date", eod_file_name(F.col("trade_date")).alias("file_name")))
