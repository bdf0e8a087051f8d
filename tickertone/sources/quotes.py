"""Minute quote snapshots: landed CSV rows to typed, curated quotes.

A collector lands one CSV per minute under
``.../stock_data/yyyy_MM_dd/stock_data_H_M.csv`` (local time, hour and minute
unpadded); every value is text.  The snapshot time is taken from the file
path, anchored at its end so digits elsewhere in the path are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.functions import timeparts
from tickertone.functions.numbers import parse_number
from tickertone.functions.text import unescape_amp
from tickertone.schemas import QUOTE_SNAPSHOT

# yyyy_MM_dd folder and stock_data_H_M.csv file name at the end of the path.
PATH_TIME_PATTERN = r"([0-9]{4})_([0-9]{2})_([0-9]{2})/stock_data_([0-9]{1,2})_([0-9]{1,2})\.csv$"


def read_landed_csv(spark: SparkSession, path: str, streaming: bool = False,
                    max_files_per_trigger: int | None = None, gathered: bool = False) -> DataFrame:
    """Read landed snapshot CSV files as text under the declared columns.

    The first, unnamed column is the file's row index.  Adds ``file_path``
    from the file metadata.  ``gathered`` files hold the rows of many minute
    files, and name each row's own in a last column.
    """
    reader = spark.readStream if streaming else spark.read
    schema = T.StructType([*QUOTE_SNAPSHOT, T.StructField("file_path", T.StringType())]) if gathered else QUOTE_SNAPSHOT
    # Only a field without anything is null; an empty one in quotation marks stays empty text.
    reader = (reader.schema(schema).option("header", "true").option("escape", '"').option("nullValue", "\0")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(path)
    if gathered:
        return df
    return df.withColumn("file_path", F.col("_metadata.file_path"))


def path_time(file_path) -> dict:
    """Local trade date, hour and minute parsed from a landed file path.

    The path's tail (``yyyy_MM_dd/stock_data_H_M.csv``) is matched once and
    split; the same expression feeds all three parts, so it is evaluated
    once per row.  Without a tail it is null, and so is every part; a
    condition around the parts would have it evaluated anew for each.
    """
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    tail = F.nullif(F.regexp_extract(c, PATH_TIME_PATTERN, 0), F.lit(""))
    parts = F.split(tail, "[_/.]")
    return {
        "trade_date": F.try_to_date(tail.substr(1, 10), "yyyy_MM_dd"),
        "hour": F.element_at(parts, 6).cast("int"),
        "minute": F.element_at(parts, 7).cast("int"),
    }


def curate_snapshots(raw: DataFrame, *more: Column) -> DataFrame:
    """Typed quotes: one row per landed row, repeats kept, nulls kept.

    ``quote_ts`` is the path's local minute as a UTC instant.  Prices use the
    comma-group number rule; ``-``, blanks and malformed text become null.
    ``more`` adds columns made from the landed ones.
    """
    t = path_time("file_path")
    return raw.select(
        unescape_amp("symbol").alias("symbol"),
        F.col("companyName").alias("company_name"),
        timeparts.local_wall_to_utc(t["trade_date"], t["hour"], t["minute"]).alias("quote_ts"),
        t["trade_date"].alias("trade_date"),
        t["hour"].alias("hour"),
        t["minute"].alias("minute"),
        F.col("row_index").cast("long").alias("row_index"),
        parse_number("lastPrice").alias("last_price"),
        parse_number("open").alias("open"),
        parse_number("dayHigh").alias("day_high"),
        parse_number("dayLow").alias("day_low"),
        parse_number("closePrice").alias("close_price"),
        *more)


def read_quotes(spark: SparkSession, path: str, trade_date: str | None = None,
                hour: int | None = None, minute: int | None = None,
                symbol: str | None = None) -> DataFrame:
    """Stored curated quotes, narrowed to a date, hour, minute and symbol.

    The store is partitioned by trade_date, so a date reads one partition.
    """
    df = spark.read.parquet(path)
    if trade_date is not None:
        df = df.where(F.col("trade_date") == F.lit(trade_date).cast("date"))
    if hour is not None:
        df = df.where(F.col("hour") == hour)
    if minute is not None:
        df = df.where(F.col("minute") == minute)
    if symbol is not None:
        df = df.where(F.col("symbol") == F.lit(symbol))
    return df


def read_quotes_minute(spark: SparkSession, path: str, symbol: str, trade_date: str,
                       hour: int, minute: int) -> DataFrame:
    """One symbol's stored quotes of one local minute, reading one date partition."""
    return read_quotes(spark, path, trade_date, hour, minute, symbol)
