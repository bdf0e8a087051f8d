"""Fixed dimensions: tracked companies, securities master, lot sizes, index
membership.

These tables are small and do not grow with the fact data, which is what
makes them safe to broadcast (see ``tickertone.operators.joins``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertone.functions.text import unescape_amp

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("company_name", T.StringType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("pct_chg", T.DoubleType()),
    T.StructField("wk52_high", T.DoubleType()),
    T.StructField("wk52_low", T.DoubleType()),
    T.StructField("market_cap_cr", T.DoubleType()),
])


def read_watchlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the tracked-company CSV, whose quoted header names span lines."""
    return (spark.read.schema(WATCHLIST_SCHEMA)
            .option("header", "true").option("multiLine", "true")
            .csv(path))


def load_watchlist(watchlist: DataFrame) -> DataFrame:
    """Tracked companies keyed by ticker.

    The ticker column is ``company_name``; one ticker is stored HTML-escaped,
    so ``&amp;`` becomes ``&`` and surrounding white space is trimmed.
    """
    return watchlist.select(
        F.trim(unescape_amp("company_name")).alias("symbol"),
        "last_price", "pct_chg", "wk52_high", "wk52_low", "market_cap_cr")


def tracked_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct tracked tickers, the dimension for mention tagging."""
    return (load_watchlist(watchlist).select("symbol")
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct())


# The master file keeps its own header line as a data row with this symbol.
MASTER_HEADER_SYMBOL = "SYMBOL"


def load_symbol_master(securities: DataFrame) -> DataFrame:
    """Symbol-to-name dimension without the stray header row."""
    return (securities.where(~F.col("symbol").eqNullSafe(F.lit(MASTER_HEADER_SYMBOL)))
            .select("symbol", F.col("name_of_company").alias("name")))


def read_symbol_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the master CSV as published (Latin-1, header line included)."""
    return (spark.read.option("header", "true").option("encoding", "ISO-8859-1")
            .csv(path)
            .select(F.trim(F.col("SYMBOL")).alias("symbol"),
                    F.col("NAME OF COMPANY").alias("name_of_company")))


def read_lot_size_file(spark: SparkSession, path: str) -> DataFrame:
    """The lot-size file as (line_no, line), numbered from 1.

    The file is a fixed, small dimension, so it is read whole and split.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = F.split(F.regexp_replace("value", "\r", ""), "\n")
    return (whole.select(F.posexplode(lines).alias("_i", "line"))
            .select((F.col("_i") + 1).cast("long").alias("line_no"), "line"))


def parse_lot_sizes(lines: DataFrame) -> DataFrame:
    """Symbol-to-lot-size dimension from the raw lot-size file lines.

    Skips empty lines, lines without a comma and header lines (any case of
    ``symbol``).  The symbol is the second field and the lot size the third,
    trimmed; a lot that is blank or not an integer is null.  When a symbol
    repeats, the line with the greatest ``line_no`` wins.
    """
    fields = F.split(F.col("line"), ",")
    kept = (lines.where((F.col("line") != "") & F.col("line").contains(",")
                        & ~F.lower(F.col("line")).contains("symbol"))
            .select("line_no",
                    F.trim(F.element_at(fields, 2)).alias("symbol"),
                    F.trim(F.try_element_at(fields, F.lit(3))).alias("_lot")))
    kept = kept.withColumn(
        "lot_size", F.when(F.col("_lot").rlike(r"^[+-]?[0-9]+$"), F.col("_lot").try_cast("long")))
    latest = Window.partitionBy("symbol").orderBy(F.col("line_no").desc())
    return (kept.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1")
            .select("symbol", "lot_size"))


def load_members(index_members: DataFrame, universe: str | None = None) -> DataFrame:
    """Index membership with symbols trimmed and upper-cased, each once."""
    df = index_members
    if universe is not None:
        df = df.where(F.col("universe") == F.lit(universe))
    return (df.select("universe", F.upper(F.trim("symbol")).alias("symbol"))
            .where(F.col("symbol").isNotNull()).distinct())
