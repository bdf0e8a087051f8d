"""End-of-day price files: one typed row per symbol, series and day."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import read_day_month_year

EOD_COLUMNS = ["symbol", "series", "trade_date", "open", "high", "low", "close", "last",
               "prev_close", "volume", "traded_value", "total_trades", "isin"]


def load_eod(rows: DataFrame) -> DataFrame:
    """Typed daily prices from landed end-of-day rows.

    Whole rows that repeat count once.  ``trade_date`` reads the file's
    ``dd-MMM-yyyy`` stamp, month name in any case.
    """
    distinct = rows.dropDuplicates()
    return distinct.select(
        "symbol", "series",
        read_day_month_year(F.col("timestamp")).alias("trade_date"),
        "open", "high", "low", "close", "last",
        F.col("prevclose").alias("prev_close"),
        F.col("tottrdqty").cast("long").alias("volume"),
        F.col("tottrdval").alias("traded_value"),
        F.col("totaltrades").cast("long").alias("total_trades"),
        "isin")


def equity_rows(eod: DataFrame) -> DataFrame:
    """Rows of the regular equity series."""
    return eod.where(F.col("series") == F.lit("EQ"))


# Columns of a published end-of-day CSV, in file order.
EOD_FILE_COLUMNS = [
    ("symbol", "string"), ("series", "string"), ("open", "double"), ("high", "double"),
    ("low", "double"), ("close", "double"), ("last", "double"), ("prevclose", "double"),
    ("tottrdqty", "bigint"), ("tottrdval", "double"), ("timestamp", "string"),
    ("totaltrades", "bigint"), ("isin", "string"),
]
EOD_FILE_DDL = ", ".join(f"{name} {kind}" for name, kind in EOD_FILE_COLUMNS)

_LINES_SCHEMA = "file_name string, line_no long, line string"


def _unzip_lines(batches):
    """Lines of the CSV inside each zipped day file (runs inside tasks).

    The member named like the archive (``x.csv`` inside ``x.csv.zip``) is read;
    when there is none, the first member is used.  The header line is skipped.
    """
    import pandas as pd
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            name = path.rsplit("/", 1)[-1]
            wanted = name[:-4] if name.lower().endswith(".zip") else name
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = zf.namelist()
                    if not members:
                        continue
                    member = wanted if wanted in members else members[0]
                    text = zf.read(member).decode("utf-8")
            except zipfile.BadZipFile:
                continue
            for i, line in enumerate(text.splitlines()[1:], start=2):
                if line.strip():
                    out.append((member.rsplit("/", 1)[-1], i, line))
        yield pd.DataFrame(out, columns=["file_name", "line_no", "line"])


def read_eod_zips(spark: SparkSession, path: str) -> DataFrame:
    """Rows of zipped end-of-day CSV files, shaped like the landed rows table.

    Each zip is read and unpacked by the task that holds it; the CSV lines
    are then parsed by Spark under a declared schema.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    lines = files.mapInPandas(_unzip_lines, _LINES_SCHEMA)
    parsed = lines.select("file_name", F.from_csv("line", EOD_FILE_DDL).alias("r"))
    return parsed.select("file_name", *[F.col("r")[name].alias(name) for name, _ in EOD_FILE_COLUMNS])
