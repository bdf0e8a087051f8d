"""Landed exchange feed responses unwrapped into typed tables.

Each fetch is landed as one row (feed name, fetch time, source path, body).
JSON feeds wrap their records in a ``data`` array whose values are text with
comma groups or ``-``; quote pages hide ``{"data": [quote]}`` inside a hidden
``responseDiv`` element.  Bodies that do not parse give no rows and are
listed by ``unreadable_feeds`` with their path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions import timeparts
from tickertone.functions.dates import read_day_month_year
from tickertone.functions.jsondocs import with_object
from tickertone.functions.numbers import parse_number, parse_whole_number, plain_number
from tickertone.schemas import (BREADTH_FIELDS, INDEX_FIELDS, MOVER_FIELDS,
                                QUOTE_PAGE_FIELDS, QUOTE_SNAPSHOT_FIELDS, WATCH_FIELDS, feed_schema)

FEED_KEYS = ["source_path", "fetched_at"]

# Text inside the hidden element with id responseDiv, across line breaks.
RESPONSE_DIV_PATTERN = r"(?s)<div[^>]*id=\"responseDiv\"[^>]*>(.*?)</div>"


# .../feeds/<feed>/<yyyy_MM_dd>/<HHmmss>.<ext>, the fetch time on the local clock.
FEED_PATH_PATTERN = r"feeds/([^/]+)/([0-9]{4})_([0-9]{2})_([0-9]{2})/([0-9]{2})([0-9]{2})([0-9]{2})\.[a-z]+$"


def read_landed_feeds(spark, path: str) -> DataFrame:
    """Landed feed files as (feed, fetched_at, source_path, body), one row per file.

    The feed name and the local fetch time come from the landing path.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("source_path"), F.col("value").alias("body")))

    def part(i):
        return F.regexp_extract("source_path", FEED_PATH_PATTERN, i).cast("int")

    local_day = F.make_date(part(2), part(3), part(4))
    secs = (F.unix_date(local_day).cast("long") * 86400 + part(5) * 3600 + part(6) * 60 + part(7)
            - F.lit(timeparts.LOCAL_OFFSET_SECONDS))
    return (raw.where(F.col("source_path").rlike(FEED_PATH_PATTERN))
            .select(F.regexp_extract("source_path", FEED_PATH_PATTERN, 1).alias("feed"),
                    F.timestamp_seconds(secs).alias("fetched_at"), "source_path", "body"))


def _records(feeds: DataFrame, names, fields, extra_cols=()) -> DataFrame:
    """One row per ``data`` element of the named feeds' parsable bodies."""
    parsed = with_object(feeds.where(F.col("feed").isin(*names)).select(*extra_cols, *FEED_KEYS, "body"),
                         "body", feed_schema(fields), "_b")
    return (parsed.where(F.col("_b.data").isNotNull())
            .select(*extra_cols, *FEED_KEYS, F.explode("_b.data").alias("_r")))


def unreadable_feeds(feeds: DataFrame) -> DataFrame:
    """Fetches whose JSON body does not parse to an object with ``data``."""
    json_feeds = feeds.where(F.col("feed") != F.lit("quote_page"))
    parsed = with_object(json_feeds.select("feed", *FEED_KEYS, "body"), "body", "struct<data: array<string>>", "_b")
    return parsed.where(F.col("_b.data").isNull()).select("feed", "source_path", "fetched_at")


def watch_board(feeds: DataFrame) -> DataFrame:
    """Watch board rows: open, high, low and last price per symbol and fetch."""
    r = _records(feeds, ["watch"], WATCH_FIELDS)
    return r.select(*FEED_KEYS, F.col("_r.symbol").alias("symbol"),
                    parse_number("_r.open").alias("open"),
                    parse_number("_r.high").alias("high"),
                    parse_number("_r.low").alias("low"),
                    parse_number("_r.ltP").alias("last"))


def _dash_null(c: Column) -> Column:
    return F.when(c != F.lit("-"), c)


def movers(feeds: DataFrame) -> DataFrame:
    """Top gainer and loser feeds as one typed movers table."""
    r = _records(feeds, ["gainers", "losers"], MOVER_FIELDS, extra_cols=["feed"])
    return r.select(
        "feed", *FEED_KEYS,
        _dash_null(F.col("_r.symbol")).alias("symbol"),
        _dash_null(F.col("_r.series")).alias("series"),
        parse_number("_r.openPrice").alias("open_price"),
        parse_number("_r.highPrice").alias("high_price"),
        parse_number("_r.lowPrice").alias("low_price"),
        parse_number("_r.ltp").alias("ltp"),
        parse_number("_r.previousPrice").alias("previous_price"),
        parse_number("_r.netPrice").alias("net_price"),
        parse_whole_number("_r.tradedQuantity").alias("traded_quantity"),
        parse_number("_r.turnoverInLakhs").alias("turnover_in_lakhs"),
        read_day_month_year(F.col("_r.lastCorpAnnouncementDate")).alias("last_corp_announcement_date"),
        _dash_null(F.col("_r.lastCorpAnnouncement")).alias("last_corp_announcement"))


def breadth(feeds: DataFrame) -> DataFrame:
    """Advances, declines and unchanged counts per index and fetch."""
    r = _records(feeds, ["breadth"], BREADTH_FIELDS)
    return r.select(*FEED_KEYS, F.col("_r.indice").alias("indice"),
                    parse_whole_number("_r.advances").alias("advances"),
                    parse_whole_number("_r.declines").alias("declines"),
                    parse_whole_number("_r.unchanged").alias("unchanged"))


def indices(feeds: DataFrame) -> DataFrame:
    """Index levels and changes per fetch."""
    r = _records(feeds, ["indices"], INDEX_FIELDS)
    return r.select(*FEED_KEYS, F.col("_r.name").alias("name"),
                    parse_number("_r.lastPrice").alias("last_price"),
                    parse_number("_r.change").alias("change"),
                    parse_number("_r.pChange").alias("p_change"),
                    F.col("_r.imgFileName").alias("img_file_name"))


def extract_quote_pages(feeds: DataFrame) -> DataFrame:
    """The first ``data`` record of each quote page's hidden JSON element."""
    pages = feeds.where(F.col("feed") == F.lit("quote_page"))
    payload = F.regexp_extract("body", RESPONSE_DIV_PATTERN, 1)
    parsed = with_object(pages.select("source_path", "fetched_at", "body"), payload, feed_schema(QUOTE_PAGE_FIELDS), "_b")
    first = F.get(F.col("_b.data"), 0)
    return (parsed.where(first.isNotNull())
            .select("source_path", "fetched_at",
                    first["symbol"].alias("symbol"),
                    first["companyName"].alias("company_name"),
                    parse_number(first["lastPrice"]).alias("last_price"),
                    parse_number(first["open"]).alias("open"),
                    parse_number(first["dayHigh"]).alias("day_high"),
                    parse_number(first["dayLow"]).alias("day_low"),
                    parse_number(first["previousClose"]).alias("previous_close")))


# How Spark writes JSON numbers that are very large or small.
POWER_PATTERN = r"^-?[0-9]\.[0-9]+E-?[0-9]+$"


def feed_records(feeds: DataFrame) -> DataFrame:
    """Every field of every ``data`` object of any JSON feed, without a declared layout.

    One row a field: ``position`` of the object, ``field``, and its ``number`` or ``text``.
    Text that reads as a number is one; ``-`` and null are neither.  Nested values and
    true or false are their JSON text.  Of a name given twice in an object, the last counts.
    """
    bodies = with_object(feeds.select("feed", *FEED_KEYS, "body"), "body", "struct<data: array<string>>", "_b")
    entries = F.map_entries(F.from_json("item", "map<string,string>"))
    objects = (bodies.where(F.col("_b.data").isNotNull())
               .select("feed", *FEED_KEYS, F.posexplode("_b.data").alias("position", "item"))
               .select("*", F.explode(F.array(entries)).alias("held")))
    repeated = lambda name, at: F.array_contains(F.slice("held.key", at + 2, F.size("held")), name)
    fields = objects.select("feed", *FEED_KEYS, "position", "item",
                            F.explode(F.filter("held", lambda entry, at: ~repeated(entry["key"], at))).alias("f"))
    value = F.col("f.value")
    # A text may look like such a number by chance; only then is the value's JSON type looked up.
    kind = F.schema_of_variant(F.try_element_at(F.from_json("item", "map<string,variant>"), F.col("f.key")))
    power = F.when(value.rlike(POWER_PATTERN), F.when(F.coalesce(kind != "STRING", F.lit(True)), value.try_cast("double")))
    return (fields.withColumn("number", F.coalesce(parse_number(value), power))
            .select("feed", *FEED_KEYS, "position", F.col("f.key").alias("field"),
                    F.when(F.col("number").isNull(), _dash_null(value)).alias("text"), "number"))


def landing_rows(quotes: DataFrame) -> DataFrame:
    """Page quotes as rows of the minute files that quote jobs read.

    ``file_name`` is the local minute of the fetch; ``row_index`` numbers a file's quotes by
    fetch time and source path, from 0.
    """
    day = F.date_format(timeparts.local_date("fetched_at"), "yyyy_MM_dd")
    name = F.concat(day, F.lit("/stock_data_"), timeparts.local_hour("fetched_at"), F.lit("_"),
                    timeparts.local_minute("fetched_at"), F.lit(".csv"))
    order = Window.partitionBy("file_name").orderBy("fetched_at", "source_path")
    return quotes.withColumn("file_name", name).select(
        "file_name", (F.row_number().over(order) - 1).cast("long").alias("row_index"), "symbol", "company_name",
        "last_price", "open", "day_high", "day_low", "previous_close")


def landed_columns(rows: DataFrame) -> DataFrame:
    """``landing_rows`` under the column names of landed files, all text, plus ``file_name``."""
    given = {"symbol": F.col("symbol"), "companyName": F.col("company_name"), "lastPrice": plain_number("last_price"),
             "open": plain_number("open"), "dayHigh": plain_number("day_high"), "dayLow": plain_number("day_low"),
             "previousClose": plain_number("previous_close")}
    return rows.select("row_index", *[given.get(name, F.lit(None).cast("string")).alias(name)
                                                       for name in QUOTE_SNAPSHOT_FIELDS], "file_name")


def to_json_records(df: DataFrame, fields) -> Column:
    """A JSON object of ``fields`` with nulls written as JSON null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
