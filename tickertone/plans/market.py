"""Jobs over end-of-day prices, index membership and landed exchange feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.dates import read_listing_date
from tickertone.operators import calendar, market, screens
from tickertone.operators.joins import bounded_broadcast
from tickertone.session import fresh_folder
from tickertone.sinks.tables import write_feed_records, write_quarantine
from tickertone.sources import dims, eod, feeds
from tickertone.sources.tables import read_table


def _eod(spark: SparkSession, root: str) -> DataFrame:
    return eod.load_eod(read_table(spark, root, "eod_rows"))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return market.price_changes(eod.equity_rows(_eod(spark, root)))


def eod_archive_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed daily prices, one row per symbol, series and day."""
    return _eod(spark, root)


def missing_eod_days(spark: SparkSession, root: str) -> DataFrame:
    """Trading days between the first and last loaded day with no file."""
    return calendar.missing_days(_eod(spark, root).select("trade_date"))


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Holidays, trading days and file names over the range of loaded days."""
    return calendar.trading_calendar(_eod(spark, root).select("trade_date"))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Daily change and percentage change against the previous close."""
    return _changes(spark, root)


def new_year_highs(spark: SparkSession, root: str) -> DataFrame:
    """Shares whose day high beats the previous 52 weeks' high."""
    return market.year_extremes(eod.equity_rows(_eod(spark, root)), highs=True)


def new_year_lows(spark: SparkSession, root: str) -> DataFrame:
    """Shares whose day low falls under the previous 52 weeks' low."""
    return market.year_extremes(eod.equity_rows(_eod(spark, root)), highs=False)


def _members(spark: SparkSession, root: str, universe: str | None = None) -> DataFrame:
    return dims.load_members(read_table(spark, root, "index_members"), universe)


def top_gainers(spark: SparkSession, root: str, universe: str = "MAIN 50", n: int = 10) -> DataFrame:
    """Each day's n largest rises among a universe's members."""
    return market.movers(_changes(spark, root), _members(spark, root, universe), n, gainers=True)


def top_losers(spark: SparkSession, root: str, universe: str = "MAIN 50", n: int = 10) -> DataFrame:
    """Each day's n largest falls among a universe's members."""
    return market.movers(_changes(spark, root), _members(spark, root, universe), n, gainers=False)


def market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Advances, declines and unchanged per universe and day."""
    return market.breadth(_changes(spark, root), _members(spark, root))


def most_active_monthly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each month's n most traded shares by value."""
    return market.most_active_monthly(eod.equity_rows(_eod(spark, root)), n)


def _feeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_feeds")


def watch_board_load(spark: SparkSession, root: str) -> DataFrame:
    return feeds.watch_board(_feeds(spark, root))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed bodies that do not parse, with their path."""
    return feeds.unreadable_feeds(_feeds(spark, root))


def exchange_feed_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every field of every JSON feed, whatever its layout, stored by feed and local date.

    The records go to ``out``, or to a new folder under the shared checkpoint folder;
    bodies that do not parse are set aside beside them.
    """
    out = out or fresh_folder(spark, "feed-records")
    records = feeds.feed_records(_feeds(spark, root))
    write_feed_records(records, f"{out}/records")
    write_quarantine(feed_rejects(spark, root), f"{out}/quarantine", "market_feeds")
    return spark.read.schema(records.schema).parquet(f"{out}/records").select(*records.columns)


def movers_feed_load(spark: SparkSession, root: str) -> DataFrame:
    return feeds.movers(_feeds(spark, root))


def breadth_feed_load(spark: SparkSession, root: str) -> DataFrame:
    return feeds.breadth(_feeds(spark, root))


def index_feed_load(spark: SparkSession, root: str) -> DataFrame:
    return feeds.indices(_feeds(spark, root))


def board_in_universe(spark: SparkSession, root: str, universe: str = "MAIN 50") -> DataFrame:
    """Watch-board rows of one universe's members."""
    members = _members(spark, root, universe).select("symbol")
    return watch_board_load(spark, root).join(bounded_broadcast(members), "symbol", "left_semi") \
        .select("source_path", "fetched_at", "symbol", "open", "high", "low", "last")


def board_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Watch-board rows as JSON records that keep null fields."""
    board = watch_board_load(spark, root)
    return board.select("source_path", "symbol",
                        feeds.to_json_records(board, ["symbol", "open", "high", "low", "last"])
                        .alias("json"))


def list_indices(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct index name seen in index feeds, exactly as given."""
    return index_feed_load(spark, root).select("name").where(F.col("name").isNotNull()).distinct()


def index_quote(spark: SparkSession, root: str, probe: str = "main 50") -> DataFrame:
    """Index feed rows whose name matches ``probe`` ignoring case."""
    return index_feed_load(spark, root).where(F.upper("name") == F.upper(F.lit(probe)))


def validate_indices(spark: SparkSession, root: str) -> DataFrame:
    """Each breadth-feed index name flagged as known to the index feeds."""
    known = list_indices(spark, root).select(F.upper("name").alias("_known")).distinct()
    cands = breadth_feed_load(spark, root).select("indice").distinct()
    flagged = cands.join(bounded_broadcast(known), F.upper("indice") == F.col("_known"), "left")
    return flagged.select(
        "indice",
        F.when(F.col("indice") == "", F.lit(None).cast("boolean"))
        .otherwise(F.col("_known").isNotNull()).alias("is_valid"))


def symbol_master_load(spark: SparkSession, root: str) -> DataFrame:
    return dims.load_symbol_master(read_table(spark, root, "securities"))


def lot_sizes_load(spark: SparkSession, root: str) -> DataFrame:
    return dims.parse_lot_sizes(read_table(spark, root, "lot_size_lines"))


def validate_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Each index member flagged as known to the securities master."""
    master = symbol_master_load(spark, root).select(F.col("symbol").alias("_m")).distinct()
    members = read_table(spark, root, "index_members")
    flagged = members.join(bounded_broadcast(master), F.upper("symbol") == F.col("_m"), "left")
    return flagged.select(
        "universe", "symbol",
        F.when(F.col("symbol") == "", F.lit(None).cast("boolean"))
        .otherwise(F.col("_m").isNotNull()).alias("is_valid"))


LISTING_AS_OF = "2024-03-31"


def normalize_listing_dates(spark: SparkSession, root: str, as_of: str = LISTING_AS_OF) -> DataFrame:
    """Listing dates read from free text; unreadable text becomes null."""
    sec = read_table(spark, root, "securities")
    return sec.select("symbol", "date_of_listing",
                      read_listing_date("date_of_listing", F.lit(as_of).cast("date"))
                      .alias("listing_date"))


def _board(spark: SparkSession, root: str) -> DataFrame:
    return watch_board_load(spark, root)


def ohl_screen(spark: SparkSession, root: str) -> DataFrame:
    """Daily long and short candidates from the morning watch board."""
    return screens.screen(_board(spark, root))


def screen_counts(spark: SparkSession, root: str) -> DataFrame:
    return screens.screen_counts(ohl_screen(spark, root))


def mark_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each position marked against the day's last board."""
    board = _board(spark, root)
    return screens.mark(screens.screen(board), board)


def net_pnl(spark: SparkSession, root: str) -> DataFrame:
    return screens.net_pnl(mark_positions(spark, root))


# Jobs this module offers, by name.
JOB_NAMES = [
    "feed_rejects",
    "exchange_feed_records",
    "eod_archive_load",
    "missing_eod_days",
    "trading_calendar",
    "price_changes",
    "new_year_highs",
    "new_year_lows",
    "top_gainers",
    "top_losers",
    "market_breadth",
    "most_active_monthly",
    "watch_board_load",
    "movers_feed_load",
    "breadth_feed_load",
    "index_feed_load",
    "board_in_universe",
    "board_records_json",
    "list_indices",
    "index_quote",
    "validate_indices",
    "symbol_master_load",
    "lot_sizes_load",
    "validate_symbols",
    "normalize_listing_dates",
    "ohl_screen",
    "screen_counts",
    "mark_positions",
    "net_pnl",
]
