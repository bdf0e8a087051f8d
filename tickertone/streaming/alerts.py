"""Price alerts: a share moved by 1% since its last alert of the day.

Each alert's price is the base for the next one, so a share's day is followed quote by
quote.  The state of a share's day is its base price alone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickertone.functions import timeparts
from tickertone.sources.quotes import curate_snapshots

LEAST_MOVE = Decimal("0.01")
# How long after a day's end its base prices are kept, for files that land late.
DAY_LATENESS = "1 day"

ALERT_COLUMNS = ["file_path", "row_index", "symbol", "trade_date", "quote_ts", "base_price", "last_price", "move"]
RAISED = "file_path string, row_index long, symbol string, micros long, base_price double, last_price double, move double"


def moves(prices, base: Decimal | None, least: Decimal = LEAST_MOVE):
    """(place, base before, price) of each alert in a day's ``prices``, and the base after them.

    Prices are compared as decimals, so a move of exactly ``least`` counts.
    """
    raised = []
    for place, price in enumerate(prices):
        price = Decimal(str(price))
        if base is None:
            base = price
        elif abs(price - base) >= least * base:
            raised.append((place, base, price))
            base = price
    return raised, base


def _follow_day(least: Decimal):
    """State function for one share's day; the state is dropped once the day is long over."""
    import pandas as pd

    def run(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        quotes = pd.concat(list(batches)).sort_values(["micros", "file_path", "row_index"], ignore_index=True)
        raised, base = moves(quotes["last_price"].tolist(), Decimal(state.get[0]) if state.exists else None, least)
        state.update((str(base),))
        day_end = (int(key[1]) + 1) * 86_400_000 - timeparts.LOCAL_OFFSET_SECONDS * 1000
        state.setTimeoutTimestamp(max(day_end, state.getCurrentWatermarkMs() + 1))
        at = quotes.iloc[[place for place, _, _ in raised]]
        yield at[["file_path", "row_index", "symbol", "micros"]].assign(
            base_price=[float(before) for _, before, _ in raised], last_price=[float(price) for _, _, price in raised],
            move=[float(price / before - 1) for _, before, price in raised])

    return run


def price_alerts_stream(raw: DataFrame, least: Decimal = LEAST_MOVE, lateness: str = DAY_LATENESS) -> DataFrame:
    """Alerts from landed quote files, each raised as soon as its file is read.

    Quotes without a price above 0, or without a time in their path, are passed over.  Files
    are followed in the order in which they land: within a micro-batch quotes go by time, path
    and row, and a file that lands after newer ones is compared with the base they left.
    """
    quotes = (curate_snapshots(raw, F.col("file_path")).where("last_price > 0 and quote_ts is not null")
              .withWatermark("quote_ts", lateness)
              .select("file_path", "row_index", "symbol", "quote_ts", F.unix_micros("quote_ts").alias("micros"),
                      F.unix_date("trade_date").alias("day"), "last_price"))
    alerts = quotes.groupBy("symbol", "day").applyInPandasWithState(
        _follow_day(least), RAISED, "base string", "append", GroupStateTimeout.EventTimeTimeout)
    quote_ts = F.timestamp_micros("micros")
    return alerts.withColumns({"quote_ts": quote_ts, "trade_date": timeparts.local_date(quote_ts)}).select(*ALERT_COLUMNS)
