"""The company timeline as a stream, settled a fixed lag behind real time.

Quote snapshots and scored mentions are put into one stream dealt by symbol
and day and handled by one stateful operator: for each open minute its state
keeps the snapshot with the greatest (quote_ts, row_index) and the best ten
posts, so it stays bounded however busy a symbol is.  A minute that has only
quotes or only posts is kept and emitted too, which gives the full-outer
semantics without a stream-stream join, and every (symbol, minute) is
appended once when the watermark (the slower side minus the lag) passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickertone.functions import timeparts
from tickertone.operators.digest import TOP_POSTS
from tickertone.operators.timeline import finish_timeline
from tickertone.sources.quotes import curate_snapshots
from tickertone.streaming.posts import (STATE_POSTS, add_posts, by_share, follow_minutes, for_state, from_state,
                                        minute_key, scored_mentions_stream, window_delay)

TIMELINE_LATENESS = "5 minutes"
PRICES = ["last_price", "day_high", "day_low"]


def _add_rows(minutes: dict, pdf, n: int) -> None:
    """Add a batch to the open ``minutes``: each keeps its latest snapshot and its best ``n`` posts."""
    is_quote = pdf["kind"] == "q"
    quotes = pdf[is_quote]
    for minute_end, symbol, quote_ts, row_index, *prices in zip(
            *(quotes[c].tolist() for c in ["minute_end", "symbol", "quote_ts", "row_index", *PRICES])):
        minute = minutes.setdefault(minute_key(minute_end, symbol), {})
        at = [int(quote_ts), int(row_index)]
        if "quote" not in minute or at > minute["quote"]["at"]:
            minute["quote"] = {"at": at, **{c: None if price is None or price != price else price for c, price in zip(PRICES, prices)}}
    add_posts(minutes, pdf[~is_quote], n)


def _finish_rows(closed: list[dict]) -> dict:
    return {**{c: [m.get("quote", {}).get(c) for m in closed] for c in PRICES}, "top_posts": [m.get("posts") for m in closed]}


TIMELINE_STATE_OUTPUT = (
    "symbol string, minute_end long, last_price double, day_high double, day_low double, "
    f"top_posts {STATE_POSTS}")


def timeline_stream(raw_quotes: DataFrame, records: DataFrame, symbols: DataFrame,
                    lexicon_entries, lateness: str = TIMELINE_LATENESS,
                    n: int = TOP_POSTS) -> DataFrame:
    """Minute rows of price and posts, appended once each minute has settled."""
    minute_end = timeparts.minute_start("quote_ts") + F.expr("INTERVAL 60 SECONDS")
    quote_side = (curate_snapshots(raw_quotes).withColumn("window_end", minute_end)
                  .withWatermark("window_end", window_delay(lateness))
                  .select(F.lit("q").alias("kind"), "symbol",
                          F.unix_millis("window_end").alias("minute_end"), "window_end",
                          F.unix_micros("quote_ts").alias("quote_ts"), "row_index", "last_price", "day_high", "day_low"))
    m = scored_mentions_stream(records, symbols, lexicon_entries, lateness, window_seconds=60)
    post_side = for_state(m).withColumn("kind", F.lit("p"))
    both = quote_side.unionByName(post_side, allowMissingColumns=True)
    rows = by_share(both).applyInPandasWithState(
        follow_minutes(lambda minutes, pdf: _add_rows(minutes, pdf, n), _finish_rows),
        TIMELINE_STATE_OUTPUT, "minutes string", "append", GroupStateTimeout.EventTimeTimeout)
    return finish_timeline(from_state(rows))
