"""Streaming forms of the post jobs.

All post streams start the same way: parse each record with the declared
payload schema, bound state with a watermark on the record time, and drop
repeated (topic, partition, offset) records with state that expires with the
watermark.  Tagging is a stream-static join against the broadcast tracked
list and scoring uses the embedded lexicon, so neither adds state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickertone.functions import sentiment, timeparts
from tickertone.functions.text import clean_text
from tickertone.operators.digest import DIGEST_FIELDS, TOP_POSTS
from tickertone.operators.mentions import tag_mentions
from tickertone.sources.posts import POST_COLUMNS, parse_records

DIGEST_LATENESS = "60 seconds"
DEDUP_LATENESS = "20 minutes"
SESSION_LATENESS = "10 minutes"
SESSION_GAP = "5 minutes"

# Merge session windows within each partition before shuffling them.
LOCAL_SESSION_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def window_delay(lateness: str) -> str:
    """Watermark delay on window ends for an allowed lateness.

    Spark treats a row exactly at the watermark as late; one millisecond more
    keeps a window that ends exactly ``lateness`` before the newest window end
    open, so it still takes rows until a later window end passes it.
    """
    return f"{lateness} 1 millisecond"


def records_once(records: DataFrame, lateness: str, window_seconds: int | None = None) -> DataFrame:
    """Parsed records, watermarked, each (topic, partition, offset) once.

    Without ``window_seconds`` the watermark is on the record time ``ts``.
    With it, the watermark is on ``window_end``, the end of the record's
    UTC-aligned window: a record is then only dropped as late once its whole
    window is behind the watermark, never while its window is still open.
    """
    parsed = parse_records(records)
    if window_seconds is None:
        parsed = parsed.withWatermark("ts", lateness)
    else:
        end = timeparts.floor_ts("ts", window_seconds) + F.expr(f"INTERVAL {window_seconds} SECONDS")
        parsed = parsed.withColumn("window_end", end).withWatermark("window_end",
                                                                     window_delay(lateness))
    return parsed.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])


def posts_stream(records: DataFrame, lateness: str, window_seconds: int | None = None) -> DataFrame:
    """Complete posts of a record stream (plus ``window_end`` when windowed)."""
    extra = [] if window_seconds is None else ["window_end"]
    return (records_once(records, lateness, window_seconds)
            .where(F.col("reject_reason").isNull()).select(*POST_COLUMNS, *extra))


def scored_mentions_stream(records: DataFrame, symbols: DataFrame, lexicon_entries,
                           lateness: str = DIGEST_LATENESS,
                           window_seconds: int | None = None) -> DataFrame:
    posts = (posts_stream(records, lateness, window_seconds)
             .withColumn("clean_text", clean_text(F.col("text"))))
    scored = sentiment.score_with_map(posts, lexicon_entries, "clean_text").drop("clean_text")
    tagged = tag_mentions(scored, symbols)
    return tagged.withColumn("support_count", F.col("favorite_count") + F.col("retweet_count"))


def _post_order(p):
    return (-p["polarity"], p["ts"], p["post_id"] is None, p["post_id"] or 0, p["text"], p["support_count"])


def add_posts(minutes: dict, pdf, n: int) -> None:
    """Add a batch of scored mentions to the open ``minutes``, each of which keeps its best ``n``."""
    touched = set()
    for minute_end, symbol, *post in zip(*(pdf[c].tolist() for c in ["minute_end", "symbol", *DIGEST_FIELDS])):
        key = minute_key(minute_end, symbol)
        post = dict(zip(DIGEST_FIELDS, post))
        post["post_id"] = None if post["post_id"] is None else int(post["post_id"])
        post.update(ts=int(post["ts"]), support_count=int(post["support_count"]), polarity=float(post["polarity"]))
        minutes.setdefault(key, {}).setdefault("posts", []).append(post)
        touched.add(key)
    for key in touched:
        minutes[key]["posts"] = sorted(minutes[key]["posts"], key=_post_order)[:n]


def minute_key(minute_end, symbol: str | None) -> str:
    """The key of a symbol's open minute in the state, which is JSON and has text keys only."""
    return str(int(minute_end)) if symbol is None else f"{int(minute_end)} {symbol}"


def follow_minutes(add, finish):
    """Group-state function for one share of the symbols' days: each minute is emitted once, when it closes.

    ``add(minutes, pdf)`` puts a batch of rows into the open minutes, a dict by ``minute_key``,
    and ``finish(closed)`` makes the output columns of a list of closed ones.  A minute
    closes when the watermark passes its end.  That may be in the micro-batch that brings
    its last rows: rows are dropped as late by the watermark before it.  State holds open
    minutes only, and all closed minutes of a share leave in one call.
    """
    import json

    import pandas as pd

    def run(key, batches, state):
        minutes = json.loads(state.get[0]) if state.exists else {}
        if not state.hasTimedOut:
            for pdf in batches:
                add(minutes, pdf)
        watermark = state.getCurrentWatermarkMs()
        ends = {key: int(key.partition(" ")[0]) for key in minutes}
        keys = [key for key, end in ends.items() if end < watermark]
        closed = [minutes.pop(key) for key in keys]
        if minutes:
            state.update((json.dumps(minutes),))
            state.setTimeoutTimestamp(max(min(ends[key] for key in minutes), watermark + 1))
        elif state.exists:
            state.remove()
        if closed:
            symbols = [symbol if named else None for _, named, symbol in (key.partition(" ") for key in keys)]
            yield pd.DataFrame({"symbol": symbols, "minute_end": [ends[key] for key in keys], **finish(closed)})

    return run


# Times are epoch numbers and post ids are text on their way through pandas, which would
# shift timestamps by the session time zone and round ids that stand beside nulls.
STATE_POSTS = ("array<struct<post_id:bigint,ts:bigint,text:string,support_count:bigint,"
               "sentiment:string,polarity:double>>")
DIGEST_OUTPUT = f"symbol string, minute_end long, top_posts {STATE_POSTS}"


# Groups that the state of open minutes is dealt over.  Each call of a state function costs
# some 20 ms whatever it holds, so their number doesn't grow with the symbols and days of a micro-batch.
MINUTE_SHARES = 64


def by_share(rows: DataFrame):
    """``rows`` grouped into shares, each of which takes whole days of symbols.

    A day, counted from 1970, is the one that a row's minute ends in.
    """
    day = F.floor(F.col("minute_end") / 86_400_000)
    return rows.withColumn("share", F.pmod(F.hash("symbol", day), F.lit(MINUTE_SHARES))).groupBy("share")


def for_state(mentions: DataFrame) -> DataFrame:
    """Scored mentions with their ``minute_end`` in the form that state functions take."""
    plain = {"post_id": F.col("post_id").cast("string"), "ts": F.unix_micros("ts")}
    return mentions.select("symbol", F.unix_millis("window_end").alias("minute_end"), "window_end",
                           *[plain[c].alias(c) if c in plain else F.col(c) for c in DIGEST_FIELDS])


def from_state(rows: DataFrame) -> DataFrame:
    """State output with ``minute_ts`` and post times as timestamps again."""
    posts = F.transform("top_posts", lambda p: p.withField("ts", F.timestamp_micros(p["ts"])))
    return (rows.withColumn("minute_ts", F.timestamp_millis(F.col("minute_end") - 60_000))
            .withColumn("top_posts", posts).drop("minute_end"))


def digest_stream(records: DataFrame, symbols: DataFrame, lexicon_entries,
                  lateness: str = DIGEST_LATENESS, n: int = TOP_POSTS) -> DataFrame:
    """Minute digests, each emitted once when its window closes (append mode).

    Each open minute of a symbol keeps a running top ``n`` in the state of its
    share, so state stays bounded for a hot symbol.  The watermark runs on window ends
    with the allowed lateness: a window is emitted once the newest window end
    seen is more than the lateness past it, and only records of windows
    already emitted are dropped as late.
    """
    m = scored_mentions_stream(records, symbols, lexicon_entries, lateness, window_seconds=60)
    digests = follow_minutes(lambda minutes, pdf: add_posts(minutes, pdf, n),
                             lambda closed: {"top_posts": [m["posts"] for m in closed]})
    top = from_state(by_share(for_state(m)).applyInPandasWithState(
        digests, DIGEST_OUTPUT, "minutes string", "append", GroupStateTimeout.EventTimeTimeout))
    return top.select(
        "symbol", "minute_ts",
        timeparts.local_date("minute_ts").alias("trade_date"),
        timeparts.local_hour("minute_ts").alias("hour"),
        timeparts.local_minute("minute_ts").alias("minute"),
        "top_posts")


def dedup_posts_stream(records: DataFrame, lateness: str = DEDUP_LATENESS) -> DataFrame:
    """Each post once however often the producer sent it.

    Posts without an id are each kept: their dedup key is their record key.
    """
    posts = records_once(records, lateness).where(F.col("reject_reason").isNull())
    record_key = F.when(F.col("post_id").isNull(),
                        F.concat_ws("/", "topic", F.col("partition").cast("string"),
                                    F.col("offset").cast("string")))
    keyed = posts.withColumn("_record_key", record_key)
    return (keyed.dropDuplicatesWithinWatermark(["post_id", "_record_key"])
            .select("post_id", "ts", "text", "lang", "favorite_count", "retweet_count",
                    "author_id"))


def sliding_mentions_stream(records: DataFrame, symbols: DataFrame,
                            lateness: str = DIGEST_LATENESS) -> DataFrame:
    """Mentions and distinct authors per symbol in 5-minute windows every minute."""
    tagged = tag_mentions(posts_stream(records, lateness), symbols)
    grouped = (tagged.groupBy(F.window("ts", "5 minutes", "1 minute").alias("w"), "symbol")
               .agg(F.count(F.lit(1)).alias("n_mentions"),
                    F.size(F.collect_set("author_id")).cast("long").alias("n_authors")))
    return grouped.select("symbol", F.col("w.start").alias("window_start"),
                          "n_mentions", "n_authors")


def author_sessions_stream(records: DataFrame, gap: str = SESSION_GAP,
                           lateness: str = SESSION_LATENESS) -> DataFrame:
    """Bursts of each author's posts separated by quiet gaps of ``gap``.

    Sessions are merged inside each input partition before the shuffle, so a
    bot account posting a large share of a micro-batch reaches its task as a
    few partial sessions rather than as all of its rows.
    """
    records.sparkSession.conf.set(LOCAL_SESSION_MERGE, "true")
    posts = posts_stream(records, lateness).where(F.col("author_id").isNotNull())
    grouped = (posts.groupBy("author_id", F.session_window("ts", gap).alias("s"))
               .agg(F.count(F.lit(1)).alias("n_posts")))
    return grouped.select("author_id", F.col("s.start").alias("session_start"),
                          F.col("s.end").alias("session_end"), "n_posts")
