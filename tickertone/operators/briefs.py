"""A daily brief per company: price, mentions, mood and the words that set the day apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions import timeparts
from tickertone.functions.sentiment import exact_mean, tokens
from tickertone.operators.joins import semi_join
from tickertone.operators.topk import top_n_array
from tickertone.session import cut_lineage

KEYWORDS = 10
# Days before the day itself whose posts a word's share is compared with.
PAST_DAYS = 30

DAY = ["symbol", "trade_date"]


def _with_past(column: str, *keys: str):
    days = Window.partitionBy(*keys).orderBy(F.unix_date("trade_date")).rangeBetween(-PAST_DAYS, 0)
    return F.sum(column).over(days)


def day_words(mentions: DataFrame) -> DataFrame:
    """Posts per symbol, local day and word; the row without a word counts all of the day's posts."""
    said = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(tokens("clean_text")))
    return (mentions.select("symbol", timeparts.local_date("ts").alias("trade_date"), "polarity", F.explode(said).alias("word"))
            .groupBy(*DAY, "word").agg(F.count(F.lit(1)).alias("n"), exact_mean("polarity").alias("mean_polarity")))


def keywords(words: DataFrame, days: DataFrame, n: int = KEYWORDS) -> DataFrame:
    """The words with a greater share of the day's posts than of the last month's.

    A word scores its posts times the logarithm of how much greater its share is.
    """
    common = words.withColumn("n_past", _with_past("n", "symbol", "word")).join(
        days.select(*DAY, F.col("n").alias("posts"), _with_past("n", "symbol").alias("posts_past")), DAY)
    here, past = F.col("n") * F.col("posts_past"), F.col("n_past") * F.col("posts")
    scored = common.where(here > past).withColumn("score", F.round(F.col("n") * F.ln(here / past), 9))
    best = top_n_array(scored, DAY, [F.col("score").desc(), F.col("word").asc()], n, ["word"], "best")
    return best.select(*DAY, F.col("best.word").alias("keywords"))


def daily_brief(mentions: DataFrame, changes: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per tracked symbol and day with a price, a mention or both.

    ``mentions`` carry symbol, ts, polarity and clean_text; ``changes`` the daily closes.
    """
    counts = cut_lineage(day_words(mentions))
    days, words = counts.where("word is null"), counts.where("word is not null")
    prices = semi_join(changes.where("trade_date is not null"), symbols, "symbol").select(*DAY, "close", "pct_change")
    return (prices.join(days, DAY, "full_outer").join(keywords(words, days), DAY, "left")
            .select(*DAY, "close", "pct_change", F.coalesce("n", F.lit(0).cast("long")).alias("n_posts"), "mean_polarity",
                    F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords")))
