"""Jobs that judge posts, accounts and collected prices by what came of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import backtest, briefs, digest, influence, polarity, reconcile
from tickertone.operators.mentions import mentioning_posts, tag_mentions
from tickertone.plans import market, posts
from tickertone.plans.common import curated_quotes, decoded_posts, lexicon, post_records, symbols
from tickertone.sources import eod
from tickertone.sources.posts import decode_posts
from tickertone.sources.tables import read_table


def company_daily_brief(spark: SparkSession, root: str) -> DataFrame:
    """Each tracked company's day: price, mentions, mood and the day's own words."""
    tracked = symbols(spark, root)
    mentions = tag_mentions(digest.score_table(decoded_posts(spark, root), lexicon(spark, root)), tracked)
    return briefs.daily_brief(mentions, market.price_changes(spark, root), tracked)


def sentiment_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What holding shares by the mood before the opening would have earned, day by day."""
    return backtest.backtest(posts.mentions(spark, root), eod.equity_rows(market.eod_archive_load(spark, root)))


def quote_eod_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where the prices collected during the day and the end-of-day files disagree."""
    return reconcile.reconcile(curated_quotes(spark, root), eod.equity_rows(market.eod_archive_load(spark, root)))


def author_influence(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by who reposts their posts about tracked companies."""
    named = decode_posts(post_records(spark, root), author_names=True)
    return influence.influence(influence.reposts(mentioning_posts(named, symbols(spark, root))))


def post_polarity_model(spark: SparkSession, root: str) -> DataFrame:
    """Every post's polarity by the trained word model instead of the lexicon."""
    return polarity.model_polarity(posts.clean_post_text(spark, root), read_table(spark, root, "polarity_model"))


# Jobs this module offers, by name.
JOB_NAMES = [
    "company_daily_brief",
    "sentiment_backtest",
    "quote_eod_reconciliation",
    "author_influence",
    "post_polarity_model",
]
