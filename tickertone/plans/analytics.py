"""Jobs that relate mentions, sentiment and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions import sentiment, timeparts
from tickertone.functions.numbers import correlation
from tickertone.functions.text import hashtags
from tickertone.operators import digest, graph
from tickertone.operators import quotes as quote_ops
from tickertone.operators.mentions import mentioning_posts, tag_mentions
from tickertone.operators.timeline import timeline
from tickertone.operators.topk import rank_within
from tickertone.plans.common import curated_quotes, decoded_posts, symbols
from tickertone.plans.posts import mentions as scored_mentions
from tickertone.session import cut_lineage


def symbol_sentiment_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and local hour: mention volume, sentiment mix and the hour's price
    roll-up, keeping hours present on either side and symbols that nobody tracks."""
    m = scored_mentions(spark, root).withColumns({
        "trade_date": timeparts.local_date("ts"), "hour": timeparts.local_hour("ts")})
    counts = m.groupBy("symbol", "trade_date", "hour").agg(
        F.count(F.lit(1)).alias("n_mentions"),
        F.count_if(F.col("sentiment") == "Positive").alias("n_positive"),
        F.count_if(F.col("sentiment") == "Negative").alias("n_negative"),
        F.count_if(F.col("sentiment") == "Neutral").alias("n_neutral"),
        sentiment.exact_mean("polarity").alias("mean_polarity"))
    rollup = quote_ops.hourly_rollup(curated_quotes(spark, root))
    joined = counts.join(rollup, ["symbol", "trade_date", "hour"], "full_outer")
    return joined.select(
        "symbol", "trade_date", "hour",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["n_mentions", "n_positive", "n_negative", "n_neutral"]],
        "mean_polarity", "high", "low", "avg_price")


def _minute_prices(spark: SparkSession, root: str) -> DataFrame:
    kept = quote_ops.last_snapshot_per_minute(curated_quotes(spark, root))
    return kept.where(F.col("last_price").isNotNull()).select("symbol", "minute_ts", "last_price")


def sentiment_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked symbol: Pearson correlation of minute sentiment with the
    next minute's price return."""
    # Every minute's price is also the next one's of the minute before, so they are worked out once.
    prices = cut_lineage(_minute_prices(spark, root))
    hours = prices.select(timeparts.utc_hour("minute_ts").alias("hour")).distinct()
    x = (scored_mentions(spark, root, hours=hours)
         .withColumn("minute_ts", timeparts.minute_start("ts"))
         .groupBy("symbol", "minute_ts").agg(sentiment.exact_mean("polarity").alias("x")))
    nxt = prices.select("symbol", (F.col("minute_ts") - F.expr("INTERVAL 60 SECONDS")).alias("minute_ts"),
                        F.col("last_price").alias("q"))
    pairs = (x.join(prices.withColumnRenamed("last_price", "p"), ["symbol", "minute_ts"])
             .join(nxt, ["symbol", "minute_ts"])
             .where(F.col("p") != 0)
             .withColumn("ret", F.col("q") / F.col("p") - 1))
    n_pairs = F.count(F.lit(1))
    return pairs.groupBy("symbol").agg(
        n_pairs.alias("n_pairs"), F.when(n_pairs >= 3, correlation("x", "ret")).alias("correlation"))


SPIKE_MIN_MENTIONS = 5
SPIKE_FACTOR = 4
BASELINE_MINUTES = 60


def mention_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Minutes with at least 5 mentions and 4x the mean of the hour before."""
    m = tag_mentions(decoded_posts(spark, root), symbols(spark, root))
    counts = (m.withColumn("minute_ts", timeparts.minute_start("ts"))
              .groupBy("symbol", "minute_ts").agg(F.count(F.lit(1)).alias("n_mentions")))
    w = (Window.partitionBy("symbol").orderBy(F.unix_seconds("minute_ts"))
         .rangeBetween(-BASELINE_MINUTES * 60, -60))
    with_base = counts.withColumn(
        "baseline", F.coalesce(F.sum("n_mentions").over(w), F.lit(0)) / F.lit(float(BASELINE_MINUTES)))
    return with_base.where((F.col("n_mentions") >= SPIKE_MIN_MENTIONS)
                           & (F.col("n_mentions") >= F.col("baseline") * SPIKE_FACTOR)) \
        .select("symbol", "minute_ts", "n_mentions", "baseline")


def approx_distinct_authors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per tracked symbol and local day: exact mentions and approximate
    distinct authors (HyperLogLog++, relative standard error ``rsd``)."""
    m = tag_mentions(decoded_posts(spark, root), symbols(spark, root))
    return (m.withColumn("trade_date", timeparts.local_date("ts"))
            .groupBy("symbol", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_mentions"),
                 F.approx_count_distinct("author_id", rsd).cast("double").alias("approx_authors")))


def top_hashtags_daily(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each local day's n most used hashtags in posts about tracked symbols."""
    posts = mentioning_posts(decoded_posts(spark, root), symbols(spark, root))
    tags = posts.select(timeparts.local_date("ts").alias("trade_date"),
                        F.explode(hashtags(F.col("text"))).alias("hashtag"))
    counts = tags.groupBy("trade_date", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = rank_within(counts, ["trade_date"], [F.col("n_posts").desc(), F.col("hashtag").asc()], n)
    return ranked.select("trade_date", F.col("rank").cast("int"), "hashtag", "n_posts")


MIN_SHARED_POSTS = 3


def comention_components(spark: SparkSession, root: str,
                         min_posts: int = MIN_SHARED_POSTS) -> DataFrame:
    """Clusters of tracked symbols that posts repeatedly mention together."""
    m = tag_mentions(decoded_posts(spark, root), symbols(spark, root))
    per_post = m.groupBy("partition", "offset").agg(F.array_sort(F.collect_set("symbol")).alias("s"))
    pairs = per_post.select(F.explode(F.flatten(F.transform(
        "s", lambda a: F.transform(F.filter("s", lambda b: b > a),
                                   lambda b: F.struct(a.alias("src"), b.alias("dst")))))).alias("e"))
    edges = (pairs.groupBy("e.src", "e.dst").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_posts).select("src", "dst"))
    edges = cut_lineage(edges)
    comps = graph.connected_components(edges)
    deg = graph.degrees(edges)
    return (comps.join(deg, comps["vertex"] == deg["v"])
            .select(F.col("vertex").alias("symbol"), "component",
                    F.col("degree").cast("long").alias("n_links")))


def company_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's minute price beside that minute's digest."""
    quotes = quote_ops.last_snapshot_per_minute(curated_quotes(spark, root))
    digests = digest.minute_digests(scored_mentions(spark, root))
    return timeline(quotes, digests)


# Jobs this module offers, by name.
JOB_NAMES = [
    "symbol_sentiment_hourly",
    "sentiment_return_correlation",
    "mention_spikes",
    "approx_distinct_authors",
    "top_hashtags_daily",
    "comention_components",
    "company_timeline",
]
