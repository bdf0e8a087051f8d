"""Predict whether a share rises in the next hour, from the posts and prices before it.

A case is a symbol's hour that has a price and is followed by another one that day.  Its
features come from that hour and earlier ones alone, and the model is fitted on earlier
days than those it predicts, so nothing that happens later can change a prediction.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.functions import sentiment, timeparts
from tickertone.plans import posts
from tickertone.plans.common import curated_quotes
from tickertone.session import cut_lineage, fresh_folder

CASE_KEYS = ["symbol", "trade_date", "hour"]
FEATURES = ["good_mood", "bad_mood", "polarity", "attention", "last_return"]
# Of the days with cases, this share is predicted; those before it train the model.
TEST_SHARE = 5
# Sums over partitions differ in their last digits from run to run.
STABLE_DIGITS = 6


def hourly_cases(quotes: DataFrame, mentions: DataFrame) -> DataFrame:
    """Each case with its features and ``up``, whether the next hour closes higher."""
    latest = F.max_by("last_price", F.struct("quote_ts", "row_index", "last_price"))
    closes = quotes.where("last_price is not null").groupBy(*CASE_KEYS).agg(latest.alias("close"))
    day = Window.partitionBy("symbol", "trade_date").orderBy("hour")
    following = F.when(F.lead("hour").over(day) == F.col("hour") + 1, F.lead("close").over(day))
    change = F.try_divide(F.col("close"), F.lag("close").over(day)) - 1
    cases = (closes.select(*CASE_KEYS, (following > F.col("close")).alias("up"), F.coalesce(change, F.lit(0.0)).alias("last_return"))
             .where("up is not null"))
    mood = (mentions.groupBy("symbol", timeparts.local_date("ts").alias("trade_date"), timeparts.local_hour("ts").alias("hour"))
            .agg(sentiment.exact_mean("polarity").alias("polarity"), F.log1p(F.count(F.lit(1))).alias("attention")))
    return (cases.join(mood, CASE_KEYS, "left").fillna(0.0, ["polarity", "attention"])
            .withColumns({"good_mood": (F.col("polarity") > 0).cast("double"), "bad_mood": (F.col("polarity") < 0).cast("double")}))


def first_test_day(cases: DataFrame):
    """The first of the latest fifth of all days with cases, or None without any."""
    days = sorted(row.trade_date for row in cases.select("trade_date").distinct().toLocalIterator())
    return days[-math.ceil(len(days) / TEST_SHARE)] if days else None


def train(cases: DataFrame, path: str) -> None:
    """Fit a model on all ``cases`` and save it in the new folder ``path``."""
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              LogisticRegression(labelCol="label", family="binomial", regParam=1e-3)]
    # The same cases lie in the same partitions and order, whatever else the tables hold.
    parts = cases.sparkSession.sparkContext.defaultParallelism
    labelled = cases.withColumn("label", F.col("up").cast("double")).repartition(parts, *CASE_KEYS).sortWithinPartitions(*CASE_KEYS)
    Pipeline(stages=stages).fit(labelled).save(path)


def predict(cases: DataFrame, path: str) -> DataFrame:
    """``cases`` with ``p_up``, the chance of a rise by the model saved in ``path``."""
    found = PipelineModel.load(path).transform(cases)
    return found.withColumn("p_up", F.round(vector_to_array("probability")[1], STABLE_DIGITS))


def next_hour_direction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predictions for the latest fifth of all days by a model trained on those before.

    The model is saved in the new folder ``out``, by default under the shared checkpoint
    folder.  Without earlier days there is no model and the result is empty.
    """
    cases = cut_lineage(hourly_cases(curated_quotes(spark, root), posts.mentions(spark, root)))
    start = first_test_day(cases)
    earlier = cases.where(F.col("trade_date") < F.lit(start))
    if earlier.isEmpty():
        return cases.where("false").select(*CASE_KEYS, "up", F.lit(0.0).alias("p_up"))
    path = out or fresh_folder(spark, "next-hour-model")
    train(earlier, path)
    return predict(cases.where(F.col("trade_date") >= F.lit(start)), path).select(*CASE_KEYS, "up", "p_up")


# Jobs this module offers, by name.
JOB_NAMES = ["next_hour_direction"]
