"""Polarity by a trained word model, in which some words strengthen or soften the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sentiment import NEGATORS, exact_mean, label, tokens
from tickertone.operators.joins import bounded_broadcast


def model_polarity(posts: DataFrame, model: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """``keys``, polarity (-1 to 1) and its label for every post with ``clean_text``.

    The polarity is the mean over the words that ``model`` (word, polarity, intensity) knows.
    A word is multiplied by the intensity of the word before it, held within -1 and 1, and by
    -0.5 after a negator.  A modifier before a known word counts through that word alone.
    Posts without a known word get 0.
    """
    words = bounded_broadcast(model.dropDuplicates(["word"]))
    said = tokens("clean_text")
    each = F.arrays_zip(said.alias("word"), F.concat(F.array(F.lit(None).cast("string")), said).alias("before"),
                        F.slice(said, F.lit(2), F.size(said)).alias("after"))
    spoken = posts.where("clean_text <> ''").select(*keys, F.inline(each))
    known = (spoken.join(words, "word")
             .join(words.select(F.col("word").alias("before"), F.col("intensity").alias("factor")), "before", "left")
             .join(words.select(F.col("word").alias("after"), F.lit(True).alias("modifies")), "after", "left")
             .where("intensity is null or modifies is null"))
    strength = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("polarity") * F.coalesce("factor", F.lit(1.0))))
    turned = F.when(F.col("before").isin(*NEGATORS), -0.5 * strength).otherwise(strength)
    scores = known.groupBy(*keys).agg(exact_mean(turned).alias("polarity"))
    scored = posts.select(*keys).join(scores, list(keys), "left").fillna(0.0, ["polarity"])
    return scored.withColumn("sentiment", label("polarity"))
