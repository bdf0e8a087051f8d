"""Tagging posts with the tracked symbols they mention.

A post mentions a symbol when its lower-cased text (with ``&amp;`` read as
``&``) contains the lower-cased symbol anywhere, even inside a word; the
whole-word variant also requires that the characters around a match are not
ASCII letters, digits or underscores.

The tracked list is a fixed dimension, so the match runs as a broadcast
nested-loop join: each post is tested against every symbol with ``contains``
on the executor holding it, with no shuffle.  For a dictionary too large to
broadcast, ``tag_by_substrings`` turns the theta join into an equi-join on
text substrings of the dictionary's lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import unescape_amp
from tickertone.operators.joins import BROADCAST_ROW_LIMIT, row_count_at_most

def match_text(text) -> Column:
    """The text a symbol is matched against: un-escaped and lower-cased."""
    return F.lower(unescape_amp(text))


def whole_word_pattern(needle: Column) -> Column:
    """Regex matching ``needle`` with no word character on either side."""
    return F.concat(F.lit("(^|[^a-z0-9_])\\Q"), needle, F.lit("\\E([^a-z0-9_]|$)"))


def stands_alone(text: Column, needle: Column) -> Column:
    """Whether ``needle`` is in ``text`` with no word character on either side.

    A needle of word characters alone must be one of the text's words.  That needs no
    pattern of its own, which would be compiled anew whenever the needle changes.
    """
    is_word = F.regexp_like(needle, F.lit("^[a-z0-9_]+\\z"))
    return F.when(is_word, F.array_contains(F.split(text, "[^a-z0-9_]+"), needle)).otherwise(
        F.regexp_like(text, whole_word_pattern(needle)))


def _dictionary(symbols: DataFrame, symbol_col: str) -> DataFrame:
    return (symbols.select(F.col(symbol_col).alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .distinct()
            .withColumn("_needle", F.lower("symbol")))


def tag_mentions(posts: DataFrame, symbols: DataFrame, text_col: str = "text",
                 whole_word: bool = False, symbol_col: str = "symbol",
                 limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per (post, symbol) pair found, with all post columns + symbol."""
    dictionary = _dictionary(symbols, symbol_col)
    with_text = posts.withColumn("_mtext", match_text(F.col(text_col)))
    alone = stands_alone(F.col("_mtext"), F.col("_needle"))
    if row_count_at_most(dictionary, limit):
        cond = F.col("_mtext").contains(F.col("_needle"))
        if whole_word:
            # A filter after the join would be tested first, on every post with every symbol.
            cond = F.when(cond, alone).otherwise(F.lit(False))
        tagged = with_text.join(F.broadcast(dictionary), cond, "inner")
    else:
        tagged = tag_by_substrings(with_text, dictionary)
        if whole_word:
            tagged = tagged.where(alone)
    return tagged.drop("_mtext", "_needle")


def tag_by_substrings(with_text: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Substring tagging as an equi-join, for dictionaries too big to broadcast.

    Every text is cut into its substrings of each length some needle has;
    these join the dictionary on equality, and duplicates per post are
    removed.  The lengths are few, so the candidate rows grow linearly with
    the text.
    """
    lengths = [r[0] for r in dictionary.select(F.length("_needle")).distinct().collect()]
    def cut_at(n):
        return lambda start: F.substring(F.col("_mtext"), start, F.lit(n))

    grams = []
    for n in lengths:
        starts = F.sequence(F.lit(1), F.greatest(F.length("_mtext") - F.lit(n - 1), F.lit(0)))
        grams.append(F.transform(F.filter(starts, lambda s: s > 0), cut_at(n)))
    cut = with_text.withColumn("_needle", F.explode(F.array_distinct(F.flatten(F.array(*grams)))))
    return cut.join(dictionary, "_needle")


def mentioning_posts(posts: DataFrame, symbols: DataFrame, text_col: str = "text",
                     symbol_col: str = "symbol", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Posts that mention at least one symbol, each once, columns unchanged."""
    dictionary = _dictionary(symbols, symbol_col)
    with_text = posts.withColumn("_mtext", match_text(F.col(text_col)))
    if row_count_at_most(dictionary, limit):
        cond = F.col("_mtext").contains(F.col("_needle"))
        return with_text.join(F.broadcast(dictionary), cond, "left_semi").drop("_mtext")
    tagged = tag_by_substrings(with_text, dictionary).select(*posts.columns).distinct()
    return tagged
