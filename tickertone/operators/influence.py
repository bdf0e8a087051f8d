"""Influence of accounts: being reposted counts, and more so by influential accounts.

An account hands ``DAMPING`` of its worth to the accounts that it reposts, in proportion to
its reposts.  What accounts without reposts would hand on is shared out evenly, so it adds
the same to everyone; it is left out of the rounds and comes in when all worths are scaled
to a sum of 1.  Each round passes on only what the round before it brought, so accounts
that no longer receive anything drop out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import NAME
from tickertone.session import cut_lineage

DAMPING = 0.85
# The rounds end when all that is still passed on is less than this part of one account's worth.
TOLERANCE = 1e-10
# Rounds that are added up at a time.
FOLDED_ROUNDS = 10


def reposts(posts: DataFrame) -> DataFrame:
    """(account, reposted) of every post that begins as a repost of another account."""
    name = F.regexp_extract("text", rf"(?U)^\s*RT\s@({NAME})", 1)
    return posts.select(F.lower("author_name").alias("account"), F.lower(name).alias("reposted")).where(
        "reposted <> '' and account <> reposted")


def _added(rounds: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, rounds).groupBy("account").agg(F.sum("worth").alias("worth"))


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Every account in ``links`` (account, reposted; a row a repost) with its influence.

    The influences sum to 1.  Without links the result is empty.
    """
    counted = cut_lineage(links.groupBy("account", "reposted").agg(F.count(F.lit(1)).alias("n")))
    totals = counted.groupBy("account").agg(F.sum("n").alias("total"))
    shares = cut_lineage(counted.join(totals.hint("merge"), "account").select("account", "reposted", (damping * F.col("n") / F.col("total")).alias("share")))
    accounts = counted.select(F.explode(F.array("account", "reposted")).alias("account")).distinct()

    passed = accounts.withColumn("worth", F.lit(1.0))
    rounds = [passed]
    while True:
        # Small worths would be broadcast, and so pass through the driver, in every round.
        passed = cut_lineage(shares.join(passed.hint("shuffle_hash"), "account").groupBy(F.col("reposted").alias("account"))
                             .agg(F.sum(F.col("share") * F.col("worth")).alias("worth")))
        rounds.append(passed)
        if (passed.agg(F.sum("worth")).first()[0] or 0) < tolerance:
            break
        if len(rounds) > FOLDED_ROUNDS:
            rounds = [cut_lineage(_added(rounds))]
    worths = cut_lineage(_added(rounds))
    whole = worths.agg(F.sum("worth")).first()[0]
    received = counted.groupBy(F.col("reposted").alias("account")).agg(F.sum("n").alias("n_reposts"), F.count(F.lit(1)).alias("n_reposters"))
    return worths.join(received.hint("merge"), "account", "left").select(
        "account", (F.col("worth") / F.lit(whole)).alias("influence"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_reposts", "n_reposters")])
