"""Preference pairs as a prompt with two completions.

A pair's chosen and rejected conversations share their first turns.  The longest
common prefix of turns is rendered once, as the prompt; what follows on either side is
that side's completion.  Each rendered turn is a row, so a conversation of any length
is spread over tasks and never gathered into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def render(role: Column, text: Column) -> Column:
    """A turn in the chat markup: role line, text, end mark."""
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("user")), F.lit("|>\n"), F.coalesce(text, F.lit("")), F.lit("<|end|>\n"))


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", side_col: str = "side", turn_col: str = "turn",
                       role_col: str = "role", text_col: str = "text", trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Rendered turns of preference pairs.

    ``side_col`` is ``chosen`` or ``rejected``; other rows, and rows without a pair or a
    turn, are left out.  Columns of the result: ``pair_col``; ``part``: ``prompt``,
    ``chosen`` or ``rejected``; ``position``: the turn; ``role``; ``rendered``; and
    ``trained``, the loss mask: true for turns of ``trained_role`` in a completion.

    Turns are equal if role and text are, null included.  Of several rows for one turn
    of a side, the greatest (role, text) counts.  Equal conversations are all prompt; a
    side that ends at the prefix has no completion.
    """
    rows = turns.select(F.col(pair_col).alias("pair"), F.col(side_col).alias("side"), F.col(turn_col).alias("turn"),
                        F.struct(F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("said"))
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("said"))).alias(side)
    both = (rows.where("pair is not null and turn is not null and side in ('chosen', 'rejected')")
            .groupBy("pair", "turn").agg(of("chosen"), of("rejected")))
    forks = (both.where(~F.col("chosen").eqNullSafe(F.col("rejected")))
             .groupBy("pair").agg(F.min("turn").alias("fork")))
    in_prompt = F.col("fork").isNull() | (F.col("turn") < F.col("fork"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), F.col(said).alias("said"))
    parts = F.when(in_prompt, F.array(part("prompt", "chosen"))).otherwise(
        F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    return (both.join(forks, "pair", "left").select("pair", "turn", F.explode(parts).alias("p"))
            .where("p.said is not null")
            .select(F.col("pair").alias(pair_col), "p.part", F.col("turn").alias("position"), "p.said.role",
                    render(F.col("p.said.role"), F.col("p.said.text")).alias("rendered"),
                    ((F.col("p.part") != "prompt") & F.col("p.said.role").eqNullSafe(F.lit(trained_role))).alias("trained")))
