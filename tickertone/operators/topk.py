"""Top-n per group, kept as an ordered array.

The rank is a ``row_number`` window limited to ``n``.  Catalyst plans it with
a partial ``WindowGroupLimit`` before the shuffle, so every input partition
ships at most ``n`` rows per group: a hot group (one account posting a third
of all rows) costs no more network than a quiet one.  The kept rows are then
collected per group on the same partitioning, without a second shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group_cols, order_cols, n: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order_cols`` (a total order)."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_array(df: DataFrame, group_cols, order_cols, n: int, payload_cols,
                out_col: str) -> DataFrame:
    """One row per group with the first ``n`` rows' payload, in order."""
    ranked = rank_within(df, group_cols, order_cols, n, "_rn")
    packed = ranked.groupBy(*group_cols).agg(F.array_sort(F.collect_list(
        F.struct(F.col("_rn"), F.struct(*payload_cols).alias("_v")))).alias("_a"))
    return packed.select(*group_cols, F.transform("_a", lambda x: x["_v"]).alias(out_col))
