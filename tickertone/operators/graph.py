"""Connected components of an undirected graph held as an edge DataFrame.

Stars are contracted in alternation.  In the large step every vertex hands its
greater neighbours to its least neighbour; in the small step it hands its lesser
ones.  Edges then point ever closer to the least vertex of their component, and
the number of rounds grows with the logarithm of the component's size, not with
its diameter.  The rounds end when no edge changes, never earlier.

Each round aggregates a minimum per vertex before it joins, so a vertex with very
many neighbours is combined map-side and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.session import cut_lineage


def _contract(edges: DataFrame, greater_only: bool) -> DataFrame:
    """Link neighbours of each vertex ``u`` to the least of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = edges.join(least, "u")
    if greater_only:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.select(F.explode(F.array(
        F.struct(F.col("u"), F.col("m").alias("v")),
        F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.u", "e.v")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("u", "v"), F.struct(
        F.col("v").alias("u"), F.col("u").alias("v")))).alias("e")).select("e.u", "e.v")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) where component is the least vertex id reached.

    Edges with a null end are ignored.  A vertex that only has an edge to itself is
    a component of its own; an empty edge table gives an empty result.
    """
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null")
    given = cut_lineage(given.distinct())
    vertices = _both_ways(given).select("u").distinct()
    stars = given.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    seen = None
    while True:
        stars = _contract(_contract(_both_ways(stars), True), False).where("u <> v").distinct()
        stars = cut_lineage(stars)
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = stars.groupBy("u").agg(F.min("v").alias("root"))
    return vertices.join(roots, "u", "left").select(
        F.col("u").alias("vertex"), F.coalesce("root", "u").alias("component"))


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct neighbours per vertex."""
    both = _both_ways(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")))
    return both.groupBy(F.col("u").alias("v")).agg(F.countDistinct("v").alias("degree"))
