"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.workspace import written


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; written, so that the join below can split hot nodes."""
    return written(edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    return both.join(_to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _to_smallest(down)
    moved = down.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: of one orderable type) but the roots; a root is its component's smallest node.

    Alternates large-star and small-star steps until the edges no longer
    change, which takes a number of rounds that grows with the logarithm of the
    longest path. Every round is written to the shared folder.
    """
    edges = written(edges.where("a <> b").select("a", "b").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = written(_small_star(written(_large_star(edges), "components")), "components")
