"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthlake.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to its smallest neighbour.  Edges turn
    into stars around the roots in a number of rounds that grows with the
    logarithm of the longest path.  No step gathers a node's neighbours: the
    smallest is an aggregate, joined back to the edges.
    """
    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # larger neighbours go to the smallest of the neighbourhood
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # smaller neighbours, and the node itself, too
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        linked = large.join(lowest, "a")
        small = linked.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))
        current = saved(small.distinct(), "edges")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(current.select("b", "b").distinct())
        before = state
