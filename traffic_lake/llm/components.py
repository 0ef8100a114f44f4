"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored


def _large_stars(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    tied = both.where("other > node").join(least, "node")
    return tied.select(F.col("other").alias("high"), F.col("least").alias("low")).where("high != low").distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Tie every smaller neighbour of a node, and the node itself, to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    tied = edges.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return tied.where("high != low").union(least.select("high", F.col("least").alias("low"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (first two columns), root the smallest node it reaches.

    The number of rounds grows with the logarithm of the longest path.  Each
    round's edges are stored in the shared folder.  Self-loops are ignored;
    nodes without edges do not appear.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    now = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct(), "edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.toDF("node", "root").union(now.select("low", "low").distinct())
        before = state
        now = stored(_small_stars(_large_stars(now)), "edges")
