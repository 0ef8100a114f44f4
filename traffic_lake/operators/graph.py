"""Endpoint ranking by a random walk over clients' navigation (PageRank).

Edges come from consecutive requests of one client (ordered by time, then
endpoint) that are at most 30 minutes apart and go to a different endpoint;
predecessors are found with the time-slice method of ``sessions``, so a
very busy client never sits in one task.  The rank vector is found by
power iteration over distributed joins: each step sends every node's rank
along its out-edges and sums what arrives.  Steps are persisted and every
few steps checkpointed to the shared folder, which keeps the plan small
and survives executor loss.  One small aggregate per step gives the
dangling mass for the next step and the largest change, the stopping test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.operators.sessions import with_previous
from traffic_lake.sources.tables import stored


def transition_edges(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """(src, dst, weight): navigation steps between different endpoints within ``gap_seconds``."""
    visits = requests.where(F.col("endpoint").isNotNull())
    paired = with_previous(visits, order="endpoint")
    steps = paired.where(
        F.col("__prev_key").isNotNull()
        & (F.col("__t") - F.col("__prev_t") <= gap_seconds)
        & (F.col("__prev_key") != F.col("__key"))
    )
    return steps.groupBy(F.col("__prev_key").alias("src"), F.col("__key").alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def pagerank(
    edges: DataFrame, endpoints: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_steps: int = 1000, checkpoint_every: int = 10
) -> DataFrame:
    """PageRank of ``endpoints`` (one column) linked by ``edges`` (src, dst, weight): one row per endpoint, ranks summing to 1.

    rank(v) = (1-d)/N + d * (sum over a of rank(a) * w(a,v) / W(a) + D/N), with
    W(a) the out-weight of a and D the rank held by nodes without out-edges.
    Iterates until no rank changes by more than ``tolerance``.

    Each step is one join of the ranks with the links and one aggregate per
    destination.  Every node also has a zero-weight link to itself, which
    keeps nodes without in-links and carries each node's old rank to the
    same row, so a step reads the previous ranks once.  As every step reads all links,
    they are stored with numbers in place of endpoints.  Steps are persisted
    and checkpointed every ``checkpoint_every`` steps to cut the lineage.
    """
    edges = stored(edges, "rank-edges")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    weighted = endpoints.toDF("endpoint").distinct().join(out_weight.withColumnRenamed("src", "endpoint"), "endpoint", "left")
    nodes = stored(weighted.select("endpoint", F.monotonically_increasing_id().alias("node"), "out"), "rank-nodes")
    nodes = nodes.withColumn("dangling", F.col("out").isNull())
    n = nodes.count()
    if n == 0:
        return nodes.select("endpoint", F.lit(0.0).alias("rank"))
    sources = nodes.select(F.col("endpoint").alias("src"), F.col("node").alias("__src"), "out")
    targets = nodes.select(F.col("endpoint").alias("dst"), F.col("node").alias("__dst"))
    moves = edges.join(sources, "src").join(targets, "dst").select(
        F.col("__src").alias("src"), F.col("__dst").alias("dst"), (F.col("weight") / F.col("out")).alias("p"), F.lit(False).alias("self"), F.lit(False).alias("dangling")
    )
    stays = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"), F.lit(True).alias("self"), "dangling")
    links = stored(moves.unionByName(stays), "rank-links")

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    dangling_mass, held = nodes.agg(F.count_if("dangling")).first()[0] / n, None
    for step in range(1, max_steps + 1):
        carried = links.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("arrived"),
            F.max(F.when(F.col("self"), F.col("rank"))).alias("old"),
            F.max(F.when(F.col("self"), F.col("dangling"))).alias("dangling"),
        )
        updated = carried.select(
            "node", "old", "dangling", ((1 - damping) / n + damping * (F.col("arrived") + dangling_mass / n)).alias("rank")
        )
        updated = updated.checkpoint(eager=True) if step % checkpoint_every == 0 else updated.persist()
        summary = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
        ).first()
        if held is not None:
            held.unpersist()
        held, ranks = updated, updated.select("node", "rank")
        dangling_mass = summary.dangling_mass or 0.0
        if summary.change <= tolerance:
            break
    return nodes.join(ranks, "node").select("endpoint", "rank")


def endpoint_transition_rank(requests: DataFrame) -> DataFrame:
    """Endpoints ranked by PageRank over clients' next-endpoint navigation."""
    visited = requests.where(F.col("endpoint").isNotNull() & F.col("local_time").isNotNull()).select("endpoint")
    return pagerank(transition_edges(requests), visited)


# Reference SQL (DuckDB, over a view ``requests``): the same edges from a
# plain per-client window, and 300 power steps in a recursive query (0.85^300
# is far below the 1e-12 stopping rule).  Every node has a zero-weight link
# to itself so it appears in each step; the dangling mass is a window sum.
ENDPOINT_TRANSITION_RANK_SQL = """
WITH RECURSIVE
o AS (
  SELECT endpoint, local_time,
         lag(endpoint) OVER (PARTITION BY client_ip ORDER BY local_time, endpoint) AS prev_endpoint,
         lag(local_time) OVER (PARTITION BY client_ip ORDER BY local_time, endpoint) AS prev_time
  FROM requests WHERE endpoint IS NOT NULL AND local_time IS NOT NULL),
e AS (SELECT prev_endpoint AS src, endpoint AS dst, count(*) AS w FROM o
      WHERE prev_endpoint IS NOT NULL AND prev_endpoint <> endpoint AND local_time - prev_time <= INTERVAL 30 MINUTE
      GROUP BY ALL),
n AS (SELECT DISTINCT endpoint AS node FROM o),
outw AS (SELECT src, sum(w) AS total FROM e GROUP BY src),
links AS (
  SELECT e.src, e.dst, e.w / outw.total AS share, false AS is_self, false AS dangling, (SELECT count(*) FROM n) AS cnt
  FROM e JOIN outw ON e.src = outw.src
  UNION ALL
  SELECT n.node, n.node, 0.0, true, outw.total IS NULL, (SELECT count(*) FROM n)
  FROM n LEFT JOIN outw ON n.node = outw.src),
pr(step, node, rank) AS (
  SELECT 0, node, 1.0 / (SELECT count(*) FROM n) FROM n
  UNION ALL
  SELECT step + 1, dst, 0.15 / cnt + 0.85 * (sum(contrib) + max(mass) / cnt)
  FROM (
    SELECT pr.step, l.dst, l.cnt, pr.rank * l.share AS contrib,
           sum(CASE WHEN l.is_self AND l.dangling THEN pr.rank ELSE 0 END) OVER () AS mass
    FROM pr JOIN links l ON pr.node = l.src
    WHERE pr.step < 300)
  GROUP BY step, dst, cnt)
SELECT node AS endpoint, rank FROM pr WHERE step = 300
"""
