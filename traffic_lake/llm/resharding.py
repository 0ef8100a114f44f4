"""Even out the shards of a stored corpus while moving as few bytes as possible.

Documents lie in old shards of uneven size and are to fill new shards of given
capacities.  A minimum-cost flow from old sizes to new capacities says how
many bytes go from where to where; keeping a byte in its shard is free.
Blocks of documents then carry out those transfers.  A block holds the
documents of one old shard whose texts share a hash value, so copies of a text
travel together; there are at most ``shards * blocks`` blocks, however many
documents there are.  Only a text whose copies outweigh a whole shard is
spread over several.

A document's size is its text in UTF-8 plus 8 bytes.  Null texts count as empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored, with_rank

SHARDS = 24
BLOCKS = 1024
#: Parts that a text heavier than a shard is spread over.
PARTS = 64


def transfers(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray | None = None) -> np.ndarray:
    """Cheapest flow[i, j] from old shard i to new shard j that empties all supplies.

    Successive shortest paths over the residual network; capacities must add
    up to the supplies or more.  By default a byte costs 1 unless it stays.
    """
    n, m = len(supply), len(capacity)
    cost = np.where(np.eye(n, m, dtype=bool), 0, 1) if cost is None else cost
    flow = np.zeros((n, m), np.int64)
    left, room = supply.astype(np.int64).copy(), capacity.astype(np.int64).copy()
    while left.any():
        reach, to = np.where(left > 0, 0.0, np.inf), np.full(m, np.inf)
        via_old, via_new = np.full(m, -1), np.full(n, -1)
        for _ in range(n + m):  # shortest distances from all shards with bytes left
            ahead = reach[:, None] + cost
            better = ahead.min(axis=0) < to
            via_old[better] = ahead.argmin(axis=0)[better]
            to = np.minimum(to, ahead.min(axis=0))
            back = np.where(flow > 0, to[None, :] - cost, np.inf)
            nearer = back.min(axis=1) < reach
            if not nearer.any():
                break
            via_new[nearer] = back.argmin(axis=1)[nearer]
            reach = np.minimum(reach, back.min(axis=1))
        end = j = int(np.argmin(np.where(room > 0, to, np.inf)))
        steps, most = [], int(room[end])
        while True:
            i = int(via_old[j])
            steps.append((i, j, 1))
            if via_new[i] < 0:
                break
            j = int(via_new[i])
            steps.append((i, j, -1))
            most = min(most, int(flow[i, j]))
        most = min(most, int(left[i]))
        for a, b, sign in steps:
            flow[a, b] += sign * most
        left[i] -= most
        room[end] -= most
    return flow


def place_blocks(old: np.ndarray, sizes: np.ndarray, flow: np.ndarray) -> np.ndarray:
    """New shard of each block, so that the bytes sent from shard to shard come close to ``flow``."""
    new = old.copy()
    for i in range(len(flow)):
        own = np.flatnonzero(old == i)
        own = own[np.argsort(-sizes[own], kind="stable")]
        due = flow[i].astype(np.float64)
        for block in own:  # the largest first, each to where most is still due
            new[block] = j = int(np.argmax(due))
            due[j] -= sizes[block]
    load = np.bincount(new, sizes, flow.shape[1])
    while True:  # what whole blocks leave uneven
        high, low = int(np.argmax(load)), int(np.argmin(load))
        own = np.flatnonzero((new == high) & (sizes < load[high] - load[low]))
        if not len(own):
            return new
        block = own[np.argmin(np.abs(sizes[own] - (load[high] - load[low]) / 2))]
        new[block] = low
        load[high] -= sizes[block]
        load[low] += sizes[block]


def reshard(docs: DataFrame, old_shard: Column, shards: int = SHARDS, blocks: int = BLOCKS, whole: bool = False) -> DataFrame:
    """doc_id, size, text_crc32, old_shard and shard of every document, sizes of the new shards near equal.

    ``old_shard`` gives the present shard, 0 to ``shards - 1``.  A text stored
    in several shards counts to that of its smallest doc_id.  With ``whole``, the column
    document has all columns of each document, since ids may repeat or be missing.
    """
    text = F.coalesce("text", F.lit(""))
    carried = ["document"] if whole else []
    rows = stored(
        docs.select(
            *[F.struct(*docs.columns).alias(name) for name in carried],
            "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"), old_shard.cast("int").alias("old_shard"),
        ),
        "document-sizes",
    )
    groups = rows.groupBy("text_hash", "text_crc32").agg(F.sum("size").alias("bytes"), F.min(F.struct("doc_id", "old_shard")).alias("first"))
    groups = stored(groups.select("text_hash", "text_crc32", "bytes", F.col("first.old_shard").alias("home")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    groups = groups.withColumn("block", F.pmod("text_hash", F.lit(blocks))).withColumn("heavy", F.col("bytes") > total / shards)
    parted = F.when(F.col("heavy"), blocks + F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(F.col("block"))
    blocked = stored(rows.join(groups, ["text_hash", "text_crc32"]).withColumn("block", parted.cast("int")), "blocked-documents")

    known = blocked.groupBy("home", "block").agg(F.sum("size").alias("bytes")).orderBy("home", "block").collect()  # bounded by shards * (blocks + PARTS)
    home, block, sizes = (np.array([row[k] for row in known], np.int64) for k in range(3))
    supply = np.bincount(home, sizes, shards).astype(np.int64)
    capacity = np.diff(np.arange(shards + 1) * total // shards)
    new = place_blocks(home, sizes, transfers(supply, capacity))
    plan = docs.sparkSession.createDataFrame([tuple(map(int, r)) for r in zip(home, block, new)], "home int, block int, shard int")
    placed = blocked.join(F.broadcast(plan), ["home", "block"])
    return placed.select("doc_id", "size", "text_crc32", "old_shard", "shard", *carried)


def rewrite_shards(placed: DataFrame, folder: str, target: str) -> dict[int, str]:
    """Write the shards that gain or lose documents as ``shard=N`` below the new folder ``target``.

    ``placed`` is the result of ``reshard`` with whole documents, read from the partitions
    ``shard=N`` below ``folder``.  Returns the path of every shard that now has
    documents: the new one, or the old one if nothing in it changed.  These paths
    hold each document once; what else lies below ``folder`` is out of date and stays.
    """
    pairs = placed.select("old_shard", "shard").distinct().collect()  # bounded by the square of the number of shards
    changed = {n for pair in pairs if pair.old_shard != pair.shard for n in pair}
    rows = placed.where(F.col("shard").isin(sorted(changed))).select("document.*", F.col("shard").alias("_new"))
    rows.drop("shard").withColumnRenamed("_new", "shard").hint("rebalance", "shard").write.partitionBy("shard").parquet(target)
    return {n: f"{target if n in changed else folder}/shard={n}" for n in sorted({pair.shard for pair in pairs})}


def balanced_shards(docs: DataFrame) -> DataFrame:
    """Spread documents that lie in shards by source over 24 shards of near equal size, with gapless slots."""
    placed = reshard(docs, F.pmod(F.xxhash64("source"), F.lit(SHARDS)))
    ranked = with_rank(placed, "shard", ["doc_id"], "slot")
    return ranked.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )
