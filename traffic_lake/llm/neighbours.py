"""Approximate nearest neighbours by cosine, with hash-prefix forests.

Each block of vectors has a forest: in every tree, vectors are sorted by a long
string of hash bits (on which side of random planes they lie).  A query
descends to the rows that share the longest prefix with its own hash, then
ascends in all trees at once, one bit shorter at a time, and meets more
candidates.  It stops when a vector as near as the last of its ``k`` best would
have been met with probability ``1 - miss``: early where neighbours are
close, late where data has no structure.  Scores are exact cosines in double
precision of the original vectors.

Null, empty and all-zero vectors and those with null or non-finite components
take no part.  Vectors of different lengths never match.  Of equal vectors, only
the ``k + 1`` with the smallest ids can be among the nearest, so the others are
set aside beforehand; this loses nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored

TREES = 20
BITS = 64
MISS = 0.05
BLOCK = 8192
RESULT = "query_id long, vec_id long, score double"


class Forest:
    """Sorted hash strings of a block of unit vectors."""

    def __init__(self, units: np.ndarray, trees: int = TREES) -> None:
        self.units = units
        planes = np.random.default_rng(units.shape[1]).standard_normal((trees, units.shape[1], BITS))
        self.planes = planes
        hashes = self.hashes(units)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, units: np.ndarray) -> np.ndarray:
        """Hash strings per tree and vector, the first bit highest."""
        return np.stack([np.packbits(units @ p > 0, axis=1).view(">u8").ravel().astype(np.uint64) for p in self.planes])

    def search(self, units: np.ndarray, own: np.ndarray, k: int, miss: float) -> list[np.ndarray]:
        """Rows met by each query, best first; ``own`` is the row to leave out, or -1."""
        hashes, n = self.hashes(units), self.units.shape[0]
        found = []
        depths = range(min(BITS, int(np.log2(max(n, 2))) + 2), -1, -1)
        lows = np.empty((len(depths), *hashes.shape), np.int64)
        highs = np.empty_like(lows)
        for i, depth in enumerate(depths):
            free = np.uint64((1 << (BITS - depth)) - 1)
            for tree, keys in enumerate(self.sorted):
                lows[i, tree] = np.searchsorted(keys, hashes[tree] & ~free, side="left")
                highs[i, tree] = np.searchsorted(keys, hashes[tree] | free, side="right")
        for q in range(len(units)):
            seen = np.zeros(n, bool)
            if own[q] >= 0:
                seen[own[q]] = True
            rows, scores = np.empty(0, np.int64), np.empty(0)
            for i, depth in enumerate(depths):
                met = np.zeros(n, bool)
                for tree in range(len(self.sorted)):
                    met[self.order[tree, lows[i, tree, q] : highs[i, tree, q]]] = True
                new = np.flatnonzero(met & ~seen)
                seen[new] = True
                rows, scores = np.r_[rows, new], np.r_[scores, self.units[new] @ units[q]]
                if len(rows) >= k:
                    last = np.partition(scores, len(scores) - k)[len(scores) - k]
                    agree = 1 - np.arccos(np.clip(last, -1, 1)) / np.pi
                    if (1 - agree**depth) ** len(self.sorted) <= miss:
                        break
            # A margin for rounding: exact scores decide later.
            kept = rows if len(rows) <= k else rows[scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 1e-9]
            found.append(kept)
        return found


def _valid(vector: str) -> Column:
    fine = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.col(vector).isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, miss: float = MISS, block: int = BLOCK) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` nearest found for every row that ``is_query`` selects.

    ``vectors`` has vec_id and embedding; rows without a vec_id take no part.
    Ties go to the smaller vec_id.
    """
    valid = vectors.where(_valid("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    corpus = stored(valid.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy"), "distinct-vectors")
    queries = stored(valid.where(is_query), "query-vectors")
    blocks, parts = (max(1, -(-df.count() // block)) for df in (corpus, queries))
    # Every block of vectors meets every block of queries in a group of its own.
    held = corpus.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        for size in set(wanted["embedding"].map(len)) & set(rows["embedding"].map(len)):
            own, asks = rows[rows["embedding"].map(len) == size], wanted[wanted["embedding"].map(len) == size]
            there, here = np.stack(own["embedding"]), np.stack(asks["embedding"])
            ids, names = own["vec_id"].to_numpy(), asks["vec_id"].to_numpy()
            place = {name: at for at, name in enumerate(ids.tolist())}
            forest = Forest(there / np.linalg.norm(there, axis=1, keepdims=True))
            units = here / np.linalg.norm(here, axis=1, keepdims=True)
            met = forest.search(units, np.array([place.get(name, -1) for name in names.tolist()]), k, miss)
            for name, query, near in zip(names.tolist(), here, met):
                scores = (there[near] * query).sum(axis=1) / (np.linalg.norm(there[near], axis=1) * np.linalg.norm(query))
                best = np.lexsort((ids[near], -scores))[:k]
                out += zip([name] * len(best), ids[near][best].tolist(), scores[best].tolist())
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = held.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
