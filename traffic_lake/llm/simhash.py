"""Near-duplicate documents by SimHash: fingerprints of 64 bits that differ in few bits.

Every text gets one fingerprint from the hashes of its word shingles.  Links
between distinct fingerprints come from an exact comparison in tiles with
exclusive-or and bit counts; tile pairs whose population counts lie further
apart than the radius are skipped, since the counts of two fingerprints
differ by no more than their distance.  To keep the number of tiles
in proportion to the data, fingerprints first meet by agreement in part of
their bits: cut into ``radius + 2`` blocks, two fingerprints within the
radius agree in at least two whole blocks.

Null, empty and blank texts have fingerprint zero and link like any other.
Equal fingerprints are one node, so copies never multiply the work.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored, text_bytes
from traffic_lake.llm.components import components

SHINGLE = 3
RADIUS = 2
TILE = 512


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text: a bit is 1 if set in over half of the XXH64 hashes (seed 42) of its shingles."""
    words = text.lower().split()
    if not words:
        return 0
    plain = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(plain[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """One row (doc_id, bits) per document; ``bits`` is the fingerprint as a signed 64-bit number."""

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle) for text in text_bytes(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, bits long")


def tile_links(bits: np.ndarray, radius: int) -> np.ndarray:
    """Index pairs (i, j) of fingerprints within ``radius`` bits of each other, compared tile by tile."""
    counts = np.bitwise_count(bits)
    order = np.argsort(counts, kind="stable")
    bits, counts, found = bits[order], counts[order].astype(np.int64), []
    for a in range(0, len(bits), TILE):
        for b in range(a, len(bits), TILE):
            if counts[b] - counts[min(a + TILE, len(bits)) - 1] > radius:
                break
            near = np.bitwise_count(bits[a : a + TILE, None] ^ bits[None, b : b + TILE]) <= radius
            i, j = np.nonzero(near)
            keep = i + a < j + b
            found.append(np.stack([order[i[keep] + a], order[j[keep] + b]], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def short_links(keys: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """The same for many small groups at once: rows sorted by key are compared with the next ones of their key."""
    found, at = [], np.arange(len(keys) - 1)
    step = 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= radius]
        found.append(np.stack([near, near + step], axis=1))
        step += 1
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def forest(pairs: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the pairs connect it to."""
    root = np.arange(n)
    while len(pairs):
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        for side in (0, 1):
            np.minimum.at(new, root[pairs[:, side]], low)
            np.minimum.at(new, pairs[:, side], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges (a, b) between distinct fingerprints (column bits) that connect all within ``radius`` bits.

    Within a group of mutually close fingerprints only a spanning forest is
    returned, so the result stays in proportion to the number of fingerprints.
    """
    cuts = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(cuts, cuts[1:])]
    masks = [np.array([x | y], np.uint64).view(np.int64)[0] for x, y in combinations(blocks, 2)]
    keyed = prints.select("bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(int(m))) for m in masks])).alias("cut", "part"))
    keyed = keyed.withColumn("key", F.xxhash64("cut", "part"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.empty(0, np.int64), np.empty(0, np.int64))

        def edges(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            bits = values.view(np.uint64)
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
            sizes = np.diff(np.r_[first, len(keys)])
            large = np.repeat(sizes > 64, sizes)
            small = np.flatnonzero(~large)
            pairs = [small[short_links(keys[small], bits[small], radius)]]
            for start, size in zip(first[sizes > 64], sizes[sizes > 64]):
                pairs.append(start + tile_links(bits[start : start + size], radius))
            root = forest(np.concatenate(pairs), len(keys))
            tied = np.flatnonzero(root != np.arange(len(keys)))
            return pa.RecordBatch.from_arrays([pa.array(values[tied]), pa.array(values[root[tied]])], ["a", "b"])

        for batch in batches:
            keys, values = (np.concatenate([old, batch.column(c).to_numpy(zero_copy_only=False)]) for old, c in zip(rest, ("key", "bits")))
            if not len(keys):
                continue
            open_from = int(np.searchsorted(keys, keys[-1]))
            rest = (keys[open_from:], values[open_from:])
            if open_from:
                yield edges(keys[:open_from], values[:open_from])
        yield edges(*rest)

    grouped = keyed.select("key", "bits").repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(compare, "a long, b long").where("a != b")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """doc_id, bits and component_id, the smallest doc_id that a document reaches over links; one row per document."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = components(links(distinct, radius)).toDF("bits", "root")
    rooted = stored(distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits")), "rooted-fingerprints")
    least = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group, with all their columns.

    Rows that share an id stay together if one of them has it; rows without an id all stay.
    """
    first = near_duplicates(docs, shingle, radius).where("doc_id = component_id").select(F.col("doc_id").alias("_first"))
    return docs.join(first, F.col("doc_id") == F.col("_first"), "left_semi").union(docs.where("doc_id is null"))


def fingerprint_table(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint as 16 hexadecimal digits and its component."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
