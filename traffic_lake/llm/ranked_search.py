"""Ranks documents for many queries at once, adding up what queries share only once.

A document's score for a query is the sum of its scores for the query's
terms.  Queries of one set have many terms in common, so the sums are planned
before any document is read: the two terms that most queries share become one
partial sum, partial sums are paired in turn, and so on, until no pair is shared.
The result is a graph in which each partial sum is computed once per document
and used by every query, or larger partial sum, above it.

Documents are read twice: once for their length and how often they hold the
queries' terms, which is stored, and once, in that short form, for the scores.
Each task keeps only its ``best`` documents for each query.  Queries are taken in
blocks of about ``QUERIES_AT_ONCE``, whose terms and plan go to every task; more
queries mean more rounds, not more memory.

Null, empty and termless documents match nothing but do no harm; queries
without terms get no rows.  Queries that share an id are one query with the
terms of all.  Rows with equal document ids are ranked one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored, text_bytes

QUERIES_AT_ONCE = 256
BEST = 10
#: Numbers held by the table of partial sums for the documents scored together.
CELLS = 1 << 22

#: Bytes between terms become blanks, A-Z small letters; digits and all bytes beyond ASCII stay.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and characters beyond ASCII; A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


def _query_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [sorted(set(terms_of(text))) for text in text_bytes(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.binary()))], ["item_id", "terms"])


def shared_sums(queries: list[np.ndarray], n_terms: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """A plan to sum ``queries``, given as sets of term numbers.

    Returns pairs and queries.  Pair i makes the partial sum ``n_terms + i`` of
    two terms or earlier partial sums.  Each query is then the sum of the numbers returned for it.

    In each round, every term or partial sum picks the partner with which it shares most
    queries, and the best pairs without a common member are joined.
    """
    holds = np.zeros((n_terms, len(queries)), np.float32)
    for query, terms in enumerate(queries):
        holds[terms, query] = 1
    numbers, pairs = np.arange(n_terms), []
    single = np.zeros((0, len(queries)), np.float32)
    single_numbers = numbers[:0]
    while True:
        shared = holds.sum(axis=1) > 1
        single, single_numbers = np.vstack([single, holds[~shared]]), np.append(single_numbers, numbers[~shared])
        holds, numbers = holds[shared], numbers[shared]
        partner, common = np.zeros(len(holds), np.int64), np.zeros(len(holds))
        for low in range(0, len(holds), 1024):
            together = holds[low : low + 1024] @ holds.T
            together[np.arange(len(together)), low + np.arange(len(together))] = 0
            partner[low : low + 1024], common[low : low + 1024] = together.argmax(axis=1), together.max(axis=1)
        taken, joined = np.zeros(len(holds), bool), []
        for one in np.argsort(-common, kind="stable").tolist():
            other = int(partner[one])
            if common[one] > 1 and not taken[one] and not taken[other]:
                taken[[one, other]] = True
                both = holds[one] * holds[other]
                holds[one] -= both
                holds[other] -= both
                joined.append(both)
                pairs.append((int(numbers[one]), int(numbers[other])))
        if not joined:
            break
        numbers = np.append(numbers, n_terms + len(pairs) - len(joined) + np.arange(len(joined)))
        holds = np.vstack([holds, joined])
    holds, numbers = np.vstack([single, holds]), np.append(single_numbers, numbers)
    return pairs, [numbers[holds[:, query] > 0] for query in range(len(queries))]


def _count_terms(vocabulary: dict[bytes, int]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in text_bytes(batch):
                terms = terms_of(text)
                numbers = np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
                different, counts = np.unique(numbers[numbers >= 0], return_counts=True)
                lengths.append(len(terms))
                found.append(different)
                times.append(counts)
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])

    return count


class _Best:
    """The best documents of each query so far: highest score first, then smallest id, rows without an id last."""

    def __init__(self, queries: int, best: int):
        self.best, self.least = best, np.ones(queries, np.int64)
        self.rows = np.zeros((4, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        """Take in the scores (queries x documents) of further documents."""
        query, doc = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        rows = np.concatenate([self.rows, np.stack([query, -scores[query, doc], missing[doc], ids[doc]])], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.best]
        last = self.rows[:, place[place < self.best] == self.best - 1]
        self.least[last[0]] = -last[1]


def _score(
    ids: pa.Array, weights: np.ndarray, pairs: list[tuple[int, int]], queries: list[np.ndarray], n_docs: int, all_terms: int, best: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    size = len(weights) + len(pairs)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, at_once, kind = _Best(len(queries), best), max(1, CELLS // size), None
        for whole in batches:
            kind = whole.schema.field("doc_id").type
            for low in range(0, len(whole), at_once):
                batch = whole.slice(low, at_once)
                terms, times = batch.column("terms"), batch.column("times")
                term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
                doc = np.repeat(np.arange(len(batch)), pc.list_value_length(terms).to_numpy())
                norm = 10 + 90 * batch.column("n_terms").to_numpy() * n_docs // max(all_terms, 1)
                sums = np.zeros((size, len(batch)), np.int64)
                sums[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm[doc]))
                for at, (one, other) in enumerate(pairs, len(weights)):
                    np.add(sums[one], sums[other], out=sums[at])
                scores = np.stack([sums[parts].sum(axis=0) for parts in queries])
                doc_ids = batch.column("doc_id")
                kept.add(scores, pc.fill_null(doc_ids, 0).cast(pa.int64()).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False))
        if kind is not None:
            query, negative, missing, doc = kept.rows
            columns = [ids.take(pa.array(query)), pa.array(doc, mask=missing == 1).cast(kind), pa.array(-negative)]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return score


def _rank_block(docs: DataFrame, block: pa.Table, best: int, schema: str) -> DataFrame:
    """The best documents that each task finds for the queries of ``block`` (item_id, terms)."""
    vocabulary: dict[bytes, int] = {}
    queries = [np.array([vocabulary.setdefault(term, len(vocabulary)) for term in terms]) for terms in block["terms"].to_pylist()]
    doc_kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.mapInArrow(_count_terms(vocabulary), f"doc_id {doc_kind}, n_terms long, terms array<long>, times array<long>")
    counted = stored(counted, "query-terms")
    n_docs, all_terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, held in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = held
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    pairs, sums = shared_sums(queries, len(vocabulary))
    return counted.mapInArrow(_score(block["item_id"].combine_chunks(), weights, pairs, sums, n_docs, all_terms, best), schema)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for the text of each item (item_id, text): item_id, rank, doc_id, score.

    A term that df of N documents hold weighs w = floor(1000 ln((2N + 2) / (2 df + 1))).
    A document of n terms, of all L, in which it stands tf times, scores
    w * (10**9 tf div (1000 tf + 8 m)) for it, with m = 10 + 90 n N div L.
    Only scores above 0 count; equal ones are ranked by document id, which must be a whole number.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    item_kind, doc_kind = (frame.schema[0].dataType.simpleString() for frame in (items, docs))
    schema = f"item_id {item_kind}, doc_id {doc_kind}, score long"
    per_row = items.mapInArrow(_query_terms, f"item_id {item_kind}, terms array<binary>")
    merged = per_row.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    queries = stored(merged.where(F.size("terms") > 0), "queries")
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toArrow()
        if len(block):
            found = found.unionByName(_rank_block(docs, block, best, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")
