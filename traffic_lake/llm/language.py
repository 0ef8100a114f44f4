"""Tells the language of texts by how well each language's statistics compress them.

For every language there is a tree of byte contexts: how often each byte
followed each run of up to ``ORDER`` bytes in the learning texts.  The code
length of a byte is that of prediction by partial matching: the longest known
context predicts it with the share it has there; if it never followed that
context, an escape is paid and the next shorter context takes over, and
behind the last one all 256 bytes are equally likely.  The statistics are frozen after
learning, so a text's code length is a sum over its bytes, in any order, and
the language with the shortest code wins.

Learning takes a bounded sample: from each of at most ``LEARNT_TEXTS`` texts of a
language, chosen by the hash of their ids, one passage of ``LEARNT_CHARS``
characters.  Whole texts are scored, however long they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored, text_slices

#: Longest context, in bytes.
ORDER = 4
LEARNT_TEXTS = 1000
LEARNT_CHARS = 1000
#: Different outcomes of a draw by hash.
DRAWS = 1 << 40
#: Language of texts that have none: null ones and those without letters.
UNKNOWN = "und"
#: Line feeds before a text stand for the context of its first bytes.
BEFORE = "\n" * ORDER
#: Bytes scored at a time.
STEP = 1 << 22


def windows(data: np.ndarray) -> np.ndarray:
    """For each byte from the place ``ORDER`` on, the number made of it and the ``ORDER`` bytes before it."""
    codes = np.zeros(max(len(data) - ORDER, 0), np.uint64)
    for place in range(ORDER + 1):
        codes = codes << np.uint64(8) | data[place : len(data) - ORDER + place]
    return codes


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts without nulls, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) else np.empty(0, np.uint8)
    return data[starts[0] : starts[-1]] if len(texts) else data, starts - starts[0]


@dataclass(frozen=True)
class ContextTree:
    """Code lengths, in natural units, of bytes behind contexts of each length.

    ``escapes[k]`` holds the contexts of k bytes with the cost of leaving them,
    ``shares[k]`` the contexts with a next byte and its cost there; both sorted.
    """

    escapes: list[tuple[np.ndarray, np.ndarray]]
    shares: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def grown(cls, codes: np.ndarray, counts: np.ndarray) -> ContextTree:
        """The tree of windows seen in the learning texts, each as often as ``counts`` says."""
        escapes, shares = [], []
        for order in range(ORDER + 1):
            grams, back = np.unique(codes & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(back, counts, len(grams))
            contexts, back = np.unique(grams >> np.uint64(8), return_inverse=True)
            different = np.bincount(back, minlength=len(contexts))
            total = np.bincount(back, seen, len(contexts)) + different
            escapes.append((contexts, np.log(total / different)))
            shares.append((grams, np.log(total[back] / seen)))
        return cls(escapes, shares)

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """The cost of the last byte of each window, given those before it."""
        costs, left = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(ORDER, -1, -1):
            grams = codes[left] & np.uint64((1 << 8 * (order + 1)) - 1)
            known, cost = _found(self.shares[order], grams)
            costs[left[known]] += cost[known]
            left, grams = left[~known], grams[~known]
            _, escape = _found(self.escapes[order], grams >> np.uint64(8))
            costs[left] += escape
        costs[left] += np.log(256)
        return costs


def _found(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in a sorted table, and its value there (0 if not)."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    known = table[0][at] == keys
    return known, np.where(known, table[1][at], 0)


def _count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = _buffer(batch.column("text"))
        languages = batch.column("lang").to_pylist()
        for language in sorted(set(languages)):
            mine = [data[starts[i] : starts[i + 1]] for i, other in enumerate(languages) if other == language]
            codes, counts = np.unique(np.concatenate([windows(text) for text in mine]), return_counts=True)
            names = pa.array([language], pa.string()).take(pa.array(np.zeros(len(codes), np.int64)))
            yield pa.RecordBatch.from_arrays([names, pa.array(codes.astype(np.int64)), pa.array(counts)], ["lang", "code", "count"])


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn(docs: DataFrame) -> dict[str, ContextTree]:
    """A context tree for each language of ``docs`` (doc_id, text, lang).

    Rows without a language, or without letters, teach nothing.  The result's
    size is bounded by the sample taken from each language.
    """
    docs = docs.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = stored(docs.groupBy(F.col("lang").alias("_lang")).count(), "language-sizes")
    # A draw from a large language first leaves a few times the wanted number, so that the ranking stays small.
    draw = F.xxhash64("doc_id", F.lit("learn"))
    few = F.pmod(draw, F.lit(DRAWS)) * F.col("count") < F.lit(DRAWS) * 4.0 * LEARNT_TEXTS
    known = docs.join(sizes, F.col("lang") == F.col("_lang")).where(few & has_letters(F.col("text")))
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - LEARNT_CHARS, F.lit(0)) + 1).cast("int") + 1
    passages = known.select("lang", draw.alias("draw"), F.substring("text", place, F.lit(LEARNT_CHARS)).alias("text"))
    drawn = passages.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))).where(F.col("rank") <= LEARNT_TEXTS)
    padded = drawn.select("lang", F.concat(F.lit(BEFORE), F.lower("text")).alias("text"))
    counted = padded.mapInArrow(_count_windows, "lang string, code long, count long").groupBy("lang", "code").agg(F.sum("count").alias("count"))
    table = counted.toPandas()
    return {
        language: ContextTree.grown(seen["code"].to_numpy(np.uint64), seen["count"].to_numpy(np.float64))
        for language, seen in table.groupby("lang", sort=True)
    }


def text_costs(texts: pa.Array, trees: list[ContextTree]) -> np.ndarray:
    """Code length of each text (row) in each language (column); texts start with ``BEFORE``."""
    data, starts = _buffer(texts)
    costs = np.zeros((len(texts), len(trees)))
    for low in range(0, len(data) - ORDER, STEP):
        codes = pa.array(windows(data[low : low + STEP + ORDER])).dictionary_encode()
        different, which = codes.dictionary.to_numpy(), codes.indices.to_numpy()
        # Byte i of this piece stands at low + ORDER + i of the data.
        first = np.searchsorted(starts, low + ORDER, side="right") - 1
        after = np.searchsorted(starts, low + ORDER + len(which), side="left")
        heads = np.maximum(starts[first:after] - low - ORDER, 0)
        padding = (starts[first:after, None] - low - ORDER + np.arange(ORDER)).ravel()
        padding = padding[(padding >= 0) & (padding < len(which))]
        for column, tree in enumerate(trees):
            each = tree.code_lengths(different)[which]
            each[padding] = 0
            costs[first:after, column] += np.add.reduceat(each, heads)
    return costs


def _score(languages: list[str], trees: list[ContextTree]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = pa.array([*languages, UNKNOWN], pa.string())

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=STEP):
            costs = text_costs(batch.column("text"), trees)
            best = costs.argmin(axis=1)
            surplus = costs - costs.min(axis=1, keepdims=True)
            chance = 1 / np.exp(-surplus).sum(axis=1)
            readable = pc.equal(batch.column("readable"), True).to_numpy(zero_copy_only=False)
            best, chance = np.where(readable, best, len(languages)), np.where(readable, chance, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names.take(pa.array(best)), pa.array(chance)], ["doc_id", "lang_pred", "score"])

    return score


def predict(docs: DataFrame, model: dict[str, ContextTree]) -> DataFrame:
    """Per document its ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the chance of the language, had all learnt ones been equally
    likely.  Null texts and those without letters are ``und``, with score 0,
    and so is every text if nothing was learnt.  Every input row gives one output row.
    """
    text = F.col("text")
    rows = docs.select("doc_id", F.concat(F.lit(BEFORE), F.lower(F.coalesce(text, F.lit("")))).alias("text"), has_letters(text).alias("readable"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    if not model:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_score(list(model), list(model.values())), f"doc_id {kind}, lang_pred string, score double")


def held_out_predictions(docs: DataFrame) -> DataFrame:
    """The language of every document, learnt from two thirds of them.

    ``held_out`` marks the other third, by the checksum of the id, to
    measure accuracy on.  Documents without an id teach nothing and are not held out.
    """
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    model = learn(docs.where(third != 1))
    return predict(docs, model).select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
