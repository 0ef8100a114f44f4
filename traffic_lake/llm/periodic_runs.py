"""Finds stretches of words that repeat with a period, and collapses them to one period.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least ``SHORTEST`` words and ``REPEATS`` periods long and that no
neighbouring word extends.

The search goes by scales 8, 16, 32 ... Each scale cuts the words into blocks
of that length.  A run whose period lies between a scale and its double holds
a whole block, and holds it again one period later.  So each block is compared
with all places of the window behind it: the sum of squared differences at
every distance comes from one convolution, done exactly with number-theoretic
transforms modulo a prime.  A sum of zero gives a distance at which the block
occurs again (or, very rarely, seems to).  Each such distance seeds a stretch, which
grows to both sides by bisection over rolling hashes and is then compared word
by word.  A stretch found at several multiples of its period counts once, with the smallest.

The work for a text of n words grows with n times the number of scales, and
texts of an Arrow batch are searched together.  Null and blank texts have no
words and no runs.  Every input row gives one output row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import text_bytes, text_slices

SHORTEST = 24
REPEATS = 3
#: The smallest scale; blocks of this length lie in every run of SHORTEST words or more, twice.
SCALE = 8
#: Longest block that one transform compares; longer blocks are sought by their first words.
LONGEST_BLOCK = 1 << 16

#: A prime with roots of unity for all sizes up to 2**20, small enough that sums of 64 products are exact in doubles.
PRIME = 7 * 2**20 + 1
GENERATOR = 3
RADIX = 64
#: Numbers held by one round of transforms.
CELLS = 1 << 16

HASH_PRIME = 2**31 - 1
HASH_BASE = 1_000_003

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` reduced by the prime to the range of half of it on both sides of zero, for whole numbers below 2**53."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


def _powers(root: int, exponents: np.ndarray) -> np.ndarray:
    result, square, left = np.ones(exponents.shape, np.int64), root, exponents.copy()
    while left.any():
        result = np.where(left & 1, result * square % PRIME, result)
        square, left = square * square % PRIME, left >> 1
    return result.astype(np.float64)


@lru_cache(maxsize=None)
def _roots(rows: int, columns: int, size: int, inverse: bool) -> np.ndarray:
    """The table of w ** (row * column), w being a primitive root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    return _powers(root, np.outer(np.arange(rows), np.arange(columns)) % size)


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row of ``x``, unscaled; the length is a power of two.

    Short rows take one matrix product; long ones are split into a grid whose
    columns and rows are transformed in turn.
    """
    size = x.shape[-1]
    if size <= RADIX:
        return _modulo(x @ _roots(size, size, size, inverse))
    rest = size // RADIX
    grid = x.reshape(-1, RADIX, rest)
    columns = _modulo(_roots(RADIX, RADIX, RADIX, inverse) @ grid)
    turned = _modulo(columns * _roots(RADIX, rest, size, inverse))
    rows = transform(turned.reshape(-1, rest), inverse).reshape(-1, RADIX, rest)
    return rows.transpose(0, 2, 1).reshape(-1, size)


def zero_distances(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Whether each block equals its window from each of the places 0 to the block's length.

    Windows are twice as long as blocks.  Equal words always give true; the
    sum of squares of different ones vanishes modulo the prime once in millions.
    """
    length = blocks.shape[1]
    padded = np.concatenate([blocks, np.zeros_like(blocks)], axis=1)
    products = _modulo(transform(padded, inverse=True) * transform(windows))
    scale = pow(2 * length, -1, PRIME)
    crossed = _modulo(transform(products, inverse=True)[:, : length + 1] * scale)
    sums = np.cumsum(_modulo(windows * windows), axis=1)
    energy = np.empty_like(crossed)
    energy[:, 0] = sums[:, length - 1]
    energy[:, 1:] = sums[:, length:] - sums[:, :length]
    own = _modulo(blocks * blocks).sum(axis=1, keepdims=True)
    return _modulo(energy + own - 2 * crossed) == 0


class _Stretches:
    """Rolling hashes of a sequence, to tell how far it equals itself at a distance."""

    def __init__(self, words: np.ndarray):
        powers = np.ones(len(words) + 1, np.int64)
        done, step = 1, HASH_BASE
        while done < len(powers):
            part = powers[done : 2 * done]
            part[:] = powers[: len(part)] * step % HASH_PRIME
            done, step = 2 * done, step * step % HASH_PRIME
        self.powers = powers
        self.sums = np.concatenate([[0], np.cumsum((words + 1) * powers[:-1] % HASH_PRIME)])

    def _equal(self, at: np.ndarray, length: np.ndarray, distance: np.ndarray) -> np.ndarray:
        near = (self.sums[at + length] - self.sums[at]) % HASH_PRIME
        far = (self.sums[at + distance + length] - self.sums[at + distance]) % HASH_PRIME
        return near * self.powers[distance] % HASH_PRIME == far

    def around(self, at: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the stretches around ``at`` that repeat at ``distance``; never too short."""
        size = len(self.sums) - 1
        ahead, behind = np.zeros_like(at), np.zeros_like(at)
        step = 1 << size.bit_length()
        while step := step >> 1:
            longer = ahead + step
            fits = at + distance + longer <= size
            ahead = np.where(fits & self._equal(at, np.where(fits, longer, 0), distance), longer, ahead)
            longer = behind + step
            fits = longer <= at
            back = np.where(fits, longer, 0)
            behind = np.where(fits & self._equal(at - back, back, distance), longer, behind)
        return at - behind, at + distance + ahead


def _seeds(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, scale: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, distance) of all blocks of a scale that occur again at a distance up to its double."""
    blocks = np.arange(0, len(values) - scale + 1, scale)
    text = np.searchsorted(starts, blocks, side="right") - 1
    whole = (blocks + scale <= ends[text]) & (ends[text] - starts[text] >= max(SHORTEST, REPEATS * scale))
    blocks, length = blocks[whole], min(scale, longest)
    padded = np.concatenate([values, np.zeros(2 * scale + 2 * length)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * length)
    at_once = max(1, CELLS // (2 * length))
    for first in range(0 if scale == SCALE else scale, 2 * scale, length):
        for part in range(0, len(blocks), at_once):
            places = blocks[part : part + at_once]
            again = zero_distances(windows[places][:, :length], windows[places + first])
            if length == scale:
                # Neighbouring blocks that occur again at one distance lie in one stretch.
                again[1:] &= ~(again[:-1] & (np.diff(places) == scale)[:, None])
            row, distance = np.nonzero(again)
            at, distance = places[row], distance + first
            real = (distance > 0) & (at + distance + scale <= len(values))
            yield at[real], distance[real]


def _exact(words: np.ndarray, start: int, end: int, seed: int, period: int) -> tuple[int, int]:
    """The stretch around ``seed``, at most from ``start`` to ``end``, whose words really repeat."""
    differs = np.flatnonzero(words[start : end - period] != words[start + period : end]) + start
    before, after = differs[differs < seed], differs[differs >= seed]
    return int(before[-1]) + 1 if len(before) else start, int(after[0]) + period if len(after) else end


def find_runs(words: np.ndarray, starts: np.ndarray, longest: int = LONGEST_BLOCK) -> list[tuple[int, int, int]]:
    """All (first word, end, period) of the runs in texts that lie one after the other, in order.

    ``words`` holds a number for each word and, behind each text, one that
    occurs nowhere else; ``starts`` holds the place of each text's first word.
    """
    ends = np.append(starts[1:], len(words)) - 1
    values = (words % PRIME * 48271 % PRIME).astype(np.float64)
    stretches, found, scale = None, {}, SCALE
    longest_text = int((ends - starts).max(initial=0))
    while max(SHORTEST, REPEATS * scale) <= longest_text:
        known = sorted((start, end, period) for (start, end), period in found.items())
        known_starts, known_ends, periods = np.array(known or [(-1, -1, 1)], np.int64).T
        furthest = np.maximum.accumulate(known_ends)
        holder = np.maximum.accumulate(np.where(known_ends == furthest, np.arange(len(known_ends)), 0))
        for at, distance in _seeds(values, starts, ends, scale, longest):
            # Inside a known run, a multiple of its period tells nothing new.
            run = np.maximum(np.searchsorted(known_starts, at, side="right") - 1, 0)
            inside = (known_starts[run] <= at) & (furthest[run] >= at + distance + scale) & (distance % periods[holder[run]] == 0)
            at, distance = at[~inside], distance[~inside]
            if not len(at):
                continue
            stretches = stretches or _Stretches(words)
            start, end = stretches.around(at, distance)
            long = end - start >= np.maximum(SHORTEST, REPEATS * distance)
            rows = np.stack([start, end, distance, at])[:, long]
            _, one = np.unique(rows[:3], axis=1, return_index=True)
            for start, end, period, seed in rows[:, one].T.tolist():
                start, end = _exact(words, start, end, seed, period)
                if end - start >= max(SHORTEST, REPEATS * period):
                    found[start, end] = min(period, found.get((start, end), period))
        scale *= 2
    return sorted((start, end, period) for (start, end), period in found.items())


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        texts = [text.split() for text in text_bytes(batch)]
        sizes = np.array([len(text) for text in texts], np.int64)
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])[:-1]
        words = np.empty(int((sizes + 1).sum()), np.int64)
        for start, text in zip(starts.tolist(), texts):
            words[start : start + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
        words[starts + sizes] = len(numbers) + np.arange(len(texts))
        runs: list[list[dict]] = [[] for _ in texts]
        dropped: dict[int, np.ndarray] = {}
        for start, end, period in find_runs(words, starts):
            text = int(np.searchsorted(starts, start, side="right")) - 1
            first = start - int(starts[text])
            runs[text].append({"start": first, "length": end - start, "period": period})
            gone = dropped.setdefault(text, np.zeros(len(texts[text]), bool))
            gone[first + period : first + end - start] = True
        for text, gone in dropped.items():
            texts[text] = [texts[text][i] for i in np.flatnonzero(~gone).tolist()]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        collapsed = pa.array([b" ".join(text) for text in texts], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), collapsed], ["doc_id", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document its ``doc_id``, its ``runs`` (by start, then period) and its ``text`` without their repetitions.

    A word goes if a run holds it behind the run's first period.  The words
    that stay are joined by single blanks.  Words are counted from 0.
    """
    narrow = docs.select("doc_id", "text")
    return narrow.mapInArrow(_collapse, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the most periods (length / period, compared
    exactly); of equals, the first one.
    """
    best = F.expr("""aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
