"""Pack tokenised documents into sequences of fixed size by bin completion.

Documents are tokenised in parallel; only those longer than a sequence are
cut.  What decides the packing is how many pieces there are of each length,
at most ``size`` numbers however many documents there are.  Branch and bound
over those numbers finds the fillings: around the largest piece left, fillings
of one, two and more further pieces are enumerated, each ending in the
largest piece that still fits (any other ending is dominated), until one
leaves no more waste than any must.  If none does, the sums of all further pieces are tried at once.  The best filling so far is kept and starts as the best-fit
one.  A filling is used for as many sequences as the numbers allow.  Pieces
then find their places by their rank within their length.

Null and blank texts are documents of only the end token.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored, text_slices, with_rank

SIZE = 4096
END = 1
#: Words whose tokens a Python worker keeps, about 200 MB.
KEPT_WORDS = 1_000_000
MARKS = ".,;:!?#*%&$|"
#: What the last token of a word ends with, in a tokenizer's vocabulary.
WORD_END = "</w>"
#: Words of letters that are tokenised as one text.
JOINED = 500
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _gathered(table: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``table`` laid end to end, and where each of them starts and the last one ends."""
    ends = np.r_[0, np.cumsum(sizes)]
    return table[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends


def _strings(words: pa.Array) -> np.ndarray:
    """Python strings of an Arrow array, made much faster than by ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False)


class WordTokens:
    """Token ids of words, each tokenised once.

    Needs a tokenizer that ignores case and joins no text across blanks, nor
    letters and the marks after them.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        """Start anew without any word."""
        self.numbers: dict[str, int] = {}
        self.table, self.bounds = np.empty(0, "<u4"), np.zeros(1, np.int64)

    @staticmethod
    def _of_letters(words: Iterable[str]) -> np.ndarray:
        """Which words are letters only, as the tokenizer sees them.

        Some letters, such as a capital dotted I, are a letter and a mark of their own there.
        """
        return np.array([normalize("NFC", word).lower().isalpha() for word in words], bool)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokens(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different parts of words in one table, and where each part starts there and its number of ids.

        Words of letters are tokenised many at a time: each ends with the only token that closes a word.
        """
        letters = self._of_letters(parts)
        joined = parts[letters].tolist()
        together = np.concatenate([np.empty(0, "<u4"), *self._encoded([" ".join(joined[at : at + JOINED]) for at in range(0, len(joined), JOINED)])])
        ends = np.flatnonzero(self.closing[together]) + 1
        if len(ends) != len(joined):
            letters[:], together, ends = False, together[:0], ends[:0]
        alone = self._encoded(parts[~letters].tolist())
        sizes = np.empty(len(parts), np.int64)
        sizes[letters], sizes[~letters] = np.diff(ends, prepend=0), [len(ids) for ids in alone]
        order = np.r_[np.flatnonzero(letters), np.flatnonzero(~letters)]
        starts = np.empty(len(parts), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate([together, *alone]), starts, sizes

    def _learn(self, words: pa.Array) -> None:
        """Add new words, each as its letters and the marks that end it if it is made so, or else whole."""
        names, stems = _strings(words), pc.utf8_rtrim(words, MARKS)
        sizes, stem_sizes = (pc.binary_length(column).to_numpy().astype(np.int64) for column in (words, stems))
        ends = np.cumsum(sizes)
        bounds = np.zeros(2 * len(words) + 1, np.int32)
        bounds[1::2] = ends - sizes + np.where(self._of_letters(_strings(stems)), stem_sizes, sizes)
        bounds[2::2] = ends
        text = pa.py_buffer("".join(names).encode())
        parts = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(bounds), text).dictionary_encode()
        table, starts, lengths = self._tokens(_strings(parts.dictionary))
        codes = parts.indices.to_numpy()
        ids, bounds = _gathered(table, starts[codes], lengths[codes])
        self.numbers.update(zip(names, range(len(self.numbers), len(self.numbers) + len(names))))
        self.bounds = np.r_[self.bounds, bounds[2::2] + len(self.table)]
        self.table = np.r_[self.table, ids]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after the other, and where each text starts and the last one ends."""
        # Names of special tokens count only as written, so texts that may hold one keep their case.
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        split = pc.ascii_split_whitespace(lower)
        words = split.flatten().dictionary_encode()
        if len(self.numbers) > KEPT_WORDS:
            self.forget()
        distinct = _strings(words.dictionary)
        new = [word not in self.numbers for word in distinct]
        if any(new):
            self._learn(words.dictionary.filter(pa.array(new)))
        known = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        ids, ends = _gathered(self.table, self.bounds[known], self.bounds[known + 1] - self.bounds[known])
        return ids, ends[np.asarray(split.offsets) - split.offsets[0].as_py()]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One store of word tokens for each Python worker."""
    return WordTokens(path)


def pieces(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = END) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length and the CRC-32 of its ids."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer)
        for batch in text_slices(batches, most=4 << 20):
            ids, bounds = tokens.ids(pc.fill_null(batch.column("text"), ""))
            ids, bounds = np.insert(ids, bounds[1:], end), (bounds + np.arange(len(bounds))).tolist()
            rows = []
            for doc, first, stop in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                for piece, start in enumerate(range(first, stop, size)):
                    part = ids[start : min(start + size, stop)]
                    rows.append((doc, piece, start - first, len(part), zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], PIECES.replace(",", "").split()[::2])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _filling(free: int, counts: np.ndarray, depth: int) -> tuple[int, list[int]]:
    """Least waste of at most ``depth`` pieces put into ``free`` tokens, and their lengths."""
    if free <= 0:
        return free, []
    sizes = np.flatnonzero(counts[: free + 1])[::-1]
    if not len(sizes):
        return free, []
    best = (free - int(sizes[0]), [int(sizes[0])])
    if depth == 1 or not best[0]:
        return best
    if depth == 2:
        fits = np.zeros(free + 1, np.int64)
        fits[sizes] = sizes
        fits = np.maximum.accumulate(fits)
        second = fits[free - sizes]
        own = (second == sizes) & (counts[sizes] < 2)
        second[own] = np.where(sizes[own] > 0, fits[np.maximum(sizes[own] - 1, 0)], 0)
        waste = free - sizes - second
        at = int(np.argmin(waste))
        if waste[at] < best[0]:
            best = (int(waste[at]), [int(sizes[at])] + [int(second[at])] * bool(second[at]))
        return best
    for size in sizes.tolist():
        if size * depth < free - best[0]:  # all further ones are smaller: they leave more waste
            break
        counts[size] -= 1
        waste, rest = _filling(free - size, counts, depth - 1)
        counts[size] += 1
        if waste < best[0]:
            best = (waste, [size, *rest])
            if not waste:
                break
    return best


def _fullest(free: int, counts: np.ndarray, sizes: np.ndarray) -> list[int]:
    """Lengths of pieces, of any number, whose sum is the largest possible up to ``free``.

    Bit n of ``sums`` says whether pieces add up to n; lengths join one after the other.
    """
    groups, sums, within = [], [1], (1 << free + 1) - 1
    for size in sizes[::-1].tolist():
        left, together = min(int(counts[size]), free // size), 1
        while left:
            together = min(together, left)
            groups.append((size, together))
            sums.append((sums[-1] | sums[-1] << size * together) & within)
            left, together = left - together, 2 * together
        if sums[-1] >> free:
            break
    total, held = sums[-1].bit_length() - 1, []
    for (size, together), before in zip(groups[::-1], sums[-2::-1]):
        if not before >> total & 1:
            held += [size] * together
            total -= size * together
    return held


def _best_filling(free: int, counts: np.ndarray) -> list[int]:
    """Lengths of the pieces that leave the least waste in ``free`` tokens.

    If no filling of up to three pieces leaves as little as any must, all others are tried at once.
    """
    sizes = np.flatnonzero(counts[: free + 1])
    if not len(sizes):
        return []
    # All sums of pieces are multiples of the lengths' common divisor.
    least = free % int(np.gcd.reduce(sizes))
    for most in (1, 2, 3):
        waste, held = _filling(free, counts, most)
        if waste <= least:
            return held
    return _fullest(free, counts, sizes)


def fillings(counts: np.ndarray, size: int = SIZE) -> list[tuple[int, list[int]]]:
    """(number of sequences, piece lengths) until all pieces are placed; ``counts[n]`` pieces have length n."""
    counts, found = counts.copy(), []
    while len(left := np.flatnonzero(counts)):
        largest = int(left[-1])
        counts[largest] -= 1
        more = _best_filling(size - largest, counts)
        for length in more:
            counts[length] -= 1
        held = [largest, *more]
        need = Counter(held)
        times = 1 + min(int(counts[length]) // n for length, n in need.items())
        for length, n in need.items():
            counts[length] -= (times - 1) * n
        found.append((times, held))
    return found


def pack(cut: DataFrame, size: int = SIZE) -> DataFrame:
    """Add sequence_id and offset to stored pieces; every sequence is filled from 0 without gaps."""
    counts = np.zeros(size + 1, np.int64)
    for length, n in cut.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    rows, sequence, used = [], 0, np.zeros(size + 1, np.int64)
    for times, held in fillings(counts, size):
        offset = 0
        for length, n in Counter(held).items():
            rows.append((length, int(used[length]), n, sequence, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    plan = np.array(sorted(rows), np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, n, start, offset = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            turn, slot = np.divmod(rank - first, np.maximum(n, 1))
            columns = [*batch.columns[:-1], pa.array(start + turn), pa.array(offset + slot * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = with_rank(cut, "length", ["doc_id", "piece"])
    return ranked.select(*cut.columns, "rank").mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SIZE, end: int = END) -> DataFrame:
    """One row per piece of every document with its place in a sequence of at most ``size`` tokens."""
    return pack(stored(pieces(docs, tokenizer, size, end), "token-pieces"), size)
