"""Sampled SentencePiece segmentations, without repeats, by Gumbel top-k search.

A text has many segmentations into pieces of a vocabulary.  Each has a
probability, the product of its pieces' probabilities, which follow Zipf's law over the
vocabulary's order.  Adding Gumbel noise to the log-probabilities and taking
the ``k`` largest draws ``k`` different segmentations without replacement.

An A* search finds them.  It keeps disjoint sets of segmentations, each with the
largest noisy value among its members, and opens the set with the best value.
This gives the next segmentation; what remains of the set is split by the first
place where a segmentation leaves the one found, and each part draws its own
largest value below that of the whole.

All texts of a batch are searched at the same time.  No piece crosses most places
between words, so the lattice falls apart there into short *units*, whose
probabilities are summed side by side.  A word has the same lattice wherever it stands,
so it is worked out once and looked up when the word comes again.

The noise depends on the row's key and ``seed`` only.  A segmentation's
inclusion score is the probability that it beats the first one left out;
dividing by it makes weighted sums over samples unbiased.  Null and empty texts
have one empty segmentation.  Characters outside the vocabulary become bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from traffic_lake.llm.common import text_slices

SPACE = "▁"
SAMPLES = 3
#: Characters of text searched at the same time, unless one text is longer.
BATCH = 1 << 17
#: Bytes of text whose words are looked up at the same time, unless one text is longer.
GROUP = 1 << 19
#: Pieces at places of words beyond which a worker forgets the words it has met, before its next batch.
KEPT = 5 << 20
#: The most that noise adds to a logarithm, as ``_between`` draws it, and how far down a path's probability its sets are looked at first.
NOISE, FAR = 37.0, 45.0
#: Kinds of characters, which tell where words begin.
BLANK, LETTER, DIGIT, OTHER, FEED = range(5)
#: Ways to split a text into words, the finest first: letters, single digits, other signs, each after its blanks; blanks only; not at all.
#: For a character of each kind, the kinds that begin a new word after it.
SPLITS = (
    ((FEED,), (BLANK, DIGIT, OTHER, FEED), (BLANK, LETTER, DIGIT, OTHER, FEED), (BLANK, LETTER, DIGIT, FEED), (BLANK, LETTER, DIGIT, OTHER, FEED)),
    ((FEED,), (BLANK, FEED), (BLANK, FEED), (BLANK, FEED), (BLANK, LETTER, DIGIT, OTHER, FEED)),
    ((), (), (), (), ()),
)
_LOW = (1 << 64) - 1


def _mixed(x):
    """Well-mixed 64 bits of an integer, or of an array of them."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _LOW
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _LOW
    return x ^ (x >> 31)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _kinds() -> np.ndarray:
    """The kind of every character."""
    every, kinds = "".join(map(chr, range(0x110000))), np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"[^\W\d_²³¹]+"), (DIGIT, r"\d+"), (BLANK, SPACE), (FEED, "\n")):
        kinds[_codes("".join(re.findall(pattern, every)))] = kind
    return kinds


def _between(bits):
    """A number between 0 and 1, both excluded."""
    return ((bits >> 12) + 0.5) * 2.0**-52


class Trie:
    """The pieces of a vocabulary, looked up at all places of a text at once.

    Steps from node to node lie in a hash table with open addressing, so that one step
    of all places together is a handful of array operations.
    """

    BITS = 20

    def __init__(self, words: dict[str, int]) -> None:
        steps: dict[int, int] = {}
        ends = {}
        for word, number in words.items():
            node = 0
            for char in word:
                node = steps.setdefault(node << 21 | ord(char), len(steps) + 1)
            ends[node] = number
        self.numbers = np.full(len(steps) + 1, -1, np.int32)
        self.numbers[list(ends)] = list(ends.values())
        self.bits = max(self.BITS, (4 * len(steps)).bit_length())
        self.keys, self.nodes = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int32)
        keys, nodes = np.fromiter(steps, np.int64), np.fromiter(steps.values(), np.int32)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            _, first = np.unique(slots[free], return_index=True)
            placed = free[first]
            self.keys[slots[placed]], self.nodes[slots[placed]] = keys[placed], nodes[placed]
            keys, nodes, slots = (np.delete(column, placed) for column in (keys, nodes, slots))
            slots = (slots + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every word at every place of ``text``, the shorter ones first."""
        chars = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
        at, node, found, depth = np.arange(len(chars)), np.zeros(len(chars), np.int64), [], 0
        while len(at):
            keys = node << 21 | chars[at + depth]
            slots = self._slots(keys)
            held = self.keys[slots]
            astray = np.flatnonzero((held != keys) & (held >= 0))
            while len(astray):
                slots[astray] = (slots[astray] + 1) & ((1 << self.bits) - 1)
                held[astray] = self.keys[slots[astray]]
                astray = astray[(held[astray] != keys[astray]) & (held[astray] >= 0)]
            hits = np.flatnonzero(held == keys)
            at, node, depth = at[hits], self.nodes[slots[hits]].astype(np.int64), depth + 1
            numbers = self.numbers[node]
            whole = np.flatnonzero(numbers >= 0)
            found.append((at[whole], at[whole] + depth, numbers[whole].astype(np.int64)))
            more = at + depth < len(chars)
            at, node = at[more], node[more]
        start, end, number = (np.concatenate(column) for column in zip(*found))
        return start, end, number


class Lattice:
    """All pieces at all places of words laid end to end, each with its probability given the place where it starts.

    ``first[p]`` and ``last[p]`` are the first and last piece that start at place ``p``, and ``cut[p]``
    tells whether a unit begins there.  ``logs`` has the logarithms of the probabilities, ``others`` those of
    choosing another piece there, ``below`` the summed probabilities of the pieces before it there.
    """

    def __init__(self, start: np.ndarray, end: np.ndarray, piece: np.ndarray, score: np.ndarray, size: int) -> None:
        bounds = np.r_[0, np.cumsum(np.bincount(start, minlength=size))]
        self.first, self.last = bounds[:-1], bounds[1:] - 1
        order, free = np.empty(len(start), np.int64), self.first.copy()
        rises = np.r_[0, np.flatnonzero(np.diff(start) <= 0) + 1, len(start)]
        for low, high in zip(rises[:-1].tolist(), rises[1:].tolist()):  # in each part, starts rise and so differ
            order[free[start[low:high]]] = np.arange(low, high)
            free[start[low:high]] += 1
        start, self.end, self.piece, self.score = start[order], end[order], piece[order], score[order]
        self.width = (self.end - start).astype(np.int32)
        crossed = np.cumsum(np.bincount(start + 1, minlength=size + 2) - np.bincount(self.end, minlength=size + 2))[: size + 1]
        cuts = np.flatnonzero(crossed == 0)
        self.cut = crossed[:-1] == 0
        stop = np.repeat(cuts[1:], np.diff(cuts))[start]  # where the unit of each piece ends
        after = self._completions(start, stop, size)
        self.logs = self.score + np.where(self.end == stop, 0.0, after[self.end]) - after[start]
        chance = np.exp(self.logs)
        # The chance of the others is summed where it is small, since 1 - chance would lose it.
        small = np.bincount(start, np.where(chance <= 0.5, chance, 0.0), size)
        with np.errstate(divide="ignore"):
            self.others = np.log(np.where(chance <= 0.5, 1 - chance, small[start]))
        sums = np.cumsum(chance) - chance
        self.below = sums - sums[self.first][start]

    def _completions(self, start: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
        """For each place the log of the summed probability of all ways to the end of its unit."""
        after, depth = np.zeros(size + 1), stop - start
        order = np.argsort(depth.astype(np.uint16) if depth.max() < 1 << 16 else depth, kind="stable")
        levels = np.r_[0, np.flatnonzero(np.diff(depth[order])) + 1, len(order)]
        for low, high in zip(levels[:-1].tolist(), levels[1:].tolist()):
            at = order[low:high]
            values = self.score[at] + np.where(self.end[at] == stop[at], 0.0, after[self.end[at]])
            new = np.flatnonzero(np.diff(start[at], prepend=-1))
            after[start[at[new]]] = np.logaddexp.reduceat(values, new)
        return after


class Words:
    """Lattices of all words met so far as one, with the place where each word begins."""

    PLACES = ("first", "last", "cut")
    EDGES = ("width", "piece", "logs", "others", "below")

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        """Start anew in the same memory."""
        self.begins: dict[str, int] = {}
        self.places = self.edges = 0

    def add(self, words: list[str], lattice: Lattice) -> None:
        """Append the lattice of new words that lie end to end."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.begins.update(zip(words, (self.places + np.cumsum(sizes) - sizes).tolist()))
        lattice.first += self.edges
        lattice.last += self.edges
        self.places = self._append(self.PLACES, self.places, lattice)
        self.edges = self._append(self.EDGES, self.edges, lattice)

    def _append(self, names: tuple[str, ...], used: int, lattice: Lattice) -> int:
        """Put columns behind the ``used`` rows, in twice the room if there is too little; returns the rows then used."""
        for name in names:
            new = getattr(lattice, name)
            column, full = getattr(self, name, new[:0]), used + len(new)
            if full > len(column):
                column = np.concatenate([column[:used], np.empty(max(full, 2 * used) - used, new.dtype)])
                setattr(self, name, column)
            column[used:full] = new
        return full

    def draw(self, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """A piece for each of the places, drawn by the probabilities there."""
        drawn = self.last[places]
        high = np.flatnonzero(self.below[drawn] > numbers)
        while len(high):
            drawn[high] -= 1
            high = high[self.below[drawn[high]] > numbers[high]]
        return drawn

    def walk(
        self, met: np.ndarray, cut: np.ndarray, noise: np.ndarray, firsts: np.ndarray, edges: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places, in order, and the pieces of paths that are drawn with ``noise`` up to their stops.

        ``met`` has the place here of every place of the texts, and ``cut`` tells whether a unit begins or
        the last text ends there.  Each path begins at a place in ``firsts``, with the piece in ``edges`` if there are any.
        All paths pass the bounds of units, so all units are walked side by side.
        """
        size = len(cut)
        drawn = np.full(size, -1, np.int64)
        begins = firsts + self.width[edges] if len(edges) else firsts
        drawn[firsts[: len(edges)]] = edges
        inside = np.cumsum(np.bincount(begins, minlength=size) - np.bincount(stops, minlength=size)) > 0
        starts = cut & inside
        starts[begins[begins < stops]] = True
        at = np.flatnonzero(starts)
        while len(at):
            drawn[at] = own = self.draw(met[at], _between(_mixed(noise[at])))
            at = at + self.width[own]
            at = at[~cut[at]]
        places = np.flatnonzero(drawn >= 0)
        return places, drawn[places]


class Pieces:
    """The vocabulary of a SentencePiece model with a log-probability for each piece."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        total = math.log(sum(1 / (i + 10) for i in range(size)))
        self.scores = np.array([-math.log(i + 10) - total for i in range(size)])
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in range(size) if self.model.is_byte(i)}
        self.raw = [self.model.id_to_piece(i).encode() for i in range(size)]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.shown = pa.array([raw.replace(SPACE.encode(), b" ") for raw in self.raw], pa.binary())
        plain = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        found = {self.model.id_to_piece(i): i for i in plain}
        self.finder, self.words = Trie(found), Words()
        # Texts are split only where no piece of the vocabulary crosses.
        self.kinds, sizes = _kinds(), np.array([len(piece) for piece in found])
        ways = (np.array([[kind in after for kind in range(5)] for after in way]) for way in SPLITS)
        self.split = next(way for way in ways if self._begins("".join(found), np.cumsum(sizes) - sizes, way).sum() == len(found))

    def _begins(self, text: str, firsts: np.ndarray, split: np.ndarray) -> np.ndarray:
        """Whether a word begins at each place of texts that lie end to end and begin at ``firsts``."""
        kinds, begins = self.kinds[_codes(text)], np.zeros(len(text), bool)
        begins[1:] = split.ravel()[kinds[:-1] * np.uint8(5) + kinds[1:]]
        begins[firsts] = True
        return begins

    def lattice(self, words: list[str]) -> Lattice:
        """The lattice of words laid end to end; a piece for a character outside the vocabulary is the complement of its code point."""
        text, sizes = "".join(words), np.fromiter(map(len, words), np.int64, len(words))
        start, end, piece = self.finder.find(text)
        inside = end <= np.repeat(np.cumsum(sizes), sizes)[start]
        start, end, piece = start[inside], end[inside], piece[inside]
        strange = np.ones(len(text), bool)
        strange[start[end == start + 1]] = False
        strange = np.flatnonzero(strange)
        chars = [text[at] for at in strange.tolist()]
        scores = [sum(self.scores[self.bytes[b]] for b in char.encode()) for char in chars]
        codes = np.array([~ord(char) for char in chars], np.int32)
        return Lattice(np.r_[start, strange], np.r_[end, strange + 1], np.r_[piece.astype(np.int32), codes], np.r_[self.scores[piece], scores], len(text))

    def meet(self, texts: list[str], firsts: np.ndarray) -> np.ndarray:
        """The place in ``self.words`` of every character of texts laid end to end, once all their words are there."""
        text = "".join(texts)
        begins, raw = np.flatnonzero(self._begins(text, firsts, self.split)), text.encode()
        chars = np.flatnonzero(np.frombuffer(raw, np.int8) >= -64)  # a character's other bytes are below
        found = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(np.r_[chars[begins], len(raw)]), pa.py_buffer(raw)).dictionary_encode()
        words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.words.edges > KEPT:
            self.words.forget()
        new = list(filterfalse(self.words.begins.__contains__, words))
        if new:
            self.words.add(new, self.lattice(new))
        known = np.fromiter(map(self.words.begins.__getitem__, words), np.int64, len(words))[found.indices.to_numpy()]
        return np.arange(len(text)) + np.repeat(known - begins, np.diff(begins, append=len(text)))

    def sample(self, texts: list[str], seeds: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, pa.ListArray, np.ndarray, np.ndarray]]:
        """Up to ``k`` distinct segmentations of each text, those with the best noisy values first.

        Yields places in that order (from 0), each with the indices of texts that have so
        many, and their ids, log-probabilities and inclusion scores.
        """
        # An empty text gets no mark in front and takes no part in the search.
        filled = np.array([i for i, text in enumerate(texts) if text], np.int64)
        if len(filled) < len(texts):
            empty = np.setdiff1d(np.arange(len(texts)), filled)
            nothing = pa.ListArray.from_arrays(pa.array(np.zeros(len(empty) + 1, np.int32)), pa.array([], pa.int32()))
            yield 0, empty, nothing, np.zeros(len(empty)), np.ones(len(empty))
        if not len(filled):
            return
        marked = [SPACE + texts[i].replace(" ", SPACE) for i in filled.tolist()]
        seeds, bounds = seeds[filled], np.r_[0, np.cumsum([len(text) for text in marked])]
        met = self.meet(marked, bounds[:-1])
        parts = np.r_[np.flatnonzero(np.diff(bounds[:-1] // BATCH, prepend=-1)), len(marked)].tolist()
        for low, high in zip(parts, parts[1:]):
            first, last = bounds[[low, high]].tolist()
            for number, rows, *found in self._search(met[first:last], bounds[low : high + 1] - first, seeds[low:high], k):
                yield number, filled[low:high][rows], *found

    def _search(self, met: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, pa.ListArray, np.ndarray, np.ndarray]]:
        """The same for texts that are not empty, begin at ``bounds`` and have their characters at the places ``met`` of ``self.words``."""
        words, count, cut = self.words, len(seeds), np.r_[self.words.cut[met], True]
        owner = np.repeat(np.arange(count), np.diff(bounds))
        noise = _mixed(seeds[owner] + (np.arange(len(met)) - bounds[owner] + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        best = -np.log(-np.log(_between(_mixed(seeds))))
        paths: list[dict[int, np.ndarray]] = []
        # One set of segmentations for each piece of a path: those that leave the path there.
        # Its text, turn, step and place, the log-probability of the path before it, and its best value.
        text, turns, steps, spots = (np.empty(0, np.int64) for _ in range(4))
        ahead, values = np.empty(0), np.empty(0)
        barred: dict[tuple[int, int, int], list[int]] = {}
        for turn in range(k + 1):
            sets = np.zeros(count, np.int64)
            if turn:
                best = np.full(count, -np.inf)
                np.maximum.at(best, text, values)
                hits = np.flatnonzero((values == best[text]) & (values > -np.inf))
                sets[text[hits]] = hits
            if turn == k:
                break
            alive = np.flatnonzero(best > -np.inf)
            if not len(alive):
                break
            fresh = noise + np.uint64(turn + 1)
            firsts, forks, rests, kept = bounds[alive], [], [], []
            if turn:
                opened = [column[sets[alive]].tolist() for column in (turns, steps)]
                firsts = spots[sets[alive]]
                numbers = _between(_mixed(fresh[firsts])).tolist()
                for own, parent, step, at, number in zip(alive.tolist(), *opened, met[firsts].tolist(), numbers):
                    path = paths[parent][own]
                    known = [*barred.pop((own, parent, step), ()), int(path[step])]
                    options = [i for i in range(words.first[at], words.last[at] + 1) if i not in known]
                    chances = np.exp(words.logs[options])
                    sums = chances.cumsum()
                    chosen = min(int(sums.searchsorted(number * sums[-1], side="right")), len(options) - 1)
                    kept.append(path[:step])
                    forks.append(options.pop(chosen))
                    barred[own, turn, step] = known
                    rests.append(np.delete(chances, chosen).sum())
            places, edges = words.walk(met, cut, fresh, firsts, np.array(forks, np.int64), bounds[alive + 1])
            starts = np.searchsorted(places, firsts)
            sizes = np.diff(starts, append=len(places))
            ends = (starts + sizes).tolist()
            tails = [edges[low:high] for low, high in zip(starts.tolist(), ends)]
            paths.append(dict(zip(alive.tolist(), map(np.concatenate, zip(kept, tails)) if turn else tails)))
            rest, logs, group = words.others[edges], words.logs[edges], np.repeat(np.arange(len(alive)), sizes)
            base = np.zeros(len(alive))
            if turn:
                with np.errstate(divide="ignore"):
                    rest[starts] = np.log(rests)
                base = ahead[sets[alive]]
                values[sets[alive]] = -np.inf
            before = np.cumsum(logs) - logs
            before += (base - before[starts])[group]
            # Sets far along a path have so little mass that no noise lifts them above ``k`` sets before them.
            near = np.flatnonzero(before > -FAR)
            cost = self._costs(fresh[places[near]], before[near] + rest[near])
            few = np.bincount(group[near], cost < FAR - NOISE, len(alive)) < k
            if len(near) < len(edges) and few.any():
                near = np.flatnonzero((before > -FAR) | few[group])
                cost = self._costs(fresh[places[near]], before[near] + rest[near])
            # The largest value of a set of this mass, given that it is below the best.
            own = group[near]
            values = np.r_[values, -np.logaddexp(-best[alive][own], cost)]
            text, turns, ahead = np.r_[text, alive[own]], np.r_[turns, np.full(len(near), turn)], np.r_[ahead, before[near]]
            depth = np.array([len(path) for path in paths[turn].values()], np.int64) - sizes
            steps, spots = np.r_[steps, near - starts[own] + depth[own]], np.r_[spots, places[near]]
        for number, found in enumerate(paths):
            if found:
                rows = np.fromiter(found, np.int64)
                sizes = np.array([len(path) for path in found.values()])
                edges, starts = np.concatenate(list(found.values())), np.cumsum(sizes) - sizes
                logs, ids = np.add.reduceat(words.logs[edges], starts), self._ids(edges, starts)
                sums = np.add.reduceat(self.scores[ids.values.to_numpy()], ids.offsets.to_numpy()[:-1])
                yield number, rows, ids, sums, -np.expm1(-np.exp(np.minimum(logs - best[rows], 700.0)))

    @staticmethod
    def _costs(noise: np.ndarray, masses: np.ndarray) -> np.ndarray:
        """Minus the largest noisy values of sets with these logarithms of their masses."""
        return np.log(-np.log(_between(_mixed(_mixed(noise))))) - masses

    def _ids(self, edges: np.ndarray, starts: np.ndarray) -> pa.ListArray:
        """Piece ids of paths that lie end to end, with bytes for characters outside the vocabulary."""
        ids = self.words.piece[edges]
        strange = np.flatnonzero(ids < 0)
        widths = np.ones(len(ids), np.int64)
        raw = [chr(~code).encode() for code in ids[strange].tolist()]
        widths[strange] = [len(own) for own in raw]
        ids = np.repeat(ids, widths)
        ids[ids < 0] = [self.bytes[b] for own in raw for b in own]
        offsets = np.r_[(np.cumsum(widths) - widths)[starts], len(ids)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts of segmentations."""
        shown = self.shown.take(ids.flatten())
        ends = np.frombuffer(shown.buffers()[1], np.int32)[shown.offset : shown.offset + len(shown) + 1] if len(shown) else np.zeros(1, np.int32)
        sizes = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = ends[np.r_[0, np.cumsum(sizes)]]
        texts = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds.astype(np.int32)), shown.buffers()[2]])
        return pc.utf8_slice_codeunits(texts.cast(pa.string()), 1)  # without the mark in front


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """One vocabulary for each Python worker."""
    return Pieces(path)


def sample_segmentations(texts: DataFrame, keys: list[str], model: str, k: int = SAMPLES, seed: int = 0, decoded: bool = False) -> DataFrame:
    """Per row up to ``k`` segmentations: the keys, sample (from 0), ids, log_probability and inclusion.

    ``model`` is the path of a SentencePiece model on the executors.  A text that
    holds the space mark U+2581 itself decodes to a blank there.  With ``decoded``, a column
    text has what the ids decode to, without a second Python worker for each task.
    """
    schema = StructType([texts.schema[key] for key in keys])
    schema = schema.add("sample", IntegerType()).add("ids", ArrayType(IntegerType())).add("log_probability", DoubleType()).add("inclusion", DoubleType())
    schema = schema.add("text", StringType()) if decoded else schema

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in text_slices(batches, most=GROUP):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            noise = np.array([xxhash.xxh64_intdigest(key, seed) for key in batch.column("_key").to_pylist()], np.uint64)
            for number, rows, ids, scores, inclusion in vocabulary.sample(texts, noise, k):
                own = [batch.column(key).take(pa.array(rows)) for key in keys]
                numbers = pa.array(np.full(len(rows), number, np.int32))
                back = [vocabulary.decode(ids)] if decoded else []
                yield pa.RecordBatch.from_arrays([*own, numbers, ids, pa.array(scores), pa.array(inclusion), *back], schema.names)

    return texts.select(*keys, "text", F.to_json(F.struct(*keys)).alias("_key")).mapInArrow(sample, schema)


def decode_segmentations(samples: DataFrame, model: str) -> DataFrame:
    """Add the decoded text to rows with a column ids."""
    schema = StructType([*samples.schema.fields]).add("text", StringType())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, vocabulary.decode(batch.column("ids"))], schema.names)

    return samples.mapInArrow(decode, schema)
