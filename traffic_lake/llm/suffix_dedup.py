"""Remove passages that documents with smaller ids already hold, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  The work is a distributed merge sort of text
suffixes that never moves suffixes which cannot repeat:

1. Of every ``length`` bytes, the ``GRAM``-byte string with the smallest hash
   is the *anchor*.  Equal strings have equal anchors at equal places.  Tasks
   exchange only anchor hashes, which tell the anchors that more than one
   document holds.
2. For those, tasks sort the suffixes that begin at the anchor, followed by
   the bytes before it read backwards, and front-code the sorted run: each
   suffix is stored as the length of the prefix it shares with the one
   before, and the rest.
3. Runs are exchanged by anchor and merged with loser trees.  The trees compare
   known common prefixes first and look at bytes only behind them.  Each run
   gets back which of its strings begin in a smaller document.

Work goes by chunks of documents.  Within a chunk a repeated suffix is sent once,
for its smallest document, so a passage in a third of all documents costs one
suffix for each chunk.  Null texts count as empty.  Texts shorter than
``length`` bytes stay as they are.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.llm.common import stored, text_bytes, text_slices

LENGTH = 50
GRAM = 24
#: Bytes of text in a chunk, unless one document is longer.
CHUNK = 4 << 20
#: Anchor hashes and suffix runs are divided into so many parts at least, and more where a part would stand for more bytes of text.
PARTS, PART = 256, 1 << 30
#: With more parts than this, chunks grow too, so that what each sends to a part does not get ever smaller.
MANY = 1 << 13
#: Stands for a missing id while texts are compared.
NO_ID = (1 << 63) - 1
CHUNKS = "chunk binary, ids binary, bounds binary, text binary, places binary, firsts binary"
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Chunk:
    """Documents laid end to end: their bytes, ids and bounds, and the anchors of their strings.

    ``places`` are the anchors' places and ``firsts`` the first starts of the strings they stand for.
    """

    def __init__(self, ids: np.ndarray, bounds: np.ndarray, text: bytes, places: np.ndarray, firsts: np.ndarray, length: int) -> None:
        self.ids, self.bounds, self.length = ids, bounds, length
        self.text, self.places, self.firsts = np.frombuffer(text, np.uint8), places, firsts

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor: its hash, place and document, and the first and last start of the strings it stands for."""
        if not len(self.places):
            return (np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(4)))
        words = np.lib.stride_tricks.sliding_window_view(self.text, GRAM)[self.places].view("<u8")
        owner = np.searchsorted(self.bounds, self.places, side="right") - 1
        last = np.minimum(np.r_[self.firsts[1:], len(self.text)] - 1, self.bounds[owner + 1] - self.length)
        # Anchors have the smallest of some hashes, so these would nearly all begin alike and meet in the same few parts.
        return _hashed([_hashed(list(words.T))]), self.places, owner, self.firsts, last

    @cached_property
    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes from each place on, and those before each place counted from the end, backwards."""
        ahead, behind = (np.r_[text, np.zeros(self.length, np.uint8)] for text in (self.text, self.text[::-1]))
        return np.lib.stride_tricks.sliding_window_view(ahead, self.length), np.lib.stride_tricks.sliding_window_view(behind, self.length - GRAM)

    def suffix_keys(self, place: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Per anchor, as fixed-size rows: the bytes from it on, those before it backwards, and how many of each are meant."""
        ahead, behind = last + self.length - place, place - first
        forward, backward = self._windows
        rows = np.empty((len(place), 2 * self.length - GRAM + 2), np.uint8)
        np.multiply(forward[place], np.arange(self.length) < ahead[:, None], out=rows[:, : self.length])
        np.multiply(backward[len(self.text) - place], np.arange(self.length - GRAM) < behind[:, None], out=rows[:, self.length : -2])
        rows[:, -2], rows[:, -1] = ahead, behind
        return rows


def _hashed(words: list[np.ndarray]) -> np.ndarray:
    """Hashes of strings that are given as 64-bit numbers: all first ones, all second ones and so on."""
    grams = np.zeros(len(words[0]), np.uint64)
    for part in words:
        grams ^= part
        grams *= _ODD
        grams ^= grams >> np.uint64(29)
    return grams


def find_anchors(text: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors, and the first start of the strings that each stands for; both rise."""
    window = length - GRAM + 1
    if len(text) < length:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    plain = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, 8)).view("<u8").ravel()
    size = len(text) - GRAM + 1
    grams = _hashed([plain[at : at + size] for at in range(0, GRAM, 8)])
    least, step = grams.copy(), 1
    while step < window:
        more = min(step, window - step)
        least = np.minimum(least[:-more], least[more:])
        step += more
    sizes = np.diff(bounds)
    inside = np.arange(len(least)) + length <= np.repeat(bounds[1:], sizes)[: len(least)]
    starts = np.flatnonzero(inside)
    place = _first_places(grams, least, window)[starts]
    # Strings of two documents never share a place.
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return place[new], starts[new]


def _first_places(grams: np.ndarray, least: np.ndarray, window: int) -> np.ndarray:
    """First place in each window that holds the window's smallest hash."""
    # A place can be a minimum only if some window around it has its hash as minimum.
    top, step = np.r_[np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)], 1
    while step < window:
        more = min(step, window - step)
        top = np.maximum(top[:-more], top[more:])
        step += more
    chosen = grams == top
    places = np.flatnonzero(chosen)
    found = (np.cumsum(chosen) - chosen)[: len(least)]  # the next place at or after each window's start
    wrong = np.flatnonzero(grams[places[found]] != least)
    while len(wrong):
        found[wrong] += 1
        wrong = wrong[grams[places[found[wrong]]] != least[wrong]]
    return places[found]


def front_code(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Shared prefix lengths of sorted rows, and their remaining bytes."""
    if not len(rows):
        return b"", b""
    differ = rows[1:] != rows[:-1]
    shared = np.r_[0, np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])].astype(np.uint8)
    return shared.tobytes(), rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def decoded(shared: bytes, rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """(shared prefix length, row) of a front-coded run."""
    row, at = b"", 0
    for common in shared:
        row = row[:common] + rest[at : at + width - common]
        at += width - common
        yield common, row


class LoserTree:
    """Merges front-coded runs; yields (prefix shared with the row before, row, run).

    Every leaf's current row carries the length of the prefix it shares with the
    last winner.  Of two rows the one sharing more is smaller; bytes are compared
    only where both share equally much, and only behind that prefix.
    """

    def __init__(self, runs: list[Iterator[tuple[int, bytes]]]) -> None:
        self.runs, self.size = runs, len(runs)
        self.now: list[tuple[int, bytes] | None] = [next(run, None) for run in runs]
        self.losers = [-1] * max(self.size, 1)

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows the prefix it shares with the winner."""
        one, two = self.now[a], self.now[b]
        if one is None or two is None:
            return (b, a) if one is None else (a, b)
        if one[0] != two[0]:
            return (a, b) if one[0] > two[0] else (b, a)
        common, x, y = one[0], one[1], two[1]
        if x == y:
            self.now[b] = (len(y), y)
            return a, b
        while x[common] == y[common]:
            common += 1
        if x[common] < y[common]:
            self.now[b] = (common, y)
            return a, b
        self.now[a] = (common, x)
        return b, a

    def _first(self, node: int) -> int:
        if node >= self.size:
            return node - self.size
        winner, self.losers[node] = self._play(self._first(2 * node), self._first(2 * node + 1))
        return winner

    def __iter__(self) -> Iterator[tuple[int, bytes, int]]:
        if not self.size:
            return
        # At the start every row shares nothing with what came before.
        winner = self._first(1) if self.size > 1 else 0
        while (head := self.now[winner]) is not None:
            yield *head, winner
            self.now[winner] = next(self.runs[winner], None)
            node = (winner + self.size) // 2
            while node:
                winner, self.losers[node] = self._play(winner, self.losers[node])
                node //= 2


def repeated_starts(group: list[tuple[bytes, int]], length: int) -> list[int]:
    """Per suffix of one anchor, (row, smallest document): bit i is set if its i-th string starts in a smaller document."""
    found = [0] * len(group)
    if len(group) == 1:
        return found
    # Equal strings have their anchor at the same place, so only strings with one such place are held at a time.
    for back in range(min(length - row[-2] for row, _ in group), max(row[-1] for row, _ in group) + 1):
        first: dict[bytes | None, int] = {}
        strings = [row[length : length + back] + row[: length - back] if length - row[-2] <= back <= row[-1] else None for row, _ in group]
        for string, (_, doc) in zip(strings, group):
            if first.get(string, doc) >= doc:
                first[string] = doc
        for number, (string, (row, doc)) in enumerate(zip(strings, group)):
            if first[string] < doc and string is not None:
                found[number] |= 1 << row[-1] - back
    return found


def _bits(places: np.ndarray, size: int) -> bytes:
    """Rising places below ``size`` as compressed bits."""
    marks = np.zeros(size, bool)
    marks[places] = True
    return zstandard.compress(np.packbits(marks).tobytes(), 1)


def _places(bits: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(zstandard.decompress(bits), np.uint8)))


def _packed(docs: DataFrame, size: int, length: int) -> DataFrame:
    """Chunks of documents, compressed, with their anchors: chunk, ids, bounds, text, places, firsts."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, most=size):
            texts = list(text_bytes(batch))
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            bounds = np.r_[0, np.cumsum([len(t) for t in texts], dtype=np.int64)]
            whole = b"".join(texts)
            # Chunks with equal names are equal in all, and so are the answers to them.
            name = xxhash.xxh3_128_digest(ids.tobytes() + bounds.tobytes() + whole)
            anchors = [_bits(places, len(whole)) for places in find_anchors(np.frombuffer(whole, np.uint8), bounds, length)]
            row = [name, ids.tobytes(), bounds.tobytes(), zstandard.compress(whole, 3), *anchors]
            yield pa.RecordBatch.from_arrays([pa.array([value], pa.binary()) for value in row], CHUNKS.replace(",", "").split()[::2])

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(pack, CHUNKS)


def _chunks(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[dict, Chunk]]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            ids, bounds = (np.frombuffer(row[c], np.int64) for c in ("ids", "bounds"))
            yield row, Chunk(ids, bounds, zstandard.decompress(row["text"]), _places(row["places"]), _places(row["firsts"]), length)


def _one(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], pa.int32() if isinstance(v, int) else None) for v in columns.values()], list(columns))


def part_bits(text_bytes: int, part_size: int = PART) -> int:
    """How many upper bits of a hash name its part, so that parts do not grow with the text."""
    return max(PARTS - 1, (text_bytes - 1) // part_size).bit_length()


def _split(hashes: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(part, indices) of anchors by the upper ``bits`` of their hash."""
    part = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange((1 << bits) + 1))
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        yield number, order[bounds[number] : bounds[number + 1]]


def _by_part(df: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    return df.groupBy("part").applyInPandas(work, schema)


def _marks(answers: DataFrame, chunks: DataFrame) -> DataFrame:
    """Chunks with the answers of all parts to them."""
    gathered = answers.groupBy("chunk").agg(F.collect_list(F.struct("part", "flags")).alias("answers"))
    return chunks.join(gathered, "chunk", "left")


def remove_repeats(docs: DataFrame, length: int = LENGTH, chunk_size: int = CHUNK, part_size: int = PART) -> DataFrame:
    """Per document: doc_id, text (the bytes that stay), n_bytes, n_removed and spans, the removed (start, end) places.

    ``text`` is binary, since a removed string may end inside a character.
    One row per row of ``docs``.  Rows that share an id take nothing from each
    other; those without an id count as one last document.
    """
    bits = part_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0, part_size)
    chunks = stored(_packed(docs, chunk_size * max(1, (1 << bits) // MANY), length), "text-chunks")
    width = 2 * length - GRAM + 2

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches, length):
            found, _, owner, _, _ = chunk.anchors()
            for part, at in _split(found, bits):
                own, index = np.unique(found[at], return_inverse=True)
                low, high = np.full(len(own), len(chunk.ids)), np.full(len(own), -1)
                np.minimum.at(low, index, owner[at])
                np.maximum.at(high, index, owner[at])
                # 32 bits tell anchors of a part apart well enough: a false match only sends a suffix in vain.
                short = (own >> np.uint64(32 - bits)).astype(np.uint32)
                yield _one(part=part, chunk=row["chunk"], hashes=zstandard.compress(np.diff(short, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(), 1), many=np.packbits(low != high).tobytes())

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        runs = [np.cumsum(np.frombuffer(zstandard.decompress(h), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.uint32) for h in rows["hashes"]]
        values, counts = np.unique(np.concatenate([np.unique(run) for run in runs]), return_counts=True)
        repeated = values[counts > 1]
        flags = []
        for run, many in zip(runs, rows["many"]):
            at = np.minimum(np.searchsorted(repeated, run), max(len(repeated) - 1, 0))
            known = repeated[at] == run if len(repeated) else np.zeros(len(run), bool)
            flags.append(np.packbits(known | np.unpackbits(np.frombuffer(many, np.uint8), count=len(run)).astype(bool)).tobytes())
        return pd.DataFrame({"part": rows["part"], "chunk": rows["chunk"], "flags": flags})

    def candidates(chunk: Chunk, answers: list[dict]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per part: shared anchors' documents, first and last starts, sorted distinct suffixes, which one each anchor has, and their smallest document."""
        found, place, owner, first, last = chunk.anchors()
        flags = {a["part"]: a["flags"] for a in answers or []}
        for part, at in _split(found, bits):
            own, index = np.unique(found[at], return_inverse=True)
            at = at[np.unpackbits(np.frombuffer(flags[part], np.uint8), count=len(own)).astype(bool)[index]]
            rows = chunk.suffix_keys(place[at], first[at], last[at])
            distinct, which = np.unique(rows.view(f"V{width}").ravel(), return_inverse=True) if len(at) else (np.empty(0, f"V{width}"), at)
            least = np.full(len(distinct), np.iinfo(np.int64).max)
            np.minimum.at(least, which, chunk.ids[owner[at]])
            yield part, owner[at], first[at], last[at], distinct.view(np.uint8).reshape(-1, width), which, least

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches, length):
            answers = row["answers"]
            for part, _, _, _, distinct, _, least in candidates(chunk, answers):
                if len(distinct):
                    prefix, rest = front_code(distinct)
                    yield _one(part=part, chunk=row["chunk"], shared=zstandard.compress(prefix, 1), rest=zstandard.compress(rest, 1), docs=least.tobytes())

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        owners = [array("q", d) for d in rows["docs"]]
        flags = [array("I") for _ in owners]
        tree = LoserTree([decoded(zstandard.decompress(s), zstandard.decompress(r) if r else b"", width) for s, r in zip(rows["shared"], rows["rest"])])
        group: list[tuple[bytes, int]] = []
        holders: list[list[tuple[int, int, int]]] = []

        def answer() -> None:
            for (row, least), bits, held in zip(group, repeated_starts(group, length), holders):
                every = (1 << row[-2] + row[-1] - length + 1) - 1
                for run, at, doc in held:
                    flags[run][at] = bits if doc == least else every

        for common, row, run in tree:
            if common < GRAM and group:
                answer()
                group, holders = [], []
            at = len(flags[run])
            flags[run].append(0)
            doc = owners[run][at]
            if common == width and group:
                group[-1] = (row, min(group[-1][1], doc))
                holders[-1].append((run, at, doc))
            else:
                group.append((row, doc))
                holders.append([(run, at, doc)])
        if group:
            answer()
        return pd.DataFrame({"part": rows["part"], "chunk": rows["chunk"], "flags": [f.tobytes() for f in flags]})

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk in _chunks(batches, length):
            flags = {a["part"]: np.frombuffer(a["flags"], "<u4") for a in row["found"] or []}
            edges = np.zeros(len(chunk.text) + 1, np.int32)
            for part, owner, first, last, distinct, which, least in candidates(chunk, row["answers"]):
                if not len(distinct):
                    continue
                # In all but the smallest document of the chunk that holds it, the whole suffix is a repeat.
                bits = np.where(chunk.ids[owner] == least[which], flags[part][which], np.uint32(0xFFFFFFFF))
                for i in range(int((last - first).max()) + 1):
                    hit = first[(bits >> np.uint32(i) & 1).astype(bool) & (first + i <= last)] + i
                    np.add.at(edges, hit, 1)
                    np.add.at(edges, hit + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            out = []
            for doc, a, b in zip(chunk.ids.tolist(), chunk.bounds, chunk.bounds[1:]):
                own = gone[a:b]
                turns = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
                out.append((doc, chunk.text[a:b][~own].tobytes(), int(b - a), int(own.sum()), [{"start": s, "end": e} for s, e in turns]))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "text", "n_bytes", "n_removed", "spans"])

    answer = "part int, chunk binary, flags binary"
    sent = chunks.mapInArrow(hashes, "part int, chunk binary, hashes binary, many binary")
    marked = stored(_marks(_by_part(sent, shared, answer), chunks), "marked-chunks")
    front_coded = marked.mapInArrow(runs, "part int, chunk binary, shared binary, rest binary, docs binary")
    found = _marks(_by_part(front_coded, merge, answer), marked.withColumnRenamed("answers", "known"))
    found = found.withColumnRenamed("answers", "found").withColumnRenamed("known", "answers")
    cleaned = found.mapInArrow(cut, "doc_id long, text binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay."""
    cleaned = remove_repeats(docs)
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))
