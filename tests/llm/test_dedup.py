"""Line, passage and near-duplicate removal against brute force on small built texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import xxhash

from traffic_lake.llm import line_dedup, simhash, suffix_dedup
from traffic_lake.llm.components import components

LONG = "this line is long enough to count as repeated"
ODD = {1: None, 2: "", 3: " \n\n", 4: "é" * 30, 5: "x" * 5000, 6: "short\nshort", 7: "a\0b" * 40, 8: "a\0b" * 40, 9: "　wide  words\x1cjoined"}


def test_lines_stay_only_in_the_last_document(documents):
    texts = ODD | {11: LONG + "\nown", 12: f"  {LONG.upper()}\t\n{LONG}", 13: LONG, 14: "é" * 19, 15: "é" * 19, 16: "é" * 19}
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert len(got) == len(texts)
    assert (got[11].text, got[12].text, got[13].text) == ("own", "", LONG)
    assert (got[12].n_lines, got[12].n_dropped, got[1].n_lines, got[3].n_lines) == (2, 2, 1, 3)
    assert all(got[i].text == (text or "") for i, text in texts.items() if i not in (11, 12))


def test_runs_merge_by_level_and_know_all_lines(spark):
    runs = line_dedup.LineRuns(spark, fanout=2)
    for doc in range(5):
        batch = spark.createDataFrame([(doc, b"every"), (doc, b"own%d" % doc)], "doc_id long, line_hash binary")
        fresh = {bytes(r.line_hash) for r in line_dedup.new_lines(runs, batch).collect()}
        assert fresh == {b"own%d" % doc} | ({b"every"} if doc == 0 else set())
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    known = {bytes(r.line_hash): (r.n_docs, r.last_doc) for r in runs.known().collect()}
    assert known[b"every"] == (5, 4) and len(known) == 6


def without_repeats(texts, length=50):
    first, out = {}, {}
    for doc in sorted(texts):
        text = (texts[doc] or "").encode()
        starts = range(len(text) - length + 1)
        gone = bytearray(len(text))
        for at in starts:
            if first.setdefault(text[at : at + length], doc) < doc:
                gone[at : at + length] = b"\1" * length
        out[doc] = (bytes(c for c, g in zip(text, gone) if not g), [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))])
    return out


def test_passages_match_brute_force(documents):
    draw = random.Random(3)
    parts = ["".join(draw.choices("abcé \n", k=draw.choice([20, 49, 50, 51, 120]))) for _ in range(25)]
    texts = ODD | {i: "".join(draw.choice(parts)[draw.randrange(9) :] for _ in range(draw.randrange(5))) for i in range(20, 90)}
    expected = without_repeats(texts)
    for size, part in ((1500, 1 << 30), (1 << 20, 1 << 30), (1500, 8)):
        got = suffix_dedup.remove_repeats(documents(texts), chunk_size=size, part_size=part).collect()
        assert {r.doc_id: (bytes(r.text), [tuple(s) for s in r.spans]) for r in got} == expected


def test_parts_grow_with_the_text():
    assert [1 << suffix_dedup.part_bits(size) for size in (0, 1 << 30, 1 << 38, (1 << 38) + 1, 10**14)] == [256, 256, 256, 512, 1 << 17]


def test_anchors_spread_evenly_over_parts():
    text = np.random.default_rng(0).integers(97, 123, 200_000).astype(np.uint8)
    bounds = np.array([0, len(text)])
    found = suffix_dedup.Chunk(np.array([1]), bounds, text.tobytes(), *suffix_dedup.find_anchors(text, bounds, 50), 50).anchors()[0]
    sizes = np.bincount((found >> np.uint64(60)).astype(np.int64), minlength=16)
    assert sizes.max() < 1.2 * sizes.mean()


def test_strings_around_a_frequent_anchor_are_not_held_all_at_once():
    draw, anchor = random.Random(2), bytes(range(24))
    group = [(anchor + bytes(draw.choices(b"ab", k=26)) + bytes(draw.choices(b"ab", k=26)) + b"\x32\x1a", draw.randrange(900)) for _ in range(3000)]
    first, strings = {}, []
    for row, doc in group:
        whole = row[50:76][::-1] + row[:50]
        strings.append([whole[i : i + 50] for i in range(27)])
        for string in strings[-1]:
            first[string] = min(first.get(string, doc), doc)
    expected = [sum(1 << i for i, string in enumerate(own) if first[string] < doc) for own, (_, doc) in zip(strings, group)]
    tracemalloc.start()
    assert suffix_dedup.repeated_starts(group, 50) == expected
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 << 20 and any(expected)


def test_loser_tree_merges_sorted_runs():
    draw = random.Random(1)
    runs = [np.array(sorted([draw.choice(b"ab") for _ in range(6)] for _ in range(n)), np.uint8).reshape(-1, 6) for n in (0, 1, 7, 20)]
    tree = suffix_dedup.LoserTree([suffix_dedup.decoded(*suffix_dedup.front_code(run), 6) for run in runs])
    merged = list(tree)
    assert [row for _, row, _ in merged] == sorted(row.tobytes() for run in runs for row in run)
    for (_, before, _), (common, row, _) in zip(merged, merged[1:]):
        assert before[:common] == row[:common] and (common == 6 or before[common] != row[common])


def test_near_duplicates_match_brute_force(documents):
    words = [f"word{i}" for i in range(300)]
    texts = ODD | {i: " ".join(words[: 300 - i % 7]) for i in range(20, 60)} | {i: " ".join(words[i : i + 90]) for i in range(60, 100)}
    bits = {i: simhash.fingerprint((text or "").encode()) for i, text in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (bits[i] ^ bits[j]).bit_count() <= 2) for i in texts}
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(texts)).collect()}
    assert got == group
    kept = simhash.keep_one_of_each(documents(texts))
    assert {r.doc_id for r in kept.collect()} == set(group.values()) and "rank" in kept.columns


def test_tiles_and_short_groups_find_the_same_links():
    draw = np.random.default_rng(0)
    bits = draw.integers(0, 2**63, 400).astype(np.uint64)
    bits = np.r_[bits, bits ^ np.uint64(5), bits ^ np.uint64(7)]
    near = {(i, j) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits[i] ^ bits) <= 2).tolist() if i < j}
    for pairs in (simhash.tile_links(bits, 2), simhash.short_links(np.zeros(len(bits)), bits, 2)):
        assert {tuple(sorted(pair)) for pair in pairs.tolist()} == near


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    roots = defaultdict(set)
    for row in components(spark.createDataFrame(edges, "a long, b long")).collect():
        roots[row.root].add(row.node)
    assert dict(roots) == {0: set(range(41)), 100: set(range(100, 130))}


def test_empty_tables(documents, spark):
    empty = documents({1: "x"}).where("doc_id < 0")
    for result in (line_dedup.drop_repeated_lines(empty), suffix_dedup.remove_repeats(empty), simhash.near_duplicates(empty)):
        assert result.count() == 0


def test_fingerprints_match_a_plain_calculation(documents):
    draw = random.Random(5)
    texts = {i: "".join(draw.choice(["One", "two", "É", "x"]) + draw.choice([" ", "\n", " \t", "\x0b"]) for _ in range(i)) for i in range(40)}
    texts |= {50: None, 51: " \n", 52: "\u00a0a\u3000b c"}  # other blanks than the six of ASCII join words

    def fingerprint(text: str) -> str:
        lower = re.sub("[A-Z]+", lambda match: match[0].lower(), text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[at : at + 3]) for at in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"

    expected = {i: fingerprint(text or "") for i, text in texts.items()}

    def linked(start: int) -> set[int]:
        met, due = {start}, [start]
        while due:
            own = int(expected[due.pop()], 16)
            new = {i for i, other in expected.items() if i not in met and (own ^ int(other, 16)).bit_count() <= 2}
            met |= new
            due += new
        return met

    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_table(documents(texts)).collect()}
    assert got == {i: (own, min(linked(i))) for i, own in expected.items()}
