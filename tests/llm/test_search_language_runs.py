"""Ranked search, language identification and periodic runs against brute force and held-out texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from support import data_dir

from traffic_lake.llm import language, periodic_runs, ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_by_hand(docs, items, best=10):
    terms = [(i, Counter(TERM.findall((text or "").translate(SMALL)))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in terms]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, c in terms for t in c)
    rows = []
    for item in {i for i, _ in items}:
        wanted = {t for i, text in items if i == item for t in TERM.findall((text or "").translate(SMALL))}
        scores = []
        for (doc, counts), n in zip(terms, sizes):
            m = 10 + 90 * n * n_docs // max(total, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in wanted if counts[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0))
        rows += [(item, rank, None if missing else doc, -score) for rank, (score, missing, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("at_once", [256, 3])
def test_search_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "CELLS", 500)
    draw = random.Random(3)
    words = ["the", "The", "of", "Ünder", "éte", "x9", "cat-dog", " ", "a\x00b", "_", "Maß", "ДА"] + [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randrange(40)))) for i in range(120)]
    docs += [(1, None), (None, "the cat"), (None, "the cat"), (500, docs[7][1]), (501, docs[7][1]), (502, "")]
    items = [(i, " ".join(draw.choices(words, k=9))) for i in range(12)] + [(3, "cat w1"), (50, None), (51, " - "), (52, "absent")]
    doc_frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as item_id").repartition(5)
    got = ranked_search.rank_documents(doc_frame, spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as terms"))
    assert sorted(map(tuple, got.collect()), key=repr) == ranked_by_hand(docs, items)


def test_shared_sums_add_up_and_save_work():
    draw = random.Random(1)
    queries = [np.array(sorted({*range(10), *draw.sample(range(10, 60), 8)})) for _ in range(20)]
    pairs, sums = ranked_search.shared_sums(queries, 60)
    made = [Counter([i]) for i in range(60)]
    for one, other in pairs:
        made.append(made[one] + made[other])
    assert [sum((made[i] for i in parts), Counter()) for parts in sums] == [Counter(q.tolist()) for q in queries]
    assert len(pairs) + sum(map(len, sums)) < 0.6 * sum(map(len, queries))


def test_search_without_documents_or_items(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert ranked_search.rank_documents(none, items).count() == 0
    assert ranked_search.rank_documents(some, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.rank_documents(some, items).collect()] == [("q", 1, 1, 287 * (10**9 // 1800))]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    rows = language.held_out_predictions(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 250 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_code_lengths_are_those_of_a_probability():
    data = np.frombuffer(("\n" * 4 + "abracadabra, a bar and a bra").encode(), np.uint8)
    codes, counts = np.unique(language.windows(data), return_counts=True)
    tree = language.ContextTree.grown(codes, counts)
    for context in (b"abra", b"zzbr", b"\xff\xff\xff\xff"):
        base = int.from_bytes(context, "big") << 8
        total = np.exp(-tree.code_lengths(np.arange(base, base + 256, dtype=np.uint64))).sum()
        # Bytes known to a longer context are not taken out of the shorter ones, which leaves a little unused.
        assert 0.5 < total <= 1 + 1e-9


def test_long_texts_are_scored_whole(monkeypatch):
    import pyarrow as pa

    codes, counts = np.unique(language.windows(np.frombuffer(b"\n\n\n\nthe other one", np.uint8)), return_counts=True)
    trees = [language.ContextTree.grown(codes, counts)]
    texts = pa.array([language.BEFORE + t for t in ["", "the one", "x" * 50, "", "other " * 20, "é"]])
    whole = language.text_costs(texts, trees)
    alone = [language.text_costs(texts.slice(i, 1), trees)[0, 0] for i in range(len(texts))]
    for step in (1, 3, 7, 64):
        monkeypatch.setattr(language, "STEP", step)
        assert np.allclose(language.text_costs(texts, trees), whole)
    assert np.allclose(whole[:, 0], alone) and whole[0, 0] == 0


def test_language_of_odd_texts(spark):
    # Made-up rows: texts without letters, a repeated id, no id, no language.
    rows = [(1, "der Hund und die Katze", "de"), (2, "the dog and the cat", "en"), (2, "the dog", "en"), (3, None, "en"), (4, "", None), (None, "12 - 3!", None), (None, "und die", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score", "2 as readable", "3 as lang_pred")
    got = [tuple(r)[:2] for r in language.predict(docs, language.learn(docs)).collect()]
    assert Counter(got) == Counter([(1, "de"), (2, "en"), (2, "en"), (3, "und"), (4, "und"), (None, "und"), (None, "de")])
    assert {r.lang_pred for r in language.predict(docs, language.learn(docs.limit(0))).collect()} == {"und"}
    assert language.held_out_predictions(docs.limit(0)).count() == 0


def runs_by_hand(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force(spark):
    draw, texts = random.Random(8), {}
    for number in range(150):
        few = draw.choice([1, 2, 3, 40])
        words = []
        for _ in range(draw.randrange(5)):
            part = [f"w{draw.randrange(few)}" for _ in range(draw.randint(1, draw.choice([4, 20, 90])))]
            words += (part * draw.randint(1, 8))[: draw.randint(1, 400)]
        texts[number] = words
    rows = [(i, draw.choice([" ", "\n", "\t\x0b "]).join(words)) for i, words in texts.items()] + [(900, None), (None, " "), (None, "x " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as n").repartition(4)
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = texts.get(row.doc_id, ["x"] * 30 if row.text else [])
        runs = runs_by_hand(words)
        assert [tuple(run) for run in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(word for i, word in enumerate(words) if i not in gone)


@pytest.mark.parametrize("longest", [8, 32])
def test_blocks_longer_than_a_transform(longest):
    words = np.concatenate([np.arange(50), np.tile(np.arange(100, 450), 4), [7, 7, 8], np.tile([1, 2], 300), [999]])
    assert periodic_runs.find_runs(words, np.array([0]), longest) == [(50, 1450, 350), (1453, 2053, 2)]


def test_run_digests(spark):
    docs = spark.createDataFrame([(1, "a b " * 15 + "c " * 30), (2, "a b c"), (3, None)], "doc_id long, text string")
    one, two, three = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(one)[:6] == (1, 2, 30, 30, 1, 30000)
    assert tuple(two)[:6] == tuple([2, 0, None, None, None, None]) and two.runs_sha256 == three.runs_sha256 == three.collapsed_sha256
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
