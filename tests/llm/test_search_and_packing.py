"""Neighbour search, sampled segmentations, packing and sharding on small built rows."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from traffic_lake.llm import neighbours, packing, queries, resharding, segmentation


def test_neighbours_reach_nine_tenths_recall(spark):
    draw = np.random.default_rng(4)
    vectors = {i: draw.standard_normal(16).astype("f4").tolist() for i in range(1500)}
    vectors |= {i: vectors[50] for i in range(1500, 1800)}  # many copies of a query
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [float("nan")] * 16), (5200, [None] * 16), (5250, [1.0, 2.0])]
    rows = [*vectors.items(), *odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x")).repartition(4)
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, block=700).collect()
    ids = np.array(list(vectors))
    units = np.array(list(vectors.values()), float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    hits = total = 0
    for query in range(0, 1800, 50):
        scores = units @ units[query]
        scores[query] = -2
        best = ids[np.lexsort((ids, -scores.round(12)))[:5]].tolist()
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == [1, 2, 3, 4, 5]
        hits, total = hits + len({v for _, v in own} & set(best)), total + 5
    assert hits >= 0.9 * total
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 50] == [1500, 1501, 1502, 1503, 1504]
    assert not {r.query_id for r in found} & {i for i, _ in odd}


def test_segmentations_are_distinct_decode_and_repeat(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello world", None, "", "  two  blanks ", "漢字 😀\n", "a" * 300]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("sample", F.lit(1)).repartition(3)
    samples = segmentation.sample_segmentations(table, ["id"], model)
    rows = segmentation.decode_segmentations(samples, model).collect()
    assert all(r.text == (texts[r.id] or "") and 0 < r.inclusion <= 1 for r in rows)
    assert len({(r.id, *r.ids) for r in rows}) == len(rows)
    # The fifth text has a single segmentation: its characters are in no longer piece.
    assert Counter(r.id for r in rows) == {0: 3, 1: 1, 2: 1, 3: 3, 4: 1, 5: 3}
    again = segmentation.sample_segmentations(table.repartition(1), ["id"], model).collect()
    assert sorted((r.id, r.sample, r.ids) for r in again) == sorted((r.id, r.sample, r.ids) for r in rows)


def test_query_segments_and_decodes_whole_documents(documents, spark, tmp_path):
    texts = {1: "Some words, " * 400, 2: None, 3: "Ünï 漢字\n"}
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.sampled_segmentations(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in rows} == set(texts) and all(r.text == (texts[r.doc_id] or "") for r in rows)


def test_samples_without_replacement_follow_the_probabilities():
    pieces = segmentation.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces.scores[:] = -3.0
    draws = 6000
    seeds = np.random.default_rng(7).integers(0, 1 << 63, draws).astype(np.uint64)
    first, pairs, logs, inverse = Counter(), Counter(), {}, Counter()
    rows = {}
    for number, texts, ids, scores, inclusion in pieces.sample(["then"] * draws, seeds, 2):
        for text, own, score, share in zip(texts.tolist(), ids.to_pylist(), scores, inclusion):
            rows.setdefault(text, []).append(tuple(own))
            logs[tuple(own)] = score
            inverse[tuple(own)] += 1 / share / draws
    total = sum(map(math.exp, logs.values()))
    chance = {ids: math.exp(score) / total for ids, score in logs.items()}
    for one, two in rows.values():
        first[one] += 1
        pairs[one, two] += 1
    assert all(abs(first[ids] / draws - p) < 0.025 for ids, p in chance.items())
    assert all(abs(pairs[a, b] / draws - chance[a] * chance[b] / (1 - chance[a])) < 0.025 for a in chance for b in chance if a != b)
    # Weighted by its inclusion score, every segmentation counts once on average.
    assert all(abs(inverse[ids] - 1) < 0.15 for ids, p in chance.items() if p > 0.05)


def test_all_segmentations_of_a_short_text_are_found_once():
    pieces = segmentation.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = {pieces.model.id_to_piece(i): i for i in range(pieces.model.get_piece_size())}

    def every(text: str) -> list[tuple[int, ...]]:
        if not text:
            return [()]
        return [(known[text[:n]], *rest) for n in range(1, len(text) + 1) if text[:n] in known for rest in every(text[n:])]

    texts = ["the cat", "", "on", "station"]
    found = [[] for _ in texts]
    for _, rows, ids, _, inclusion in pieces.sample(texts, np.arange(4, dtype=np.uint64), 2000):
        for row, own in zip(rows.tolist(), ids.to_pylist()):
            found[row].append(tuple(own))
        assert (inclusion == 1).all()
    for text, own in zip(texts, found):
        assert sorted(own) == sorted(every("▁" + text.replace(" ", "▁") if text else ""))


def test_a_word_that_comes_again_is_not_worked_out_again(monkeypatch):
    sizes = []

    class Counted(segmentation.Lattice):
        def __init__(self, *parts):
            sizes.append(parts[-1])
            super().__init__(*parts)

    monkeypatch.setattr(segmentation, "Lattice", Counted)
    pieces = segmentation.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts, seeds = ["the station, the cat\n" * 100, "on the station"], np.arange(2, dtype=np.uint64)

    def samples() -> list[tuple]:
        return [(number, ids.to_pylist(), scores.tolist()) for number, _, ids, scores, _ in pieces.sample(texts, seeds, 3)]

    first = samples()
    assert len(sizes) == 1 and sizes[0] < 40
    assert samples() == first and len(sizes) == 1
    monkeypatch.setattr(segmentation, "KEPT", 0)  # all words are forgotten and met anew
    assert samples() == first and len(sizes) == 2


def test_long_texts_are_met_together_and_split_early(monkeypatch):
    pieces = segmentation.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    letters = "".join(np.random.default_rng(2).choice(list("aeinorst 1_\n"), 9000))  # made up, with many likely segmentations
    texts, seeds = [letters, "a", "漢字" * 200, "some other words " * 40], np.arange(4, dtype=np.uint64)
    lattices, looked, costs, lattice = [], [], segmentation.Pieces._costs, pieces.lattice
    monkeypatch.setattr(segmentation, "BATCH", 1000)  # so that the texts are searched one by one
    monkeypatch.setattr(pieces, "lattice", lambda words: lattices.append(len(words)) or lattice(words))
    monkeypatch.setattr(pieces, "_costs", lambda noise, masses: looked.append(len(noise)) or costs(noise, masses))

    def samples() -> dict:
        looked.clear()
        found = pieces.sample(texts, seeds, 4)
        return {(text, number): own for number, rows, ids, scores, shares in found for text, *own in zip(rows.tolist(), ids.to_pylist(), scores.tolist(), shares.tolist())}

    first, few = samples(), sum(looked)
    assert len(lattices) == 1
    monkeypatch.setattr(segmentation, "FAR", math.inf)  # every set is looked at
    assert samples() == first and 2 * few < sum(looked)


def test_packing_is_gapless_and_tight(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.WordTokens(path).tokenizer
    texts = {i: "the cat, I'm " * (i * 7 % 90) for i in range(200)} | {300: None, 301: "", 302: "<|endoftext|> X <|ENDOFTEXT|>", 303: "Ünï 12!! ." * 900}
    rows = packing.pack_documents(documents(texts), path, size=256).collect()
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc)
        cut = [ids[at : at + 256] for at in range(0, len(ids), 256)]
        assert own == [(k, 256 * k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for k, part in enumerate(cut)]
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 256 and len(ends) <= 1.01 * sum(ends.values()) / 256 + 2


def test_flow_moves_the_fewest_bytes():
    flow = resharding.transfers(np.array([10, 0, 2]), np.array([4, 4, 4]))
    assert flow.sum(axis=1).tolist() == [10, 0, 2] and flow.sum(axis=0).tolist() == [4, 4, 4]
    assert np.trace(flow) == 6
    costly = np.array([[0, 1, 9], [1, 0, 1], [9, 1, 0]])
    assert (resharding.transfers(np.array([8, 4, 0]), np.array([4, 4, 4]), costly) * costly).sum() == 8


def test_shards_are_even_and_keep_copies_together(documents):
    texts = {i: f"text {i} " * 20 for i in range(3000)} | {i: "copy " * 30 for i in range(3000, 3100)} | {4000: None, 4001: ""}
    rows = resharding.balanced_shards(documents(texts)).collect()
    assert len(rows) == len(texts)
    sizes, slots = Counter(), {}
    for row in rows:
        sizes[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
        assert (row.size, row.text_crc32) == (len(texts[row.doc_id] or "") + 8, zlib.crc32((texts[row.doc_id] or "").encode()))
    assert len(sizes) == 24 and max(sizes.values()) <= 1.02 * min(sizes.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len({r.shard for r in rows if 3000 <= r.doc_id < 3100}) == 1


def test_rewritten_shards_hold_every_document_once(spark, tmp_path):
    rows = [(i if i % 5 else None, f"text {i} " * 9, i % 3) for i in range(90)] + [(7, "same id", 0), (7, "same id", 1), (None, None, 2), (1000, "alone", 3), (1001, "stays", 4)]
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    spark.createDataFrame(rows, "doc_id long, text string, shard int").write.partitionBy("shard").parquet(old)
    docs = spark.read.parquet(old)
    placed = resharding.reshard(docs, F.col("shard"), shards=5, whole=True)
    # Shard 3 loses its only document, and shard 4 stays as it is.
    shard = F.when(F.col("old_shard") == 4, 4).otherwise(F.col("old_shard") % 3)
    for at, plan in enumerate((placed, placed.withColumn("shard", shard))):
        paths = resharding.rewrite_shards(plan, old, f"{new}{at}")
        got = [tuple(r) for path in paths.values() for r in spark.read.parquet(path).select("doc_id", "text").collect()]
        assert Counter(got) == Counter(row[:2] for row in rows)
    assert sorted(paths) == [0, 1, 2, 4] and paths[4] == f"{old}/shard=4" and paths[0] == f"{new}1/shard=0"


def test_empty_tables(documents, spark):
    empty = documents({1: "x"}).where("doc_id < 0")
    assert packing.pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert resharding.balanced_shards(empty).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
