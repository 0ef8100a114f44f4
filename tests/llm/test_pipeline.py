"""What each stage of the corpus pipeline does to a few documents, odd rows included."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from traffic_lake.llm.common import stored

SHARED = "This line stands in several of the documents."


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(words))


@pytest.fixture()
def tables(spark, documents, tmp_path):
    """Writes the tables of a folder; all texts, names and addresses are made up for the test."""

    def write(texts: dict[int, str | None], repeated: int | None = None) -> str:
        docs = documents(texts)
        if repeated is not None:
            docs = docs.union(docs.where(docs.doc_id == repeated))
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write


def test_every_stage_takes_effect(spark, tables):
    texts = {i: f"{prose(i)}\n{SHARED}" for i in range(1, 5)}
    texts |= {10: prose(10, 400), 11: prose(10, 400), 12: prose(12) + " Write to jane.roe@mail.example today", 13: prose(13)}
    texts |= {20: None, 21: "", 22: "too short", 23: "again and " * 200}
    folder = tables(texts, repeated=13)
    docs, after = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        after[name] = docs
        assert docs.columns == columns or name == "packing"

    def held(name: str) -> list[tuple[int, str]]:
        return sorted((r.doc_id, r.text) for r in after[name].select("doc_id", "text").collect())

    assert {i for i, _ in held("quality rules")} == {1, 2, 3, 4, 10, 11, 12, 13}
    assert [i for i, text in held("line dedup") if SHARED in text] == [4]
    assert all(text.startswith(prose(i)) for i, text in held("line dedup") if i < 5)
    assert Counter(i for i, _ in held("near-duplicate removal") if i in (10, 11)).total() == 1
    assert {1, 2, 3, 4, 12} <= {i for i, _ in held("near-duplicate removal")}
    clean = dict(held("private data"))
    assert "jane.roe@mail.example" not in clean[12] and clean[12].startswith(prose(12)) and clean[1] == prose(1)
    packed = after["packing"].collect()
    assert {r.doc_id for r in packed} == set(clean) and len({r.sequence_id for r in packed}) == 1


def test_no_documents(spark, tables):
    folder = tables({1: None, 2: "", 3: "short"})
    assert corpus_pipeline.run(spark, folder).count() == 0
