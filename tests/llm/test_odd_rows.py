"""Every text operator on repeated rows, missing ids and values, and columns named like its own results."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from traffic_lake.llm import line_dedup, packing, quality_rules, resharding, segmentation, simhash, suffix_dedup, surrogates, wrappers

GOOD = " ".join(f"word{i}" for i in range(80))
NAMES = ["n_words", "n_lines", "n_dropped", "kept", "size", "shard", "slot", "bits", "piece", "start", "length", "stratum", "good", "rank", "same", "host"]


@pytest.fixture()
def odd(spark):
    """Made-up rows: a repeated one, one id with two texts, and three without an id."""
    rows = [(1, GOOD, "en"), (1, GOOD, "en"), (2, GOOD + " end", None), (2, "mail a.b@mail.example", "en"), (3, None, "en"), (None, GOOD, "en"), (None, None, None), (None, "x\ny", "en")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit(None).cast("string"))
    return frame.select("*", *[F.lit("own").alias(name) for name in NAMES]).repartition(3)


def labels(spark):
    return spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, quality int")


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


EVERY = {1: 2, 2: 2, 3: 1, None: 3}


def test_operators_answer_for_every_row(odd, spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert ids(suffix_dedup.remove_repeats(odd)) == EVERY
    assert ids(suffix_dedup.remove_repeats(odd, chunk_size=1)) == EVERY
    assert ids(simhash.near_duplicates(odd)) == EVERY
    assert ids(line_dedup.drop_repeated_lines(odd)) == EVERY
    assert ids(quality_rules.judge(odd, labels(spark))) == EVERY
    assert ids(packing.pack_documents(odd, tokenizer)) == EVERY
    assert ids(resharding.balanced_shards(odd)) == EVERY


def test_filters_keep_the_columns_and_rows_without_an_id(odd, spark):
    kept, first = quality_rules.keep_good(odd, labels(spark)), simhash.keep_one_of_each(odd)
    assert kept.columns == first.columns == odd.columns
    assert ids(kept) == {1: 2, 2: 2, None: 3}
    assert ids(first)[None] == 3 and ids(first)[1] == 2


def test_passages_of_rows_without_an_id_go_if_a_document_has_them(odd):
    got = [(r.doc_id, bytes(r.text).decode()) for r in suffix_dedup.remove_repeats(odd, chunk_size=1).collect()]
    assert Counter(got) == {(1, GOOD): 2, (2, " end"): 1, (2, "mail a.b@mail.example"): 1, (3, ""): 1, (None, ""): 2, (None, "x\ny"): 1}


def test_surrogates_take_any_key_and_row(odd):
    got = surrogates.replace_private_data(odd, "it's a \\ key")
    assert got.columns == odd.columns and ids(got) == EVERY
    assert not got.where(F.col("text").contains("a.b@mail")).count() and got.where(F.col("text") == GOOD).count() == 3


def test_redrawn_surrogates_reach_rows_without_an_id(spark):
    # Made-up names, so short that first draws collide.
    rows = [(None, f"Mr {chr(65 + i // 26)}{chr(97 + i % 26)}") for i in range(200)]
    got = surrogates.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key")
    assert got.select("text").distinct().count() == 200


def test_pages_and_turns_without_keys(odd, spark):
    pages = odd.select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"), "host", "rank")
    assert wrappers.extract_main_text(pages).count() == 8
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    sampled = segmentation.sample_segmentations(odd.withColumn("sample", F.lit("own")), ["doc_id", "lang"], model)
    assert sampled.where("sample = 0").count() == 8
