"""The text operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_lake.llm import (
    language,
    line_dedup,
    neighbours,
    packing,
    quality_rules,
    ranked_search,
    resharding,
    segmentation,
    simhash,
    suffix_dedup,
    surrogates,
    wrappers,
)
from traffic_lake.sources.tables import table_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.fingerprint_table(_documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the lines that other documents repeat."""
    return line_dedup.line_digests(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in token sequences; the tokenizer lies in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_documents(spark, folder), tokenizer)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """New shard and slot of every document."""
    return resharding.balanced_shards(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages that earlier documents hold."""
    return suffix_dedup.repeat_digests(_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and whether the quality rules keep it."""
    return quality_rules.quality_table(_documents(spark, folder), spark.read.parquet(table_path(folder, "labels")))


def documents_without_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data.

    The session setting ``traffic_lake.surrogate.key`` holds the secret key; without it, surrogates are predictable.
    """
    key = spark.conf.get("traffic_lake.surrogate.key", "unset")
    return surrogates.replace_private_data(_documents(spark, folder), key)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_main_text(spark.read.parquet(table_path(folder, "pages")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector, among all vectors."""
    return neighbours.nearest(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 50 == 0)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Three sampled segmentations of every document, each with the text it decodes to; the model lies in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sample_segmentations(_documents(spark, folder), ["doc_id"], model, decoded=True)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    return language.held_out_predictions(_documents(spark, folder))
