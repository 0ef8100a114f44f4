"""Drop lines that many documents repeat, by levelled sorted runs of line hashes.

A *run* is a stored table with one row per distinct line of a batch of
documents: a 128-bit hash of the line's key, the number of documents that
hold it and the largest id among them, sorted by hash.  New runs enter level
0; when a level holds ``fanout`` runs they are merged into one run of the next
level, so a line takes part in few merges however many batches arrive.
Documents are then cleaned by merge-joining the hashes of their lines with the
runs.

A line's key is the line without blanks at both ends and with A-Z in lower
case.  Keys shorter than ``min_chars`` code points are never dropped.  A null
text counts as one empty line.  Tables may have any other columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from traffic_lake.llm.common import stored, text_bytes, work_dir

MIN_CHARS = 20
MIN_DOCS = 3
RUN_SCHEMA = "line_hash binary, n_docs long, last_doc long"


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key, or None if the key is shorter than ``min_chars`` code points."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


def document_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (doc_id, line_hash) per document and distinct line key that may be dropped."""

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
                own = {line_hash(line, min_chars) for line in text.split(b"\n")} - {None}
                ids += [doc] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "line_hash"])

    return docs.select("doc_id", "text").mapInArrow(hashes, "doc_id long, line_hash binary")


class LineRuns:
    """Levelled sorted runs of line hashes below one folder."""

    def __init__(self, spark: SparkSession, fanout: int = 4) -> None:
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line_hash) rows; no document may come in two batches."""
        self._insert(lines.groupBy("line_hash").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)

    def _insert(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self._write(run, level))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._insert(self._merge(full), level + 1)

    def _write(self, run: DataFrame, level: int) -> DataFrame:
        path = work_dir(self.spark, f"line-runs-{level}")
        run.sortWithinPartitions("line_hash").write.parquet(path, compression="zstd")
        return self.spark.read.schema(RUN_SCHEMA).parquet(path)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        together = runs[0]
        for run in runs[1:]:
            together = together.unionByName(run)
        return together.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def known(self) -> DataFrame:
        """All lines added so far: line_hash, n_docs, last_doc."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else self.spark.createDataFrame([], RUN_SCHEMA)


def new_lines(runs: LineRuns, lines: DataFrame) -> DataFrame:
    """Lines of an arriving batch that no earlier batch held; the batch then joins the runs."""
    fresh = stored(lines.join(runs.known(), "line_hash", "left_anti"), "new-lines")
    runs.add(lines)
    return fresh


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = 4, fanout: int = 4
) -> DataFrame:
    """Drop each line found in ``min_docs`` documents or more from all of them but the one with the largest id.

    The documents enter the runs in ``batches`` slices.  Returns one row per
    row of ``docs`` with all its columns; in text only the other lines stay,
    joined by line feeds.  n_lines (before) and n_dropped come last, in place
    of columns of those names.  Documents without an id keep all their lines.
    """
    lines = stored(document_lines(docs, min_chars).withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "document-lines")
    runs = LineRuns(docs.sparkSession, fanout)
    for number in range(batches):
        runs.add(lines.where(F.col("slice") == number))
    repeated = runs.known().where(F.col("n_docs") >= min_docs)
    found = lines.join(repeated, "line_hash").where(F.col("doc_id") != F.col("last_doc"))
    marks = found.groupBy("doc_id").agg(F.collect_list("line_hash").alias("_repeated"))

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, repeated in zip(text_bytes(batch), batch.column("_repeated").to_pylist()):
                own = text.split(b"\n")
                n_lines.append(len(own))
                if repeated:
                    gone = set(repeated)
                    own = [line for line in own if line_hash(line, min_chars) not in gone]
                    text = b"\n".join(own)
                n_dropped.append(n_lines[-1] - len(own))
                texts.append(text)
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names)

    plain = docs.drop("n_lines", "n_dropped")
    names = [*plain.columns, "n_lines", "n_dropped"]
    schema = StructType([*plain.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return plain.join(marks, "doc_id", "left").mapInArrow(clean, schema)


def line_digests(docs: DataFrame) -> DataFrame:
    """Per document: n_lines, n_dropped and the SHA-256 of the text that stays."""
    cleaned = drop_repeated_lines(docs.select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
