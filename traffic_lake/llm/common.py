"""Helpers shared by the text operators: stored intermediate tables, ranks in skewed groups, Arrow batches."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_lake.sources.tables import shared_work_dir

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder.

    Only a session that runs in one local process may lack that setting; it
    then gets a temporary folder.
    """
    unset = not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir()
    if unset and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return shared_work_dir(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage without tying later steps to executors that may be lost,
    and gives the optimiser the true size of the result.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_rank(df: DataFrame, group: str, order: list[str], name: str = "rank", slices: int = 256) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, however large a group is.

    Rows are ranked inside ``slices`` hash slices of their group, and each
    slice starts where the slices before it end, so that no task sorts a
    whole group.  ``order`` must identify a row; the numbering follows it
    within a slice only.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    sizes = sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).count()
    names = ", ".join(f"`{c}`" for c in order)
    starts = sizes.selectExpr(
        "_group", "_part",
        "coalesce(sum(count) over (partition by _group order by _part rows between unbounded preceding and 1 preceding), 0) as _start",
    )
    ranked = sliced.selectExpr("*", f"row_number() over (partition by `{group}`, _slice order by {names}) - 1 as _place")
    joined = ranked.join(starts, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_part")))
    return joined.withColumn(name, F.col("_start") + F.col("_place")).drop("_slice", "_group", "_part", "_start", "_place")


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """UTF-8 bytes of each text of an Arrow batch; empty for null."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text (more only where one text is longer)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else []
        for start, stop in zip(starts, [*starts[1:], len(group)]):
            yield batch.slice(start, stop - start)


def words_of(text: Column) -> Column:
    """Array of the words of a text, split at blanks; empty for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
