"""Reading and writing tables by path, with explicit schemas and save modes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from traffic_lake.schemas import REQUESTS

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read any Spark format with reader options and, preferably, an explicit schema.

    An explicit schema avoids inference (no footer or sample read up front) and
    is the only way to read an empty partitioned table back with its columns.
    """
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """A stored requests table (single Parquet file or date-partitioned folder)."""
    return read_table(spark, path, REQUESTS)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    partition_by: str | list[str] | None = None,
    **options: object,
) -> None:
    """Write ``df`` to ``path``; errors propagate to the caller.

    ``mode`` is any Spark save mode, case-insensitive.  With ``partition_by``
    the rows are first rebalanced on the partition columns, so each value's
    folder gets a few well-sized files instead of one file per task.
    Overwrites are whole-table (static partition overwrite) whatever the
    session's ``partitionOverwriteMode`` says.
    """
    normalized = mode.lower()
    if normalized not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    data = df.hint("rebalance", *columns) if columns else df
    writer = data.write.format(fmt).mode(normalized).options(**{k: str(v) for k, v in options.items()})
    if normalized == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    if columns:
        writer = writer.partitionBy(*columns)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str | list[str], fmt: str = "parquet", rebalance: bool = True) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are.

    Without ``rebalance``, rows are written where they are, for tables whose partitions already lie in a few tasks each.
    """
    columns = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        (df.hint("rebalance", *columns) if rebalance else df)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .save(path)
    )


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that must materialise intermediate tables put them here.  The base
    is the session's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); it must be set, because a machine-local temporary folder is
    not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            base = None
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return f"{base.rstrip('/')}/traffic_lake/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that several uses of it do not compute it again."""
    path = f"{shared_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_small(df: DataFrame, name: str) -> DataFrame:
    """Write a small result to the shared folder and read it back.

    Spark then knows its size, and broadcasts it in joins if that is within the session's limit.
    """
    return stored(df, name)
