"""Merging a new load of requests into a stored daily summary.

The requests behind the summary are kept (partitioned by ``log_date``) next
to it.  A new load is appended to them; the days it touches - late rows
for old days included - are recomputed from all their stored requests and
only those summary partitions are replaced.  Days the load does not touch
keep their stored rows.  Reading a touched day's requests prunes to its
partition, so the work grows with the load, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from traffic_lake import schemas
from traffic_lake.operators.daily import daily_summary
from traffic_lake.sources.tables import overwrite_partitions, read_table, write_table

STORED = StructType([*schemas.REQUESTS.fields, StructField("load_id", StringType())])


def _paths(root: str) -> tuple[str, str]:
    base = root.rstrip("/")
    return f"{base}/requests", f"{base}/daily"


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily summary, columns in declared order."""
    _, daily_path = _paths(root)
    return read_table(spark, daily_path, schemas.DAILY).select(*schemas.DAILY_COLUMNS)


def _add_load(requests: DataFrame, path: str, load_id: str) -> None:
    """Store a load in partitions of its own, replacing what an earlier try of the same load left."""
    rows = schemas.conform_schema(requests, schemas.REQUESTS).withColumn("load_id", F.lit(load_id))
    overwrite_partitions(rows, path, ["log_date", "load_id"])


def store_initial_load(requests: DataFrame, root: str) -> DataFrame:
    """Store a first load of requests and its daily summary below an unused ``root``."""
    requests_path, daily_path = _paths(root)
    _add_load(requests, requests_path, "initial")
    stored = read_table(requests.sparkSession, requests_path, STORED)
    write_table(daily_summary(stored), daily_path, mode="overwrite", partition_by="log_date")
    return stored_daily(requests.sparkSession, root)


def merge_load(new_requests: DataFrame, root: str, load_id: str) -> DataFrame:
    """Add ``new_requests`` and recompute the summary of the days they touch.

    ``load_id`` names the load: running it again, after a stop or not, changes
    nothing.  The days are collected, at most one per calendar day, so that the
    scan of stored requests reads only their partitions.
    """
    spark = new_requests.sparkSession
    requests_path, daily_path = _paths(root)
    _add_load(new_requests, requests_path, load_id)
    days = [row.log_date for row in new_requests.select("log_date").distinct().collect() if row.log_date is not None]
    affected = read_table(spark, requests_path, STORED).where(F.col("log_date").isin(days))
    overwrite_partitions(daily_summary(affected), daily_path, "log_date")
    return stored_daily(spark, root)
