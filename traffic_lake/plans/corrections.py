"""Corrections of stored requests: whole days delivered again, and clients erased.

A store is a folder with ``requests`` and their ``daily`` summary, both
partitioned by ``log_date``.  Every correction replaces only the partitions of the days it
concerns, in both tables and in one restartable step (see ``replacement``).
Running it again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traffic_lake import schemas
from traffic_lake.operators.daily import daily_summary
from traffic_lake.operators.parse import split_typed_requests
from traffic_lake.plans.replacement import NO_VALUE, Replacement, finish_replacements, replace_partitions
from traffic_lake.sources.tables import read_requests, read_table, stored_small, write_table


def _under(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def create_store(requests: DataFrame, root: str) -> None:
    """Store ``requests`` and their daily summary under an unused ``root``."""
    write_table(schemas.conform_schema(requests, schemas.REQUESTS), _under(root, "requests"), mode="error", partition_by="log_date")
    stored = stored_requests(requests.sparkSession, root)
    write_table(daily_summary(stored), _under(root, "daily"), mode="error", partition_by="log_date")


def stored_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_requests(spark, _under(root, "requests"))


def stored_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, _under(root, "daily"), schemas.DAILY).select(*schemas.DAILY_COLUMNS)


def set_aside(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows that could not be typed, with the reason and the days of their delivery."""
    return read_table(spark, _under(root, "rejects"))


def _replace_days(spark: SparkSession, root: str, rows: DataFrame, days: list[str], others: list[Replacement]) -> None:
    summary = daily_summary(rows)
    requests = Replacement(_under(root, "requests"), rows, emptied=tuple(days))
    daily = Replacement(_under(root, "daily"), summary, emptied=tuple(day for day in days if day != NO_VALUE))
    replace_partitions(spark, root, [requests, daily, *others])


def reload_days(spark: SparkSession, root: str, fields: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Replace the stored requests from ``first`` to ``last`` by those delivered again as extracted ``fields``.

    Stored rows of these days go even if the delivery has none for their day;
    delivered rows of other days are ignored.  Rejected rows are set aside under ``rejects``.
    Returns the stored requests.
    """
    delivered, rejects = split_typed_requests(fields.select(*schemas.FIELD_COLUMNS))
    within = stored_small(schemas.conform_schema(delivered, schemas.REQUESTS).where(F.col("log_date").between(first, last)), "delivered-days")
    days = [str(first + dt.timedelta(days=n)) for n in range((last - first).days + 1)]
    named = rejects.withColumn("delivery", F.lit(f"{first} to {last}"))
    _replace_days(spark, root, within, days, [Replacement(_under(root, "rejects"), named, "delivery", (f"{first} to {last}",))])
    return stored_requests(spark, root)


def erase_clients(spark: SparkSession, root: str, clients: list[str]) -> DataFrame:
    """Remove all stored requests of ``clients`` (compared exactly) and correct the daily summary of their days.

    Only days on which they occur are written again.  Stored copies that the
    step works with hold the rows that stay, never the erased ones.  Returns the stored requests.
    """
    finish_replacements(spark, root)
    stored = stored_requests(spark, root)
    erased: Column = F.coalesce(F.col("client_ip").isin(clients), F.lit(False))
    days = [row.log_date for row in stored.where(erased).select("log_date").distinct().collect()]
    if days:
        concerned = F.col("log_date").isin([day for day in days if day is not None])
        concerned = concerned | F.col("log_date").isNull() if None in days else concerned
        names = [NO_VALUE if day is None else str(day) for day in days]
        _replace_days(spark, root, stored.where(concerned & ~erased), names, [])
    return stored_requests(spark, root)
