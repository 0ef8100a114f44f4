"""Row filters and row-level additions over requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import weekday_name
from traffic_lake.functions.paths import is_static


def is_client_error(status: Column | None = None) -> Column:
    """Status 400 to 499 inclusive; null status is never an error."""
    status = F.col("status") if status is None else status
    return F.coalesce(status.between(400, 499), F.lit(False))


def is_server_error(status: Column | None = None) -> Column:
    """Status 500 to 599 inclusive; null status is never an error."""
    status = F.col("status") if status is None else status
    return F.coalesce(status.between(500, 599), F.lit(False))


def exclude_static_assets(requests: DataFrame, endpoint_col: str = "endpoint") -> DataFrame:
    """Drop static files (by the path's extension, query string ignored) and null endpoints."""
    endpoint = F.col(endpoint_col)
    return requests.where(endpoint.isNotNull() & ~is_static(endpoint))


def filter_client_errors(requests: DataFrame) -> DataFrame:
    """Keep requests whose status is 400 to 499; the range pushes down to Parquet."""
    return requests.where(F.col("status").between(400, 499))


def with_weekday(df: DataFrame, date_col: str = "log_date", alias: str = "weekday") -> DataFrame:
    """Add the full English weekday name of ``date_col`` (null when it is null)."""
    return df.withColumn(alias, weekday_name(F.col(date_col)))


def dated(requests: DataFrame) -> DataFrame:
    """Requests that have a date; rows with null ``log_date`` are left out."""
    return requests.where(F.col("log_date").isNotNull())


def timed(requests: DataFrame) -> DataFrame:
    """Requests that have a time; rows with null ``local_time`` are left out."""
    return requests.where(F.col("local_time").isNotNull())


# Reference SQL (DuckDB, over a view named ``requests``).
EXCLUDE_STATIC_ASSETS_SQL = """
SELECT * FROM requests
WHERE endpoint IS NOT NULL AND NOT regexp_matches(split_part(endpoint, '?', 1), '[.][A-Za-z0-9_]{2,5}$')
"""

FILTER_CLIENT_ERRORS_SQL = "SELECT * FROM requests WHERE status BETWEEN 400 AND 499"

WITH_WEEKDAY_SQL = "SELECT *, dayname(log_date) AS weekday FROM requests"
