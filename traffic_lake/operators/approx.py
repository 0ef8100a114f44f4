"""Approximate answers in bounded memory: distinct counts, percentiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.operators.filters import dated


def approx_distinct_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients (relative standard deviation ``rsd``)."""
    return requests.agg(F.approx_count_distinct("client_ip", rsd).cast("double").alias("approx_unique_clients"))


def approx_daily_unique_clients(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimate of distinct clients and the exact request count."""
    return dated(requests).groupBy("log_date").agg(
        F.approx_count_distinct("client_ip", rsd).cast("double").alias("approx_unique_clients"),
        F.count(F.lit(1)).alias("hits"),
    )


def response_size_percentiles(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: exact hits and approximate 50th, 90th and 99th percentile of bytes.

    ``percentile_approx`` keeps a bounded quantile summary per group; each
    returned value is a value of the day whose rank is within ``n / accuracy``
    of the exact rank.
    """
    days = dated(requests).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.percentile_approx("bytes", [0.5, 0.9, 0.99], accuracy).alias("__p"),
    )
    return days.select(
        "log_date", "hits", *[F.col("__p")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_clients(requests: DataFrame, n: int = 10, tracked: int = 20000) -> DataFrame:
    """Heavy-hitter clients with estimated counts, from mergeable frequent-items sketches.

    A sketch tracks at most ``tracked`` clients, however many there are.
    """
    found = requests.agg(F.expr(f"approx_top_k(client_ip, {n}, {tracked})").alias("top"))
    return found.select(F.inline("top")).toDF("client_ip", "est_hits")
