"""The six-answer traffic report, from one scan of requests.

One aggregation with two grouping sets - (log_date, client_ip) and
(endpoint) - reads the narrow columns once and reduces them, with partial
aggregation, to one row per day and client plus one row per endpoint.
All six answers are small reductions of that result.  Column pruning would
give each branch its own slimmer copy of the aggregation (and its own scan),
so the aggregate is checkpointed to the session's shared checkpoint folder:
requests are read once, the six branches read the much smaller
per-day-and-client rows, and a lost executor costs no re-scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import weekday_name
from traffic_lake.functions.paths import is_static
from traffic_lake.operators.filters import dated, is_client_error
from traffic_lake.operators.overall import size_stats_from_days
from traffic_lake.operators.rank import top_n

# Report sections, in the order they are listed.
SECTIONS = ["top_clients", "top_endpoints", "distinct_clients", "distinct_days", "response_size", "worst_error_weekday"]


def report_aggregates(requests: DataFrame) -> DataFrame:
    """Per (log_date, client_ip) and per endpoint: hits, bytes total/max/min, 4xx; ``by_client`` tells which."""
    grouped = dated(requests).groupingSets(
        [["log_date", "client_ip"], ["endpoint"]], "log_date", "client_ip", "endpoint"
    ).agg(
        F.grouping("endpoint").alias("by_client"),
        F.count(F.lit(1)).alias("hits"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.min("bytes").alias("min_bytes"),
        F.count_if(is_client_error()).alias("client_errors"),
    )
    return grouped.withColumn("by_client", F.col("by_client") == 1)


def _ranked(section: str, top: DataFrame, label: str, value: str) -> DataFrame:
    # ``top`` holds at most n rows already, so this window is tiny.
    order = Window.orderBy(F.col(value).desc(), F.col(label).asc())
    return top.select(
        F.lit(section).alias("section"),
        F.row_number().over(order).alias("position"),
        F.col(label).alias("label"),
        F.col(value).cast("double").alias("value"),
    )


def _single(section: str, df: DataFrame, label_values: list[tuple[str, str]]) -> DataFrame:
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"), F.col(col).cast("double").alias("value"))
            for i, (label, col) in enumerate(label_values, start=1)
        ]
    )
    return df.select(F.lit(section).alias("section"), F.inline(rows))


def report_from_aggregates(agg: DataFrame, n_clients: int = 10, n_endpoints: int = 6) -> DataFrame:
    """The report rows (section, position, label, value) from ``report_aggregates``."""
    per_client = agg.where("by_client").select("log_date", "client_ip", "hits", "total_bytes", "max_bytes", "min_bytes", "client_errors")
    per_endpoint = agg.where(~F.col("by_client") & F.col("endpoint").isNotNull()).select("endpoint", "hits")

    client_totals = per_client.groupBy("client_ip").agg(F.sum("hits").alias("hits"))
    top_clients = _ranked("top_clients", top_n(client_totals, "hits", "client_ip", n_clients), "client_ip", "hits")

    endpoints = per_endpoint.where(~is_static(F.col("endpoint")))
    top_endpoints = _ranked("top_endpoints", top_n(endpoints, "hits", "endpoint", n_endpoints), "endpoint", "hits")

    clients = client_totals.agg(F.count(F.lit(1)).alias("n"))
    distinct_clients = _single("distinct_clients", clients, [("count", "n")])

    days = per_client.groupBy("log_date").agg(
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.min("min_bytes").alias("min_bytes"),
        F.sum("hits").alias("hits"),
        F.sum("client_errors").alias("client_errors"),
    )
    distinct_days = _single("distinct_days", days.agg(F.count(F.lit(1)).alias("n")), [("count", "n")])
    sizes = _single(
        "response_size",
        size_stats_from_days(days),
        [(c, c) for c in ("total_bytes", "max_bytes", "min_bytes", "mean_daily_avg_bytes")],
    )

    weekdays = (
        days.where(F.col("client_errors") > 0)
        .groupBy(weekday_name(F.col("log_date")).alias("weekday"))
        .agg(F.sum("client_errors").alias("client_errors"))
    )
    worst = top_n(weekdays, "client_errors", "weekday", 1).select(
        F.lit("worst_error_weekday").alias("section"),
        F.lit(1).alias("position"),
        F.col("weekday").alias("label"),
        F.col("client_errors").cast("double").alias("value"),
    )
    parts = [top_clients, top_endpoints, distinct_clients, distinct_days, sizes, worst]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def traffic_report(requests: DataFrame) -> DataFrame:
    """Top clients, top non-static endpoints, distinct clients and days, size figures, worst 4xx weekday.

    Rows with a null ``log_date`` are ignored; repeated rows count each time.
    Runs one job (the shared aggregation, checkpointed); the report itself
    is returned lazily.
    """
    aggregates = report_aggregates(requests).checkpoint(eager=True)
    return report_from_aggregates(aggregates)


# Reference SQL (DuckDB, over a view named ``requests``).
TRAFFIC_REPORT_SQL = """
WITH r AS (SELECT * FROM requests WHERE log_date IS NOT NULL),
tc AS (SELECT client_ip AS label, count(*) AS n FROM r GROUP BY client_ip ORDER BY n DESC, label LIMIT 10),
te AS (SELECT endpoint AS label, count(*) AS n FROM r
       WHERE endpoint IS NOT NULL AND NOT regexp_matches(split_part(endpoint, '?', 1), '[.][A-Za-z0-9_]{2,5}$')
       GROUP BY endpoint ORDER BY n DESC, label LIMIT 6),
d AS (SELECT log_date, sum(bytes) AS t, max(bytes) AS mx, min(bytes) AS mn, count(*) AS n FROM r GROUP BY log_date),
w AS (SELECT dayname(log_date) AS label, count(*) AS n FROM r WHERE status BETWEEN 400 AND 499
      GROUP BY dayname(log_date) ORDER BY n DESC, label LIMIT 1)
SELECT 'top_clients' AS section, CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS position, label, n::DOUBLE AS value FROM tc
UNION ALL
SELECT 'top_endpoints', CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER), label, n::DOUBLE FROM te
UNION ALL SELECT 'distinct_clients', 1, 'count', (SELECT count(DISTINCT client_ip) FROM r)::DOUBLE
UNION ALL SELECT 'distinct_days', 1, 'count', (SELECT count(*) FROM d)::DOUBLE
UNION ALL SELECT 'response_size', 1, 'total_bytes', (SELECT sum(t) FROM d)::DOUBLE
UNION ALL SELECT 'response_size', 2, 'max_bytes', (SELECT max(mx) FROM d)::DOUBLE
UNION ALL SELECT 'response_size', 3, 'min_bytes', (SELECT min(mn) FROM d)::DOUBLE
UNION ALL SELECT 'response_size', 4, 'mean_daily_avg_bytes', (SELECT avg(t // n) FROM d)::DOUBLE
UNION ALL SELECT 'worst_error_weekday', 1, label, n::DOUBLE FROM w
"""
