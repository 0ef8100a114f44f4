"""Whole-table questions over requests: rankings, distinct counts, size figures, mixes.

Rankings aggregate first (partial aggregation absorbs hot keys), then take
the top ``n`` with ``orderBy`` + ``limit``, which each task pre-trims.
Single-row answers are global aggregates, which are also combined per task
before one small final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import minute_of, weekday_name
from traffic_lake.functions.paths import is_static, path_section
from traffic_lake.operators.filters import dated, is_client_error, is_server_error, timed
from traffic_lake.operators.rank import top_n




def client_hits(requests: DataFrame) -> DataFrame:
    """Requests per client over all rows."""
    return requests.groupBy("client_ip").agg(F.count(F.lit(1)).alias("hits"))


def top_clients(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with the most requests; ties to the smaller client."""
    return top_n(client_hits(requests), "hits", "client_ip", n)


def endpoint_hits(requests: DataFrame) -> DataFrame:
    """Requests per non-null endpoint, compared exactly (query string kept)."""
    return requests.where(F.col("endpoint").isNotNull()).groupBy("endpoint").agg(F.count(F.lit(1)).alias("hits"))


def top_endpoints(requests: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` most requested non-static endpoints; the static test runs once per endpoint."""
    counted = endpoint_hits(requests).where(~is_static(F.col("endpoint")))
    return top_n(counted, "hits", "endpoint", n)


def distinct_clients(requests: DataFrame) -> DataFrame:
    """Exact number of distinct client values (a null would count as one value); 0 when empty."""
    return requests.select("client_ip").distinct().agg(F.count(F.lit(1)).alias("unique_clients"))


def distinct_days(requests: DataFrame) -> DataFrame:
    """Number of distinct non-null dates: days with traffic, not the calendar span."""
    return requests.agg(F.count_distinct("log_date").alias("unique_days"))


def _day_sizes(requests: DataFrame) -> DataFrame:
    return dated(requests).groupBy("log_date").agg(
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.min("bytes").alias("min_bytes"),
        F.count(F.lit(1)).alias("hits"),
    )


def size_stats_from_days(days: DataFrame) -> DataFrame:
    """Overall size figures from per-day (total, max, min, hits) rows."""
    return days.agg(
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.min("min_bytes").alias("min_bytes"),
        F.avg(F.expr("total_bytes div hits")).alias("mean_daily_avg_bytes"),
        (F.sum("total_bytes") / F.sum("hits")).alias("mean_bytes"),
    )


def response_size_stats(requests: DataFrame) -> DataFrame:
    """Total, largest, smallest, the unweighted mean of daily floor means, and bytes per request.

    One row; a row of nulls for an empty input.
    """
    return size_stats_from_days(_day_sizes(requests))


def errors_by_weekday(requests: DataFrame) -> DataFrame:
    """4xx responses per English weekday name; weekdays without any are absent.

    Counted per date first, so the weekday name is computed once per day.
    """
    per_day = dated(requests).where(F.col("status").between(400, 499)).groupBy("log_date").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(weekday_name(F.col("log_date")).alias("weekday")).agg(F.sum("n").alias("client_errors"))


def worst_error_weekday(requests: DataFrame) -> DataFrame:
    """The weekday with the most 4xx and that count; the smaller name on a tie; no row if none."""
    return top_n(errors_by_weekday(requests), "client_errors", "weekday", 1)


def method_mix(requests: DataFrame) -> DataFrame:
    """Requests and share of all requests per method as sent ('get' and 'GET' differ)."""
    per_method = requests.groupBy("method").agg(F.count(F.lit(1)).alias("hits"))
    total = requests.agg(F.count(F.lit(1)).alias("__total"))  # a single row
    return per_method.join(F.broadcast(total)).select("method", "hits", (F.col("hits") / F.col("__total")).alias("share"))


def top_clients_by_bytes(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients that received the most bytes, with their request counts."""
    per_client = requests.groupBy("client_ip").agg(F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("hits"))
    return top_n(per_client, "total_bytes", "client_ip", n).select(
        "client_ip", "total_bytes", "hits"
    )


def top_error_clients(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with the most 4xx responses."""
    per_client = filter_4xx(requests).groupBy("client_ip").agg(F.count(F.lit(1)).alias("client_errors"))
    return top_n(per_client, "client_errors", "client_ip", n)


def filter_4xx(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("status").between(400, 499))


def not_found_endpoints(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` endpoints most often answered 404, static files included."""
    per_endpoint = (
        requests.where((F.col("status") == 404) & F.col("endpoint").isNotNull())
        .groupBy("endpoint")
        .agg(F.count(F.lit(1)).alias("not_found"))
    )
    return top_n(per_endpoint, "not_found", "endpoint", n)


def endpoint_error_rates(requests: DataFrame) -> DataFrame:
    """Per non-null endpoint: requests, 4xx, 5xx and the share of either."""
    per_endpoint = (
        requests.where(F.col("endpoint").isNotNull())
        .groupBy("endpoint")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_if(is_client_error()).alias("client_errors"),
            F.count_if(is_server_error()).alias("server_errors"),
        )
    )
    return per_endpoint.withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("hits"))


def top_endpoints_by_bytes(requests: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` non-null endpoints that served the most bytes, static files included."""
    per_endpoint = (
        requests.where(F.col("endpoint").isNotNull())
        .groupBy("endpoint")
        .agg(F.sum("bytes").alias("total_bytes"), F.count(F.lit(1)).alias("hits"))
    )
    return top_n(per_endpoint, "total_bytes", "endpoint", n)


def site_section_hits(requests: DataFrame) -> DataFrame:
    """Per top-level path section (``/api``, ``/products``, ...): requests, bytes, distinct clients.

    Counted per (section, client) first, so distinct clients need no extra pass.
    """
    per_client = (
        requests.where(F.col("endpoint").isNotNull())
        .groupBy(path_section(F.col("endpoint")).alias("section"), "client_ip")
        .agg(F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("total_bytes"))
    )
    return per_client.groupBy("section").agg(
        F.sum("hits").alias("hits"), F.sum("total_bytes").alias("total_bytes"), F.count(F.lit(1)).alias("unique_clients")
    )


def client_error_share_by_weekday(requests: DataFrame) -> DataFrame:
    """Per weekday with traffic: requests, 4xx and the 4xx share."""
    per_day = dated(requests).groupBy("log_date").agg(F.count(F.lit(1)).alias("hits"), F.count_if(is_client_error()).alias("errors"))
    per_weekday = per_day.groupBy(weekday_name(F.col("log_date")).alias("weekday")).agg(
        F.sum("hits").alias("hits"), F.sum("errors").alias("client_errors")
    )
    return per_weekday.withColumn("error_share", F.col("client_errors") / F.col("hits"))


def weekday_hour_profile(requests: DataFrame) -> DataFrame:
    """Average requests per (weekday, hour) over the days of that weekday with any traffic."""
    per_day_hour = (
        timed(requests).groupBy("log_date", F.hour("local_time").alias("hour")).agg(F.count(F.lit(1)).alias("hits"))
    )
    with_day = per_day_hour.withColumn("weekday", weekday_name(F.col("log_date")))
    slots = with_day.groupBy("weekday", "hour").agg(F.sum("hits").alias("hits"))
    days = with_day.groupBy("weekday").agg(F.count_distinct("log_date").alias("days"))
    return slots.join(days, "weekday").select(
        "weekday", "hour", "hits", "days", (F.col("hits") / F.col("days")).alias("avg_hits")
    )


def client_activity(requests: DataFrame) -> DataFrame:
    """Per client: requests, bytes, first and last request time, and active days.

    Reduced per (client, day) first: a client's distinct days are then a
    plain count of its rows.
    """
    per_day = requests.groupBy("client_ip", "log_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("bytes").alias("total_bytes"),
        F.min("local_time").alias("first_seen"),
        F.max("local_time").alias("last_seen"),
    )
    return per_day.groupBy("client_ip").agg(
        F.sum("hits").alias("hits"),
        F.sum("total_bytes").alias("total_bytes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("log_date").alias("active_days"),
    )


def burst_clients(requests: DataFrame, threshold: int = 60) -> DataFrame:
    """(client, minute) pairs with more than ``threshold`` requests: signs of automation."""
    per_minute = (
        timed(requests)
        .groupBy("client_ip", minute_of(F.col("local_time")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return per_minute.where(F.col("hits") > threshold)



# The same questions answered from a stored daily summary (one row per day),
# which is far smaller than the requests behind it.  Only the columns a
# question touches are needed, and the date may be a date or a timestamp.


def distinct_days_from_daily(days: DataFrame, date_col: str = "log_date") -> DataFrame:
    """Number of distinct days in a daily table."""
    return days.agg(F.count_distinct(F.col(date_col).cast("date")).alias("unique_days"))


def response_size_stats_from_daily(days: DataFrame) -> DataFrame:
    """Sum of daily totals, largest maximum, smallest minimum and the plain mean of daily (floor) means.

    Uses ``total_bytes, max_bytes, min_bytes, avg_bytes``; adds ``mean_bytes``
    (bytes per request) when the table has ``hits``.
    """
    figures = [
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.min("min_bytes").alias("min_bytes"),
        F.avg("avg_bytes").alias("mean_daily_avg_bytes"),
    ]
    if "hits" in days.columns:
        figures.append((F.sum("total_bytes") / F.sum("hits")).alias("mean_bytes"))
    return days.agg(*figures)


def errors_by_weekday_from_daily(days: DataFrame, date_col: str = "log_date") -> DataFrame:
    """Daily 4xx counts (``client_errors``) summed per weekday name; weekdays without any are absent."""
    with_errors = days.where(F.col("client_errors") > 0)
    return with_errors.groupBy(weekday_name(F.col(date_col).cast("date")).alias("weekday")).agg(
        F.sum("client_errors").alias("client_errors")
    )


def worst_error_weekday_from_daily(days: DataFrame, date_col: str = "log_date") -> DataFrame:
    """The weekday with the most 4xx in a daily table; the smaller name on a tie; no row if none."""
    return top_n(errors_by_weekday_from_daily(days, date_col), "client_errors", "weekday", 1)

# Reference SQL (DuckDB, over a view named ``requests``) stating what each
# whole-table query returns.  Tests compare the Spark operators with these.

STATIC_SQL = "regexp_matches(split_part(endpoint, '?', 1), '[.][A-Za-z0-9_]{2,5}$')"

TOP_CLIENTS_SQL = """
SELECT client_ip, count(*) AS hits FROM requests GROUP BY client_ip
ORDER BY hits DESC, client_ip ASC LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, count(*) AS hits FROM requests
WHERE endpoint IS NOT NULL AND NOT {STATIC_SQL}
GROUP BY endpoint ORDER BY hits DESC, endpoint ASC LIMIT 6
"""

DISTINCT_CLIENTS_SQL = "SELECT count(*) AS unique_clients FROM (SELECT DISTINCT client_ip FROM requests)"

DISTINCT_DAYS_SQL = "SELECT count(DISTINCT log_date) AS unique_days FROM requests"

RESPONSE_SIZE_STATS_SQL = """
WITH d AS (SELECT log_date, sum(bytes) AS t, max(bytes) AS mx, min(bytes) AS mn, count(*) AS n
           FROM requests WHERE log_date IS NOT NULL GROUP BY log_date)
SELECT CAST(sum(t) AS BIGINT) AS total_bytes, max(mx) AS max_bytes, min(mn) AS min_bytes,
       avg(t // n)::DOUBLE AS mean_daily_avg_bytes, (sum(t) / sum(n))::DOUBLE AS mean_bytes
FROM d
"""

ERRORS_BY_WEEKDAY_SQL = """
SELECT dayname(log_date) AS weekday, count(*) AS client_errors
FROM requests WHERE log_date IS NOT NULL AND status BETWEEN 400 AND 499
GROUP BY dayname(log_date)
"""

WORST_ERROR_WEEKDAY_SQL = ERRORS_BY_WEEKDAY_SQL + " ORDER BY client_errors DESC, weekday ASC LIMIT 1"

METHOD_MIX_SQL = """
SELECT method, count(*) AS hits, count(*)::DOUBLE / (SELECT count(*) FROM requests) AS share
FROM requests GROUP BY method
"""

TOP_CLIENTS_BY_BYTES_SQL = """
SELECT client_ip, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS hits
FROM requests GROUP BY client_ip ORDER BY total_bytes DESC NULLS LAST, client_ip ASC LIMIT 10
"""

TOP_ERROR_CLIENTS_SQL = """
SELECT client_ip, count(*) AS client_errors FROM requests WHERE status BETWEEN 400 AND 499
GROUP BY client_ip ORDER BY client_errors DESC, client_ip ASC LIMIT 10
"""

NOT_FOUND_ENDPOINTS_SQL = """
SELECT endpoint, count(*) AS not_found FROM requests WHERE status = 404 AND endpoint IS NOT NULL
GROUP BY endpoint ORDER BY not_found DESC, endpoint ASC LIMIT 20
"""

ENDPOINT_ERROR_RATES_SQL = """
SELECT endpoint, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 499) + count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE
         / count(*) AS error_rate
FROM requests WHERE endpoint IS NOT NULL GROUP BY endpoint
"""

TOP_ENDPOINTS_BY_BYTES_SQL = """
SELECT endpoint, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(*) AS hits
FROM requests WHERE endpoint IS NOT NULL GROUP BY endpoint
ORDER BY total_bytes DESC NULLS LAST, endpoint ASC LIMIT 10
"""

SITE_SECTION_HITS_SQL = """
WITH s AS (
  SELECT CASE WHEN starts_with(split_part(endpoint, '?', 1), '/')
              THEN '/' || split_part(substr(split_part(endpoint, '?', 1), 2), '/', 1) ELSE '' END AS section,
         client_ip, bytes
  FROM requests WHERE endpoint IS NOT NULL)
SELECT section, count(*) AS hits, CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT client_ip) AS unique_clients
FROM s GROUP BY section
"""

CLIENT_ERROR_SHARE_BY_WEEKDAY_SQL = """
SELECT dayname(log_date) AS weekday, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 499))::DOUBLE / count(*) AS error_share
FROM requests WHERE log_date IS NOT NULL GROUP BY dayname(log_date)
"""

WEEKDAY_HOUR_PROFILE_SQL = """
WITH t AS (SELECT log_date, dayname(log_date) AS weekday, CAST(hour(local_time) AS INTEGER) AS hour
           FROM requests WHERE local_time IS NOT NULL),
days AS (SELECT weekday, count(DISTINCT log_date) AS days FROM t GROUP BY weekday)
SELECT t.weekday, t.hour, count(*) AS hits, any_value(days.days) AS days,
       count(*)::DOUBLE / any_value(days.days) AS avg_hits
FROM t JOIN days ON t.weekday = days.weekday GROUP BY t.weekday, t.hour
"""

CLIENT_ACTIVITY_SQL = """
SELECT client_ip, count(*) AS hits, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       min(local_time) AS first_seen, max(local_time) AS last_seen, count(DISTINCT log_date) AS active_days
FROM requests GROUP BY client_ip
"""

BURST_CLIENTS_SQL = """
SELECT client_ip, date_trunc('minute', local_time) AS minute, count(*) AS hits
FROM requests WHERE local_time IS NOT NULL
GROUP BY client_ip, date_trunc('minute', local_time) HAVING count(*) > 60
"""
