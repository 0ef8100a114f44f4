"""Per-day aggregates over requests, and the daily summary built from them.

Shape of the plans: the big table is scanned with only the columns a job
needs, reduced with partial (map-side) aggregation to one row per day and
client (or day and endpoint), and everything after that works on those
small rows.  A client that sends a third of all traffic is still only one
pre-aggregated row per task per day.  Per-day rankings use a ``row_number``
filter, which Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import minute_of
from traffic_lake.functions.paths import is_static
from traffic_lake.operators.filters import dated, is_client_error, is_server_error, timed
from traffic_lake.operators.rank import top_n_per_group


def client_day_counts(requests: DataFrame) -> DataFrame:
    """One row per (log_date, client_ip): hits, byte total/max/min and 4xx count."""
    return dated(requests).groupBy("log_date", "client_ip").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.min("bytes").alias("min_bytes"),
        F.count_if(is_client_error()).alias("client_errors"),
    )


def _busiest(count: str, key: str):
    """Aggregate picking the row with the largest ``count``, ties to the smaller ``key``.

    The minimum of (-count, key) orders exactly that way; as an aggregate it
    rides along with the other per-day figures instead of needing its own
    pass over the rows.
    """
    return F.min(F.struct((-F.col(count)).alias("neg"), F.col(key).alias("key")))


def _days_from_client_counts(per_client: DataFrame) -> DataFrame:
    days = per_client.groupBy("log_date").agg(
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("unique_clients"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("max_bytes").alias("max_bytes"),
        F.min("min_bytes").alias("min_bytes"),
        F.sum("client_errors").alias("client_errors"),
        _busiest("hits", "client_ip").alias("__top"),
    )
    return days.select(
        "*", F.col("__top.key").alias("top_client"), (-F.col("__top.neg")).alias("top_client_hits")
    ).drop("__top")


def _floor_mean(total: str = "total_bytes", count: str = "hits"):
    # Integer division: exact for any bigint total, unlike a double division.
    return F.expr(f"`{total}` div `{count}`")


def _top_client(per_client: DataFrame) -> DataFrame:
    return top_n_per_group(per_client, "log_date", "hits", "client_ip", 1).select(
        "log_date", F.col("client_ip").alias("top_client"), F.col("hits").alias("top_client_hits")
    )


def daily_unique_clients(requests: DataFrame) -> DataFrame:
    """Exact distinct clients per day ('' is a value; compared exactly)."""
    pairs = dated(requests).select("log_date", "client_ip").distinct()
    return pairs.groupBy("log_date").agg(F.count(F.lit(1)).alias("unique_clients"))


def daily_volume(requests: DataFrame) -> DataFrame:
    """Per day: total, largest and smallest bytes, and the floor of bytes per request."""
    days = dated(requests).groupBy("log_date").agg(
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
        F.min("bytes").alias("min_bytes"),
        F.count(F.lit(1)).alias("hits"),
    )
    return days.select("log_date", "total_bytes", "max_bytes", "min_bytes", _floor_mean().alias("avg_bytes"))


def daily_client_errors(requests: DataFrame) -> DataFrame:
    """Number of 4xx responses per day, only for days that had any."""
    errors = dated(requests).where(F.col("status").between(400, 499))
    return errors.groupBy("log_date").agg(F.count(F.lit(1)).alias("client_errors"))


def daily_top_client(requests: DataFrame) -> DataFrame:
    """Each day's busiest client and its count; ties to the smaller client."""
    per_client = dated(requests).groupBy("log_date", "client_ip").agg(F.count(F.lit(1)).alias("hits"))
    return _top_client(per_client)


def daily_top_endpoint(requests: DataFrame) -> DataFrame:
    """Each day's most requested non-null endpoint, static files included.

    The null endpoint is kept as a group but ranked last, so a day whose
    endpoints are all null still gets its row, with a null endpoint.
    """
    per_endpoint = dated(requests).groupBy("log_date", "endpoint").agg(F.count(F.lit(1)).alias("hits"))
    top = top_n_per_group(per_endpoint, "log_date", "hits", "endpoint", 1, first=[F.col("endpoint").isNull().asc()])
    return top.select("log_date", F.col("endpoint").alias("top_endpoint"))


def daily_summary(requests: DataFrame) -> DataFrame:
    """One row per day: busiest client and endpoint, distinct clients, sizes, 4xx count, hits.

    Two narrow scans: one of (date, client, bytes, status) reduced to one row
    per day and client, whose per-day aggregate gives the counts, sizes,
    distinct clients and the top client; one of (date, endpoint), which
    gives the top endpoint.  The two per-day results are joined on the date.
    """
    per_endpoint = dated(requests).groupBy("log_date", "endpoint").agg(F.count(F.lit(1)).alias("hits"))
    return daily_summary_from_counts(client_day_counts(requests), per_endpoint)


def daily_summary_from_counts(per_client: DataFrame, per_endpoint: DataFrame) -> DataFrame:
    """The daily summary from (log_date, client_ip) figures and (log_date, endpoint) counts.

    ``per_client`` has hits, total/max/min bytes and client_errors per day and
    client; ``per_endpoint`` has hits per day and endpoint (a null endpoint
    may be a group of its own; it ranks last).
    """
    days = _days_from_client_counts(per_client)
    top = top_n_per_group(per_endpoint, "log_date", "hits", "endpoint", 1, first=[F.col("endpoint").isNull().asc()])
    top_endpoint = top.select("log_date", F.col("endpoint").alias("top_endpoint"))
    summary = days.join(top_endpoint, "log_date")
    return summary.select(
        "log_date",
        "top_client",
        "top_client_hits",
        "top_endpoint",
        "unique_clients",
        "total_bytes",
        "max_bytes",
        "min_bytes",
        _floor_mean().alias("avg_bytes"),
        "client_errors",
        "hits",
    )


def daily_static_share(requests: DataFrame) -> DataFrame:
    """Per day: requests, requests for static files and their share."""
    days = dated(requests).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(is_static(F.col("endpoint"))).alias("static_hits")
    )
    return days.withColumn("static_share", F.col("static_hits") / F.col("hits"))


def daily_top_endpoints(requests: DataFrame, n: int = 3) -> DataFrame:
    """Each day's ``n`` most requested non-static endpoints: log_date, rank, endpoint, hits.

    Endpoints are counted first and the static test runs once per distinct
    (day, endpoint) rather than once per request.
    """
    counted = (
        dated(requests)
        .where(F.col("endpoint").isNotNull())
        .groupBy("log_date", "endpoint")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(~is_static(F.col("endpoint")))
    )
    top = top_n_per_group(counted, "log_date", "hits", "endpoint", n, rank_col="rank")
    return top.select("log_date", "rank", "endpoint", "hits")


def daily_status_classes(requests: DataFrame) -> DataFrame:
    """Per day, requests by status class 1xx-5xx and ``other`` (any other or null status)."""
    status = F.col("status")
    classes = [(f"s{c}xx", status.between(c * 100, c * 100 + 99)) for c in range(1, 6)]
    known = F.coalesce(status.between(100, 599), F.lit(False))
    return dated(requests).groupBy("log_date").agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in classes],
        F.count_if(~known).alias("other"),
    )


def daily_server_errors(requests: DataFrame) -> DataFrame:
    """Per day: requests, 5xx responses and their share."""
    days = dated(requests).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(is_server_error()).alias("server_errors")
    )
    return days.withColumn("error_share", F.col("server_errors") / F.col("hits"))


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Per (log_date, hour of local_time): requests, bytes and distinct clients."""
    per_client = (
        timed(requests)
        .groupBy("log_date", F.hour("local_time").alias("hour"), "client_ip")
        .agg(F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("total_bytes"))
    )
    return per_client.groupBy("log_date", "hour").agg(
        F.sum("hits").alias("hits"), F.sum("total_bytes").alias("total_bytes"), F.count(F.lit(1)).alias("unique_clients")
    )


def protocol_mix_daily(requests: DataFrame) -> DataFrame:
    """Per (log_date, protocol as written): requests and bytes."""
    return dated(requests).groupBy("log_date", "protocol").agg(
        F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("total_bytes")
    )


def peak_minute_per_day(requests: DataFrame) -> DataFrame:
    """Each day's busiest wall-clock minute and its count; the earliest on a tie."""
    per_minute = (
        timed(requests)
        .groupBy("log_date", minute_of(F.col("local_time")).alias("peak_minute"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_n_per_group(per_minute, "log_date", "hits", "peak_minute", 1).select("log_date", "peak_minute", "hits")


def new_clients_per_day(requests: DataFrame) -> DataFrame:
    """Per day: distinct clients, those seen for the first time, and returning ones.

    Works on distinct (day, client) pairs; the first-day window is per
    client over at most one row per day, so a very busy client is no
    bigger than any other here.
    """
    pairs = dated(requests).select("log_date", "client_ip").distinct()
    first_day = F.min("log_date").over(Window.partitionBy("client_ip"))
    flagged = pairs.withColumn("is_new", F.col("log_date") == first_day)
    days = flagged.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("unique_clients"), F.count_if("is_new").alias("new_clients")
    )
    return days.withColumn("returning_clients", F.col("unique_clients") - F.col("new_clients"))


def daily_hits(requests: DataFrame) -> DataFrame:
    """Requests per day with traffic."""
    return dated(requests).groupBy("log_date").agg(F.count(F.lit(1)).alias("hits"))


def rolling_7day_hits(requests: DataFrame, days: int = 7) -> DataFrame:
    """Per day with traffic: its requests, and requests and traffic days in the ``days`` ending it.

    Each day's count is sent forward to the ``days`` dates it contributes
    to and summed there: a small, fully distributed aggregate over the
    per-day counts, with no single-partition window.
    """
    per_day = daily_hits(requests)
    spread = per_day.select(
        "log_date", F.col("hits").alias("contributed"), F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    ).select(F.date_add("log_date", F.col("ahead")).alias("log_date"), "contributed")
    windowed = spread.groupBy("log_date").agg(
        F.sum("contributed").alias("hits_7d"), F.count(F.lit(1)).cast("int").alias("days_with_traffic_7d")
    )
    return per_day.join(windowed, "log_date").select("log_date", "hits", "hits_7d", "days_with_traffic_7d")


def day_over_day_change(requests: DataFrame) -> DataFrame:
    """Per day with traffic: requests, the previous calendar day's requests (0 if none) and the change."""
    per_day = daily_hits(requests)
    previous = per_day.select(F.date_add("log_date", 1).alias("log_date"), F.col("hits").alias("prev_hits"))
    joined = per_day.join(previous, "log_date", "left").withColumn("prev_hits", F.coalesce("prev_hits", F.lit(0).cast("bigint")))
    change = F.col("hits") - F.col("prev_hits")
    return joined.select(
        "log_date",
        "hits",
        "prev_hits",
        change.alias("change"),
        F.when(F.col("prev_hits") != 0, change / F.col("prev_hits")).alias("change_ratio"),
    )


def daily_hits_trend(requests: DataFrame, origin: str = "2024-01-01") -> DataFrame:
    """Least-squares line through (days since ``origin``, requests that day).

    One row: slope, intercept, r2 and the number of days; the first three
    are null with fewer than two days.
    """
    points = daily_hits(requests).select(
        F.datediff("log_date", F.lit(origin).cast("date")).cast("double").alias("x"), F.col("hits").cast("double").alias("y")
    )
    fit = points.agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.count(F.lit(1)).alias("days"),
    )
    enough = F.col("days") >= 2
    return fit.select(*[F.when(enough, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")], "days")


def error_anomaly_days(requests: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose 4xx count exceeds the mean day by more than ``threshold`` population SDs.

    The mean and SD are over the per-day table (one row per day with
    traffic, bounded by the calendar), so the whole-table window is small.
    """
    per_day = dated(requests).groupBy("log_date").agg(F.count_if(is_client_error()).alias("client_errors"))
    everything = Window.partitionBy()
    stats = per_day.select(
        "log_date",
        "client_errors",
        F.avg("client_errors").over(everything).alias("mean"),
        F.stddev_pop("client_errors").over(everything).alias("sd"),
    )
    z = (F.col("client_errors") - F.col("mean")) / F.col("sd")
    return stats.where((F.col("sd") > 0) & (F.col("client_errors") > F.col("mean") + threshold * F.col("sd"))).select(
        "log_date", "client_errors", z.alias("z")
    )



def five_minute_window(ts):
    """Start of the aligned five-minute window holding a wall-clock ``timestamp_ntz`` (zone-free)."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts) - F.minute(ts) % 5, F.lit(0)
    )


def error_burst_windows(requests: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Five-minute windows whose 5xx count is far above the usual for that hour of the day.

    Windows with traffic are counted first; each hour of the day gets the
    mean and population SD of its windows' 5xx counts (24 rows, small enough
    to broadcast), and a window is a burst when its 5xx count is more than ``threshold`` SDs above its hour's mean.
    """
    windows = (
        timed(requests)
        .groupBy(five_minute_window(F.col("local_time")).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(is_server_error()).alias("server_errors"))
        .withColumn("__hour", F.hour("window_start"))
    )
    baseline = windows.groupBy("__hour").agg(
        F.avg("server_errors").alias("baseline_mean"), F.stddev_pop("server_errors").alias("__sd")
    )
    scored = windows.join(baseline, "__hour")
    burst = (
        (F.col("__sd") > 0)
        & (F.col("server_errors") > F.col("baseline_mean") + threshold * F.col("__sd"))
    )
    return scored.where(burst).select(
        "window_start",
        "hits",
        "server_errors",
        "baseline_mean",
        ((F.col("server_errors") - F.col("baseline_mean")) / F.col("__sd")).alias("z"),
    )

# Reference SQL (DuckDB, over a view named ``requests``) stating what each
# per-day query returns.  Tests compare the Spark operators with these.

DAILY_CLIENT_ERRORS_SQL = """
SELECT log_date, count(*) AS client_errors
FROM requests
WHERE log_date IS NOT NULL AND status BETWEEN 400 AND 499
GROUP BY log_date
"""

DAILY_UNIQUE_CLIENTS_SQL = """
SELECT log_date, count(DISTINCT client_ip) AS unique_clients
FROM requests WHERE log_date IS NOT NULL GROUP BY log_date
"""

DAILY_VOLUME_SQL = """
SELECT log_date, CAST(sum(bytes) AS BIGINT) AS total_bytes, max(bytes) AS max_bytes,
       min(bytes) AS min_bytes, CAST(sum(bytes) // count(*) AS BIGINT) AS avg_bytes
FROM requests WHERE log_date IS NOT NULL GROUP BY log_date
"""

DAILY_TOP_CLIENT_SQL = """
SELECT log_date, client_ip AS top_client, n AS top_client_hits
FROM (
  SELECT log_date, client_ip, n,
         row_number() OVER (PARTITION BY log_date ORDER BY n DESC, client_ip ASC) AS rn
  FROM (SELECT log_date, client_ip, count(*) AS n FROM requests
        WHERE log_date IS NOT NULL GROUP BY log_date, client_ip)
) WHERE rn = 1
"""

DAILY_TOP_ENDPOINT_SQL = """
SELECT d.log_date, t.top_endpoint
FROM (SELECT DISTINCT log_date FROM requests WHERE log_date IS NOT NULL) d
LEFT JOIN (
  SELECT log_date, endpoint AS top_endpoint
  FROM (
    SELECT log_date, endpoint,
           row_number() OVER (PARTITION BY log_date ORDER BY n DESC, endpoint ASC) AS rn
    FROM (SELECT log_date, endpoint, count(*) AS n FROM requests
          WHERE log_date IS NOT NULL AND endpoint IS NOT NULL GROUP BY log_date, endpoint)
  ) WHERE rn = 1
) t ON d.log_date = t.log_date
"""

DAILY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT log_date, count(DISTINCT client_ip) AS unique_clients,
         CAST(sum(bytes) AS BIGINT) AS total_bytes, max(bytes) AS max_bytes, min(bytes) AS min_bytes,
         count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors, count(*) AS hits
  FROM requests WHERE log_date IS NOT NULL GROUP BY log_date
), tc AS ({DAILY_TOP_CLIENT_SQL}), te AS ({DAILY_TOP_ENDPOINT_SQL})
SELECT d.log_date, tc.top_client, tc.top_client_hits, te.top_endpoint, d.unique_clients,
       d.total_bytes, d.max_bytes, d.min_bytes, CAST(d.total_bytes // d.hits AS BIGINT) AS avg_bytes,
       d.client_errors, d.hits
FROM d JOIN tc ON d.log_date = tc.log_date JOIN te ON d.log_date = te.log_date
"""

# A static file: the path before '?' ends in '.' and 2 to 5 ASCII word characters.
STATIC_SQL = "regexp_matches(split_part(endpoint, '?', 1), '[.][A-Za-z0-9_]{2,5}$')"

DAILY_STATIC_SHARE_SQL = f"""
SELECT log_date, count(*) AS hits,
       count(*) FILTER (WHERE endpoint IS NOT NULL AND {STATIC_SQL}) AS static_hits,
       (count(*) FILTER (WHERE endpoint IS NOT NULL AND {STATIC_SQL}))::DOUBLE / count(*) AS static_share
FROM requests WHERE log_date IS NOT NULL GROUP BY log_date
"""

DAILY_TOP_ENDPOINTS_SQL = f"""
SELECT log_date, CAST(rn AS INTEGER) AS rank, endpoint, n AS hits
FROM (
  SELECT log_date, endpoint, n,
         row_number() OVER (PARTITION BY log_date ORDER BY n DESC, endpoint ASC) AS rn
  FROM (SELECT log_date, endpoint, count(*) AS n FROM requests
        WHERE log_date IS NOT NULL AND endpoint IS NOT NULL AND NOT {STATIC_SQL}
        GROUP BY log_date, endpoint)
) WHERE rn <= 3
"""

DAILY_STATUS_CLASSES_SQL = """
SELECT log_date,
  count(*) FILTER (WHERE status BETWEEN 100 AND 199) AS s1xx,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS s2xx,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS s3xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS s4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS s5xx,
  count(*) FILTER (WHERE status IS NULL OR status < 100 OR status > 599) AS other
FROM requests WHERE log_date IS NOT NULL GROUP BY log_date
"""

DAILY_SERVER_ERRORS_SQL = """
SELECT log_date, count(*) AS hits,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_share
FROM requests WHERE log_date IS NOT NULL GROUP BY log_date
"""

HOURLY_TRAFFIC_SQL = """
SELECT log_date, CAST(hour(local_time) AS INTEGER) AS hour, count(*) AS hits,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT client_ip) AS unique_clients
FROM requests WHERE local_time IS NOT NULL GROUP BY log_date, hour(local_time)
"""

PROTOCOL_MIX_DAILY_SQL = """
SELECT log_date, protocol, count(*) AS hits, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM requests WHERE log_date IS NOT NULL GROUP BY log_date, protocol
"""

PEAK_MINUTE_PER_DAY_SQL = """
SELECT log_date, peak_minute, hits FROM (
  SELECT log_date, m AS peak_minute, n AS hits,
         row_number() OVER (PARTITION BY log_date ORDER BY n DESC, m ASC) AS rn
  FROM (SELECT log_date, date_trunc('minute', local_time) AS m, count(*) AS n
        FROM requests WHERE local_time IS NOT NULL GROUP BY log_date, m)
) WHERE rn = 1
"""

NEW_CLIENTS_PER_DAY_SQL = """
WITH pairs AS (SELECT DISTINCT log_date, client_ip FROM requests WHERE log_date IS NOT NULL),
firsts AS (SELECT client_ip, min(log_date) AS first_day FROM pairs GROUP BY client_ip)
SELECT p.log_date, count(*) AS unique_clients,
       count(*) FILTER (WHERE p.log_date = f.first_day) AS new_clients,
       count(*) - count(*) FILTER (WHERE p.log_date = f.first_day) AS returning_clients
FROM pairs p JOIN firsts f ON p.client_ip = f.client_ip
GROUP BY p.log_date
"""

ROLLING_7DAY_HITS_SQL = """
WITH d AS (SELECT log_date, count(*) AS hits FROM requests WHERE log_date IS NOT NULL GROUP BY log_date)
SELECT a.log_date, a.hits, CAST(sum(b.hits) AS BIGINT) AS hits_7d, CAST(count(*) AS INTEGER) AS days_with_traffic_7d
FROM d a JOIN d b ON b.log_date BETWEEN a.log_date - INTERVAL 6 DAY AND a.log_date
GROUP BY a.log_date, a.hits
"""

DAY_OVER_DAY_CHANGE_SQL = """
WITH d AS (SELECT log_date, count(*) AS hits FROM requests WHERE log_date IS NOT NULL GROUP BY log_date)
SELECT a.log_date, a.hits, coalesce(b.hits, 0) AS prev_hits, a.hits - coalesce(b.hits, 0) AS change,
       CASE WHEN coalesce(b.hits, 0) = 0 THEN NULL
            ELSE (a.hits - b.hits)::DOUBLE / b.hits END AS change_ratio
FROM d a LEFT JOIN d b ON b.log_date = a.log_date - INTERVAL 1 DAY
"""

DAILY_HITS_TREND_SQL = """
WITH d AS (SELECT (log_date - DATE '2024-01-01')::DOUBLE AS x, count(*)::DOUBLE AS y
           FROM requests WHERE log_date IS NOT NULL GROUP BY log_date)
SELECT CASE WHEN count(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_r2(y, x) END AS r2,
       count(*) AS days
FROM d
"""

ERROR_ANOMALY_DAYS_SQL = """
WITH d AS (SELECT log_date, count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors
           FROM requests WHERE log_date IS NOT NULL GROUP BY log_date),
s AS (SELECT avg(client_errors) AS mean, stddev_pop(client_errors) AS sd FROM d)
SELECT d.log_date, d.client_errors, (d.client_errors - s.mean) / s.sd AS z
FROM d, s WHERE s.sd > 0 AND d.client_errors > s.mean + 3 * s.sd
"""

ERROR_BURST_WINDOWS_SQL = """
WITH w AS (
  SELECT date_trunc('minute', local_time) - to_minutes(CAST(minute(local_time) % 5 AS BIGINT)) AS window_start,
         count(*) AS hits, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
  FROM requests WHERE local_time IS NOT NULL GROUP BY 1),
b AS (SELECT hour(window_start) AS h, avg(server_errors) AS mean, stddev_pop(server_errors) AS sd FROM w GROUP BY 1)
SELECT window_start, hits, server_errors, mean AS baseline_mean, (server_errors - mean) / sd AS z
FROM w JOIN b ON hour(w.window_start) = b.h
WHERE sd > 0 AND server_errors > mean + 3 * sd
"""
