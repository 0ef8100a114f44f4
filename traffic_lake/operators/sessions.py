"""Client sessions: runs of a client's requests with no gap above a threshold.

A window over all of a client's requests would put a very busy client (a
crawler with a third of all traffic) into one task.  Instead each client's
timeline is cut into aligned time slices no longer than the gap.  Inside
such a slice two requests are never more than a gap apart, so a session can
only start at the first request of a slice, and only when the client's
previous non-empty slice ended more than a gap earlier.  Hence:

1. requests are reduced, with partial aggregation, to one row per
   (client, slice, endpoint) - counts, bytes, first and last time;
2. those roll up to one row per (client, slice), and a per-client window
   over the slices (at most one row per slice of the client's active time)
   marks session starts and numbers the sessions with a running count;
3. joined back on (client, slice), the endpoint rows aggregate to sessions.

No step orders individual requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import epoch_seconds
from traffic_lake.operators.filters import timed


def _sliced(requests: DataFrame, slice_seconds: int) -> DataFrame:
    rows = timed(requests).withColumn("__t", epoch_seconds(F.col("local_time")))
    return rows.withColumn("__slice", F.floor(F.col("__t") / slice_seconds))


def slice_sessions(slices: DataFrame, gap_seconds: int) -> DataFrame:
    """(client_ip, __slice, session_no, __alone) from per-slice first and last times (``__first``, ``__last``).

    ``__alone`` marks slices that hold their whole session.
    """
    by_client = Window.partitionBy("client_ip").orderBy("__slice")
    previous_last = F.lag("__last").over(by_client)
    next_first = F.lead("__first").over(by_client)
    starts = slices.select(
        "client_ip",
        "__slice",
        (previous_last.isNull() | (F.col("__first") - previous_last > gap_seconds)).cast("int").alias("__start"),
        (next_first.isNull() | (next_first - F.col("__last") > gap_seconds)).alias("__ends"),
    )
    running = by_client.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    alone = ((F.col("__start") == 1) & F.col("__ends")).alias("__alone")
    return starts.select("client_ip", "__slice", F.sum("__start").over(running).cast("int").alias("session_no"), alone)


def _check(gap_seconds: int, slice_seconds: int) -> None:
    if not 0 < slice_seconds <= gap_seconds:
        raise ValueError("slices must be positive and no longer than the session gap")


def with_previous(requests: DataFrame, slice_seconds: int = 600, order: str | None = None) -> DataFrame:
    """Requests with a time, each with its client's previous request (``__prev_t`` seconds, ``__prev_key``).

    Requests are ordered by time and then by ``order`` (a column) when given.
    The predecessor is found inside the request's time slice, or else is the
    last request of the client's previous non-empty slice, so no window
    spans a whole client.  ``__t`` holds the request's own epoch seconds and ``__key`` its ``order``.
    """
    key = F.col(order) if order else F.lit(None).cast("string")
    rows = timed(requests).withColumn("__t", epoch_seconds(F.col("local_time"))).withColumn("__key", key)
    rows = rows.withColumn("__slice", F.floor(F.col("__t") / slice_seconds))
    # The window and the last requests read the same moved rows if the caller takes only client, ``__t`` and ``__key``.
    # The join would ask for a slice on one side only, which would make them two reads.
    rows = rows.where(F.col("__slice").isNotNull()).repartition("client_ip", "__slice")
    last = rows.groupBy("client_ip", "__slice").agg(F.max(F.struct("__t", "__key")).alias("__last"))
    in_slice = Window.partitionBy("client_ip", "__slice").orderBy("__t", "__key")
    rows = rows.withColumn("__lag_t", F.lag("__t").over(in_slice)).withColumn("__lag_key", F.lag("__key").over(in_slice))
    by_client = Window.partitionBy("client_ip").orderBy("__slice")
    last = last.select("client_ip", "__slice", F.lag("__last").over(by_client).alias("__before"))
    joined = rows.join(last, ["client_ip", "__slice"])
    first_in_slice = F.col("__lag_t").isNull()
    return joined.select(
        *[c for c in rows.columns if c not in ("__lag_t", "__lag_key")],
        F.when(first_in_slice, F.col("__before.__t")).otherwise(F.col("__lag_t")).alias("__prev_t"),
        F.when(first_in_slice, F.col("__before.__key")).otherwise(F.col("__lag_key")).alias("__prev_key"),
    )


def number_sessions(requests: DataFrame, gap_seconds: int = 1800, slice_seconds: int = 600) -> DataFrame:
    """Requests with a time, each tagged with ``session_no`` (1, 2, ... per client in time order).

    A new session starts when the gap to the client's previous request
    exceeds ``gap_seconds``; a gap of exactly ``gap_seconds`` stays in the session.
    """
    _check(gap_seconds, slice_seconds)
    rows = _sliced(requests, slice_seconds)
    slices = rows.groupBy("client_ip", "__slice").agg(F.min("__t").alias("__first"), F.max("__t").alias("__last"))
    numbered = rows.join(slice_sessions(slices, gap_seconds), ["client_ip", "__slice"])
    return numbered.drop("__t", "__slice", "__alone")


def slice_figures(requests: DataFrame, slice_seconds: int = 600, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Requests with a time reduced to one row per client, time slice and endpoint.

    Figures of several sets of requests can be put together before ``sessions_from_slices``.
    Requests that are already dealt out by columns that follow from these three stay where they are
    if ``dealt_by`` names the columns.
    """
    return _sliced(requests, slice_seconds).groupBy(*dealt_by, "client_ip", "__slice", "endpoint").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("bytes").alias("total_bytes"),
        F.min("local_time").alias("start"),
        F.max("local_time").alias("end"),
        F.min("__t").alias("__first"),
        F.max("__t").alias("__last"),
    )


def sessions_from_slices(per_endpoint: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """The sessions that ``slice_figures`` add up to, as ``client_sessions`` gives them."""
    slices = per_endpoint.groupBy("client_ip", "__slice").agg(F.min("__first").alias("__first"), F.max("__last").alias("__last"))
    tagged = per_endpoint.join(slice_sessions(slices, gap_seconds), ["client_ip", "__slice"])
    # The join has brought a slice's rows together, so sessions within one slice are summed up on the spot.
    short = _summed(tagged.where("__alone"), "client_ip", "__slice", "session_no").drop("__slice")
    return short.unionByName(_summed(tagged.where("NOT __alone"), "client_ip", "session_no"))


def _summed(tagged: DataFrame, *session: str) -> DataFrame:
    per_endpoint = tagged.groupBy(*session, "endpoint").agg(
        F.sum("hits").alias("hits"), F.sum("total_bytes").alias("total_bytes"), F.min("start").alias("start"), F.max("end").alias("end")
    )
    return per_endpoint.groupBy(*session).agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("hits").alias("hits"),
        F.sum("total_bytes").alias("total_bytes"),
        F.count("endpoint").alias("endpoints"),
    )


def client_sessions(requests: DataFrame, gap_seconds: int = 1800, slice_seconds: int = 600) -> DataFrame:
    """One row per session: client, session_no, start, end, requests, bytes, distinct endpoints."""
    _check(gap_seconds, slice_seconds)
    return sessions_from_slices(slice_figures(requests, slice_seconds), gap_seconds)


def daily_session_stats(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per date of session start: sessions, mean length in seconds and mean requests per session."""
    sessions = client_sessions(requests, gap_seconds)
    length = epoch_seconds(F.col("session_end")) - epoch_seconds(F.col("session_start"))
    return sessions.groupBy(F.col("session_start").cast("date").alias("log_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(length.cast("double")).alias("avg_seconds"),
        F.avg(F.col("hits").cast("double")).alias("avg_hits"),
    )


# Reference SQL (DuckDB, over a view ``requests``): the plain per-client window.
_SESSIONIZED_SQL = """
WITH r AS (SELECT client_ip, local_time, bytes, endpoint FROM requests WHERE local_time IS NOT NULL),
g AS (SELECT *, lag(local_time) OVER (PARTITION BY client_ip ORDER BY local_time) AS prev FROM r),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR local_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY client_ip ORDER BY local_time
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT client_ip, CAST(session_no AS INTEGER) AS session_no, min(local_time) AS session_start,
       max(local_time) AS session_end, count(*) AS hits, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       count(DISTINCT endpoint) AS endpoints
FROM s GROUP BY client_ip, session_no
"""

CLIENT_SESSIONS_SQL = _SESSIONIZED_SQL

DAILY_SESSION_STATS_SQL = f"""
SELECT CAST(session_start AS DATE) AS log_date, count(*) AS sessions,
       avg(epoch(session_end) - epoch(session_start))::DOUBLE AS avg_seconds, avg(hits)::DOUBLE AS avg_hits
FROM ({_SESSIONIZED_SQL}) GROUP BY CAST(session_start AS DATE)
"""
