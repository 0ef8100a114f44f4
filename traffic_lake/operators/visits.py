"""How visitors move through the site: where they arrive and leave, which routes they take, how many are there at once.

A visit is a run of one client's page requests without a gap above 30
minutes.  Clients' timelines are cut into time slices, as in ``sessions``, so
that no task orders all requests of a busy client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.operators.filters import exclude_static_assets
from traffic_lake.operators.sessions import client_sessions, number_sessions, with_previous
from traffic_lake.sources.tables import stored_small

GAP_SECONDS = 1800


def entry_exit_pages(requests: DataFrame) -> DataFrame:
    """Per page, the visits that begin there (``entries``), end there (``exits``) or hold no other page (``bounces``).

    Requests of the same second count in the binary order of their endpoints.
    ``bounce_rate`` is bounces / entries, null for pages where no visit begins.
    """
    pages = number_sessions(exclude_static_assets(requests).select("client_ip", "local_time", "endpoint"), GAP_SECONDS)
    moment = F.struct("local_time", "endpoint")
    visits = pages.groupBy("client_ip", "session_no").agg(
        F.min(moment).alias("first"), F.max(moment).alias("last"), (F.min("endpoint") == F.max("endpoint")).alias("one_page")
    )
    no, yes = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    ends = F.array(
        F.struct(F.col("first.endpoint").alias("endpoint"), yes.alias("entries"), no.alias("exits"), F.col("one_page").cast("bigint").alias("bounces")),
        F.struct(F.col("last.endpoint").alias("endpoint"), no.alias("entries"), yes.alias("exits"), no.alias("bounces")),
    )
    counted = visits.select(F.inline(ends)).groupBy("endpoint").agg(*[F.sum(c).alias(c) for c in ("entries", "exits", "bounces")])
    return counted.withColumn("bounce_rate", F.when(F.col("entries") > 0, F.col("bounces") / F.col("entries")))


def numbered_pages(requests: DataFrame) -> DataFrame:
    """(client_ip, visit, place, previous, page): the pages of every visit after its first, each with the page before it.

    Immediate repeats of a page are one.  ``place`` counts a client's pages over all visits, without gaps.
    """
    pages = exclude_static_assets(requests).select("client_ip", "local_time", "endpoint")
    paired = with_previous(pages, order="endpoint")
    starts = F.coalesce(F.col("__t") - F.col("__prev_t") > GAP_SECONDS, F.lit(True))
    changed = paired.withColumn("__starts", starts.cast("int")).where((F.col("__starts") == 1) | (F.col("__prev_key") != F.col("__key")))
    in_slice = Window.partitionBy("client_ip", "__slice").orderBy("__t", "__key")
    ranked = changed.withColumn("__row", F.row_number().over(in_slice))
    slices = changed.groupBy("client_ip", "__slice").agg(F.count(F.lit(1)).alias("__rows"), F.sum("__starts").alias("__visits"))
    by_client = Window.partitionBy("client_ip").orderBy("__slice")
    before = slices.select(
        "client_ip", "__slice",
        F.sum("__visits").over(by_client).alias("visit"),
        (F.sum("__rows").over(by_client) - F.col("__rows")).alias("__before"),
    )
    # A visit can only begin with the first page of a slice, so all pages of a slice belong to one visit.
    return ranked.where("__starts = 0").join(before, ["client_ip", "__slice"]).select(
        "client_ip", "visit", (F.col("__before") + F.col("__row")).alias("place"), F.col("__prev_key").alias("previous"), F.col("__key").alias("page")
    )


def frequent_page_paths(requests: DataFrame, least_share: float = 0.005) -> DataFrame:
    """Routes of two or more consecutive pages that at least ``least_share`` of the visits with two or more pages take.

    One row per route: path, pages, visits and share.  Routes grow page by
    page, from two pages on: two frequent routes of one length that overlap in all but their ends make a
    candidate of the next length, since every part of a frequent route is
    frequent.  Places where frequent routes stand are stored after each
    step, and there are fewer of them each time.
    """
    spark = requests.sparkSession
    pages = stored_small(numbered_pages(requests), "visit-pages")
    total = pages.select("client_ip", "visit").distinct().count()
    least = least_share * total
    places = pages.select("client_ip", "visit", "place", F.struct(F.col("previous").alias("head"), F.col("page").alias("tail")).alias("key"))
    known, found = None, None
    while True:
        support = places.groupBy("key", "client_ip", "visit").agg(F.lit(1).alias("one")).groupBy("key").agg(F.count(F.lit(1)).alias("visits"))
        frequent = support.where(F.col("visits") >= least)
        if known is None:
            frequent = frequent.select("key", "visits", F.array("key.head", "key.tail").alias("path"))
        else:
            head, tail = (known.select(F.col("id").alias(side), F.col("path").alias(f"{side}_path")) for side in ("head", "tail"))
            named = frequent.select("key", "visits", "key.head", "key.tail").join(head, "head").join(tail, "tail")
            frequent = named.select("key", "visits", F.concat("head_path", F.slice("tail_path", -1, 1)).alias("path"))
        # Routes are named by the digest of their pages, which stays short however long they grow.
        digest = F.sha2(F.to_json(F.struct("path")), 256)
        known = stored_small(frequent.withColumn("id", digest), "frequent-paths")
        if known.isEmpty():
            break
        found = known if found is None else found.unionByName(known)
        standing = stored_small(places.join(known.select("key", "id"), "key").select("client_ip", "visit", "place", "id"), "path-places")
        after = standing.select("client_ip", "visit", (F.col("place") - 1).alias("place"), F.col("id").alias("next"))
        places = standing.join(after, ["client_ip", "visit", "place"]).select(
            "client_ip", "visit", "place", F.struct(F.col("id").alias("head"), F.col("next").alias("tail")).alias("key")
        )
    if found is None:
        return spark.createDataFrame([], "path array<string>, pages int, visits bigint, share double")
    return found.select("path", F.size("path").alias("pages"), "visits", (F.col("visits") / F.lit(total)).alias("share"))


def concurrent_sessions(requests: DataFrame) -> DataFrame:
    """Per day, the most sessions open at one moment (``peak_sessions``) and the first such moment (``peak_time``).

    A session is open from its first to its last request, both included, and
    counts on every day it touches.  The number of open sessions can only
    rise where one opens, so a running sum over openings and closings gives the peak.  Sums
    run inside each hour and start from what the hours before it left open.
    """
    sessions = client_sessions(requests, GAP_SECONDS).select("session_start", "session_end")
    day = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end"))).alias("log_date")
    parts = sessions.select(day, "session_start", "session_end")
    opened = F.greatest("session_start", F.col("log_date").cast("timestamp_ntz"))
    ends_here = F.to_date("session_end") == F.col("log_date")
    changes = F.array(
        F.struct(opened.alias("moment"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(ends_here, F.col("session_end")).alias("moment"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    moments = parts.select("log_date", F.inline(changes)).where(F.col("moment").isNotNull()).groupBy("log_date", "moment").agg(
        F.sum("opened").alias("opened"), F.sum("closed").alias("closed")
    )
    hourly = moments.withColumn("hour", F.hour("moment"))
    so_far = Window.partitionBy("log_date", "hour").orderBy("moment")
    # A session still counts at the moment of its last request.
    running = hourly.withColumn("open", F.sum(F.col("opened") - F.col("closed")).over(so_far) + F.col("closed"))
    hours = hourly.groupBy("log_date", "hour").agg(F.sum(F.col("opened") - F.col("closed")).alias("change"))
    earlier = Window.partitionBy("log_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    left_open = hours.select("log_date", "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("left_open"))
    counted = running.join(left_open, ["log_date", "hour"]).withColumn("sessions", F.col("open") + F.col("left_open"))
    peak = counted.groupBy("log_date").agg(F.min(F.struct((-F.col("sessions")).alias("fewer"), "moment")).alias("peak"))
    return peak.select("log_date", (-F.col("peak.fewer")).alias("peak_sessions"), F.col("peak.moment").alias("peak_time"))


# Reference SQL (DuckDB, over a view ``requests``).
_VISITS_SQL = """
WITH p AS (SELECT DISTINCT client_ip, local_time, endpoint FROM requests
           WHERE local_time IS NOT NULL AND endpoint IS NOT NULL
             AND NOT regexp_matches(split_part(endpoint, '?', 1), '[.][A-Za-z0-9_]{2,5}$')),
g AS (SELECT *, lag(local_time) OVER (PARTITION BY client_ip ORDER BY local_time, endpoint) AS prev FROM p),
v AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR local_time - prev > INTERVAL 30 MINUTE)
                OVER (PARTITION BY client_ip ORDER BY local_time, endpoint) AS visit FROM g)
"""

ENTRY_EXIT_PAGES_SQL = f"""
{_VISITS_SQL},
e AS (SELECT first(endpoint ORDER BY local_time, endpoint) AS entry, last(endpoint ORDER BY local_time, endpoint) AS exit,
             count(DISTINCT endpoint) AS pages FROM v GROUP BY client_ip, visit),
c AS (SELECT entry AS endpoint, 1 AS entries, 0 AS exits, CAST(pages = 1 AS INTEGER) AS bounces FROM e
      UNION ALL SELECT exit, 0, 1, 0 FROM e)
SELECT endpoint, CAST(sum(entries) AS BIGINT) AS entries, CAST(sum(exits) AS BIGINT) AS exits, CAST(sum(bounces) AS BIGINT) AS bounces,
       CASE WHEN sum(entries) > 0 THEN sum(bounces) / sum(entries) END AS bounce_rate
FROM c GROUP BY endpoint
"""

CONCURRENT_SESSIONS_SQL = """
WITH g AS (SELECT client_ip, local_time, lag(local_time) OVER (PARTITION BY client_ip ORDER BY local_time) AS prev
           FROM requests WHERE local_time IS NOT NULL),
n AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR local_time - prev > INTERVAL 30 MINUTE)
                OVER (PARTITION BY client_ip ORDER BY local_time) AS session FROM g),
s AS (SELECT min(local_time) AS a, max(local_time) AS b FROM n GROUP BY client_ip, session),
t AS (SELECT a AS t FROM s UNION SELECT CAST(CAST(b AS DATE) AS TIMESTAMP) FROM s WHERE CAST(a AS DATE) < CAST(b AS DATE)),
o AS (SELECT t, (SELECT count(*) FROM s WHERE a <= t) - (SELECT count(*) FROM s WHERE b < t) AS n FROM t)
SELECT CAST(t AS DATE) AS log_date, max(n) AS peak_sessions, arg_min(t, (-n, t)) AS peak_time FROM o GROUP BY CAST(t AS DATE)
"""
