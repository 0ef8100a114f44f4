"""Growth of endpoints, return of clients and gaps in delivered log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def slow_growth_endpoints(requests: DataFrame) -> DataFrame:
    """Per endpoint its requests and the least-squares growth of its weekly requests.

    Weeks run Monday to Sunday over the whole table; weeks without requests
    count as 0.  The slope is null if there is only one week.
    """
    dated = requests.where(F.col("log_date").isNotNull() & F.col("endpoint").isNotNull())
    monday = F.trunc("log_date", "week")
    span = dated.agg(F.min(monday).alias("first"), (F.datediff(F.max(monday), F.min(monday)) / 7 + 1).cast("bigint").alias("n"))
    weeks = dated.groupBy("endpoint", monday.alias("week")).agg(F.count(F.lit(1)).alias("y")).join(F.broadcast(span))
    x = (F.datediff("week", "first") / 7).cast("bigint")
    sums = weeks.groupBy("endpoint").agg(F.sum("y").alias("hits"), F.sum(x * F.col("y")).alias("xy"), F.first("n").alias("n"))
    # With x = 0 .. n - 1 the usual quotient comes down to this; its numerator is a whole number.
    slope = F.when(F.col("n") > 1, 6 * (2 * F.col("xy") - (F.col("n") - 1) * F.col("hits")) / (F.col("n") * (F.col("n") * F.col("n") - 1)))
    return sums.select("endpoint", "hits", slope.alias("slope"))


def client_retention_cohorts(requests: DataFrame) -> DataFrame:
    """Per week of first visit and later week: how many of the clients came, and their share."""
    weeks = requests.where(F.col("log_date").isNotNull()).groupBy("client_ip").agg(F.collect_set(F.trunc("log_date", "week")).alias("weeks"))
    seen = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = seen.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("clients"))
    size = F.max("clients").over(Window.partitionBy("cohort_week"))  # all of them come in week 0
    return counts.withColumn("share", F.col("clients") / size)


def missing_log_files(lines: DataFrame) -> DataFrame:
    """Runs of days for which a server that had delivered a log file before delivered none."""
    pattern = r"^/landing/([^/]+)/(\d{4}/\d{2}/\d{2})/access\.([^/]+)\.log$"
    parts = [F.regexp_extract("source_file", pattern, i).alias(name) for i, name in ((1, "site"), (3, "node"), (2, "day"))]
    named = lines.where(F.col("source_file").rlike(pattern)).select(*parts).distinct()
    files = named.withColumn("day", F.expr("cast(try_to_timestamp(day, 'yyyy/MM/dd') as date)")).where(F.col("day").isNotNull())
    latest = files.agg(F.date_add(F.max("day"), 1).alias("end"))
    following = F.coalesce(F.lead("day").over(Window.partitionBy("site", "node").orderBy("day")), F.col("end"))
    gaps = files.join(F.broadcast(latest)).withColumn("next", following).where(F.datediff("next", "day") > 1)
    return gaps.select("site", "node", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"), (F.datediff("next", "day") - 1).alias("days"))


# Reference SQL (DuckDB, over views ``requests`` and ``log_lines``).
SLOW_GROWTH_ENDPOINTS_SQL = """
WITH r AS (SELECT endpoint, date_trunc('week', log_date) AS w FROM requests WHERE log_date IS NOT NULL AND endpoint IS NOT NULL),
weeks AS (SELECT unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS w FROM r),
x AS (SELECT w, row_number() OVER (ORDER BY w) - 1 AS x FROM weeks),
y AS (SELECT endpoint, w, count(*) AS y FROM r GROUP BY ALL),
g AS (SELECT e.endpoint, x.x, coalesce(y.y, 0) AS y
      FROM (SELECT DISTINCT endpoint FROM r) e CROSS JOIN x LEFT JOIN y ON y.endpoint = e.endpoint AND y.w = x.w)
SELECT endpoint, CAST(sum(y) AS BIGINT) AS hits,
       CASE WHEN count(*) > 1 THEN CAST(count(*) * sum(x * y) - sum(x) * sum(y) AS DOUBLE) / (count(*) * sum(x * x) - sum(x) * sum(x)) END AS slope
FROM g GROUP BY endpoint
"""
CLIENT_RETENTION_COHORTS_SQL = """
WITH v AS (SELECT DISTINCT client_ip, CAST(date_trunc('week', log_date) AS DATE) AS w FROM requests WHERE log_date IS NOT NULL),
c AS (SELECT client_ip, min(w) AS cohort_week FROM v GROUP BY 1),
n AS (SELECT cohort_week, count(*) AS n FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((v.w - c.cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS clients, count(*) / any_value(n.n) AS share
FROM v JOIN c USING (client_ip) JOIN n ON n.cohort_week = c.cohort_week GROUP BY 1, 2
"""
MISSING_LOG_FILES_SQL = r"""
WITH f AS (SELECT DISTINCT regexp_extract(source_file, '^/landing/([^/]+)/', 1) AS site, regexp_extract(source_file, '/access\.([^/]+)\.log$', 1) AS node,
             TRY_CAST(replace(regexp_extract(source_file, '/(\d{4}/\d{2}/\d{2})/', 1), '/', '-') AS DATE) AS d
           FROM log_lines WHERE regexp_matches(source_file, '^/landing/[^/]+/\d{4}/\d{2}/\d{2}/access\.[^/]+\.log$')),
days AS (SELECT site, node, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM f), INTERVAL 1 DAY)) AS DATE) AS d FROM f WHERE d IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY site, node ORDER BY d) AS INTEGER) AS run FROM days ANTI JOIN f USING (site, node, d))
SELECT site, node, min(d) AS first_day, max(d) AS last_day, CAST(count(*) AS INTEGER) AS days FROM m GROUP BY site, node, run
"""
