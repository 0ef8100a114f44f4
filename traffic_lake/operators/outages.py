"""How long endpoints took to answer properly again after a server error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import epoch_seconds
from traffic_lake.operators.filters import is_server_error


def recovery_after_errors(requests: DataFrame) -> DataFrame:
    """For each endpoint and moment with 5xx answers: errors, the next success (status 200 to 399) and the seconds until it.

    The success must be strictly later, by whatever client; ``recovered_at`` and
    ``seconds`` are null if there is none.  Requests reduce to one row per
    endpoint and moment first.  The next success is looked up within the
    day, then among the first successes of later days, so that a busy endpoint
    spreads over as many tasks as it has days.
    """
    rows = requests.where("endpoint is not null and local_time is not null and (status between 200 and 399 or status between 500 and 599)")
    moments = rows.groupBy("endpoint", "local_time").agg(F.count_if(is_server_error()).alias("errors"), F.count_if(~is_server_error()).alias("successes"))
    moments = moments.withColumn("day", F.to_date("local_time")).withColumn("success", F.when(F.col("successes") > 0, F.col("local_time")))
    # Latest first: Spark carries a minimum forward in one pass, but works out a frame that reaches to the end anew for each row.
    later = Window.partitionBy("endpoint", "day").orderBy(F.desc("local_time")).rowsBetween(Window.unboundedPreceding, -1)
    errors = moments.withColumn("same_day", F.min("success").over(later)).where(F.col("errors") > 0)
    days = moments.groupBy("endpoint", "day").agg(F.min("success").alias("first_success"))
    later_days = Window.partitionBy("endpoint").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    next_day = days.select("endpoint", "day", F.min("first_success").over(later_days).alias("later_day"))
    found = errors.join(next_day, ["endpoint", "day"]).withColumn("recovered_at", F.coalesce("same_day", "later_day"))
    # Whole seconds, rounded down where times have fractions.
    micros = F.expr("extract(second from recovered_at) - floor(extract(second from recovered_at)) < extract(second from local_time) - floor(extract(second from local_time))")
    seconds = epoch_seconds(F.col("recovered_at")) - epoch_seconds(F.col("local_time")) - micros.cast("bigint")
    return found.select("endpoint", F.col("local_time").alias("error_time"), "errors", "recovered_at", seconds.alias("seconds"))


# Reference SQL (DuckDB, over a view ``requests``).
RECOVERY_AFTER_ERRORS_SQL = """
WITH r AS (SELECT * FROM requests WHERE endpoint IS NOT NULL AND local_time IS NOT NULL),
e AS (SELECT endpoint, local_time AS error_time, count(*) AS errors FROM r WHERE status BETWEEN 500 AND 599 GROUP BY ALL),
s AS (SELECT DISTINCT endpoint, local_time FROM r WHERE status BETWEEN 200 AND 399)
SELECT e.endpoint, error_time, errors, s.local_time AS recovered_at,
       CAST(floor(epoch(s.local_time - error_time)) AS BIGINT) AS seconds
FROM e ASOF LEFT JOIN s ON e.endpoint = s.endpoint AND e.error_time < s.local_time
"""
