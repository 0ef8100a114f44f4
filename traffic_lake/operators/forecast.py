"""Hourly traffic forecast for the week after the data ends.

Seasonal profile times trend: the expected requests in an hour are the
average requests of that (weekday, hour) over the days of that weekday with
traffic, scaled by the least-squares daily trend at the forecast day
relative to the trend's mean over the observed days.  Everything is a small
aggregate of per-hour counts; the forecast hours are generated from the
last observed date inside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traffic_lake.functions.calendar import weekday_name
from traffic_lake.operators.overall import weekday_hour_profile


def traffic_forecast(requests: DataFrame, days_ahead: int = 7) -> DataFrame:
    """One row per hour of the ``days_ahead`` days after the last date: forecast_hour, weekday, hour, expected_hits."""
    profile = weekday_hour_profile(requests).select("weekday", "hour", "avg_hits")
    per_day = requests.where(F.col("log_date").isNotNull()).groupBy("log_date").agg(F.count(F.lit(1)).alias("y"))
    origin = F.lit("1970-01-01").cast("date")
    fit = per_day.select(F.datediff("log_date", origin).cast("double").alias("x"), F.col("y").cast("double").alias("y")).agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("x").alias("mean_x"),
        F.max("x").alias("last_x"),
    )
    hours = fit.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("ahead"),
    ).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
    )
    day = F.date_add(origin, (F.col("last_x") + F.col("ahead")).cast("int"))
    trend_at = F.col("intercept") + F.col("slope") * (F.col("last_x") + F.col("ahead"))
    trend_mean = F.col("intercept") + F.col("slope") * F.col("mean_x")
    scale = F.when(F.col("slope").isNull() | (trend_mean <= 0), F.lit(1.0)).otherwise(F.greatest(trend_at, F.lit(0.0)) / trend_mean)
    slots = hours.select(
        F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.col("hour"), F.lit(0), F.lit(0)).alias("forecast_hour"),
        weekday_name(day).alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        scale.alias("scale"),
    )
    joined = slots.join(profile, ["weekday", "hour"], "left")
    return joined.select(
        "forecast_hour", "weekday", "hour", (F.coalesce(F.col("avg_hits"), F.lit(0.0)) * F.col("scale")).alias("expected_hits")
    )
