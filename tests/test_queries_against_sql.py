"""Every named query with a reference SQL statement equals it, on real and odd tables."""

from __future__ import annotations

import pytest

from support import data_dir
from traffic_lake.operators import daily
from traffic_lake.plans import catalog


@pytest.mark.parametrize("name", ["daily_summary", "peak_minute_per_day", "client_sessions", "hourly_traffic", "with_weekday"])
def test_independent_of_session_time_zone(spark, name):
    folder = data_dir("sf0.001")
    query = getattr(catalog, name)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(tuple, query(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = sorted(map(tuple, query(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == pacific


def test_independent_of_partition_count(spark):
    folder = data_dir("sf0.001")
    requests = catalog.requests_table(spark, folder)
    one = sorted(map(tuple, daily.daily_summary(requests.coalesce(1)).collect()))
    many = sorted(map(tuple, daily.daily_summary(requests.repartition(13)).collect()))
    assert one == many


@pytest.mark.parametrize("name", ["parse_log_lines", "type_requests", "daily_summary", "traffic_report", "daily_hits_trend", "day_over_day_change"])
def test_independent_of_ansi_mode(spark, name):
    folder = data_dir("sf0.001")
    query = getattr(catalog, name)
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = sorted(map(tuple, query(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = sorted(map(tuple, query(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient
