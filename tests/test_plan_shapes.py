"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from support import data_dir
from traffic_lake.operators import sessions
from traffic_lake.plans import catalog


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_k_is_taken_per_task(spark):
    plan = plan_of(catalog.top_clients(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<client_ip:string>" in plan


def test_status_range_reaches_the_parquet_reader(spark):
    plan = plan_of(catalog.filter_client_errors(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), GreaterThanOrEqual(status,400), LessThanOrEqual(status,499)]" in plan


def test_per_day_ranking_is_limited_before_the_shuffle(spark):
    plan = plan_of(catalog.daily_top_client(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_parsing_stays_in_the_jvm(spark):
    for query in (catalog.parse_log_lines, catalog.type_requests, catalog.daily_summary, catalog.client_sessions):
        plan = plan_of(query(spark, data_dir("sf0.001")))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_daily_summary_scans_only_needed_columns(spark):
    plan = plan_of(catalog.daily_summary(spark, data_dir("sf0.001")))
    assert "local_time" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_previous_requests_are_found_with_one_read(spark):
    requests = catalog.requests_table(spark, data_dir("sf0.001"))
    was = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = sessions.with_previous(requests, order="endpoint").select("client_ip", "__t", "__key", "__prev_t", "__prev_key")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", was)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
