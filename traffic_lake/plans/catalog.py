"""Named queries over a folder of tables.

Each function takes a session and a folder holding the project tables as
Parquet (``requests.parquet``, ``log_lines.parquet``, ``request_fields.parquet``,
``log_archives.parquet``) and returns a lazy DataFrame; nothing is collected.
Tables are read with their declared schemas, so only the columns a query
touches are scanned and filters reach the Parquet reader.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from traffic_lake import schemas
from traffic_lake.operators import (
    agents,
    approx,
    bots,
    daily,
    filters,
    forecast,
    graph,
    networks,
    outages,
    overall,
    parse,
    quality,
    routes,
    sessions,
    trends,
    visits,
)
from traffic_lake.plans import ingest, layers, pseudonyms, report
from traffic_lake.sources import sinks, zipped
from traffic_lake.sources.tables import read_table, shared_work_dir, table_path, write_table

ARCHIVES = schemas.ARCHIVES

# The declared schema that ``conform_schema`` applies to requests.
CONFORMED = StructType(
    [
        StructField("log_date", schemas.REQUESTS["log_date"].dataType),
        StructField("client_ip", StringType()),
        StructField("endpoint", StringType()),
        StructField("status", LongType()),
        StructField("bytes", LongType()),
    ]
)


# Reference SQL (DuckDB, over a view ``requests``) for ``conform_schema``.
CONFORM_SCHEMA_SQL = "SELECT log_date, client_ip, endpoint, CAST(status AS BIGINT) AS status, bytes FROM requests"


def requests_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "requests"), schemas.REQUESTS)


def log_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "log_lines"), schemas.LINES)


def request_fields_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "request_fields"), schemas.FIELDS)


def log_archives_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "log_archives"), ARCHIVES)


# Parsing and typing.


def parse_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line split into seven string fields ('' for lines that do not parse)."""
    return parse.parse_log_lines(log_lines_table(spark, folder))


def type_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted fields typed into requests; invalid rows left out."""
    return parse.type_requests(request_fields_table(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines that cannot become requests, with the first reason."""
    return parse.quarantine_bad_lines(log_lines_table(spark, folder))


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Requests selected, ordered and cast to (log_date, client_ip, endpoint, status bigint, bytes)."""
    return schemas.conform_schema(requests_table(spark, folder), CONFORMED)


# Row filters.


def exclude_static_assets(spark: SparkSession, folder: str) -> DataFrame:
    return filters.exclude_static_assets(requests_table(spark, folder))


def filter_client_errors(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_client_errors(requests_table(spark, folder))


def with_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return filters.with_weekday(requests_table(spark, folder))


# Per-day questions.


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_summary(requests_table(spark, folder))


def daily_unique_clients(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_unique_clients(requests_table(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_volume(requests_table(spark, folder))


def daily_client_errors(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_client_errors(requests_table(spark, folder))


def daily_top_client(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_top_client(requests_table(spark, folder))


def daily_top_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_top_endpoint(requests_table(spark, folder))


def daily_static_share(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_static_share(requests_table(spark, folder))


def daily_top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_top_endpoints(requests_table(spark, folder))


def daily_status_classes(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_status_classes(requests_table(spark, folder))


def daily_server_errors(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_server_errors(requests_table(spark, folder))


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return daily.hourly_traffic(requests_table(spark, folder))


def protocol_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily.protocol_mix_daily(requests_table(spark, folder))


def peak_minute_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return daily.peak_minute_per_day(requests_table(spark, folder))


def new_clients_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return daily.new_clients_per_day(requests_table(spark, folder))


def rolling_7day_hits(spark: SparkSession, folder: str) -> DataFrame:
    return daily.rolling_7day_hits(requests_table(spark, folder))


def day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    return daily.day_over_day_change(requests_table(spark, folder))


def daily_hits_trend(spark: SparkSession, folder: str) -> DataFrame:
    return daily.daily_hits_trend(requests_table(spark, folder))


def error_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return daily.error_anomaly_days(requests_table(spark, folder))


def error_burst_windows(spark: SparkSession, folder: str) -> DataFrame:
    return daily.error_burst_windows(requests_table(spark, folder))


# Whole-table questions.


def top_clients(spark: SparkSession, folder: str) -> DataFrame:
    return overall.top_clients(requests_table(spark, folder))


def top_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return overall.top_endpoints(requests_table(spark, folder))


def distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    return overall.distinct_clients(requests_table(spark, folder))


def distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    return overall.distinct_days(requests_table(spark, folder))


def response_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return overall.response_size_stats(requests_table(spark, folder))


def errors_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return overall.errors_by_weekday(requests_table(spark, folder))


def worst_error_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return overall.worst_error_weekday(requests_table(spark, folder))


def method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return overall.method_mix(requests_table(spark, folder))


def top_clients_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return overall.top_clients_by_bytes(requests_table(spark, folder))


def top_error_clients(spark: SparkSession, folder: str) -> DataFrame:
    return overall.top_error_clients(requests_table(spark, folder))


def not_found_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return overall.not_found_endpoints(requests_table(spark, folder))


def endpoint_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return overall.endpoint_error_rates(requests_table(spark, folder))


def top_endpoints_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    return overall.top_endpoints_by_bytes(requests_table(spark, folder))


def site_section_hits(spark: SparkSession, folder: str) -> DataFrame:
    return overall.site_section_hits(requests_table(spark, folder))


def client_error_share_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return overall.client_error_share_by_weekday(requests_table(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return overall.weekday_hour_profile(requests_table(spark, folder))


def client_activity(spark: SparkSession, folder: str) -> DataFrame:
    return overall.client_activity(requests_table(spark, folder))


def burst_clients(spark: SparkSession, folder: str) -> DataFrame:
    return overall.burst_clients(requests_table(spark, folder))


# Approximate answers.


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_clients(requests_table(spark, folder))


def approx_daily_unique_clients(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_unique_clients(requests_table(spark, folder))


def response_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.response_size_percentiles(requests_table(spark, folder))


def approx_top_clients(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_clients(requests_table(spark, folder))


# Sessions.


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.client_sessions(requests_table(spark, folder))


def daily_session_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sessions.daily_session_stats(requests_table(spark, folder))


# Navigation, automation and forecasting.


def endpoint_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of endpoints over clients' navigation from one endpoint to the next."""
    return graph.endpoint_transition_rank(requests_table(spark, folder))


def bot_client_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Per-client automation signals and a bot flag, from requests and the raw lines' user agents."""
    return bots.bot_client_detection(requests_table(spark, folder), log_lines_table(spark, folder))


def traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected requests per hour for the week after the last date."""
    return forecast.traffic_forecast(requests_table(spark, folder))


# Agents and referrers of Combined-format lines.


def user_agent_families(spark: SparkSession, folder: str) -> DataFrame:
    return agents.user_agent_families(log_lines_table(spark, folder))


def referrer_domains(spark: SparkSession, folder: str) -> DataFrame:
    return agents.referrer_domains(log_lines_table(spark, folder))


# Data quality.


def repeated_requests(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_requests(requests_table(spark, folder))


def drop_rotated_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drop_rotated_duplicates(log_lines_table(spark, folder))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_lines(log_lines_table(spark, folder))


def lines_per_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lines_per_file_audit(log_lines_table(spark, folder))


# Archives.


def scan_zipped_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every readable zip archive in the listing; unreadable archives are reported beside them."""
    return zipped.scan_and_report(log_archives_table(spark, folder), shared_work_dir(spark, "scan_zipped_logs"))


# Jobs that write tables.  Each run writes under a fresh folder below the
# session's shared checkpoint folder and returns what it stored, read back.


def traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six traffic answers as (section, position, label, value) rows."""
    return report.traffic_report(requests_table(spark, folder))


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Type the extracted fields, store requests by date and the rejects; return the stored requests."""
    root = shared_work_dir(spark, "load_requests")
    return layers.load_requests(spark, request_fields_table(spark, folder), f"{root}/requests", f"{root}/rejects")


def load_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily summary of the requests, partitioned by date; return it as stored."""
    root = shared_work_dir(spark, "load_daily")
    return layers.load_daily(spark, requests_table(spark, folder), f"{root}/daily")


def run_log_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines to the fields, requests and daily tables; return the stored daily table."""
    return layers.run_log_layers(log_lines_table(spark, folder), shared_work_dir(spark, "run_log_layers"))


def report_from_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines through all stored layers to the traffic report."""
    return layers.report_from_raw_lines(log_lines_table(spark, folder), shared_work_dir(spark, "report_from_raw_lines"))


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store requests partitioned by date and report each partition folder with its rows."""
    path = shared_work_dir(spark, "write_partitioned")
    write_table(requests_table(spark, folder), path, mode="overwrite", partition_by="log_date")
    return sinks.partition_counts(spark, path, "log_date", schemas.REQUESTS)


def write_save_modes(spark: SparkSession, folder: str) -> DataFrame:
    """The four save modes in a fixed sequence on one target, with outcome and rows after each step."""
    path = shared_work_dir(spark, "write_save_modes")
    modes = ["error", "ERROR", "ignore", "append", "Overwrite", "errorifexists"]
    return sinks.save_mode_sequence(requests_table(spark, folder), path, modes)


def write_other_format(spark: SparkSession, folder: str) -> DataFrame:
    """Requests written as CSV, JSON and ORC, each checked to read back to the same rows."""
    return sinks.format_round_trips(requests_table(spark, folder), shared_work_dir(spark, "write_other_format"))


def ingest_zipped_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Zip archives to stored requests keyed by archive, member and line; bad input set aside."""
    return ingest.ingest_zipped_logs(log_archives_table(spark, folder), shared_work_dir(spark, "ingest_zipped_logs"))


def slow_growth_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return trends.slow_growth_endpoints(requests_table(spark, folder))


def client_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return trends.client_retention_cohorts(requests_table(spark, folder))


def missing_log_files(spark: SparkSession, folder: str) -> DataFrame:
    return trends.missing_log_files(log_lines_table(spark, folder))


# Visits, routes, outages and networks.


def entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    return visits.entry_exit_pages(requests_table(spark, folder))


def frequent_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    return visits.frequent_page_paths(requests_table(spark, folder))


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return visits.concurrent_sessions(requests_table(spark, folder))


def recovery_after_errors(spark: SparkSession, folder: str) -> DataFrame:
    return outages.recovery_after_errors(requests_table(spark, folder))


def busy_networks(spark: SparkSession, folder: str) -> DataFrame:
    return networks.busy_networks(requests_table(spark, folder))


def endpoint_templates(spark: SparkSession, folder: str) -> DataFrame:
    return routes.endpoint_templates(requests_table(spark, folder))


def pseudonymise_requests(spark: SparkSession, folder: str) -> DataFrame:
    """A stored copy of requests with pseudonyms for the client addresses.

    The session setting ``traffic_lake.pseudonym.key`` holds the secret key.  Without it a
    new random key is used, so that the pseudonyms match those of no other run.
    """
    key = spark.conf.get("traffic_lake.pseudonym.key", None) or secrets.token_hex(16)
    return pseudonyms.pseudonymise_requests(requests_table(spark, folder), key, shared_work_dir(spark, "pseudonymise_requests"))
