"""Small hand-built cases for the edge rules of parsing, summaries and questions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from traffic_lake import schemas
from traffic_lake.operators import agents, daily, filters, overall, parse
from traffic_lake.plans.report import traffic_report

D = dt.date
T = dt.datetime


def requests_df(spark, rows):
    return spark.createDataFrame(rows, schemas.REQUESTS)


def test_request_with_blanks_query_and_agent_keeps_its_parts(spark):
    # A made-up Combined-format line near midnight: the offset must not move it to another day.
    line = '2001:db8::5 - ops [29/Feb/2024:23:59:58 +0530] "PUT /files/my report.txt?v=2 HTTP/2.0" 507 - "-" "tool/1"'
    lines = spark.createDataFrame([("node.log", 9, line), ("node.log", 10, line.replace("29/Feb", "30/Feb"))], schemas.LINES)
    fields = {r.line_no: r for r in parse.parse_log_lines(lines).collect()}
    assert (fields[9].endpoint, fields[9].protocol, fields[9].size_text) == ("/files/my report.txt?v=2", "HTTP/2.0", "")
    assert fields[10].client_ip == fields[10].endpoint == ""
    requests, rejects = parse.lines_to_requests(lines)
    row = requests.first()
    assert (row.method, row.status, row.bytes, row.local_time, row.log_date) == ("PUT", 507, 0, T(2024, 2, 29, 23, 59, 58), D(2024, 2, 29))
    assert [r.reason for r in rejects.collect()] == ["bad_time"]


def test_summary_of_two_days_keeps_them_apart(spark):
    rows = [("c", "GET", "/feed", "HTTP/1.1", 500, size, T(2024, 3, 30, 6), D(2024, 3, 30)) for size in (7, 0, 4)]
    rows += [("d", "GET", None, "HTTP/1.1", 410, 9, T(2024, 3, 31, 6), D(2024, 3, 31)), ("c", "GET", "/z", "HTTP/1.1", None, 2, T(2024, 3, 31, 7), D(2024, 3, 31))]
    first, second = daily.daily_summary(requests_df(spark, rows)).orderBy("log_date").collect()
    assert (first.hits, first.client_errors, first.total_bytes, first.avg_bytes, first.unique_clients) == (3, 0, 11, 3, 1)
    assert (second.hits, second.client_errors, second.top_client, second.top_endpoint, second.min_bytes) == (2, 1, "c", "/z", 2)


def test_ties_go_to_the_smaller_key_as_a_string(spark):
    day = D(2024, 3, 5)
    rows = [(ip, "GET", "/a", "HTTP/1.1", 200, 1, T(2024, 3, 5, 1), day) for ip in ("10.0.0.7", "10.0.0.12")]
    assert daily.daily_top_client(requests_df(spark, rows)).first().top_client == "10.0.0.12"
    assert [r.client_ip for r in overall.top_clients(requests_df(spark, rows)).collect()] == ["10.0.0.12", "10.0.0.7"]


def test_average_of_daily_floor_means_and_per_request_mean(spark):
    rows = [
        ("a", "GET", "/", "HTTP/1.1", 200, 1, T(2024, 1, 1, 1), D(2024, 1, 1)),
        ("a", "GET", "/", "HTTP/1.1", 200, 2, T(2024, 1, 1, 2), D(2024, 1, 1)),
        ("a", "GET", "/", "HTTP/1.1", 200, 10, T(2024, 1, 2, 1), D(2024, 1, 2)),
    ]
    row = overall.response_size_stats(requests_df(spark, rows)).first()
    assert (row.total_bytes, row.max_bytes, row.min_bytes) == (13, 10, 1)
    assert row.mean_daily_avg_bytes == 5.5 and abs(row.mean_bytes - 13 / 3) < 1e-12


def test_client_error_range(spark):
    rows = [("a", "GET", "/", "HTTP/1.1", s, 1, T(2024, 1, 1), D(2024, 1, 1)) for s in (399, 400, 499, 500, None)]
    assert sorted(r.status for r in filters.filter_client_errors(requests_df(spark, rows)).collect()) == [400, 499]


def test_no_client_errors_means_no_worst_weekday_and_zero_counts(spark):
    rows = [("a", "GET", "/", "HTTP/1.1", 200, 1, T(2024, 4, 17), D(2024, 4, 17))]
    df = requests_df(spark, rows)
    assert overall.worst_error_weekday(df).count() == 0
    assert daily.daily_summary(df).first().client_errors == 0
    sections = {r.section for r in traffic_report(df).collect()}
    assert "worst_error_weekday" not in sections


def test_worst_weekday_sums_weeks_and_breaks_ties(spark):
    # Thursdays of two weeks together beat the single worst day, a Saturday.
    counts = {D(2024, 2, 1): 3, D(2024, 2, 8): 4, D(2024, 2, 10): 5}
    rows = [("a", "GET", "/", "HTTP/1.1", 429, 1, T(d.year, d.month, d.day), d) for d, n in counts.items() for _ in range(n)]
    row = overall.worst_error_weekday(requests_df(spark, rows)).first()
    assert (row.weekday, row.client_errors) == ("Thursday", 7)


def test_top_endpoints_judge_the_path_not_the_query(spark):
    targets = ["/img/logo.svg?size=2"] * 5 + ["/report?file=a.css"] * 2 + ["/Report"]
    rows = [("a", "GET", e, "HTTP/1.1", 200, 1, T(2024, 1, 1), D(2024, 1, 1)) for e in targets]
    result = [(r.endpoint, r.hits) for r in overall.top_endpoints(requests_df(spark, rows)).collect()]
    assert result == [("/report?file=a.css", 2), ("/Report", 1)]


def test_empty_input(spark):
    df = requests_df(spark, [])
    assert overall.distinct_clients(df).first().unique_clients == 0
    assert overall.distinct_days(df).first().unique_days == 0
    assert tuple(overall.response_size_stats(df).first()) == (None, None, None, None, None)
    assert daily.daily_summary(df).count() == 0


def test_conform_schema_fails_on_a_missing_column(spark):
    df = requests_df(spark, []).drop("bytes")
    try:
        schemas.conform_schema(df, schemas.REQUESTS)
    except ValueError as error:
        assert "bytes" in str(error)
    else:
        raise AssertionError("a missing declared column must be an error")


def test_conform_schema_orders_and_widens(spark):
    rows = [("a", "GET", "/", "HTTP/1.1", 200, 1, T(2024, 1, 1), D(2024, 1, 1))]
    target = schemas.StructType([schemas.StructField("status", schemas.LongType()), schemas.StructField("client_ip", schemas.StringType())])
    out = schemas.conform_schema(requests_df(spark, rows), target)
    assert out.columns == ["status", "client_ip"] and out.schema["status"].dataType == schemas.LongType()
    assert tuple(out.first()) == (200, "a")


def test_rejected_fields_keep_their_reason(spark):
    # Made-up extracted fields, one valid and three invalid rows.
    rows = [
        ("a", "05/Mar/2024:23:30:00 -0800", "GET", "/", "HTTP/1.1", "200", ""),
        ("a", "2024-03-05T23:30:00", "GET", "/", "HTTP/1.1", "200", "1"),
        ("a", "05/Mar/2024:23:30:00", "GET", "/", "HTTP/1.1", "", "1"),
        ("a", "05/Mar/2024:23:30:00", "GET", "/", "HTTP/1.1", "200", "99999999999999999999"),
    ]
    fields = spark.createDataFrame(rows, schemas.FIELDS)
    requests, rejects = parse.split_typed_requests(fields)
    assert requests.count() == 1 and requests.first().bytes == 0
    assert sorted(r.reason for r in rejects.collect()) == ["bad_size", "bad_status", "bad_time"]
    assert requests.count() + rejects.count() == fields.count()


def test_with_weekday_keeps_rows_and_nulls(spark):
    rows = [("a", "GET", "/", "HTTP/1.1", 200, 1, T(2023, 12, 31), D(2023, 12, 31)), ("a", "GET", "/", "HTTP/1.1", 200, 1, None, None)]
    out = filters.with_weekday(requests_df(spark, rows)).orderBy(F.col("log_date").asc_nulls_last()).collect()
    assert [r.weekday for r in out] == ["Sunday", None]


def test_questions_from_a_narrow_daily_table(spark):
    # A made-up daily table whose date is a timestamp: five days, a Friday twice.
    days = [(T(2024, 5, 3), 9, 6), (T(2024, 5, 4), 9, 8), (T(2024, 5, 6), 9, 0), (T(2024, 5, 10), 9, 5), (T(2024, 5, 12), 9, 1)]
    frame = spark.createDataFrame(days, "log_date timestamp, bytes long, client_errors long")
    assert overall.distinct_days_from_daily(frame).first().unique_days == 5
    row = overall.worst_error_weekday_from_daily(frame).first()
    assert (row.weekday, row.client_errors) == ("Friday", 11)


def test_size_figures_from_daily_volumes(spark):
    days = spark.createDataFrame([(50, 41, 2, 12), (7, 7, 7, 7)], "total_bytes long, max_bytes long, min_bytes long, avg_bytes long")
    assert tuple(overall.response_size_stats_from_daily(days).first()) == (57, 41, 2, 9.5)


def test_daily_table_answers_equal_request_answers(spark):
    from support import data_dir
    from traffic_lake.plans import catalog

    requests = catalog.requests_table(spark, data_dir("sf0.001"))
    days = daily.daily_summary(requests)
    assert overall.worst_error_weekday_from_daily(days).collect() == overall.worst_error_weekday(requests).collect()
    assert tuple(overall.response_size_stats_from_daily(days).first()) == tuple(overall.response_size_stats(requests).first())


def test_agents_and_referrers_with_escaped_quotes(spark):
    # Made-up Combined-format lines.
    start = '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET / HTTP/1.1" 200 7 '
    tails = [r'"-" "Reader\"s Choice/2.0 \\"', r'"https://a.example/?q=\"x\"" "Reader\"s/1"', '"-" "' + "a" * 20000 + r'\"' * 20000 + '"', r'"-" "cut\"']
    lines = spark.createDataFrame([("/f.log", n, start + tail) for n, tail in enumerate(tails)], schemas.LINES)
    assert sorted(r.agent[:10] for r in agents.combined_tails(lines).collect()) == ['Reader\\"s ', 'Reader\\"s/', "a" * 10]
    assert {r.referrer_domain: r.requests for r in agents.referrer_domains(lines).collect()} == {"(direct)": 2, "a.example": 1}


def test_sizes_stay_as_written(spark):
    size = "1234567890123456789012345"
    line = f'10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /a b HTTP/1.1" 200 {size}'
    lines = spark.createDataFrame([("/f.log", 1, line), ("/f.log", 2, "05/Mar/2024:10:00:00\n200\n5\nc\nGET /")], schemas.LINES)
    first, second = parse.parse_log_lines(lines).orderBy("line_no").collect()
    assert tuple(first)[2:] == ("10.0.0.1", "05/Mar/2024:10:00:00 +0000", "GET", "/a b", "HTTP/1.1", "200", size)
    assert set(tuple(second)[2:]) == {""}
    assert [r.reason for r in parse.quarantine_bad_lines(lines).orderBy("line_no").collect()] == ["bad_size", "unparsed"]


def test_lines_are_parsed_once_for_requests_and_rejects(spark):
    lines, stored = spark.createDataFrame([("/f.log", 1, "x")], schemas.LINES), []
    parse.lines_to_requests(lines, store=lambda tagged: stored.append(tagged) or tagged)
    plan = stored[0]._jdf.queryExecution().optimizedPlan().toString()
    requests, _ = parse.lines_to_requests(lines)
    filtered = requests._jdf.queryExecution().optimizedPlan().toString()
    below = filtered[filtered.index("Generate"):]
    assert "Filter" not in below and len(stored) == 1 and "Generate" in plan
