"""The log-line grammar, time parsing and path tests, line by line."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from traffic_lake.functions import is_static, line_fields, line_verdict, parse_log_time, parse_size, path_section, weekday_name

# Made-up log lines for the test: every line starts with the same client and time.
PREFIX = '1.1.1.1 - - [05/Mar/2024:23:30:00 -0800] '
CASES = [
    # rest of line, verdict, (method, endpoint, protocol, status, size)
    ('"GET /a HTTP/1.1" 200 7', None, ("GET", "/a", "HTTP/1.1", "200", "7")),
    ('"GET /a HTTP/1.1" 200 7 ', None, ("GET", "/a", "HTTP/1.1", "200", "7")),
    ('"GET /a HTTP/1.1" 304 -', None, ("GET", "/a", "HTTP/1.1", "304", "")),
    ('"GET /a HTTP/1.1" 200 7 "-" "curl/8"', None, ("GET", "/a", "HTTP/1.1", "200", "7")),
    ('"GET /a HTTP/1.1" 200 3000000000', None, ("GET", "/a", "HTTP/1.1", "200", "3000000000")),
    ('"GET /a" 200 7', None, ("GET", "/a", "", "200", "7")),
    ('"GET /a b HTTP/1.1" 200 7', None, ("GET", "/a b", "HTTP/1.1", "200", "7")),
    ('"-" 408 -', None, ("-", "", "", "408", "")),
    ('"GET HTTP/1.1" 200 7', None, ("GET", "", "HTTP/1.1", "200", "7")),
    ('"get /docs/getting started HTTP/2.0" 200 7', None, ("get", "/docs/getting started", "HTTP/2.0", "200", "7")),
    ('"GET /a HTTP/1.1" 200', "unparsed", None),
    ('"GET /a HTTP/1.1" 200 99999999999999999999', "bad_size", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [(PREFIX + rest,) for rest, _, _ in CASES]
    lines += [
        ("2001:db8::1 - - [05/Mar/2024:23:30:00 -0800] \"GET /a HTTP/1.1\" 200 7",),
        ("1.1.1.1 - - [05/Mar/2024:23:30:00 +0100] \"GET /a HTTP/1.1\" 200 7",),
        ("1.1.1.1 - - [31/Feb/2024:23:30:00 -0800] \"GET /a HTTP/1.1\" 200 7",),
        ("1.1.1.1 - - [05/Mar/2024:23:30:60 -0800] \"GET /a HTTP/1.1\" 200 7",),
        ("1.1.1.1 - - [05/mar/2024:23:30:00 -0800] \"GET /a HTTP/1.1\" 200 7",),
        ("1.1.1.1 - - [10/Mar/2024:02:30:00] \"GET /a HTTP/1.1\" 200 7",),
        ("garbage",),
        ("",),
        ("   ",),
    ]
    df = spark.createDataFrame(lines, "value string")
    fields = line_fields(F.col("value"))
    out = df.select(
        "value",
        *[c.alias(n) for n, c in fields.items()],
        line_verdict(F.col("value")).alias("verdict"),
        parse_log_time(fields["time_text"]).alias("local_time"),
    )
    return {r.value: r for r in out.collect()}


@pytest.mark.parametrize("rest,verdict,expected", CASES)
def test_request_shapes(parsed, rest, verdict, expected):
    row = parsed[PREFIX + rest]
    assert row.verdict == verdict
    if expected is not None:
        assert (row.method, row.endpoint, row.protocol, row.status_text, row.size_text) == expected
        assert row.client_ip == "1.1.1.1"
        assert row.time_text == "05/Mar/2024:23:30:00 -0800"
        assert row.local_time == dt.datetime(2024, 3, 5, 23, 30)


def test_offsets_are_dropped_never_applied(parsed):
    row = parsed["1.1.1.1 - - [05/Mar/2024:23:30:00 +0100] \"GET /a HTTP/1.1\" 200 7"]
    assert row.verdict is None and row.local_time == dt.datetime(2024, 3, 5, 23, 30)
    assert parsed["2001:db8::1 - - [05/Mar/2024:23:30:00 -0800] \"GET /a HTTP/1.1\" 200 7"].client_ip == "2001:db8::1"


def test_daylight_saving_gap_stays_wall_clock(parsed):
    row = parsed["1.1.1.1 - - [10/Mar/2024:02:30:00] \"GET /a HTTP/1.1\" 200 7"]
    assert row.local_time == dt.datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "time_text", ["31/Feb/2024:23:30:00 -0800", "05/Mar/2024:23:30:60 -0800", "05/mar/2024:23:30:00 -0800"]
)
def test_impossible_times_are_rejected(parsed, time_text):
    row = parsed[f"1.1.1.1 - - [{time_text}] \"GET /a HTTP/1.1\" 200 7"]
    assert row.verdict == "bad_time"


@pytest.mark.parametrize("line", ["garbage", "", "   "])
def test_junk_is_unparsed(parsed, line):
    row = parsed[line]
    assert row.verdict == "unparsed"
    assert (row.client_ip, row.time_text, row.status_text) == ("", "", "")


def test_time_and_size_expressions(spark):
    df = spark.createDataFrame(
        [("05/Mar/2024:23:30:00", "", 0), ("29/Feb/2024:00:00:00 +0530", "12", 12), ("2024-03-05T23:30:00", "x", None)],
        "t string, s string, expected long",
    )
    rows = df.select(parse_log_time(F.col("t")).alias("t"), parse_size(F.col("s")).alias("s"), "expected").collect()
    assert rows[0].t == dt.datetime(2024, 3, 5, 23, 30) and rows[0].s == 0
    assert rows[1].t == dt.datetime(2024, 2, 29) and rows[1].s == 12
    assert rows[2].t is None and rows[2].s is None


STATIC = ["/a.css", "/a.PNG?v=1", "/a.php?id=2", "/f.woff2", "/api/v1.10", "/index.html"]
NOT_STATIC = ["/", "/a.c", "/a.torrent", "/a.css/", "/a.html#top", "/search?q=a.pdf", "/home"]


def test_static_paths(spark):
    values = [(e,) for e in STATIC + NOT_STATIC] + [(None,)]
    rows = spark.createDataFrame(values, "e string").select("e", is_static(F.col("e")).alias("s")).collect()
    result = {r.e: r.s for r in rows}
    assert all(result[e] for e in STATIC)
    assert not any(result[e] for e in NOT_STATIC)
    assert result[None] is False


def test_sections(spark):
    values = [("/api/v1/items?id=3", "/api"), ("/", "/"), ("/cart", "/cart"), ("cart/x", ""), ("/a?b/c", "/a"), (None, None)]
    rows = spark.createDataFrame(values, "e string, expected string").select(path_section(F.col("e")).alias("s"), "expected").collect()
    assert all(r.s == r.expected for r in rows)


def test_weekday_names(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(1999, 12, 31),), (None,)], "d date")
    assert [r.w for r in df.select(weekday_name(F.col("d")).alias("w")).collect()] == ["Tuesday", "Friday", None]
