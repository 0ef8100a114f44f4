"""Properties of the grammar: render-then-parse is the identity, and every line is accepted or rejected once."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from traffic_lake import schemas
from traffic_lake.operators.parse import lines_to_requests, parse_log_lines

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

token = st.text(st.characters(blacklist_characters=' \t\n\x0b\x0c\r"', blacklist_categories=("Cs",)), min_size=1, max_size=12)
endpoint_text = st.text(st.characters(blacklist_characters='\n\r"', blacklist_categories=("Cs",)), max_size=30)
protocol = st.sampled_from(["", "HTTP/1.0", "HTTP/1.1", "HTTP/2.0", "HTTP/3"])
moment = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2090, 12, 31)).map(lambda t: t.replace(microsecond=0))
offset = st.sampled_from(["", " -0800", " +0000", " +0530", " -0300"])
size = st.one_of(st.just("-"), st.integers(0, 2**63 - 1).map(str))
tail = st.sampled_from(["", ' "-" "-"', ' "https://x.example/a b" "Mozilla/5.0 (X11)"', " trailing"])

request_parts = st.tuples(token, token, moment, offset, token, endpoint_text, protocol, st.integers(100, 999), size, tail)


def _valid(parts) -> bool:
    _, _, _, _, _, endpoint, proto, _, _, _ = parts
    if proto == "" and endpoint.split(" ")[-1].startswith("HTTP/"):
        return False  # the last token would read as the protocol
    return True


def _render(parts) -> str:
    client, user, when, off, method, endpoint, proto, status, size_text, rest = parts
    time_text = f"{when.day:02d}/{MONTHS[when.month - 1]}/{when.year:04d}:{when:%H:%M:%S}{off}"
    if endpoint:
        request = f"{method} {endpoint}" + (f" {proto}" if proto else "")
    else:
        request = method + (f" {proto}" if proto else "")
    return f'{client} - {user} [{time_text}] "{request}" {status} {size_text}{rest}'


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(request_parts.filter(_valid), min_size=40, max_size=40))
def test_render_then_parse_is_the_identity(spark, batch):
    lines = [("f", i, _render(parts)) for i, parts in enumerate(batch)]
    rows = {r.line_no: r for r in parse_log_lines(spark.createDataFrame(lines, schemas.LINES)).collect()}
    typed = {r.line_no: r for r in lines_to_requests(spark.createDataFrame(lines, schemas.LINES))[0].collect()}
    for i, parts in enumerate(batch):
        client, _, when, off, method, endpoint, proto, status, size_text, _ = parts
        row = rows[i]
        assert (row.client_ip, row.method, row.endpoint, row.protocol) == (client, method, endpoint, proto), lines[i]
        assert row.status_text == str(status) and row.size_text == ("" if size_text == "-" else size_text)
        assert typed[i].local_time == when and typed[i].log_date == when.date()
        assert typed[i].bytes == (0 if size_text == "-" else int(size_text))


junk = st.text(max_size=60)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.one_of(junk, request_parts.filter(_valid).map(_render)), min_size=30, max_size=30))
def test_every_line_is_accepted_or_rejected_once(spark, values):
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], schemas.LINES)
    requests, rejects = lines_to_requests(lines)
    accepted = {r.line_no for r in requests.select("line_no").collect()}
    rejected = {r.line_no for r in rejects.select("line_no").collect()}
    assert accepted.isdisjoint(rejected) and accepted | rejected == set(range(len(values)))
