"""PageRank against a brute-force power iteration; bot flags and forecasts on built rows."""

from __future__ import annotations

import collections
import datetime as dt

from traffic_lake import schemas
from traffic_lake.operators import bots, forecast, graph


def _requests(spark, rows):
    return spark.createDataFrame(
        [(c, "GET", e, "HTTP/1.1", s, 100, t, t.date() if t else None) for c, e, t, s in rows], schemas.REQUESTS
    )


def brute_force_rank(edges, nodes, d=0.85, tol=1e-12):
    out = collections.Counter()
    for (a, _), w in edges.items():
        out[a] += w
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    while True:
        dangling = sum(rank[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for (a, b), w in edges.items():
            new[b] += d * rank[a] * w / out[a]
        change = max(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if change <= tol:
            return rank


def test_pagerank_matches_brute_force(spark):
    t0 = dt.datetime(2024, 3, 1, 12)
    minute = dt.timedelta(minutes=1)
    rows = []
    # Made-up navigation: a loop, a dead end, a tie in time, a gap too long, and a repeat.
    for i, endpoint in enumerate(["/", "/a", "/b", "/", "/a", "/dead"]):
        rows.append(("c1", endpoint, t0 + i * minute, 200))
    rows += [("c2", "/b", t0, 200), ("c2", "/a", t0, 200), ("c2", "/b", t0 + 31 * minute, 200)]
    rows += [("c3", "/a", t0, 200), ("c3", "/a", t0 + minute, 200), ("c3", "/c", t0 + 30 * minute + minute, 200)]
    rows += [("c4", None, t0, 200), ("c4", "/x", None, 200), ("c5", "/alone", t0, 200)]
    frame = _requests(spark, rows)
    edges = {(r.src, r.dst): r.weight for r in graph.transition_edges(frame).collect()}
    assert edges == {("/", "/a"): 2, ("/a", "/b"): 2, ("/b", "/"): 1, ("/a", "/dead"): 1, ("/a", "/c"): 1}
    expected = brute_force_rank(edges, ["/", "/a", "/b", "/c", "/dead", "/alone"])
    got = {r.endpoint: r.rank for r in graph.endpoint_transition_rank(frame).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[v] - expected[v]) < 1e-12 for v in expected)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_rank_of_endpoints_without_moves(spark):
    # One move and one isolated endpoint: with x the rank of "/from" and "/alone", "/to" has 1.85 x.
    t0 = dt.datetime(2024, 3, 1, 12)
    frame = _requests(spark, [("c", "/from", t0, 200), ("c", "/to", t0 + dt.timedelta(minutes=1), 200), ("d", "/alone", t0, 200)])
    got = {r.endpoint: r.rank for r in graph.endpoint_transition_rank(frame).collect()}
    assert abs(got["/from"] - 1 / 3.85) < 1e-9 and abs(got["/alone"] - 1 / 3.85) < 1e-9 and abs(got["/to"] - 1.85 / 3.85) < 1e-9


def test_bursts_and_volume_are_flagged(spark):
    t0 = dt.datetime(2024, 3, 1, 12)
    rows = [("burst", "/api", t0 + dt.timedelta(seconds=i % 60), 200) for i in range(70)]
    for person in range(20):
        rows += [(f"p{person}", "/", t0 + dt.timedelta(minutes=3 * k), 200) for k in range(3)]
        rows += [(f"p{person}", "/style.css", t0 + dt.timedelta(minutes=3 * k, seconds=1), 200) for k in range(3)]
    frame = _requests(spark, rows)
    # Made-up raw lines: the person clients browse with a browser agent.
    lines = spark.createDataFrame(
        [("f", i, f'p{i} - - [01/Mar/2024:12:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "Mozilla/5.0 ExampleBrowser"')
         for i in range(20)],
        schemas.LINES,
    )
    flags = {r.client_ip: r for r in bots.bot_client_detection(frame, lines, heavy=5.0).collect()}
    assert flags["burst"].is_bot and "burst" in flags["burst"].reasons and "heavy" in flags["burst"].reasons
    assert not any(flags[f"p{i}"].is_bot for i in range(20))


def test_forecast_covers_the_next_week(spark):
    rows = []
    start = dt.datetime(2024, 1, 1)
    for day in range(28):
        for hour in (9, 10, 11):
            for k in range(day % 7 + 1):
                rows.append(("c", "/", start + dt.timedelta(days=day, hours=hour, minutes=k), 200))
    result = forecast.traffic_forecast(_requests(spark, rows)).collect()
    assert len(result) == 7 * 24
    assert min(r.forecast_hour for r in result) == dt.datetime(2024, 1, 29)
    assert all(r.expected_hits >= 0 for r in result)
    busy = {(r.weekday, r.hour): r.expected_hits for r in result}
    assert busy[("Sunday", 10)] > busy[("Monday", 10)] > 0
    assert busy[("Monday", 3)] == 0


def test_links_are_found_once(spark):
    # Made-up links; finding them is the costly part.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    links = spark.createDataFrame([("/", "/a", 2), ("/a", "/", 1), ("/", "/b", 1)], "src string, dst string, weight long")
    ranks = graph.pagerank(links.mapInPandas(counted, links.schema), spark.createDataFrame([("/",), ("/a",), ("/b",)], "endpoint string"))
    expected = brute_force_rank({("/", "/a"): 2, ("/a", "/"): 1, ("/", "/b"): 1}, ["/", "/a", "/b"])
    assert {r.endpoint: round(r["rank"], 9) for r in ranks.collect()} == {e: round(v, 9) for e, v in expected.items()}
    assert read.value == 3
