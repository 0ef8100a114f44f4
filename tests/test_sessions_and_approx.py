"""Sessions against a brute-force reference, and the error bounds of the approximations."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from support import data_dir
from traffic_lake import schemas
from traffic_lake.operators import approx, sessions
from traffic_lake.plans import catalog


def brute_force_sessions(rows, gap=1800):
    by_client = {}
    for client, time, size, endpoint in rows:
        if time is not None:
            by_client.setdefault(client, []).append((time, size, endpoint))
    result = {}
    for client, events in by_client.items():
        events.sort(key=lambda e: e[0])
        number, previous = 0, None
        for time, size, endpoint in events:
            if previous is None or (time - previous).total_seconds() > gap:
                number += 1
                result[(client, number)] = [time, time, 0, 0, set()]
            entry = result[(client, number)]
            entry[1] = time
            entry[2] += 1
            entry[3] += size
            if endpoint is not None:
                entry[4].add(endpoint)
            previous = time
    return {k: (v[0], v[1], v[2], v[3], len(v[4])) for k, v in result.items()}


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 3, 9, 22, 0)
    rows = []
    for client in ["hot", "a", "b", ""]:
        t = start
        for _ in range(400 if client == "hot" else 60):
            t += dt.timedelta(seconds=rng.choice([0, 1, 59, 600, 1799, 1800, 1801, 3600, 7200]))
            rows.append((client, t, rng.randint(0, 5), rng.choice(["/a", "/b", None])))
    rows.append(("a", None, 1, "/a"))
    frame = spark.createDataFrame(
        [(c, "GET", e, "HTTP/1.1", 200, s, t, t.date() if t else None) for c, t, s, e in rows], schemas.REQUESTS
    )
    expected = brute_force_sessions(rows)
    for slice_seconds in (60, 600, 1800):
        numbered = sessions.number_sessions(frame, slice_seconds=slice_seconds)
        grouped = numbered.groupBy("client_ip", "session_no").count().count()
        assert grouped == len(expected)
    got = {
        (r.client_ip, r.session_no): (r.session_start, r.session_end, r.hits, r.total_bytes, r.endpoints)
        for r in sessions.client_sessions(frame).collect()
    }
    assert got == expected


def test_approximations_stay_within_their_bounds(spark):
    folder = data_dir("sf0.01")
    requests = catalog.requests_table(spark, folder)
    n = requests.count()
    exact_clients = requests.select("client_ip").distinct().count()
    estimate = approx.approx_distinct_clients(requests).first().approx_unique_clients
    assert abs(estimate - exact_clients) <= 0.05 * exact_clients

    true = {r.client_ip: r["count"] for r in requests.groupBy("client_ip").count().collect()}
    tenth = sorted(true.values(), reverse=True)[9]
    top = {r.client_ip: r.est_hits for r in approx.approx_top_clients(requests).collect()}
    assert all(abs(true[c] - e) <= 0.001 * n for c, e in top.items())
    assert all(c in top for c, v in true.items() if v > tenth + 0.002 * n)
    assert all(true[c] >= tenth - 0.002 * n for c in top)

    days = {r.log_date: r for r in approx.approx_daily_unique_clients(requests).collect()}
    exact = requests.where("log_date is not null").groupBy("log_date").agg(F.count_distinct("client_ip").alias("clients"), F.count("*").alias("hits"))
    exact_days = {r.log_date: r for r in exact.collect()}
    assert set(days) == set(exact_days)
    for day, row in exact_days.items():
        assert days[day].hits == row.hits and abs(days[day].approx_unique_clients - row.clients) <= 0.05 * row.clients


def test_heavy_hitter_summary_is_bounded(spark):
    # Many distinct clients and a few heavy ones, with a tiny summary.
    rows = [(f"c{i}",) for i in range(5000)] + [("heavy",)] * 3000 + [("warm",)] * 1000
    frame = spark.createDataFrame(rows, "client_ip string").repartition(4)
    top = {r.client_ip: r.est_hits for r in approx.approx_top_clients(frame, n=2, tracked=64).collect()}
    n = len(rows)
    assert set(top) == {"heavy", "warm"}
    assert abs(top["heavy"] - 3000) <= n / 10 and abs(top["warm"] - 1000) <= n / 10


def test_percentiles_are_values_of_the_day_near_the_exact_rank(spark):
    folder = data_dir("sf0.01")
    requests = catalog.requests_table(spark, folder).where("log_date is not null")
    got = {r.log_date: r for r in approx.response_size_percentiles(requests).collect()}
    values = {}
    for r in requests.select("log_date", "bytes").collect():
        values.setdefault(r.log_date, []).append(r.bytes)
    for day, sizes in values.items():
        sizes.sort()
        n = len(sizes)
        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[day], name)
            rank = -(-int(p * n * 1000000) // 1000000)
            positions = [i + 1 for i, v in enumerate(sizes) if v == value]
            assert positions and min(abs(pos - rank) for pos in positions) <= 0.01 * n + 1
        assert got[day].hits == n
