"""Visits, routes, outages and address ranges against reference SQL and brute force."""

from __future__ import annotations

import ipaddress
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, normalise
from traffic_lake import schemas
from traffic_lake.functions.addresses import with_address_digits
from traffic_lake.operators import networks, outages, routes, visits
from traffic_lake.plans import catalog

CASES = {
    "entry_exit_pages": (catalog.entry_exit_pages, visits.ENTRY_EXIT_PAGES_SQL),
    "concurrent_sessions": (catalog.concurrent_sessions, visits.CONCURRENT_SESSIONS_SQL),
    "recovery_after_errors": (catalog.recovery_after_errors, outages.RECOVERY_AFTER_ERRORS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    assert assert_same_rows(query(spark, data_dir(scale)), data_dir(scale), sql) > 0


def rows(spark, *requests):
    """Made-up requests from (client, endpoint, seconds after noon, status)."""
    noon = datetime(2024, 3, 1, 12)
    made = [(c, "GET", e, "HTTP/1.1", s, 1, noon + timedelta(seconds=t), (noon + timedelta(seconds=t)).date()) for c, e, t, s in requests]
    return spark.createDataFrame(made, schemas.REQUESTS).repartition(3)


def test_next_success_is_strictly_later(spark):
    got = outages.recovery_after_errors(
        rows(spark, ("a", "/x", 0, 500), ("b", "/x", 0, 200), ("b", "/x", 0.5, 503), ("b", "/x", 0.5, 503), ("c", "/x", 200_000, 304), ("c", "/y", 5, 500), ("c", "/y", 9, 404))
    )
    assert sorted((r.endpoint, r.errors, r.seconds) for r in got.collect() if r.seconds is not None) == [("/x", 1, 200_000), ("/x", 2, 199_999)]
    assert [(r.endpoint, r.recovered_at) for r in got.where("seconds is null").collect()] == [("/y", None)]


def test_a_busy_endpoint_takes_one_pass(spark):
    # Made-up requests: an error at every one of 80,000 moments of a day, and one success at its end.
    moments = spark.range(80_001).selectExpr(
        "'/x' as endpoint", "timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) as local_time", "if(id = 80000, 200, 500) as status"
    )
    found = outages.recovery_after_errors(moments)
    assert found.selectExpr("count(*)", "min(seconds)", "max(seconds)", "sum(seconds)").first() == (80_000, 1, 80_000, 80_000 * 80_001 // 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$" in plan and "unboundedfollowing$" not in plan


def test_sessions_are_open_at_their_last_request(spark):
    late = 12 * 3600 - 10
    got = visits.concurrent_sessions(
        rows(spark, ("a", "/", 0, 200), ("a", "/", 60, 200), ("b", "/", 60, 200), ("c", "/", 61, 200), ("a", "/", late, 200), ("a", "/", late + 20, 200), ("b", "/", late + 15, 200))
    )
    found = {str(r.log_date): (r.peak_sessions, str(r.peak_time)) for r in got.collect()}
    assert found == {"2024-03-01": (2, "2024-03-01 12:01:00"), "2024-03-02": (2, "2024-03-02 00:00:05")}


def paths_by_hand(requests, least_share):
    timelines = defaultdict(set)
    for r in requests:
        if r.local_time is not None:
            timelines[r.client_ip].add((r.local_time, r.endpoint))
    walks = []
    for moments in timelines.values():
        last = None
        for time, page in sorted(moments, key=lambda m: (m[0], m[1].encode())):
            if last is None or time - last > timedelta(minutes=30):
                walks.append([])
            if not walks[-1] or walks[-1][-1] != page:
                walks[-1].append(page)
            last = time
    walks = [walk for walk in walks if len(walk) > 1]
    found, length = {}, 2
    while True:
        held = Counter(path for walk in walks for path in {tuple(walk[i : i + length]) for i in range(len(walk) - length + 1)})
        frequent = {path: n for path, n in held.items() if n >= least_share * len(walks)}
        if not frequent:
            return sorted((list(path), len(path), n, round(n / len(walks), 6)) for path, n in found.items())
        found |= frequent
        length += 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frequent_paths_equal_brute_force(spark, scale):
    requests = catalog.exclude_static_assets(spark, data_dir(scale))
    got = sorted((r.path, r.pages, r.visits, round(r.share, 6)) for r in catalog.frequent_page_paths(spark, data_dir(scale)).collect())
    assert got == paths_by_hand(requests.select("client_ip", "local_time", "endpoint").collect(), 0.005) and got


def test_long_paths_are_found_whole(spark):
    tour = [("abcdabce"[i], i) for i in range(8)]
    visitors = [(f"c{n}", f"/{page}", 1000 * i, 200) for n in range(3) for page, i in tour]
    others = [(f"d{n}", f"/{n}{k}", k, 200) for n in range(3) for k in range(2)]
    requests = rows(spark, *visitors, *visitors, *others, ("e", "/only", 0, 200), ("e", "/a.css", 1, 200))
    got = {"".join(p[1:] for p in r.path): (r.pages, r.visits, r.share) for r in visits.frequent_page_paths(requests, 0.4).collect()}
    wanted = {"abcdabce"[i:j] for i in range(8) for j in range(i + 2, 9)}
    assert got == {path: (len(path), 3, 0.5) for path in wanted}
    assert visits.frequent_page_paths(requests.limit(0)).count() == 0


def test_pages_are_numbered_with_the_page_before(spark):
    # Made-up requests: copies, a repeated page, a visit of one page, and rows without a client, a page or a time.
    walk = [("a", "/x", 0, 200), ("a", "/x", 0, 200), ("a", "/x", 5, 200), ("a", "/y", 700, 200), ("a", "/only", 9000, 200), ("a", "/y", 20_000, 200), ("a", "/x", 20_001, 200)]
    requests = rows(spark, *walk, ("b", "/only", 0, 200), (None, "/x", 0, 200), (None, "/y", 1, 200), ("a", None, 3, 200))
    requests = requests.unionByName(requests.withColumn("local_time", F.lit(None).cast("timestamp_ntz")))
    got = sorted(tuple(r) for r in visits.numbered_pages(requests).select("client_ip", "visit", "place", "previous", "page").collect())
    assert got == [("a", 1, 2, "/x", "/y"), ("a", 3, 5, "/y", "/x")]
    paths = visits.frequent_page_paths(requests, 0.5)
    assert sorted((r.path, r.pages, r.visits, r.share) for r in paths.collect()) == [(["/x", "/y"], 2, 1, 0.5), (["/y", "/x"], 2, 1, 0.5)]


SPELLINGS = [
    "1.2.3.4", "01.2.3.4", "1.2.3", "256.1.1.1", "1.2.3.4 ", "::", "::1", "1::", "2001:DB8::8", "2001:db8:0:0::8", "2001:0db8:0:0:0:0:0:8", "1:2:3:4:5:6:7:8",
    "1:2:3:4:5:6:7", "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7:8::", "::ffff:1.2.3.4", "::1.2.3", "1:2:3:4:5:6:1.2.3.4", "1:2:3:4:5:6:7:1.2.3.4", ":::", "1::2::3", ":1::2",
    "1:::2", "12345::", "g::", "", "host.example", "::1\n", "1.2.3.4\n", "1:2:3:4:5:6:7:", ":2:3:4:5:6:7:8", "0:0:1::", "::01.2.3.4",
]


def test_addresses_in_any_spelling(spark):
    def by_hand(text):
        try:
            return ipaddress.ip_address(text).packed.hex()
        except ValueError:
            return None

    frame = with_address_digits(spark.createDataFrame([(s,) for s in SPELLINGS], "client string"), "client")
    assert {r.client: r.digits for r in frame.collect()} == {s: by_hand(s) for s in SPELLINGS}


def networks_by_hand(clients, least=0.01):
    packed = [ipaddress.ip_address(c) for c in clients if by_address(c)]
    explained, found = set(), []
    for bits4, bits6 in ((32, 128), (24, 64), (16, 48), (8, 32)):
        held = defaultdict(list)
        for i, address in enumerate(packed):
            held[ipaddress.ip_network((address, bits4 if address.version == 4 else bits6), strict=False)].append(i)
        for network, members in held.items():
            own = [i for i in members if i not in explained]
            if len(own) >= least * len(packed):
                found.append((str(network), len(members), len(own), len({packed[i] for i in members})))
                explained.update(members)
    return sorted(found)


def by_address(text):
    try:
        return ipaddress.ip_address(text)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_busy_networks_equal_brute_force(spark, scale):
    clients = [r.client_ip for r in catalog.requests_table(spark, data_dir(scale)).select("client_ip").collect()]
    got = sorted(map(tuple, catalog.busy_networks(spark, data_dir(scale)).collect()))
    assert got == networks_by_hand(clients) and got


def test_networks_are_written_short(spark):
    clients = ["2001:DB8:0:0:1::", "1:0:0:2:0:0:0:3", "0:1:0:1:0:1:0:1", "::5:6", "10.0.0.7"]
    got = {r.network for r in networks.busy_networks(rows(spark, *[(c, "/", 0, 200) for c in clients])).collect()}
    assert got == {"2001:db8:0:0:1::/128", "1:0:0:2::3/128", "0:1:0:1:0:1:0:1/128", "::5:6/128", "10.0.0.7/32"}
    assert networks.busy_networks(rows(spark, ("host.example", "/", 0, 200))).count() == 0


def templates_by_hand(requests):
    paths = Counter()
    errors = Counter()
    for endpoint, status in requests:
        if endpoint is not None:
            path = endpoint.split("?", 1)[0]
            paths[path] += 1
            errors[path] += status is not None and 500 <= status <= 599
    done = {path: () for path in paths}
    for level in range(max((p.count("/") for p in paths), default=-1) + 1):
        places = defaultdict(Counter)
        for path, before in done.items():
            parts = path.split("/")
            if len(parts) > level:
                places[before][parts[level]] += paths[path]
        for path, before in list(done.items()):
            parts = path.split("/")
            if len(parts) > level:
                part, place = parts[level], places[before]
                varies = (part.isascii() and part.isdigit()) or (len(place) > 50 and place[part] * 100 < sum(place.values()))
                done[path] = (*before, "{}" if varies else part)
    out = defaultdict(lambda: [0, 0, 0])
    for path, template in done.items():
        for i, n in enumerate((1, paths[path], errors[path])):
            out["/".join(template)][i] += n
    return sorted((template, *figures) for template, figures in out.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_templates_equal_brute_force(spark, scale):
    requests = [(r.endpoint, r.status) for r in catalog.requests_table(spark, data_dir(scale)).select("endpoint", "status").collect()]
    assert normalise(map(tuple, catalog.endpoint_templates(spark, data_dir(scale)).collect())) == normalise(templates_by_hand(requests))


def test_varying_segments_below_each_other(spark):
    made = [(f"/user/u{i}x/item/{'abc'[i % 3]}{i % 200}/{i}?q={i}", 200 if i % 5 else 500) for i in range(400)]
    made += [("/user/me/item", 200)] * 30 + [("/a/7/b", 200), ("", 200), ("*", 404), ("/user", None)]
    got = routes.endpoint_templates(rows(spark, *[("c", e, 0, s) for e, s in made]))
    assert sorted(map(tuple, got.collect())) == templates_by_hand(made)
    assert ("/user/{}/item/{}/{}", 400, 400, 80) in set(map(tuple, got.collect()))
    assert routes.endpoint_templates(rows(spark, ("c", "/", 0, 200)).limit(0)).count() == 0
