"""Hotspots and crashes against plain versions that compare everything. All tickets are made up."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from curbside.operators.components import connected_components
from curbside.plans.safety import accident_crashes, accident_hotspots, shared_cells
from curbside.sinks.storage import StagedSteps, path_exists
from tests.compare import estimated_bytes

SCHEMA = (
    "ticket_id bigint, accident boolean, latitude double, longitude double, location string, issue_date date, "
    "issue_time int, issuing_agency_code string"
)
NAN = float("nan")


def groups(nodes, linked):
    """The smallest member of each node's group, by linking all pairs."""
    of = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b) and of[a] != of[b]:
                low, high = sorted((of[a], of[b]))
                of = {n: low if g == high else g for n, g in of.items()}
    return of


@pytest.mark.parametrize("kind", ["bigint", "struct<x: int, y: int>"])
def test_components_of_chains_stars_and_pairs(spark, kind):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1080)] + [(999 + 1000, i) for i in range(1080, 1100)]
    mixed = [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    edges = chain + star + mixed + [(7, 7), (60, 59)]
    name = (lambda n: n) if kind == "bigint" else (lambda n: (n // 100, n % 100))
    found = connected_components(spark.createDataFrame([(name(a), name(b)) for a, b in edges], f"a {kind}, b {kind}"))
    pairs = {frozenset(e) for e in edges}
    want = groups({n for a, b in edges if a != b for n in (a, b)}, lambda a, b: frozenset((a, b)) in pairs)
    assert sorted((r.node, r.component) for r in found.collect()) == sorted((name(n), name(g)) for n, g in want.items())


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(60)], "a bigint, b bigint"))
    assert estimated_bytes(found) < 1 << 40


def test_only_the_last_step_stays(spark):
    steps, paths = StagedSteps("test"), []
    df = spark.range(5)
    for _ in range(3):
        df = steps.write(df.selectExpr("id + 1 AS id"))
        paths.append(steps.path)
    assert sorted(r.id for r in df.collect()) == [3, 4, 5, 6, 7]
    assert [path_exists(spark, p) for p in paths] == [False, False, True]
    assert steps.write(df.where("false")).collect() == []


def test_hotspots_join_touching_cells(spark):
    rng = random.Random(2)
    rows = [(38.901, -77.0417), (38.901, -77.0417), (0.0, 0.0), (NAN, 1.0), (None, 1.0), (float("inf"), 1.0), (1.0, NAN)]
    rows += [(39 + i / 1000, -77 - i / 1000) for i in range(40) for _ in range(2)]  # a long diagonal chain
    rows += [(rng.uniform(-0.01, 0.01), rng.uniform(-0.01, 0.01)) for _ in range(600)]
    tickets = [(i, i % 11 > 0, lat, lon, rng.choice("ABC") if i % 5 else None, None, None, None) for i, (lat, lon) in enumerate(rows)]
    cells = {}
    for _, accident, lat, lon, place, *_ in tickets:
        if accident and lat is not None and math.isfinite(lat) and math.isfinite(lon):
            key = tuple(math.floor(Decimal(repr(v)) * 1000) for v in (lat, lon))
            cells.setdefault(key, []).append(place)
    hot = {c for c, places in cells.items() if len(places) * len(cells) >= sum(map(len, cells.values()))}
    area = groups(hot, lambda a, b: max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1)
    want = []
    for root in set(area.values()):
        own = [c for c in hot if area[c] == root]
        places = [p for c in own for p in cells[c]]
        want.append((*root, len(own), len(places), len({p for p in places if p})))
    df = spark.createDataFrame(tickets, SCHEMA)
    assert sorted(map(tuple, accident_hotspots(df).collect())) == sorted(want)
    assert (38901, -77042) in cells and len(want) > 3
    assert accident_hotspots(df.limit(0)).count() == 0


def metres_apart(a, b):
    (la, lo), (lb, lp) = [[math.radians(v) for v in x] for x in (a, b)]
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def test_crashes_match_comparing_all_tickets(spark):
    rng = random.Random(3)
    places = [(lat + rng.uniform(-0.002, 0.002), lon + rng.uniform(-0.004, 0.004)) for lat, lon in ((38.9, -77.0), (69.6, 18.9), (0.0, 180.0)) for _ in range(25)]
    places += [(0.0, -179.9999), (38.9, None), (NAN, -77.0)]
    day = dt.date(2024, 3, 9)
    tickets = []
    for i in range(900):
        date = day + dt.timedelta(days=rng.randrange(3)) if rng.random() > 0.03 else None
        time = rng.randrange(0, 1440) * 60 if rng.random() > 0.03 else None
        tickets.append((i, rng.random() > 0.05, *places[min(int(rng.expovariate(0.06)), len(places) - 1)], None, date, time, rng.choice(["A", "B", None])))
    accidents = {t[0]: t for t in tickets if t[1]}
    moment = {
        i: dt.datetime.combine(t[5], dt.time()) + dt.timedelta(seconds=t[6]) if t[5] and t[6] is not None else None for i, t in accidents.items()
    }
    located = {i: t[2] is not None and t[3] is not None and math.isfinite(t[2]) for i, t in accidents.items()}

    def linked(a, b):
        if a == b or not (moment[a] and moment[b] and located[a] and located[b]):
            return False
        return abs(moment[a] - moment[b]) <= dt.timedelta(minutes=30) and metres_apart(accidents[a][2:4], accidents[b][2:4]) <= 100

    want = {}
    for i, crash in groups(accidents, linked).items():
        want.setdefault(crash, []).append(i)
    df = spark.createDataFrame(tickets, SCHEMA)
    found = {r.crash_id: tuple(r)[1:] for r in accident_crashes(df).collect()}
    assert found.keys() == want.keys() and max(map(len, want.values())) > 3
    for crash, members in want.items():
        known = [moment[i] for i in members if moment[i]]
        agencies = {accidents[i][7] for i in members} - {None}
        assert found[crash] == (len(members), min(known, default=None), max(known, default=None), len(agencies))
    assert accident_crashes(df.limit(0)).count() == 0


def test_tickets_of_one_place_over_years_are_not_paired(spark):
    """Every ticket at a busy place has slightly other coordinates; what is compared grows with the tickets."""
    rng = random.Random(4)
    rows = [(3600 * 24 * (i // 2) + i % 2 * 60, 38.9 + rng.uniform(0, 4e-4), -77 + rng.uniform(0, 4e-4)) for i in range(800)]
    cells = shared_cells(spark.createDataFrame(rows, "seconds bigint, latitude double, longitude double"), 1800, 100.0)
    names = ["c0", "c1", "c2", "c3"]
    assert 800 <= cells.count() <= 16 * 800
    assert cells.join(cells.select(*names), names).count() <= 64 * 800
    day = dt.date(2024, 1, 1)
    tickets = [(i, True, lat, lon, None, day + dt.timedelta(seconds // 86400), seconds % 86400, "A") for i, (seconds, lat, lon) in enumerate(rows)]
    assert [r.tickets for r in accident_crashes(spark.createDataFrame(tickets, SCHEMA)).collect()] == [2] * 400
