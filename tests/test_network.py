"""Ways through the road network against a search of every network in memory."""

import heapq
import math
import random

import pytest

from hazardlens.operators import spatial
from hazardlens.plans import jobs
from hazardlens.tables import read_table


def _roads(spark, lines):
    return spark.createDataFrame([(i, "primary", [{"lon": float(x), "lat": float(y)} for x, y in line]) for i, line in lines.items()],
                                 "id long, highway string, geom array<struct<lon double, lat double>>")


def _turn(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _on(a, b, p):
    return _turn(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _cross(a, b, c, d):
    return (_turn(a, b, c) * _turn(a, b, d) < 0 and _turn(c, d, a) * _turn(c, d, b) < 0) \
        or _on(a, b, c) or _on(a, b, d) or _on(c, d, a) or _on(c, d, b)


def _meet(one, two):
    return any(_cross(*p, *q) for p in zip(one, one[1:]) for q in zip(two, two[1:]))


@pytest.mark.parametrize("cell", [0.5, 3.0])
def test_lines_that_meet(spark, cell):
    r = random.Random(4)
    # Whole and half degrees make shared ends, touches and overlaps frequent and exact.
    point = lambda: (r.randint(-8, 8) / 2, r.randint(-8, 8) / 2)
    lines = {i: [point() for _ in range(r.randint(2, 4))] for i in range(45)}
    lines |= {100: [(-40.0, -30.0), (40.0, 30.0)], 101: [(1.0, -50.0), (1.0, 50.0)], 102: [(60.0, 60.0)] * 2, 103: [(60.0, 60.0), (61.0, 60.0)]}
    got = {tuple(x) for x in spatial.meeting_lines(_roads(spark, lines), cell_deg=cell).collect()}
    assert got == {(a, b) for a in lines for b in lines if a != b and _meet(lines[a], lines[b])}


def test_lines_that_meet_in_a_crowded_cell(spark, monkeypatch):
    monkeypatch.setattr(spatial, "GROUP_SEGMENTS", 4)
    lines = {i: [(0.01 * i, 0.0), (0.01 * i, 0.05), (0.03, 0.09)] for i in range(6)} | {10: [(0.015, 0.02), (0.035, 0.02)], 11: [(0.08, 0.01)] * 2}
    got = sorted(tuple(x) for x in spatial.meeting_lines(_roads(spark, lines)).collect())
    assert got == sorted((a, b) for a in lines for b in lines if a != b and _meet(lines[a], lines[b]))


def test_a_long_diagonal_fills_few_cells(spark):
    segs = spark.createDataFrame([(0.0, 0.0, 30.0, 20.0)], "x1 double, y1 double, x2 double, y2 double")
    cells = {tuple(r) for r in spatial.explode_segment_cells(segs, 0.1).select("cx", "cy").collect()}
    assert 500 <= len(cells) <= 1100
    assert {(int(300 * t), int(200 * t)) for t in (i / 997 for i in range(997))} <= cells


def _cheapest(nodes, steps):
    """Start and least cost for every node, network by network."""
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        queue = [(0.0, start)]
        while queue:
            cost, node = heapq.heappop(queue)
            if node not in found:
                found[node] = (start, cost)
                for (a, b), km in steps.items():
                    if a == node and b not in found:
                        heapq.heappush(queue, (cost + km, b))
    return found


def _check(got, nodes, steps):
    want = _cheapest(nodes, steps)
    assert {r.road_id: r.network for r in got} == {i: s for i, (s, _) in want.items()}
    via = {r.road_id: r.via for r in got}
    for r in got:
        assert r.cost_km == pytest.approx(want[r.road_id][1], rel=1e-7)
        road, seen = r.road_id, 0
        while via[road] is not None:
            assert want[road][1] == pytest.approx(want[via[road]][1] + steps[via[road], road], rel=1e-7)
            road, seen = via[road], seen + 1
            assert seen <= len(via)
        assert road == r.network


def _km(a, b):
    """Great-circle distance by the law of cosines, which haversines do not use."""
    p, q, turn = math.radians(a.lat), math.radians(b.lat), math.radians(b.lon - a.lon)
    return 6371.0 * math.acos(min(1.0, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(turn)))


def test_landed_road_network(spark, sf001):
    roads = {r["id"]: [(p.lon, p.lat) for p in r.geom] for r in read_table(spark, sf001, "road_segments").collect()
             if r.highway == "primary" and r.geom and len(r.geom) > 1}
    stops = {r.road_id: r for r in jobs.road_observed_risk(spark, sf001).collect()}
    steps = {(a, b): _km(stops[a], stops[b]) * (1 + (stops[a].risk + stops[b].risk) / 2)
             for a in roads for b in roads if a != b and _meet(roads[a], roads[b])}
    _check(jobs.road_network_paths(spark, sf001).collect(), list(roads), steps)
