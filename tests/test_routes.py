import numpy as np
import pytest

from hazardlens.operators import routing
from hazardlens.plans import jobs


def _stops(spark, rows, route_id=1):
    return spark.createDataFrame(
        [(route_id, i, 100 + i, 0, float(lon), float(lat), 1.0, float(risk))
         for i, (lon, lat, risk) in enumerate(rows)],
        "route_id long, stop int, road_id long, events long, lon double, lat double, "
        "length_m double, risk double")


def _request(spark, weight, method="greedy", route_id=1):
    return spark.createDataFrame([(route_id, weight, method)],
                                 "route_id long, risk_weight double, method string")


@pytest.mark.parametrize("rows, weight, want", [
    ([(0, 0, 0), (0.1, 0, 2), (-0.15, 0, 0)], 0.0, [0, 1, 2]),
    ([(0, 0, 0), (0.1, 0, 2), (-0.15, 0, 0)], 1.0, [0, 2, 1]),
    ([(0, 0, 0), (0.1, 0, 0), (-0.1, 0, 0)], 1.0, [0, 1, 2]),
    ([(0, 0, 0), (0.1, 0.1, 0), (0.2, 0.2, 0)], 1.0, [0, 1, 2]),
])
def test_greedy_examples(spark, rows, weight, want):
    plan = routing.plan_routes(_stops(spark, rows), _request(spark, weight), "greedy")
    got = [r["stop"] for r in plan.orderBy("order").collect()]
    assert got == want


def test_costs_example(spark):
    stops = _stops(spark, [(0, 0, 0), (0.1, 0.1, 0)])
    costs = {(r["src"], r["dst"]): r["cost_km"] for r in
             routing.stop_costs(stops, _request(spark, None)).collect()}
    assert costs[(0, 1)] == pytest.approx(15.7253, abs=1e-4) and costs[(0, 1)] == costs[(1, 0)]
    assert (0, 0) not in costs


def _tour_cost(order, lon, lat, risk, w):
    return sum(routing.cost_row(lon, lat, risk, w, a)[b]
               for a, b in zip(order, order[1:] + order[:1]))


def test_two_opt_is_a_local_optimum_no_worse_than_greedy():
    rng = np.random.default_rng(7)
    for n in (4, 9, 30):
        lon, lat = rng.uniform(20, 22, n), rng.uniform(5, 7, n)
        risk, w = rng.uniform(0, 1e-3, n), 1000.0
        greedy, _ = routing.greedy_order(lon, lat, risk, w)
        tour = routing.two_opt_order(lon, lat, risk, w, greedy)
        assert sorted(tour) == list(range(n)) and tour[0] == 0
        cost = _tour_cost(tour, lon, lat, risk, w)
        assert cost <= _tour_cost(greedy, lon, lat, risk, w) + 1e-9
        for i in range(1, n - 1):
            for k in range(i + 1, n):
                alt = tour[:i] + tour[i:k + 1][::-1] + tour[k + 1:]
                assert _tour_cost(alt, lon, lat, risk, w) >= cost * (1 - 1e-9)


def test_route_plan_holds_each_stop_once(spark, sf001):
    plan = jobs.route_plan(spark, sf001).collect()
    stops = jobs.route_stops(spark, sf001).collect()
    by_route = {}
    for r in stops:
        by_route.setdefault(r["route_id"], set()).add(r["road_id"])
    got = {}
    for r in plan:
        got.setdefault(r["route_id"], []).append((r["order"], r["road_id"]))
    assert set(got) == set(by_route)
    first = {r["route_id"]: r["road_id"] for r in stops if r["stop"] == 0}
    for rid, rows in got.items():
        rows.sort()
        assert [o for o, _ in rows] == list(range(len(rows)))
        assert {x for _, x in rows} == by_route[rid] and rows[0][1] == first[rid]


def test_route_stops_keep_first_primary_occurrence(spark):
    req = spark.createDataFrame([(1, [5, 3, 5, 9, 4], 1.0, None), (2, None, None, None),
                                 (3, [], None, None)],
                                "route_id long, road_ids array<long>, risk_weight double, "
                                "method string")
    obs = spark.createDataFrame([(3, 1, 0.0, 0.0, 1.0, 1.0), (4, 0, 1.0, 1.0, 1.0, 0.0),
                                 (5, 2, 2.0, 2.0, 2.0, 1.0)],
                                "road_id long, events long, lon double, lat double, "
                                "length_m double, risk double")
    got = [(r["route_id"], r["stop"], r["road_id"]) for r in
           routing.route_stops(req, obs).orderBy("route_id", "stop").collect()]
    assert got == [(1, 0, 5), (1, 1, 3), (1, 2, 4)]


def test_shipped_route_uses_lowest_primary_ids(spark, sf001):
    ref = jobs.shipped_route_plan(spark, sf001).orderBy("order").collect()
    lowest = sorted(r["road_id"] for r in jobs.road_observed_risk(spark, sf001).collect())[:20]
    assert sorted(r["road_id"] for r in ref) == lowest and ref[0]["road_id"] == lowest[0]


def test_centres_and_layers(spark, sf001):
    layers = {r["route_id"]: r for r in jobs.route_layer_export(spark, sf001).collect()}
    centres = {r["route_id"]: r for r in jobs.route_centres(spark, sf001).collect()}
    assert set(layers) == set(centres)
    for rid, row in layers.items():
        assert row["stops"] == len(row["path"])
        assert row["centre"]["lat"] == pytest.approx(centres[rid]["lat"])


def test_many_routes_are_planned_together(spark):
    """Each route is ordered by itself, also one too long for a table of all its costs."""
    rng = np.random.default_rng(3)
    sizes = {1: 1, 2: 7, 3: routing.TABLE_STOPS + 1, 4: 12}
    places = {k: rng.uniform(0, 3, (n, 3)) for k, n in sizes.items()}
    stops, requests = _stops(spark, places[1], 1), _request(spark, 0.5, None, 1)
    for k in (2, 3, 4):
        stops = stops.union(_stops(spark, places[k], k))
        requests = requests.union(_request(spark, 0.5, "two_opt" if k == 4 else None, k))
    # Their ids are neighbours, so that one group of a worker holds all four routes.
    plan = routing.order_stops(stops.join(requests.selectExpr("route_id", "risk_weight as weight", "coalesce(method, 'greedy') as method"),
                                          "route_id")).collect()
    for k, xyz in places.items():
        mine = sorted((r for r in plan if r["route_id"] == k), key=lambda r: r["order"])
        order = routing.greedy_order(*xyz.T, 0.5)[0]
        if k == 4:
            order = routing.two_opt_order(*xyz.T, 0.5, order)
        assert [r["stop"] for r in mine] == order and [r["road_id"] for r in mine] == [100 + i for i in order]
        assert mine[0]["leg_km"] is None
        assert [r["leg_km"] for r in mine[1:]] == pytest.approx(
            [routing.cost_row(*xyz.T, 0.5, a)[b] for a, b in zip(order, order[1:])])
