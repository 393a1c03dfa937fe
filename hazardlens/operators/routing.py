"""Risk-aware route planning over many requests at once.

A route request lists road ids to visit. Its stops are the listed primary
roads with their observed risk. The cost of going from stop i to stop j
is the great-circle distance inflated by the mean risk of the two stops,
weighted by the request's risk weight. Each route is ordered greedily
(nearest next stop, an open path) or improved into a closed tour by 2-opt.

Routes are independent, so planning shuffles stops by route and orders some
routes at a time in a Python worker (Arrow batches, numpy inside).
A route is a user request, so its size is bounded by the request, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.functions import geo
from hazardlens.session import ship_package

EARTH_RADIUS_KM = geo.SPHERE_RADIUS_KM
DEFAULT_WEIGHT = 1.0
# Stops up to which a route keeps the costs between all of them (2 MB).
TABLE_STOPS = 512
# Routes with neighbouring ids that a worker takes at a time.
GROUP_ROUTES = 64
STOP_COLUMNS = ["events", "lon", "lat", "length_m", "risk"]


def route_stops(requests: DataFrame, observed: DataFrame) -> DataFrame:
    """Each request's distinct primary-road stops in list order, numbered
    from 0, with their observed risk, midpoint and length."""
    listed = requests.select("route_id", F.posexplode("road_ids").alias("pos", "road_id"))
    first = listed.groupBy("route_id", "road_id").agg(F.min("pos").alias("pos"))
    kept = first.join(observed, "road_id")
    w = Window.partitionBy("route_id").orderBy("pos")
    return kept.select("route_id", (F.row_number().over(w) - 1).cast("int").alias("stop"),
                       "road_id", *STOP_COLUMNS)


def requested_roads(requests: DataFrame, roads: DataFrame) -> DataFrame:
    """The roads that some request lists."""
    listed = requests.select(F.explode("road_ids").alias("id")).distinct()
    return roads.join(listed, "id", "left_semi")


def dropped_stops(requests: DataFrame, roads: DataFrame, primary: DataFrame) -> DataFrame:
    """Listed ids that are not stops: unknown, not primary, or repeated."""
    listed = requests.select("route_id", F.posexplode("road_ids").alias("pos", "road_id"))
    w = Window.partitionBy("route_id", "road_id").orderBy("pos")
    tagged = (listed.withColumn("_nth", F.row_number().over(w))
              .join(roads.select(F.col("id").alias("road_id"), F.lit(True).alias("_known")),
                    "road_id", "left")
              .join(primary.select(F.col("id").alias("road_id"), F.lit(True).alias("_primary")),
                    "road_id", "left"))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown"))
              .when(F.col("_primary").isNull(), F.lit("not primary"))
              .when(F.col("_nth") > 1, F.lit("repeated")))
    return (tagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("route_id", "pos", "road_id", "reason"))


def _weight(requests: DataFrame) -> DataFrame:
    return requests.select("route_id", F.coalesce("risk_weight", F.lit(DEFAULT_WEIGHT))
                           .alias("weight"))


def stop_costs(stops: DataFrame, requests: DataFrame) -> DataFrame:
    """Cost between every ordered pair of distinct stops of a route: the
    output is quadratic in the route's stop count by definition."""
    s = stops.join(_weight(requests), "route_id")
    a = s.select("route_id", "weight", F.col("stop").alias("src"), F.col("lon").alias("lon1"),
                 F.col("lat").alias("lat1"), F.col("risk").alias("risk1"))
    b = stops.select("route_id", F.col("stop").alias("dst"), F.col("lon").alias("lon2"),
                     F.col("lat").alias("lat2"), F.col("risk").alias("risk2"))
    pairs = a.join(b, "route_id").where(F.col("src") != F.col("dst"))
    cost = (geo.haversine_km("lon1", "lat1", "lon2", "lat2")
            * (1 + F.col("weight") * (F.col("risk1") + F.col("risk2")) / 2))
    return pairs.select("route_id", "src", "dst", cost.alias("cost_km"))


def pair_costs(lon, lat, risk, weight, a, b) -> np.ndarray:
    """Costs of the legs a[k] -> b[k]."""
    p1, p2 = np.radians(lat[a]), np.radians(lat[b])
    h = (np.sin((p2 - p1) / 2) ** 2
         + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon[b] - lon[a]) / 2) ** 2)
    km = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
    return km * (1 + weight * (risk[a] + risk[b]) / 2)


def cost_row(lon, lat, risk, weight, i) -> np.ndarray:
    """Costs from stop i to every stop."""
    return pair_costs(lon, lat, risk, weight, np.full(len(lon), i), np.arange(len(lon)))


def leg_costs(lon, lat, risk, weight) -> Callable:
    """``pair_costs`` of one route as a function of a and b. Routes of up to ``TABLE_STOPS``
    stops work out all costs once; longer ones keep memory linear in their stops."""
    if len(lon) > TABLE_STOPS:
        return lambda a, b: pair_costs(lon, lat, risk, weight, *np.broadcast_arrays(a, b))
    every = np.arange(len(lon))
    table = pair_costs(lon, lat, risk, weight, every[:, None], every[None, :])
    return lambda a, b: table[a, b]


def greedy_order(lon, lat, risk, weight, costs: Callable | None = None) -> tuple[list, list]:
    """Nearest-next-stop path from stop 0; ties to the lower index.
    Returns the visiting order and each leg's cost (None first)."""
    costs = costs or leg_costs(lon, lat, risk, weight)
    n = len(lon)
    every = np.arange(n)
    visited = np.zeros(n, dtype=bool)
    order, legs = [0], [None]
    visited[0] = True
    cur = 0
    for _ in range(n - 1):
        c = costs(cur, every)
        c[visited] = np.inf
        nxt = int(np.argmin(c))
        order.append(nxt)
        legs.append(float(c[nxt]))
        visited[nxt] = True
        cur = nxt
    return order, legs


def two_opt_order(lon, lat, risk, weight, start: list | None = None,
                  rel_tol: float = 1e-9, costs: Callable | None = None) -> list:
    """Closed tour from stop 0 improved by segment reversals until no
    reversal of positions i..k (1 <= i < k <= n-1) lowers the tour cost
    by more than ``rel_tol`` of it. Seeded by the greedy path.

    Each step needs the current tour's leg costs and two rows of costs.
    """
    costs = costs or leg_costs(lon, lat, risk, weight)
    n = len(lon)
    tour = list(start if start is not None else greedy_order(lon, lat, risk, weight, costs)[0])
    if n < 4:
        return tour
    t = np.array(tour)
    legs = costs(t, np.roll(t, -1))
    improved = True
    while improved:
        improved = False
        for i in range(1, n - 1):
            ks = np.arange(i + 1, n)
            last, nxt = t[i + 1:], t[(ks + 1) % n]
            delta = costs(t[i - 1], last) + costs(t[i], nxt) - legs[i - 1] - legs[i + 1:]
            k = int(np.argmin(delta))
            if delta[k] < -rel_tol * max(float(legs.sum()), 1e-300):
                kk = i + 1 + k
                t[i:kk + 1] = t[i:kk + 1][::-1]
                legs = costs(t, np.roll(t, -1))
                improved = True
    return t.tolist()


PLAN_SCHEMA = ("route_id long, method string, order int, stop int, road_id long, "
               "leg_km double")


def plan_order(lon, lat, risk, weight, method) -> tuple[list, list]:
    """One route's visiting order and the cost of each leg (None first)."""
    costs = leg_costs(lon, lat, risk, weight)
    order, legs = greedy_order(lon, lat, risk, weight, costs)
    if method == "two_opt":
        order = two_opt_order(lon, lat, risk, weight, order, costs=costs)
        legs = [None, *costs(np.array(order[:-1], dtype=int), np.array(order[1:], dtype=int)).tolist()]
    return order, legs


def _plan_group(pdf: pd.DataFrame) -> pd.DataFrame:
    """Plans for the routes of a group, each ordered by itself."""
    pdf = pdf.sort_values(["route_id", "stop"])
    route, method = pdf["route_id"].to_numpy(), pdf["method"].to_numpy()
    lon, lat, risk, weight = (pdf[c].to_numpy(float) for c in ("lon", "lat", "risk", "weight"))
    first = np.flatnonzero(np.append(True, route[1:] != route[:-1]))
    orders, legs = [], []
    for a, b in zip(first, np.append(first[1:], len(route))):
        order, costs = plan_order(lon[a:b], lat[a:b], risk[a:b], weight[a], method[a])
        orders.append(a + np.array(order))
        legs.extend(costs)
    start = np.repeat(first, [len(o) for o in orders])
    place = np.concatenate(orders)
    return pd.DataFrame({
        "route_id": route, "method": method[start], "order": (np.arange(len(route)) - start).astype("int32"),
        "stop": pdf["stop"].to_numpy()[place].astype("int32"), "road_id": pdf["road_id"].to_numpy()[place].astype("int64"),
        "leg_km": pd.array(legs, dtype="Float64"),
    })


def plan_routes(stops: DataFrame, requests: DataFrame, method: str | None = None) -> DataFrame:
    """Order every route's stops, all routes in parallel. ``method``
    overrides the request's own (null means greedy)."""
    if method is not None and method not in ("greedy", "two_opt"):
        raise ValueError(f"unknown route method {method!r}")
    m = (F.lit(method) if method is not None
         else F.coalesce(F.col("method"), F.lit("greedy")))
    req = requests.select("route_id", F.coalesce("risk_weight", F.lit(DEFAULT_WEIGHT))
                          .alias("weight"), m.alias("method"))
    return order_stops(stops.join(req, "route_id"))


def order_stops(stops: DataFrame) -> DataFrame:
    """Visit order of stops that carry their route's ``weight`` and ``method``."""
    ship_package(stops.sparkSession)
    return (stops.select("route_id", "stop", "road_id", "lon", "lat", "risk", "weight", "method")
            .groupBy(F.floor(F.col("route_id") / GROUP_ROUTES)).applyInPandas(_plan_group, PLAN_SCHEMA))


def planned_stops(plan: DataFrame, stops: DataFrame) -> DataFrame:
    """A plan with each stop's risk data, in the published column order."""
    return (plan.join(stops.select("route_id", "stop", *STOP_COLUMNS), ["route_id", "stop"])
            .select("route_id", "method", "order", "road_id", *STOP_COLUMNS))


def route_centres(planned: DataFrame) -> DataFrame:
    return planned.groupBy("route_id").agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))


def route_layers(planned: DataFrame) -> DataFrame:
    """Per route: the stop points in visit order, their count and centre."""
    pts = F.sort_array(F.collect_list(F.struct("order", "lon", "lat")))
    return (planned.groupBy("route_id")
            .agg(pts.alias("_pts"), F.avg("lon").alias("_clon"), F.avg("lat").alias("_clat"))
            .select("route_id",
                    F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"),
                                                           p["lat"].alias("lat"))).alias("path"),
                    F.size("_pts").cast("int").alias("stops"),
                    F.struct(F.col("_clon").alias("lon"), F.col("_clat").alias("lat"))
                    .alias("centre")))
