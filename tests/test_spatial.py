import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazardlens.functions import geo
from hazardlens.operators import feed, risk, roads, spatial
from hazardlens.plans import jobs
from tests import geo_brute

POINT = "struct<lon:double,lat:double>"
MEASURES = "road_id long, lon double, lat double, length_m double"


def _pt(x, y):
    return {"lon": float(x), "lat": float(y)}


def _ring(*xy):
    pts = [_pt(x, y) for x, y in xy]
    return pts + [pts[0]]


def test_ellipsoid_lengths(spark):
    df = spark.createDataFrame([(1, [_pt(0, 0), _pt(0, 1)]), (2, [_pt(0, 0), _pt(1, 0)]),
                                (3, [_pt(5, 5), _pt(5, 5)])],
                               f"id long, geom array<{POINT}>")
    got = {r["id"]: r["length_m"] for r in roads.road_lengths(df.withColumn("highway", F.lit("x")))
           .collect()}
    assert got[1] == pytest.approx(110574.39, rel=2e-5)
    assert got[2] == pytest.approx(111319.49, rel=2e-5)
    assert got[3] == 0.0


def test_haversine_degree_of_latitude(spark):
    km = spark.range(1).select(geo.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))
                               ).first()[0]
    assert round(km, 2) == 111.19


def test_midpoint_interpolates_along_planar_length(spark):
    df = spark.createDataFrame([(1, [_pt(0, 0), _pt(1, 0), _pt(1, 3)]),
                                (2, [_pt(2, 2), _pt(2, 2)])], f"id long, geom array<{POINT}>")
    got = {r["id"]: (r["lon"], r["lat"]) for r in roads.road_midpoints(df).collect()}
    assert got[1] == pytest.approx((1.0, 1.0))
    assert got[2] == (2.0, 2.0)


def test_near_join_uses_the_ellipsoid(spark):
    road = spark.createDataFrame([(7, "primary", [_pt(0, 0), _pt(0.1, 0)])],
                                 f"id long, highway string, geom array<{POINT}>")
    pts = spark.createDataFrame([(1, _pt(0.05, 0.0451)), (2, _pt(0.05, 0.0453)), (3, None)],
                                f"event_id long, geom {POINT}")
    got = {r["event_id"]: r["distance_m"] for r in spatial.near_line_pairs(pts, road).collect()}
    assert list(got) == [1]
    assert got[1] == pytest.approx(4986.9, abs=0.1)


def test_near_pairs_across_the_meridian_and_by_the_pole(spark):
    roads = spark.createDataFrame(
        [(1, [(179.995, 10.0), (179.999, 10.01)]), (2, [(179.99, -5.0), (-179.99, -5.0)]), (3, [(20.0, 89.97), (21.0, 89.97)])],
        f"id long, geom array<{POINT}>")
    points = spark.createDataFrame([(1, (-179.995, 10.0)), (2, (-179.999, -5.001)), (3, (-160.0, 89.99)), (4, (0.0, 10.0))],
                                   f"event_id long, geom {POINT}")
    got = {(r["road_id"], r["event_id"]): r["distance_m"] for r in spatial.near_line_pairs(points, roads).collect()}
    assert sorted(got) == [(1, 1), (2, 2), (3, 3)]
    assert got[1, 1] == pytest.approx(1019, abs=5) and got[3, 3] == pytest.approx(4468, abs=10)


def test_counts_by_road_equal_pairs_in_crowded_cells(spark, monkeypatch):
    """Counting makes no pairs: most points here are counted a tile at a time."""
    monkeypatch.setattr(spatial, "GROUP_POINTS", 700)
    places = [(i, (0.001 + (i * 37 % 997) / 5000, (i * 61 % 991) / 5000)) for i in range(3000)]
    points = spark.createDataFrame(places, "event_id long, geom struct<lon: double, lat: double>")
    lines = [(1, [(0.0, 0.1), (0.05, 0.1), (0.3, 0.12)]), (2, [(0.1, 0.0), (0.1, 0.0)]), (3, [(0.1, -0.3), (0.1, 0.3)]), (4, [(5.0, 5.0), (5.1, 5.0)])]
    roads = spark.createDataFrame(lines, "id long, geom array<struct<lon: double, lat: double>>")
    pairs = [r["road_id"] for r in spatial.near_line_pairs(points, roads).collect()]
    counts = {r["road_id"]: r["events"] for r in spatial.near_line_counts(points, roads).collect()}
    assert counts == {road: pairs.count(road) for road in (1, 2, 3)} and min(counts.values()) > 100


def _square_district(code, name, shell, holes=()):
    return (code, name, "P" + code, "prov", "XAR",
            [[_ring(*shell)] + [list(reversed(_ring(*h))) for h in holes]])


DIST_SCHEMA = ("admin2_pcode string, admin2_name string, admin1_pcode string, admin1_name string, "
               f"iso3 string, geom array<array<array<{POINT}>>>")


def test_point_in_polygon_is_strict_and_keeps_every_point(spark):
    d = spark.createDataFrame([_square_district("A", "alpha", [(0, 0), (2, 0), (2, 2), (0, 2)],
                                                [[(0.5, 0.5), (1, 0.5), (1, 1), (0.5, 1)]])],
                              DIST_SCHEMA)
    pts = spark.createDataFrame([(1, _pt(1.5, 1.5)), (2, _pt(0.75, 0.75)), (3, _pt(2, 1)),
                                 (4, _pt(3, 3)), (5, None), (6, _pt(0, 0))],
                                f"event_id long, geom {POINT}")
    got = {r["event_id"]: r["admin2_name"] for r in spatial.locate_points(pts, d).collect()}
    assert got == {1: "alpha", 2: None, 3: None, 4: None, 5: None, 6: None}


def test_line_district_pairs_touching_crossing_and_outside(spark):
    d = spark.createDataFrame([
        _square_district("A", "alpha", [(0, 0), (1, 0), (1, 1), (0, 1)]),
        _square_district("B", "beta", [(1, 0), (2, 0), (2, 1), (1, 1)]),
        _square_district("C", "gamma", [(5, 5), (6, 5), (6, 6), (5, 6)])], DIST_SCHEMA)
    r = spark.createDataFrame([
        (1, "primary", [_pt(0.5, 0.5), _pt(1.5, 0.5)]),
        (2, "primary", [_pt(6, 6), _pt(7, 7)]),
        (3, "primary", [_pt(9, 9), _pt(9.5, 9.5)]),
        (4, "primary", [_pt(5.2, 5.2), _pt(5.4, 5.3)])], f"id long, highway string, geom array<{POINT}>")
    pairs = spatial.line_district_pairs(r, d)
    got = sorted((p["road_id"], p["admin2_pcode"]) for p in pairs.collect())
    assert got == [(1, "A"), (1, "B"), (2, "C"), (4, "C")]


def test_model_risk_null_district_scores_zero(spark):
    pairs = spark.createDataFrame([(1, None, None)], "road_id long, admin2_pcode string, "
                                                     "admin2_name string")
    measures = spark.createDataFrame([(1, 0.0, 0.0, 0.0)], MEASURES)
    rates = spark.createDataFrame([("a", 1, 1, 1.0)], "admin2 string, months long, "
                                                      "total_events long, pred_rate double")
    row = risk.road_model_risk(measures, pairs, rates).first()
    assert row["risk"] == 0.0 and row["pred_rate"] is None


def test_observed_risk_zero_length_road(spark):
    counts = spark.createDataFrame([(1, 3)], "road_id long, events long")
    measures = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (2, 1.0, 1.0, 5.0)], MEASURES)
    got = {r["road_id"]: (r["events"], r["risk"]) for r in risk.road_observed_risk(measures, counts).collect()}
    assert got == {1: (3, 3.0), 2: (0, 0.0)}


def test_rates_example(spark):
    counts = spark.createDataFrame([("a", 2), ("a", 1), ("b", 0), (None, 5), ("c", None)],
                                   "admin2_name string, events long")
    got = {r["admin2"]: r["pred_rate"] for r in risk.district_event_rates(counts).collect()}
    assert round(got["a"], 2) == 1.33 and got["b"] == 0.5 and got["c"] == 1.0
    assert None not in got


def test_rates_by_pcode_keep_same_named_districts_apart(spark):
    # Invented codes and names: two provinces each have a district "Central".
    counts = spark.createDataFrame(
        [("X01", "Central", "North", 4), ("X01", "Central", "North", 2),
         ("X02", "Central", "South", 0), ("X03", "Lake", "South", None), (None, "Lost", "", 9)],
        "admin2_pcode string, admin2_name string, admin1_name string, events long")
    got = {r["admin2_pcode"]: r for r in risk.district_rates_by_pcode(counts).collect()}
    assert set(got) == {"X01", "X02", "X03"}
    assert got["X01"]["pred_rate"] == 7 / 3 and got["X01"]["admin1_name"] == "North"
    assert got["X02"]["pred_rate"] == 0.5 and got["X02"]["admin1_name"] == "South"
    assert got["X03"]["months"] == 0 and got["X03"]["pred_rate"] == 1.0
    by_name = {r["admin2"]: r["pred_rate"] for r in risk.district_event_rates(counts).collect()}
    assert by_name["Central"] == 7 / 4


# --- the grid joins equal brute force on the landed tables ---------------

@pytest.fixture(scope="module")
def frames(sf001):
    cur = pd.read_parquet(f"{sf001}/incident_feed.parquet")
    return {
        "roads": pd.read_parquet(f"{sf001}/road_segments.parquet"),
        "districts": pd.read_parquet(f"{sf001}/district_shapes.parquet"),
        "feed": cur,
    }


def _points(spark, sf001):
    return jobs.event_points(spark, sf001).where(F.col("geom").isNotNull())


def test_enrichment_equals_brute_force(spark, sf001, frames):
    pts = _points(spark, sf001).select("event_id", "geom").toPandas()
    px = pts["geom"].map(lambda g: g["lon"]).to_numpy()
    py = pts["geom"].map(lambda g: g["lat"]).to_numpy()
    want = set()
    for _, d in frames["districts"].iterrows():
        geom = [[list(ring) for ring in poly] for poly in d["geom"]]
        inside = geo_brute.polygon_contains(geom, px, py)
        want |= {(int(e), d["admin2_pcode"]) for e in pts["event_id"][inside]}
    for cell in (0.5, 1.0, 3.0):
        got = spatial.locate_points(_points(spark, sf001).select("event_id", "geom"),
                                    jobs._districts(spark, sf001), "inner", cell_deg=cell)
        assert {(r["event_id"], r["admin2_pcode"]) for r in got.collect()} == want
    full = jobs.district_enrichment(spark, sf001)
    assert full.count() == jobs.feed_event_upsert(spark, sf001).count() + (
        len(want) - len({e for e, _ in want}))


def _primary_segments(frames):
    rows = []
    for _, r in frames["roads"].iterrows():
        if r["highway"] != "primary" or r["geom"] is None or len(r["geom"]) < 2:
            continue
        g = r["geom"]
        for i in range(1, len(g)):
            rows.append((r["id"], g[i - 1]["lon"], g[i - 1]["lat"], g[i]["lon"], g[i]["lat"]))
    return pd.DataFrame(rows, columns=["road_id", "x1", "y1", "x2", "y2"])


def test_road_district_pairs_equal_brute_force(spark, sf001, frames):
    segs = _primary_segments(frames)
    want = set()
    for _, d in frames["districts"].iterrows():
        edges = []
        for poly in d["geom"]:
            for ring in poly:
                for i in range(len(ring)):
                    a, b = ring[i], ring[(i + 1) % len(ring)]
                    edges.append((a["lon"], a["lat"], b["lon"], b["lat"]))
        e = np.array(edges)
        hit = geo_brute.segments_meet(segs["x1"].to_numpy()[:, None], segs["y1"].to_numpy()[:, None],
                                      segs["x2"].to_numpy()[:, None], segs["y2"].to_numpy()[:, None],
                                      e[:, 0], e[:, 1], e[:, 2], e[:, 3]).any(1)
        want |= {(int(r), d["admin2_pcode"]) for r in segs["road_id"][hit]}
        firsts = segs.groupby("road_id").first()
        geom = [[list(ring) for ring in poly] for poly in d["geom"]]
        inside = geo_brute.polygon_contains(geom, firsts["x1"].to_numpy(), firsts["y1"].to_numpy())
        want |= {(int(r), d["admin2_pcode"]) for r in firsts.index[inside]}
    got = jobs.road_district_pairs(spark, sf001).collect()
    assert {(r["road_id"], r["admin2_pcode"]) for r in got if r["admin2_pcode"]} == want
    primary_ids = set(segs["road_id"].astype(int))
    assert {r["road_id"] for r in got} == primary_ids
    assert {r["road_id"] for r in got if r["admin2_pcode"] is None} == primary_ids - {
        r for r, _ in want}


def test_near_roads_equal_brute_force(spark, sf001, frames):
    segs = _primary_segments(frames)
    pts = _points(spark, sf001).select("event_id", "geom").toPandas()
    px = pts["geom"].map(lambda g: g["lon"]).to_numpy()
    py = pts["geom"].map(lambda g: g["lat"]).to_numpy()
    best = {}
    for rid, grp in segs.groupby("road_id"):
        near = ((px[:, None] >= grp["x1"].min() - 0.1) & (px[:, None] <= grp["x1"].max() + 0.1)).any(1)
        idx = np.flatnonzero(near & (py >= min(grp["y1"].min(), grp["y2"].min()) - 0.1)
                             & (py <= max(grp["y1"].max(), grp["y2"].max()) + 0.1))
        if len(idx) == 0:
            continue
        d = geo_brute.point_segment_distance(px[idx, None], py[idx, None], grp["x1"].to_numpy(),
                                             grp["y1"].to_numpy(), grp["x2"].to_numpy(),
                                             grp["y2"].to_numpy()).min(1)
        for i, dist in zip(idx, d):
            best[(int(rid), int(pts["event_id"][i]))] = dist
    sure = {k: v for k, v in best.items() if v <= 5000 - 0.1}
    open_ = {k for k, v in best.items() if abs(v - 5000) <= 0.1}
    for cell in (0.05, 0.1, 0.4):
        got = {(r["road_id"], r["event_id"]): r["distance_m"] for r in
               spatial.near_line_pairs(_points(spark, sf001), roads.primary_roads(
                   jobs._roads(spark, sf001)), cell_deg=cell).collect()}
        assert set(sure) <= set(got) <= set(sure) | open_
        for k, v in sure.items():
            assert got[k] == pytest.approx(v, rel=2e-5)


def test_lengths_equal_vincenty(spark, sf001, frames):
    got = {r["id"]: r["length_m"] for r in jobs.road_lengths(spark, sf001).collect()}
    for _, r in frames["roads"].iterrows():
        if r["geom"] is None or len(r["geom"]) < 2:
            assert r["id"] not in got
            continue
        g = r["geom"]
        lon = np.array([p["lon"] for p in g])
        lat = np.array([p["lat"] for p in g])
        want = float(geo_brute.vincenty(lon[:-1], lat[:-1], lon[1:], lat[1:]).sum())
        assert abs(got[r["id"]] - want) <= max(2e-5 * want, 0.01)


def test_simplified_roads_keep_their_promises(spark, sf001, frames):
    got = {r["id"]: r["geom"] for r in jobs.road_simplification(spark, sf001).collect()}
    for _, r in frames["roads"].iterrows():
        if r["geom"] is None or len(r["geom"]) < 2:
            continue
        orig = [(p["lon"], p["lat"]) for p in r["geom"]]
        simp = [(p["lon"], p["lat"]) for p in got[r["id"]]]
        assert simp[0] == orig[0] and simp[-1] == orig[-1] and len(simp) >= 2
        it = iter(orig)
        assert all(v in it for v in simp)
        x = np.array([p[0] for p in simp])
        y = np.array([p[1] for p in simp])
        for vx, vy in orig:
            d = _point_polyline_distance(vx, vy, x, y)
            assert d <= 0.0005 + 1e-12
        assert not _meets_itself(simp) or _meets_itself(orig)


def _meets_itself(line):
    """Whether two segments that are not neighbours meet, or neighbours share more than their vertex."""
    p = np.array(line)
    a, b = p[:-1], p[1:]
    for i in range(len(a) - 1):
        u, v = b[i] - a[i], b[i + 1] - a[i + 1]
        if u[0] * v[1] == u[1] * v[0] and u @ v < 0:
            return True
        others = slice(i + 2, len(a) - (i == 0 and line[0] == line[-1]))
        if geo_brute.segments_meet(*a[i], *b[i], *a[others].T, *b[others].T).any():
            return True
    return False


def _point_polyline_distance(px, py, x, y):
    dx, dy = np.diff(x), np.diff(y)
    den = dx * dx + dy * dy
    t = np.where(den > 0, ((px - x[:-1]) * dx + (py - y[:-1]) * dy) / np.where(den > 0, den, 1), 0)
    t = np.clip(t, 0, 1)
    return float(np.min(np.hypot(px - (x[:-1] + t * dx), py - (y[:-1] + t * dy))))


def test_simplify_refuses_shortcut_that_crosses():
    # The line returns from below with its tip just under a bump that the tolerance would flatten.
    line = [(0, 0), (1, 0.0004), (2, 0), (2.5, -1), (1.1, -1), (1, 0.0002), (0.9, -1)]
    assert not _meets_itself(line) and _meets_itself(line[:1] + line[2:])
    assert 1 in roads.simplify_line(*np.array(line, float).T, 0.0005)


def test_simplify_does_not_fold_a_line_onto_itself():
    line = np.array([(3, 7), (3.0004, 7.6), (3, 8), (3, 7.2)])
    assert roads.simplify_line(*line.T, 0.0005) == [0, 1, 2, 3]
    # A thin loop must not shrink to a way there and back.
    loop = np.array([(0, 0), (1, 0.0003), (2, 0), (1, -0.0003), (0, 0)])
    kept = roads.simplify_line(*loop.T, 0.0005)
    assert not _meets_itself([tuple(p) for p in loop[kept].tolist()])


def test_spatial_plans_have_no_nested_loops(spark, sf001):
    for job in (jobs.district_enrichment, jobs.road_district_pairs, jobs.events_near_primary_roads):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_boundary_summary(spark):
    d = spark.createDataFrame([
        _square_district("A", "a", [(0, 0), (2, 0), (2, 2), (0, 2)], [[(0.5, 0.5), (1, 0.5), (1, 1), (0.5, 1)]]),
        ("B", "b", "PB", "p", "X", None),
        ("C", "c", "PC", "p", "X", [[list(reversed(_ring((0, 0), (1, 0), (1, 1))))]])], DIST_SCHEMA)
    got = {r["admin2_pcode"]: r for r in roads.boundary_summary(d).collect()}
    assert (got["A"]["parts"], got["A"]["holes"], got["A"]["vertices"]) == (1, 1, 10)
    assert got["A"]["area_deg2"] == pytest.approx(4 - 0.25) and got["A"]["valid"]
    assert (got["B"]["parts"], got["B"]["area_deg2"], got["B"]["valid"]) == (0, 0.0, False)
    assert not got["C"]["valid"]


def test_geojson_features(spark):
    import json
    df = spark.createDataFrame([(1, None, [_pt(1.5, 2.25), _pt(3, 4)]), (2, "track", [_pt(0, 0)])],
                               f"id long, highway string, geom array<{POINT}>")
    rows = roads.road_features(df).collect()
    assert [r["id"] for r in rows] == [1]
    f = json.loads(rows[0]["feature"])
    assert f["geometry"] == {"type": "LineString", "coordinates": [[1.5, 2.25], [3.0, 4.0]]}
    assert f["properties"] == {"id": 1, "highway": None} and f["type"] == "Feature"
    assert math.isclose(f["geometry"]["coordinates"][0][1], 2.25)


def test_event_points_validity(spark):
    df = spark.createDataFrame([(1, " 2024-01-05 ", " 12.5", "8.25 "), (2, "2024-02-30", "181", "1"),
                                (3, None, "", "1"), (4, "x", "-180", "-90")],
                               "event_id long, event_date string, longitude string, latitude string")
    got = {r["event_id"]: r for r in feed.event_points(df).collect()}
    assert got[1]["geom"] == (12.5, 8.25) and str(got[1]["event_date"]) == "2024-01-05"
    assert got[2]["geom"] is None and got[2]["event_date"] is None
    assert got[3]["geom"] is None and got[4]["geom"] == (-180.0, -90.0)


def test_roads_of_a_batch_are_measured_by_themselves(spark):
    """Neither the way between two roads nor a road with an unknown vertex touches the others."""
    lines = {1: [(0, 0), (0, 1)], 2: [(5, 5), (5, 5)], 3: [(1, 2), (None, 2), (3, 2)], 4: [(9, 0), (10, 0), (12, 0)]}
    df = spark.createDataFrame([(i, [tuple(None if v is None else float(v) for v in p) for p in line]) for i, line in lines.items()],
                               "id long, geom array<struct<lon:double,lat:double>>").coalesce(1)
    got = {r["road_id"]: (r["lon"], r["lat"], r["length_m"]) for r in roads.road_measures(df).collect()}
    # One degree along the meridian from the equator, and three along the equator.
    assert got[1] == (0, 0.5, pytest.approx(110574.4, rel=2e-5)) and got[2] == (5, 5, 0) and got[3] == (1, 2, None)
    assert got[4] == (10.5, 0, pytest.approx(3 * 111319.49, rel=2e-5))
