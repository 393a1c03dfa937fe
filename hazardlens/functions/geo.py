"""Geometry as Spark column expressions.

Points are ``struct<lon double, lat double>`` in WGS84 degrees, lines are
``array<POINT>`` and multipolygons ``array<array<array<POINT>>>`` (polygon,
ring, vertex; ring 0 the shell). Three metrics are used on purpose:

* a sphere of radius 6,371 km for route costs (haversine);
* the WGS84 ellipsoid for lengths and distances in metres (Lambert's
  closed form, within about 1.4e-6 of Vincenty's iterative solution);
* the plane of lon/lat degrees for containment, intersection, midpoints
  and simplification.

Every builder takes Columns, so the same expression serves plain columns
and lambda variables inside ``transform``/``aggregate``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPHERE_RADIUS_KM = 6371.0
# WGS84 semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# Shortest length of one degree of latitude on WGS84 (at the equator), m.
MIN_METRES_PER_DEG_LAT = 110574.0
# Length of one degree of longitude at the equator on WGS84, m.
METRES_PER_DEG_LON_EQUATOR = 111319.49


def point(lon, lat) -> Column:
    """A point, or null when either coordinate is null."""
    lon, lat = _c(lon), _c(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(lon.alias("lon"), lat.alias("lat")))


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else (x if isinstance(x, Column) else F.lit(x))


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance on a sphere of radius 6,371 km."""
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    h = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * SPHERE_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def ellipsoid_metres(lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray) -> np.ndarray:
    """Geodesic distances on the WGS84 ellipsoid, in metres (Lambert), for whole arrays."""
    b1, b2 = (np.arctan((1 - WGS84_F) * np.tan(np.radians(lat))) for lat in (lat1, lat2))
    p, q = (b1 + b2) / 2, (b2 - b1) / 2
    h = np.clip(np.sin(q) ** 2 + np.cos(b1) * np.cos(b2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2, 0.0, 1.0)
    sig = 2 * np.arcsin(np.sqrt(h))
    with np.errstate(divide="ignore", invalid="ignore"):
        x = (sig - np.sin(sig)) * (np.sin(p) * np.cos(q)) ** 2 / np.cos(sig / 2) ** 2
        y = (sig + np.sin(sig)) * (np.cos(p) * np.sin(q)) ** 2 / np.sin(sig / 2) ** 2
        return np.where(sig == 0, 0.0, WGS84_A * (sig - WGS84_F / 2 * (x + y)))


def _edge_indices(ring) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(ring) - 1, F.lit(0)))


def polygon_rings(multipolygon) -> Column:
    """All rings of all parts of a multipolygon, dropping empty rings."""
    return F.filter(F.flatten(_c(multipolygon)), lambda r: F.size(r) > 0)


def polygon_edges(multipolygon) -> Column:
    """The edges of all rings of all parts, each ring closed, as ``struct<x1, y1, x2, y2>``."""
    def edges(r):
        return F.transform(_edge_indices(r), lambda i: F.struct(
            r[i]["lon"].alias("x1"), r[i]["lat"].alias("y1"),
            r[(i + 1) % F.size(r)]["lon"].alias("x2"), r[(i + 1) % F.size(r)]["lat"].alias("y2")))

    return F.flatten(F.transform(polygon_rings(multipolygon), edges))


def inside_edges(edges, px, py) -> Column:
    """Strict planar containment, even-odd over all edges: a point on an edge
    or vertex, or inside a hole, is outside.

    Only edges that a ray from the point toward +lon can meet, and those
    through the point itself, have a say, so others may be left out.
    """
    edges, px, py = _c(edges), _c(px), _c(py)

    def crossed(e):
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return F.when((e["y1"] > py) != (e["y2"] > py), px < x_at).otherwise(F.lit(False))

    def through(e):
        return (orientation(e["x1"], e["y1"], e["x2"], e["y2"], px, py) == 0) & _within(e["x1"], e["y1"], e["x2"], e["y2"], px, py)

    return (F.size(F.filter(edges, crossed)) % 2 == 1) & ~F.exists(edges, through)


def ring_signed_area(ring) -> Column:
    """Shoelace signed area in square degrees (positive when counter-clockwise)."""
    ring = _c(ring)
    n = F.size(ring)
    twice = F.aggregate(
        _edge_indices(ring), F.lit(0.0),
        lambda acc, i: acc + (ring[i]["lon"] * ring[(i + 1) % n]["lat"]
                              - ring[(i + 1) % n]["lon"] * ring[i]["lat"]))
    return F.when(n > 0, twice / 2).otherwise(F.lit(0.0))


def orientation(ax, ay, bx, by, cx, cy) -> Column:
    """Sign source of the turn a->b->c: > 0 left, < 0 right, 0 collinear."""
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _within(ax, ay, bx, by, cx, cy) -> Column:
    return (cx.between(F.least(ax, bx), F.greatest(ax, bx))
            & cy.between(F.least(ay, by), F.greatest(ay, by)))


def segments_intersect(px1, py1, px2, py2, qx1, qy1, qx2, qy2) -> Column:
    """True when closed segments P and Q share at least one point (planar),
    touching and collinear overlap included; degenerate segments are points."""
    o1 = orientation(px1, py1, px2, py2, qx1, qy1)
    o2 = orientation(px1, py1, px2, py2, qx2, qy2)
    o3 = orientation(qx1, qy1, qx2, qy2, px1, py1)
    o4 = orientation(qx1, qy1, qx2, qy2, px2, py2)
    proper = (((o1 > 0) & (o2 < 0)) | ((o1 < 0) & (o2 > 0))) & (
        ((o3 > 0) & (o4 < 0)) | ((o3 < 0) & (o4 > 0)))
    return (proper
            | ((o1 == 0) & _within(px1, py1, px2, py2, qx1, qy1))
            | ((o2 == 0) & _within(px1, py1, px2, py2, qx2, qy2))
            | ((o3 == 0) & _within(qx1, qy1, qx2, qy2, px1, py1))
            | ((o4 == 0) & _within(qx1, qy1, qx2, qy2, px2, py2)))


def segments_cross(ax, ay, bx, by, cx, cy, dx, dy) -> np.ndarray:
    """``segments_intersect`` of AB and CD for whole arrays."""
    def orient(px, py, qx, qy, rx, ry):
        return (qx - px) * (ry - py) - (qy - py) * (rx - px)

    def within(px, py, qx, qy, rx, ry):
        return ((np.minimum(px, qx) <= rx) & (rx <= np.maximum(px, qx))
                & (np.minimum(py, qy) <= ry) & (ry <= np.maximum(py, qy)))

    o1 = orient(ax, ay, bx, by, cx, cy)
    o2 = orient(ax, ay, bx, by, dx, dy)
    o3 = orient(cx, cy, dx, dy, ax, ay)
    o4 = orient(cx, cy, dx, dy, bx, by)
    proper = (np.sign(o1) * np.sign(o2) < 0) & (np.sign(o3) * np.sign(o4) < 0)
    return (proper | ((o1 == 0) & within(ax, ay, bx, by, cx, cy))
            | ((o2 == 0) & within(ax, ay, bx, by, dx, dy))
            | ((o3 == 0) & within(cx, cy, dx, dy, ax, ay))
            | ((o4 == 0) & within(cx, cy, dx, dy, bx, by)))


def lat_pad_deg(radius_m: float) -> float:
    """Degrees of latitude that cover ``radius_m`` anywhere on WGS84."""
    return radius_m / MIN_METRES_PER_DEG_LAT


def lon_pad_deg(radius_m: float, max_abs_lat) -> Column:
    """Degrees of longitude that cover ``radius_m`` up to latitude
    ``max_abs_lat``: all of them where the circle reaches a pole."""
    reach = F.lit(math.sin(radius_m / 6335439.0))  # the least radius of curvature on WGS84
    width = F.cos(F.radians(F.least(_c(max_abs_lat), F.lit(90.0))))
    return F.when(width > reach, F.degrees(F.asin(reach / width))).otherwise(F.lit(180.0))


def segment_length_bound_m(x1, y1, x2, y2) -> Column:
    """An upper bound of a segment's length in metres from its planar
    length in degrees: no degree of latitude exceeds 111,700 m and no
    degree of longitude 111,320 m, and the geodesic is the shortest path."""
    x1, y1, x2, y2 = map(_c, (x1, y1, x2, y2))
    return 111700.0 * 1.01 * F.sqrt(F.pow(x2 - x1, 2) + F.pow(y2 - y1, 2))


def arc_bulge_m(length_m, max_abs_lat) -> Column:
    """Upper bound of how far a great-circle arc of ``length_m`` strays
    poleward from the straight lon/lat segment: tan(lat) L^2 / (8 R), and
    never more than half its length."""
    lat = F.least(_c(max_abs_lat), F.lit(89.99))
    return F.least(F.tan(F.radians(lat)) * F.pow(_c(length_m), 2) / (8 * 6356752.0) * 1.2,
                   _c(length_m) / 2)

