"""Brute-force numpy geometry used to check the Spark jobs: no grid, every
pair tested, and Vincenty's iterative formula for ellipsoid distances."""

from __future__ import annotations

import numpy as np

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(lambda v: np.asarray(v, dtype=float), (lon1, lat1, lon2, lat2))
    L = np.radians(lon2 - lon1)
    u1 = np.arctan((1 - F_) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - F_) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = L.copy()
    for _ in range(200):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cs = su1 * su2 + cu1 * cu2 * cl
        sig = np.arctan2(ss, cs)
        safe = np.where(ss == 0, 1, ss)
        sa = np.where(ss == 0, 0, cu1 * cu2 * sl / safe)
        c2a = 1 - sa ** 2
        c2sm = np.where(c2a == 0, 0, cs - 2 * su1 * su2 / np.where(c2a == 0, 1, c2a))
        C = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        lam = L + (1 - C) * F_ * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm ** 2)))
    u2_ = c2a * (A * A - B * B) / (B * B)
    AA = 1 + u2_ / 16384 * (4096 + u2_ * (-768 + u2_ * (320 - 175 * u2_)))
    BB = u2_ / 1024 * (256 + u2_ * (-128 + u2_ * (74 - 47 * u2_)))
    ds = BB * ss * (c2sm + BB / 4 * (cs * (-1 + 2 * c2sm ** 2)
                                     - BB / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return np.where(ss == 0, 0.0, B * AA * (sig - ds))


def _unit(lon, lat):
    lo, la = np.radians(lon), np.radians(lat)
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], axis=-1)


def point_segment_distance(plon, plat, x1, y1, x2, y2):
    """Ellipsoid distance from points to great-circle arcs (broadcasting)."""
    p, a, b = _unit(plon, plat), _unit(x1, y1), _unit(x2, y2)
    n = np.cross(a, b)
    nn = (n * n).sum(-1)
    k = (p * n).sum(-1) / np.where(nn > 1e-30, nn, 1.0)
    c = p - k[..., None] * n
    inside = ((np.cross(a, c) * n).sum(-1) >= 0) & ((np.cross(c, b) * n).sum(-1) >= 0) & (nn > 1e-30)
    clon = np.degrees(np.arctan2(c[..., 1], c[..., 0]))
    clat = np.degrees(np.arctan2(c[..., 2], np.hypot(c[..., 0], c[..., 1])))
    d_mid = vincenty(plon, plat, clon, clat)
    d_a = vincenty(plon, plat, x1, y1)
    d_b = vincenty(plon, plat, x2, y2)
    return np.where(inside, np.minimum(d_mid, np.minimum(d_a, d_b)), np.minimum(d_a, d_b))


def ring_contains(ring, px, py):
    """Even-odd crossing count of the ray toward +lon; on-edge flags."""
    xs, ys = np.array([p["lon"] for p in ring]), np.array([p["lat"] for p in ring])
    x1, y1, x2, y2 = xs, ys, np.roll(xs, -1), np.roll(ys, -1)
    px, py = px[:, None], py[:, None]
    straddle = (y1 > py) != (y2 > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xat = (x2 - x1) * (py - y1) / (y2 - y1) + x1
    crosses = (straddle & (px < xat)).sum(1)
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    on = ((cross == 0) & (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2))
          & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2))).any(1)
    return crosses, on


def polygon_contains(geom, px, py):
    total = np.zeros(len(px), dtype=int)
    on = np.zeros(len(px), dtype=bool)
    for poly in geom:
        for ring in poly:
            if len(ring) == 0:
                continue
            c, o = ring_contains(ring, px, py)
            total += c
            on |= o
    return (total % 2 == 1) & ~on


def segments_meet(p1x, p1y, p2x, p2y, q1x, q1y, q2x, q2y):
    def orient(ax, ay, bx, by, cx, cy):
        return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)

    def within(ax, ay, bx, by, cx, cy):
        return ((np.minimum(ax, bx) <= cx) & (cx <= np.maximum(ax, bx))
                & (np.minimum(ay, by) <= cy) & (cy <= np.maximum(ay, by)))

    o1 = orient(p1x, p1y, p2x, p2y, q1x, q1y)
    o2 = orient(p1x, p1y, p2x, p2y, q2x, q2y)
    o3 = orient(q1x, q1y, q2x, q2y, p1x, p1y)
    o4 = orient(q1x, q1y, q2x, q2y, p2x, p2y)
    proper = (np.sign(o1) * np.sign(o2) < 0) & (np.sign(o3) * np.sign(o4) < 0)
    return (proper | ((o1 == 0) & within(p1x, p1y, p2x, p2y, q1x, q1y))
            | ((o2 == 0) & within(p1x, p1y, p2x, p2y, q2x, q2y))
            | ((o3 == 0) & within(q1x, q1y, q2x, q2y, p1x, p1y))
            | ((o4 == 0) & within(q1x, q1y, q2x, q2y, p2x, p2y)))
