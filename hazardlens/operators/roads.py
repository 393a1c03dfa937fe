"""Road layer: validation, measures, map exports and simplification; and
the district boundary summary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from hazardlens.functions import geo
from hazardlens.operators.spatial import usable_lines
from hazardlens.session import ship_package

# Planar simplification tolerance of the map layer, in degrees.
SIMPLIFY_TOLERANCE_DEG = 0.0005


def primary_roads(roads: DataFrame) -> DataFrame:
    """Usable roads whose class is exactly 'primary'."""
    return usable_lines(roads).where(F.col("highway") == "primary")


def normalise_roads(roads: DataFrame) -> DataFrame:
    """Usable roads unchanged, with their vertex count. Ids are assigned
    only when the layer has no id column, so the job is idempotent."""
    if "id" not in roads.columns:
        roads = roads.withColumn("id", F.monotonically_increasing_id())
    return (usable_lines(roads)
            .select("id", "highway", "name", "surface", "geom",
                    F.size("geom").cast("int").alias("vertices")))


def quarantined_roads(roads: DataFrame) -> DataFrame:
    """Roads with no geometry or a single vertex, with the reason."""
    reason = (F.when(F.col("geom").isNull(), F.lit("no geometry"))
              .when(F.size("geom") < 2, F.lit("fewer than two vertices")))
    return roads.withColumn("reason", reason).where(F.col("reason").isNotNull())


def road_lengths(roads: DataFrame) -> DataFrame:
    """Ellipsoidal length in metres of every usable road."""
    return _measured(roads, "id", "highway").select("id", "highway", "length_m")


def road_midpoints(roads: DataFrame) -> DataFrame:
    """The point halfway along each usable road's planar length."""
    return _measured(roads, "id").select("id", "lon", "lat")


def road_measures(roads: DataFrame) -> DataFrame:
    """Midpoint and ellipsoidal length of every usable road, in one pass."""
    return _measured(roads, "id").select(F.col("id").alias("road_id"), "lon", "lat", "length_m")


def _measured(roads: DataFrame, *keep: str) -> DataFrame:
    """Columns ``keep`` of usable roads with midpoint and length, worked out from whole arrays of vertices (no shuffle)."""
    ship_package(roads.sparkSession)
    usable = usable_lines(roads).select(*keep, "geom")
    return usable.mapInArrow(_measure_lines, T.StructType(
        [*usable.schema.fields[:-1], *[T.StructField(c, T.DoubleType()) for c in ("lon", "lat", "length_m")]]))


def _measure_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        at = batch["geom"].offsets.to_numpy()
        at = at - at[0]
        first = at[:-1]
        lon, lat = (pc.struct_field(batch["geom"].flatten(), c) for c in ("lon", "lat"))
        no_lon, no_lat = (np.asarray(c.is_null()) for c in (lon, lat))
        unknown = np.logical_or.reduceat(no_lon | no_lat, first)
        x, y = (c.to_numpy(zero_copy_only=False) for c in (lon, lat))
        steps = geo.ellipsoid_metres(x[:-1], y[:-1], x[1:], y[1:])
        steps[at[1:-1] - 1] = 0.0  # from the end of a line to the start of the next
        mid_x, mid_y = x[first], y[first]
        for i in np.flatnonzero(~unknown):
            mid_x[i], mid_y[i] = line_midpoint(x[at[i]:at[i + 1]], y[at[i]:at[i + 1]])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(mid_x, mask=no_lon[first]), pa.array(mid_y, mask=no_lat[first]),
             pa.array(np.add.reduceat(steps, first), mask=unknown)],
            names=[*batch.schema.names[:-1], "lon", "lat", "length_m"])


def line_midpoint(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The point at half the planar length (in degrees) along the line, interpolated within
    the segment reached; the first vertex when the line has no planar length."""
    steps = np.sqrt((x[1:] - x[:-1]) ** 2 + (y[1:] - y[:-1]) ** 2)
    walked = np.cumsum(steps)
    half = walked[-1] / 2
    if half == 0:
        return x[0], y[0]
    i = min(int(np.searchsorted(walked, half)), len(steps) - 1)
    t = (half - (walked[i] - steps[i])) / steps[i]
    return x[i] + t * (x[i + 1] - x[i]), y[i] + t * (y[i + 1] - y[i])


def road_features(roads: DataFrame) -> DataFrame:
    """One GeoJSON LineString Feature per usable road, with its id and class."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"),
                 F.transform("geom", lambda p: F.array(p["lon"], p["lat"])).alias("coordinates")
                 ).alias("geometry"),
        F.struct(F.col("id"), F.col("highway")).alias("properties"))
    return usable_lines(roads).select(
        "id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def preview_roads(roads: DataFrame, classes=("primary",), limit: int = 1000) -> DataFrame:
    """The ``limit`` lowest-id roads of the chosen classes (a top-k)."""
    return (roads.where(F.col("highway").isin(list(classes)))
            .orderBy("id").limit(int(limit)).select("id", "highway", "geom"))


def roads_by_class(roads: DataFrame) -> DataFrame:
    """Road count per class (null is a class), largest first."""
    return (roads.groupBy("highway").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("highway").asc_nulls_last()))


def _crossing_pairs(x: np.ndarray, y: np.ndarray) -> set:
    """Pairs (i, j) of segments of the polyline that meet, other than
    neighbours at the vertex they share.

    Neighbours meet beyond it only where the line turns straight back. For
    all others, bounding boxes are compared for all pairs at once (in row blocks that
    bound memory), then the exact test runs on the overlapping pairs.
    """
    n = len(x) - 1
    if n < 2:
        return set()
    x1, y1, x2, y2 = x[:-1], y[:-1], x[1:], y[1:]
    lox, hix = np.minimum(x1, x2), np.maximum(x1, x2)
    loy, hiy = np.minimum(y1, y2), np.maximum(y1, y2)
    closed = x[0] == x[-1] and y[0] == y[-1]
    dx, dy, after = x2 - x1, y2 - y1, np.arange(1, n + 1) % n
    back = (dx * dy[after] == dy * dx[after]) & (dx * dx[after] + dy * dy[after] < 0)
    out = {(i, (i + 1) % n) for i in np.flatnonzero(back[:n if closed else n - 1]).tolist()}
    block = max(1, 2_000_000 // n)
    j = np.arange(n)[None, :]
    for start in range(0, n, block):
        i = np.arange(start, min(n, start + block))[:, None]
        ok = ((j >= i + 2) & (lox[j] <= hix[i]) & (hix[j] >= lox[i])
              & (loy[j] <= hiy[i]) & (hiy[j] >= loy[i]))
        if closed:
            ok &= ~((i == 0) & (j == n - 1))
        ii, jj = np.nonzero(ok)
        ii = ii + start
        hit = geo.segments_cross(x1[ii], y1[ii], x2[ii], y2[ii], x1[jj], y1[jj], x2[jj], y2[jj])
        out.update(zip(ii[hit].tolist(), jj[hit].tolist()))
    return out


def _douglas_peucker(x: np.ndarray, y: np.ndarray, tol: float, first: int = 0,
                     last: int | None = None) -> list:
    """Douglas-Peucker over vertices first..last (inclusive), keeping both."""
    last = len(x) - 1 if last is None else last
    keep = {first, last}
    stack = [(first, last)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        dev = _deviation(x, y, a, b)
        k = int(np.argmax(dev))
        if dev[k] > tol:
            keep.add(a + 1 + k)
            stack.extend([(a, a + 1 + k), (a + 1 + k, b)])
    return sorted(keep)


def _deviation(x, y, a, b) -> np.ndarray:
    """Planar distance of vertices a+1..b-1 from segment a-b."""
    px, py = x[a + 1:b], y[a + 1:b]
    dx, dy = x[b] - x[a], y[b] - y[a]
    den = dx * dx + dy * dy
    if den == 0:
        return np.hypot(px - x[a], py - y[a])
    t = np.clip(((px - x[a]) * dx + (py - y[a]) * dy) / den, 0.0, 1.0)
    return np.hypot(px - (x[a] + t * dx), py - (y[a] + t * dy))


def simplify_line(x: np.ndarray, y: np.ndarray, tol: float) -> list:
    """Vertex indices of a Douglas-Peucker simplification that creates no
    new self-crossing: while the simplified line crosses itself where the
    original does not, the spans involved get back their farthest vertex."""
    if len(x) <= 2:
        return list(range(len(x)))
    keep = _douglas_peucker(x, y, tol)
    original = None
    while True:
        bad = _crossing_pairs(x[keep], y[keep])
        if not bad:
            return keep
        if original is None:
            original = bool(_crossing_pairs(x, y))
        if original and len(keep) == len(x):
            return keep
        spans = {s for pair in bad for s in pair}
        added = set()
        for s in spans:
            a, b = keep[s], keep[s + 1]
            if b - a >= 2:
                # Split at the farthest vertex and simplify both halves
                # again, so every vertex stays within tolerance.
                m = a + 1 + int(np.argmax(_deviation(x, y, a, b)))
                added.update(_douglas_peucker(x, y, tol, a, m))
                added.update(_douglas_peucker(x, y, tol, m, b))
        if not added - set(keep):
            return keep
        keep = sorted(set(keep) | added)


@pandas_udf(T.StructType([T.StructField("lon", T.ArrayType(T.DoubleType())),
                          T.StructField("lat", T.ArrayType(T.DoubleType()))]))
def _simplify_udf(lons: pd.Series, lats: pd.Series, tol: pd.Series) -> pd.DataFrame:
    out_lon, out_lat = [], []
    for xs, ys, t in zip(lons, lats, tol):
        x = np.asarray(xs, dtype=float)
        y = np.asarray(ys, dtype=float)
        idx = simplify_line(x, y, float(t))
        out_lon.append(x[idx].tolist())
        out_lat.append(y[idx].tolist())
    return pd.DataFrame({"lon": out_lon, "lat": out_lat})


def simplify_roads(roads: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_DEG) -> DataFrame:
    """Every usable road simplified within ``tolerance`` degrees, keeping
    its endpoints and adding no self-crossing. Runs per row in Arrow
    batches; the line never leaves its row."""
    ship_package(roads.sparkSession)
    simplified = _simplify_udf(F.transform("geom", lambda p: p["lon"]),
                               F.transform("geom", lambda p: p["lat"]), F.lit(float(tolerance)))
    return (usable_lines(roads).withColumn("_s", simplified)
            .select("id", "highway",
                    F.transform(F.col("_s")["lon"],
                                lambda v, i: F.struct(v.alias("lon"),
                                                      F.col("_s")["lat"][i].alias("lat"))
                                ).alias("geom")))


def boundary_summary(districts: DataFrame) -> DataFrame:
    """Per district: parts, holes, vertices, planar area of shells minus
    holes in square degrees, and whether every ring is well formed (at
    least four vertices, closed, shells counter-clockwise, holes clockwise)."""
    g = F.col("geom")
    rings_ok = F.forall(
        F.coalesce(g, F.array()),
        lambda poly: F.forall(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(poly) - 1, F.lit(0))),
                        lambda i: F.struct(i.alias("i"), poly[i].alias("r"))),
            lambda ir: (F.size(ir["r"]) >= 4)
            & (ir["r"][0]["lon"] == ir["r"][F.size(ir["r"]) - 1]["lon"])
            & (ir["r"][0]["lat"] == ir["r"][F.size(ir["r"]) - 1]["lat"])
            & F.when(ir["i"] == 0, geo.ring_signed_area(ir["r"]) > 0)
               .otherwise(geo.ring_signed_area(ir["r"]) < 0)))
    area = F.aggregate(
        F.coalesce(g, F.array()), F.lit(0.0),
        lambda acc, poly: acc + F.aggregate(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(poly) - 1, F.lit(0))),
                        lambda i: F.when(F.size(poly) == 0, F.lit(0.0))
                        .when(i == 0, F.abs(geo.ring_signed_area(poly[i])))
                        .otherwise(-F.abs(geo.ring_signed_area(poly[i])))),
            F.lit(0.0), lambda a, v: a + v))
    def unless_null(value, default):
        return F.when(g.isNull(), default).otherwise(value)

    holes = F.aggregate(g, F.lit(0), lambda acc, p: acc + F.greatest(F.size(p) - 1, F.lit(0)))
    vertices = F.aggregate(g, F.lit(0), lambda acc, p: acc + F.aggregate(
        p, F.lit(0), lambda a, r: a + F.size(r)))
    return districts.select(
        "admin2_pcode",
        unless_null(F.size(g), F.lit(0)).cast("int").alias("parts"),
        unless_null(holes, F.lit(0)).cast("int").alias("holes"),
        unless_null(vertices, F.lit(0)).cast("int").alias("vertices"),
        unless_null(area, F.lit(0.0)).alias("area_deg2"),
        unless_null((F.size(g) > 0) & rings_ok, F.lit(False)).alias("valid"))
