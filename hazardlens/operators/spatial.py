"""Spatial joins as equi-joins on grid cells.

Spark plans a bare geometric predicate as a nested loop, so each join here
first gives both sides grid-cell keys and equi-joins on them:

* a point gets the one cell that contains it;
* a polygon, polygon edge or road segment gets every cell its bounding
  box (padded by the search radius for distance joins) overlaps.

The exact predicate then runs only on pairs sharing a cell, and results
never depend on the cell size. Which side is broadcast is left to adaptive
execution, which measures each side at run time; crowded cells are split
by its skew-join handling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hazardlens.functions import geo
from hazardlens.operators import proximity
from hazardlens.session import cut_lineage, ship_package

# Default cell sizes in degrees: district cells are a fraction of a district
# so that most of them are interior; proximity cells match the 5 km radius.
DISTRICT_CELL_DEG = 0.25
PROXIMITY_CELL_DEG = 0.1
# Points that are compared with the lines of a cell in one group.
GROUP_POINTS = 8192
# Line segments that are compared with all others of a cell in one group.
GROUP_SEGMENTS = 8192


def _cell_range(lo: Column, hi: Column, size: float) -> Column:
    return F.sequence(F.floor(lo / size), F.floor(hi / size))


def _explode_cells(df: DataFrame, minx, maxx, miny, maxy, size: float) -> DataFrame:
    return (df.withColumn("cx", F.explode(_cell_range(minx, maxx, size)))
            .withColumn("cy", F.explode(_cell_range(miny, maxy, size))))


def explode_segment_cells(segs: DataFrame, size: float, pad_x=0.0, pad_y=0.0) -> DataFrame:
    """Every cell (cx, cy) that a segment x1, y1, x2, y2 comes near: within
    ``pad_x`` and ``pad_y`` degrees of one of its points.

    The segment is followed column by column, so a long one fills cells in
    proportion to its length, not to the area of its box.
    """
    pad_x, pad_y = (_as_column(p) + 1e-9 for p in (pad_x, pad_y))
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    west, east = F.least(x1, x2), F.greatest(x1, x2)
    south, north = F.least(y1, y2), F.greatest(y1, y2)
    columns = segs.withColumn("cx", F.explode(_cell_range(west - pad_x, east + pad_x, size)))

    def height(x, upright):
        """The segment's latitude at a longitude, held within its ends; ``upright`` if it runs north."""
        along = (F.greatest(west, F.least(east, x)) - x1) * (y2 - y1) / F.when(x1 != x2, x2 - x1)
        return F.when(east - west < 1e-9, upright).otherwise(F.least(F.greatest(y1 + along, south), north))

    columns = (columns.withColumn("_ya", height(F.col("cx") * size - pad_x, south))
               .withColumn("_yb", height((F.col("cx") + 1) * size + pad_x, north)))
    return (columns.withColumn("cy", F.explode(_cell_range(F.least("_ya", "_yb") - pad_y,
                                                           F.greatest("_ya", "_yb") + pad_y, size)))
            .drop("_ya", "_yb"))


def _as_column(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def usable_lines(roads: DataFrame) -> DataFrame:
    """Roads with a geometry of at least two vertices."""
    return roads.where(F.col("geom").isNotNull() & (F.size("geom") >= 2))


def line_segments(roads: DataFrame, id_col: str = "id") -> DataFrame:
    """One row per consecutive vertex pair: road_id, seg, x1, y1, x2, y2."""
    g = F.col("geom")
    segs = F.transform(F.sequence(F.lit(1), F.size(g) - 1),
                       lambda i: F.struct(i.alias("seg"), g[i - 1]["lon"].alias("x1"),
                                          g[i - 1]["lat"].alias("y1"), g[i]["lon"].alias("x2"),
                                          g[i]["lat"].alias("y2")))
    return (usable_lines(roads)
            .select(F.col(id_col).alias("road_id"), F.inline(segs)))


def district_edges(districts: DataFrame) -> DataFrame:
    """One row per ring edge: admin2_pcode, admin2_name, x1, y1, x2, y2."""
    return districts.where(F.col("geom").isNotNull()).select("admin2_pcode", "admin2_name", F.inline(geo.polygon_edges("geom")))


def district_cells(districts: DataFrame, cell_deg: float = DISTRICT_CELL_DEG) -> DataFrame:
    """Each district's bounding-box cells, classified once.

    A cell that no edge of the district reaches lies wholly inside or
    wholly outside it, so one test of its centre decides every point in
    it: interior cells need no geometry and outside cells are dropped. A
    boundary cell keeps only the edges that can decide about its points: those
    in its row of cells that are not west of it.
    """
    d = (districts.where(F.col("geom").isNotNull())
         .select("admin2_pcode", "admin2_name", "admin1_name", geo.polygon_edges("geom").alias("edges"))
         .where(F.size("edges") > 0))
    cells = _explode_cells(d, F.array_min("edges.x1"), F.array_max("edges.x1"), F.array_min("edges.y1"),
                           F.array_max("edges.y1"), cell_deg)
    # Edges on the border of a cell count for both sides of it.
    west, south = F.col("cx") * cell_deg - 1e-9, F.col("cy") * cell_deg - 1e-9
    reach = cell_deg + 2e-9
    in_row = F.filter("edges", lambda e: (F.greatest(e["y1"], e["y2"]) >= south) & (F.least(e["y1"], e["y2"]) <= south + reach)
                      & (F.greatest(e["x1"], e["x2"]) >= west))
    marked = (cells.withColumn("edges", in_row)
              .withColumn("boundary", F.exists("edges", lambda e: F.least(e["x1"], e["x2"]) <= west + reach))
              .withColumn("inside", ~F.col("boundary") & geo.inside_edges(
                  "edges", (F.col("cx") + 0.5) * cell_deg, (F.col("cy") + 0.5) * cell_deg)))
    return (marked.where(F.col("boundary") | F.col("inside"))
            .select(F.col("cx").alias("_dcx"), F.col("cy").alias("_dcy"), "admin2_pcode",
                    "admin2_name", "admin1_name", "boundary", F.when(F.col("boundary"), F.col("edges")).alias("edges")))


def locate_points(points: DataFrame, districts: DataFrame, how: str = "left",
                  cell_deg: float = DISTRICT_CELL_DEG) -> DataFrame:
    """Join each point (column ``geom``) to every district strictly
    containing it. With ``how='left'`` a point in no district, or with no
    point, keeps one row with null district columns.

    A point has one cell and a district appears once per cell, so a pair
    is found at most once. Points in a district's interior cells match
    without a geometric test; only boundary cells run the exact one.
    """
    d = district_cells(districts, cell_deg)
    px, py = F.col("geom")["lon"], F.col("geom")["lat"]
    # Rows without a point match nothing; keys of their own keep them out of one task.
    apart = F.xxhash64(*points.columns)
    p = (points.withColumn("_pcx", F.coalesce(F.floor(px / cell_deg), apart))
         .withColumn("_pcy", F.floor(py / cell_deg)))
    cond = ((p["_pcx"] == d["_dcx"]) & (p["_pcy"] == d["_dcy"])
            & (~d["boundary"] | geo.inside_edges(d["edges"], px, py)))
    return p.join(d, cond, how).drop("_pcx", "_pcy", "_dcx", "_dcy", "edges", "boundary")


def line_district_pairs(roads: DataFrame, districts: DataFrame, id_col: str = "id",
                        cell_deg: float = DISTRICT_CELL_DEG) -> DataFrame:
    """Distinct (road_id, admin2_pcode, admin2_name) for every district a
    line shares at least one planar point with: an edge touched or crossed
    (segment against edge, found per cell), or the whole line inside (its
    first vertex strictly inside). Holes are outside."""
    segs = line_segments(roads, id_col)
    segs = _explode_cells(segs, F.least("x1", "x2"), F.greatest("x1", "x2"),
                          F.least("y1", "y2"), F.greatest("y1", "y2"), cell_deg)
    edges = district_edges(districts)
    edges = _explode_cells(edges, F.least("x1", "x2"), F.greatest("x1", "x2"),
                           F.least("y1", "y2"), F.greatest("y1", "y2"), cell_deg)
    s = segs.select("road_id", "cx", "cy", *[F.col(c).alias("s" + c) for c in
                                               ("x1", "y1", "x2", "y2")])
    e = edges.select("admin2_pcode", "admin2_name", "cx", "cy",
                     *[F.col(c).alias("e" + c) for c in ("x1", "y1", "x2", "y2")])
    overlap = ((F.greatest("sx1", "sx2") >= F.least("ex1", "ex2"))
               & (F.least("sx1", "sx2") <= F.greatest("ex1", "ex2"))
               & (F.greatest("sy1", "sy2") >= F.least("ey1", "ey2"))
               & (F.least("sy1", "sy2") <= F.greatest("ey1", "ey2")))
    touching = (s.join(e, ["cx", "cy"])
                .where(overlap & geo.segments_intersect(
                    F.col("sx1"), F.col("sy1"), F.col("sx2"), F.col("sy2"),
                    F.col("ex1"), F.col("ey1"), F.col("ex2"), F.col("ey2")))
                .select("road_id", "admin2_pcode", "admin2_name"))
    firsts = (usable_lines(roads)
              .select(F.col(id_col).alias("road_id"), F.col("geom")[0].alias("geom")))
    inside = (locate_points(firsts, districts, "inner", cell_deg)
              .select("road_id", "admin2_pcode", "admin2_name"))
    return touching.unionByName(inside).distinct()


def _near_cells(points: DataFrame, roads: DataFrame, radius_m: float, id_col: str, cell_deg: float) -> tuple:
    """Points and line segments grouped by cell, each segment in all cells within
    ``radius_m`` of it. The points of a crowded cell are dealt to several groups."""
    segs = line_segments(roads, id_col)
    # A segment across the 180th meridian goes on beyond it instead of around the globe.
    segs = segs.withColumn("x2", F.col("x2") - 360.0 * F.round((F.col("x2") - F.col("x1")) / 360.0))
    lat_hi = F.greatest(F.abs(F.col("y1")), F.abs(F.col("y2")))
    bulge = geo.arc_bulge_m(geo.segment_length_bound_m("x1", "y1", "x2", "y2"), lat_hi)
    pad_lat = F.lit(geo.lat_pad_deg(radius_m)) * 1.001 + bulge / geo.MIN_METRES_PER_DEG_LAT
    reach = lat_hi + pad_lat
    pad_lon = geo.lon_pad_deg(radius_m, reach) * 1.001
    # A steep arc leaves the straight line sideways instead of polewards.
    aside = F.degrees(bulge / (6356752.0 * F.greatest(F.cos(F.radians(F.least(reach, F.lit(89.9)))), F.lit(1e-3))))
    segs = segs.withColumn("_px", F.least(pad_lon + aside, F.lit(180.0))).withColumn("_py", pad_lat)
    # What reaches beyond the meridian also stands one turn away, where its points are.
    turns = F.array_compact(F.array(F.lit(0.0), F.when(F.least("x1", "x2") - F.col("_px") < -180, 360.0),
                                    F.when(F.greatest("x1", "x2") + F.col("_px") > 180, -360.0)))
    segs = segs.withColumn("_turn", F.explode(turns))
    for c in ("x1", "x2"):
        segs = segs.withColumn(c, F.col(c) + F.col("_turn"))
    segs = explode_segment_cells(segs.drop("_turn"), cell_deg, F.col("_px"), F.col("_py"))

    cell = [F.floor(F.col("geom")[c] / cell_deg).alias(name) for c, name in (("lon", "cx"), ("lat", "cy"))]
    # Points are read once here; a filter before the cut would read their coordinates again.
    placed = cut_lineage(points.select("*", *cell)).where(F.col("geom").isNotNull())
    cells = placed.groupBy("cx", "cy").agg(F.ceil(F.count("*") / GROUP_POINTS).alias("_shares"))
    own = [c for c in points.columns if c != "geom"]
    dealt = (placed.join(cells, ["cx", "cy"])
             .select("cx", "cy", F.pmod(F.xxhash64(*own, "geom.lon", "geom.lat"), "_shares").alias("_share"),
                     F.col("geom.lon").alias("_lon"), F.col("geom.lat").alias("_lat"), *own))
    segs = (segs.join(cells, ["cx", "cy"])
            .select("cx", "cy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shares") - 1)).alias("_share"),
                    "road_id", "x1", "y1", "x2", "y2"))
    ship_package(points.sparkSession)
    return dealt.groupBy("cx", "cy", "_share"), segs.groupBy("cx", "cy", "_share"), dealt.select(*own).schema


def _near_parts(points: pa.Table, segs: pa.Table, radius_m: float, whole: bool) -> tuple:
    """What ``near_lines`` finds in one cell, as three arrays."""
    parts = []
    if len(points) and len(segs):
        segs = segs.sort_by("road_id")
        x1, y1, x2, y2 = (segs[c].to_numpy() for c in ("x1", "y1", "x2", "y2"))
        edges = proximity.Segments(proximity.unit_vectors(x1, y1), proximity.unit_vectors(x2, y2), segs["road_id"].to_numpy())
        parts = list(proximity.near_lines(points["_lon"].to_numpy(), points["_lat"].to_numpy(), edges, radius_m, whole))
    return tuple(np.concatenate([p[i] for p in parts]) if parts else np.array([], kind)
                 for i, kind in enumerate((np.int64, np.int64) if whole else (np.int64, np.int64, np.float64)))


def near_line_pairs(points: DataFrame, roads: DataFrame, radius_m: float = 5000.0,
                    id_col: str = "id", cell_deg: float = PROXIMITY_CELL_DEG) -> DataFrame:
    """Every (road_id, event_id) whose ellipsoidal distance from the point to
    the line (great-circle edges) is at most ``radius_m``, with distance_m.

    Each segment reaches every cell within the radius, padded by the arc's
    poleward bulge, which makes the cells exact. A point has one cell, so
    all pairs of a point come from one group and need no second shuffle.
    The distance is the least over the road's segments.
    """
    near, segs, own = _near_cells(points, roads, radius_m, id_col, cell_deg)

    def pairs(p: pa.Table, s: pa.Table) -> pa.Table:
        place, road, metres = _near_parts(p, s, radius_m, whole=False)
        return pa.table([pa.array(road), *p.select(own.names).take(pa.array(place)).columns, pa.array(metres)],
                        names=["road_id", *own.names, "distance_m"])

    schema = StructType([StructField("road_id", LongType()), *own.fields, StructField("distance_m", DoubleType())])
    return near.cogroup(segs).applyInArrow(pairs, schema)


def near_line_counts(points: DataFrame, roads: DataFrame, radius_m: float = 5000.0,
                     id_col: str = "id", cell_deg: float = PROXIMITY_CELL_DEG) -> DataFrame:
    """(road_id, events): how many points ``near_line_pairs`` finds for each road that has any.

    No pairs are made: where a road is near all points of a small area, they are counted at once.
    """
    near, segs, _ = _near_cells(points.select("geom"), roads, radius_m, id_col, cell_deg)

    def counts(p: pa.Table, s: pa.Table) -> pa.Table:
        n, road = _near_parts(p, s, radius_m, whole=True)
        roads_, place = np.unique(road, return_inverse=True)
        return pa.table({"road_id": roads_, "events": np.bincount(place, n, len(roads_)).astype(np.int64)})

    return (near.cogroup(segs).applyInArrow(counts, "road_id long, events long")
            .groupBy("road_id").agg(F.sum("events").alias("events")).where("events > 0"))


def meeting_lines(roads: DataFrame, id_col: str = "id", cell_deg: float = PROXIMITY_CELL_DEG) -> DataFrame:
    """Distinct (a, b), both ways round, for different lines that share at
    least one point in the plane: an end, a vertex or a crossing.

    A cell compares its segments as whole arrays and gives each pair of lines once, however
    many of their segments meet. The segments of a crowded cell are dealt to several groups,
    each of which compares its own with all of the cell.
    """
    ship_package(roads.sparkSession)
    segs = cut_lineage(explode_segment_cells(line_segments(roads, id_col), cell_deg)
                       .select("cx", "cy", "road_id", "x1", "y1", "x2", "y2"))
    cells = segs.groupBy("cx", "cy").agg(F.ceil(F.count("*") / GROUP_SEGMENTS).alias("_shares"))
    placed = segs.join(cells, ["cx", "cy"])
    one = F.pmod(F.xxhash64("road_id", "x1", "y1", "x2", "y2"), "_shares")
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shares") - 1))
    dealt, every = (placed.select(*[F.col(c).alias(c) for c in segs.columns], share.alias("_share"))
                    .groupBy("cx", "cy", "_share") for share in (one, each))
    met = dealt.cogroup(every).applyInArrow(_meeting_pairs, "a long, b long").distinct()
    return met.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def _meeting_pairs(some: pa.Table, every: pa.Table) -> pa.Table:
    """Pairs a < b of lines with a segment of a in ``some`` that meets one of b in ``every``."""
    sides = [[t[c].to_numpy() for c in ("x1", "y1", "x2", "y2")] for t in (some, every)]
    (a, line_a), (b, line_b) = (np.unique(t["road_id"].to_numpy(), return_inverse=True) for t in (some, every))
    # An unknown end leaves the other one to be met.
    west, south, east, north = (f(sides[1][i], sides[1][i + 2]) for f in (np.fmin, np.fmax) for i in (0, 1))
    found, step = [np.array([], np.int64)], max(1, proximity.BLOCK // max(len(every), 1))
    for at in range(0, len(some) if len(every) else 0, step):
        x1, y1, x2, y2 = (v[at:at + step, None] for v in sides[0])
        i, j = np.nonzero((np.fmax(x1, x2) >= west) & (np.fmin(x1, x2) <= east) & (np.fmax(y1, y2) >= south)
                          & (np.fmin(y1, y2) <= north) & (a[line_a[at:at + step], None] < b[line_b]))
        i += at
        hit = geo.segments_cross(*[v[i] for v in sides[0]], *[v[j] for v in sides[1]])
        found.append(np.unique(line_a[i[hit]] * len(b) + line_b[j[hit]]))
    pairs = np.unique(np.concatenate(found))
    return pa.table({"a": a[pairs // max(len(b), 1)], "b": b[pairs % max(len(b), 1)]})
