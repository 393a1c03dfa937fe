"""DuckDB statements of what the road and district jobs return."""

from hazardlens.functions.sql_geo import lambert

USABLE = "geom IS NOT NULL AND len(geom) >= 2"

ROADS_BY_CLASS_SQL = "SELECT highway, count(*) AS cnt FROM road_segments GROUP BY highway"

ROAD_PREVIEW_SQL = """
SELECT id, highway, geom FROM road_segments WHERE highway IN ('primary') ORDER BY id LIMIT 1000
"""

ROAD_NORMALISED_SQL = f"""
SELECT id, highway, name, surface, geom, CAST(len(geom) AS INTEGER) AS vertices
FROM road_segments WHERE {USABLE}
"""

ROAD_QUARANTINE_SQL = """
SELECT id, highway, CASE WHEN geom IS NULL THEN 'no geometry' ELSE 'fewer than two vertices' END
       AS reason
FROM road_segments WHERE geom IS NULL OR len(geom) < 2
"""

_SEG = lambert("geom[i].lon", "geom[i].lat", "geom[i + 1].lon", "geom[i + 1].lat")

ROAD_LENGTHS_SQL = f"""
SELECT id, highway, list_sum(list_transform(range(1, len(geom)), lambda i: {_SEG})) AS length_m
FROM road_segments WHERE {USABLE}
"""

_RING_AREA = ("(list_sum(list_transform(range(1, len(r) + 1), lambda i: r[i].lon * "
              "r[(i % len(r)) + 1].lat - r[(i % len(r)) + 1].lon * r[i].lat)) / 2)")

BOUNDARY_CHECK_SQL = f"""
WITH rings AS (
  SELECT admin2_pcode, p, k, r, len(r) AS n,
         CASE WHEN len(r) > 0 THEN {_RING_AREA} ELSE 0.0 END AS area
  FROM (SELECT admin2_pcode, p, generate_subscripts(poly, 1) AS k, unnest(poly) AS r
        FROM (SELECT admin2_pcode, generate_subscripts(geom, 1) AS p, unnest(geom) AS poly
              FROM district_shapes WHERE geom IS NOT NULL))
),
per AS (
  SELECT admin2_pcode, count(DISTINCT p) AS parts, count(*) FILTER (WHERE k > 1) AS holes,
         sum(n) AS vertices,
         sum(CASE WHEN k = 1 THEN abs(area) ELSE -abs(area) END) AS area_deg2,
         bool_and(n >= 4 AND r[1].lon = r[n].lon AND r[1].lat = r[n].lat
                  AND CASE WHEN k = 1 THEN area > 0 ELSE area < 0 END) AS valid
  FROM rings GROUP BY admin2_pcode
)
SELECT d.admin2_pcode,
       CAST(CASE WHEN d.geom IS NULL THEN 0 ELSE len(d.geom) END AS INTEGER) AS parts,
       CAST(coalesce(per.holes, 0) AS INTEGER) AS holes,
       CAST(coalesce(per.vertices, 0) AS INTEGER) AS vertices,
       coalesce(per.area_deg2, 0.0) AS area_deg2,
       coalesce(d.geom IS NOT NULL AND len(d.geom) > 0 AND per.valid, false) AS valid
FROM district_shapes d LEFT JOIN per ON per.admin2_pcode = d.admin2_pcode
"""
