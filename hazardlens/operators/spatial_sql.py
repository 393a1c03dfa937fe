"""DuckDB statements of what the spatial, risk and route jobs return.

They test every pair (no grid), so they check the grid joins as well as
the geometry. Distances use the same closed forms as the Spark jobs.
"""

from hazardlens.functions.sql_geo import contains, haversine_km, lambert, segments_meet
from hazardlens.functions.sql_text import decimal, iso_date, lenient_whole
from hazardlens.operators.feed_sql import CURRENT_EVENTS_SQL

_POINTS = f"""
pts AS (
  SELECT event_id, event_date, fatalities, lon, lat FROM (
    SELECT event_id, {iso_date('event_date')} AS event_date,
           {lenient_whole('fatalities')} AS fatalities,
           {decimal('longitude')} AS lon, {decimal('latitude')} AS lat
    FROM cur)
  WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)"""

_DISTRICTS = """
dist AS (
  SELECT admin2_pcode, admin2_name, admin1_name, rings,
         list_min(list_transform(flatten(rings), lambda p: p.lon)) AS minx,
         list_max(list_transform(flatten(rings), lambda p: p.lon)) AS maxx,
         list_min(list_transform(flatten(rings), lambda p: p.lat)) AS miny,
         list_max(list_transform(flatten(rings), lambda p: p.lat)) AS maxy
  FROM (SELECT admin2_pcode, admin2_name, admin1_name,
               list_filter(flatten(geom), lambda r: len(r) > 0) AS rings
        FROM district_shapes WHERE geom IS NOT NULL))"""

_LOCATED = f"""
located AS (
  SELECT p.event_id, p.event_date, p.fatalities, d.admin2_pcode, d.admin2_name, d.admin1_name
  FROM pts p JOIN dist d
    ON p.lon BETWEEN d.minx AND d.maxx AND p.lat BETWEEN d.miny AND d.maxy
   AND {contains('d.rings', 'p.lon', 'p.lat')})"""

_BASE = f"WITH cur AS ({CURRENT_EVENTS_SQL}), {_POINTS}, {_DISTRICTS}, {_LOCATED}"

DISTRICT_ENRICHMENT_SQL = f"""{_BASE}
SELECT c.event_id, l.admin2_pcode, l.admin2_name, l.admin1_name
FROM cur c LEFT JOIN located l ON l.event_id = c.event_id
"""

_COUNTS = """
counts AS (
  SELECT admin2_pcode, CAST(date_trunc('month', event_date) AS DATE) AS month_start,
         min(admin2_name) AS admin2_name, min(admin1_name) AS admin1_name,
         count(*) AS events, CAST(sum(fatalities) AS BIGINT) AS fatalities
  FROM located WHERE event_date IS NOT NULL GROUP BY admin2_pcode, month_start)"""

_RATES = """
rates AS (
  SELECT admin2_name AS admin2, count(events) AS months,
         CAST(coalesce(sum(events), 0) AS BIGINT) AS total_events,
         (1.0 + coalesce(sum(events), 0)) / (1.0 + count(events)) AS pred_rate
  FROM counts WHERE admin2_name IS NOT NULL GROUP BY admin2_name)"""

_CODE_RATES = """
code_rates AS (
  SELECT admin2_pcode, min(admin2_name) AS admin2_name, min(admin1_name) AS admin1_name,
         count(events) AS months, CAST(coalesce(sum(events), 0) AS BIGINT) AS total_events,
         (1.0 + coalesce(sum(events), 0)) / (1.0 + count(events)) AS pred_rate
  FROM counts WHERE admin2_pcode IS NOT NULL GROUP BY admin2_pcode)"""

DISTRICT_MONTH_COUNTS_SQL = f"{_BASE}, {_COUNTS} SELECT * FROM counts"

DISTRICT_EVENT_RATES_SQL = f"{_BASE}, {_COUNTS}, {_RATES} SELECT * FROM rates"

DISTRICT_RATES_BY_PCODE_SQL = f"{_BASE}, {_COUNTS}, {_CODE_RATES} SELECT * FROM code_rates"

RATE_RMSE_SQL = f"""{_BASE}, {_COUNTS}, {_RATES}
SELECT sqrt(avg(pow(o.events - r.pred_rate, 2))) AS rmse,
       count(o.events - r.pred_rate) AS n
FROM counts o LEFT JOIN rates r ON o.admin2_name = r.admin2
WHERE o.month_start >= DATE '2026-11-01'
"""

# Each month scored by a model fitted on all rows before it.
RATE_BACKTEST_SQL = f"""{_BASE}, {_COUNTS},
scored AS (
  SELECT o.month_start, o.events - (
    SELECT CASE WHEN count(*) > 0 THEN (1.0 + sum(e.events)) / (1.0 + count(*)) END FROM counts e
    WHERE e.admin2_name = o.admin2_name AND e.month_start < o.month_start) AS error
  FROM counts o)
SELECT month_start, count(error) AS n, count(*) - count(error) AS unseen, sqrt(avg(error * error)) AS rmse
FROM scored GROUP BY month_start
"""

_PRIMARY = """
prim AS (SELECT id, geom FROM road_segments
         WHERE highway = 'primary' AND geom IS NOT NULL AND len(geom) >= 2),
segs AS (SELECT id AS road_id, geom[i].lon AS x1, geom[i].lat AS y1,
                geom[i + 1].lon AS x2, geom[i + 1].lat AS y2
         FROM (SELECT id, geom, unnest(range(1, len(geom))) AS i FROM prim))"""

_EDGES = """
edges AS (
  SELECT admin2_pcode, admin2_name, r[i].lon AS x1, r[i].lat AS y1,
         r[(i % len(r)) + 1].lon AS x2, r[(i % len(r)) + 1].lat AS y2
  FROM (SELECT admin2_pcode, admin2_name, r, unnest(range(1, len(r) + 1)) AS i
        FROM (SELECT admin2_pcode, admin2_name, unnest(rings) AS r FROM dist)))"""

_PAIRS = f"""
touch AS (
  SELECT DISTINCT s.road_id, e.admin2_pcode, e.admin2_name FROM segs s JOIN edges e
    ON greatest(s.x1, s.x2) >= least(e.x1, e.x2) AND least(s.x1, s.x2) <= greatest(e.x1, e.x2)
   AND greatest(s.y1, s.y2) >= least(e.y1, e.y2) AND least(s.y1, s.y2) <= greatest(e.y1, e.y2)
   AND {segments_meet('s.x1', 's.y1', 's.x2', 's.y2', 'e.x1', 'e.y1', 'e.x2', 'e.y2')}),
inside AS (
  SELECT p.id AS road_id, d.admin2_pcode, d.admin2_name FROM prim p JOIN dist d
    ON p.geom[1].lon BETWEEN d.minx AND d.maxx AND p.geom[1].lat BETWEEN d.miny AND d.maxy
   AND {contains('d.rings', 'p.geom[1].lon', 'p.geom[1].lat')}),
pairs AS (
  SELECT prim.id AS road_id, m.admin2_pcode, m.admin2_name
  FROM prim LEFT JOIN (SELECT * FROM touch UNION SELECT * FROM inside) m ON m.road_id = prim.id)"""

_ROADS = f"WITH {_DISTRICTS.strip()}, {_PRIMARY}, {_EDGES}, {_PAIRS}"

ROAD_DISTRICT_PAIRS_SQL = f"{_ROADS} SELECT * FROM pairs"

_MIDS = """
sg AS (SELECT id, i, geom[i].lon AS x1, geom[i].lat AS y1, geom[i + 1].lon AS x2,
              geom[i + 1].lat AS y2,
              sqrt(pow(geom[i + 1].lon - geom[i].lon, 2) + pow(geom[i + 1].lat - geom[i].lat, 2))
                AS len
       FROM (SELECT id, geom, unnest(range(1, len(geom))) AS i FROM prim)),
cum AS (SELECT *, sum(len) OVER (PARTITION BY id ORDER BY i ROWS UNBOUNDED PRECEDING) AS c,
               sum(len) OVER (PARTITION BY id) AS total FROM sg),
hit AS (SELECT id, arg_min(struct_pack(
               lon := x1 + (total / 2 - (c - len)) / len * (x2 - x1),
               lat := y1 + (total / 2 - (c - len)) / len * (y2 - y1)), i) AS m
        FROM cum WHERE len > 0 AND c >= total / 2 GROUP BY id),
mids AS (SELECT prim.id, coalesce(hit.m.lon, prim.geom[1].lon) AS lon,
                coalesce(hit.m.lat, prim.geom[1].lat) AS lat
         FROM prim LEFT JOIN hit ON hit.id = prim.id),
lens AS (SELECT id, list_sum(list_transform(range(1, len(geom)), lambda i: """ + lambert(
    "geom[i].lon", "geom[i].lat", "geom[i + 1].lon", "geom[i + 1].lat") + """)) AS length_m
         FROM prim)"""

ROAD_MIDPOINTS_SQL = """
WITH prim AS (SELECT id, geom FROM road_segments WHERE geom IS NOT NULL AND len(geom) >= 2),
""" + _MIDS.strip() + " SELECT id, lon, lat FROM mids"

ROAD_MODEL_RISK_SQL = f"""WITH cur AS ({CURRENT_EVENTS_SQL}), {_POINTS}, {_DISTRICTS}, {_LOCATED},
{_COUNTS}, {_RATES}, {_PRIMARY}, {_EDGES}, {_PAIRS}, {_MIDS}
SELECT p.road_id, m.lon, m.lat, l.length_m, p.admin2_pcode, p.admin2_name AS admin2, r.pred_rate,
       coalesce(r.pred_rate, 0.0) / CASE WHEN l.length_m = 0 THEN 1.0 ELSE l.length_m END AS risk
FROM pairs p JOIN mids m ON m.id = p.road_id JOIN lens l ON l.id = p.road_id
LEFT JOIN rates r ON r.admin2 = p.admin2_name
"""

RISK_TABLE_SQL = f"SELECT road_id, risk FROM ({ROAD_MODEL_RISK_SQL}) t"

_NEAR = """
cand AS (
  SELECT s.road_id, s.x1, s.y1, s.x2, s.y2, p.event_id, p.event_date, p.lon AS px, p.lat AS py
  FROM segs s JOIN pts p
    ON p.lon BETWEEN least(s.x1, s.x2) - 0.1 AND greatest(s.x1, s.x2) + 0.1
   AND p.lat BETWEEN least(s.y1, s.y2) - 0.1 AND greatest(s.y1, s.y2) + 0.1),
v AS (SELECT *, cos(radians(py)) * cos(radians(px)) AS p0, cos(radians(py)) * sin(radians(px)) AS p1,
             sin(radians(py)) AS p2, cos(radians(y1)) * cos(radians(x1)) AS a0,
             cos(radians(y1)) * sin(radians(x1)) AS a1, sin(radians(y1)) AS a2,
             cos(radians(y2)) * cos(radians(x2)) AS b0, cos(radians(y2)) * sin(radians(x2)) AS b1,
             sin(radians(y2)) AS b2 FROM cand),
n AS (SELECT *, a1 * b2 - a2 * b1 AS n0, a2 * b0 - a0 * b2 AS n1, a0 * b1 - a1 * b0 AS n2 FROM v),
k AS (SELECT *, n0 * n0 + n1 * n1 + n2 * n2 AS nn FROM n),
kk AS (SELECT *, (p0 * n0 + p1 * n1 + p2 * n2) / CASE WHEN nn > 1e-30 THEN nn ELSE 1.0 END AS kf
       FROM k),
c AS (SELECT *, p0 - kf * n0 AS c0, p1 - kf * n1 AS c1, p2 - kf * n2 AS c2 FROM kk),
w AS (SELECT *, nn > 1e-30
                AND ((a1 * c2 - a2 * c1) * n0 + (a2 * c0 - a0 * c2) * n1 + (a0 * c1 - a1 * c0) * n2) >= 0
                AND ((c1 * b2 - c2 * b1) * n0 + (c2 * b0 - c0 * b2) * n1 + (c0 * b1 - c1 * b0) * n2) >= 0
                AS on_arc,
             p0 * a0 + p1 * a1 + p2 * a2 >= p0 * b0 + p1 * b1 + p2 * b2 AS end_a FROM c),
nearest AS (SELECT road_id, event_id, event_date, px, py,
                   CASE WHEN on_arc THEN degrees(atan2(c1, c0)) WHEN end_a THEN x1 ELSE x2 END AS nlon,
                   CASE WHEN on_arc THEN degrees(atan2(c2, sqrt(c0 * c0 + c1 * c1)))
                        WHEN end_a THEN y1 ELSE y2 END AS nlat FROM w),
near AS (SELECT road_id, event_id, event_date, min(""" + lambert("px", "py", "nlon", "nlat") + """)
                AS distance_m
         FROM nearest GROUP BY road_id, event_id, event_date HAVING distance_m <= 5000.0)"""

_NEAR_BASE = f"WITH cur AS ({CURRENT_EVENTS_SQL}), {_POINTS}, {_PRIMARY}, {_NEAR}"

EVENTS_NEAR_ROADS_SQL = f"{_NEAR_BASE} SELECT * FROM near"

ROAD_WARNINGS_SQL = f"""{_NEAR_BASE}
SELECT near.road_id, count(*) AS events, CAST(sum(pts.fatalities) AS BIGINT) AS fatalities,
       max(near.event_date) AS last_event, min(near.distance_m) AS nearest_m
FROM near JOIN pts ON pts.event_id = near.event_id
WHERE near.event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-15' GROUP BY near.road_id
"""

ROAD_EVENT_COUNTS_SQL = f"""{_NEAR_BASE}
SELECT prim.id AS road_id, CAST(count(near.event_id) AS BIGINT) AS events
FROM prim LEFT JOIN near ON near.road_id = prim.id GROUP BY prim.id
"""

_OBSERVED = f"""
observed AS (
  SELECT prim.id AS road_id, CAST(count(near.event_id) AS BIGINT) AS events
  FROM prim LEFT JOIN near ON near.road_id = prim.id GROUP BY prim.id),
obs AS (
  SELECT o.road_id, o.events, m.lon, m.lat, l.length_m,
         o.events / CASE WHEN l.length_m = 0 THEN 1.0 ELSE l.length_m END AS risk
  FROM observed o JOIN mids m ON m.id = o.road_id JOIN lens l ON l.id = o.road_id)"""

_OBS_BASE = f"{_NEAR_BASE}, {_MIDS}, {_OBSERVED}"

ROAD_OBSERVED_RISK_SQL = f"{_OBS_BASE} SELECT * FROM obs"

_STOPS = """
listed AS (SELECT route_id, unnest(road_ids) AS road_id, generate_subscripts(road_ids, 1) AS pos
           FROM route_requests),
firsts AS (SELECT route_id, road_id, min(pos) AS pos FROM listed GROUP BY route_id, road_id),
stops AS (SELECT f.route_id, CAST(row_number() OVER (PARTITION BY f.route_id ORDER BY f.pos) - 1
                                  AS INTEGER) AS stop,
                 f.road_id, o.events, o.lon, o.lat, o.length_m, o.risk
          FROM firsts f JOIN obs o ON o.road_id = f.road_id)"""

ROUTE_STOPS_SQL = f"{_OBS_BASE}, {_STOPS} SELECT * FROM stops"

ROUTE_STOP_COSTS_SQL = f"""{_OBS_BASE}, {_STOPS}
SELECT a.route_id, a.stop AS src, b.stop AS dst,
       {haversine_km('a.lon', 'a.lat', 'b.lon', 'b.lat')}
       * (1 + coalesce(q.risk_weight, 1.0) * (a.risk + b.risk) / 2) AS cost_km
FROM stops a JOIN stops b ON a.route_id = b.route_id AND a.stop <> b.stop
JOIN route_requests q ON q.route_id = a.route_id
"""

ROUTE_CENTRES_SQL = f"""{_OBS_BASE}, {_STOPS}
SELECT route_id, avg(lat) AS lat, avg(lon) AS lon FROM stops GROUP BY route_id
"""

_GREEDY = """
costs AS (
  SELECT a.route_id, a.stop AS src, b.stop AS dst, b.road_id,
         """ + haversine_km("a.lon", "a.lat", "b.lon", "b.lat") + """
         * (1 + coalesce(q.risk_weight, 1.0) * (a.risk + b.risk) / 2) AS cost_km
  FROM stops a JOIN stops b ON a.route_id = b.route_id AND a.stop <> b.stop
  JOIN route_requests q ON q.route_id = a.route_id),
walk AS (
  SELECT route_id, 0 AS ord, stop AS cur, road_id, [stop] AS visited, CAST(NULL AS DOUBLE) AS leg_km
  FROM stops WHERE stop = 0
  UNION ALL
  SELECT w.route_id, w.ord + 1, nx.dst, nx.road_id, list_append(w.visited, nx.dst), nx.cost_km
  FROM walk w, LATERAL (
    SELECT c.dst, c.road_id, c.cost_km FROM costs c
    WHERE c.route_id = w.route_id AND c.src = w.cur AND NOT list_contains(w.visited, c.dst)
    ORDER BY c.cost_km, c.dst LIMIT 1) nx)"""

ROUTE_GREEDY_SQL = f"""WITH RECURSIVE cur AS ({CURRENT_EVENTS_SQL}), {_POINTS}, {_PRIMARY}, {_NEAR},
{_MIDS}, {_OBSERVED}, {_STOPS}, {_GREEDY}
SELECT route_id, CAST(ord AS INTEGER) AS "order", CAST(cur AS INTEGER) AS stop, road_id, leg_km
FROM walk
"""

SHIPPED_ROUTE_SQL = f"""WITH RECURSIVE cur AS ({CURRENT_EVENTS_SQL}), {_POINTS}, {_PRIMARY}, {_NEAR},
{_MIDS}, {_OBSERVED},
stops AS (
  SELECT 0 AS route_id, CAST(row_number() OVER (ORDER BY road_id) - 1 AS INTEGER) AS stop, *
  FROM (SELECT * FROM obs ORDER BY road_id LIMIT 20)),
route_requests AS (SELECT 0 AS route_id, 1.0 AS risk_weight),
{_GREEDY.strip()}
SELECT CAST(w.ord AS INTEGER) AS "order", w.road_id, s.events, s.lon, s.lat, s.length_m, s.risk
FROM walk w JOIN stops s ON s.stop = w.cur
"""

EVENT_POINTS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL}),
p AS (SELECT event_id, {iso_date('event_date')} AS event_date,
             {decimal('longitude')} AS lon, {decimal('latitude')} AS lat FROM cur)
SELECT event_id, event_date,
       CASE WHEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
            THEN struct_pack(lon := lon, lat := lat) END AS geom
FROM p
"""
