"""DuckDB statements of what the feed jobs return, over the landed tables
registered as views under their own names. Tests compare the jobs with them.
"""

from hazardlens.functions.sql_text import decimal, integer, iso_date, lenient_whole, trim

CURRENT_EVENTS_SQL = f"""
SELECT * FROM incident_feed
QUALIFY row_number() OVER (
  PARTITION BY event_id
  ORDER BY pulled_at DESC, pull_id DESC, {integer('"timestamp"')} DESC NULLS LAST) = 1
"""

CLEAN_EVENTS_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL})
SELECT event_id,
       upper({trim('iso')}) AS iso,
       {trim(f"coalesce(country, upper({trim('iso')}))")} AS country,
       {iso_date('event_date')} AS event_date,
       CAST(year({iso_date('event_date')}) AS INTEGER) AS year,
       CAST(month({iso_date('event_date')}) AS INTEGER) AS month,
       {lenient_whole('fatalities')} AS fatalities
FROM cur
WHERE iso IS NOT NULL AND {iso_date('event_date')} IS NOT NULL
"""

COUNTRY_MONTH_TOTALS_SQL = f"""
WITH c AS ({CLEAN_EVENTS_SQL})
SELECT iso, country, year, month, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM c GROUP BY iso, country, year, month
"""

COUNTRY_SERIES_SQL = f"""
WITH r AS ({COUNTRY_MONTH_TOTALS_SQL})
SELECT country, year, month, events, fatalities,
       CAST(row_number() OVER (ORDER BY year, month, country) AS INTEGER) AS rank
FROM r WHERE iso = 'XES'
"""

COUNTRY_LIST_SQL = """
SELECT country,
       CAST(row_number() OVER (ORDER BY country COLLATE "binary", iso, iso3) AS INTEGER) AS rank
FROM country_codes
"""

NAME_RESOLUTION_SQL = """
WITH req(item, name) AS (VALUES (0, 'Arvenia'), (1, 'coastal_belt'), (2, 'Kestmark'),
                               (3, 'arvenia'), (4, 'Nowhere'), (5, 'Arvenia')),
     c AS (SELECT country, min(iso) AS iso FROM country_codes GROUP BY country)
SELECT CAST(req.item AS INTEGER) AS item, req.name,
       CASE WHEN c.country IS NOT NULL THEN 'country'
            WHEN a.alias IS NOT NULL THEN 'region' ELSE 'missing' END AS kind,
       CASE WHEN c.country IS NOT NULL THEN c.iso
            WHEN a.alias IS NOT NULL THEN CAST(a.region_code AS VARCHAR) END AS code
FROM req LEFT JOIN c ON req.name = c.country LEFT JOIN region_aliases a ON req.name = a.alias
"""

PULL_SELECTION_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL}),
     isos AS (SELECT DISTINCT iso3 FROM country_codes WHERE country IN ('Arvenia', 'coastal_belt')),
     regs AS (SELECT DISTINCT region_name FROM region_aliases
              WHERE alias IN ('Arvenia', 'coastal_belt')
                AND alias NOT IN (SELECT country FROM country_codes))
SELECT cur.* FROM cur
WHERE {iso_date('event_date')} BETWEEN DATE '2026-12-15' - INTERVAL 14 DAY AND DATE '2026-12-15'
  AND (upper({trim('iso')}) IN (SELECT iso3 FROM isos) OR region IN (SELECT region_name FROM regs))
"""

# Each pull counted on its own from rows without event ids, where empty text is null.
PULL_ROLLUP_SQL = f"""
WITH r AS (SELECT pull_id, nullif(iso, '') AS iso, nullif(country, '') AS country, event_date, fatalities FROM incident_feed)
SELECT pull_id, upper({trim('iso')}) AS iso, {trim(f"coalesce(country, upper({trim('iso')}))")} AS country,
       CAST(year({iso_date('event_date')}) AS INTEGER) AS year, CAST(month({iso_date('event_date')}) AS INTEGER) AS month,
       count(*) AS events, CAST(sum({lenient_whole('fatalities')}) AS BIGINT) AS fatalities
FROM r WHERE iso IS NOT NULL AND {iso_date('event_date')} IS NOT NULL GROUP BY ALL
"""

# Events on the tiles of web maps; every zoom is counted from the events themselves.
EVENT_TILES_SQL = f"""
WITH cur AS ({CURRENT_EVENTS_SQL}),
p AS (SELECT {iso_date('event_date')} AS day, {decimal('longitude')} AS lon, {decimal('latitude')} AS lat, event_type FROM cur),
z AS (SELECT *, CAST(unnest(range(11)) AS INTEGER) AS zoom FROM p
      WHERE day IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
SELECT zoom, CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (lon + 180) / 360))) AS INTEGER) AS x,
       CAST(greatest(0, least(2 ** zoom - 1, floor(2 ** zoom * (
         1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2))) AS INTEGER) AS y,
       CAST(date_trunc('month', day) AS DATE) AS month_start, event_type, count(*) AS events
FROM z GROUP BY ALL
"""
