"""DuckDB statement of the three sources' country-month totals side by side."""

from hazardlens.functions.sql_text import integer, month_number
from hazardlens.operators.feed_sql import COUNTRY_MONTH_TOTALS_SQL
from hazardlens.operators.monthly_sql import DISTRICT_COUNTRY_TOTALS_SQL

COUNTRY_MONTH_RECONCILIATION_SQL = f"""
WITH f AS (SELECT iso, year, month, sum(events) AS e, sum(fatalities) AS d FROM ({COUNTRY_MONTH_TOTALS_SQL})
           WHERE iso <> '' GROUP BY ALL),
w AS (SELECT t.iso, t.year, t.month, t.events AS e, t.fatalities AS d
      FROM ({DISTRICT_COUNTRY_TOTALS_SQL}) t
      JOIN (SELECT file_name, max(landed_at) AS landed_at FROM district_months GROUP BY file_name) l USING (file_name)
      WHERE t.iso <> ''
      QUALIFY row_number() OVER (PARTITION BY t.iso, t.year, t.month
                                 ORDER BY l.landed_at DESC, t.file_name COLLATE "binary" DESC) = 1),
n AS (SELECT iso, year, month, sum(e) AS e, sum(d) AS d
      FROM (SELECT DISTINCT c.iso3 AS iso, {integer('year', 'INTEGER')} AS year, {month_number('month')} AS month,
                   {integer('events')} AS e, {integer('fatalities')} AS d
            FROM national_months m JOIN country_codes c ON c.country = m.country)
      WHERE iso <> '' AND year IS NOT NULL AND month IS NOT NULL GROUP BY iso, year, month)
SELECT iso, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(f.e AS BIGINT) AS feed_events, CAST(w.e AS BIGINT) AS workbook_events, CAST(n.e AS BIGINT) AS national_events,
       CAST(f.d AS BIGINT) AS feed_fatalities, CAST(w.d AS BIGINT) AS workbook_fatalities,
       CAST(n.d AS BIGINT) AS national_fatalities,
       CASE WHEN count(f.e) + count(w.e) + count(n.e) > 1
            THEN CAST(greatest(f.e, w.e, n.e) - least(f.e, w.e, n.e) AS BIGINT) END AS events_gap
FROM f FULL JOIN w USING (iso, year, month) FULL JOIN n USING (iso, year, month)
GROUP BY iso, year, month, f.e, w.e, n.e, f.d, w.d, n.d
"""
