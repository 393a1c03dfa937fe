"""DuckDB statements of what the workbook and monthly-report jobs return,
over the landed tables registered as views under their own names."""

from hazardlens.functions.sql_text import integer, month_number, trim


def _blank_or_int(c: str) -> str:
    return f"({c} IS NULL OR {trim(c)} = '' OR {integer(c)} IS NOT NULL)"


READABLE = (f"{month_number('month')} IS NOT NULL AND {integer('year', 'INTEGER')} IS NOT NULL "
            f"AND {_blank_or_int('events')} AND {_blank_or_int('fatalities')}")

DISTRICT_MONTH_TIDY_SQL = f"""
SELECT file_name, sheet_row, {trim('country')} AS country, upper({trim('iso3')}) AS iso3,
       {trim('admin1')} AS admin1, {trim('admin1_pcode')} AS admin1_pcode,
       {trim('admin2')} AS admin2, {trim('admin2_pcode')} AS admin2_pcode,
       CAST({month_number('month')} AS INTEGER) AS month,
       {integer('year', 'INTEGER')} AS year,
       coalesce({integer('events')}, 0) AS events,
       coalesce({integer('fatalities')}, 0) AS fatalities
FROM district_months WHERE {READABLE}
"""

DISTRICT_COUNTRY_TOTALS_SQL = f"""
SELECT file_name, iso3 AS iso, year, month, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM ({DISTRICT_MONTH_TIDY_SQL}) t GROUP BY file_name, iso3, year, month
"""

MONTHLY_RAW_SQL = f"""
SELECT file_name, sheet_row, landed_at, {trim('month')} AS event_month,
       {integer('year', 'INTEGER')} AS event_year, admin1, admin2,
       {integer('events')} AS events, {integer('fatalities')} AS fatalities,
       make_date({integer('year', 'INTEGER')}, {month_number('month')}, 1) AS month_start
FROM district_months WHERE {READABLE}
"""

ROW_HASH_SQL = f"""
SELECT file_name, sheet_row,
       md5(concat_ws('‖', event_month, CAST(event_year AS VARCHAR), admin2,
                     CAST(coalesce(fatalities, 0) AS VARCHAR))) AS _row_hash
FROM ({MONTHLY_RAW_SQL}) r
"""

STAGING_SQL = f"""
SELECT r.*, md5(concat_ws('‖', event_month, CAST(event_year AS VARCHAR), admin2,
                          CAST(coalesce(fatalities, 0) AS VARCHAR))) AS _row_hash,
       landed_at AS _loaded_at
FROM ({MONTHLY_RAW_SQL}) r
"""

STAGING_RETENTION_SQL = f"""
WITH s AS ({STAGING_SQL})
SELECT * FROM s WHERE _loaded_at >= (SELECT max(landed_at) FROM s) - INTERVAL 720 HOUR
"""

# Clean rows without their surrogate ids, whose values are open.
CLEAN_ROWS_SQL = f"""
SELECT _row_hash, event_month, event_year, admin1, admin2, events, fatalities, month_start,
       _loaded_at
FROM ({STAGING_SQL}) s
QUALIFY row_number() OVER (PARTITION BY _row_hash ORDER BY _loaded_at, file_name, sheet_row) = 1
"""

LATEST_SNAPSHOT_SQL = """
SELECT file_name, min(landed_at) AS landed_at, count(*) AS rows FROM district_months
WHERE file_name GLOB '*monthly*' GROUP BY file_name ORDER BY file_name DESC LIMIT 1
"""

MONTHLY_TOTALS_SQL = f"""
SELECT month_start, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM ({CLEAN_ROWS_SQL}) c GROUP BY month_start
"""

TRAILING_TOTALS_SQL = f"""
SELECT month_start, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM ({CLEAN_ROWS_SQL}) c WHERE month_start >= DATE '2025-12-01' GROUP BY month_start
"""

DASHBOARD_SLICE_SQL = f"""
WITH recent AS (SELECT * FROM ({CLEAN_ROWS_SQL}) c WHERE month_start >= DATE '2026-01-01')
SELECT _row_hash, month_start, admin1, admin2, events, fatalities FROM recent
WHERE month_start >= (SELECT max(month_start) FROM recent) - INTERVAL 11 MONTH
"""

HEADLINE_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(events), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities
FROM ({DASHBOARD_SLICE_SQL}) s
"""

SLICE_MONTHLY_TOTALS_SQL = f"""
SELECT month_start, CAST(coalesce(sum(events), 0) AS BIGINT) AS events,
       CAST(coalesce(sum(fatalities), 0) AS BIGINT) AS fatalities
FROM ({DASHBOARD_SLICE_SQL}) s GROUP BY month_start
"""

SLICE_MONTHLY_LONG_SQL = f"""
WITH t AS ({SLICE_MONTHLY_TOTALS_SQL})
SELECT month_start, 'events' AS metric, events AS count FROM t
UNION ALL SELECT month_start, 'fatalities', fatalities FROM t
"""

DISTRICT_HEATMAP_SQL = f"""
WITH s AS (SELECT * FROM ({DASHBOARD_SLICE_SQL}) x WHERE admin2 IS NOT NULL),
     d AS (SELECT DISTINCT admin2 FROM s), m AS (SELECT DISTINCT month_start FROM s),
     agg AS (SELECT admin2, month_start, coalesce(sum(events), 0) AS events FROM s
             GROUP BY admin2, month_start)
SELECT d.admin2, m.month_start, CAST(coalesce(agg.events, 0) AS BIGINT) AS events
FROM d CROSS JOIN m LEFT JOIN agg ON agg.admin2 = d.admin2 AND agg.month_start = m.month_start
"""

TOP_DISTRICTS_SQL = f"""
WITH t AS (SELECT admin2, CAST(coalesce(sum(events), 0) AS BIGINT) AS events
           FROM ({DASHBOARD_SLICE_SQL}) s WHERE admin2 IS NOT NULL GROUP BY admin2)
SELECT admin2, events,
       CAST(row_number() OVER (ORDER BY events DESC, admin2 COLLATE "binary") AS INTEGER) AS rank
FROM t ORDER BY rank LIMIT 10
"""

REGION_LIST_SQL = f"""
WITH r AS (SELECT DISTINCT admin1 FROM ({CLEAN_ROWS_SQL}) c
           WHERE month_start >= DATE '2026-01-01' AND admin1 IS NOT NULL)
SELECT admin1, CAST(row_number() OVER (ORDER BY admin1 COLLATE "binary") AS INTEGER) AS rank
FROM r
"""

REGION_EVENT_PIVOT_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_ROWS_SQL}) c WHERE month_start >= DATE '2026-01-01'),
     r AS (SELECT DISTINCT admin1 FROM s), m AS (SELECT DISTINCT month_start FROM s),
     agg AS (SELECT admin1, month_start, coalesce(sum(events), 0) AS events FROM s
             GROUP BY admin1, month_start)
SELECT r.admin1, m.month_start, CAST(coalesce(agg.events, 0) AS BIGINT) AS events
FROM r CROSS JOIN m LEFT JOIN agg
  ON agg.admin1 IS NOT DISTINCT FROM r.admin1 AND agg.month_start = m.month_start
"""

REGION_FATALITY_RANKING_SQL = f"""
WITH s AS (SELECT * FROM ({CLEAN_ROWS_SQL}) c WHERE month_start >= DATE '2025-12-01'),
     r AS (SELECT DISTINCT admin1 FROM s), m AS (SELECT DISTINCT month_start FROM s),
     agg AS (SELECT admin1, month_start, coalesce(sum(fatalities), 0) AS fatalities FROM s
             GROUP BY admin1, month_start),
     g AS (SELECT r.admin1, m.month_start, coalesce(agg.fatalities, 0) AS fatalities
           FROM r CROSS JOIN m LEFT JOIN agg
             ON agg.admin1 IS NOT DISTINCT FROM r.admin1 AND agg.month_start = m.month_start),
     tot AS (SELECT admin1, sum(fatalities) AS total FROM g GROUP BY admin1),
     rk AS (SELECT admin1, total, row_number() OVER (
              ORDER BY total DESC, admin1 COLLATE "binary" ASC NULLS LAST) AS rank FROM tot)
SELECT g.admin1, strftime(g.month_start, '%Y-%m') AS month, CAST(g.fatalities AS BIGINT) AS fatalities,
       CAST(rk.total AS BIGINT) AS total, CAST(rk.rank AS INTEGER) AS rank
FROM g JOIN rk ON g.admin1 IS NOT DISTINCT FROM rk.admin1
"""

TOP_REGIONS_SQL = f"""
WITH t AS (SELECT admin1, CAST(sum(events) AS BIGINT) AS events,
                  CAST(sum(fatalities) AS BIGINT) AS fatalities
           FROM ({CLEAN_ROWS_SQL}) c WHERE month_start >= DATE '2026-01-01' GROUP BY admin1)
SELECT admin1, events, fatalities,
       CAST(row_number() OVER (ORDER BY events DESC NULLS FIRST,
                               admin1 COLLATE "binary" ASC NULLS FIRST) AS INTEGER) AS rank
FROM t ORDER BY rank LIMIT 10
"""

TOP_MONTHS_SQL = f"""
SELECT month_start, events, fatalities,
       CAST(row_number() OVER (ORDER BY events DESC NULLS LAST, month_start) AS INTEGER) AS rank
FROM ({TRAILING_TOTALS_SQL}) t ORDER BY rank LIMIT 10
"""

NATIONAL_SERIES_SQL = f"""
WITH t AS (SELECT country, {integer('year', 'INTEGER')} AS year,
                  CAST({month_number('month')} AS INTEGER) AS month,
                  {integer('events')} AS events, {integer('fatalities')} AS fatalities
           FROM national_months)
SELECT *, CAST(row_number() OVER (ORDER BY country COLLATE "binary", year, month,
                                  events NULLS FIRST, fatalities NULLS FIRST) AS INTEGER) AS rank
FROM t
"""

DISTRICT_MONTH_HISTORY_SQL = f"""
WITH t AS (SELECT {trim('admin2_pcode')} AS admin2_pcode, {integer('year', 'INTEGER')} AS year,
                  CAST({month_number('month')} AS INTEGER) AS month, landed_at, file_name, sheet_row,
                  coalesce({integer('events')}, 0) AS events, coalesce({integer('fatalities')}, 0) AS fatalities
           FROM district_months WHERE {READABLE} AND {trim('admin2_pcode')} <> ''),
f AS (SELECT * FROM t QUALIFY row_number() OVER (
        PARTITION BY admin2_pcode, year, month, landed_at, file_name ORDER BY sheet_row) = 1),
c AS (SELECT *, lag((events, fatalities)) OVER w AS old, row_number() OVER w AS nth FROM f
      WINDOW w AS (PARTITION BY admin2_pcode, year, month ORDER BY landed_at, file_name))
SELECT admin2_pcode, year, month, CAST(row_number() OVER v AS INTEGER) AS version, events, fatalities,
       landed_at AS valid_from, lead(landed_at) OVER v AS valid_to
FROM c WHERE nth = 1 OR old <> (events, fatalities)
WINDOW v AS (PARTITION BY admin2_pcode, year, month ORDER BY landed_at, file_name)
"""
