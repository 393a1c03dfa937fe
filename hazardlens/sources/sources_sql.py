"""DuckDB statements of what the catalog and feed-reply jobs return."""

from hazardlens.functions.sql_text import integer, iso_date, lenient_whole, trim

LATEST_DOCS = """
SELECT package_id, result.name AS dataset, result.resources AS resources FROM catalog_packages
QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY fetched_at DESC) = 1
"""

RESOURCE_SEARCH_SQL = f"""
SELECT dataset, r.id AS resource_id, r.name AS name, r.url AS url,
       string_split(r.url, '/')[-1] AS file_name
FROM (SELECT dataset, unnest(resources) AS r FROM ({LATEST_DOCS}))
WHERE regexp_matches(r.name, 'monthly', 'i')
"""

PREFERRED_RESOURCE_SQL = f"""
WITH c AS (
  SELECT package_id, dataset, coalesce(
    list_filter(resources, lambda r: lower(r.url) LIKE '%.csv'
                                     AND contains(lower(r.name), 'admin2 by month'))[1],
    list_filter(resources, lambda r: lower(r.format) = 'csv')[1]) AS r
  FROM ({LATEST_DOCS}))
SELECT dataset, r.id AS resource_id, r.name AS name, r.url AS url, r.format AS format,
       CASE WHEN r.last_modified IS NULL OR r.last_modified = '' THEN r.revision_timestamp
            ELSE r.last_modified END AS version
FROM c WHERE r IS NOT NULL
"""

CHANGED_RESOURCES_SQL = f"""
SELECT p.dataset, p.resource_id, p.version AS last_modified, p.url AS download_url
FROM ({PREFERRED_RESOURCE_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM resource_manifest m
                  WHERE m.dataset = p.dataset AND m.resource_id = p.resource_id
                    AND m.last_modified IS NOT DISTINCT FROM p.version)
"""

UNRESOLVED_PACKAGES_SQL = f"""
SELECT package_id, dataset FROM ({LATEST_DOCS}) l
WHERE dataset NOT IN (SELECT dataset FROM ({PREFERRED_RESOURCE_SQL}) p WHERE dataset IS NOT NULL)
"""

_FIELDS = ["event_id", "event_id_cnty", "event_date", "iso", "country", "region", "latitude",
           "longitude", "fatalities", "event_type", "notes", "timestamp"]

FEED_RESPONSE_EVENTS_SQL = """
WITH u AS (
  SELECT * FROM feed_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.success') = 'BOOLEAN' AND json_extract_string(body, '$.success') = 'true'
    AND json_type(body, '$.data') = 'ARRAY')
SELECT response_id, CAST(i AS INTEGER) AS position, requested_at, """ + ", ".join(
    f"json_extract_string(body, '$.data[' || i || '].{k}') AS \"{k}\"" for k in _FIELDS) + """
FROM u, range(CAST(json_array_length(body, '$.data') AS BIGINT)) t(i)
"""

REPLY_TOTALS_SQL = f"""
WITH cur AS (
  SELECT * FROM ({FEED_RESPONSE_EVENTS_SQL}) WHERE {trim('event_id')} <> ''
  QUALIFY row_number() OVER (PARTITION BY {trim('event_id')} ORDER BY requested_at DESC,
    {integer('"timestamp"')} DESC NULLS LAST, response_id DESC, position DESC) = 1)
SELECT upper({trim('iso')}) AS iso, {trim(f"coalesce(country, upper({trim('iso')}))")} AS country,
       CAST(year({iso_date('event_date')}) AS INTEGER) AS year, CAST(month({iso_date('event_date')}) AS INTEGER) AS month,
       count(*) AS events, CAST(sum({lenient_whole('fatalities')}) AS BIGINT) AS fatalities
FROM cur WHERE iso IS NOT NULL AND {iso_date('event_date')} IS NOT NULL GROUP BY ALL
"""
