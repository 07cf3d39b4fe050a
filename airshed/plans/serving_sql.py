"""DuckDB reference SQL for the queries in :mod:`airshed.plans.serving`."""

from airshed.plans import sql_fragments as sql


def _build_keyed_cte(source_table: str) -> str:
    return f"""
keyed AS MATERIALIZED (
    SELECT *, {sql.row_key("sensor_id", "event_ts")} AS row_key,
           strftime(event_ts, '%Y-%m-%d') AS event_date, strftime(event_ts, '%H') AS event_hour
    FROM (SELECT *, {sql.parse_serving_time("event_time")} AS event_ts FROM {source_table}))"""


_KEYED_LAKE_LINES = f"""{sql.VISIBLE_LINES},
measurements AS MATERIALIZED (
    SELECT *, {sql.JSON_MEASUREMENT} FROM visible_lines WHERE in_part_file),
{_build_keyed_cte("measurements")}"""

_BULK_ROWS = """
SELECT line_id, row_key, pm25, no2, latitude, longitude, event_date, event_hour
FROM keyed WHERE row_key IS NOT NULL
"""

_REQUESTS_AND_ROWS = f"""
requests AS (
    SELECT request_id, sensor_id, {sql.safe_id("sensor_id")} AS safe_id,
           {sql.build_select_list(("from_ts", "to_ts"), sql.utc)}
    FROM serving_requests),
stored AS (
    SELECT row_key, row_key[:-17] AS safe_id,
           try_strptime(row_key[-16:], '_%Y%m%dT%H%M%S') AS reading_ts, m.pm25, m.no2
    FROM serving_store)"""

SERVING_BULK_FILE_FROM_LAKE = f"WITH {_KEYED_LAKE_LINES} {_BULK_ROWS}"

_MEASUREMENT_FIELDS = ("event_time", "sensor_id", *sql.STORED_MEASURES)
_KEYED_EXPORT_LINES = f"""{sql.build_mapped_export_ctes("serving")},
measurements AS MATERIALIZED (
    SELECT line_id, {sql.build_select_list(_MEASUREMENT_FIELDS, lambda name: sql.cleaned(sql.get_mapped_cell(name)))}
    FROM bound_lines),
{_build_keyed_cte("measurements")}"""

SERVING_BULK_FILE_FROM_EXPORTS = f"WITH {_KEYED_EXPORT_LINES} {_BULK_ROWS}"

EXPORTS_TO_SERVING_LOAD = f"""
WITH {_KEYED_EXPORT_LINES},
lines AS (
    SELECT file_id, row_key, file_id = min(file_id) OVER (PARTITION BY row_key)
               AND row_key NOT IN (SELECT row_key FROM serving_store) AS is_new
    FROM keyed JOIN export_lines USING (line_id)),
files AS (
    SELECT file_id, arg_min(field_name, list_position(
               ['time', 'sensor', 'pm25', 'no2', 'latitude', 'longitude'], field_name))
               FILTER (cell_no IS NULL) AS missing_field
    FROM bindings WHERE rule_set = 'serving' GROUP BY file_id)
SELECT files.file_id, if(missing_field IS NULL, 'loaded', 'failed') AS status, missing_field,
       count(row_key) AS rows_written, count(lines.file_id) - rows_written AS rows_skipped,
       count(DISTINCT row_key) FILTER (is_new) AS keys_added,
       count(DISTINCT row_key) - keys_added AS keys_replaced,
       (sum(keys_added) OVER (ORDER BY files.file_id)
           + (SELECT count(*) FROM serving_store))::BIGINT AS table_rows
FROM files LEFT JOIN lines ON lines.file_id = files.file_id
GROUP BY files.file_id, missing_field
"""

SERVING_TABLE_UPSERT = f"""
SELECT * EXCLUDE (line_id)
FROM (FROM ({SERVING_BULK_FILE_FROM_LAKE})
      UNION ALL SELECT NULL, row_key, {sql.STORED_CELLS} FROM serving_store)
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY line_id DESC NULLS LAST) = 1
"""

SERVING_LOAD_AUDIT = f"""
WITH {_KEYED_LAKE_LINES}
SELECT file_path, count(row_key) AS rows_written,
       count(*) FILTER (payload IS NOT NULL AND row_key IS NULL) AS rows_skipped,
       count(*) FILTER (payload IS NULL AND line <> '') AS bad_lines
FROM keyed GROUP BY file_path
"""

SERVING_SCAN_FIRST_ROWS = f"""
SELECT row_number() OVER (ORDER BY row_key)::INT AS scan_no, row_key, {sql.STORED_CELLS}
FROM serving_store QUALIFY scan_no <= 10
"""

_HAS_NON_NUMERIC_MEASURE = " OR ".join(
    f"({sql.number(name)} IS NULL AND {sql.trim_whitespace(name)} <> '')"
    for name in sql.STORED_MEASURES
)
SERVING_CELL_AUDIT = f"""
SELECT key_ts::DATE AS key_date, count(*) AS row_count, count(*) FILTER (has_junk) AS with_junk,
       count(*) FILTER (pm25 IS NULL AND no2 IS NULL) AS without_pollutant,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS without_position,
       count(*) FILTER (event_date IS DISTINCT FROM strftime(key_ts, '%Y-%m-%d')
                        OR event_hour IS DISTINCT FROM strftime(key_ts, '%H')) AS misdated
FROM (SELECT try_strptime(row_key[-16:], '_%Y%m%dT%H%M%S') AS key_ts, {_HAS_NON_NUMERIC_MEASURE} AS has_junk,
             {sql.build_select_list(sql.STORED_MEASURES, sql.number)}, event_date, event_hour
      FROM (SELECT row_key, {sql.STORED_CELLS} FROM serving_store))
GROUP BY key_date
"""

SERVING_POINT_LOOKUPS = f"""
WITH {_REQUESTS_AND_ROWS}
SELECT request_id, asked.row_key, serving_store.row_key IS NOT NULL AS found, {sql.STORED_CELLS}
FROM (SELECT request_id, {sql.row_key("sensor_id", "from_ts")} AS row_key FROM requests) AS asked
LEFT JOIN serving_store ON serving_store.row_key = asked.row_key
"""

SERVING_RANGE_SCANS = f"""
WITH {_REQUESTS_AND_ROWS}
SELECT request_id, row_key, reading_ts, pm25, no2
FROM requests JOIN stored USING (safe_id) WHERE reading_ts >= from_ts AND reading_ts < to_ts
"""

SERVING_AS_OF_LOOKUPS = f"""
WITH {_REQUESTS_AND_ROWS}
SELECT request_id, row_key, reading_ts, pm25, no2
FROM requests ASOF LEFT JOIN stored ON requests.safe_id = stored.safe_id AND from_ts >= reading_ts
"""

SERVING_KEY_COLLISIONS = f"""
WITH {_build_keyed_cte("lake_events")}
SELECT row_key, count(*) AS row_count, count(DISTINCT {sql.cleaned("sensor_id")}) AS sensor_ids,
       count(DISTINCT {sql.finite("pm25")}) AS pm25_values, max(event_seq) AS winning_seq
FROM keyed WHERE row_key IS NOT NULL GROUP BY row_key HAVING row_count > 1
"""

LAKE_SERVING_RECONCILIATION = f"""
WITH {_build_keyed_cte("lake_events")},
lake AS (
    SELECT row_key, {sql.finite("pm25")} AS lake_pm25, {sql.finite("no2")} AS lake_no2
    FROM keyed WHERE row_key IS NOT NULL
    QUALIFY event_seq = max(event_seq) OVER (PARTITION BY row_key)),
stored AS (
    SELECT row_key, {sql.number("m.pm25")} AS stored_pm25, {sql.number("m.no2")} AS stored_no2
    FROM serving_store)
SELECT coalesce(lake.row_key, stored.row_key) AS row_key,
       CASE WHEN stored.row_key IS NULL THEN 'not_loaded'
            WHEN lake.row_key IS NULL THEN 'not_in_lake' ELSE 'differs' END AS status,
       lake_pm25, lake_no2, stored_pm25, stored_no2
FROM lake FULL JOIN stored ON lake.row_key = stored.row_key
WHERE status <> 'differs' OR lake_pm25 IS DISTINCT FROM stored_pm25
   OR lake_no2 IS DISTINCT FROM stored_no2
"""
