"""DuckDB reference SQL for the queries in :mod:`airshed.plans.ingestion`."""

from airshed.plans import sql_fragments as sql

# Excludes ingestion_time, which depends on when the job runs.
PUBLISHED_FIELDS = f"""
WITH {sql.build_mapped_export_ctes("ingest")}
SELECT line_id, {sql.clean_published_text(sql.get_mapped_cell("event_time"))} AS event_time,
       coalesce({sql.clean_published_text(sql.get_mapped_cell("sensor_id"))}, 'unknown_sensor') AS sensor_id,
       {sql.build_select_list(sql.MEASURES, lambda name: sql.number(sql.get_mapped_cell(name)))}
FROM bound_lines
"""

EXPORT_HEADER_NAMES = f"""
WITH RECURSIVE {sql.EXPORT_HEADERS}, {sql.HEADER_CELLS},
naming AS (
    SELECT file_id, 0 AS next_cell, []::VARCHAR[] AS given FROM headers
    UNION ALL
    SELECT naming.file_id, next_cell + 1, list_append(given, [
        candidate
        FOR candidate IN [base || if(n = 1, '', '_' || n) FOR n IN range(1, next_cell + 2)]
        IF NOT list_contains(given, candidate)][1])
    FROM naming
    JOIN (SELECT *, coalesce(nullif(snake_name, ''), 'column') AS base FROM header_cells) AS cell
        ON cell.file_id = naming.file_id AND cell.cell_no = next_cell)
SELECT cell.file_id, cell_no, original_name, given[-1] AS column_name
FROM header_cells AS cell JOIN naming ON naming.file_id = cell.file_id AND next_cell = cell_no + 1
"""

EXPORT_HEADER_BINDING = f"""
WITH {sql.EXPORT_HEADERS}, {sql.COLUMN_MAPPINGS}
SELECT file_id, rule_set, field_name, cell_no, file_accepted
FROM bindings JOIN bound_files USING (file_id, rule_set)
"""

EXPORT_FILE_PREVIEWS = f"""
WITH {sql.EXPORT_HEADERS}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id)::INT AS preview_no,
       line_id, line_text
FROM export_lines JOIN headers USING (file_id)
WHERE line_id > header_id
  AND {sql.trim_whitespace(f"array_to_string({sql.split_csv_line('line_text')}, '')")} <> ''
QUALIFY preview_no <= 5
"""

VALIDATE_PORTAL_READINGS = f"""
SELECT *, CASE WHEN sensor_id IS NULL THEN 'no_sensor'
               WHEN event_ts IS NULL THEN 'bad_time'
               WHEN pm25 IS NULL AND no2 IS NULL THEN 'no_pollutant'
               ELSE 'valid' END AS verdict
FROM (SELECT row_no, nullif(datasourceid, '') AS sensor_id, nullif(sensor_name, '') AS sensor_name,
             {sql.parse_batch_time("measurement_time")} AS event_ts, event_ts::DATE AS event_date,
             {sql.number("pm2_5concmassindividual_value")} AS pm25,
             {sql.number("no2concindividual_value")} AS no2,
             {sql.build_select_list(("latitude", "longitude"), sql.number)}
      FROM portal_rows)
"""

LAKE_EVENT_EXTRACT = (
    f"WITH {sql.LINE_EVENTS} SELECT * EXCLUDE (event_date) FROM line_events"
)

_MEASUREMENT_FIELDS = ("event_time", "sensor_id", *sql.STORED_MEASURES)
READ_MEASUREMENTS_BY_FORMAT = f"""
WITH {sql.VISIBLE_LINES},
headers AS (
    SELECT file_path AS file_id, min(line_id) AS header_id, arg_min(line, line_id) AS header
    FROM visible_lines WHERE line <> '' GROUP BY file_path),
{sql.COLUMN_MAPPINGS}
SELECT line_id, 'json' AS file_format, {sql.JSON_MEASUREMENT}
FROM visible_lines JOIN headers ON file_id = file_path
WHERE header LIKE '{{%' AND payload IS NOT NULL
UNION ALL
SELECT line_id, 'csv',
       {sql.build_select_list(_MEASUREMENT_FIELDS, lambda name: sql.cleaned(sql.get_mapped_cell(name)))}
FROM (SELECT line_id, places, {sql.split_csv_line("line")} AS cells
      FROM headers JOIN bound_files USING (file_id, header_id)
      JOIN visible_lines ON file_id = file_path
      WHERE header NOT LIKE '{{%' AND rule_set = 'serving' AND file_accepted
        AND line_id > header_id AND line <> '')
"""

TOPIC_SNAPSHOT = f"""
SELECT row_number() OVER (ORDER BY {sql.ARRIVAL_ORDER})::INT AS list_no, {sql.MESSAGE_ID},
       nullif({sql.decode_utf8("msg_key")}, '') AS key_text,
       {sql.decode_utf8("msg_value")} AS value_text
FROM (SELECT DISTINCT * FROM topic_messages ORDER BY {sql.ARRIVAL_ORDER} LIMIT 500)
"""

UNION_EVENT_SHARDS = f"""
WITH {sql.VISIBLE_LINES}
SELECT 'lake_lines' AS source_table, line_id AS source_no,
       {sql.build_select_list(("event_time", "ingestion_time", "sensor_id"), sql.field)},
       {sql.build_select_list(sql.MEASURES, lambda name: sql.number(sql.field(name)))}
FROM visible_lines WHERE in_part_file AND payload IS NOT NULL
UNION ALL
SELECT 'lake_events', event_seq, event_time, ingestion_time, sensor_id,
       {sql.build_select_list(sql.MEASURES, sql.finite)}
FROM lake_events
"""

COMPACT_LAKE_BY_DAY = f"""
WITH {sql.TIMED_EVENTS}
SELECT sensor_id, event_ts, event_date, event_seq, {", ".join(sql.MEASURES)},
       count(*) OVER versions AS copies
FROM timed_events
WINDOW versions AS (PARTITION BY sensor_id, event_ts)
QUALIFY event_seq = max(event_seq) OVER versions
"""

ARCHIVE_TOPIC_BY_OFFSET_RANGE = f"""
SELECT topic, partition_no, (message_no - 1) // 500 + 1 AS range_no,
       min(offset_no) AS start_offset, max(offset_no) AS end_offset, count(*) AS message_count,
       count(*) FILTER ({sql.parse_json_object("value_text")} IS NULL) AS malformed_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min({sql.utc("broker_ts")}) AS earliest_ts, max({sql.utc("broker_ts")}) AS latest_ts
FROM (SELECT *, try(decode(msg_value)) AS value_text,
             row_number() OVER (PARTITION BY topic, partition_no ORDER BY offset_no) AS message_no
      FROM (SELECT DISTINCT * FROM topic_messages))
GROUP BY ALL
"""
