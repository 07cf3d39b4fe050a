"""DuckDB reference SQL for the queries in :mod:`airshed.plans.quality`."""

from airshed.plans import sql_fragments as sql

PARSE_EVENT_TIMES = f"""
SELECT event_seq, {sql.parse_batch_time("event_time")} AS batch_ts,
       {sql.parse_report_date("event_time")} AS lake_date, {sql.parse_serving_time("event_time")} AS serving_ts
FROM lake_events
"""

COMPARE_REPORT_ROUTES = f"""
WITH measured AS (
    SELECT *, {sql.number("pm2_5concmassindividual_value")} AS pm25
    FROM portal_rows WHERE pm25 IS NOT NULL),
routed AS (
    SELECT {sql.parse_report_date("measurement_time")} AS event_date, pm25 AS main, NULL AS batch
    FROM measured
    UNION ALL
    SELECT ({sql.parse_batch_time("measurement_time")})::DATE, NULL, pm25
    FROM measured WHERE datasourceid <> '')
SELECT event_date, count(main) AS main_readings, avg(main) AS main_avg_pm25,
       count(batch) AS batch_readings, avg(batch) AS batch_avg_pm25
FROM routed WHERE event_date IS NOT NULL GROUP BY event_date
"""

PORTAL_COLUMN_PROFILE = f"""
SELECT column_name, count(*) - count(content) AS blank_count, count(number) AS number_count,
       count(DISTINCT content) AS distinct_count, min(number) AS min_number,
       max(number) AS max_number, max(length(coalesce(cell, '')))::INT AS max_length
FROM (SELECT *, nullif({sql.trim_whitespace("cell")}, '') AS content, {sql.number("cell")} AS number
      FROM portal_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no))))
GROUP BY column_name
"""

LAKE_KEY_CENSUS = f"""
WITH {sql.VISIBLE_LINES},
entries AS (
    SELECT file_path, entry.key AS json_key, entry.type AS kind
    FROM visible_lines, json_each(payload) AS entry
    QUALIFY row_number() OVER (PARTITION BY line_id, entry.key ORDER BY entry.id DESC) = 1)
SELECT json_key, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       count(*) FILTER (kind = 'VARCHAR') AS string_count,
       count(*) FILTER (kind = 'NULL') AS null_count
FROM entries GROUP BY json_key
"""

SENSOR_ID_VARIANTS = f"""
SELECT *, first(sensor_id) OVER alike AS usual_id,
       first(event_count) OVER alike AS usual_event_count
FROM (SELECT sensor_id, count(*) AS event_count FROM lake_events GROUP BY sensor_id)
WINDOW alike AS (
    PARTITION BY upper({sql.trim_whitespace("sensor_id")}) ORDER BY event_count DESC, sensor_id)
QUALIFY sensor_id <> usual_id
"""

TOPIC_OFFSET_AUDIT = f"""
WITH messages AS (
    SELECT {sql.MESSAGE_ID}, count(*) AS copies,
           offset_no - 1 - lag(offset_no) OVER (PARTITION BY topic, partition_no ORDER BY offset_no)
               AS skipped,
           octet_length(msg_value) > 0
               AND offset_no > min(offset_no) OVER (PARTITION BY topic, partition_no, msg_value)
               AS resent
    FROM topic_messages GROUP BY {sql.MESSAGE_ID}, msg_value)
SELECT topic, partition_no, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS gap_count, count(*) FILTER (resent) AS resent_messages
FROM messages GROUP BY topic, partition_no
"""

INGESTION_LAG_BY_DAY = f"""
WITH {sql.TIMED_EVENTS},
lags AS (
    SELECT event_date,
           date_diff('second', event_ts, date_trunc('second', {sql.parse_batch_time("ingestion_time")}))
               AS lag_s
    FROM timed_events)
SELECT event_date, count(*) AS event_count, count(*) FILTER (lag_s > 3600) AS late_count,
       {sql.percentile("lag_s", 50)} AS median_lag_s, {sql.percentile("lag_s", 95)} AS p95_lag_s,
       max(lag_s) AS max_lag_s
FROM lags WHERE lag_s IS NOT NULL GROUP BY event_date
"""

SENSOR_OUTAGES = f"""
WITH {sql.TIMED_EVENTS}
SELECT sensor_id, event_ts AS last_seen,
       lead(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS next_seen,
       date_diff('second', last_seen, next_seen) AS gap_seconds
FROM timed_events QUALIFY gap_seconds > 7200
"""

STUCK_SENSOR_RUNS = f"""
WITH {sql.TIMED_EVENTS}, {sql.runs("readings", "pm25 = lag(pm25) OVER series")}
SELECT {sql.RUN_BOUNDS}, min(pm25) AS pm25
FROM runs GROUP BY sensor_id, run_no HAVING count(DISTINCT event_ts) >= 6
"""

PM25_SPIKES = f"""
WITH {sql.TIMED_EVENTS},
medians AS (
    SELECT sensor_id, event_date, {sql.percentile("pm25", 50)} AS day_median
    FROM readings GROUP BY sensor_id, event_date HAVING count(*) >= 12),
centred AS (
    SELECT *, abs(pm25 - day_median) AS deviation
    FROM readings JOIN medians USING (sensor_id, event_date)),
spreads AS (
    SELECT sensor_id, event_date, {sql.percentile("deviation", 50)} AS median_deviation
    FROM centred GROUP BY sensor_id, event_date)
SELECT event_seq, sensor_id, event_ts, pm25, day_median, median_deviation
FROM centred JOIN spreads USING (sensor_id, event_date)
WHERE median_deviation > 0 AND deviation > 8 * median_deviation
"""

_SAME_POSITION = (
    "latitude = lag(latitude) OVER series AND longitude = lag(longitude) OVER series"
)
SENSOR_POSITION_HISTORY = f"""
WITH {sql.TIMED_EVENTS}, {sql.runs(f"timed_events WHERE {sql.VALID_POSITION}", _SAME_POSITION)}
SELECT sensor_id, run_no::INT AS stay_no, latitude, longitude, min(event_ts) AS valid_from,
       lead(min(event_ts)) OVER (PARTITION BY sensor_id ORDER BY run_no) AS valid_to,
       count(*) AS event_count
FROM runs GROUP BY sensor_id, run_no, latitude, longitude
"""

SCREEN_LAKE_AND_REPORT = f"""
WITH {sql.TIMED_EVENTS},
latest AS (
    FROM timed_events QUALIFY event_seq = max(event_seq) OVER (PARTITION BY sensor_id, event_ts)),
valid AS (FROM latest WHERE pm25 >= 0),
{sql.runs("valid", "pm25 = lag(pm25) OVER series")},
moving AS (FROM runs QUALIFY count(*) OVER (PARTITION BY sensor_id, run_no) < 6),
centred AS (
    SELECT *, abs(pm25 - quantile_disc(pm25, 0.5) OVER (PARTITION BY sensor_id, event_date)) AS gap
    FROM moving),
kept AS (
    SELECT event_seq, pm25, quantile_disc(gap, 0.5) OVER sensor_day AS spread FROM centred
    WINDOW sensor_day AS (PARTITION BY sensor_id, event_date)
    QUALIFY count(*) OVER sensor_day < 12 OR spread = 0 OR gap <= 8 * spread)
SELECT timed_events.event_date, count(*) - count(latest.event_seq) AS superseded_rows,
       count(latest.event_seq) - count(valid.event_seq) AS invalid_rows,
       count(valid.event_seq) - count(moving.event_seq) AS stuck_rows,
       count(moving.event_seq) - count(kept.event_seq) AS spike_rows,
       count(kept.event_seq) AS kept_rows,
       avg(timed_events.pm25) AS raw_avg_pm25, avg(kept.pm25) AS screened_avg_pm25
FROM timed_events LEFT JOIN latest USING (event_seq) LEFT JOIN valid USING (event_seq)
LEFT JOIN moving USING (event_seq) LEFT JOIN kept USING (event_seq)
GROUP BY timed_events.event_date
"""
