"""DuckDB reference SQL for the final results of the queries in :mod:`airshed.plans.streams`."""

from airshed.plans import sql_fragments as sql


def _parse_unquoted_number(name: str) -> str:
    is_quoted = f"json_type(payload, '$.{name}') = 'VARCHAR'"
    return f"CASE WHEN NOT {is_quoted} THEN {sql.number(sql.field(name))} END"


_PAYLOADS = f"""
payloads AS MATERIALIZED (
    SELECT {sql.utc("broker_ts")} AS broker_ts, {sql.MESSAGE_ID}, msg_value,
           {sql.parse_json_object("value_text")} AS payload
    FROM (SELECT *, try(decode(msg_value)) AS value_text FROM topic_messages))"""

_DELIVERIES = f"""{_PAYLOADS},
deliveries AS MATERIALIZED (
    SELECT {sql.ARRIVAL_ORDER}, {sql.build_select_list(("event_time", "ingestion_time"), sql.field)},
           coalesce(nullif({sql.field("sensor_id")}, ''), 'unknown_sensor') AS sensor_id,
           {sql.build_select_list(sql.MEASURES, _parse_unquoted_number)}
    FROM payloads),
timed_messages AS (
    FROM (SELECT DISTINCT *, {sql.parse_timestamp("event_time")} AS event_ts FROM deliveries)
    WHERE event_ts IS NOT NULL)"""

_LIVE_EVENTS = f"""{_PAYLOADS},
live_events AS (
    SELECT DISTINCT {sql.ARRIVAL_ORDER},
           {sql.build_select_list(("event_time", "ingestion_time", "sensor_id"), sql.field)},
           {sql.build_select_list(sql.MEASURES, lambda name: sql.number(sql.field(name)))},
           CASE WHEN payload IS NULL THEN {sql.decode_utf8("msg_value")} END AS raw_value
    FROM payloads)"""

STREAM_INGEST_TO_LAKE = f"""
WITH {_DELIVERIES}
SELECT * EXCLUDE ({sql.ARRIVAL_ORDER}), if(pm25 > 35, 1, 0) AS pm25_exceedance FROM deliveries
"""

STREAM_RUNNING_AVERAGES = f"""
WITH {_DELIVERIES}
SELECT sensor_id, avg(pm25) AS avg_pm25, avg(no2) AS avg_no2 FROM deliveries GROUP BY sensor_id
"""

STREAM_RUNNING_EXCEEDANCES = f"""
WITH {_DELIVERIES}
SELECT sensor_id, count(*) FILTER (pm25 > 35) AS pm25_exceedance_count
FROM deliveries GROUP BY sensor_id
"""

LIVE_EVENT_FEED = f"WITH {_LIVE_EVENTS} SELECT * EXCLUDE (broker_ts) FROM live_events"

LIVE_KPIS = f"""
WITH {_LIVE_EVENTS}
SELECT count(*) AS event_count, count(DISTINCT sensor_id) AS sensor_count, avg(pm25) AS avg_pm25,
       count(*) FILTER (pm25 > 35) AS exceedance_count
FROM live_events
"""

LIVE_TOP_PM25_SENSORS = f"""
WITH {_LIVE_EVENTS}
SELECT row_number() OVER (ORDER BY avg(pm25) DESC, sensor_id)::INT AS rank_no,
       sensor_id, avg(pm25) AS avg_pm25
FROM live_events WHERE sensor_id IS NOT NULL AND pm25 IS NOT NULL
GROUP BY sensor_id QUALIFY rank_no <= 10
"""

LIVE_TOP_EXCEEDANCES = f"""
WITH {_LIVE_EVENTS}
SELECT row_number() OVER (ORDER BY exceedance_count DESC, sensor_id)::INT AS rank_no, *
FROM (SELECT sensor_id, count(*) FILTER (pm25 > 35) AS exceedance_count
      FROM live_events WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
QUALIFY rank_no <= 10
"""

LIVE_LATEST_EVENTS = f"""
WITH {_LIVE_EVENTS}
SELECT row_number() OVER (ORDER BY {sql.ARRIVAL_ORDER})::INT AS list_no,
       {sql.MESSAGE_ID}, broker_ts, event_time, sensor_id, pm25, no2
FROM (FROM live_events ORDER BY {sql.ARRIVAL_ORDER_DESC} LIMIT 50)
"""

LIVE_MAP_POINTS = f"""
WITH {_LIVE_EVENTS}
SELECT {sql.MESSAGE_ID}, sensor_id, latitude, longitude, pm25
FROM live_events WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

STREAM_DAILY_PM25_REPORT = f"""
WITH {_DELIVERIES}
SELECT {sql.parse_report_date("event_time")} AS event_date, count(*) AS reading_count,
       avg(pm25) AS avg_pm25
FROM deliveries WHERE event_date IS NOT NULL AND pm25 IS NOT NULL GROUP BY event_date
"""

STREAM_HOURLY_WINDOWS = f"""
WITH {_DELIVERIES}
SELECT sensor_id, hour_start, count(*) FILTER (NOT late) AS event_count,
       count(*) FILTER (late) AS late_count, avg(pm25) FILTER (NOT late) AS avg_pm25,
       avg(no2) FILTER (NOT late) AS avg_no2,
       count(*) FILTER (NOT late AND pm25 > 35) AS exceedance_count
FROM (SELECT *, date_trunc('hour', event_ts) AS hour_start,
             broker_ts > hour_start + INTERVAL 3 HOUR AS late
      FROM timed_messages)
GROUP BY sensor_id, hour_start
"""

STREAM_SLIDING_DAY_EXCEEDANCES = f"""
WITH {_DELIVERIES}
SELECT sensor_id, period_start, count(*) AS reading_count, avg(pm25) AS avg_pm25
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18]))
                    AS period_start
      FROM timed_messages WHERE pm25 IS NOT NULL)
GROUP BY sensor_id, period_start HAVING round(avg(pm25), 6) > 35
"""

STREAM_SENSOR_SESSIONS = f"""
WITH {_DELIVERIES},
marked AS (
    SELECT *, event_ts > INTERVAL 2 HOUR
                  + lag(event_ts) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS after_silence
    FROM timed_messages),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY sensor_id ORDER BY event_ts)
                  AS session_no
    FROM marked)
SELECT sensor_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS event_count,
       avg(pm25) AS avg_pm25
FROM numbered GROUP BY sensor_id, session_no
"""

STREAM_CURRENT_CONDITIONS = f"""
WITH {_DELIVERIES}
SELECT sensor_id, event_ts, pm25, no2, latitude, longitude, if(pm25 > 35, 1, 0) AS pm25_exceedance
FROM timed_messages
WHERE event_ts <= broker_ts + INTERVAL 1 HOUR AND coalesce(pm25, no2) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts DESC, {sql.ARRIVAL_ORDER_DESC}) = 1
"""

STREAM_EXCEEDANCE_ALERTS = f"""
WITH {_DELIVERIES}
SELECT {sql.MESSAGE_ID}, sensor_id, event_ts, if(pm25 > 35, 'raised', 'cleared') AS alert, pm25
FROM timed_messages WHERE pm25 IS NOT NULL
QUALIFY (pm25 > 35)
    <> lag(pm25 > 35, 1, false) OVER (PARTITION BY sensor_id ORDER BY event_ts, {sql.ARRIVAL_ORDER})
"""

STREAM_UNUSUAL_READINGS = f"""
WITH {_DELIVERIES},
limits AS (
    SELECT sensor_id, {sql.percentile("pm25", 98)} AS usual_limit
    FROM lake_events WHERE isfinite(pm25) GROUP BY sensor_id HAVING count(*) >= 50)
SELECT DISTINCT {sql.MESSAGE_ID}, sensor_id, pm25, usual_limit
FROM deliveries JOIN limits USING (sensor_id) WHERE pm25 > usual_limit
"""

STREAM_SERVING_UPSERT = f"""
WITH {_DELIVERIES},
streamed AS (
    SELECT {sql.row_key("sensor_id", "event_ts")} AS row_key, pm25, no2, latitude, longitude,
           strftime(event_ts, '%Y-%m-%d') AS event_date, strftime(event_ts, '%H') AS event_hour
    FROM (SELECT *, {sql.parse_serving_time("event_time")} AS event_ts FROM deliveries)
    WHERE row_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY {sql.ARRIVAL_ORDER_DESC}) = 1)
FROM streamed
UNION ALL
SELECT row_key, {sql.build_select_list(sql.STORED_MEASURES, sql.number)}, event_date, event_hour
FROM (SELECT row_key, {sql.STORED_CELLS} FROM serving_store) ANTI JOIN streamed USING (row_key)
"""

SENSOR_DELIVERY_COUNTS = f"""
WITH {_DELIVERIES} SELECT sensor_id, count(*) AS deliveries FROM deliveries GROUP BY sensor_id
"""

STREAM_CORROBORATED_EXCEEDANCES = f"""
WITH {_DELIVERIES},
placed AS MATERIALIZED (
    FROM timed_messages
    WHERE pm25 IS NOT NULL AND sensor_id <> 'unknown_sensor' AND {sql.VALID_POSITION}),
pairs AS (
    SELECT own.*, other.pm25 AS other_pm25,
           CASE WHEN other.sensor_id <> own.sensor_id AND {sql.distance_km("own", "other")} <= 2
               THEN other.sensor_id END AS witness
    FROM placed AS own JOIN placed AS other ON other.event_ts
        BETWEEN own.event_ts - INTERVAL 1800 SECOND AND own.event_ts + INTERVAL 1800 SECOND
    WHERE own.pm25 > 35)
SELECT {sql.MESSAGE_ID}, sensor_id, event_ts, pm25, count(DISTINCT witness) AS nearby_sensors,
       count(DISTINCT witness) FILTER (other_pm25 > 35) AS high_sensors,
       CASE WHEN nearby_sensors = 0 THEN 'unchecked' WHEN high_sensors > 0 THEN 'confirmed'
           ELSE 'isolated' END AS verdict
FROM pairs GROUP BY {sql.MESSAGE_ID}, sensor_id, event_ts, pm25
"""
