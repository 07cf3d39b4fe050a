"""DuckDB reference SQL for the queries in :mod:`airshed.plans.reports`."""

from airshed.plans import sql_fragments as sql
from airshed.plans.ingestion_sql import VALIDATE_PORTAL_READINGS

LAKE_AVG_PM25_BY_DAY = f"""
WITH {sql.LINE_EVENTS}
SELECT event_date, avg(pm25) AS avg_pm25
FROM line_events WHERE event_date IS NOT NULL AND pm25 IS NOT NULL GROUP BY event_date
"""

LAKE_AVG_NO2_BY_SENSOR = f"""
WITH {sql.LINE_EVENTS}
SELECT sensor_id, avg(no2) AS avg_no2
FROM line_events WHERE sensor_id IS NOT NULL AND no2 IS NOT NULL GROUP BY sensor_id
"""

LAKE_PM25_EXCEEDANCES = f"""
WITH {sql.LINE_EVENTS}
SELECT sensor_id, count(*) AS exceedance_count
FROM line_events WHERE sensor_id IS NOT NULL AND pm25 > 35 GROUP BY sensor_id
"""

LAKE_REJECT_COUNTERS = f"""
WITH {sql.LINE_EVENTS}
SELECT unnest(['avg_pm25_by_day', 'avg_no2_by_sensor', 'pm25_exceedances']) AS report,
       'InvalidInputRows' AS counter, count(*) AS line_count
FROM line_events WHERE rejected
UNION ALL
SELECT 'avg_pm25_by_day', 'InvalidPM25Rows', count(*)
FROM line_events WHERE NOT rejected AND (event_date IS NULL OR pm25 IS NULL)
UNION ALL
SELECT 'avg_no2_by_sensor', 'InvalidNO2Rows', count(*)
FROM line_events WHERE NOT rejected AND (sensor_id IS NULL OR no2 IS NULL)
UNION ALL
SELECT 'pm25_exceedances', 'InvalidPM25Rows', count(*)
FROM line_events WHERE NOT rejected AND (sensor_id IS NULL OR pm25 IS NULL)
"""

_THREE_REPORTS = """
SELECT 'avg_pm25_by_day' AS report, event_date::VARCHAR AS report_key, avg(pm25) AS report_value
FROM reported WHERE event_date IS NOT NULL AND pm25 IS NOT NULL GROUP BY event_date
UNION ALL
SELECT 'avg_no2_by_sensor', sensor_id, avg(no2) FROM reported WHERE no2 IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'pm25_exceedances', sensor_id, count(*) FROM reported WHERE pm25 > 35 GROUP BY 2
"""

BATCH_REPORT_SUITE = f"""
WITH reported AS (FROM ({VALIDATE_PORTAL_READINGS}) WHERE verdict = 'valid')
{_THREE_REPORTS}
UNION ALL
(SELECT 'top_pm25_sensors', sensor_id, avg(pm25) FROM reported WHERE pm25 IS NOT NULL
 GROUP BY sensor_id ORDER BY avg(pm25) DESC, sensor_id LIMIT 10)
"""

BATCH_SENSOR_MAP_DATA = f"""
FROM (SELECT sensor_id, arg_min(sensor_name, row_no) AS sensor_name,
             avg(pm25) AS avg_pm25, avg(no2) AS avg_no2,
             arg_min(latitude, row_no) AS latitude, arg_min(longitude, row_no) AS longitude
      FROM ({VALIDATE_PORTAL_READINGS}) WHERE verdict = 'valid' GROUP BY sensor_id)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

EXPORT_TO_REPORTS_END_TO_END = f"""
WITH reported AS (
    SELECT coalesce({sql.clean_published_text("datasourceid")}, 'unknown_sensor') AS sensor_id,
           {sql.parse_report_date("measurement_time")} AS event_date,
           {sql.number("pm2_5concmassindividual_value")} AS pm25,
           {sql.number("no2concindividual_value")} AS no2
    FROM portal_rows)
{_THREE_REPORTS}
"""

INCREMENTAL_DAILY_REPORT = f"""
WITH {sql.TIMED_EVENTS},
loads AS (
    SELECT date_trunc('week', coalesce({sql.parse_batch_time("ingestion_time")}, event_ts))::DATE
               AS load_week,
           event_date, count(*) AS added_readings, sum(pm25) AS added_pm25
    FROM readings GROUP BY load_week, event_date)
SELECT load_week, event_date, added_readings,
       (sum(added_readings) OVER so_far)::BIGINT AS total_readings,
       sum(added_pm25) OVER so_far / total_readings AS avg_pm25
FROM loads WINDOW so_far AS (PARTITION BY event_date ORDER BY load_week)
"""

CHART_DAILY_PM25_SERIES = f"""
SELECT row_number() OVER (ORDER BY event_date)::INT AS point_no, * FROM ({LAKE_AVG_PM25_BY_DAY})
"""

CHART_TOP_NO2_SENSORS = f"""
SELECT row_number() OVER (ORDER BY avg_no2 DESC, sensor_id)::INT AS rank_no, *
FROM ({LAKE_AVG_NO2_BY_SENSOR}) WHERE NOT contains(sensor_id, ',') QUALIFY rank_no <= 10
"""

CHART_TOP_EXCEEDANCES = f"""
SELECT row_number() OVER (ORDER BY exceedance_count DESC, sensor_id)::INT AS rank_no, *
FROM ({LAKE_PM25_EXCEEDANCES}) WHERE NOT contains(sensor_id, ',') QUALIFY rank_no <= 10
"""

CHART_SENSOR_MAP = f"""
SELECT sensor_id, arg_min(latitude, event_seq) AS latitude,
       arg_min(longitude, event_seq) AS longitude,
       avg({sql.finite("pm25")}) AS avg_pm25, avg({sql.finite("no2")}) AS avg_no2
FROM lake_events WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY sensor_id
"""

DASHBOARD_RESULTS_REFRESH = f"""
WITH points(stored_at, point_no, point_key, point_value) AS (
    SELECT 1, point_no, event_date::VARCHAR, avg_pm25 FROM ({CHART_DAILY_PM25_SERIES})
    UNION ALL SELECT 2, * FROM ({CHART_TOP_NO2_SENSORS})
    UNION ALL SELECT 3, * FROM ({CHART_TOP_EXCEEDANCES})),
panels(place, panel) AS (
    VALUES (1, 'avg_pm25_by_day'), (2, 'avg_no2_by_sensor'), (3, 'pm25_exceedances'))
SELECT refresh_no, panel, coalesce(point_no, 0) AS point_no, point_key, point_value
FROM (SELECT unnest([1, 2, 3]) AS refresh_no, * FROM panels)
LEFT JOIN points ON stored_at = place AND stored_at <= refresh_no
"""
