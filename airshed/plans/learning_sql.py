"""DuckDB reference SQL for the exactly verifiable outputs of :mod:`airshed.plans.learning`.

For most models, this defines the expected row coverage rather than the predicted values.
"""

from airshed.plans import sql_fragments as sql

_ITERATIONS = ",".join(
    f"""
levels_{step} AS MATERIALIZED (
    SELECT hour_start, sum(pm25) / sum(level_factor) AS level
    FROM hourly JOIN factors_{step - 1} USING (sensor_id) GROUP BY hour_start),
factors_{step} AS MATERIALIZED (
    SELECT sensor_id, count(*) AS hour_count, sum(pm25) / sum(level) AS level_factor
    FROM hourly JOIN levels_{step} USING (hour_start) GROUP BY sensor_id)"""
    for step in range(1, 11)
)

SENSOR_LEVEL_FACTORS = f"""
WITH {sql.TIMED_EVENTS},
hourly AS MATERIALIZED (
    SELECT sensor_id, date_trunc('hour', event_ts) AS hour_start, avg(pm25) AS pm25
    FROM readings WHERE pm25 > 0 GROUP BY sensor_id, hour_start),
factors_0 AS (SELECT DISTINCT sensor_id, 1::DOUBLE AS level_factor FROM hourly),
{_ITERATIONS}
FROM factors_10
"""

_HOURS = f"""{sql.TIMED_EVENTS},
hours AS (
    SELECT sensor_id, date_trunc('hour', event_ts) AS hour_start, avg(pm25) AS pm25,
           max(pm25) AS peak_pm25
    FROM readings GROUP BY sensor_id, hour_start)"""

HOURS_TO_FORECAST = f"""
WITH {_HOURS}
SELECT sensor_id, now.hour_start, now.pm25 AS actual_pm25, before.pm25 AS previous_pm25
FROM hours AS now JOIN hours AS before USING (sensor_id)
WHERE now.hour_start = before.hour_start + INTERVAL 1 HOUR AND now.hour_start >= '2024-03-12'
"""

EXCEEDANCE_OUTCOMES = f"""
WITH {_HOURS}
SELECT sensor_id, now.hour_start, (max(ahead.peak_pm25) > 35)::INT AS exceeded
FROM hours AS now JOIN hours AS ahead USING (sensor_id)
WHERE date_diff('hour', now.hour_start, ahead.hour_start) BETWEEN 1 AND 3
  AND now.hour_start >= '2024-03-12'
GROUP BY sensor_id, now.hour_start
"""

ROWS_WITH_DUST_SIGNAL = f"""
SELECT row_no, {sql.number("pm2_5concmassindividual_value")} AS pm25
FROM portal_rows WHERE coalesce({sql.number("c23")}, {sql.number("c25")}) IS NOT NULL
"""

NO2_SHAPES = f"""
WITH {sql.TIMED_EVENTS},
blocks AS (
    SELECT sensor_id, hour(event_ts) // 4 AS block, count(*) AS readings, avg(no2) AS level,
           level / avg(level) OVER (PARTITION BY sensor_id) AS share
    FROM timed_events WHERE no2 IS NOT NULL GROUP BY sensor_id, block)
SELECT sensor_id, sum(readings)::BIGINT AS reading_count, list(share ORDER BY block) AS shape
FROM blocks GROUP BY sensor_id HAVING count(*) = 6 AND min(level) > 0
"""
