"""DuckDB reference SQL for the queries in :mod:`airshed.plans.analysis`."""

from airshed.plans import sql_fragments as sql

_POLLUTANT_AVERAGES = "avg(pm25) AS avg_pm25, avg(no2) AS avg_no2"
_EXCEEDANCE_COUNT = "count(*) FILTER (pm25 > 35) AS exceedance_count"

_HOURLY = f"""{sql.TIMED_EVENTS},
hourly AS (
    SELECT sensor_id, date_trunc('hour', event_ts) AS hour_start, avg(pm25) AS pm25
    FROM readings GROUP BY sensor_id, hour_start)"""

_SENSOR_PAIRS = f"""
sensors AS (
    SELECT sensor_id, latitude, longitude FROM lake_events WHERE {sql.VALID_POSITION}
    QUALIFY event_seq = min(event_seq) OVER (PARTITION BY sensor_id)),
pairs AS (
    SELECT own.sensor_id, other.sensor_id AS neighbour_id,
           {sql.distance_km("own", "other")} AS distance_km
    FROM sensors AS own JOIN sensors AS other
        ON other.latitude BETWEEN own.latitude - 0.1 AND own.latitude + 0.1
    WHERE own.sensor_id <> other.sensor_id)"""

SENSOR_DAY_SUMMARY = f"""
WITH {sql.TIMED_EVENTS}
SELECT sensor_id, event_date, count(*) AS event_count, count(pm25) AS pm25_count,
       (count(DISTINCT hour(event_ts)) FILTER (pm25 IS NOT NULL))::INT AS pm25_hours,
       avg(pm25) AS avg_pm25, max(pm25) AS max_pm25, avg(no2) AS avg_no2, {_EXCEEDANCE_COUNT}
FROM timed_events GROUP BY sensor_id, event_date
"""

EXCEEDANCE_DAYS = f"""
WITH days AS (
    SELECT sensor_id, event_date, pm25_hours >= 18 AS complete,
           complete AND round(avg_pm25, 6) > 35 AS exceeds
    FROM ({SENSOR_DAY_SUMMARY}) WHERE pm25_count > 0),
streaks AS (
    SELECT sensor_id, count(*) AS streak
    FROM (SELECT sensor_id, event_date
                 - row_number() OVER (PARTITION BY sensor_id ORDER BY event_date)::INT AS anchor
          FROM days WHERE exceeds)
    GROUP BY sensor_id, anchor)
SELECT sensor_id, count(*) FILTER (complete) AS complete_days,
       count(*) FILTER (exceeds) AS exceedance_days,
       (SELECT coalesce(max(streak), 0) FROM streaks WHERE streaks.sensor_id = days.sensor_id)
           AS longest_streak
FROM days GROUP BY sensor_id
"""

DAILY_TOP_SENSORS = f"""
WITH {sql.TIMED_EVENTS}
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY round(avg_pm25, 6) DESC, sensor_id)::INT
           AS rank_no,
       sensor_id, avg_pm25, network_avg_pm25
FROM (SELECT event_date, sensor_id, avg(pm25) AS avg_pm25 FROM readings GROUP BY ALL)
JOIN (SELECT event_date, avg(pm25) AS network_avg_pm25 FROM readings GROUP BY ALL)
    USING (event_date)
QUALIFY rank_no <= 10
"""

HOUR_OF_WEEK_PROFILE = f"""
WITH {sql.TIMED_EVENTS}
SELECT isodow(event_ts)::INT AS weekday_no, hour(event_ts)::INT AS hour_no,
       count(*) AS event_count, {_POLLUTANT_AVERAGES},
       count(*) FILTER (pm25 > 35) / nullif(count(pm25), 0) AS exceedance_share
FROM timed_events GROUP BY weekday_no, hour_no
"""

POLLUTION_ROLLUP = f"""
SELECT ['sensor_month', 'sensor', 'month', 'total'][1 + grouping(sensor, period)] AS grain,
       coalesce(sensor, 'ALL') AS sensor_id, coalesce(period, 'ALL') AS event_month,
       count(*) AS event_count, count(DISTINCT sensor) AS sensor_count,
       {_POLLUTANT_AVERAGES}, {_EXCEEDANCE_COUNT}
FROM (SELECT sensor_id AS sensor, {sql.build_select_list(("pm25", "no2"), sql.finite)},
             coalesce(strftime({sql.parse_timestamp("event_time")}, '%Y-%m'), 'undated') AS period
      FROM lake_events)
GROUP BY CUBE (sensor, period)
"""

SENSOR_PM25_PERCENTILES = f"""
SELECT sensor_id, count(*) AS reading_count, {sql.percentile("pm25", 50)} AS p50_pm25,
       {sql.percentile("pm25", 90)} AS p90_pm25, {sql.percentile("pm25", 98)} AS p98_pm25
FROM lake_events WHERE isfinite(pm25) GROUP BY sensor_id
"""

WEATHER_CORRELATIONS = """
SELECT sensor_id, other_measure, count(*) FILTER (paired) AS pair_count,
       CASE WHEN pair_count >= 3 AND count(DISTINCT pm25) FILTER (paired) > 1
                 AND count(DISTINCT other) FILTER (paired) > 1
            THEN corr(pm25, other) FILTER (paired) END AS correlation
FROM (SELECT *, isfinite(pm25) AND isfinite(other) AS paired
      FROM lake_events
      UNPIVOT INCLUDE NULLS (other FOR other_measure IN (no2, temperature, humidity)))
GROUP BY sensor_id, other_measure
"""

ROLLING_24H_PM25 = f"""
WITH {sql.TIMED_EVENTS}
SELECT event_seq, sensor_id, event_ts, count(*) OVER last_day AS reading_count,
       avg(pm25) OVER last_day AS avg_pm25_24h
FROM readings
WINDOW last_day AS (PARTITION BY sensor_id ORDER BY event_ts
                    RANGE BETWEEN INTERVAL 86399 SECOND PRECEDING AND CURRENT ROW)
"""

_EXCEEDANCE_CONTINUES = """pm25 > 35 AND lag(pm25) OVER series > 35
    AND event_ts <= lag(event_ts) OVER series + INTERVAL 2 HOUR"""
EXCEEDANCE_EPISODES = f"""
WITH {sql.TIMED_EVENTS}, {sql.runs("readings", _EXCEEDANCE_CONTINUES)}
SELECT {sql.RUN_BOUNDS}, max(pm25) AS peak_pm25, avg(pm25) AS avg_pm25
FROM runs WHERE pm25 > 35 GROUP BY sensor_id, run_no
"""

HOURLY_SERIES_GAP_FILL = f"""
WITH {_HOURLY},
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS span,
           lead(pm25) OVER series AS next_pm25
    FROM hourly WINDOW series AS (PARTITION BY sensor_id ORDER BY hour_start)
    QUALIFY span BETWEEN 2 AND 7)
SELECT *, false AS filled FROM hourly
UNION ALL
SELECT sensor_id, hour_start + to_hours(step), pm25 + (next_pm25 - pm25) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps)
"""


def _build_aqi_query(source_query: str, pm25_column: str) -> str:
    return f"""
SELECT * EXCLUDE (tenths, category, low, high, index_low, index_high),
       TRY_CAST(round(index_low + (index_high - index_low) * (tenths - low) / (high - low)) AS INT)
           AS aqi,
       category
FROM (SELECT *, floor(round(greatest({pm25_column}, 0) * 10, 6)) AS tenths FROM ({source_query}))
ASOF JOIN (VALUES ('good', 0, 90, 0, 50), ('moderate', 91, 354, 51, 100),
                  ('unhealthy_for_sensitive_groups', 355, 554, 101, 150),
                  ('unhealthy', 555, 1254, 151, 200), ('very_unhealthy', 1255, 2254, 201, 300),
                  ('hazardous', 2255, 3254, 301, 500))
    AS bands(category, low, high, index_low, index_high) ON tenths >= low
"""


DAILY_AIR_QUALITY_INDEX = _build_aqi_query(
    f"SELECT sensor_id, event_date, avg_pm25 FROM ({SENSOR_DAY_SUMMARY}) WHERE pm25_hours >= 18",
    "avg_pm25",
)

_NOWCASTS = f"""
WITH {_HOURLY},
recent AS (
    SELECT now.sensor_id, now.hour_start, age, greatest(earlier.pm25, 0) AS level
    FROM (SELECT *, unnest(range(12)) AS age FROM hourly) AS now
    JOIN hourly AS earlier
        ON earlier.sensor_id = now.sensor_id AND earlier.hour_start = now.hour_start - to_hours(age)
),
weighed AS (
    SELECT *, pow(greatest(0.5, min(level) OVER hours / nullif(max(level) OVER hours, 0)), age)
                  AS weight
    FROM recent WINDOW hours AS (PARTITION BY sensor_id, hour_start))
SELECT sensor_id, hour_start, sum(weight * level) / sum(weight) AS nowcast_pm25
FROM weighed GROUP BY sensor_id, hour_start HAVING count(*) FILTER (age < 3) >= 2
"""
HOURLY_NOWCAST_INDEX = _build_aqi_query(_NOWCASTS, "nowcast_pm25")

DAILY_GRID_MAP = f"""
WITH {sql.TIMED_EVENTS}
SELECT event_date, floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
       count(*) AS event_count, count(DISTINCT sensor_id) AS sensor_count,
       {_POLLUTANT_AVERAGES}, {_EXCEEDANCE_COUNT}
FROM timed_events WHERE {sql.VALID_POSITION} GROUP BY event_date, cell_lat, cell_lon
"""

NEAREST_SENSORS = f"""
WITH {_SENSOR_PAIRS}
SELECT sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY round(distance_km, 6), neighbour_id)::INT
           AS rank_no,
       neighbour_id, distance_km
FROM pairs WHERE distance_km <= 10 QUALIFY rank_no <= 5
"""

NEIGHBOUR_AGREEMENT = f"""
WITH {_HOURLY}, {_SENSOR_PAIRS},
nearby AS (
    SELECT pairs.sensor_id, hour_start, avg(pm25) AS nearby_pm25
    FROM pairs JOIN hourly ON hourly.sensor_id = neighbour_id
    WHERE distance_km <= 2 GROUP BY pairs.sensor_id, hour_start)
SELECT sensor_id, count(*) AS shared_hours, avg(pm25) AS own_avg_pm25,
       avg(nearby_pm25) AS neighbour_avg_pm25, avg(abs(pm25 - nearby_pm25)) AS mean_abs_gap
FROM hourly JOIN nearby USING (sensor_id, hour_start) GROUP BY sensor_id
"""

INTERPOLATED_PM25_SURFACE = f"""
WITH {_SENSOR_PAIRS},
levels AS (
    SELECT *, least(18000, 2 + 3 / cos(radians(least(abs(latitude) + 0.03, 90))))::INT AS width
    FROM sensors
    JOIN (SELECT sensor_id, avg(pm25) AS level FROM lake_events WHERE isfinite(pm25) GROUP BY ALL)
        USING (sensor_id)),
cells AS (
    SELECT DISTINCT sensor_id, cell_lat,
           (floor(longitude * 100)::INT + east + 54000) % 36000 - 18000 AS cell_lon
    FROM (SELECT *, unnest(range(-width, width + 1)) AS east
          FROM (SELECT *, floor(latitude * 100)::INT + unnest(range(-3, 4)) AS cell_lat
                FROM levels))
    WHERE cell_lat BETWEEN -9000 AND 8999),
points AS (
    SELECT *, (cell_lat::DOUBLE + 0.5) / 100 AS latitude,
           (cell_lon::DOUBLE + 0.5) / 100 AS longitude
    FROM cells),
weighed AS (
    SELECT cell_lat, cell_lon, level, {sql.distance_km("levels", "points")} AS distance_km,
           1 / pow(greatest(distance_km, 0.05), 2) AS weight
    FROM levels JOIN points USING (sensor_id))
SELECT cell_lat::INT AS cell_lat, cell_lon::INT AS cell_lon, count(*) AS sensor_count,
       sum(weight * level) / sum(weight) AS estimated_pm25
FROM weighed WHERE distance_km <= 2 GROUP BY ALL
"""

DAILY_HOTSPOT_REGIONS = f"""
WITH RECURSIVE {sql.TIMED_EVENTS}, {_SENSOR_PAIRS},
hot AS MATERIALIZED (
    SELECT event_date, sensor_id FROM readings SEMI JOIN sensors USING (sensor_id)
    GROUP BY ALL HAVING round(avg(pm25), 6) > 35),
links AS MATERIALIZED (
    SELECT event_date, pairs.sensor_id, neighbour_id
    FROM pairs JOIN hot ON hot.sensor_id = neighbour_id WHERE distance_km <= 2),
reached AS (
    SELECT event_date, sensor_id, sensor_id AS member_id FROM hot
    UNION
    SELECT reached.event_date, reached.sensor_id, neighbour_id
    FROM reached
    JOIN links ON links.event_date = reached.event_date AND links.sensor_id = member_id)
SELECT event_date, sensor_id, min(member_id) AS region_id, count(*) AS region_size
FROM reached GROUP BY event_date, sensor_id
"""

# Exact baselines for the sketch-based and sample-based estimates.
EXACT_ACTIVE_SENSORS = f"""
WITH {sql.TIMED_EVENTS}
SELECT coalesce(event_date::VARCHAR, 'all') AS period_name, count(*) AS event_count,
       count(DISTINCT sensor_id) AS sensors, count(DISTINCT (sensor_id, event_ts)) AS readings
FROM timed_events GROUP BY ROLLUP (event_date)
"""

DAILY_PM25_VALUES = f"""
WITH {sql.TIMED_EVENTS} SELECT event_date, list(pm25) AS pm25 FROM readings GROUP BY event_date
"""

SENSOR_PM25_TRENDS = f"""
WITH {sql.TIMED_EVENTS},
days AS (
    SELECT sensor_id, event_date, avg(pm25) AS level,
           count(*) OVER (PARTITION BY sensor_id) AS covered_days
    FROM readings GROUP BY sensor_id, event_date HAVING count(DISTINCT hour(event_ts)) >= 12),
pairs AS (
    SELECT sensor_id, later.covered_days, later.event_date - earlier.event_date AS days_apart,
           if(abs(later.level - earlier.level) < 1e-9, 0, later.level - earlier.level) AS change
    FROM days AS later JOIN days AS earlier USING (sensor_id) WHERE days_apart > 0)
SELECT sensor_id, covered_days, count(*) FILTER (change > 0) AS rising_pairs,
       count(*) FILTER (change < 0) AS falling_pairs, median(change / days_apart) AS slope_per_day
FROM pairs GROUP BY sensor_id, covered_days
"""
