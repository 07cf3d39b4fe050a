"""Base views of the typed event lake, shared by most analyses.

The input has ``event_seq`` (the write order) and the nine raw event fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, min_by, to_date, when

from airshed.functions.geo import is_valid_position, site
from airshed.functions.numbers import finite_or_null, is_finite
from airshed.functions.times import HOUR_SECONDS, epoch_period_index, parse_timestamp
from airshed.operators.frames import with_columns_no_pushdown
from airshed.schema import MEASURES


def with_finite_measures(events: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with nulls so that aggregates skip them."""
    return events.withColumns(
        {n: finite_or_null(col(n)) for n in MEASURES if n in events.columns}
    )


def timed_events(events: DataFrame) -> DataFrame:
    """Filter to events with a parseable timestamp, adding ``event_ts`` and ``event_date``.

    Non-finite measures are replaced with nulls.
    """
    parsed = with_columns_no_pushdown(
        events, event_ts=parse_timestamp(col("event_time"))
    )
    valid_events = parsed.filter(col("event_ts").isNotNull()).withColumn(
        "event_date", to_date("event_ts")
    )
    return with_finite_measures(valid_events)


def pm25_readings(events: DataFrame) -> DataFrame:
    """Filter to events with a parseable timestamp and a finite PM2.5 value."""
    return timed_events(events.filter(is_finite(col("pm25"))))


def hourly_pm25(events: DataFrame) -> DataFrame:
    """Compute each sensor's mean ``pm25`` per ``hour_no``.

    The result has at most one row per sensor and hour regardless of reporting frequency, so
    windows partitioned by sensor stay bounded in size.
    """
    hour_no = epoch_period_index(col("event_ts"), HOUR_SECONDS).alias("hour_no")
    return (
        pm25_readings(events)
        .groupBy("sensor_id", hour_no)
        .agg(avg("pm25").alias("pm25"))
    )


def filter_valid_positions(events: DataFrame) -> DataFrame:
    """Filter to events with a valid latitude and longitude."""
    return events.filter(is_valid_position(col("latitude"), col("longitude")))


def filter_finite_coordinates(events: DataFrame) -> DataFrame:
    """Filter to events with a finite latitude and longitude, even if out of range."""
    return events.filter(is_finite(col("latitude")) & is_finite(col("longitude")))


def get_sensor_sites(events: DataFrame) -> DataFrame:
    """Return each sensor's ``site``: its first valid position in write order."""
    return filter_valid_positions(events).groupBy("sensor_id").agg(first_site())


def first_site() -> Column:
    """Return the ``site`` aggregate: the first valid position by ``event_seq``, or null."""
    valid_seq = when(
        is_valid_position(col("latitude"), col("longitude")), col("event_seq")
    )
    first_position = site(min_by("latitude", valid_seq), min_by("longitude", valid_seq))
    return when(count(valid_seq) > 0, first_position).alias("site")
