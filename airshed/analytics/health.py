"""Sensor health checks: outages, stuck values, spikes and position changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, row_number, unix_seconds, when

from airshed.functions.times import HOUR_SECONDS, epoch_period_index
from airshed.operators.events import pm25_readings, filter_valid_positions, timed_events
from airshed.operators.frames import broadcast_if_small
from airshed.operators.percentiles import (
    exact_percentiles,
    percentile_position,
    value_counts,
)
from airshed.operators.runs import run_extent_columns, find_sensor_runs
from airshed.workspace import checkpointed

_SENSOR_DAY_KEYS = ["sensor_id", "event_date"]
_MAX_SORT_ROWS_PER_TASK = 500_000


def find_outages(
    events: DataFrame, silence_seconds: int = 2 * HOUR_SECONDS
) -> DataFrame:
    """Find gaps strictly longer than ``silence_seconds`` between a sensor's consecutive events."""
    # Buckets are as wide as the allowed gap, so no outage fits inside one and only each bucket's
    # first and last timestamps are needed.
    buckets = (
        timed_events(events)
        .groupBy(
            "sensor_id",
            epoch_period_index(col("event_ts"), silence_seconds).alias("slot"),
        )
        .agg(
            F.min("event_ts").alias("first_seen"), F.max("event_ts").alias("last_seen")
        )
    )
    next_seen = lead("first_seen").over(Window.partitionBy("sensor_id").orderBy("slot"))
    return (
        buckets.select("sensor_id", "last_seen", next_seen.alias("next_seen"))
        .withColumn(
            "gap_seconds", unix_seconds("next_seen") - unix_seconds("last_seen")
        )
        .filter(col("gap_seconds") > silence_seconds)
    )


def find_stuck_runs(events: DataFrame, min_times: int = 6) -> DataFrame:
    """Find runs where a sensor repeats one PM2.5 value for at least ``min_times`` timestamps."""
    runs = find_sensor_runs(
        pm25_readings(events),
        ["pm25"],
        continues=lambda previous, current: previous["pm25"] == current["pm25"],
        keep=col("time_count") >= min_times,
    )
    return runs.select(*run_extent_columns(), "first.pm25")


def build_position_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of sensor positions, each row valid until the next begins."""

    def is_same_position(previous: Column, current: Column) -> Column:
        same_latitude = previous["latitude"] == current["latitude"]
        return same_latitude & (previous["longitude"] == current["longitude"])

    valid_events = timed_events(filter_valid_positions(events))
    position_runs = find_sensor_runs(
        valid_events, ["latitude", "longitude"], is_same_position
    )
    return position_runs.select(
        "sensor_id",
        col("run_no").cast("int").alias("stay_no"),
        "first.latitude",
        "first.longitude",
        col("first.event_ts").alias("valid_from"),
        col("next_start").alias("valid_to"),
        col("row_count").alias("event_count"),
    )


def find_spikes(
    events: DataFrame,
    deviations: float = 8,
    min_readings: int = 12,
    crowded_above: int | None = _MAX_SORT_ROWS_PER_TASK,
) -> DataFrame:
    """Find outlier readings using the median absolute deviation (MAD) of each sensor-day.

    A spike is a reading more than ``deviations`` MADs from its sensor's daily median.

    A normal sensor-day is sorted in one task, which needs a single shuffle. Skewed sensor-days,
    those with more than ``crowded_above`` readings, get the same medians from a distributed search.
    Detecting skew takes an extra scan; pass ``None`` to skip it if there is known to be none.
    """
    readings = pm25_readings(events).select(
        "event_seq", *_SENSOR_DAY_KEYS, "event_ts", "pm25"
    )

    def detect(
        df: DataFrame, with_median: Callable[[DataFrame, str, str], DataFrame]
    ) -> DataFrame:
        deviation_df = with_median(df, "pm25", "day_median").withColumn(
            "deviation", F.abs(col("pm25") - col("day_median"))
        )
        mad = col("median_deviation")
        return (
            with_median(
                deviation_df.drop("value_count"), "deviation", "median_deviation"
            )
            .filter((col("value_count") >= min_readings) & (mad > 0))
            .filter(col("deviation") > deviations * mad)
            .select("event_seq", "sensor_id", "event_ts", "pm25", "day_median", mad)
        )

    if crowded_above is None:
        return detect(readings, _with_window_median)
    key_counts = readings.groupBy(*_SENSOR_DAY_KEYS).count()
    skewed_keys = broadcast_if_small(
        key_counts.filter(col("count") > crowded_above).drop("count")
    )
    if skewed_keys.isEmpty():
        return detect(readings, _with_window_median)
    normal = readings.join(skewed_keys, _SENSOR_DAY_KEYS, "left_anti")
    skewed = checkpointed(readings.join(skewed_keys, _SENSOR_DAY_KEYS, "left_semi"))
    return detect(normal, _with_window_median).unionByName(
        detect(skewed, _with_distributed_median)
    )


def _with_window_median(rows: DataFrame, value: str, name: str) -> DataFrame:
    day_window = Window.partitionBy(*_SENSOR_DAY_KEYS).orderBy(value)
    full_frame = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "value_count": count("*").over(full_frame),
            "place": row_number().over(day_window),
        }
    )
    median = when(
        col("place") == percentile_position(50, col("value_count")), col(value)
    )
    return ranked.withColumn(name, F.max(median).over(full_frame)).drop("place")


def _with_distributed_median(rows: DataFrame, value: str, name: str) -> DataFrame:
    counts = value_counts(rows, _SENSOR_DAY_KEYS, value)
    medians = exact_percentiles(counts, _SENSOR_DAY_KEYS, value, {name: 50})
    return rows.join(broadcast_if_small(medians), _SENSOR_DAY_KEYS)
