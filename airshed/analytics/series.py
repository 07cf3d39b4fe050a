"""Per-sensor PM2.5 time series: trailing means, exceedance episodes, gap filling and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    expr,
    lead,
    lit,
    median,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from airshed.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    epoch_period_index,
    period_start,
)
from airshed.operators.events import hourly_pm25, pm25_readings
from airshed.operators.runs import run_extent_columns, find_sensor_runs
from airshed.schema import PM25_LIMIT

# Differences between daily means below this tolerance are treated as floating-point error.
_CHANGE_TOLERANCE = 1e-9


def compute_trailing_means(events: DataFrame, seconds: int = DAY_SECONDS) -> DataFrame:
    """For each reading, compute its sensor's rolling count and mean over the last ``seconds``.

    The window is ``(event_ts - seconds, event_ts]``.

    A sliding frame would re-aggregate the whole window for every row. Instead, time is split into
    blocks of the window's length: each window is a suffix of one block plus a prefix of the next,
    and both are running sums. Pre-aggregating per second bounds the block size regardless of
    reporting frequency. Nothing is subtracted, so an extreme outlier cannot cause precision loss
    in later means.
    """
    readings = pm25_readings(events).select(
        "event_seq", "sensor_id", "event_ts", "pm25"
    )
    per_second = readings.groupBy("sensor_id", "event_ts").agg(
        count("*").alias("count"), F.sum("pm25").alias("sum")
    )
    # Emit each second twice: once in its own block and once carried over to the next.
    is_carried = col("carried") == 1
    exploded = per_second.withColumn("carried", explode(lit([0, 1]))).withColumns(
        {
            "block": epoch_period_index(col("event_ts"), seconds) + col("carried"),
            "phase": pmod(unix_seconds("event_ts"), lit(seconds)),
        }
    )
    window = Window.partitionBy("sensor_id", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = window.orderBy("phase")
    desc_window = window.orderBy(desc("phase"), "carried")

    def trailing_sum(column: str) -> Column:
        prefix_sum = F.sum(when(~is_carried, col(column))).over(asc_window)
        suffix_sum = F.sum(when(is_carried, col(column)).otherwise(0)).over(desc_window)
        return prefix_sum + suffix_sum

    trailing_totals = exploded.withColumns(
        {name: trailing_sum(name) for name in ("count", "sum")}
    )
    return readings.join(
        trailing_totals.filter(~is_carried), ["sensor_id", "event_ts"]
    ).select(
        "event_seq",
        "sensor_id",
        "event_ts",
        col("count").alias("reading_count"),
        (col("sum") / col("count")).alias("avg_pm25"),
    )


def find_exceedance_episodes(
    events: DataFrame,
    limit: float = PM25_LIMIT,
    max_gap_seconds: int = 2 * HOUR_SECONDS,
) -> DataFrame:
    """Find runs of consecutive readings above ``limit``, at most ``max_gap_seconds`` apart."""

    def is_same_run(previous: Column, current: Column) -> Column:
        gap = unix_seconds(current["event_ts"]) - unix_seconds(previous["event_ts"])
        return ((previous["pm25"] > limit) == (current["pm25"] > limit)) & (
            gap <= max_gap_seconds
        )

    runs = find_sensor_runs(
        pm25_readings(events),
        ["pm25"],
        is_same_run,
        totals={"peak_pm25": (F.max, "pm25"), "sum_pm25": (F.sum, "pm25")},
        keep=col("first.pm25") > limit,
    )
    mean = col("sum_pm25") / col("row_count")
    return runs.select(*run_extent_columns(), "peak_pm25", mean.alias("avg_pm25"))


def interpolate_hourly_gaps(events: DataFrame, max_empty_hours: int = 6) -> DataFrame:
    """Return hourly means with short gaps linearly interpolated and flagged as ``filled``."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_no")
    span = col("span")
    step = col("step")
    pm25 = col("pm25")
    hourly = hourly_pm25(events).withColumns(
        {
            "span": lead("hour_no").over(sensor_window) - col("hour_no"),
            "next_pm25": lead(pm25).over(sensor_window),
        }
    )
    hours_to_fill = when(span - 1 <= max_empty_hours, span - 1).otherwise(0)
    interpolated = pm25 + (col("next_pm25") - pm25) * step / span
    return hourly.withColumn("step", explode(sequence(lit(0), hours_to_fill))).select(
        "sensor_id",
        period_start(col("hour_no") + step, HOUR_SECONDS).alias("hour_start"),
        when(step > 0, interpolated).otherwise(pm25).alias("pm25"),
        (step > 0).alias("filled"),
    )


def compute_trends(events: DataFrame, min_hours: int = 12) -> DataFrame:
    """Compute each sensor's Theil-Sen slope: the median slope over all pairs of daily means.

    Only days with readings in at least ``min_hours`` clock hours are included. The number of pairs
    is bounded by the date range, regardless of reporting frequency.
    """
    daily_series = (
        pm25_readings(events)
        .groupBy("sensor_id", "event_date")
        .agg(
            avg("pm25").alias("pm25"),
            expr("bit_or(1 << hour(event_ts))").alias("hours"),
        )
        .filter(bit_count("hours") >= min_hours)
        .groupBy("sensor_id")
        .agg(sort_array(collect_list(struct("event_date", "pm25"))).alias("days"))
        .withColumn("covered_days", size("days").cast("bigint"))
    )
    day_pairs = daily_series.select(
        "*", posexplode("days").alias("before", "later")
    ).withColumn("earlier", explode(F.slice("days", 1, "before")))
    difference = col("later.pm25") - col("earlier.pm25")
    change = when(F.abs(difference) < _CHANGE_TOLERANCE, 0.0).otherwise(difference)
    slope = change / date_diff("later.event_date", "earlier.event_date")
    return day_pairs.groupBy("sensor_id", "covered_days").agg(
        count_if(change > 0).alias("rising_pairs"),
        count_if(change < 0).alias("falling_pairs"),
        median(slope).alias("slope_per_day"),
    )
