"""Rank sensors by how likely they are to be faulty.

Each sensor gets one metric per fault type. The baseline is the network-wide median and spread of
that metric, and a sensor's score is its highest robust z-score across the metrics.

Real pollution is distinguished from faults in two ways. A consistently high sensor is not flagged,
since only changes in level count. A change counts as drift only if it shows against both the whole
network and the sensor's neighbours, which would measure the same local pollution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    lag,
    least,
    lit,
    percentile_approx,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from airshed.analytics.maps import NEIGHBOUR_RADIUS_KM, with_neighbour_mean
from airshed.functions.numbers import round_for_comparison, is_finite
from airshed.functions.times import HOUR_SECONDS, epoch_period_index
from airshed.operators.events import get_sensor_sites, timed_events
from airshed.operators.frames import broadcast_if_small
from airshed.operators.ranking import with_row_number
from airshed.workspace import checkpointed

# Fault type -> (metric column, minimum spread used for its z-score).
_SYMPTOMS = {
    "drift": ("drift", 0.05),
    "stuck": ("stuck_share", 0.005),
    "erratic": ("jitter", 0.02),
    "impossible_values": ("impossible_share", 0.01),
}
_NO_FAULT = "none"
_MIN_HOURS = 24
_MIN_HOURS_PER_DAY = 6
_MIN_DAYS_FOR_DRIFT = 7
# In a normal distribution, this quantile lies one standard deviation above the median.
_ONE_SIGMA_QUANTILE = 0.8413


def rank_faults(
    events: DataFrame,
    score_threshold: float = 5.0,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Rank every sensor with timestamped PM2.5 readings by descending fault score.

    Returns ``rank_no``, ``fault_score``, ``likely_fault`` and the underlying metrics. A sensor
    with less than a day of data has null metrics and a score of 0.
    """
    metrics = checkpointed(compute_fault_metrics(events, radius_km))
    metric_columns = [metric for metric, _ in _SYMPTOMS.values()]
    baselines = metrics.approxQuantile(
        metric_columns, [0.5, _ONE_SIGMA_QUANTILE], 0.0001
    )

    fault_scores = [struct(lit(0.0).alias("score"), lit(_NO_FAULT).alias("fault"))]
    for (fault, (metric, min_spread)), quantiles in zip(
        _SYMPTOMS.items(), baselines, strict=True
    ):
        if quantiles:
            median, upper = quantiles
            score = (col(metric) - median) / max(upper - median, min_spread)
            fault_scores.append(struct(score.alias("score"), lit(fault).alias("fault")))

    worst = array_max(array(*fault_scores))
    likely_fault = when(worst["score"] > score_threshold, worst["fault"]).otherwise(
        _NO_FAULT
    )
    scored = metrics.select(
        "sensor_id",
        round_for_comparison(worst["score"]).alias("fault_score"),
        likely_fault.alias("likely_fault"),
        "hour_count",
        *metric_columns,
    )
    return with_row_number(scored, [desc("fault_score"), "sensor_id"], "rank_no")


def compute_fault_metrics(
    events: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute per-sensor fault metrics. Levels use the ``asinh`` scale (0.7 is about a doubling).

    * ``drift``: the linear trend in level relative to both the network and the neighbours;
    * ``stuck_share``: the fraction of hours that only repeat the previous hour's constant value;
    * ``jitter``: the mean absolute hour-to-hour change in level, relative to the network;
    * ``impossible_share``: the fraction of values that are negative, NaN or infinite.
    """
    hourly = _compute_hourly_offsets(events)
    has_history = count("*") >= _MIN_HOURS
    metrics = hourly.groupBy("sensor_id").agg(
        count("*").alias("hour_count"),
        when(has_history, count_if("stuck") / count("*")).alias("stuck_share"),
        when(count("jump") >= _MIN_HOURS, avg("jump")).alias("jitter"),
        when(has_history, F.sum("impossible") / F.sum("values")).alias(
            "impossible_share"
        ),
    )
    drifts = _compute_sensor_drift(
        hourly, checkpointed(get_sensor_sites(events)), radius_km
    )
    return metrics.join(drifts, "sensor_id", "left")


def _compute_hourly_offsets(events: DataFrame) -> DataFrame:
    """Aggregate by sensor and hour, adding the ``offset`` from the network's median level."""
    valid_pm25 = when(is_finite(col("pm25")) & (col("pm25") >= 0), col("pm25"))
    hourly = checkpointed(
        timed_events(events.filter(col("pm25").isNotNull()))
        .groupBy(
            "sensor_id",
            epoch_period_index(col("event_ts"), HOUR_SECONDS).alias("hour_no"),
        )
        .agg(
            count("*").alias("values"),
            count_if(valid_pm25.isNull()).alias("impossible"),
            avg(asinh(valid_pm25)).alias("level"),
            when(F.min("pm25") == F.max("pm25"), F.min("pm25")).alias("only_value"),
        )
    )
    network = hourly.groupBy("hour_no").agg(
        percentile_approx("level", 0.5).alias("network_level")
    )
    window = Window.partitionBy("sensor_id").orderBy("hour_no")
    is_stuck = coalesce(col("only_value") == lag("only_value").over(window), lit(False))
    previous_hour_offset = F.max("offset").over(window.rangeBetween(-1, -1))
    return checkpointed(
        hourly.join(broadcast_if_small(network), "hour_no")
        .withColumn("stuck", is_stuck)
        .withColumn("offset", when(~col("stuck"), col("level") - col("network_level")))
        .withColumn("jump", F.abs(col("offset") - previous_hour_offset))
        .select(
            "sensor_id", "hour_no", "values", "impossible", "stuck", "offset", "jump"
        )
    )


def _compute_sensor_drift(
    hourly: DataFrame, sensors: DataFrame, radius_km: float
) -> DataFrame:
    # Requiring several hours per day also filters out spurious dates caused by clock errors.
    daily = checkpointed(
        hourly.groupBy("sensor_id", floor(col("hour_no") / 24).alias("day_no"))
        .agg(avg("offset").alias("offset"), count("offset").alias("hours"))
        .filter(col("hours") >= _MIN_HOURS_PER_DAY)
        .drop("hours")
    )
    neighbours = with_neighbour_mean(
        daily, "offset", "day_no", sensors, radius_km
    ).drop("offset")
    network_offset = col("offset")
    neighbour_offset = network_offset - coalesce("neighbour_mean", lit(0.0))
    drift = least(
        _fit_weighted_trend(network_offset), _fit_weighted_trend(neighbour_offset)
    )
    return (
        daily.join(neighbours, ["sensor_id", "day_no"], "left")
        .groupBy("sensor_id")
        .agg(when(count("*") >= _MIN_DAYS_FOR_DRIFT, drift).alias("drift"))
    )


def _fit_weighted_trend(offset: Column) -> Column:
    """Return the absolute change in the linear trend across all days, weighted by R-squared."""
    day = col("day_no")
    change = F.abs(regr_slope(offset, day)) * (F.max(day) - F.min(day))
    return change * coalesce(regr_r2(offset, day), lit(0.0))
