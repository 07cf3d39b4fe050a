"""Sensor calibration: relative scale factors and humidity bias in PM2.5 readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from airshed.functions.numbers import is_finite
from airshed.models.huber import fit_huber
from airshed.operators.events import hourly_pm25
from airshed.operators.frames import broadcast_if_small
from airshed.workspace import cached, checkpointed

_REFERENCE_HUMIDITY = 50


def fit_level_factors(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Model hourly means of positive PM2.5 readings as a per-hour level times a per-sensor factor.

    Levels and factors are updated alternately, starting from factors of 1. The data is partitioned
    by sensor once, so each iteration shuffles only per-hour sums.
    """
    hourly = checkpointed(hourly_pm25(events.filter(col("pm25") > 0)))
    sensor_window = Window.partitionBy("sensor_id")
    factor = try_divide(
        F.sum("pm25").over(sensor_window), F.sum("level").over(sensor_window)
    )
    level = try_divide(F.sum("pm25"), F.sum("factor"))
    with cached(
        hourly.repartition("sensor_id").sortWithinPartitions("sensor_id")
    ) as partitioned:
        fitted = partitioned.withColumn("factor", lit(1.0))
        for _ in range(iterations):
            levels = broadcast_if_small(
                fitted.groupBy("hour_no").agg(level.alias("level"))
            )
            fitted = partitioned.join(levels, "hour_no").withColumn("factor", factor)
        return checkpointed(
            fitted.groupBy("sensor_id").agg(
                count("*").alias("hour_count"), F.max("factor").alias("level_factor")
            )
        )


def fit_humidity_response(events: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Estimate network-wide PM2.5 at 50 percent humidity and its slope per percentage point.

    Uses Huber regression for robustness to outliers.
    """
    # Readings have low precision, so the number of distinct pairs levels off as the lake grows.
    valid_events = events.filter(is_finite(col("pm25")) & is_finite(col("humidity")))
    pairs = checkpointed(valid_events.groupBy("humidity", "pm25").count())
    # Scale to [-1, 1] so that squaring cannot overflow on extreme humidity values.
    centred_humidity = col("humidity") - _REFERENCE_HUMIDITY
    scale = pairs.agg(F.max(F.abs(centred_humidity))).first()[0] or 1.0
    features = [lit(1), centred_humidity / scale]
    intercept, slope = fit_huber(
        pairs, features, col("pm25"), threshold, weight=col("count")
    )
    humidity_varies = F.min("humidity") < F.max("humidity")
    return pairs.agg(
        coalesce(F.sum("count"), lit(0)).alias("pair_count"),
        when(humidity_varies, intercept).alias("pm25_at_50"),
        when(humidity_varies, slope / scale).alias("slope"),
    )
