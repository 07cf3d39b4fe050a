"""Daily and hourly US EPA Air Quality Index (AQI) for PM2.5."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from airshed.analytics.summaries import summarise_sensor_days
from airshed.functions.numbers import round_for_comparison
from airshed.functions.times import HOUR_SECONDS, period_start
from airshed.operators.events import hourly_pm25

# 2024 AQI breakpoints: category, PM2.5 range in tenths of a microgram, AQI range.
INDEX_BANDS = (
    ("good", 0, 90, 0, 50),
    ("moderate", 91, 354, 51, 100),
    ("unhealthy_for_sensitive_groups", 355, 554, 101, 150),
    ("unhealthy", 555, 1254, 151, 200),
    ("very_unhealthy", 1255, 2254, 201, 300),
    ("hazardous", 2255, 3254, 301, 500),
)

_NOWCAST_HOURS = 12
_NOWCAST_MIN_WEIGHT = 0.5


def compute_daily_aqi(events: DataFrame, min_hours: int = 18) -> DataFrame:
    """Compute ``aqi`` and ``category`` per sensor-day with at least ``min_hours`` of coverage."""
    sensor_days = summarise_sensor_days(events).filter(col("pm25_hours") >= min_hours)
    return with_aqi(
        sensor_days.select("sensor_id", "event_date", "avg_pm25"), "avg_pm25"
    )


def compute_nowcast(events: DataFrame) -> DataFrame:
    """Compute hourly ``nowcast_pm25``, ``aqi`` and ``category`` for each sensor.

    The NowCast is a weighted mean of the last twelve hours whose weights decay faster the more
    the values vary. It requires readings in the current hour and in one of the previous two.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_no")
    lookback = sensor_window.rangeBetween(1 - _NOWCAST_HOURS, 0)
    min_max_ratio = try_divide(
        F.min("pm25").over(lookback), F.max("pm25").over(lookback)
    )
    hourly = (
        hourly_pm25(events)
        .withColumn("pm25", greatest("pm25", lit(0.0)))
        .withColumns(
            {
                "weight": greatest(min_max_ratio, lit(_NOWCAST_MIN_WEIGHT)),
                "recent": collect_list(struct("hour_no", "pm25")).over(lookback),
                "since_previous": col("hour_no") - lag("hour_no").over(sensor_window),
            }
        )
        .filter(col("since_previous") <= 2)
    )

    def decay(hour: Column) -> Column:
        return F.pow("weight", col("hour_no") - hour["hour_no"])

    weighted_sum = aggregate(
        "recent", lit(0.0), lambda acc, x: acc + decay(x) * x["pm25"]
    )
    total_weight = aggregate("recent", lit(0.0), lambda acc, x: acc + decay(x))
    nowcast = hourly.select(
        "sensor_id",
        period_start(col("hour_no"), HOUR_SECONDS).alias("hour_start"),
        (weighted_sum / total_weight).alias("nowcast_pm25"),
    )
    return with_aqi(nowcast, "nowcast_pm25")


def with_aqi(df: DataFrame, pm25_col: str) -> DataFrame:
    """Add ``aqi`` and ``category`` from a PM2.5 column truncated to one decimal place.

    Negative values are clamped to zero. Values above the last band are extrapolated linearly.
    """
    scaled = round_for_comparison(
        when(col(pm25_col) < 0, 0.0).otherwise(col(pm25_col) * 10)
    )
    tenths = col("tenths")
    aqi_cases, category_cases = [], []
    for category, low, high, aqi_low, aqi_high in reversed(INDEX_BANDS):
        interpolated = aqi_low + (aqi_high - aqi_low) * (tenths - low) / (high - low)
        aqi_cases.append(when(tenths >= low, interpolated))
        category_cases.append(when(tenths >= low, category))
    return df.withColumn("tenths", scaled - scaled % 1).select(
        *df.columns,
        F.round(coalesce(*aqi_cases)).try_cast("int").alias("aqi"),
        coalesce(*category_cases).alias("category"),
    )
