"""Pollution metrics aggregated by sensor, day, week and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    covar_pop,
    date_format,
    desc,
    first,
    grouping,
    hour,
    inline,
    lit,
    signum,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
)

from airshed.functions.numbers import round_for_comparison, is_finite
from airshed.functions.times import parse_timestamp
from airshed.operators.events import pm25_readings, timed_events, with_finite_measures
from airshed.operators.percentiles import exact_percentiles, value_counts
from airshed.operators.ranking import top_n_per_group
from airshed.operators.reports import exceedance_count, mean_pollutants
from airshed.schema import PM25_LIMIT

WEATHER_MEASURES = ("no2", "temperature", "humidity")

_ALL = "ALL"
_UNDATED = "undated"


def summarise_sensor_days(events: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Aggregate coverage, mean and peak pollutant levels and exceedances per sensor and day."""
    return (
        timed_events(events)
        .groupBy("sensor_id", "event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.count("pm25").alias("pm25_count"),
            count_hours_with_pm25().alias("pm25_hours"),
            avg("pm25").alias("avg_pm25"),
            F.max("pm25").alias("max_pm25"),
            avg("no2").alias("avg_no2"),
            exceedance_count(limit),
        )
    )


def count_hours_with_pm25() -> Column:
    """Count a day's distinct hours with PM2.5, using a bitmask to avoid a second shuffle."""
    hour_bit = call_function("shiftleft", lit(1), hour("event_ts"))
    return bit_count(bit_or(when(col("pm25").isNotNull(), hour_bit).otherwise(0)))


def exceedance_days(
    events: DataFrame, limit: float = PM25_LIMIT, min_hours: int = 18
) -> DataFrame:
    """Compute each sensor's complete days, exceedance days and longest exceedance streak.

    A complete day has readings in at least ``min_hours`` hours. An exceedance day is a complete
    day whose mean is above ``limit``.
    """
    is_complete = col("pm25_hours") >= min_hours
    exceeds = is_complete & (round_for_comparison(col("avg_pm25")) > limit)
    sensor_days = summarise_sensor_days(events, limit).filter(col("pm25_count") > 0)
    # Gaps and islands: the date minus the running exceedance count is constant within a streak.
    running_count = count_if(exceeds).over(
        Window.partitionBy("sensor_id").orderBy("event_date")
    )
    return (
        sensor_days.withColumn("streak", unix_date("event_date") - running_count)
        .groupBy("sensor_id", "streak")
        .agg(
            count_if(is_complete).alias("complete"),
            count_if(exceeds).alias("exceeding"),
        )
        .groupBy("sensor_id")
        .agg(
            F.sum("complete").alias("complete_days"),
            F.sum("exceeding").alias("exceedance_days"),
            F.max("exceeding").alias("longest_streak"),
        )
    )


def rank_daily_top_sensors(events: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top sensors by mean PM2.5, with the mean of all readings that day."""
    means = (
        pm25_readings(events)
        .groupingSets(
            [["event_date", "sensor_id"], ["event_date"]], "event_date", "sensor_id"
        )
        .agg(
            avg("pm25").alias("avg_pm25"),
            (grouping("sensor_id") == 1).alias("is_network"),
        )
    )
    # Sort the network-wide row first so the top-N filter keeps it along with the top sensors.
    order_by = [
        desc("is_network"),
        round_for_comparison(col("avg_pm25")).desc(),
        "sensor_id",
    ]
    top_rows = top_n_per_group(means, ["event_date"], order_by, count + 1, "place")
    network_mean = first("avg_pm25").over(
        Window.partitionBy("event_date").orderBy("place")
    )
    return top_rows.select(
        "event_date",
        (col("place") - 1).alias("rank_no"),
        "sensor_id",
        "avg_pm25",
        network_mean.alias("network_avg_pm25"),
    ).filter(col("rank_no") > 0)


def compute_hour_of_week_profile(
    events: DataFrame, limit: float = PM25_LIMIT
) -> DataFrame:
    """Aggregate network-wide pollutant levels by weekday (1 is Monday) and hour."""
    weekday_no = weekday("event_date") + 1
    hour_no = hour("event_ts")
    return (
        timed_events(events)
        .groupBy(weekday_no.alias("weekday_no"), hour_no.alias("hour_no"))
        .agg(
            F.count("*").alias("event_count"),
            *mean_pollutants(),
            avg((col("pm25") > limit).cast("double")).alias("exceedance_share"),
        )
    )


def compute_pollution_rollup(events: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Roll up key metrics by sensor and month, with subtotals for each and a grand total.

    Readings are pre-aggregated once to sums and counts; all four grains are derived from those.
    """
    month = trunc(parse_timestamp(col("event_time")), "month")
    sensor_months = (
        with_finite_measures(events)
        .groupBy("sensor_id", month.alias("month"))
        .agg(
            F.count("*").alias("rows"),
            *[F.sum(name).alias(f"{name}_sum") for name in ("pm25", "no2")],
            *[F.count(name).alias(f"{name}_count") for name in ("pm25", "no2")],
            exceedance_count(limit),
        )
        .withColumn(
            "event_month", coalesce(date_format("month", "yyyy-MM"), lit(_UNDATED))
        )
    )
    metrics = [
        coalesce(F.sum("rows"), lit(0)).alias("event_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        *[
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
                f"avg_{name}"
            )
            for name in ("pm25", "no2")
        ],
        coalesce(F.sum("exceedance_count"), lit(0)).alias("exceedance_count"),
    ]
    keys = ["sensor_id", "event_month"]
    grain = (
        when(grouping("sensor_id") == 1, "month")
        .when(grouping("event_month") == 1, "sensor")
        .otherwise("sensor_month")
    )
    subtotals = sensor_months.groupingSets(
        [keys, ["sensor_id"], ["event_month"]], *keys
    ).agg(grain.alias("grain"), *metrics)
    # Computed outside the grouping sets so that empty input still produces a total row.
    grand_total = sensor_months.agg(lit("total").alias("grain"), *metrics)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True).fillna(
        _ALL, keys
    )
    return rollup.select("grain", *[name for name in rollup.columns if name != "grain"])


def compute_pm25_percentiles(
    events: DataFrame, percents: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Compute each sensor's ``reading_count`` and exact PM2.5 percentiles (e.g. ``p50_pm25``)."""
    counts = value_counts(events.filter(is_finite(col("pm25"))), ["sensor_id"], "pm25")
    percent_by_column = {f"p{percent}_pm25": percent for percent in percents}
    percentiles = exact_percentiles(counts, ["sensor_id"], "pm25", percent_by_column)
    return percentiles.withColumnRenamed("value_count", "reading_count")


def compute_weather_correlations(events: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute each sensor's Pearson correlation of PM2.5 with NO2, temperature and humidity."""

    def correlate(measure: str) -> Column:
        pm25 = when(col(measure).isNotNull(), col("pm25"))
        other = when(col("pm25").isNotNull(), col(measure))
        both_vary = (F.min(pm25) < F.max(pm25)) & (F.min(other) < F.max(other))
        # Spark's built-in corr fails the whole query when a measure has zero variance.
        pearson = try_divide(
            covar_pop(pm25, other), stddev_pop(pm25) * stddev_pop(other)
        )
        clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
        return struct(
            lit(measure).alias("other_measure"),
            F.count(pm25).alias("pair_count"),
            when((F.count(pm25) >= min_pairs) & both_vary, clamped).alias(
                "correlation"
            ),
        )

    return (
        with_finite_measures(events)
        .groupBy("sensor_id")
        .agg(array(*map(correlate, WEATHER_MEASURES)).alias("correlations"))
        .select("sensor_id", inline("correlations"))
    )
