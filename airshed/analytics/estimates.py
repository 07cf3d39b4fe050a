"""Approximate aggregates from sketches and samples, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from airshed.operators.events import pm25_readings, timed_events
from airshed.operators.sampling import exact_sample

# 2**14 registers give a standard error below 1 percent in 8 kB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500


def estimate_active_sensors(events: DataFrame) -> DataFrame:
    """Estimate distinct sensor and reading counts per day and overall (period ``all``).

    Only one HyperLogLog sketch per day and task is shuffled; the overall row merges the daily
    sketches.
    """
    sketch_keys = {
        "approx_sensors": ["sensor_id"],
        "approx_readings": ["sensor_id", "event_ts"],
    }
    daily_sketches = (
        timed_events(events)
        .groupBy("event_date")
        .agg(
            count("*").alias("event_count"),
            *[
                hll_sketch_agg(xxhash64(*columns), _HLL_LG_CONFIG_K).alias(name)
                for name, columns in sketch_keys.items()
            ],
        )
    )

    def estimate_counts(sketches: DataFrame, period: Column) -> DataFrame:
        # Union each sketch with itself: an unmerged sketch's estimate depends on input order.
        counts = [
            hll_sketch_estimate(hll_union(name, name)).alias(name)
            for name in sketch_keys
        ]
        return sketches.select(period.alias("period_name"), "event_count", *counts)

    merged_sketches = daily_sketches.agg(
        coalesce(F.sum("event_count"), lit(0)).alias("event_count"),
        *[hll_union_agg(name).alias(name) for name in sketch_keys],
    )
    daily_estimates = estimate_counts(daily_sketches, col("event_date").cast("string"))
    return daily_estimates.unionByName(estimate_counts(merged_sketches, lit("all")))


def estimate_daily_quantiles(
    events: DataFrame, percents: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Estimate daily PM2.5 percentiles (e.g. ``p50_pm25``) with at most 0.2 percent rank error."""
    fractions = [percent / 100 for percent in percents]
    daily_quantiles = (
        pm25_readings(events)
        .groupBy("event_date")
        .agg(
            count("*").alias("reading_count"),
            percentile_approx("pm25", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
        )
    )
    quantile_cols = [
        col("quantiles")[i].alias(f"p{p}_pm25") for i, p in enumerate(percents)
    ]
    return daily_quantiles.select("event_date", "reading_count", *quantile_cols)


def estimate_daily_means(
    events: DataFrame, size: int = 500, seed: int = 42
) -> DataFrame:
    """Estimate daily mean PM2.5 from a reproducible random sample of ``size`` readings per day."""
    readings = pm25_readings(events).select("event_seq", "event_date", "pm25")
    sample = exact_sample(
        readings, "event_seq", size, seed, ["event_date"], "population"
    )
    return sample.groupBy("event_date").agg(
        F.max("population").alias("reading_count"),
        count("*").alias("sample_count"),
        avg("pm25").alias("approx_avg_pm25"),
    )
