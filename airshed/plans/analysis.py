"""Temporal and spatial pollution analysis queries over the event lake."""

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import air_index, estimates, maps, series, summaries
from airshed.sources.tables import read_table


def sensor_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise coverage, mean and peak pollutant levels and exceedances per sensor and day."""
    return summaries.summarise_sensor_days(_read_events(spark, data_dir))


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's days with mean PM2.5 above 35 and find its longest streak."""
    return summaries.exceedance_days(_read_events(spark, data_dir))


def daily_top_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most polluted sensors and include the network mean."""
    return summaries.rank_daily_top_sensors(_read_events(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network-wide pollutant levels by weekday and hour."""
    return summaries.compute_hour_of_week_profile(_read_events(spark, data_dir))


def pollution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the drill-down table by sensor and month, with subtotals and a grand total."""
    return summaries.compute_pollution_rollup(_read_events(spark, data_dir))


def sensor_pm25_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of PM2.5 per sensor."""
    return summaries.compute_pm25_percentiles(_read_events(spark, data_dir))


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-sensor correlations of PM2.5 with NO2, temperature and humidity."""
    return summaries.compute_weather_correlations(_read_events(spark, data_dir))


def rolling_24h_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor's trailing 24-hour mean PM2.5 for each reading."""
    means = series.compute_trailing_means(_read_events(spark, data_dir))
    return means.withColumnRenamed("avg_pm25", "avg_pm25_24h")


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive PM2.5 readings above 35 into episodes with their time span and peak."""
    return series.find_exceedance_episodes(_read_events(spark, data_dir))


def sensor_pm25_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's PM2.5 trend slope, robust to outlier days."""
    return series.compute_trends(_read_events(spark, data_dir))


def hourly_series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's PM2.5 to hourly values, interpolating gaps of up to six hours."""
    return series.interpolate_hourly_gaps(_read_events(spark, data_dir))


def daily_air_quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Air Quality Index and health category for each sensor's complete days."""
    return air_index.compute_daily_aqi(_read_events(spark, data_dir))


def hourly_nowcast_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's hourly NowCast, the index reported before a day is complete."""
    return air_index.compute_nowcast(_read_events(spark, data_dir))


def daily_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by day and 0.01-degree grid cell."""
    return maps.aggregate_daily_grid(_read_events(spark, data_dir))


def nearest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's five nearest neighbours within 10 km."""
    return maps.find_nearest_sensors(_read_events(spark, data_dir))


def neighbour_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's hourly PM2.5 with that of the sensors within 2 km."""
    return maps.compute_neighbour_agreement(_read_events(spark, data_dir))


def interpolated_pm25_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate mean PM2.5 between sensors onto a regular grid."""
    return maps.interpolate_surface(_read_events(spark, data_dir))


def daily_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's polluted sensors into connected regions."""
    return maps.find_hotspot_regions(_read_events(spark, data_dir))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct counts of sensors and readings using sketches."""
    return estimates.estimate_active_sensors(_read_events(spark, data_dir))


def approx_daily_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network-wide daily median and upper percentiles of PM2.5 using sketches."""
    return estimates.estimate_daily_quantiles(_read_events(spark, data_dir))


def sampled_daily_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily mean PM2.5 from a sample of 500 readings per day."""
    return estimates.estimate_daily_means(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_events")
