"""Queries that fit models to the sensor readings."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.models import calibration, faults, forecast, imputation, profiles
from airshed.sources.tables import read_table

_log = logging.getLogger(__name__)

# Train/test split: forecasts train on data before this date and are evaluated on the rest.
TEST_FROM = date(2024, 3, 12)


def sensor_level_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's relative scale factor, controlling for the hours it was online."""
    return calibration.fit_level_factors(read_table(spark, data_dir, "lake_events"))


def robust_humidity_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust linear regression of reported PM2.5 on humidity."""
    return calibration.fit_humidity_response(read_table(spark, data_dir, "lake_events"))


def forecast_next_hour_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-hour PM2.5 per sensor and log the model and persistence baseline errors."""
    forecast_df = forecast.forecast_next_hour(
        read_table(spark, data_dir, "lake_events"), TEST_FROM
    )
    _log.info(
        "Test errors: %s",
        forecast.compute_forecast_errors(forecast_df).first().asDict(),
    )
    return forecast_df


def predict_exceedance_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a sensor reports PM2.5 above 35 within three hours."""
    return forecast.forecast_exceedance_risk(
        read_table(spark, data_dir, "lake_events"), TEST_FROM
    )


def estimate_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the export's missing PM2.5 values from its raw dust signals."""
    return imputation.estimate_pm25(read_table(spark, data_dir, "portal_rows"))


def cluster_daily_no2_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by their normalised daily NO2 profile."""
    return profiles.cluster_profiles(read_table(spark, data_dir, "lake_events"))


def detect_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by signs of drift, stuck readings, noise or out-of-range values."""
    return faults.rank_faults(read_table(spark, data_dir, "lake_events"))
