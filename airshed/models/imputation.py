"""Impute missing or invalid PM2.5 values from the export's raw dust signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, coalesce, col, lit, when

from airshed.functions.numbers import clamped_sinh, number
from airshed.models.huber import fit_huber, linear_prediction
from airshed.operators.headers import INGEST_RULES
from airshed.operators.portal import select_bound_fields
from airshed.workspace import checkpointed

DUST_CHANNELS = ("c23", "c25")

_HUBER_THRESHOLD = 0.1
_TYPICAL_HUMIDITY = 60


def estimate_pm25(
    export: DataFrame, channels: tuple[str, str] = DUST_CHANNELS, test_every: int = 5
) -> DataFrame:
    """Estimate PM2.5 for rows that have a dust signal and are not in the training set.

    These are the rows without a numeric PM2.5 value, plus a holdout of every ``test_every``-th
    row, whose ``actual_pm25`` can be used to evaluate the estimates.
    """
    examples = checkpointed(
        select_bound_fields(export, INGEST_RULES, extra=channels).select(
            "row_no",
            number(col("pm25")).alias("actual_pm25"),
            number(col("humidity")).alias("humidity"),
            asinh(number(col(channels[0]))).alias("first_signal"),
            asinh(number(col(channels[1]))).alias("second_signal"),
        )
    ).dropna(how="all", subset=["first_signal", "second_signal"])

    is_training = col("actual_pm25").isNotNull() & (col("row_no") % test_every != 0)
    features = _build_features()
    coefficients = fit_huber(
        examples.filter(is_training), features, asinh("actual_pm25"), _HUBER_THRESHOLD
    )
    estimate = clamped_sinh(linear_prediction(features, coefficients)).alias(
        "estimated_pm25"
    )
    return examples.filter(~is_training).select("row_no", "actual_pm25", estimate)


def _build_features() -> list[Column]:
    """Build the regression features.

    Each signal gets a separate slope and intercept for rows where the other signal is missing.
    """
    humidity = col("humidity")
    centred = when(
        humidity.between(0, 100), (humidity - _TYPICAL_HUMIDITY) / 100
    ).otherwise(0.0)
    features = [lit(1.0), centred * col("first_signal").isNotNull().cast("double")]
    for name, other in (
        ("first_signal", "second_signal"),
        ("second_signal", "first_signal"),
    ):
        signal = coalesce(name, lit(0.0))
        other_missing = col(other).isNull().cast("double")
        features += [signal, other_missing, signal * other_missing]
    return features
