"""Per-sensor forecasts of next-hour PM2.5 and exceedance risk.

Both models train on the hours before a cut-off date and predict those after it. PM2.5 is
transformed with ``asinh``, which acts like a logarithm but also accepts zero and negative readings.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    cos,
    count,
    exp,
    lag,
    lit,
    log,
    pmod,
    sin,
    when,
)

from airshed.functions.numbers import clamped_sinh
from airshed.functions.times import HOUR_SECONDS, epoch_period_index, period_start
from airshed.models.huber import fit_huber, linear_prediction
from airshed.operators.events import pm25_readings
from airshed.operators.frames import broadcast_if_small
from airshed.schema import PM25_LIMIT
from airshed.workspace import checkpointed

# Errors above about 10% are penalised linearly, so the fit approximates median regression.
_HUBER_THRESHOLD = 0.1


def forecast_next_hour(events: DataFrame, test_from: date) -> DataFrame:
    """Forecast each hourly mean from ``test_from`` onwards that has data for the previous hour.

    The model predicts the hour-to-hour change from mean reversion to the sensor's usual network
    offset, the sensor and network trends, and the time of day.
    """
    window = Window.partitionBy("sensor_id").orderBy("hour_no")
    next_hour = col("hour_no") + 1
    examples = checkpointed(
        _build_hourly_features(events)
        .withColumn("actual_pm25", F.max("pm25").over(window.rangeBetween(1, 1)))
        .filter(col("actual_pm25").isNotNull())
    )
    features = [
        lit(1),
        *map(col, ("pull_back", "own_trend", "network_trend")),
        *_daily_cycle_features(),
    ]
    is_test = next_hour >= _date_to_epoch_hour(test_from)
    level_change = asinh("actual_pm25") - col("level")
    coefficients = fit_huber(
        examples.filter(~is_test), features, level_change, _HUBER_THRESHOLD
    )

    forecast = clamped_sinh(col("level") + linear_prediction(features, coefficients))
    return examples.filter(is_test).select(
        "sensor_id",
        period_start(next_hour, HOUR_SECONDS).alias("hour_start"),
        "actual_pm25",
        col("pm25").alias("previous_pm25"),
        (forecast if any(coefficients) else col("pm25")).alias("predicted_pm25"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of a previous-hour baseline."""

    def mean_absolute_error(prediction_column: str) -> Column:
        return avg(F.abs(col(prediction_column) - col("actual_pm25")))

    return forecasts.agg(
        count("*").alias("forecasts"),
        mean_absolute_error("predicted_pm25").alias("forecast_error"),
        mean_absolute_error("previous_pm25").alias("previous_hour_error"),
    )


def forecast_exceedance_risk(
    events: DataFrame, test_from: date, limit: float = PM25_LIMIT, hours_ahead: int = 3
) -> DataFrame:
    """Predict the probability that PM2.5 exceeds ``limit`` within the next ``hours_ahead`` hours.

    Returns one row per sensor and hour from ``test_from`` onwards, with the observed outcome in
    ``exceeded``. Hours with no readings in the forecast horizon are dropped.
    """
    window = Window.partitionBy("sensor_id").orderBy("hour_no")
    exceeds_limit = (col("peak_pm25") > limit).cast("int")
    examples = checkpointed(
        _build_hourly_features(events)
        .withColumn(
            "exceeded", F.max(exceeds_limit).over(window.rangeBetween(1, hours_ahead))
        )
        .withColumn("recent_share", avg(exceeds_limit).over(window.rangeBetween(-5, 0)))
        .filter(col("exceeded").isNotNull())
    )
    features = [
        *map(col, ("level", "pull_back", "own_trend", "network_trend", "recent_share")),
        asinh("peak_pm25"),
        log("readings"),
        *_daily_cycle_features(),
    ]
    first_test_hour = _date_to_epoch_hour(test_from)
    # To avoid leakage, train only on hours whose label window also ends before the cut-off.
    training = examples.filter(col("hour_no") + hours_ahead < first_test_hour).select(
        array_to_vector(array(*features)).alias("features"),
        col("exceeded").alias("label"),
    )
    risk = col("recent_share")
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training)
        log_odds = model.intercept + linear_prediction(
            features, model.coefficients.tolist()
        )
        risk = 1 / (1 + exp(-log_odds))
    return examples.filter(col("hour_no") >= first_test_hour).select(
        "sensor_id",
        period_start(col("hour_no"), HOUR_SECONDS).alias("hour_start"),
        "exceeded",
        risk.alias("risk"),
    )


def _build_hourly_features(events: DataFrame) -> DataFrame:
    """Build features per sensor and hour, using no readings timestamped after the hour's end."""
    hourly = checkpointed(
        pm25_readings(events)
        .groupBy(
            "sensor_id",
            epoch_period_index(col("event_ts"), HOUR_SECONDS).alias("hour_no"),
        )
        .agg(
            avg("pm25").alias("pm25"),
            F.max("pm25").alias("peak_pm25"),
            count("*").alias("readings"),
        )
        .withColumn("level", asinh("pm25"))
    )
    network = hourly.groupBy("hour_no").agg(avg("level").alias("network_level"))
    window = Window.partitionBy("sensor_id").orderBy("hour_no")
    is_consecutive = lag("hour_no").over(window) == col("hour_no") - 1
    offset = col("level") - col("network_level")

    def hourly_change(column: str) -> Column:
        return when(is_consecutive, col(column) - lag(column).over(window)).otherwise(
            0.0
        )

    return hourly.join(broadcast_if_small(network), "hour_no").withColumns(
        {
            "pull_back": avg(offset).over(window.rangeBetween(-23, 0)) - offset,
            "own_trend": hourly_change("level"),
            "network_trend": hourly_change("network_level"),
        }
    )


def _daily_cycle_features() -> list[Column]:
    angle = pmod("hour_no", lit(24)) * (2 * math.pi / 24)
    return [sin(angle), cos(angle)]


def _date_to_epoch_hour(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 24
