"""Flag streaming readings that exceed their sensor's historical baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from airshed.analytics.summaries import compute_pm25_percentiles
from airshed.operators.frames import checkpoint_and_check_size
from airshed.operators.messages import decode_events
from airshed.schema import MESSAGE_ID
from airshed.streaming.consumer import Consumer
from airshed.streaming.redeliveries import first_deliveries

_NUM_SALT_BUCKETS = 64


def compute_baseline_limits(
    history: DataFrame, percentile: int = 98, min_readings: int = 50
) -> DataFrame:
    """Compute ``usual_limit`` for each sensor with at least ``min_readings`` PM2.5 values in the lake."""
    percentiles = compute_pm25_percentiles(history, (percentile,))
    eligible_sensors = percentiles.filter(col("reading_count") >= min_readings)
    return eligible_sensors.select(
        "sensor_id", col(f"p{percentile}_pm25").alias("usual_limit")
    )


def keep_unusual_readings(
    consumer: Consumer, output_dir: str, limits: DataFrame
) -> DataFrame:
    """Append each message above its sensor's limit to ``output_dir`` and return the output table."""
    readings = decode_events(consumer.messages(), ["sensor_id", "pm25"])
    flagged = (
        _with_limits(readings, limits)
        .filter(col("pm25") > col("usual_limit"))
        .select(*MESSAGE_ID, "sensor_id", "pm25", "usual_limit")
    )
    # Deduplicate last so that only the few flagged messages are shuffled.
    return consumer.append_to(first_deliveries(flagged), output_dir)


def _with_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    checkpointed_limits, can_broadcast = checkpoint_and_check_size(limits)
    if can_broadcast:
        return readings.join(broadcast(checkpointed_limits), "sensor_id")
    # Spark does not split skewed joins in a stateful stream, so salt the key to spread hot sensors.
    salted_readings = readings.withColumn(
        "salt", pmod(F.hash(*MESSAGE_ID), lit(_NUM_SALT_BUCKETS))
    )
    salted_limits = checkpointed_limits.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return salted_readings.join(salted_limits.hint("merge"), ["sensor_id", "salt"])
