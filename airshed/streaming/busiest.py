"""Heavy-hitter detection: find the sensors that dominate the stream, using fixed-size state.

Maintains a Misra-Gries summary, merged batch by batch as in Agarwal et al., "Mergeable
Summaries" (PODS 2012): add the batch's counts, then decrement every counter by the ``k``-th
largest. With ``k`` counters, no sensor is undercounted by more than ``1 / k`` of all rows.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, when

from airshed.operators.frames import union_all
from airshed.operators.messages import decode_events
from airshed.operators.ranking import top_n_rows
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming.consumer import Consumer

# The row with a null sensor_id holds the total row count and is never decremented.
_SUMMARY_SCHEMA = "sensor_id string, rows bigint, batch_id bigint"


def keep_busiest_sensors(consumer: Consumer, min_share: float = 0.01) -> DataFrame:
    """Return the heavy-hitter sensors with ``approx_rows`` and the exact ``total_rows``.

    Every sensor with at least ``min_share`` of all deliveries is included, and none with under
    three quarters of that. Estimates undercount by at most ``min_share / 4`` of the total.
    The summary is stored with the consumer's checkpoints.
    """
    num_counters = math.ceil(4 / min_share)
    summary = KeyedTable(
        consumer.spark, f"{consumer.progress_dir}/summary", schema=_SUMMARY_SCHEMA
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if summary.exists() and summary.read().first().batch_id >= batch_id:
            return
        merged_df = _merge_batch_into_summary(summary.read(), batch_df, num_counters)
        summary.replace(merged_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    sensors = decode_events(consumer.messages(), ["sensor_id"])
    consumer.run(counts=sensors.writeStream.foreachBatch(merge_batch))

    total = F.max("rows").over(Window.partitionBy())
    return (
        summary.read()
        .select(
            "sensor_id", col("rows").alias("approx_rows"), total.alias("total_rows")
        )
        .filter(col("sensor_id").isNotNull())
        .filter(
            col("approx_rows") >= col("total_rows") * (min_share - 1 / num_counters)
        )
    )


def _merge_batch_into_summary(
    summary: DataFrame, batch_df: DataFrame, num_counters: int
) -> DataFrame:
    """Return the updated summary. Windows cover at most ``num_counters`` rows plus the total."""
    counter_keys = array("sensor_id", lit(None))
    increments = batch_df.select(
        explode(counter_keys).alias("sensor_id"), lit(1).alias("rows")
    )
    zero_total = batch_df.sparkSession.range(1).select(lit(0).alias("rows"))
    counts = (
        union_all([summary.drop("batch_id"), increments, zero_total])
        .groupBy("sensor_id")
        .agg(F.sum("rows").alias("rows"))
    )
    top_counts = top_n_rows(
        counts, [desc("rows"), "sensor_id"], num_counters + 1, "place"
    )
    kth_count = when(col("place") > num_counters, col("rows")).otherwise(0)
    is_total = col("sensor_id").isNull()
    decrement = when(is_total, 0).otherwise(F.max(kth_count).over(Window.partitionBy()))
    decremented_df = top_counts.select(
        "sensor_id", (col("rows") - decrement).alias("rows")
    )
    return decremented_df.filter(is_total | (col("rows") > 0))
