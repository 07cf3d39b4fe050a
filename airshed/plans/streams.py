"""Streaming jobs, each run with a new consumer that reads the whole topic until caught up."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.functions.numbers import number
from airshed.operators.serving import flatten_column_families
from airshed.schema import SERVING_MEASURES
from airshed.sources.lake import read_streamed_lake
from airshed.sources.serving_table import ServingTable
from airshed.sources.tables import read_table, table_path
from airshed.sources.topics import FolderTopic
from airshed.streaming import (
    alerts,
    busiest,
    event_time,
    ingest,
    live,
    serving,
    unusual,
)
from airshed.streaming.consumer import Consumer
from airshed.streaming.corroboration import keep_verdicts
from airshed.workspace import new_folder


def stream_ingest_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every delivery into the JSON lake while maintaining running metrics per sensor."""
    output_dir = new_folder(spark, "ingest")
    ingest.run_ingest(
        _create_consumer(spark, data_dir), f"{output_dir}/lake", output_dir
    )
    return read_streamed_lake(spark, f"{output_dir}/lake")


def stream_running_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's cumulative mean PM2.5 and NO2."""
    return _compute_running_metric(spark, data_dir, ingest.AVERAGES)


def stream_running_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's cumulative count of PM2.5 readings above 35."""
    return _compute_running_metric(spark, data_dir, ingest.EXCEEDANCES)


def live_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the deduplicated live event table, preserving malformed payloads as raw text."""
    return _run_streaming_job(spark, data_dir, live.keep_event_feed)


def live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard KPIs: event count, sensor count, mean PM2.5 and exceedance count."""
    return _run_streaming_job(spark, data_dir, live.keep_kpis)


def live_top_pm25_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten sensors with the highest mean PM2.5."""
    return _run_streaming_job(spark, data_dir, live.keep_top_pm25)


def live_top_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten sensors with the most PM2.5 readings above 35."""
    return _run_streaming_job(spark, data_dir, live.keep_top_exceedances)


def live_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest fifty events by arrival order."""
    return _run_streaming_job(spark, data_dir, live.keep_latest_events)


def live_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every event that has coordinates to the live map."""
    return _run_streaming_job(spark, data_dir, live.keep_map_points)


def stream_daily_pm25_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily PM2.5 report, applying late messages to their event date."""
    return _run_streaming_job(spark, data_dir, event_time.keep_daily_report)


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly metrics per sensor, counting messages over two hours late separately."""
    return _run_streaming_job(spark, data_dir, event_time.keep_hourly_windows)


def stream_sliding_day_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors whose mean PM2.5 over a 24-hour sliding window is above 35."""
    return _run_streaming_job(spark, data_dir, event_time.keep_sliding_days)


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's events, ending a session after a gap of over two hours."""
    return _run_streaming_job(spark, data_dir, event_time.keep_sessions)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sensor's latest reading, guarding against late messages and clock skew."""
    return _run_streaming_job(spark, data_dir, event_time.keep_current_conditions)


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a sensor's PM2.5 goes above 35, and clear it at 35 or below."""
    return _run_streaming_job(spark, data_dir, alerts.keep_alerts)


def stream_corroborated_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each PM2.5 reading above 35 against other sensors within 2 km and 30 minutes."""
    return _run_streaming_job(spark, data_dir, keep_verdicts)


def stream_unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings above the 98th percentile of their sensor's history in the lake."""
    limits_df = unusual.compute_baseline_limits(
        read_table(spark, data_dir, "lake_events")
    )
    return _run_streaming_job(spark, data_dir, unusual.keep_unusual_readings, limits_df)


def stream_serving_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream into a copy of the serving table and return it with numeric measures."""
    table = ServingTable(spark, new_folder(spark, "serving"))
    initial_df = read_table(spark, data_dir, "serving_store")
    serving.maintain_serving_table(_create_consumer(spark, data_dir), table, initial_df)
    serving_df = table.read().select("row_key", *flatten_column_families())
    return serving_df.withColumns(
        {name: number(col(name)) for name in SERVING_MEASURES}
    )


def approx_busiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors that send at least 1 percent of all messages, using fixed-size state."""
    return busiest.keep_busiest_sensors(_create_consumer(spark, data_dir))


def _create_consumer(spark: SparkSession, data_dir: str) -> Consumer:
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    return Consumer(spark, topic, new_folder(spark, "progress"))


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataFrame],
    *input_dfs: DataFrame,
) -> DataFrame:
    return job(
        _create_consumer(spark, data_dir),
        new_folder(spark, "stream-output"),
        *input_dfs,
    )


def _compute_running_metric(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    consumer = _create_consumer(spark, data_dir)
    metrics_dir = new_folder(spark, "figures")
    return ingest.run_ingest(
        consumer, lake_dir=None, figures_dir=metrics_dir, figures=[metric]
    )[metric]
