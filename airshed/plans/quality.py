"""Data quality and sensor health queries."""

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import health, quality
from airshed.jobs.screening import screen_lake
from airshed.sources.tables import read_table
from airshed.workspace import new_folder


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's time as parsed by the batch job, the reports and the serving load."""
    return quality.compare_timestamp_parsing(read_table(spark, data_dir, "lake_events"))


def compare_report_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily PM2.5 from the streaming and batch pipelines, whose cleaning rules differ."""
    return quality.compare_pipelines(read_table(spark, data_dir, "portal_rows"))


def portal_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each portal export column to detect invalid values and schema changes."""
    return quality.profile_columns(read_table(spark, data_dir, "portal_rows"))


def lake_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake's JSON keys and their value types to detect schema drift."""
    return quality.profile_json_keys(read_table(spark, data_dir, "lake_lines"))


def sensor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensor IDs that differ from another ID only in case or surrounding whitespace."""
    return quality.find_sensor_id_variants(read_table(spark, data_dir, "lake_events"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for missing offsets, redeliveries and duplicate payloads."""
    return quality.audit_offsets(read_table(spark, data_dir, "topic_messages"))


def ingestion_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag between event time and ingestion time for each day."""
    return quality.compute_ingestion_lag(read_table(spark, data_dir, "lake_events"))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sensor's reporting gaps of more than two hours."""
    return health.find_outages(read_table(spark, data_dir, "lake_events"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical PM2.5 readings for each sensor."""
    return health.find_stuck_runs(read_table(spark, data_dir, "lake_events"))


def pm25_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM2.5 outliers relative to each sensor's daily median."""
    return health.find_spikes(read_table(spark, data_dir, "lake_events"))


def screen_lake_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates, invalid values, stuck runs and spikes, and report the daily impact."""
    events_df = read_table(spark, data_dir, "lake_events")
    return screen_lake(events_df, new_folder(spark, "screening")).rows


def sensor_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's position history with validity intervals."""
    return health.build_position_history(read_table(spark, data_dir, "lake_events"))
