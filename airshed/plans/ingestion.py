"""Ingestion queries that parse exports, topic messages and lake files into typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.jobs import lake_upkeep, portal, publish, serving
from airshed.jobs.archive import TopicArchive
from airshed.operators import exports, lake_lines, messages
from airshed.operators.frames import union_all
from airshed.sources.tables import read_table, table_path
from airshed.sources.topics import FolderTopic
from airshed.workspace import new_folder

_SPOT_CHECK_SIZE = 200


def publish_export_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV export line as a keyed JSON message and return the published events."""
    output_dir = new_folder(spark, "publish")
    topic = FolderTopic(f"{output_dir}/topic")
    mapped_df = publish.map_export_columns(
        read_table(spark, data_dir, "export_lines"), output_dir
    )
    publish.publish_events(mapped_df, topic)
    published_df = messages.decode_events(
        topic.read_with_sequence(spark), keep=["sequence_no"]
    )
    return published_df.withColumnRenamed("sequence_no", "line_id")


def export_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise CSV export column names and make them unique within each file."""
    return exports.normalise_header_names(read_table(spark, data_dir, "export_lines"))


def export_header_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's field-to-column mapping per file and whether it accepts the file."""
    mappings_df = exports.compare_bindings(read_table(spark, data_dir, "export_lines"))
    return mappings_df.select(
        "file_id", "rule_set", "field_name", "cell_no", "file_accepted"
    )


def export_file_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five data lines of each CSV export."""
    return exports.preview_files(read_table(spark, data_dir, "export_lines"))


def validate_portal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the portal export and split it into valid and quarantined readings."""
    export_df = read_table(spark, data_dir, "portal_rows")
    return portal.validate_export(export_df, new_folder(spark, "validation")).rows


def sample_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two reproducible portal export samples: one for trial runs, one for spot checks."""
    df = read_table(spark, data_dir, "portal_rows")
    samples = []
    # With the same seed, the smaller sample is a subset of the larger and can be drawn from it.
    for size in (portal.DEFAULT_SAMPLE_SIZE, _SPOT_CHECK_SIZE):
        df = portal.write_sample(df, new_folder(spark, "sample"), size).rows
        samples.append(df.withColumn("sample_size", lit(size)))
    return union_all(samples).select(
        "sample_size", "row_no", "datasourceid", "measurement_time"
    )


def lake_event_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake's mixed JSON and CSV lines into one typed table."""
    return lake_lines.extract_events(read_table(spark, data_dir, "lake_lines")).drop(
        "file_path"
    )


def read_measurements_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read JSON and CSV files into a common schema of six string fields."""
    lines_df = read_table(spark, data_dir, "lake_lines")
    return serving.read_any_format(lines_df, new_folder(spark, "formats")).rows.drop(
        "file_path"
    )


def topic_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's first 500 messages without advancing consumer offsets."""
    return messages.snapshot(read_table(spark, data_dir, "topic_messages"))


def archive_topic_by_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each message once and return replayable offset ranges of up to 500 messages."""
    topic = FolderTopic(table_path(data_dir, "topic_messages"))
    return TopicArchive(spark, new_folder(spark, "archive")).catch_up(topic).rows


def union_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the legacy JSON lake and the current lake into one event table."""
    return lake_upkeep.combine_shards(
        read_table(spark, data_dir, "lake_lines"),
        read_table(spark, data_dir, "lake_events"),
    )


def compact_lake_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake by day, keeping the latest version of replayed or corrected readings."""
    events_df = read_table(spark, data_dir, "lake_events")
    return lake_upkeep.compact_lake(events_df, new_folder(spark, "compaction")).rows
