"""Readers that load a folder of JSON lines as typed events."""

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.lake_lines import parse_json_events, filter_part_files
from airshed.schema import EVENT_FIELDS, EVENT_SCHEMA
from airshed.session import configure
from airshed.sources.text_files import read_lake_parts


def read_streamed_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of a lake written by the ingest job, failing on malformed lines."""
    reader = configure(spark).read.schema(f"{EVENT_SCHEMA}, pm25_exceedance int")
    return reader.json(path, mode="FAILFAST")


def read_lake_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events from any lake's part files, in the schema the analyses expect.

    Quoted numbers are accepted and lines that are not JSON objects are skipped. ``event_seq`` is
    the ``line_id`` from :func:`read_lake_parts`: it is not numeric, but sorts in lake order.
    """
    events = parse_json_events(filter_part_files(read_lake_parts(spark, path)))
    return events.withColumnRenamed("line_id", "event_seq").select(
        "event_seq", *EVENT_FIELDS
    )
