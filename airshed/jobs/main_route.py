"""End-to-end pipeline: export, topic, streaming lake ingestion, reports and serving table."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_replace, xxhash64

from airshed.errors import ConfigurationError
from airshed.functions.numbers import number
from airshed.jobs.lake_reports import write_event_reports
from airshed.jobs.outcome import JobResult, finish_job
from airshed.jobs.publish import publish_events, to_messages
from airshed.jobs.serving import filter_loadable_rows, parse_lake
from airshed.operators.reports import LAKE_REPORTS, union_reports
from airshed.sources.files import StoragePath, is_complete
from airshed.sources.serving_table import ServingTable
from airshed.sources.text_files import read_lake_parts
from airshed.sources.topics import FolderTopic
from airshed.streaming.consumer import Consumer
from airshed.streaming.ingest import run_ingest

_log = logging.getLogger(__name__)


def run_main_pipeline(raw_events: DataFrame, output_dir: str) -> JobResult:
    """Run the pipeline on one export's raw event fields and return the union of the three reports.

    Writes ``topic``, ``lake``, ``reports`` and ``serving`` under ``output_dir``. Rerunning with the
    same directory resumes an interrupted run without creating duplicates. A directory containing a
    different export is rejected. The lake is read and parsed once for the reports and serving load.
    """
    spark = raw_events.sparkSession
    lake_dir = f"{output_dir}/lake"
    topic = _ensure_published(raw_events, f"{output_dir}/topic")
    run_ingest(
        Consumer(spark, topic, f"{output_dir}/progress"),
        lake_dir,
        output_dir,
        figures=(),
    )

    parsed_df, row_counts = parse_lake(read_lake_parts(spark, lake_dir), output_dir)
    measures = {name: number(col(name)) for name in ("pm25", "no2")}
    events = parsed_df.withColumns({**measures, "rejected": lit(False)})
    summary, counters = write_event_reports(events, f"{output_dir}/reports")
    ServingTable(spark, f"{output_dir}/serving").load(filter_loadable_rows(parsed_df))

    reports = union_reports(
        {report.name: report.pick(summary) for report in LAKE_REPORTS}
    )
    return finish_job("main route", reports, **counters, **row_counts)


def _ensure_published(raw_events: DataFrame, topic_dir: str) -> FolderTopic:
    """Publish the events unless a previous run already did. Incomplete attempts are ignored."""
    spark = raw_events.sparkSession
    attempt_count = len(StoragePath(spark, topic_dir).child_names())
    topic = FolderTopic(f"{topic_dir}/attempt-{attempt_count}")
    if not is_complete(spark, topic.path):
        topic = FolderTopic(f"{topic_dir}/attempt-{attempt_count + 1}")
        publish_events(raw_events, topic)
    elif _fingerprint(topic.read(spark)) == _fingerprint(to_messages(raw_events)):
        _log.info("This input is already published in %s; resuming.", topic_dir)
    else:
        raise ConfigurationError(
            f"{topic_dir} holds another input. Choose a new output folder."
        )
    return topic


def _fingerprint(messages: DataFrame) -> Row:
    """Return the message count and the sum of payload hashes, ignoring ``ingestion_time``."""
    payload = regexp_replace(
        col("msg_value").cast("string"), '"ingestion_time":"[^"]*"', ""
    )
    return messages.agg(
        count("*"), F.sum(xxhash64(payload).cast("decimal(38)"))
    ).first()
