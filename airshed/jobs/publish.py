"""Publish CSV exports to the topic as sensor events."""

import logging

from pyspark.sql import DataFrame

from airshed.operators.exports import (
    extract_bound_cells,
    column_mapping,
    extract_file_headers,
    get_file_key_column,
    to_events,
)
from airshed.operators.headers import INGEST_RULES, HeaderRules, bind_headers
from airshed.operators.messages import encode_events
from airshed.sources.results import write_csv
from airshed.sources.topics import Topic
from airshed.workspace import checkpointed

_log = logging.getLogger(__name__)


def map_export_columns(
    lines: DataFrame, report_dir: str, rules: HeaderRules = INGEST_RULES
) -> DataFrame:
    """Extract raw event fields from data lines and write per-file mappings to ``column_mapping``."""
    bindings = checkpointed(bind_headers(extract_file_headers(lines), rules))
    mapping = column_mapping(bindings).sortWithinPartitions(get_file_key_column(lines))
    write_csv(mapping, f"{report_dir}/column_mapping")
    return extract_bound_cells(lines, bindings, rules)


def to_messages(raw_events: DataFrame) -> DataFrame:
    """Encode each row of raw event fields as a message, sequenced by ``line_id``."""
    return encode_events(to_events(raw_events), sequence="line_id")


def publish_events(
    raw_events: DataFrame, topic: Topic, limit: int | None = None
) -> int:
    """Publish one message per row of raw event fields and return the number sent.

    A positive ``limit`` publishes only the first ``limit`` lines, for trial runs.
    """
    if limit is not None and limit > 0:
        raw_events = raw_events.orderBy("line_id").limit(limit)
    sent_count = topic.publish(to_messages(raw_events))
    _log.info("Sent %d messages to %s.", sent_count, topic)
    return sent_count
