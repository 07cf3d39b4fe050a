"""Durable archive of raw topic messages, with a manifest for replaying any offset range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
)

from airshed.jobs.outcome import JobResult, finish_job
from airshed.operators.frames import broadcast_if_small, create_empty_df
from airshed.operators.messages import with_malformed_flag
from airshed.operators.ranking import with_row_number
from airshed.schema import MESSAGE_SCHEMA
from airshed.session import configure
from airshed.sources.files import StoragePath, is_complete
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.topics import Offsets, Topic, filter_by_offset_range
from airshed.workspace import cached

MESSAGES_PER_RANGE = 500

_PARTITION_KEYS = ["topic", "partition_no"]
_METADATA_SCHEMA = "message_no bigint, value_bytes bigint, is_malformed boolean"


class TopicArchive:
    """Append-only archive with one ``messages`` subdirectory per run, visible once committed.

    Start offsets are derived from committed runs, so an interrupted run cannot cause duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = configure(spark)
        self._messages_dir = f"{path}/messages"
        self._manifest = KeyedTable(spark, f"{path}/manifest")

    def read(
        self, start_offsets: Offsets | None = None, end_offsets: Offsets | None = None
    ) -> DataFrame:
        """Read messages from ``start_offsets`` (inclusive) to ``end_offsets`` (exclusive)."""
        messages = self._stored().drop("message_no", "value_bytes", "is_malformed")
        return filter_by_offset_range(messages, start_offsets, end_offsets)

    def catch_up(
        self, topic: Topic, range_messages: int = MESSAGES_PER_RANGE
    ) -> JobResult:
        """Archive new messages up to the topic's current end offsets and return the manifest.

        The manifest splits each partition into ranges of ``range_messages`` messages, regardless
        of offset gaps. Consumer offsets are neither read nor advanced.
        """
        archived_df = self._stored()
        start_offsets = _next_offsets(archived_df)
        end_offsets = _next_offsets(topic.read(self._spark))
        # Duplicate messages are identical in every column, so distinct() is sufficient.
        with cached(
            topic.read(self._spark, start_offsets, end_offsets).distinct()
        ) as new_df:
            added_count = new_df.count()
            if added_count:
                self._append(new_df, archived_df)
        self._manifest.replace(_manifest(self._stored(), range_messages))
        return finish_job("archive", self._manifest.read(), messages_added=added_count)

    def _append(self, new_df: DataFrame, archived_df: DataFrame) -> None:
        numbered_df = with_row_number(
            new_df, ["offset_no"], "message_no", _PARTITION_KEYS
        )
        archived_counts = broadcast_if_small(
            archived_df.groupBy(*_PARTITION_KEYS).count()
        )
        metadata_columns = {
            "message_no": col("message_no") + coalesce("count", lit(0)),
            "value_bytes": coalesce(octet_length("msg_value"), lit(0)).cast("bigint"),
        }
        enriched_df = with_malformed_flag(
            numbered_df.join(archived_counts, _PARTITION_KEYS, "left")
        ).withColumns(metadata_columns)
        enriched_df.drop("count").write.parquet(
            f"{self._messages_dir}/{len(self._runs()) + 1:010d}"
        )

    def _runs(self) -> list[str]:
        names = StoragePath(self._spark, self._messages_dir).child_names()
        return [f"{self._messages_dir}/{name}" for name in names]

    def _stored(self) -> DataFrame:
        schema = f"{MESSAGE_SCHEMA}, {_METADATA_SCHEMA}"
        committed_dirs = [
            run_dir for run_dir in self._runs() if is_complete(self._spark, run_dir)
        ]
        if not committed_dirs:
            return create_empty_df(self._spark, schema)
        return self._spark.read.load(committed_dirs, "parquet", schema)


def _next_offsets(messages: DataFrame) -> Offsets:
    """Return the next offset per topic partition. Partitions are few, so collecting is safe."""
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition, max_offset in (
        messages.groupBy(*_PARTITION_KEYS).max("offset_no").collect()
    ):
        offsets.setdefault(topic, {})[partition] = max_offset + 1
    return offsets


def _manifest(archived_df: DataFrame, range_messages: int) -> DataFrame:
    """Build the manifest from the metadata columns, without rereading message payloads."""
    range_no = call_function("div", col("message_no") - 1, lit(range_messages)) + 1
    return archived_df.groupBy(*_PARTITION_KEYS, range_no.alias("range_no")).agg(
        F.min("offset_no").alias("start_offset"),
        F.max("offset_no").alias("end_offset"),
        count("*").alias("message_count"),
        count_if("is_malformed").alias("malformed_count"),
        F.sum("value_bytes").alias("value_bytes"),
        F.min("broker_ts").alias("earliest_ts"),
        F.max("broker_ts").alias("latest_ts"),
    )
