"""Message topics, backed by Kafka or by a folder of Parquet files that emulates it.

Both return rows of :data:`airshed.schema.MESSAGE_SCHEMA`, so jobs are independent of the backend.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    from_json,
    lit,
    pmod,
)

from airshed.errors import ConfigurationError
from airshed.functions.row_keys import safe_id
from airshed.operators.frames import create_empty_df
from airshed.operators.ranking import with_row_number
from airshed.schema import MESSAGE_SCHEMA
from airshed.session import configure
from airshed.sources.files import StoragePath, is_complete, replacing
from airshed.workspace import cached

EARLIEST = "earliest"
LATEST = "latest"

# An offset for each partition of each topic.
Offsets = Mapping[str, Mapping[int, int]]

_KAFKA_SCHEME = "kafka://"
_KAFKA_EARLIEST = -2
# A backlog is processed in batches of this size per core, so a failure replays only one batch.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    """Interface for publishing to and reading from a topic."""

    def publish(self, messages: DataFrame) -> int:
        """Append rows of ``msg_key``, ``msg_value`` and a unique ``sequence_no``; return the count."""

    def read(
        self,
        spark: SparkSession,
        start_offsets: Offsets | None = None,
        end_offsets: Offsets | None = None,
    ) -> DataFrame:
        """Read all current messages, or those in the range ``[start_offsets, end_offsets)``.

        Consumer offsets are neither read nor updated.
        """

    def stream(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        """Stream messages for the consumer that checkpoints to ``progress_dir``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs Spark's ``spark-sql-kafka-0-10`` package.

    ``start`` is ``earliest``, ``latest`` or per-partition offsets in Spark's JSON format.
    """

    servers: str
    name: str
    start: str = EARLIEST

    def write_options(self) -> dict[str, str]:
        """Return producer options that wait for all replicas and retry failed sends."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }

    def read_options(self, bounded: bool) -> dict[str, str]:
        """Return source options. Bounded reads cannot start at ``latest``, so use ``earliest``."""
        start = EARLIEST if bounded and self.start == LATEST else self.start
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
        }

    def range_options(
        self, start_offsets: Offsets | None, end_offsets: Offsets | None
    ) -> dict[str, str]:
        """Return source options for an offset range.

        Kafka requires every partition to be listed, so missing start offsets default to earliest.
        """
        options = {"endingOffsets": json.dumps(end_offsets)} if end_offsets else {}
        if start_offsets:
            default_offsets = dict.fromkeys(
                (end_offsets or {}).get(self.name, ()), _KAFKA_EARLIEST
            )
            partition_offsets = default_offsets | dict(start_offsets.get(self.name, {}))
            options["startingOffsets"] = json.dumps({self.name: partition_offsets})
        return options

    def publish(self, messages: DataFrame) -> int:
        observation = Observation()
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        observed_df = records.observe(observation, count("*").alias("messages"))
        observed_df.write.format("kafka").options(**self.write_options()).save()
        return observation.get["messages"]

    def read(
        self,
        spark: SparkSession,
        start_offsets: Offsets | None = None,
        end_offsets: Offsets | None = None,
    ) -> DataFrame:
        options = self.read_options(bounded=True) | self.range_options(
            start_offsets, end_offsets
        )
        reader = configure(spark).read.format("kafka").options(**options)
        return from_kafka_records(
            reader.load(minPartitions=spark.sparkContext.defaultParallelism)
        )

    def stream(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        cores = spark.sparkContext.defaultParallelism
        reader = configure(spark).readStream.format("kafka")
        # Messages are keyed by sensor, so split a busy sensor's skewed partition across tasks.
        records = reader.options(**self.read_options(bounded=False)).load(
            minPartitions=cores, maxOffsetsPerTrigger=cores * _BATCH_MESSAGES_PER_CORE
        )
        return from_kafka_records(records)


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or folder. Each publish appends files to the folder."""

    path: str
    start: str = EARLIEST
    name: str = "sensor_readings"
    partitions: int = 3
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.start not in (EARLIEST, LATEST):
            raise ConfigurationError(
                f"A folder topic starts at {EARLIEST} or {LATEST}."
            )

    def publish(self, messages: DataFrame) -> int:
        """Append messages in ``sequence_no`` order, continuing from each partition's last offset."""
        # IDs that share a serving key go to the same partition to preserve their relative order.
        partition_key = safe_id(col("msg_key").cast("string"))
        partition_no = pmod(F.hash(partition_key), lit(self.partitions))
        partitioned_df = messages.withColumns(
            {"topic": lit(self.name), "partition_no": partition_no}
        )
        with cached(partitioned_df):
            numbered_df = with_row_number(
                partitioned_df, ["sequence_no"], "offset_no", ["partition_no"]
            )
        if StoragePath(messages.sparkSession, self.path).exists():
            end_offsets = broadcast(self._ends(messages.sparkSession))
            offset_no = col("offset_no") + coalesce("end_offset", lit(0))
            numbered_df = numbered_df.join(
                end_offsets, ["topic", "partition_no"], "left"
            )
            numbered_df = numbered_df.withColumn("offset_no", offset_no).drop(
                "end_offset"
            )
        observation = Observation()
        timestamped_df = numbered_df.withColumn("broker_ts", current_timestamp())
        observed_df = timestamped_df.observe(observation, count("*").alias("messages"))
        observed_df.write.parquet(self.path, mode="append")
        return observation.get["messages"]

    def read(
        self,
        spark: SparkSession,
        start_offsets: Offsets | None = None,
        end_offsets: Offsets | None = None,
    ) -> DataFrame:
        messages = configure(spark).read.schema(MESSAGE_SCHEMA).parquet(self.path)
        return filter_by_offset_range(messages, start_offsets, end_offsets)

    def read_with_sequence(self, spark: SparkSession) -> DataFrame:
        """Read published messages, including the ``sequence_no`` each was published with."""
        return configure(spark).read.parquet(self.path)

    def stream(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        reader = configure(spark).readStream.schema(MESSAGE_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            cores = spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
        # Passing the path as a glob allows a single file, or a folder that does not exist yet.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        messages = reader.parquet(f"{parent}{slash}{{{name}}}")
        if self.start == EARLIEST:
            return messages
        end_offsets = broadcast(self._ends_at_first_start(spark, progress_dir))
        is_new = coalesce(col("offset_no") > col("end_offset"), lit(True))
        new_messages = messages.join(
            end_offsets, ["topic", "partition_no"], "left"
        ).filter(is_new)
        return new_messages.select(*messages.columns)

    def _ends_at_first_start(self, spark: SparkSession, progress_dir: str) -> DataFrame:
        """Return the end offsets as of this consumer's first run, persisted across restarts."""
        offsets_path = f"{progress_dir}/starting_offsets"
        if not is_complete(spark, offsets_path):
            replacing(self._ends(spark), offsets_path).save(format="parquet")
        return spark.read.parquet(offsets_path)

    def _ends(self, spark: SparkSession) -> DataFrame:
        """Return each partition's last offset. The result is small, as topics have few partitions."""
        exists = StoragePath(spark, self.path).exists()
        messages = (
            self.read(spark) if exists else create_empty_df(spark, MESSAGE_SCHEMA)
        )
        return messages.groupBy("topic", "partition_no").agg(
            F.max("offset_no").alias("end_offset")
        )


def parse_offsets(text: str) -> Offsets:
    """Parse offsets in Spark's JSON format, such as ``{"readings": {"0": 23, "1": 7}}``."""
    return {
        topic: {
            int(partition): int(offset) for partition, offset in dict(offsets).items()
        }
        for topic, offsets in dict(json.loads(text)).items()
    }


def filter_by_offset_range(
    messages: DataFrame, start_offsets: Offsets | None, end_offsets: Offsets | None
) -> DataFrame:
    """Filter messages to the range from ``start_offsets`` to ``end_offsets`` (exclusive).

    A partition without a start offset is read from the beginning. One without an end offset is
    excluded, unless ``end_offsets`` is None. The overall bounds are pushed down to the file scan.
    """
    offset = col("offset_no")
    if start_offsets:
        messages = messages.filter(
            offset >= coalesce(_lookup_partition_offset(start_offsets), offset)
        )
    if end_offsets is None:
        return messages
    ranges = [
        ((start_offsets or {}).get(topic, {}).get(partition), end)
        for topic, partitions in end_offsets.items()
        for partition, end in partitions.items()
    ]
    lower_bounds = [start for start, _ in ranges]
    if ranges and None not in lower_bounds:
        messages = messages.filter(offset >= min(lower_bounds))
    upper_bound = max((end for _, end in ranges), default=0)
    return messages.filter(
        (offset < upper_bound) & (offset < _lookup_partition_offset(end_offsets))
    )


def open_topic(location: str, start: str = EARLIEST) -> Topic:
    """Return a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location, start)
    servers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ConfigurationError(
            f"Expected {_KAFKA_SCHEME}host:port/topic, not {location}."
        )
    return KafkaTopic(servers, name, start)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the library's message schema."""
    return records.select(
        col("timestamp").alias("broker_ts"),
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def _lookup_partition_offset(offsets: Offsets) -> Column:
    offset_map = from_json(lit(json.dumps(offsets)), "map<string, map<string, bigint>>")
    return offset_map[col("topic")][col("partition_no").cast("string")]
