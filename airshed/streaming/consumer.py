"""Run the queries of a streaming job concurrently, each with its own checkpoint."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.sources.keyed_table import KeyedTable
from airshed.sources.topics import Topic

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Consumer:
    """One job's subscription to a topic.

    By default a run processes the available messages and exits; the next run resumes from the
    checkpoint. With ``follow``, it keeps waiting for new messages until stopped.
    """

    spark: SparkSession
    topic: Topic
    progress_dir: str
    follow: bool = False

    def messages(self) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        return self.topic.stream(self.spark, self.progress_dir)

    def run(self, **writers: DataStreamWriter) -> None:
        """Start the queries and wait. Stop them all if one fails, or ends in ``follow`` mode."""
        with ExitStack() as stack:
            queries = []
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{self.progress_dir}/{name}"
                )
                query = (
                    writer if self.follow else writer.trigger(availableNow=True)
                ).start()
                stack.callback(query.stop)
                queries.append(query)
            self._wait(queries)

    def append_to(self, df: DataFrame, path: str) -> DataFrame:
        """Run a single query that appends to a Parquet folder, then read the folder back."""
        self.run(rows=build_append_writer(df, path))
        return self.spark.read.schema(df.schema).parquet(path)

    def _wait(self, queries: list[StreamingQuery]) -> None:
        should_stop = any if self.follow else all
        # Use a list to avoid short-circuiting, so every query is polled and no failure is missed.
        while not should_stop(
            [query.awaitTermination(_POLL_SECONDS) for query in queries]
        ):
            pass


def build_append_writer(
    df: DataFrame, path: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Build a file sink writer. Its commit log gives exactly-once output, even across restarts."""
    return df.writeStream.format(file_format).option("path", path)


def build_upsert_writer(aggregates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts changed rows. They are totals, so replays are idempotent."""
    return build_foreach_batch_writer(aggregates, table.upsert, "update")


def build_foreach_batch_writer(
    df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` per batch. A restart may replay the last batch."""
    return df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
