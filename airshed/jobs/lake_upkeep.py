"""Lake maintenance jobs: shard consolidation, compaction and an incremental daily report."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, trunc

from airshed.functions.times import batch_time, parse_timestamp
from airshed.jobs.outcome import JobResult, finish_job
from airshed.operators.events import pm25_readings, timed_events, with_finite_measures
from airshed.operators.frames import union_all
from airshed.operators.lake_lines import parse_json_events, filter_part_files
from airshed.schema import EVENT_FIELDS, MEASURES
from airshed.sources.files import replacing
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.text_files import stream_lake_parts
from airshed.workspace import checkpointed


def combine_shards(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Union the events from legacy JSON part files and the typed lake, adding lineage columns."""

    def select_with_lineage(
        df: DataFrame, source_table: str, position_col: str
    ) -> DataFrame:
        lineage = [
            lit(source_table).alias("source_table"),
            col(position_col).alias("source_no"),
        ]
        return df.select(
            *lineage, *[name for name in EVENT_FIELDS if name in df.columns]
        )

    legacy_events = select_with_lineage(
        parse_json_events(filter_part_files(lines)), "lake_lines", "line_id"
    )
    return union_all(
        [
            legacy_events,
            select_with_lineage(
                with_finite_measures(events), "lake_events", "event_seq"
            ),
        ]
    )


def compact_lake(events: DataFrame, output_dir: str) -> JobResult:
    """Write the latest version of each reading to ``readings``, partitioned by date.

    Events without a parseable timestamp are written to ``quarantine`` unchanged.
    """
    latest_readings = (
        timed_events(events)
        .groupBy("sensor_id", "event_ts", "event_date")
        .agg(
            F.max("event_seq").alias("event_seq"),
            *[max_by(name, "event_seq").alias(name) for name in MEASURES],
            count("*").alias("copies"),
        )
    )
    # Rebalance so that a small date partition gets one file and a large one is split across tasks.
    rebalanced_df = latest_readings.hint("rebalance", "event_date")
    sorted_df = rebalanced_df.sortWithinPartitions(
        "event_date", "sensor_id", "event_ts"
    )
    path = f"{output_dir}/readings"
    replacing(sorted_df, path).save(format="parquet", partitionBy="event_date")

    quarantine_metrics = Observation()
    undated_events = events.filter(parse_timestamp(col("event_time")).isNull())
    quarantine_df = undated_events.observe(
        quarantine_metrics, count("*").alias("rows_quarantined")
    )
    replacing(quarantine_df, f"{output_dir}/quarantine").save(format="parquet")

    compacted_df = (
        events.sparkSession.read.schema(latest_readings.schema)
        .parquet(path)
        .select(*latest_readings.columns)
    )
    return finish_job("compaction", compacted_df, **quarantine_metrics.get)


class DailyReport:
    """A persisted daily PM2.5 report that is updated incrementally, one load at a time.

    A load is one week of an input. The table stores a running count and sum per day, so earlier
    loads are never reread. Each load atomically upserts only the days it has readings for, tagged
    with its input ID.
    """

    _SCHEMA = (
        "event_date date, input_id string, load_week date, added_readings bigint, "
        "total_readings bigint, pm25_sum double"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._progress_dir = f"{path}/files_read"
        self._table = KeyedTable(
            spark, path, ["event_date"], self._SCHEMA, keep_history=True
        )

    def current(self) -> DataFrame:
        """Return the latest report row for each day."""
        return _with_mean(self._table.read())

    def change_log(self) -> DataFrame:
        """Return the change history, with one row per load and affected day."""
        return _with_mean(self._table.history())

    def merge(self, events: DataFrame, input_id: str) -> list[date]:
        """Merge ``events`` week by week, oldest first, and return the newly merged weeks.

        ``input_id`` must uniquely identify this set of events. Merging is idempotent per ID, so an
        interrupted run is safe to retry. Input with any other ID is counted in full, including
        late-arriving readings and those with incorrect timestamps.
        """
        weekly_loads = checkpointed(_aggregate_weekly_loads(events))
        merged_loads = self._table.history().filter(col("input_id") == input_id)
        # Safe to collect: there is one row per calendar week, regardless of input size.
        week_rows = (
            weekly_loads.select("load_week")
            .subtract(merged_loads.select("load_week"))
            .collect()
        )
        pending_weeks = sorted(week for (week,) in week_rows)
        for week in pending_weeks:
            # Pass the date as a string because PySpark cannot convert dates before the year 1000.
            self._merge_load(
                weekly_loads.filter(col("load_week") == week.isoformat()), input_id
            )
        return pending_weeks

    def merge_new_files(self, lake_dir: str) -> list[date]:
        """Merge the lake's unprocessed part files and return the merged weeks.

        Files are tracked by path, so a report is tied to a single lake at a fixed location.
        """
        merged_weeks: set[date] = set()

        def merge_batch(lines: DataFrame, batch_id: int) -> None:
            merged_weeks.update(
                self.merge(
                    parse_json_events(filter_part_files(lines)),
                    f"file batch {batch_id}",
                )
            )

        writer = stream_lake_parts(self._spark, lake_dir).writeStream.foreachBatch(
            merge_batch
        )
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=self._progress_dir
        )
        query.awaitTermination()
        return sorted(merged_weeks)

    def _merge_load(self, load_df: DataFrame, input_id: str) -> None:
        current_totals = self._table.read().select(
            "event_date", "total_readings", "pm25_sum"
        )
        daily_totals = (
            union_all(
                [
                    load_df.withColumn("total_readings", col("added_readings")),
                    current_totals,
                ]
            )
            .groupBy("event_date")
            .agg(
                F.max("load_week").alias("load_week"),
                *[
                    F.sum(c).alias(c)
                    for c in ("added_readings", "total_readings", "pm25_sum")
                ],
            )
        )
        updates = daily_totals.filter(col("load_week").isNotNull())
        self._table.upsert(updates.withColumn("input_id", lit(input_id)))


def _aggregate_weekly_loads(events: DataFrame) -> DataFrame:
    """Count and sum PM2.5 readings by day and ``load_week``, the Monday of the publication week."""
    published_ts = coalesce(batch_time(col("ingestion_time")), "event_ts")
    return (
        pm25_readings(events)
        .groupBy(trunc(published_ts, "week").alias("load_week"), "event_date")
        .agg(count("*").alias("added_readings"), F.sum("pm25").alias("pm25_sum"))
    )


def _with_mean(daily_totals: DataFrame) -> DataFrame:
    mean = col("pm25_sum") / col("total_readings")
    return daily_totals.select(
        "load_week",
        "event_date",
        "added_readings",
        "total_readings",
        mean.alias("avg_pm25"),
    )
