"""Tests for streaming jobs with out-of-order delivery, multiple batches and crash recovery."""

import random
import time
from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.functions.numbers import number
from airshed.operators.messages import decode_events
from airshed.operators.serving import flatten_column_families
from airshed.plans import streams, streams_sql
from airshed.schema import MESSAGE_SCHEMA, SERVING_MEASURES
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.lake import read_streamed_lake
from airshed.sources.serving_table import ServingTable
from airshed.sources.tables import read_table, table_path
from airshed.sources.text_files import read_lines
from airshed.sources.topics import LATEST, FolderTopic
from airshed.streaming import alerts, corroboration, event_time, ingest, live, unusual
from airshed.streaming.busiest import keep_busiest_sensors
from airshed.streaming.consumer import Consumer, build_foreach_batch_writer
from airshed.streaming.serving import maintain_serving_table
from tests.building import make_event, make_df, make_message
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

NOON = datetime(2024, 3, 1, 12)


class TopicHarness:
    """A file-backed test topic with a consumer that reads each delivery as one micro-batch."""

    def __init__(self, spark, base_dir: Path, **topic_options):
        self.output = str(base_dir / "output")
        self._topic = base_dir / "topic"
        self._progress = base_dir / "progress"
        self._topic.mkdir()
        topic = FolderTopic(str(self._topic), files_per_batch=1, **topic_options)
        self.consumer = Consumer(spark, topic, str(self._progress))

    def deliver(self, messages: pa.Table | list[dict]) -> None:
        if isinstance(messages, list):
            messages = make_df(self.consumer.spark, MESSAGE_SCHEMA, messages).toArrow()
        pq.write_table(
            messages, self._topic / f"{len(list(self._topic.iterdir()))}.parquet"
        )

    def crash(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash just before that commit."""
        for commits_dir in self._progress.glob("*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)
            )
            last_commit.unlink()
            (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_roughly(self, messages: pa.Table, job: Callable[[Consumer], object]):
        """Run the job on three out-of-order batches, crashing and restarting in the second."""
        order = random.Random(6).sample(range(len(messages)), len(messages))
        self.deliver(messages.take(order[0::3]))
        self.deliver(messages.take(order[1::3]))
        job(self.consumer)
        self.crash()
        self.deliver(messages.take(order[2::3]))
        return job(self.consumer)


@pytest.fixture
def feed(spark, tmp_path) -> TopicHarness:
    return TopicHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def messages(awkward_dir) -> pa.Table:
    return pq.read_table(table_path(awkward_dir, "topic_messages"))


def reading(
    offset_no: int, sensor_id: str, timestamp: datetime | str, pm25: float = 1
) -> dict:
    payload = {"sensor_id": sensor_id, "event_time": str(timestamp), "pm25": pm25}
    return make_message(offset_no, NOON, payload)


VIEWS = {
    live.keep_event_feed: streams_sql.LIVE_EVENT_FEED,
    live.keep_kpis: streams_sql.LIVE_KPIS,
    live.keep_top_pm25: streams_sql.LIVE_TOP_PM25_SENSORS,
    live.keep_latest_events: streams_sql.LIVE_LATEST_EVENTS,
    event_time.keep_daily_report: streams_sql.STREAM_DAILY_PM25_REPORT,
    event_time.keep_sliding_days: streams_sql.STREAM_SLIDING_DAY_EXCEEDANCES,
    event_time.keep_sessions: streams_sql.STREAM_SENSOR_SESSIONS,
    event_time.keep_current_conditions: streams_sql.STREAM_CURRENT_CONDITIONS,
    alerts.keep_alerts: streams_sql.STREAM_EXCEEDANCE_ALERTS,
    corroboration.keep_verdicts: streams_sql.STREAM_CORROBORATED_EXCEEDANCES,
}


@pytest.mark.parametrize("job", VIEWS)
def test_view_matches_reference_sql_after_crash_recovery(
    feed, messages, awkward_dir, job
):
    result = feed.run_roughly(messages, lambda consumer: job(consumer, feed.output))
    assert_matches_sql(result, VIEWS[job], awkward_dir)


def test_ingest_writes_rows_exactly_once(spark, feed, messages, awkward_dir):
    lake_dir = f"{feed.output}/lake"
    metrics = feed.run_roughly(
        messages, lambda c: ingest.run_ingest(c, lake_dir, feed.output)
    )

    lake_df = read_streamed_lake(spark, lake_dir)
    assert_matches_sql(lake_df, streams_sql.STREAM_INGEST_TO_LAKE, awkward_dir)
    assert_matches_sql(
        metrics["averages"], streams_sql.STREAM_RUNNING_AVERAGES, awkward_dir
    )
    assert_matches_sql(
        metrics["exceedances"], streams_sql.STREAM_RUNNING_EXCEEDANCES, awkward_dir
    )
    Path(lake_dir, "part-of-an-unfinished-batch.json").write_text("{}\n")
    assert read_lines(spark, lake_dir).count() == len(messages)


def test_hourly_windows_quarantine_each_late_message_once(
    spark, feed, messages, awkward_dir
):
    hourly_df = feed.run_roughly(
        messages, lambda c: event_time.keep_hourly_windows(c, feed.output)
    )

    assert_matches_sql(hourly_df, streams_sql.STREAM_HOURLY_WINDOWS, awkward_dir)
    late_df = spark.read.parquet(f"{feed.output}/late_messages")
    late_counts = hourly_df.filter("late_count > 0").select(
        "sensor_id", "hour_start", "late_count"
    )
    assert_same_rows(
        late_df.groupBy("sensor_id", "hour_start").count(), collect_rows(late_counts)
    )


def test_hourly_windows_decode_on_time_messages_once(feed, monkeypatch):
    original_wait, decoded_counts = Consumer._wait, []

    def decode_and_count(messages: DataFrame, fields: list[str]) -> DataFrame:
        return decode_events(
            messages.observe("decoded", F.count("*").alias("rows")), fields
        )

    def wait_and_record_counts(consumer: Consumer, queries: list) -> None:
        original_wait(consumer, queries)
        decoded_counts.extend(
            query.lastProgress.observedMetrics["decoded"].rows for query in queries
        )

    monkeypatch.setattr(event_time, "decode_events", decode_and_count)
    monkeypatch.setattr(Consumer, "_wait", wait_and_record_counts)
    feed.deliver(
        [*[reading(n, "A", NOON) for n in range(20)], reading(20, "A", "2024-02-01")]
    )
    hourly_df = event_time.keep_hourly_windows(feed.consumer, feed.output)
    assert_same_rows(hourly_df.select("event_count", "late_count"), [(20, 0), (0, 1)])
    assert sorted(decoded_counts) == [1, 21]


def test_late_messages_with_edge_case_json_are_quarantined(spark, feed):
    # Synthetic payloads, some intentionally malformed.
    late = [
        rb'{"event_time": "OLD", "sensor_id": null}',
        rb'{"event_time": "NOW", "event_time": "OLD"}',
        rb'{"event_time": "NOW", "event\u005ftime": "OLD"}',
        b'{"relay": {"event_time": "NOW"}, "event_time"\r\n:\t" OLD "}',
        rb'{"an \"event_time": "NOW", "event_time": "OLD"}',
        rb'{"EVENT_TIME": "NOW", "event_time": "OLD"}',
        rb'{"event_time": "03\/01\/2024 08:59:59 AM"}',
    ]
    on_time = [
        rb'{"event_time": "NOW"}',
        rb'{"event_time": "OLD", "event_time": "NOW"}',
    ]
    missing_event_time = [
        rb'{"relay": {"event_time": "OLD"}}',
        rb'{"event_time": "OLD", "event_time": null}',
        rb'{"event_time": "OLD"',
        b'{"event_time": "OLD", "sensor_id": "\xff"}',
        b"",
    ]
    payloads = [
        payload.replace(b"OLD", b"2024-03-01 08:59:59").replace(
            b"NOW", b"2024-03-01 09:00:00"
        )
        for payload in late + on_time + missing_event_time
    ]
    feed.deliver(
        [make_message(n, NOON, payload) for n, payload in enumerate([*payloads, None])]
        * 2
    )
    assert_same_rows(
        event_time.keep_hourly_windows(feed.consumer, feed.output),
        [
            ("unknown_sensor", NOON.replace(hour=8), 0, len(late), None, None, 0),
            ("unknown_sensor", NOON.replace(hour=9), len(on_time), 0, None, None, 0),
        ],
    )
    late_offsets = spark.read.parquet(f"{feed.output}/late_messages").select(
        "offset_no"
    )
    assert_same_rows(late_offsets, [(n,) for n in range(len(late))])


def test_anomalous_readings_are_flagged_once(spark, feed, messages, awkward_dir):
    limits = unusual.compute_baseline_limits(
        read_table(spark, awkward_dir, "lake_events")
    )
    anomalies = feed.run_roughly(
        messages,
        lambda consumer: unusual.keep_unusual_readings(consumer, feed.output, limits),
    )
    assert_matches_sql(anomalies, streams_sql.STREAM_UNUSUAL_READINGS, awkward_dir)


def test_serving_table_keeps_latest_arrival_per_key(spark, feed, messages, awkward_dir):
    initial_df = read_table(spark, awkward_dir, "serving_store")
    feed.run_roughly(
        messages,
        lambda c: maintain_serving_table(
            c, ServingTable(spark, feed.output), initial_df
        ),
    )
    flat_df = (
        ServingTable(spark, feed.output)
        .read()
        .select("row_key", *flatten_column_families())
    )
    typed_df = flat_df.withColumns(
        {name: number(col(name)) for name in SERVING_MEASURES}
    )
    assert_matches_sql(typed_df, streams_sql.STREAM_SERVING_UPSERT, awkward_dir)


def test_messages_without_row_key_are_counted(spark, feed):
    feed.deliver(
        [reading(1, "A", NOON), reading(2, " ", NOON), reading(3, "A", "junk")]
    )
    assert maintain_serving_table(feed.consumer, ServingTable(spark, feed.output)) == 2


def test_late_reading_retracts_alert_for_later_day(feed):
    def refresh_alerts() -> DataFrame:
        return alerts.keep_alerts(feed.consumer, feed.output).select(
            "offset_no", "alert"
        )

    day = timedelta(days=1)
    feed.deliver([reading(1, "A", NOON, 10), reading(2, "A", NOON + 9 * day, 50)])
    assert_same_rows(refresh_alerts(), [(2, "raised")])
    feed.deliver([reading(3, "A", NOON + 4 * day, 60)])
    assert_same_rows(refresh_alerts(), [(3, "raised")])


def test_late_neighbour_readings_within_30_minutes_and_2_km_update_verdict(feed):
    def make_reading(
        offset_no: int, sensor_id: str, seconds: int, pm25: float, lat_delta: float
    ) -> dict:
        timestamp = str(NOON + timedelta(seconds=seconds))
        position = {"latitude": 41 + lat_delta, "longitude": -87}
        return make_message(
            offset_no, NOON, make_event(sensor_id, timestamp, pm25, **position)
        )

    def get_verdict_after(*batch: dict) -> list[tuple]:
        feed.deliver(list(batch))
        verdicts = corroboration.keep_verdicts(feed.consumer, feed.output).filter(
            "offset_no = 1"
        )
        return collect_rows(
            verdicts.select("nearby_sensors", "high_sensors", "verdict")
        )

    too_far = make_reading(2, "B", 0, 90, 0.0181)
    too_late = make_reading(3, "B", 1801, 90, 0)
    assert get_verdict_after(make_reading(1, "A", 0, 50, 0), too_far, too_late) == [
        (0, 0, "unchecked")
    ]
    assert get_verdict_after(make_reading(4, "B", 1800, 35, 0)) == [(1, 0, "isolated")]
    assert get_verdict_after(make_reading(5, "C", -1800, 36, 0.0179)) == [
        (2, 1, "confirmed")
    ]


def test_starting_at_latest_skips_backlog_only_on_first_run(spark, tmp_path):
    feed = TopicHarness(spark, tmp_path, start=LATEST)
    for offset_no, sensor_id in enumerate(["old", "new", "newer"]):
        feed.deliver([reading(offset_no, sensor_id, NOON)])
        metrics = ingest.run_ingest(
            feed.consumer, None, feed.output, [ingest.EXCEEDANCES]
        )
    assert_same_rows(metrics[ingest.EXCEEDANCES], [("new", 0), ("newer", 0)])


def test_sink_failure_stops_all_queries(spark, feed):
    def fail(_: DataFrame) -> None:
        raise RuntimeError("output is down")

    feed.deliver([reading(1, "A", NOON)])
    consumer = Consumer(
        spark, feed.consumer.topic, feed.consumer.progress_dir, follow=True
    )
    stream = consumer.messages()
    with pytest.raises(StreamingQueryException, match="output is down"):
        consumer.run(
            sound=stream.writeStream.format("noop"),
            broken=build_foreach_batch_writer(stream, fail),
        )
    assert not spark.streams.active


def test_query_termination_in_follow_mode_stops_all_queries(spark, feed):
    consumer = Consumer(
        spark, feed.consumer.topic, feed.consumer.progress_dir, follow=True
    )
    writers = {
        name: consumer.messages().writeStream.format("noop") for name in ("one", "two")
    }
    with ThreadPoolExecutor() as pool:
        future = pool.submit(consumer.run, **writers)
        while len(spark.streams.active) < len(writers) and not future.done():
            time.sleep(0.1)
        spark.streams.active[0].stop()
        future.result()
    assert not spark.streams.active


def assert_busiest_within_bounds(
    result: DataFrame, exact_counts: dict[str, int]
) -> None:
    total = sum(exact_counts.values())
    heavy_hitters = collect_rows(result)
    assert {
        sensor for sensor, count in exact_counts.items() if count >= total / 100
    } <= {sensor for sensor, _, _ in heavy_hitters}
    for sensor, approx_rows, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact_counts[sensor] >= total * 0.0075
        assert 0 <= exact_counts[sensor] - approx_rows <= total * 0.0025


def test_busiest_sensors_are_found_with_bounded_state(spark, feed):
    sensors = ["flood"] * 2000 + ["just enough"] * 60 + ["too few"] * 29
    sensors += [f"quiet {n % 2500}" for n in range(6000 - len(sensors))]
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [reading(n, s, NOON) for n, s in enumerate(sensors)]
    )

    busiest_df = feed.run_roughly(messages_df.toArrow(), keep_busiest_sensors)
    assert_busiest_within_bounds(busiest_df, Counter(sensors))
    assert (
        KeyedTable(spark, f"{feed.consumer.progress_dir}/summary").read().count() <= 400
    )


def test_busiest_sensors_in_sample_topic_are_within_error_bounds(spark, medium_dir):
    exact_counts = dict(
        collect_rows(run_sql(streams_sql.SENSOR_DELIVERY_COUNTS, medium_dir))
    )
    assert_busiest_within_bounds(
        streams.approx_busiest_sensors(spark, medium_dir), exact_counts
    )
