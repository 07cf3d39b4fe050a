"""Tests for rerunning jobs with identical, incremental or different input."""

import json
import os
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from airshed.analytics.quality import audit_offsets
from airshed.cli import main
from airshed.errors import ConfigurationError
from airshed.jobs.archive import TopicArchive
from airshed.jobs.lake_upkeep import DailyReport
from airshed.jobs.main_route import run_main_pipeline
from airshed.jobs.publish import publish_events
from airshed.jobs.serving import prepare_lake_rows
from airshed.operators.events import pm25_readings
from airshed.operators.portal import select_event_cells
from airshed.schema import MESSAGE_SCHEMA
from airshed.sources.lake import read_lake_events
from airshed.sources.serving_table import ServingTable
from airshed.sources.text_files import read_lake_parts
from airshed.sources.topics import FolderTopic
from airshed.streaming.consumer import Consumer
from airshed.streaming.ingest import run_ingest
from airshed.streaming.serving import maintain_serving_table
from tests.building import make_event, make_df, lake, make_message, write_files
from tests.comparing import assert_same_rows, collect_rows


def make_duplicate_export_cells(spark, num_rows: int):
    """Build export cells in which five sensors repeatedly report the same timestamp."""
    export_df = spark.range(1, num_rows + 1).selectExpr(
        "id AS row_no",
        "'2024-01-05' AS time",
        "string(id % 5) AS sensor_id",
        "string(id) AS pm25",
    )
    return select_event_cells(export_df.repartition(6))


def deliver(spark, topic_dir, *offsets: int) -> FolderTopic:
    """Append messages for one sensor and timestamp, using each offset as the PM2.5 value."""
    messages = [
        make_message(n, datetime(2024, 1, 6), make_event("A", "2024-01-05", float(n)))
        for n in offsets
    ]
    make_df(spark, MESSAGE_SCHEMA, messages).write.parquet(
        str(topic_dir), mode="append"
    )
    return FolderTopic(str(topic_dir))


def select_daily_totals(report: DailyReport):
    return report.current().select("event_date", "total_readings", "avg_pm25")


def recompute_daily_totals(events_df):
    return collect_rows(
        pm25_readings(events_df).groupBy("event_date").agg(F.count("*"), avg("pm25"))
    )


def test_daily_report_merges_new_inputs_and_skips_only_replays(spark, tmp_path):
    inputs = {
        "first": [
            make_event("A", "2024-01-02", 10.0),
            make_event("A", "2024-01-16", 5.0),
        ],
        "late": [make_event("A", "2024-01-02", 90.0)],
        "wrong clock": [
            make_event("A", "2000-01-01", 1.0),
            make_event("A", "2024-01-23", 7.0),
        ],
        "same values again": [make_event("A", "2024-01-02", 90.0)],
    }
    merged_events = []
    for input_id, events in inputs.items():
        report = DailyReport(spark, str(tmp_path))
        assert report.merge(lake(spark, events), input_id)
        merged_events += events
        assert_same_rows(
            select_daily_totals(report),
            recompute_daily_totals(lake(spark, merged_events)),
        )
    assert report.merge(lake(spark, inputs["late"]), "late") == []
    assert_same_rows(
        select_daily_totals(report), recompute_daily_totals(lake(spark, merged_events))
    )


def test_daily_report_reads_only_new_files_and_resumes_after_crash(spark, tmp_path):
    def write_lake_file(filename: str, *events: dict) -> str:
        return write_files(
            tmp_path / "lake", {filename: "\n".join(map(json.dumps, events))}
        )

    lake_dir = write_lake_file("part-0", make_event("A", "2024-01-02", 10.0))
    report = DailyReport(spark, str(tmp_path / "report"))
    assert report.merge_new_files(lake_dir) == [date(2024, 1, 1)]
    write_lake_file(
        "old/part-1",
        make_event("A", "2024-01-02", 90.0),
        make_event("A", "2024-01-09", 3.0),
    )
    os.utime(tmp_path / "lake/old/part-1", (1e9, 1e9))
    expected = recompute_daily_totals(read_lake_events(spark, lake_dir))
    # Overwrite the first file so that reprocessing it would change the totals.
    write_lake_file("part-0", make_event("A", "2024-01-02", 999.0))
    assert report.merge_new_files(lake_dir) == [date(2024, 1, 1), date(2024, 1, 8)]

    # Simulate a crash between committing the first and second weeks.
    for commit_glob in ("0000000003-changes/_SUCCESS", "files_read/commits/*1*"):
        for path in list((tmp_path / "report").glob(commit_glob)):
            path.unlink()
    resumed_report = DailyReport(spark, str(tmp_path / "report"))
    assert resumed_report.merge_new_files(lake_dir) == [date(2024, 1, 8)]
    assert resumed_report.merge_new_files(lake_dir) == []
    assert_same_rows(select_daily_totals(resumed_report), expected)


def test_main_pipeline_keeps_latest_rows_and_rejects_different_input(
    spark, tmp_path, use_settings
):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    latest_rows = [(f"{n % 5}_20240105T000000", f"{n}.0") for n in range(2996, 3001)]
    for _ in range(2):
        run_main_pipeline(make_duplicate_export_cells(spark, 3000), str(tmp_path))
        serving_df = ServingTable(spark, str(tmp_path / "serving")).read()
        assert_same_rows(serving_df.select("row_key", "m.pm25"), latest_rows)
        part_files = sorted(
            (tmp_path / "lake").glob("part*"), key=os.path.getmtime, reverse=True
        )
        assert len(part_files) > 1
        for mtime_offset, part_file in enumerate(part_files):
            os.utime(part_file, (1e9 + mtime_offset,) * 2)
    with pytest.raises(ConfigurationError, match="holds another input"):
        run_main_pipeline(
            make_duplicate_export_cells(spark, 3000).replace("7", "8", "pm25"),
            str(tmp_path),
        )

    report = DailyReport(spark, str(tmp_path / "daily"))
    report.merge_new_files(str(tmp_path / "lake"))
    assert collect_rows(select_daily_totals(report)) == [
        (date(2024, 1, 5), 3000, 1500.5)
    ]


def test_stale_message_does_not_overwrite_batch_load(spark, tmp_path):
    table = ServingTable(spark, str(tmp_path / "table"))
    temp_dirs = (tmp_path / str(n) for n in count())

    def make_consumer(*offsets: int) -> Consumer:
        return Consumer(
            spark, deliver(spark, next(temp_dirs), *offsets), str(next(temp_dirs))
        )

    def get_pm25_after_load_and_consume(lake_dir: str, offset: int) -> str:
        table.load(
            prepare_lake_rows(read_lake_parts(spark, lake_dir), str(tmp_path)).rows
        )
        maintain_serving_table(make_consumer(offset), table)
        return table.read().first().m.pm25

    maintain_serving_table(make_consumer(1, 2), table)
    corrected_dir = write_files(
        next(temp_dirs), {"part-0": json.dumps(make_event("A", "2024-01-05", 2.5))}
    )
    assert get_pm25_after_load_and_consume(corrected_dir, 2) == "2.5"
    streamed_dir = str(next(temp_dirs))
    run_ingest(make_consumer(5), streamed_dir, streamed_dir, figures=())
    assert get_pm25_after_load_and_consume(streamed_dir, 4) == "5.0"
    assert get_pm25_after_load_and_consume(corrected_dir, 6) == "6.0"


def test_publishing_twice_leaves_no_offset_gaps_in_any_partition(
    spark, tmp_path, use_settings
):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    topic = FolderTopic(str(tmp_path / "topic"))
    assert [
        publish_events(make_duplicate_export_cells(spark, num_rows), topic)
        for num_rows in (700, 300)
    ] == [700, 300]
    audit = audit_offsets(topic.read(spark)).collect()
    assert len(audit) > 1 and sum(row.messages for row in audit) == 1000
    assert {(row.first_offset, row.missing_offsets) for row in audit} == {(1, 0)}


def test_archive_deduplicates_messages_and_replays_offset_range(
    spark, tmp_path, capsys
):
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    topic = deliver(spark, tmp_path / "topic", 1, 2, 2, 7)
    assert archive.catch_up(topic, range_messages=2).summary == {"messages_added": 3}
    # Simulate a partial write left by an interrupted run.
    write_files(tmp_path, {"archive/messages/0000000002/part-0.parquet": "not Parquet"})
    deliver(spark, tmp_path / "topic", 7, 8, 20)
    for expected_added in (2, 0):
        manifest_df, summary = archive.catch_up(topic, range_messages=2)
        assert summary == {"messages_added": expected_added}
        ranges_df = manifest_df.select(
            "range_no", "start_offset", "end_offset", "message_count"
        )
        assert_same_rows(ranges_df, [(1, 1, 2, 2), (2, 7, 8, 2), (3, 20, 20, 1)])

    offset_args = [
        "--from-offsets",
        '{"trial": {"0": 2}}',
        "--to-offsets",
        '{"trial": {"0": 20}}',
    ]
    replay_dir = str(tmp_path / "replayed")
    assert (
        main(
            [
                "replay",
                "--archive",
                str(tmp_path / "archive"),
                *offset_args,
                "--output",
                replay_dir,
            ]
        )
        == 0
    )
    expected_df = topic.read(spark).filter("offset_no IN (2, 7, 8)").distinct()
    assert_same_rows(FolderTopic(replay_dir).read(spark), collect_rows(expected_df))
    assert main(["peek", "--topic", topic.path, *offset_args]) == 0
    assert capsys.readouterr().out.count('"sensor_id"') == 3
