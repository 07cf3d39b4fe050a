"""Tests for the physical plan properties that keep queries efficient on a large lake."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from airshed.analytics.health import find_stuck_runs
from airshed.analytics.maps import compute_neighbour_agreement
from airshed.analytics.series import find_exceedance_episodes, compute_trailing_means
from airshed.jobs.publish import map_export_columns
from airshed.jobs.screening import screen_lake
from airshed.jobs.serving import prepare_measurement_rows, prepare_lake_rows
from airshed.operators.components import connected_components
from airshed.operators.frames import BROADCAST_LIMIT_SETTING
from airshed.operators.lookups import as_of_lookups, point_lookups, range_scans, scan
from airshed.plans import analysis, ingestion, quality, serving
from airshed.sources.files import StoragePath
from airshed.sources.serving_table import ServingTable
from airshed.sources.tables import TABLE_SCHEMAS, read_table, table_path
from airshed.sources.text_files import read_lake_parts
from airshed.sources.topics import FolderTopic
from airshed.streaming import event_time, live
from airshed.streaming.alerts import AlertStore
from airshed.streaming.consumer import Consumer
from airshed.workspace import shared_folder
from tests.building import make_df, write_files
from tests.measuring import measuring

NO_BROADCAST_CONFIG = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
LOW_SKEW_THRESHOLD_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def history(spark, sensors: int = 200, days: int = 100) -> DataFrame:
    """Generate one reading per sensor per day, starting on 2024-01-01."""
    timestamp_expr = f"timestamp'2024-01-01' + make_dt_interval(id DIV {sensors})"
    return spark.range(sensors * days).selectExpr(
        "id AS line_id",
        f"concat('S', lpad(id % {sensors}, 3, '0')) AS sensor_id",
        f"string({timestamp_expr}) AS event_time",
        *[
            f"double(id % 71) AS {name}"
            for name in ("pm25", "no2", "latitude", "longitude")
        ],
    )


def to_lake_events(readings_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`history` to the lake events schema."""
    weather_cols = dict.fromkeys(["temperature", "humidity"], lit(20.0))
    return readings_df.withColumnRenamed("line_id", "event_seq").withColumns(
        weather_cols
    )


@pytest.fixture(scope="module")
def large_table(spark, tmp_path_factory) -> ServingTable:
    table = ServingTable(spark, str(tmp_path_factory.mktemp("serving")))
    table.load(prepare_measurement_rows(history(spark)).rows)
    return table


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.sensor_pm25_percentiles,
        analysis.pollution_rollup,
        analysis.daily_top_sensors,
        analysis.approx_active_sensors,
        quality.ingestion_lag_by_day,
        ingestion.export_header_binding,
        ingestion.export_file_previews,
    ],
)
def test_query_scans_input_once_and_runs_in_jvm(spark, awkward_dir, query):
    plan = final_plan(query(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_filtered_timestamp_is_parsed_once_and_columns_are_pruned(spark, awkward_dir):
    plan = final_plan(quality.sensor_outages(spark, awkward_dir))
    assert plan.count("MM/dd/yyyy hh:mm:ss a") == 1
    assert "ReadSchema: struct<event_time:string,sensor_id:string>" in plan


def test_scan_with_limit_avoids_global_sort(spark, awkward_dir):
    plan = final_plan(serving.serving_scan_first_rows(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


def test_previews_apply_group_limit_before_shuffle(spark, awkward_dir):
    plan = final_plan(ingestion.export_file_previews(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan.rpartition("Exchange")[2])


@pytest.mark.parametrize(
    ("limit", "join"), [(100_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_headers_are_broadcast_only_within_size_limit(
    spark, awkward_dir, tmp_path, use_settings, limit, join
):
    use_settings({BROADCAST_LIMIT_SETTING: str(limit)})
    cells_df = map_export_columns(
        read_table(spark, awkward_dir, "export_lines"), str(tmp_path)
    )
    assert re.findall(r"\w+Join", final_plan(cells_df)) == [join]


def test_key_prefix_filter_is_pushed_down(spark, awkward_dir):
    result_df = scan(
        read_table(spark, awkward_dir, "serving_store"), key_prefix="edge_"
    )
    assert "StringStartsWith(row_key,edge_)" in final_plan(result_df)


def test_lake_lines_are_ordered_with_one_scan_and_no_shuffle(
    spark, tmp_path, use_settings
):
    use_settings(NO_BROADCAST_CONFIG | {"spark.sql.files.maxPartitionBytes": "5000"})
    lines = '{"sensor_id":"A","event_time":"2024-01-05"}\n' * 500
    lake_dir = write_files(tmp_path / "lake", {"part-0": lines, "part-1": lines})
    with measuring(spark) as metrics:
        prepare_lake_rows(read_lake_parts(spark, lake_dir), str(tmp_path))
    assert (metrics.rows_read, metrics.rows_shuffled) == (1000, 0)


@pytest.mark.parametrize("lookups", [point_lookups, range_scans, as_of_lookups])
def test_lookups_shuffle_only_requested_sensors(
    spark, large_table, use_settings, lookups
):
    use_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    request_rows = [(1, "S007", datetime(2024, 2, 1), datetime(2024, 2, 2))]
    requests_df = make_df(spark, TABLE_SCHEMAS["serving_requests"], request_rows)
    with measuring(spark) as metrics:
        [result] = lookups(requests_df, large_table.read()).collect()
    assert result.row_key == "S007_20240201T000000"
    assert metrics.rows_shuffled < 500


def test_small_load_and_subsequent_scan_do_not_shuffle_snapshot(spark, large_table):
    update_df = prepare_measurement_rows(
        history(spark, 1, 1).withColumn("pm25", lit("new"))
    ).rows
    with measuring(spark) as metrics:
        large_table.load(update_df)
        first, second = scan(large_table.read(), 2).collect()
    assert (first.pm25, second.row_key) == ("new", "S000_20240102T000000")
    assert metrics.rows_shuffled < 20


def test_alert_batch_shuffles_only_affected_sensors(spark, tmp_path, use_settings):
    use_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    readings_df = history(spark, days=20).selectExpr(
        "timestamp(event_time) AS broker_ts",
        "'trial' AS topic",
        "0 AS partition_no",
        "line_id AS offset_no",
        "sensor_id",
        "pm25",
        "timestamp(event_time) AS event_ts",
    )
    alert_store = AlertStore(spark, str(tmp_path))
    alert_store.add(readings_df.where("offset_no <> 1000"))
    with measuring(spark) as metrics:
        alert_store.add(readings_df.where("offset_no = 1000"))
    assert metrics.rows_shuffled < 100


def test_run_detection_shuffles_readings_once(spark):
    events_df = (
        history(spark)
        .withColumnRenamed("line_id", "event_seq")
        .withColumn("pm25", lit(50))
    )
    with measuring(spark) as metrics:
        assert (
            len(find_exceedance_episodes(events_df, max_gap_seconds=10**6).collect())
            == 200
        )
    assert 20_000 <= metrics.rows_shuffled < 22_000


def test_run_detection_bounds_task_size_on_large_input(spark, use_settings):
    use_settings({"spark.sql.shuffle.partitions": "1"})
    day_index = expr("event_seq DIV 500")
    pm25 = when(day_index.between(1000, 1005), 0.5).otherwise(day_index)
    events_df = to_lake_events(history(spark, 500, 2400)).withColumn("pm25", pm25)
    with measuring(spark) as metrics:
        stuck_runs = (
            find_stuck_runs(events_df).select("first_seq", "reading_count").collect()
        )
    assert sorted(stuck_runs) == [
        (first_seq, 6) for first_seq in range(500_000, 500_500)
    ]
    assert metrics.most_rows_in_a_task < 500_000


@pytest.mark.parametrize(("limit", "shuffles"), [(10_000, 4), (0, 6)])
def test_screening_does_not_repeat_shuffles_across_outputs(
    spark, tmp_path, use_settings, limit, shuffles
):
    use_settings(NO_BROADCAST_CONFIG | {BROADCAST_LIMIT_SETTING: str(limit)})
    # Ten sensors report 1,800 timestamps and replay the first 200. Each has one stuck run and one spike.
    second_expr = "(event_seq DIV 10 % 1800)"
    timestamp_expr = (
        f"string(timestamp'2024-01-01' + make_dt_interval(0, 0, 0, {second_expr}))"
    )
    pm25_expr = f"CASE WHEN {second_expr} < 6 THEN 9D WHEN {second_expr} = 900 THEN 500D ELSE {second_expr} % 5 END"
    events_df = to_lake_events(history(spark, 10, 2000))
    events_df = events_df.withColumns(
        {"event_time": expr(timestamp_expr), "pm25": expr(pm25_expr)}
    )
    with measuring(spark) as metrics:
        [daily_summary] = screen_lake(events_df, str(tmp_path)).rows.collect()
    assert daily_summary[1:6] == (2000, 0, 60, 10, 17_930)
    assert metrics.rows_shuffled < shuffles * 20_000
    remaining_entries = StoragePath(spark, shared_folder(spark)).child_names()
    assert not [name for name in remaining_entries if name.startswith("scratch")]


def test_screening_avoids_skew_from_repeated_and_null_timestamps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("airshed.jobs.screening._ROWS_PER_DRAW", 100)
    constant_or_null_time = when(col("event_seq") % 2 == 0, "2024-01-05")
    events_df = to_lake_events(history(spark, 1, 20_000)).withColumn(
        "event_time", constant_or_null_time
    )
    with measuring(spark) as metrics:
        screen_lake(events_df, str(tmp_path))
    [valid_row] = spark.read.parquet(f"{tmp_path}/readings").collect()
    reason_counts_df = (
        spark.read.parquet(f"{tmp_path}/quarantine").groupBy("reason").count()
    )
    assert valid_row.event_seq == 19_998
    assert dict(reason_counts_df.collect()) == {"superseded": 9999, "undated": 10_000}
    assert (
        metrics.most_rows_in_a_task
        < 20_000 / spark.sparkContext.defaultParallelism + 3000
    )


def test_screening_avoids_skew_from_high_volume_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("airshed.jobs.screening._ROWS_PER_DRAW", 100)
    timestamp_expr = expr(
        "string(timestamp'2024-01-05' + make_dt_interval(0, 0, 0, event_seq % 1000))"
    )
    events_df = to_lake_events(history(spark, 1, 20_000)).withColumn(
        "event_time", timestamp_expr
    )
    with measuring(spark) as metrics:
        [daily_summary] = screen_lake(events_df, str(tmp_path)).rows.collect()
    assert (daily_summary.superseded_rows, daily_summary.kept_rows) == (19_000, 1000)
    assert (
        metrics.most_rows_in_a_task
        < 20_000 / spark.sparkContext.defaultParallelism + 3000
    )


def test_screening_reads_rows_at_most_eight_times(spark, tmp_path):
    with measuring(spark) as metrics:
        output_counts = screen_lake(
            to_lake_events(history(spark)), str(tmp_path)
        ).summary
    assert output_counts == {"readings": 20_000, "quarantine": 0}
    assert metrics.rows_read <= 8 * 20_000


@pytest.mark.parametrize(("spacing", "shuffles"), [(0.0135, 7), (0.0, 5)])
def test_neighbour_means_bound_shuffle_volume_and_skew(
    spark, use_settings, spacing, shuffles
):
    use_settings(
        NO_BROADCAST_CONFIG | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    # Twenty sensors are either spaced 1.5 km apart in a line or all co-located.
    location_cols = {
        "latitude": 41 + col("event_seq") % 20 * spacing,
        "longitude": lit(-87.0),
    }
    events_df = to_lake_events(history(spark, 20, 1000)).withColumns(location_cols)
    with measuring(spark) as metrics:
        agreement_rows = compute_neighbour_agreement(events_df).collect()
    assert [row.shared_hours for row in agreement_rows] == [1000] * 20
    assert metrics.rows_shuffled < shuffles * 20_000
    assert metrics.most_rows_in_a_task < 10_000


def test_snapshot_cutoff_is_pushed_down_to_payload_scan(
    spark, awkward_dir, use_settings
):
    use_settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(ingestion.topic_snapshot(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "LessThan(broker_ts" in plan


@pytest.mark.parametrize(
    "job",
    [
        live.keep_kpis,
        live.keep_map_points,
        event_time.keep_hourly_windows,
        event_time.keep_sliding_days,
        event_time.keep_sessions,
    ],
)
def test_payloads_are_not_sent_to_python_workers(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    captured_columns = []

    def capture_columns(df: DataFrame) -> DataFrame:
        captured_columns.extend(df.columns)
        return df

    monkeypatch.setattr(f"{job.__module__}.first_deliveries", capture_columns)
    monkeypatch.setattr(Consumer, "run", lambda *_, **__: None)
    topic = FolderTopic(table_path(awkward_dir, "topic_messages"))
    job(Consumer(spark, topic, str(tmp_path)), str(tmp_path))
    assert "offset_no" in captured_columns
    assert not {"msg_value", "raw_value"} & set(captured_columns)


def test_skewed_join_key_is_split_across_tasks(
    spark, large_table, tmp_path, use_settings
):
    use_settings(LOW_SKEW_THRESHOLD_CONFIG)
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS request_id",
        "id AS event_seq",
        "if(id % 2 = 0, 'S007', string(id)) AS sensor_id",
        "'2024-02-01' AS event_time",
        "timestamp'2024-02-01' AS from_ts",
        "rand(1) AS pm25",
        "id AS line_id",
        "id % 2 * id AS file_id",
        "md5(string(id)) AS line_text",
    )
    joined_dfs = [
        point_lookups(skewed_df, large_table.read()),
        as_of_lookups(skewed_df, large_table.read()),
        compute_trailing_means(skewed_df),
        map_export_columns(
            skewed_df.select("file_id", "line_id", "line_text"), str(tmp_path)
        ),
    ]
    assert ["skew=true" in final_plan(df) for df in joined_dfs] == [True] * len(
        joined_dfs
    )


def test_high_degree_node_edges_are_split_across_tasks(spark, use_settings):
    use_settings(LOW_SKEW_THRESHOLD_CONFIG)
    star_edges_df = spark.range(1, 40_000, numPartitions=8).selectExpr(
        "0L AS a", "id AS b"
    )
    with measuring(spark) as metrics:
        component_sizes = (
            connected_components(star_edges_df).groupBy("component").count().collect()
        )
    assert [size for _, size in component_sizes] == [40_000]
    assert metrics.most_rows_in_a_task < 30_000
