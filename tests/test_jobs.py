"""End-to-end tests that run the jobs through the CLI on files and check known results."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from airshed.cli import main
from airshed.jobs.charts import can_draw_map
from airshed.operators.reports import AVG_NO2_BY_SENSOR, PM25_EXCEEDANCES, sensor_map
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.lake import read_streamed_lake
from airshed.sources.serving_table import ServingTable
from airshed.sources.tables import read_table
from tests.building import make_event, lake, write_files, read_output_lines
from tests.comparing import assert_same_rows, collect_rows

HEADERS_BY_INDEX = {
    0: "datasourceid",
    1: "time",
    24: "pm2_5ConcMassIndividual.value",
    22: "no2ConcIndividual.value",
    39: "latitude",
    40: "longitude",
}

# Synthetic rows that the jobs clean differently: (sensor, time, PM2.5, NO2, latitude, longitude).
SAMPLE_ROWS = [
    ("A", "01/05/2024 01:00:00 PM", "10", "20", "41.8", "-87.6"),
    ("A", "01/05/2024 14:00:00", "40", "", "", ""),
    ("B", "2024-01-05 15:00:00", "35", "30", "41.9", ""),
    ("B", "2024-01-06T01:00:00", "null", "10", "", "-87.7"),
    ("", "2024-01-06", "50", "5", "41.7", "-87.5"),
    ("C", "junk", "60", "7", "41.6", "-87.4"),
    ("D 1", "2024-01-06 02:00:00", "20", "abc", "41.5", "-87.3"),
    ("D/1", "2024-01-06 02:00:00", "38", "", "41.4", "-87.2"),
    ("E", "01/07/2024", "5", "1", "", ""),
    ("F", "2024-01-07 03:00:00", "", "", "41.3", "-87.1"),
]
DAILY_LINES = [f"2024-01-05\t{85 / 3}", "2024-01-06\t36.0", "2024-01-07\t5.0"]


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> Path:
    """Write the ten sample rows to a CSV in the portal's 41-column layout and return its path."""
    path = tmp_path_factory.mktemp("export") / "export.csv"
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file)
        writer.writerow(HEADERS_BY_INDEX.get(i, f"c{i:02}") for i in range(41))
        for row in SAMPLE_ROWS:
            cells = dict(zip(HEADERS_BY_INDEX, row, strict=True)) | {
                5: ' mast "3", east '
            }
            writer.writerow(cells.get(i, "") for i in range(41))
    return path


@pytest.fixture
def run(spark, capsys):
    """Provide a CLI runner that asserts success and returns the JSON summary or raw stdout."""

    def run_command(*args: str, **options: object) -> dict | str:
        flags = [
            arg for name, value in options.items() for arg in (f"--{name}", str(value))
        ]
        assert main([*args, *flags]) == 0
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


def test_lake_reports_output_and_counters(run, export, tmp_path):
    assert run("lake-reports", input=export.parent, output=tmp_path) == {
        "avg_pm25_by_day": {"InvalidInputRows": 1, "InvalidPM25Rows": 3},
        "avg_no2_by_sensor": {"InvalidInputRows": 1, "InvalidNO2Rows": 5},
        "pm25_exceedances": {"InvalidInputRows": 1, "InvalidPM25Rows": 3},
    }
    assert read_output_lines(tmp_path / "avg_pm25_by_day") == DAILY_LINES
    assert read_output_lines(tmp_path / "pm25_exceedances") == [
        "A\t1",
        "C\t1",
        "D/1\t1",
    ]
    no2_lines = read_output_lines(tmp_path / "avg_no2_by_sensor")
    assert no2_lines == ["A\t20.0", "B\t20.0", "C\t7.0", "E\t1.0"]


def test_lake_reports_accept_custom_column_positions_and_limit(run, tmp_path):
    lake_dir = write_files(tmp_path / "lake", {"dump.csv": "9,1,,A\n11,1,,B\n11,1,\n"})
    args = ["--positions", "3", "2", "1", "0", "--pm25-limit", "10"]
    run("lake-reports", *args, only="pm25_exceedances", input=lake_dir, output=tmp_path)
    assert read_output_lines(tmp_path / "pm25_exceedances") == ["B\t1"]
    assert not (tmp_path / "avg_pm25_by_day").exists()


def test_batch_reports(run, export, tmp_path):
    summary = run("batch-reports", "--single-file", input=export, output=tmp_path)
    assert summary["mapping"]["pm25"] == HEADERS_BY_INDEX[24]
    assert summary["mapping"]["sensor_name"] is None
    assert {
        name: read_output_lines(tmp_path / name) for name in summary["reports"]
    } == {
        "avg_pm25_by_day": [
            "event_date,avg_pm25",
            f"2024-01-05,{85 / 3}",
            "2024-01-06,29.0",
        ],
        "avg_no2_by_sensor": ["sensor_id,avg_no2", "A,20.0", "B,20.0"],
        "top_pm25_sensors": [
            "sensor_id,avg_pm25",
            "D/1,38.0",
            "B,35.0",
            "A,25.0",
            "D 1,20.0",
        ],
        "pm25_exceedances": ["sensor_id,exceedance_count", "A,1", "D/1,1"],
        "sensor_map_data": [
            "sensor_id,sensor_name,avg_pm25,avg_no2,latitude,longitude",
            "A,,25.0,20.0,41.8,-87.6",
            "B,,35.0,20.0,41.9,-87.7",
            "D 1,,20.0,,41.5,-87.3",
            "D/1,,38.0,,41.4,-87.2",
        ],
    }


@pytest.mark.parametrize("command", ["batch-reports", "validate"])
def test_rejects_export_without_no2_column(spark, capsys, tmp_path, command):
    input_dir = write_files(
        tmp_path / "in", {"e.csv": "time,sensor_id,pm25\n2024-01-05,A,1\n"}
    )
    assert main([command, "--input", input_dir, "--output", str(tmp_path / "out")]) == 1
    assert "No column holds no2" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_invalid_path_reports_clear_error(spark, capsys, tmp_path):
    assert (
        main(
            ["lake-reports", "--input", f"{tmp_path}/absent", "--output", str(tmp_path)]
        )
        == 1
    )
    assert "Path does not exist" in capsys.readouterr().err
    assert main(["serving-scan", "--table", str(tmp_path)]) == 1
    assert "holds no serving table" in capsys.readouterr().err


def test_validate_splits_valid_and_quarantined_rows(spark, run, export, tmp_path):
    status_counts = run("validate", input=export, output=tmp_path)
    assert status_counts == {
        "valid": 6,
        "no_sensor": 1,
        "bad_time": 2,
        "no_pollutant": 1,
    }
    assert spark.read.parquet(str(tmp_path / "readings")).count() == 6
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select("row_no", "verdict"),
        [(5, "no_sensor"), (6, "bad_time"), (9, "bad_time"), (10, "no_pollutant")],
    )


def test_sample_preserves_header_and_cell_values(run, export, tmp_path):
    assert run("sample", input=export, output=tmp_path, size=4, seed=1) == {
        "rows_saved": 4
    }
    header, *rows = csv.reader(export.read_text(encoding="utf-8-sig").splitlines())
    sample_header, *sample_rows = csv.reader(read_output_lines(tmp_path / "sample"))
    assert sample_header == header
    assert sample_rows == [row for row in rows if row in sample_rows]
    assert len(sample_rows) == 4
    with pytest.raises(SystemExit):
        run("sample", input=export, output=tmp_path, size=0)


def test_main_route_resumes_without_duplicates_and_feeds_charts(
    spark, run, export, tmp_path
):
    # Simulate a partial file left by an interrupted publish.
    write_files(tmp_path, {"topic/attempt-1/part-cut-short.parquet": "not Parquet"})
    run("main-route", input=export, output=tmp_path)
    for commit_file in (tmp_path / "progress/lake/commits").iterdir():
        commit_file.unlink()
    summary = run("main-route", input=export, output=tmp_path)

    assert (summary["rows_written"], summary["rows_skipped"]) == (8, 2)
    assert read_streamed_lake(spark, str(tmp_path / "lake")).count() == 10
    assert read_output_lines(tmp_path / "reports/avg_pm25_by_day") == DAILY_LINES
    assert ServingTable(spark, str(tmp_path / "serving")).read().count() == 7

    charts_dir = tmp_path / "charts"
    run(
        "charts",
        reports=tmp_path / "reports",
        lake=tmp_path / "lake",
        output=charts_dir,
    )
    assert read_output_lines(charts_dir / "pm25_by_day")[-1] == "3,2024-01-07,5.0"
    assert read_output_lines(charts_dir / "top_no2_sensors")[1:3] == [
        "1,A,20.0",
        "2,B,20.0",
    ]
    sensor_ids = [
        line.split(",")[0] for line in read_output_lines(charts_dir / "sensor_map")[1:]
    ]
    assert sensor_ids == ["A", "C", "D 1", "D/1", "F", "unknown_sensor"]


def test_publish_then_consume(spark, run, export, tmp_path):
    topic = tmp_path / "topic"
    assert (
        run("publish", input=export, topic=topic, report=tmp_path)["messages_sent"]
        == 10
    )
    assert run("publish", input=export, topic=topic, limit=2)["messages_sent"] == 2
    assert f"export.csv,pm25,24,{HEADERS_BY_INDEX[24]},true" in read_output_lines(
        tmp_path / "column_mapping"
    )
    assert run("peek", topic=topic, count=3).count('"sensor_id"') == 3

    stdout = run(
        "ingest", "--no-lake", "--show", topic=topic, progress=tmp_path / "ingest"
    )
    assert "unknown_sensor" in stdout
    assert_same_rows(
        KeyedTable(spark, str(tmp_path / "ingest/figures/exceedances")).read(),
        {
            "A": 2,
            "B": 0,
            "C": 1,
            "D 1": 0,
            "D/1": 1,
            "E": 0,
            "F": 0,
            "unknown_sensor": 1,
        }.items(),
    )
    run(
        "stream",
        "kpis",
        topic=topic,
        progress=tmp_path / "live",
        output=tmp_path / "kpis",
    )
    assert_same_rows(
        KeyedTable(spark, str(tmp_path / "kpis")).read(), [(12, 8, 30.8, 5)]
    )
    summary = run(
        "stream-serving", topic=topic, progress=tmp_path / "s", table=tmp_path / "table"
    )
    assert summary == {"messages_skipped": 2}
    assert "|A " in run("stream-busiest", topic=topic, progress=tmp_path / "busiest")


@pytest.mark.parametrize("how", [[], ["--format", "exports"]])
def test_bulk_file_from_export(run, export, tmp_path, how):
    summary = run("bulk-file", *how, input=export, output=tmp_path)
    assert (
        summary.items()
        >= {"rows_written": 7, "rows_skipped": 3, "files_refused": 0}.items()
    )
    lines = read_output_lines(tmp_path / "bulk_load")
    assert lines[0] == "A_20240105T130000,10,20,41.8,-87.6,2024-01-05,13"
    assert lines[1] == "A_20240105T140000,40,,,,2024-01-05,14"
    assert lines[4] == "D_1_20240106T020000,20,abc,41.5,-87.3,2024-01-06,02"


@pytest.mark.parametrize("how", ["exports", "detect"])
def test_bulk_file_rejects_export_without_coordinates(spark, capsys, tmp_path, how):
    input_dir = write_files(
        tmp_path / "in", {"e.csv": "time,sensor_id,pm25,no2\n2024-01-05,A,1,2\n"}
    )
    command = ["bulk-file", "--format", how, "--input", input_dir, "--output"]
    assert main([*command, str(tmp_path)]) == 1
    assert "1 of the files lacked a field" in capsys.readouterr().err
    rejections = csv.DictReader(read_output_lines(tmp_path / "refused_files"))
    assert [(row["file_path"], row["missing_field"]) for row in rejections] == [
        ("e.csv", "latitude"),
        ("e.csv", "longitude"),
    ]
    assert main([*command, f"{tmp_path}/no", "--strict"]) == 1
    assert (
        "e.csv holds latitude, longitude among: time,sensor_id"
        in capsys.readouterr().err
    )
    assert not (tmp_path / "no").exists()


def test_loads_exports_in_path_order_and_writes_audit_log(spark, capsys, tmp_path):
    header = "time,sensor_id,pm25,no2,lat,lon\n"
    files = {
        "1.csv": f"{header}2024-01-05,A,1\n2024-1-5,A,2\n\njunk,A,3\n2024-01-05,B,4\n",
        "2.csv": "time,sensor_id\n2024-01-05,A\n",
        "3.csv": f"{header}2024-01-05,B,5\n2024-01-05,C,6\n",
        "4.csv": header,
    }
    table_dir = tmp_path / "table"
    input_dir = write_files(tmp_path / "in", files)
    command = ["load-exports", "--input", input_dir, "--table", str(table_dir)]
    assert main(command) == 1
    assert read_output_lines(table_dir / "last_load/ledger")[1:] == [
        "1.csv,loaded,,3,1,2,0,2",
        "2.csv,failed,pm25,0,0,0,0,2",
        "3.csv,loaded,,2,0,1,1,3",
        "4.csv,loaded,,0,0,0,0,3",
    ]
    assert '2.csv,pm25,"time,sensor_id"' in read_output_lines(
        table_dir / "last_load/refused_files"
    )
    assert main(command) == 1
    serving_df = ServingTable(spark, str(table_dir)).read()
    assert collect_rows(serving_df.select("m.pm25")) == [("2",), ("5",), ("6",)]


def test_charts_and_results_page_handle_missing_reports(run, export, tmp_path, caplog):
    reports_dir = tmp_path / "reports"
    page_dir = tmp_path / "results_page"
    run("refresh-results", reports=reports_dir, output=tmp_path)
    assert "holds no report yet" in caplog.text
    assert [line.partition(",")[2] for line in read_output_lines(page_dir)[1:]] == [
        "0,,"
    ] * 3

    run(
        "lake-reports", only="pm25_exceedances", input=export.parent, output=reports_dir
    )
    assert (
        main(["charts", "--reports", str(reports_dir), "--output", str(tmp_path)]) == 1
    )
    summary = run("charts", "--missing-ok", reports=reports_dir, output=tmp_path)
    assert summary == {"charts": ["top_exceedances"]}
    run("refresh-results", reports=reports_dir, output=tmp_path)
    assert read_output_lines(page_dir)[2:4] == [
        "avg_pm25_by_day,0,,",
        "pm25_exceedances,1,A,1.0",
    ]


def test_malformed_lake_line_is_quarantined_or_fails_strict_load(run, capsys, tmp_path):
    valid_line = '{"sensor_id":"A","timestamp":"2024-01-05","pm25":1.50,"no2":NaN}'
    # The JSON line is deliberately truncated.
    files = {
        "part-0": f"{valid_line}\n",
        "sub/part-1": '{}\n\n{"sensor_\n',
        "notes": "junk\n",
    }
    lake_dir = write_files(tmp_path / "lake", files)

    summary = run("bulk-file", input=lake_dir, output=tmp_path)
    assert summary == {"rows_written": 1, "rows_skipped": 1, "bad_lines": 1}
    assert read_output_lines(tmp_path / "bulk_load") == [
        "A_20240105T000000,1.50,NaN,,,2024-01-05,00"
    ]
    assert read_output_lines(tmp_path / "bad_lines")[-1] == 'sub/part-1,3,"{""sensor_"'

    assert (
        main(
            ["bulk-file", "--strict", "--input", lake_dir, "--output", f"{tmp_path}/no"]
        )
        == 1
    )
    assert "Line 3 of sub/part-1" in capsys.readouterr().err
    assert not (tmp_path / "no").exists()


def test_serving_load_is_idempotent_and_sorted_by_key(spark, run, export, tmp_path):
    snapshots = []
    for _ in range(2):
        run("serving-load", input=export, table=tmp_path)
        snapshots.append(collect_rows(ServingTable(spark, str(tmp_path)).read()))
    keys = [row[0] for row in snapshots[0]]
    assert snapshots[0] == snapshots[1]
    assert keys == sorted(set(keys))
    assert len(keys) == 6
    scan_output = run("serving-scan", table=tmp_path, key="D_1_")
    assert "D_1_20240106T020000|38 " in scan_output
    assert "A_2024" not in scan_output
    obsolete = run("serving-obsolete", table=tmp_path)["obsolete"]
    assert [Path(path).name for path in obsolete] == [
        "0000000001-snapshot",
        "0000000002-changes",
    ]


def test_compaction_accounts_for_every_row_and_is_idempotent(spark, run, tmp_path):
    events = [
        make_event("A", "2024-01-05 13:00:00", 1.0),
        make_event("A", "01/05/2024 01:00:00 PM", None),
        make_event("A", "2024-01-06", 2.0),
        make_event("A", "junk", 3.0),
    ]
    lake_dir = write_files(
        tmp_path / "lake", {"part-0": "\n".join(map(json.dumps, events))}
    )
    for _ in range(2):
        assert run("compact", input=lake_dir, output=tmp_path) == {
            "rows_quarantined": 1
        }
    partitions = sorted(
        path.name for path in (tmp_path / "readings").glob("event_date=*")
    )
    assert partitions == ["event_date=2024-01-05", "event_date=2024-01-06"]
    readings = spark.read.parquet(str(tmp_path / "readings"))
    assert_same_rows(readings.select("pm25", "copies"), [(None, 2), (2.0, 1)])
    assert run("screen", input=lake_dir, output=tmp_path) == {
        "readings": 1,
        "quarantine": 3,
    }
    merge_summary = run("merge-loads", input=lake_dir, report=tmp_path / "report")
    assert merge_summary == {"weeks_merged": ["2024-01-01"]}


def test_named_queries_run_on_imported_tables(spark, run, export, tmp_path):
    run("import-table", "portal_rows", input=export, data=tmp_path)
    run("query", "compare_report_routes", data=tmp_path, output=tmp_path / "result")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        [
            (date(2024, 1, 5), 3, 85 / 3, 3, 85 / 3),
            (date(2024, 1, 6), 3, 36.0, 2, 29.0),
            (date(2024, 1, 7), 1, 5.0, 0, None),
        ],
    )
    assert "unknown_sensor" in run(
        "query", "export_to_reports_end_to_end", data=tmp_path
    )


def test_every_table_can_be_imported_from_job_output(spark, run, export, tmp_path):
    run("main-route", input=export, output=tmp_path)
    requests_csv = "request_id,sensor_id,from_ts,to_ts\n7,D/1,2024-01-06 02:00:00,\n"
    inputs = {
        "lake_events": (tmp_path / "lake", 10),
        "lake_lines": (tmp_path / "lake", 10),
        "export_lines": (export, 11),
        "topic_messages": (tmp_path / "topic/attempt-1", 10),
        "serving_store": (tmp_path / "serving", 7),
        "serving_requests": (
            write_files(tmp_path / "asked", {"requests.csv": requests_csv}),
            1,
        ),
    }
    for table, (source, row_count) in inputs.items():
        run("import-table", table, input=source, data=tmp_path)
        assert len(read_table(spark, str(tmp_path), table).collect()) == row_count
    assert "D_1_20240106T020000|true" in run(
        "query", "serving_point_lookups", data=tmp_path
    )


def test_anomaly_detection_uses_json_lake_as_baseline(spark, run, export, tmp_path):
    history = [
        json.dumps(make_event(sensor, None, 20.0)) for sensor in ["A"] * 50 + ["C"] * 49
    ]
    paths = {
        "topic": tmp_path / "topic",
        "progress": tmp_path / "p",
        "output": tmp_path / "out",
    }
    run("publish", input=export, topic=paths["topic"])
    lake_dir = write_files(tmp_path / "lake", {"part-0": "\n".join(history)})
    run("stream-unusual", lake=lake_dir, **paths)
    anomalies = spark.read.parquet(str(paths["output"]))
    assert collect_rows(anomalies.select("sensor_id", "pm25", "usual_limit")) == [
        ("A", 40.0, 20.0)
    ]


def test_reports_accept_any_events_dataframe(spark):
    events = lake(
        spark, [make_event("A", None, 36.0, no2=2.0), make_event("B", None, 35.0)]
    )
    assert collect_rows(AVG_NO2_BY_SENSOR.compute(events)) == [("A", 2.0)]
    assert collect_rows(PM25_EXCEEDANCES.compute(events)) == [("A", 1)]


def test_sensor_map_requires_coordinates_but_not_both_pollutants(spark, caplog):
    events = lake(spark, [make_event("A", None, 1.0, latitude=2.0, longitude=3.0)])
    assert collect_rows(sensor_map(events.drop("no2"))) == [("A", 2.0, 3.0, 1.0)]
    assert can_draw_map(events)
    assert not can_draw_map(events.limit(0))
    assert not can_draw_map(events.drop("latitude"))
    assert "the lake has no latitude" in caplog.text
