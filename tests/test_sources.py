"""Tests for readers, writers and the shared workspace."""

import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from airshed.errors import ConfigurationError, MalformedInputError, NoResultsError
from airshed.operators.lake_lines import filter_visible_files
from airshed.schema import MESSAGE_SCHEMA
from airshed.sources import keyed_table
from airshed.sources.keyed_table import KeyedTable
from airshed.sources.results import read_results, write_results
from airshed.sources.text_files import (
    read_export,
    read_lake_parts,
    read_lines,
    read_numbered_lines,
)
from airshed.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from airshed.workspace import new_folder, shared_folder
from tests.building import make_df, write_files, read_output_lines
from tests.comparing import assert_same_rows, collect_rows

RESULT_TYPES = {"sensor_id": "string", "avg_no2": "double"}


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, use_settings):
    use_settings({"spark.sql.files.maxPartitionBytes": "700"})
    sizes = {"a+b c.txt": 30, "day=1/é.txt": 400, "z.txt": 1}
    files = {
        name: "".join(f"{name} {n}\n" for n in range(size))
        for name, size in sizes.items()
    }
    lines = [
        (file_id, name, n + 1, f"{name} {n}")
        for file_id, name in enumerate(sizes, 1)
        for n in range(sizes[name])
    ]
    assert_same_rows(
        read_numbered_lines(spark, write_files(tmp_path, files)),
        [(line_id, *line) for line_id, line in enumerate(lines, 1)],
    )


def test_lake_lines_sort_by_arrival_then_path_regardless_of_mtime(spark, tmp_path):
    late = '{"arrival":"2","pm25":1}'
    early = '{"arrival":"1","pm25":2}'
    files = {
        "part-a": f"{late}\nfirst\nsecond\n",
        "part-b": f"{early}\nthird\n",
        "notes": "no\n",
    }
    write_files(tmp_path, files)
    for older_file in ("part-a", "part-b"):
        os.utime(tmp_path / older_file, (1e6 - ord(older_file[-1]),) * 2)
        lines = (
            read_lake_parts(spark, str(tmp_path)).orderBy("line_id").select("line_text")
        )
        assert [line for (line,) in collect_rows(lines)] == [
            "first",
            "second",
            "third",
            early,
            late,
        ]


def test_hidden_paths_are_skipped_only_below_input_root(spark, tmp_path):
    names = ["part-0", "sub/part-1", "_temporary/part-2", ".part-3", "_day=1/part-4"]
    folder = write_files(tmp_path / "_staging" / "lake", dict.fromkeys(names, "x\n"))
    assert_same_rows(
        filter_visible_files(read_lines(spark, folder)), [(n, "x") for n in names[:2]]
    )
    assert_same_rows(read_lines(spark, f"{folder}/sub/part-1"), [("part-1", "x")])


def test_read_export_preserves_values_as_strings(spark, tmp_path):
    content = '\ufeffid,pm2.5\n007," a, ""b"" "\n,"two\nlines"\n'
    export = read_export(
        spark, write_files(tmp_path, {"e.csv": content}), multi_line=True
    )
    assert export.columns == ["row_no", "id", "pm2.5"]
    assert_same_rows(export, [(1, "007", ' a, "b" '), (2, None, "two\nlines")])


def test_read_export_allows_internal_column_names_in_header(spark, tmp_path):
    export = read_export(
        spark, write_files(tmp_path, {"e.csv": "Serial,line_id\nx,y\n"})
    )
    assert export.first().asDict() == {"row_no": 1, "Serial": "x", "line_id": "y"}


def test_read_export_requires_matching_headers_across_files(spark, tmp_path):
    folder = write_files(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "a,b\n3,4\n"})
    assert_same_rows(read_export(spark, folder), [(1, "1", "2"), (2, "3", "4")])
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_export(spark, write_files(tmp_path, {"3.csv": "b,a\n5,6\n"})).collect()


def test_read_export_rejects_missing_header(spark, tmp_path):
    with pytest.raises(MalformedInputError, match="no header"):
        read_export(spark, write_files(tmp_path, {"e.csv": "\n"}))


@pytest.mark.parametrize("small_bytes", [0, 10**6])
@pytest.mark.parametrize("broken_keys", [[], ["two\nlines", "a\r\nb"]])
def test_results_round_trip_losslessly(
    spark, tmp_path, monkeypatch, small_bytes, broken_keys
):
    monkeypatch.setattr("airshed.sources.results._SMALL_RESULT_BYTES", small_bytes)
    keys = ["007", "a,b", 'say "hi"', '"', "tab\there", "#1", "\\", "北", *broken_keys]
    rows = [(key, 0.1 + 10.0 ** (9 * n - 40) / 3) for n, key in enumerate(keys)]
    write_results(
        make_df(spark, "sensor_id string, avg_no2 double", rows), str(tmp_path / "r")
    )
    stored_df = read_results(
        spark, str(tmp_path / "r"), RESULT_TYPES, drop_comma_keys=False
    )
    assert sorted(collect_rows(stored_df)) == sorted(rows)


def test_write_results_overwrites_and_sorts_by_key_across_files(
    spark, tmp_path, use_settings
):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for size in (500, 200):
        write_results(
            spark.range(size).repartition(3).selectExpr("id", "-id"),
            str(tmp_path / "r"),
        )
    assert len(list((tmp_path / "r").glob("part*"))) > 1
    assert read_output_lines(tmp_path / "r") == [f"{n}\t{-n}" for n in range(200)]


def test_read_results_prefers_reducer_files_and_drops_invalid_rows(spark, tmp_path):
    files = {
        "part-r-00000": "A\t1.5\na,b\t2\nB\tjunk\nC\tNaN\nD\n",
        "part-00000.csv": "other\t3\n",
        "_temporary/part-r-00001": "hidden\t4\n",
        "_SUCCESS": "",
    }
    assert collect_rows(
        read_results(spark, write_files(tmp_path, files), RESULT_TYPES)
    ) == [("A", 1.5)]


@pytest.mark.parametrize("folder", ["", "absent"])
def test_missing_results_raise_unless_missing_ok(spark, tmp_path, folder):
    write_files(tmp_path, {"_SUCCESS": "", "notes.txt": "A\t1\n"})
    with pytest.raises(NoResultsError, match="no result file"):
        read_results(spark, str(tmp_path / folder), RESULT_TYPES)
    assert read_results(
        spark, str(tmp_path / folder), RESULT_TYPES, missing_ok=True
    ).isEmpty()


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_results_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_files(tmp_path, {"part-0": "A\t1\n", "notes.txt": "keep me"})
    with pytest.raises(ConfigurationError, match="notes.txt"):
        write_results(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


class TestKeyedTable:
    SCHEMA = "key string, rank int, value string"

    def test_upsert_resolves_conflicts_by_precedence_then_latest_write(
        self, spark, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), ["key"], precedence=["rank"])
        table.replace(make_df(spark, self.SCHEMA, [(key, 2, "old") for key in "abc"]))
        table.upsert(
            make_df(
                spark, self.SCHEMA, [("a", 1, "late"), ("b", 2, None), ("d", 0, "new")]
            )
        )
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["key"], precedence=["rank"]).read(),
            [("a", 2, "old"), ("b", 2, None), ("c", 2, "old"), ("d", 0, "new")],
        )

    def test_uncommitted_write_is_ignored(self, spark, tmp_path):
        def open_table() -> KeyedTable:
            return KeyedTable(spark, str(tmp_path), ["key"], self.SCHEMA)

        open_table().replace(make_df(spark, self.SCHEMA, [("lost", 1, "x")]))
        next(tmp_path.glob("*/_SUCCESS")).unlink()
        assert not open_table().exists()
        assert open_table().read().isEmpty()
        open_table().upsert(make_df(spark, self.SCHEMA, [("kept", 1, "x")]))
        assert_same_rows(open_table().read(), [("kept", 1, "x")])

    def test_accumulated_changes_are_compacted_into_snapshot(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        for n in range(18):
            table.upsert(make_df(spark, self.SCHEMA, [(str(n % 2), n, "x")]))
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
        assert_same_rows(table.read(), [("0", 16, "x"), ("1", 17, "x")])

    def test_small_upserts_rewrite_large_snapshot_only_at_change_folder_limit(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "_MOST_CHANGE_FOLDERS", 3)
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.replace(
            spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS value")
        )
        for n in range(9):
            table.upsert(
                make_df(spark, "key bigint, value string", [(n % 4 - 1, str(n))])
            )
            active_dirs = sorted(
                {Path(file).parent.name for file in table.read().inputFiles()}
            )
            assert (
                active_dirs[0] == f"{1 + (n + 1) // 3 * 4:010d}-snapshot"
                and len(active_dirs) <= 3
            )
            assert all(name.endswith("-changes") for name in active_dirs[1:])
        assert len(list(tmp_path.iterdir())) <= 6
        reloaded_df = KeyedTable(spark, str(tmp_path), ["key"]).read()
        assert_same_rows(
            reloaded_df.filter("key < 3"), [(-1, "8"), (0, "5"), (1, "6"), (2, "7")]
        )
        assert reloaded_df.count() == 20_001

    def test_reads_legacy_merged_change_folders(self, spark, tmp_path):
        folders = {
            "0000000001-snapshot": [("a", 1, "old"), ("b", 1, "old")],
            "0000000002-changes": [("b", 1, "stale")],
            "0000000004-since-2": [("b", 1, "new"), ("c", 1, "new")],
        }
        for name, rows in folders.items():
            make_df(spark, self.SCHEMA, rows).write.parquet(str(tmp_path / name))
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["key"]).read(),
            [("a", 1, "old"), ("b", 1, "new"), ("c", 1, "new")],
        )

    def test_writer_deletes_only_its_own_old_versions(self, spark, tmp_path):
        df = make_df(spark, self.SCHEMA, [("a", 1, "x")])
        KeyedTable(spark, str(tmp_path)).replace(df)
        writer = KeyedTable(spark, str(tmp_path))
        for _ in range(4):
            writer.replace(df)
        assert sorted(
            int(path.name.partition("-")[0]) for path in tmp_path.iterdir()
        ) == [1, 4, 5]


def test_republishing_assigns_new_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    schema = "sequence_no bigint, msg_key binary, msg_value binary"
    for _ in range(2):
        topic.publish(make_df(spark, schema, [(1, b"A", b"{}"), (2, b"A", b"{}")]))
    partitions, offsets = zip(
        *topic.read(spark).select("partition_no", "offset_no").collect()
    )
    assert sorted(offsets) == [1, 2, 3, 4]
    assert len(set(partitions)) == 1


def test_kafka_uri_parsing_and_options():
    topic = open_topic("kafka://one:9092,two:9092/readings", "latest")
    servers = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    assert topic == KafkaTopic("one:9092,two:9092", "readings", "latest")
    assert topic.write_options() == servers | {
        "topic": "readings",
        "kafka.acks": "all",
        "kafka.retries": "3",
    }
    assert topic.read_options(bounded=False) == servers | {
        "subscribe": "readings",
        "startingOffsets": "latest",
    }
    assert topic.read_options(bounded=True)["startingOffsets"] == "earliest"
    assert topic.range_options({"readings": {1: 5}}, {"readings": {0: 9, 1: 7}}) == {
        "startingOffsets": '{"readings": {"0": -2, "1": 5}}',
        "endingOffsets": '{"readings": {"0": 9, "1": 7}}',
    }
    with pytest.raises(ConfigurationError):
        open_topic("kafka://one:9092")


def test_kafka_records_are_converted_to_message_schema(spark):
    timestamp = datetime(2024, 3, 1)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    messages = from_kafka_records(
        make_df(spark, schema, [(b"k", b"v", "t", 2, 7, timestamp)])
    )
    assert messages.dtypes == make_df(spark, MESSAGE_SCHEMA, []).dtypes
    assert collect_rows(messages) == [(timestamp, "t", 2, 7, b"k", b"v")]


def test_work_folders_use_configured_shared_folder(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert spark.conf.get("spark.checkpoint.dir") in new_folder(spark, "trial")
    assert shared_folder(spark) == shared_folder(spark)


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(shared_folder(session)).is_dir()
    assert checkpoint_dirs == [None, shared_folder(session)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_warns_about_local_path_on_cluster(caplog):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "file:/mnt/work/run"
    )
    shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert "only if every machine has it mounted" in caplog.text
