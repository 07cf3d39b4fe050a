"""Tests for analytics and lookups on small datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from airshed.analytics import maps, quality, series
from airshed.errors import RowCountMismatchError
from airshed.jobs.screening import screen_lake
from airshed.operators import lookups
from airshed.operators.serving import audit_cells, reconcile
from airshed.schema import MESSAGE_SCHEMA, SERVING_SCHEMA
from airshed.sources.files import replacing
from airshed.sources.tables import TABLE_SCHEMAS
from tests.building import make_event, make_df, lake, make_message
from tests.comparing import assert_same_rows, collect_rows

REFERENCE_POSITION = {"latitude": 41.005, "longitude": -87.005}


def at(hours: float) -> datetime:
    return datetime(2024, 1, 5) + timedelta(hours=hours)


def key(sensor: str, hours: float) -> str:
    return f"{sensor}_{at(hours):%Y%m%dT%H%M%S}"


def make_serving_store_df(spark, rows):
    records = [
        {"row_key": key(s, hours), "m": {"pm25": pm25}} for s, hours, pm25 in rows
    ]
    return make_df(spark, SERVING_SCHEMA, records)


def make_requests_df(spark, rows):
    return make_df(
        spark, TABLE_SCHEMAS["serving_requests"], [(n, *r) for n, r in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def store(spark):
    rows = [("D_1", -9000, "old"), ("D_1", 0, "a"), ("D_1", 24, "b"), ("D_1", 48, None)]
    return make_serving_store_df(
        spark, [*rows, ("D", 1, "shorter id"), ("D_1_2", 1, "longer id")]
    )


def test_range_scan_includes_start_and_excludes_end(spark, store):
    just_after = at(0) + timedelta(microseconds=1)
    requests = [
        (" D/1 ", at(0), at(48)),
        ("D 1", just_after, at(48) + timedelta(microseconds=1)),
        ("D", datetime(1900, 1, 1), datetime(9000, 1, 1)),
        ("D_1", at(48), at(0)),
        ("D_1", at(49), at(99)),
        ("d_1", at(0), at(48)),
        (None, at(0), at(48)),
        ("D_1", None, at(48)),
    ]
    result = lookups.range_scans(make_requests_df(spark, requests), store).select(
        "request_id", "pm25"
    )
    assert_same_rows(
        result, [(0, "a"), (0, "b"), (1, "b"), (1, None), (2, "shorter id")]
    )


def test_as_of_lookup_has_unbounded_lookback_and_no_lookahead(spark, store):
    hours = [-9001, -0.001, 0, 23.999, 5000]
    requests = [
        *[("D 1", at(h), None) for h in hours],
        ("E", at(0), None),
        ("D", None, None),
    ]
    result = lookups.as_of_lookups(make_requests_df(spark, requests), store).orderBy(
        "request_id"
    )
    matched_keys = [row.reading_ts and row.row_key for row in result.collect()]
    assert matched_keys == [
        None,
        *[key("D_1", h) for h in (-9000, 0, 0, 48)],
        None,
        None,
    ]


def test_trailing_24h_window_excludes_start_and_includes_end(spark):
    readings = [(0, 10.0), (12, 20.0), (24, 30.0), (24, 40.0), (24, None), (60, -5.0)]
    means = series.compute_trailing_means(
        lake(spark, [make_event("A", at(h), pm25) for h, pm25 in readings])
    )
    assert_same_rows(
        means.select("event_seq", "reading_count", "avg_pm25"),
        [(1, 1, 10.0), (2, 2, 15.0), (3, 3, 30.0), (4, 3, 30.0), (6, 1, -5.0)],
    )


def test_gaps_of_up_to_six_hours_are_interpolated(spark):
    readings = [(0, 0.0), (0.5, 2.0), (7, 8.0), (15, 5.0)]
    hourly_df = series.interpolate_hourly_gaps(
        lake(spark, [make_event("A", at(h), pm25) for h, pm25 in readings])
    )
    gap_filled_rows = [("A", at(h), 1.0 + h, 0 < h < 7) for h in range(8)]
    assert_same_rows(hourly_df, [*gap_filled_rows, ("A", at(15), 5.0, False)])


def test_neighbour_agreement_includes_duplicates_and_excludes_incomplete_rows(spark):
    nearby = REFERENCE_POSITION | {"latitude": 41.02}
    remote = REFERENCE_POSITION | {"latitude": 42.0}
    colocated = [
        ("A", 0, 2.0),
        ("A", 0, 8.0),
        ("B", 0, -4.0),
        ("A", 1, 1.0),
        ("B", 1, None),
    ]
    colocated += [
        ("B", 2, 7.0),
        (None, 0, 99.0),
        (None, 1, 99.0),
        ("A", 2, float("nan")),
    ]
    events = lake(
        spark,
        [
            *[
                make_event(sensor, at(hour), pm25, **REFERENCE_POSITION)
                for sensor, hour, pm25 in colocated
            ],
            *[
                make_event("C", timestamp, 10.0, **nearby)
                for timestamp in (at(0), at(2), at(3), None)
            ],
            make_event("remote", at(0), 99.0, **remote),
            make_event("nowhere", at(0), 99.0),
        ],
    )
    assert_same_rows(
        maps.compute_neighbour_agreement(events.union(events.filter("event_seq = 1"))),
        [("A", 1, 4.0, 3.0, 1.0), ("B", 2, 1.5, 8.5, 7.0), ("C", 2, 10.0, 3.5, 6.5)],
    )
    assert maps.compute_neighbour_agreement(lake(spark, [])).isEmpty()


def test_trend_is_robust_to_outlier_day(spark):
    day_specs = {
        0: (1.0, 12),
        1: (2.0, 12),
        2: (90.0, 24),
        3: (500.0, 11),
        4: (5.0, 12),
        5: (5.0, 12),
    }
    events = [
        make_event("A", at(24 * d + h), v)
        for d, (v, n) in day_specs.items()
        for h in range(n)
    ]
    single_day_events = [make_event("B", at(hour), 1.0) for hour in range(24)]
    # The ten pairwise slopes are -42.5, -28.3, 0, 0.75, 0.8, 1, 1, 1, 44.5 and 88.
    assert_same_rows(
        series.compute_trends(lake(spark, events + single_day_events)),
        [("A", 5, 7, 2, 0.9)],
    )


def test_screening_rules_apply_sequentially_to_remaining_rows(spark, tmp_path):
    flatline = [(h, 7.0) for h in (-3, -2, -1, 0, 1, 2)] + [(0.5, -1.0)]
    baseline = [(3 + h, 10.0 + h % 3) for h in range(12)]
    readings = [(1, 50.0), *flatline, *baseline, (20, 19.5)]
    events = lake(
        spark,
        [
            make_event("A", "junk"),
            *[make_event("A", at(h), pm25) for h, pm25 in readings],
        ],
    )
    report, row_counts = screen_lake(events, str(tmp_path))
    assert row_counts == {"readings": 12, "quarantine": 10}
    assert_same_rows(
        report,
        [
            (date(2024, 1, 4), 0, 0, 3, 0, 0, 7.0, None),
            (date(2024, 1, 5), 1, 1, 3, 1, 12, (50 + 21 - 1 + 132 + 19.5) / 18, 11.0),
        ],
    )


@pytest.mark.parametrize("rows_per_draw", [10_000, 1])
def test_null_sensor_ids_and_exact_duplicates_do_not_supersede_rows(
    spark, tmp_path, monkeypatch, rows_per_draw
):
    monkeypatch.setattr("airshed.jobs.screening._ROWS_PER_DRAW", rows_per_draw)
    monkeypatch.setattr("airshed.operators.runs._LEAST_CHUNK_ROWS", rows_per_draw)
    conflicting = [
        make_event(sensor, at(0), pm25) for sensor in ("A", None) for pm25 in (1.0, 3.0)
    ]
    flatline = [make_event("B", at(hour), 2.0) for hour in range(6)]
    events = lake(
        spark, [*conflicting, *flatline, make_event(None, None), make_event("A", at(1))]
    )
    report, row_counts = screen_lake(
        events.union(events.filter("event_seq <= 2")), str(tmp_path)
    )
    assert row_counts == {"readings": 4, "quarantine": 10}
    assert_same_rows(report, [(date(2024, 1, 5), 2, 1, 6, 0, 4, 2.0, 2.5)])


def test_screening_empty_lake_produces_empty_output(spark, tmp_path):
    report, row_counts = screen_lake(lake(spark, []), str(tmp_path))
    assert (collect_rows(report), row_counts) == ([], {"readings": 0, "quarantine": 0})


def test_screening_raises_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "airshed.jobs.screening.replacing",
        lambda df, folder: replacing(df.limit(1), folder),
    )
    with pytest.raises(RowCountMismatchError, match="read 3 rows"):
        screen_lake(
            lake(spark, [make_event("A", at(h), 1.0) for h in range(3)]), str(tmp_path)
        )
    assert not (tmp_path / "daily_report").exists()


def test_offset_audit_distinguishes_gaps_redeliveries_and_resends(spark):
    payloads = [(3, b"a"), (3, b"a"), (4, b"a"), (7, b""), (8, b""), (130, None)]
    messages_df = make_df(
        spark, MESSAGE_SCHEMA, [make_message(n, at(0), value) for n, value in payloads]
    )
    assert collect_rows(quality.audit_offsets(messages_df)) == [
        ("trial", 0, 6, 5, 3, 130, 123, 2, 1)
    ]


def test_reconciliation_compares_latest_lake_values_numerically(spark):
    events = [
        make_event("A", at(0), 9.0),
        make_event("A", at(0), 1.5),
        make_event("A", at(1), 2.0),
    ]
    serving_df = make_serving_store_df(
        spark, [("A", 0, "1.50"), ("A", 1, "junk"), ("C", 0, "4")]
    )
    mismatches = reconcile(
        lake(spark, [*events, make_event("B", at(0), 3.0)]), serving_df
    )
    assert_same_rows(
        mismatches.select("row_key", "status", "lake_pm25", "stored_pm25"),
        [
            (key("A", 1), "differs", 2.0, None),
            (key("B", 0), "not_loaded", 3.0, None),
            (key("C", 0), "not_in_lake", None, 4.0),
        ],
    )


def test_cell_audit_counts_malformed_values_missing_cells_and_date_mismatches(spark):
    valid_row = {
        "row_key": key("A", 3),
        "m": {"pm25": "1", "no2": ""},
        "l": {"latitude": "41", "longitude": "-87"},
        "t": {"event_date": "2024-01-05", "event_hour": "03"},
    }
    malformed_row = valid_row | {"row_key": key("B", 3), "m": {"pm25": "12,5"}}
    mismatched_row = valid_row | {"row_key": key("A", 4), "l": None}
    audit = audit_cells(
        make_df(spark, SERVING_SCHEMA, [valid_row, malformed_row, mismatched_row])
    )
    assert collect_rows(audit) == [(date(2024, 1, 5), 3, 1, 1, 1, 1)]


def test_neighbour_average_keeps_precision_with_extreme_value(spark):
    remote = {"latitude": 42.0, "longitude": -87.0}
    readings = [
        ("wild", 3.4e38, REFERENCE_POSITION),
        ("B", 10.0, REFERENCE_POSITION),
        ("C", 20.0, REFERENCE_POSITION),
        ("far", 5.0, remote),
    ]
    events = [
        make_event(sensor, at(0), pm25, **position)
        for sensor, pm25, position in readings
    ]
    events += [
        make_event("B", at(1), 1.0, **REFERENCE_POSITION),
        make_event("wild", at(1), 1.0, **REFERENCE_POSITION),
    ]
    agreement = maps.compute_neighbour_agreement(lake(spark, events))
    assert_same_rows(
        agreement.select("sensor_id", "shared_hours", "neighbour_avg_pm25"),
        [("wild", 2, 8.0), ("B", 2, 3.4e38 / 4), ("C", 1, 3.4e38 / 2)],
    )


def test_surface_weights_sensors_by_inverse_squared_distance(spark):
    north = REFERENCE_POSITION | {"latitude": 41.02}
    events = lake(
        spark,
        [
            make_event("A", None, 10.0, **REFERENCE_POSITION),
            make_event("B", None, 60.0, **north),
        ],
    )
    surface = maps.interpolate_surface(events).filter(
        "cell_lon = -8701 AND cell_lat <> 4100"
    )
    # Cell 4101's centre is twice as far from A as from B; cell 4102's is outside A's radius.
    assert_same_rows(
        surface.drop("cell_lon"),
        [(4099, 1, 10.0), (4101, 2, 50.0), (4102, 1, 60.0), (4103, 1, 60.0)],
    )


def test_sensor_id_variants_map_to_most_frequent_spelling(spark):
    events = lake(
        spark, [make_event(sensor, None) for sensor in ["Ab", "Ab", "AB", "ab\t", "C"]]
    )
    variants = quality.find_sensor_id_variants(events).select(
        "sensor_id", "usual_id", "usual_event_count"
    )
    assert_same_rows(variants, [("AB", "Ab", 2), ("ab\t", "Ab", 2)])


def test_each_pipeline_resolves_columns_with_its_own_aliases(spark):
    schema = "row_no int, time string, timestamp string, sensor_id string, pm25 string, no2 string"
    export = make_df(spark, schema, [(1, "2024-01-05", "2024-01-06", "A", "10", None)])
    assert_same_rows(
        quality.compare_pipelines(export),
        [(date(2024, 1, 5), 0, None, 1, 10.0), (date(2024, 1, 6), 1, 10.0, 0, None)],
    )
