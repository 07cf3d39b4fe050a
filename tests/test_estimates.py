"""Test sketch- and sample-based estimates against exact results."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from airshed.analytics.estimates import estimate_active_sensors
from airshed.plans import analysis, analysis_sql, ingestion
from airshed.sources.tables import read_table, table_path
from tests.comparing import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def daily_values(medium_dir) -> dict:
    daily_rows = collect_rows(run_sql(analysis_sql.DAILY_PM25_VALUES, medium_dir))
    return {day: np.array(values) for day, values in daily_rows}


def collect_by_key(result) -> dict:
    return {key: values for key, *values in collect_rows(result)}


def test_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact = collect_by_key(run_sql(analysis_sql.EXACT_ACTIVE_SENSORS, medium_dir))
    estimated = collect_by_key(analysis.approx_active_sensors(spark, medium_dir))
    assert estimated.keys() == exact.keys()
    for period, (event_count, *distinct) in exact.items():
        assert estimated[period] == [
            event_count,
            *[pytest.approx(n, rel=0.05, abs=2) for n in distinct],
        ]


def test_duplicate_rows_do_not_change_distinct_counts(spark, data_root):
    events = read_table(spark, str(data_root / "sf0.1"), "lake_events")
    expected = estimate_active_sensors(events.coalesce(1)).drop("event_count")
    actual = estimate_active_sensors(events.union(events).repartition(5)).drop(
        "event_count"
    )
    assert_same_rows(actual, collect_rows(expected))


def test_quantile_rank_error_is_within_one_percent(spark, medium_dir, daily_values):
    daily_stats = collect_by_key(
        analysis.approx_daily_pm25_quantiles(spark, medium_dir)
    )
    assert daily_stats.keys() == daily_values.keys()
    for day, (count, *estimates) in daily_stats.items():
        values = daily_values[day]
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.98), estimates, strict=True):
            assert np.mean(values <= estimate) >= quantile - 0.01
            assert np.mean(values < estimate) <= quantile + 0.01


def test_sample_means_are_within_four_standard_errors(spark, medium_dir, daily_values):
    daily_stats = collect_by_key(analysis.sampled_daily_pm25(spark, medium_dir))
    assert daily_stats.keys() == daily_values.keys()
    for day, (count, sample_size, mean) in daily_stats.items():
        values = daily_values[day]
        assert (count, sample_size) == (len(values), min(500, len(values)))
        tolerance = (
            1e-9 if sample_size == count else 4 * values.std() / math.sqrt(sample_size)
        )
        assert mean == pytest.approx(values.mean(), abs=tolerance)


def test_export_samples_are_uniform_and_preserve_values(spark, medium_dir):
    export_rows = collect_rows(pq.read_table(table_path(medium_dir, "portal_rows")))
    eligible = {
        row[:3] for row in export_rows if any(cell and cell.strip() for cell in row[1:])
    }
    sampled = collect_rows(ingestion.sample_export_rows(spark, medium_dir))
    large, small = (
        [row[1:] for row in sampled if row[0] == size] for size in (100_000, 200)
    )

    assert sorted(large) == sorted(eligible)
    assert len(small) == len(set(small) & eligible) == 200
    row_numbers = np.array(sorted(row[0] for row in eligible))
    sample_cdf = (
        np.searchsorted(sorted(row[0] for row in small), row_numbers, side="right")
        / 200
    )
    population_cdf = np.arange(1, len(row_numbers) + 1) / len(row_numbers)
    assert np.abs(sample_cdf - population_cdf).max() <= 2 / math.sqrt(200)
