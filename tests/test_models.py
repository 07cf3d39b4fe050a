"""Tests for models: held-out accuracy, data leakage, and behaviour without training data."""

import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from airshed.functions.times import parse_timestamp
from airshed.models.calibration import fit_humidity_response
from airshed.models.faults import rank_faults
from airshed.models.forecast import (
    forecast_exceedance_risk,
    compute_forecast_errors,
    forecast_next_hour,
)
from airshed.models.imputation import estimate_pm25
from airshed.models.profiles import cluster_profiles
from airshed.plans import learning, learning_sql
from airshed.sources.tables import read_table, table_path
from tests.building import make_event, lake
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, run_sql

HOUR = timedelta(hours=1)
PERTURBATION_START = "2024-03-12 02:00:00"


def assert_minimises_huber_loss(fit_df, humidity, pm25):
    [(pair_count, intercept, slope)] = collect_rows(fit_df)
    clipped_residuals = np.clip(pm25 - intercept - slope * (humidity - 50), -5, 5)
    assert pair_count == len(pm25)
    assert [
        clipped_residuals.mean(),
        (clipped_residuals * (humidity - 50)).mean(),
    ] == pytest.approx([0, 0], abs=1e-7)


def perturbed_events(spark, data_dir):
    """Return lake events with PM2.5 scaled up, starting shortly after the training cut-off."""
    should_perturb = parse_timestamp(col("event_time")) >= PERTURBATION_START
    events_df = read_table(spark, data_dir, "lake_events").repartition(3)
    return events_df.withColumn(
        "pm25", col("pm25") * when(should_perturb, 9).otherwise(1)
    )


def test_humidity_fit_minimises_huber_loss_on_sample_lake(spark, medium_dir):
    table = pq.read_table(
        table_path(medium_dir, "lake_events"), columns=["humidity", "pm25"]
    )
    pairs = table.to_pandas().to_numpy()
    humidity, pm25 = pairs[np.isfinite(pairs).all(axis=1)].T
    fit_df = learning.robust_humidity_response(spark, medium_dir)
    assert_minimises_huber_loss(fit_df, humidity, pm25)


def test_humidity_fit_converges_when_most_readings_are_outliers(spark):
    rng = np.random.default_rng(7)
    humidity = rng.uniform(0, 100, 41)
    pm25 = 900 + 3 * humidity + 200 * rng.standard_cauchy(41)
    pm25[0] = 3.4e38
    events = [
        make_event("A", None, y, humidity=x)
        for x, y in zip(humidity, pm25, strict=True)
    ]
    assert_minimises_huber_loss(
        fit_humidity_response(lake(spark, events)), humidity, pm25
    )


def test_humidity_fit_returns_zero_slope_with_extreme_humidity(spark):
    events = [make_event("A", None, 10.0 + n, humidity=40.0 + n) for n in range(5)]
    fit_df = fit_humidity_response(
        lake(spark, [*events, make_event("A", None, 11.0, humidity=1e300)])
    )
    assert collect_rows(fit_df) == [(6, pytest.approx(12), pytest.approx(0))]


def test_humidity_fit_requires_two_distinct_humidity_values(spark):
    events = [
        make_event("A", None, pm25, humidity=40.0) for pm25 in (1.0, 90.0, math.nan)
    ]
    assert collect_rows(fit_humidity_response(lake(spark, events))) == [(2, None, None)]


@pytest.fixture(scope="module")
def forecasts(spark, medium_dir):
    return learning.forecast_next_hour_pm25(spark, medium_dir)


class TestForecast:
    def test_covers_every_hour_with_previous_hour_data(self, forecasts, medium_dir):
        hours_df = forecasts.drop("predicted_pm25")
        assert_matches_sql(hours_df, learning_sql.HOURS_TO_FORECAST, medium_dir)

    def test_outperforms_persistence_baseline(self, forecasts):
        errors = compute_forecast_errors(forecasts).first()
        assert errors.forecast_error < 0.95 * errors.previous_hour_error

    def test_does_not_leak_future_data(self, spark, forecasts, medium_dir):
        perturbed_df = forecast_next_hour(
            perturbed_events(spark, medium_dir), learning.TEST_FROM
        )
        expected_df, actual_df = (
            df.where(col("hour_start") <= PERTURBATION_START).drop("actual_pm25")
            for df in (forecasts, perturbed_df)
        )
        assert_same_rows(actual_df, collect_rows(expected_df))

    def test_falls_back_to_previous_hour_without_training_data(self, spark):
        start = datetime(2024, 4, 1)
        events_df = lake(
            spark, [make_event("A", start, -1.1), make_event("A", start + HOUR, 7.0)]
        )
        forecasts_df = forecast_next_hour(events_df, learning.TEST_FROM)
        assert collect_rows(forecasts_df) == [("A", start + HOUR, 7.0, -1.1, -1.1)]


@pytest.fixture(scope="module")
def risks(spark, medium_dir):
    return learning.predict_exceedance_risk(spark, medium_dir)


class TestRisk:
    def test_covers_every_hour_with_an_outcome(self, risks, medium_dir):
        assert_matches_sql(
            risks.drop("risk"), learning_sql.EXCEEDANCE_OUTCOMES, medium_dir
        )

    def test_meets_auc_and_brier_score_thresholds(self, risks):
        exceeded, risk = np.array(collect_rows(risks.select("exceeded", "risk"))).T
        area_under_curve = np.mean(
            risk[exceeded == 1, None] > risk[None, exceeded == 0]
        )
        assert 0 <= risk.min() <= risk.max() <= 1
        assert area_under_curve >= 0.85
        assert np.mean((risk - exceeded) ** 2) <= 0.7 * exceeded.var()

    def test_does_not_leak_future_data(self, spark, risks, medium_dir):
        perturbed_df = forecast_exceedance_risk(
            perturbed_events(spark, medium_dir), learning.TEST_FROM
        )
        expected_df, actual_df = (
            df.where(col("hour_start") < PERTURBATION_START).drop("exceeded")
            for df in (risks, perturbed_df)
        )
        assert_same_rows(actual_df, collect_rows(expected_df))

    def test_falls_back_to_recent_hours_without_training_data(self, spark):
        start = datetime(2024, 4, 1)
        events_df = lake(
            spark,
            [make_event("A", start, 50.0), make_event("A", start + 3 * HOUR, 7.0)],
        )
        assert collect_rows(
            forecast_exceedance_risk(events_df, learning.TEST_FROM)
        ) == [("A", start, 0, 1.0)]


@pytest.fixture(scope="module")
def estimates(spark, medium_dir):
    return learning.estimate_missing_pm25(spark, medium_dir)


class TestImputation:
    def test_outperforms_median_baseline(self, estimates, medium_dir):
        eligible_rows = collect_rows(
            run_sql(learning_sql.ROWS_WITH_DUST_SIGNAL, medium_dir)
        )
        train_labels = {
            row_no: pm25
            for row_no, pm25 in eligible_rows
            if pm25 is not None and row_no % 5
        }
        rows = collect_rows(estimates)
        assert_same_rows(
            [row[:2] for row in rows],
            [r for r in eligible_rows if r[0] not in train_labels],
        )
        assert all(math.isfinite(estimate) for _, _, estimate in rows)

        _, actual, estimated = np.array([row for row in rows if row[1] is not None]).T
        median = np.median(list(train_labels.values()))
        assert (
            np.abs(estimated - actual).mean() <= 0.35 * np.abs(median - actual).mean()
        )

    def test_does_not_leak_test_labels(self, spark, estimates, medium_dir):
        label_col = "pm2_5concmassindividual_value"
        export_df = read_table(spark, medium_dir, "portal_rows").withColumn(
            label_col, when(col("row_no") % 5 == 0, "500").otherwise(col(label_col))
        )
        perturbed_df = estimate_pm25(export_df)
        assert_same_rows(
            perturbed_df.drop("actual_pm25"),
            collect_rows(estimates.drop("actual_pm25")),
        )


def test_clusters_explain_most_profile_variance(spark, medium_dir):
    sensors, counts, profiles = zip(
        *sorted(collect_rows(run_sql(learning_sql.NO2_SHAPES, medium_dir)))
    )
    actual = sorted(
        collect_rows(learning.cluster_daily_no2_profiles(spark, medium_dir))
    )
    assert [row[:2] for row in actual] == list(zip(sensors, counts, strict=True))

    profiles = np.array(profiles)
    clusters, distances = np.array([row[2:] for row in actual]).T
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert set(clusters) <= {0, 1, 2, 3}
    assert distances == pytest.approx(np.linalg.norm(profiles - centroids, axis=1))
    assert (distances**2).sum() <= 0.25 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_single_valid_profile_forms_its_own_cluster(spark):
    hours = [datetime(2024, 3, 1) + n * HOUR for n in range(24)]
    events = [make_event("whole", hour, no2=5.0) for hour in hours]
    events += [make_event("mornings", hour, no2=5.0) for hour in hours[:12]]
    events += [make_event("negative", hour, no2=-5.0) for hour in hours]
    assert collect_rows(cluster_profiles(lake(spark, events))) == [
        ("whole", 24, 0, 0.0)
    ]


def test_detects_injected_faults_without_flagging_real_pollution(spark):
    rng = np.random.default_rng(8)
    hours = np.arange(14 * 24)
    baseline_pm25 = 15 * np.exp(0.5 * np.sin(hours / 17))
    trend = np.linspace(1, 2.5, len(hours))

    def simulate_readings(noise: float = 0.1) -> np.ndarray:
        return baseline_pm25 * rng.lognormal(0, noise, len(hours))

    town_sensors = {f"sound {n}": simulate_readings() for n in range(40)} | {
        "by the motorway": 3 * simulate_readings(),
        "drift": trend * simulate_readings(),
        "stuck": np.where((hours > 100) & (hours < 160), 12.0, simulate_readings()),
        "erratic": simulate_readings(noise=0.8),
        "impossible_values": np.where(
            hours % 4 == 0, -simulate_readings(), simulate_readings()
        ),
    }
    polluted_village_sensors = {
        f"village {n}": trend * simulate_readings() for n in range(3)
    }
    events = [
        make_event(
            sensor_id,
            datetime(2024, 3, 1) + n * HOUR,
            pm25,
            latitude=base_lat + index / 1e4,
            longitude=9.0,
        )
        for base_lat, sensors in (
            (45.0, town_sensors),
            (46.0, polluted_village_sensors),
        )
        for index, (sensor_id, series) in enumerate(sensors.items())
        for n, pm25 in enumerate(series)
    ] + [make_event("newcomer", datetime(2024, 3, 1), 999.0)]

    ranking = rank_faults(lake(spark, events)).orderBy("rank_no").collect()
    assert [row.rank_no for row in ranking] == list(range(1, 50))
    assert all(row.likely_fault == row.sensor_id for row in ranking[:4])
    assert all(row.likely_fault == "none" for row in ranking[4:])


def test_flags_few_sensors_as_faulty_in_sample_lake(spark, medium_dir):
    ranking = (
        learning.detect_faulty_sensors(spark, medium_dir).orderBy("rank_no").collect()
    )
    scores = [row.fault_score for row in ranking]
    assert scores == sorted(scores, reverse=True)
    assert 0 < sum(row.likely_fault != "none" for row in ranking) < len(ranking) / 4
