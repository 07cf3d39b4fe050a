"""Tests comparing skew-resistant operators with brute-force results on inputs with a hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, floor, least, lit, log10, repeat

from airshed.analytics.air_index import compute_nowcast, with_aqi
from airshed.analytics.health import find_spikes
from airshed.operators.components import connected_components
from airshed.operators.frames import BROADCAST_LIMIT_SETTING, checkpoint_and_check_size
from airshed.operators.percentiles import exact_percentiles, value_counts
from airshed.operators.proximity import nearest_neighbours, build_neighbourhoods
from airshed.operators.ranking import with_row_number, with_running_totals
from airshed.operators.runs import _chunk_no, find_runs
from airshed.operators.sampling import exact_sample
from airshed.plans.quality_sql import PM25_SPIKES
from airshed.sources.tables import read_table
from tests.building import make_event, make_df, lake
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


def test_hot_timestamp_is_split_into_contiguous_chunks(spark, monkeypatch):
    monkeypatch.setattr("airshed.operators.runs._LEAST_CHUNK_ROWS", 10)
    df = spark.range(20_000).selectExpr(
        "'busy' AS key", "timestamp'2024' AS time", "id AS seq"
    )
    chunk_col = _chunk_no(df, ["key"], ["time", "seq"])
    chunk_ids = [chunk_id for (chunk_id,) in collect_rows(df.select(chunk_col))]
    assert chunk_ids == sorted(chunk_ids)
    assert max(len(list(group)) for _, group in groupby(chunk_ids)) < 2000


@pytest.mark.parametrize("chunk_rows", [10**9, 40, 2])
def test_runs_are_independent_of_chunk_boundaries(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr("airshed.operators.runs._LEAST_CHUNK_ROWS", chunk_rows)
    rng = random.Random(3)
    rows, level = [], 0
    for seq in range(1500):
        level += rng.random() < (0.003 if seq < 1000 else 0.4)
        rows.append(
            ("busy" if seq % 5 else rng.choice("abc"), seq // 70, seq, level % 2)
        )

    expected = []
    for key, series in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(series, lambda row: row[3])]
        for run_no, run in enumerate(runs, 1):
            next_start = runs[run_no][0][1] if run_no < len(runs) else None
            _, times, seqs, _ = zip(*run, strict=True)
            metrics = (len(run), len(set(times)), next_start, sum(seqs))
            expected.append((key, run_no, seqs[0], seqs[-1], *metrics))

    rng.shuffle(rows)
    runs_df = find_runs(
        make_df(spark, "key string, time int, seq int, level int", rows),
        ["key"],
        ["time", "seq"],
        lambda previous, row: previous["level"] == row["level"],
        totals={"seq_sum": (F.sum, "seq")},
        keep=col("row_count") >= 3,
    )
    metrics = ["row_count", "time_count", "next_start", "seq_sum"]
    assert_same_rows(
        runs_df.select("key", "run_no", "first.seq", "last.seq", *metrics),
        [run for run in expected if run[4] >= 3],
    )


def test_percentiles_are_exact_over_ties_signs_and_magnitudes(spark):
    rng = random.Random(4)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(1000)
        ],
        "narrow": [35 + rng.random() * 1e-9 for _ in range(777)],
        "ties": [float(rng.randrange(3)) for _ in range(100)],
        "single": [-0.0],
    }
    percentiles = {f"p{percentile}": percentile for percentile in (1, 50, 98, 100)}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts_df = value_counts(
        make_df(spark, "key string, value double", rows), ["key"], "value"
    )
    assert set(
        collect_rows(exact_percentiles(counts_df, ["key"], "value", percentiles))
    ) == {
        (
            key,
            len(v),
            *[sorted(v)[math.ceil(p * len(v) / 100) - 1] for p in percentiles.values()],
        )
        for key, v in groups.items()
    }


def test_spikes_match_sql_with_low_skew_threshold(spark, awkward_dir):
    spikes_df = find_spikes(
        read_table(spark, awkward_dir, "lake_events"), crowded_above=30
    )
    assert_matches_sql(spikes_df, PM25_SPIKES, awkward_dir)


def test_stratified_sample_has_exact_size_regardless_of_partitioning(spark):
    df = spark.range(5000).withColumn("stratum", least(floor(log10("id")), lit(3)))
    df = df.filter("id > 0")

    def draw_sample(num_partitions: int, seed: int) -> set:
        return set(
            collect_rows(
                exact_sample(
                    df.repartition(num_partitions), "id", 50, seed, ["stratum"]
                )
            )
        )

    sample = draw_sample(num_partitions=1, seed=1)
    assert Counter(stratum for stratum, _ in sample) == {0: 9, 1: 50, 2: 50, 3: 50}
    assert draw_sample(num_partitions=7, seed=1) == sample
    assert draw_sample(num_partitions=1, seed=2) != sample


@pytest.mark.parametrize("size", [0, -1])
def test_sample_size_must_be_positive(spark, size):
    with pytest.raises(ValueError, match="positive"):
        exact_sample(spark.range(3), "id", size, seed=1)


def test_global_row_numbers_span_partitions(spark, use_settings):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_row_number(
        spark.range(300).repartition(5), [desc("id")], "place"
    )
    assert_same_rows(numbered_df, [(300 - value, value) for value in range(300)])


def test_grouped_row_numbers_and_running_totals_span_partitions(spark, use_settings):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).repartition(5).withColumn("is_hot", col("id") >= 20)
    numbered_df = with_row_number(df, ["id"], "place", keys=["is_hot"]).drop("is_hot")
    assert_same_rows(
        numbered_df, [(n + 1 if n < 20 else n - 19, n) for n in range(300)]
    )
    totals_df = with_running_totals(df, ["id"], total=col("id")).drop("is_hot")
    assert_same_rows(totals_df, [(n, n * (n + 1) // 2) for n in range(300)])


def test_connected_components_of_long_chain_and_disjoint_subgraphs(spark):
    edges = [(n, n + 1) for n in range(300)] + [
        (1001, 1000),
        (1000, 1001),
        (2000, 2000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(301)),
        {1000, 1001},
    ]


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    """Return coordinates for town-wide, densely clustered, co-located and near-polar sensors."""
    rng = random.Random(5)

    def generate_locations(
        prefix: str, count: int, centre: tuple, spread: tuple
    ) -> dict:
        ranges = [
            (midpoint - delta, midpoint + delta)
            for midpoint, delta in zip(centre, spread, strict=True)
        ]
        return {
            f"{prefix}{n}": tuple(rng.uniform(*r) for r in ranges) for n in range(count)
        }

    return (
        generate_locations("town", 150, (48.0, 11.0), (0.08, 0.08))
        | generate_locations("roof", 200, (48.0, 11.0), (0.0002, 0.0002))
        | generate_locations("mast", 20, (48.01, 11.0), (0, 0))
        | generate_locations("pole", 30, (-89.95, 0.0), (0.05, 180))
    )


def make_sensors_df(spark, locations):
    schema = "sensor_id string, site struct<latitude: double, longitude: double>"
    return make_df(spark, schema, locations.items())


def great_circle_km(origin, destination) -> float:
    def to_unit_vector(coords):
        lat, lon = map(math.radians, coords)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2)
    )


def test_nearest_neighbours_match_brute_force(spark, places):
    expected = []
    for sensor, origin in places.items():
        distances = {
            other: great_circle_km(origin, coords) for other, coords in places.items()
        }
        neighbours = sorted(
            (round(km, 6), other)
            for other, km in distances.items()
            if km <= 10 and other != sensor
        )
        expected += [
            (sensor, rank, other, distances[other])
            for rank, (_, other) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(
        nearest_neighbours(make_sensors_df(spark, places), 5, 10.0), expected
    )


def test_neighbourhoods_cover_each_pair_once_without_expanding_dense_clusters(
    spark, places
):
    site_patches_df, members_df = build_neighbourhoods(
        make_sensors_df(spark, places), 2.0
    )
    pairs_df = site_patches_df.join(
        members_df.withColumnRenamed("site", "other"), "patch"
    )
    sites = set(places.values())
    expected = [(*a, *b) for a in sites for b in sites if great_circle_km(a, b) <= 2]
    assert sorted(collect_rows(pairs_df.select("site.*", "other.*"))) == sorted(
        expected
    )
    assert site_patches_df.count() < len(expected) / 10


def test_aqi_at_category_breakpoints(spark):
    expected = [
        (-3.0, 0, "good"),
        (9.09, 50, "good"),
        (9.1, 51, "moderate"),
        (35.49, 100, "moderate"),
        (35.9, 102, "unhealthy_for_sensitive_groups"),
        (125.4, 200, "unhealthy"),
        (125.5, 201, "very_unhealthy"),
        (325.4, 500, "hazardous"),
        (None, None, None),
    ]
    pm25_df = make_df(spark, "pm25 double", [row[:1] for row in expected])
    assert_same_rows(with_aqi(pm25_df, "pm25"), expected)


def test_nowcast_weights_hours_by_age_and_requires_recent_data(spark):
    start = datetime(2024, 3, 1)
    hour = timedelta(hours=1)
    pm25_by_hour = {0: 10.0, 2: 8.0, 5: 80.0}
    events_df = lake(
        spark,
        [make_event("A", start + n * hour, pm25) for n, pm25 in pm25_by_hour.items()],
    )
    expected_pm25 = (8 + 0.8**2 * 10) / (1 + 0.8**2)
    assert_same_rows(
        compute_nowcast(events_df), [("A", start + 2 * hour, expected_pm25, 48, "good")]
    )


def test_only_dataframes_within_size_limit_are_broadcastable(spark, use_settings):
    use_settings({BROADCAST_LIMIT_SETTING: "10000"})
    assert checkpoint_and_check_size(spark.range(100))[1]
    assert not checkpoint_and_check_size(spark.range(1000))[1]
    assert not checkpoint_and_check_size(
        spark.range(1).select(array(repeat(lit("x"), 20_000)).alias("a"))
    )[1]
