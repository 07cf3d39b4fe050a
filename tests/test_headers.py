"""Test column name normalisation and header binding for exports."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from airshed.errors import MissingColumnError
from airshed.operators.headers import (
    ALL_RULES,
    BATCH_RULES,
    INGEST_RULES,
    SERVING_RULES,
    bind_columns,
    bind_headers,
    normalise_columns,
    to_unique_names,
)
from tests.building import evaluate_expression, make_df


def positions(spark, headers, rules):
    headers_df = make_df(spark, "file_id int, header array<string>", enumerate(headers))
    return [
        row.positions
        for row in bind_headers(headers_df, rules).orderBy("file_id").collect()
    ]


def test_column_names_are_deduplicated_left_to_right(spark):
    header = ["PM2.5 Value", "pm2.5-value", "%%", "", "x_2", "x", "X", "x_3"]
    expected = [
        "pm2_5_value",
        "pm2_5_value_2",
        "column",
        "column_2",
        "x_2",
        "x",
        "x_3",
        "x_3_2",
    ]
    assert evaluate_expression(
        spark, to_unique_names(col("value")), [header], "array<string>"
    ) == [expected]
    df = spark.range(1).select(*[lit(1).alias(name) for name in header])
    assert normalise_columns(df).columns == expected


@pytest.mark.parametrize(
    ("rules", "expected"),
    [(INGEST_RULES, (1, 3, 4)), (SERVING_RULES, (0, 3, 5)), (BATCH_RULES, (0, 2, 4))],
)
def test_column_match_precedence_differs_by_job(spark, rules, expected):
    [mapping] = positions(
        spark, [["time", "timestamp", "NO2", "no2", "my pm25", "My PM25"]], rules
    )
    assert (mapping["time"], mapping["no2"], mapping["pm25"]) == expected


def test_exact_only_disables_partial_matching(spark):
    headers = [["relative_humidity"]]
    assert positions(spark, headers, BATCH_RULES)[0]["latitude"] == 0
    assert (
        positions(spark, headers, replace(BATCH_RULES, exact_only=True))[0]["latitude"]
        is None
    )


@pytest.mark.parametrize("rules", [*ALL_RULES, replace(BATCH_RULES, exact_only=True)])
def test_bind_headers_matches_bind_columns(spark, rules):
    rng = random.Random(2)
    names = [alias for aliases in BATCH_RULES.spellings.values() for alias in aliases]
    names += [f"My {name.upper()}!" for name in names]
    headers = [rng.choices(names, k=12) for _ in range(200)]
    expected = [bind_columns(header, replace(rules, required=())) for header in headers]
    assert positions(spark, headers, rules) == expected


def test_error_lists_missing_required_fields():
    with pytest.raises(MissingColumnError, match="sensor, no2"):
        bind_columns(["time", "pm25"], BATCH_RULES)
