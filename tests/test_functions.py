"""Test column expressions against known results and Python's parsers. All input is synthetic."""

import csv
import io
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airshed.functions.csv_cells import (
    all_cells_blank,
    cell_at,
    header_cells,
    split_cells,
)
from airshed.functions.geo import distance_km, site
from airshed.functions.numbers import exceedance_flag, number
from airshed.functions.row_keys import extract_sensor_id, extract_timestamp, row_key
from airshed.functions.text import INGEST_NULL_TOKENS, clean_text, decode_utf8
from airshed.functions.times import (
    batch_time,
    parse_timestamp,
    report_date,
    serving_time,
)
from tests.building import evaluate_expression

DAY = date(2024, 1, 5)
MIDNIGHT = datetime(2024, 1, 5)
AFTERNOON = datetime(2024, 1, 5, 13, 2, 3)

# Maps each input string to its expected (batch job, reports, serving load) parse results.
TIME_CASES = {
    "01/05/2024 01:02:03 pm": (AFTERNOON, DAY, AFTERNOON),
    "01/05/2024 12:00:00 AM": (MIDNIGHT, DAY, MIDNIGHT),
    "01/05/2024 13:02:03": (AFTERNOON, DAY, AFTERNOON),
    "\t2024-01-05T13:02:03\r\n": (AFTERNOON, DAY, AFTERNOON),
    "2024-01-05": (MIDNIGHT, DAY, MIDNIGHT),
    "1/5/2024 1:02:03 PM": (None, None, AFTERNOON),
    "2024-1-5 13:2:3": (None, None, AFTERNOON),
    "01/05/2024": (None, DAY, None),
    "01/05/2024 junk": (None, DAY, None),
    "01/05/2024 13:02:03 PM": (None, DAY, None),
    "01/05/2024 00:02:03 AM": (None, DAY, None),
    "2024-01-05T13:02:03.250": (AFTERNOON.replace(microsecond=250_000), None, None),
    "2024-01-05T23:02:03-06:00": (datetime(2024, 1, 6, 5, 2, 3), None, None),
    "2024": (datetime(2024, 1, 1), None, None),
    **dict.fromkeys(
        [
            "02/30/2024 01:00:00",
            "2023-02-29",
            "2024-01-05T24:00:00",
            "2024-01-05 23:59:60",
            "2024-01-05t13:02:03",
            "2024-01-05 13:02:03.5",
            "2024-001-05",
            "0000-01-05",
            "01/05/0000 13:02:03",
            "01/05/-024 13:02:03",
            "+1/05/2024 13:02:03",
            "01/05/2024junk",
            "2024-01",
            "1704459723",
            "now",
            "",
            None,
        ],
        (None, None, None),
    ),
}


def batches(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=100, max_size=200)


@pytest.mark.parametrize(
    ("at", "parse"), [(0, batch_time), (1, report_date), (2, serving_time)]
)
def test_parses_timestamp_formats(spark, at, parse):
    parsed = evaluate_expression(spark, parse(col("value")), list(TIME_CASES))
    assert dict(zip(TIME_CASES, parsed, strict=True)) == {
        t: r[at] for t, r in TIME_CASES.items()
    }


@given(batches(st.datetimes(min_value=datetime(1000, 1, 1))))
def test_timestamps_round_trip_in_supported_formats(spark, timestamps):
    formats = [
        "%m/%d/%Y %I:%M:%S %p",
        "%m/%d/%Y %H:%M:%S",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%T",
    ]
    texts = [ts.strftime(fmt) for ts in timestamps for fmt in formats]
    expected = [ts.replace(microsecond=0) for ts in timestamps for _ in formats]
    assert evaluate_expression(spark, parse_timestamp(col("value")), texts) == expected


def test_number_parses_only_finite_decimals(spark):
    valid = {
        "1e3": 1000.0,
        "-2": -2.0,
        "\t+7.5 ": 7.5,
        ".5": 0.5,
        "5.": 5.0,
        "007": 7.0,
    }
    invalid = [
        "1,5",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "1d",
        "1_000",
        "0x1p3",
        "١",
        ".",
        "",
        None,
    ]
    parsed = evaluate_expression(spark, number(col("value")), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_ingest_null_tokens_extend_defaults(spark):
    texts = ["None", " NULL ", "nan", "\tx", " ", "nullable", "\xa0"]
    default_result = evaluate_expression(spark, clean_text(col("value")), texts)
    ingest_result = evaluate_expression(
        spark, clean_text(col("value"), INGEST_NULL_TOKENS), texts
    )
    assert default_result == ["None", None, "nan", "x", None, "nullable", "\xa0"]
    assert ingest_result == [None, None, None, "x", None, "nullable", "\xa0"]


def test_exceedance_flag_requires_value_strictly_above_limit(spark):
    flags = evaluate_expression(
        spark, exceedance_flag(col("value")), [35.0, 35.01, None], "double"
    )
    assert flags == [0, 1, 0]


@given(batches(st.lists(st.text('ab ,"é', max_size=5), min_size=2, max_size=6)))
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(
            spark, header_cells(col("value")), buffer.getvalue().splitlines()
        )
        == records
    )


def test_cell_lookup_handles_short_padded_and_very_long_lines(spark):
    long_cell = 'so "long", ' * 20_000
    lines = [
        "a",
        'a, "b,c" ,d',
        'a,5" pipe,c',
        'a,"' + long_cell.replace('"', '""') + '"',
    ]
    second_cells = evaluate_expression(
        spark, cell_at(split_cells(col("value")), 1), lines
    )
    assert second_cells == [None, "b,c", '5" pipe', long_cell]


def test_detects_blank_lines(spark):
    cases = {
        "": True,
        ", ,\t": True,
        '""," "': True,
        '","': False,
        '""""': False,
        ",,x": False,
    }
    assert evaluate_expression(
        spark, all_cells_blank(col("value")), list(cases)
    ) == list(cases.values())


@given(
    batches(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"))
    )
)
def test_invalid_utf8_replacement_matches_python(spark, byte_lists):
    payloads = [bytes(values) for values in byte_lists]
    expected = [payload.decode(errors="replace") for payload in payloads]
    assert (
        evaluate_expression(spark, decode_utf8(col("value")), payloads, "binary")
        == expected
    )


def test_builds_and_parses_row_keys(spark):
    key = row_key(col("value"), lit("2024-01-05 13:02:03.9").cast("timestamp"))
    ids = ["D 1", " D/é1 ", "a-b_c", "null"]
    prefixes = ["D_1", "D_1", "a-b_c", None]
    assert evaluate_expression(spark, key, ids) == [
        prefix and f"{prefix}_20240105T130203" for prefix in prefixes
    ]
    assert evaluate_expression(spark, extract_sensor_id(key), ids) == prefixes
    assert evaluate_expression(spark, extract_timestamp(key), ids) == [
        prefix and AFTERNOON for prefix in prefixes
    ]


def test_distances_along_the_equator(spark):
    origin = site(lit(0.0), lit(179.5))
    target = site(lit(0.0), col("value"))
    distances = evaluate_expression(
        spark, distance_km(origin, target), [179.5, -179.5, -0.5], "double"
    )
    assert distances == pytest.approx([0, 111.194927, 20015.086796])
