"""Build serving table rows keyed by sensor and second, and validate the loaded data."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    max_by,
    struct,
    to_date,
    when,
    xxhash64,
)

from airshed.functions.numbers import finite_or_null, number
from airshed.functions.row_keys import extract_timestamp, row_key
from airshed.functions.text import clean_text, has_content
from airshed.functions.times import serving_time
from airshed.operators.frames import broadcast_if_small, with_columns_no_pushdown
from airshed.schema import SERVING_FAMILIES, SERVING_MEASURES


def with_row_key(measurements: DataFrame) -> DataFrame:
    """Add ``row_key``, ``event_date`` and ``event_hour``.

    The key is null if the sensor id is missing or the time is unparseable. Loads skip these rows.
    """
    key_ts = col("key_ts")
    timestamped = with_columns_no_pushdown(
        measurements, key_ts=serving_time(col("event_time"))
    )
    keyed = with_columns_no_pushdown(
        timestamped, row_key=row_key(col("sensor_id"), key_ts)
    )
    return keyed.withColumns(_time_cells(key_ts)).drop("key_ts")


def to_column_families() -> list[Column]:
    """Pack six flat columns into the column families ``m``, ``l`` and ``t`` as strings."""
    return [
        struct(*[col(name).cast("string").alias(name) for name in qualifiers]).alias(
            family
        )
        for family, qualifiers in SERVING_FAMILIES.items()
    ]


def flatten_column_families() -> list[Column]:
    """Flatten a stored row's column families into six columns. A null family yields nulls."""
    return [
        col(family)[name].alias(name)
        for family, qualifiers in SERVING_FAMILIES.items()
        for name in qualifiers
    ]


def load_count_aggs() -> list[Column]:
    """Return written, skipped and bad counts over keyed lines; they sum to the non-blank total."""
    is_skipped = (
        col("row_key").isNull() & ~col("bad_line") & has_content(col("line_text"))
    )
    return [
        count("row_key").alias("rows_written"),
        count_if(is_skipped).alias("rows_skipped"),
        count_if("bad_line").alias("bad_lines"),
    ]


def find_key_collisions(events: DataFrame) -> DataFrame:
    """Find row keys shared by multiple lake events and count their distinct values."""
    keyed = _keyed_events(events)
    # Collisions are rare, so prefilter by key hash to avoid distinct counts over all other rows.
    hashed = keyed.withColumn("key_hash", xxhash64("row_key"))
    duplicate_hashes = (
        hashed.groupBy("key_hash").count().filter(col("count") > 1).select("key_hash")
    )
    return (
        hashed.join(broadcast_if_small(duplicate_hashes), "key_hash", "left_semi")
        .groupBy("row_key")
        .agg(
            count("*").alias("row_count"),
            count_distinct(clean_text(col("sensor_id"))).alias("sensor_ids"),
            count_distinct(finite_or_null(col("pm25"))).alias("pm25_values"),
            F.max("event_seq").alias("winning_seq"),
        )
        .filter(col("row_count") > 1)
    )


def reconcile(events: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return keys whose latest lake event and serving row differ, or where either is missing."""
    pollutants = SERVING_FAMILIES["m"]
    lake = (
        _keyed_events(events)
        .groupBy("row_key")
        .agg(
            lit(True).alias("in_lake"),
            *[
                max_by(finite_or_null(col(p)), "event_seq").alias(f"lake_{p}")
                for p in pollutants
            ],
        )
    )
    stored = serving_df.select(
        "row_key",
        lit(True).alias("in_store"),
        *[number(col("m")[p]).alias(f"stored_{p}") for p in pollutants],
    )
    same_pm25, same_no2 = (
        col(f"lake_{p}").eqNullSafe(col(f"stored_{p}")) for p in pollutants
    )
    status = (
        when(col("in_store").isNull(), "not_loaded")
        .when(col("in_lake").isNull(), "not_in_lake")
        .when(~(same_pm25 & same_no2), "differs")
    )
    value_cols = [f"{side}_{p}" for side in ("lake", "stored") for p in pollutants]
    return (
        lake.join(stored, "row_key", "full")
        .select("row_key", status.alias("status"), *value_cols)
        .filter(col("status").isNotNull())
    )


def audit_cells(serving_df: DataFrame) -> DataFrame:
    """Count the stored rows with each data quality issue, grouped by row key date.

    Loads store measures as unvalidated strings, so this audit is what detects malformed values.
    """
    key_ts = col("key_ts")
    flattened = serving_df.select(
        extract_timestamp(col("row_key")).alias("key_ts"), *flatten_column_families()
    )
    not_numeric = {name: number(col(name)).isNull() for name in SERVING_MEASURES}
    is_malformed = reduce(
        or_, [not_numeric[name] & has_content(col(name)) for name in SERVING_MEASURES]
    )
    has_time_mismatch = reduce(
        or_,
        [
            ~col(name).eqNullSafe(expected)
            for name, expected in _time_cells(key_ts).items()
        ],
    )
    return flattened.groupBy(to_date(key_ts).alias("key_date")).agg(
        count("*").alias("row_count"),
        count_if(is_malformed).alias("with_junk"),
        count_if(not_numeric["pm25"] & not_numeric["no2"]).alias("without_pollutant"),
        count_if(not_numeric["latitude"] | not_numeric["longitude"]).alias(
            "without_position"
        ),
        count_if(has_time_mismatch).alias("misdated"),
    )


def _time_cells(timestamp: Column) -> dict[str, Column]:
    return {
        "event_date": date_format(timestamp, "yyyy-MM-dd"),
        "event_hour": date_format(timestamp, "HH"),
    }


def _keyed_events(events: DataFrame) -> DataFrame:
    return with_row_key(events).filter(col("row_key").isNotNull())
