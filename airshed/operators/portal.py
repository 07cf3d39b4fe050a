"""Parse the data portal's wide export: string columns plus ``row_no``, the source line order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, struct, to_date, when

from airshed.functions.numbers import number
from airshed.functions.text import has_content, null_if_empty
from airshed.functions.times import batch_time
from airshed.operators.frames import column_named, with_columns_no_pushdown
from airshed.operators.headers import (
    BATCH_RULES,
    INGEST_RULES,
    HeaderRules,
    bind_columns,
    get_event_column_name,
    normalise_columns,
)
from airshed.schema import SERVING_MEASURES

VALID = "valid"


def get_data_columns(export_df: DataFrame) -> list[str]:
    """Return the export's column names in order, excluding ``row_no``."""
    return [name for name in export_df.columns if name != "row_no"]


def detect_mapping(
    export_df: DataFrame, rules: HeaderRules = BATCH_RULES
) -> dict[str, str | None]:
    """Map each field to the name of its source column."""
    columns = get_data_columns(export_df)
    return {
        field: None if position is None else columns[position]
        for field, position in bind_columns(columns, rules).items()
    }


def select_bound_fields(
    export_df: DataFrame, rules: HeaderRules = BATCH_RULES, extra: Sequence[str] = ()
) -> DataFrame:
    """Select ``row_no``, each field as a raw string, and any ``extra`` columns by normalised name.

    An optional field with no matching column is null.
    """
    normalised_df, (fields,) = _bind_rule_sets(export_df, rules)
    return normalised_df.select("row_no", *fields, *extra)


def select_fields_by_rule_set(
    export_df: DataFrame, **rule_sets: HeaderRules
) -> DataFrame:
    """Select one struct per named rule set, containing its bound fields as raw strings."""
    normalised_df, fields_per_rule_set = _bind_rule_sets(export_df, *rule_sets.values())
    return normalised_df.select(
        *[
            struct(*fields).alias(name)
            for name, fields in zip(rule_sets, fields_per_rule_set)
        ]
    )


def select_event_cells(export_df: DataFrame) -> DataFrame:
    """Select ``line_id`` and the event fields as raw strings, ready for publishing."""
    return select_bound_fields(export_df, INGEST_RULES).withColumnRenamed(
        "row_no", "line_id"
    )


def parse_readings(export_df: DataFrame, rules: HeaderRules = BATCH_RULES) -> DataFrame:
    """Parse rows into typed columns, with a ``verdict`` of ``valid`` or the first validation failure."""
    parsed_df = with_columns_no_pushdown(
        select_bound_fields(export_df, rules),
        event_ts=batch_time(col("event_time")),
        **{name: number(col(name)) for name in SERVING_MEASURES},
    )
    sensor_id = null_if_empty(col("sensor_id"))
    validation_status = (
        when(sensor_id.isNull(), "no_sensor")
        .when(col("event_ts").isNull(), "bad_time")
        .when(col("pm25").isNull() & col("no2").isNull(), "no_pollutant")
        .otherwise(VALID)
    )
    return parsed_df.select(
        "row_no",
        sensor_id.alias("sensor_id"),
        null_if_empty(col("sensor_name")).alias("sensor_name"),
        "event_ts",
        to_date("event_ts").alias("event_date"),
        *SERVING_MEASURES,
        validation_status.alias("verdict"),
    )


def filter_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Keep the parsed rows that have a sensor, a timestamp and at least one pollutant."""
    return parsed_df.filter(col("verdict") == VALID).drop("verdict")


def drop_blank_rows(export_df: DataFrame) -> DataFrame:
    """Drop rows in which every data column is blank."""
    data_cols = [column_named(name) for name in get_data_columns(export_df)]
    # Checking the first column short-circuits for most rows, which avoids concatenating the rest.
    return export_df.filter(
        has_content(data_cols[0]) | has_content(concat_ws("", *data_cols))
    )


def _bind_rule_sets(
    export_df: DataFrame, *rule_sets: HeaderRules
) -> tuple[DataFrame, list[list[Column]]]:
    """Return the export with normalised column names, and the field columns for each rule set."""
    columns = get_data_columns(export_df)
    normalised_df = normalise_columns(
        export_df.select("row_no", *map(column_named, columns))
    )
    data_cols = [col(name) for name in get_data_columns(normalised_df)]

    def build_field_columns(rules: HeaderRules) -> list[Column]:
        return [
            (lit(None) if position is None else data_cols[position])
            .cast("string")
            .alias(get_event_column_name(field))
            for field, position in bind_columns(columns, rules).items()
        ]

    return normalised_df, [build_field_columns(rules) for rules in rule_sets]
