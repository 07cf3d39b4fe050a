"""Parse data lake files line by line: JSON events with varying key names, mixed with CSV dumps.

The input is one row per line with ``file_path`` and ``line_text``. Other columns, such as
``line_id``, are passed through.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    size,
    substring_index,
    when,
)

from airshed.functions.csv_cells import cell_at, split_cells
from airshed.functions.numbers import number
from airshed.functions.text import clean_text, has_content, null_if_empty
from airshed.operators.exports import (
    cells_by_field,
    extract_file_headers,
    build_file_layouts,
)
from airshed.operators.headers import SERVING_RULES, HeaderRules, bind_headers
from airshed.operators.json_objects import (
    starts_with_brace,
    with_json_fields,
    with_json_text,
)
from airshed.schema import MEASURES, SERVING_MEASURES, TEXT_FIELDS

# The JSON key aliases that producers have used for each field, in priority order.
TIME_KEYS = ("event_time", "timestamp", "time", "measurement_time")
SENSOR_KEYS = ("sensor_id", "datasourceid", "node_id", "site_id", "device_id")
PM25_KEYS = ("pm25", "pm2_5", "pm2.5", "pm2_5_value")
NO2_KEYS = ("no2", "no2_value")

# Values in the sensor or time column that identify a CSV line as a header.
SENSOR_HEADERS = ("datasourceid", "sensorid", "sensor_id")
TIME_HEADERS = ("time", "timestamp", "measurementtime")

MEASUREMENT_FIELDS = ("event_time", "sensor_id", *SERVING_MEASURES)


class CellPositions(NamedTuple):
    """Zero-based index of each field in a CSV line. The defaults match the portal's layout."""

    sensor_id: int = 0
    event_time: int = 1
    no2: int = 22
    pm25: int = 24


PORTAL_POSITIONS = CellPositions()


def filter_visible_files(lines_df: DataFrame) -> DataFrame:
    """Drop temporary and metadata files: those with a path segment starting with ``_`` or ``.``."""
    path = concat(lit("/"), "file_path")
    return lines_df.filter(~path.contains("/_") & ~path.contains("/."))


def filter_part_files(lines_df: DataFrame) -> DataFrame:
    """Keep lines from visible job output files, whose names start with ``part``."""
    return filter_visible_files(lines_df).filter(
        substring_index("file_path", "/", -1).startswith("part")
    )


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only padding."""
    return lines_df.filter(has_content(col("line_text")))


def extract_events(
    lines_df: DataFrame, positions: CellPositions = PORTAL_POSITIONS
) -> DataFrame:
    """Parse each non-blank line of the visible files as JSON or CSV, detecting the format per line.

    Adds ``line_format``, ``rejected`` and the event's time string, sensor, PM2.5 and NO2. Headers
    and CSV lines too short for all four are rejected. Malformed JSON yields an event with null fields.
    """
    line = col("line_text")
    is_json = col("is_json")
    cells = col("cells")
    classified_df = drop_blank_lines(filter_visible_files(lines_df)).withColumn(
        "is_json", starts_with_brace(line)
    )
    parsed_df = with_json_fields(
        classified_df,
        when(is_json, line),
        TIME_KEYS + SENSOR_KEYS,
        PM25_KEYS + NO2_KEYS,
    ).withColumn("cells", when(~is_json, split_cells(line)))

    def extract_raw_value(keys: tuple[str, ...], position: int) -> Column:
        return coalesce(*[col("fields")[key] for key in keys], cell_at(cells, position))

    raw_df = parsed_df.withColumns(
        {
            "event_time": extract_raw_value(TIME_KEYS, positions.event_time),
            "sensor_id": extract_raw_value(SENSOR_KEYS, positions.sensor_id),
            "pm25": extract_raw_value(PM25_KEYS, positions.pm25),
            "no2": extract_raw_value(NO2_KEYS, positions.no2),
        }
    )
    is_header = _is_header("sensor_id", SENSOR_HEADERS) | _is_header(
        "event_time", TIME_HEADERS
    )
    is_short = size(cells) <= max(positions)
    validated_df = raw_df.withColumn("rejected", ~is_json & (is_short | is_header))
    is_accepted = ~col("rejected")
    return validated_df.select(
        *[name for name in lines_df.columns if name != "line_text"],
        _format_name(is_json).alias("line_format"),
        "rejected",
        *[
            when(is_accepted, clean_text(col(n))).alias(n)
            for n in ("event_time", "sensor_id")
        ],
        *[when(is_accepted, number(col(n))).alias(n) for n in ("pm25", "no2")],
    )


def parse_json_events(lines_df: DataFrame) -> DataFrame:
    """Parse the nine event fields, by exact key name, from every line that is a JSON object."""
    fields = col("fields")
    parsed_df = with_json_fields(
        lines_df, _json_object_candidate(), TEXT_FIELDS, MEASURES
    )
    return parsed_df.filter(fields.isNotNull()).select(
        *[name for name in lines_df.columns if name != "line_text"],
        *[fields[name].alias(name) for name in TEXT_FIELDS],
        *[number(fields[name]).alias(name) for name in MEASURES],
    )


def parse_json_measurements(lines_df: DataFrame) -> DataFrame:
    """Add ``bad_line`` and the six measurement fields as cleaned strings, keeping number formatting."""
    parsed_df = with_json_text(
        lines_df, _json_object_candidate(), (*MEASUREMENT_FIELDS, "timestamp")
    )
    raw_fields = {name: col("fields")[name] for name in MEASUREMENT_FIELDS}
    raw_fields["event_time"] = coalesce(
        null_if_empty(raw_fields["event_time"]), col("fields.timestamp")
    )
    return parsed_df.select(
        *lines_df.columns,
        (col("fields").isNull() & has_content(col("line_text"))).alias("bad_line"),
        *[clean_text(text).alias(name) for name, text in raw_fields.items()],
    )


def detect_formats(
    lines_df: DataFrame, rules: HeaderRules = SERVING_RULES
) -> DataFrame:
    """Detect each visible file's ``file_format`` and header mapping from its first non-blank line."""
    headers_df = extract_file_headers(drop_blank_lines(filter_visible_files(lines_df)))
    file_format = _format_name(starts_with_brace(col("header_text")))
    return bind_headers(headers_df, rules).select(
        "file_path",
        file_format.alias("file_format"),
        "header_line_id",
        "header_text",
        "positions",
        "missing_fields",
    )


def parse_measurements_by_format(
    lines_df: DataFrame, formats_df: DataFrame
) -> DataFrame:
    """Parse lines like :func:`parse_json_measurements`, as JSON or CSV according to ``formats_df``.

    CSV files missing a required field are skipped. Blank lines are kept so that lines can be counted.
    """
    is_json = col("file_format") == "json"
    parseable_files_df = formats_df.filter(is_json | (size("missing_fields") == 0))
    data_lines_df = (
        lines_df.join(
            build_file_layouts(parseable_files_df, "file_path", "file_format"),
            "file_path",
        )
        .filter(is_json | (col("line_id") > col("header_line_id")))
        .withColumn("cells", when(~is_json, split_cells(col("line_text"))))
    )
    cells = cells_by_field(SERVING_RULES)
    return parse_json_measurements(data_lines_df).select(
        *lines_df.columns,
        "file_format",
        (is_json & col("bad_line")).alias("bad_line"),
        *[
            when(is_json, col(name)).otherwise(clean_text(cells[name])).alias(name)
            for name in MEASUREMENT_FIELDS
        ],
    )


def _json_object_candidate() -> Column:
    """Return the line if it could be a JSON object, otherwise null to avoid a costly parser exception."""
    return when(starts_with_brace(col("line_text")), col("line_text"))


def _format_name(is_json: Column) -> Column:
    return when(is_json, "json").otherwise("csv")


def _is_header(column: str, header_names: tuple[str, ...]) -> Column:
    return regexp_replace(lower(column), r"\W", "").isin(*header_names)
