"""Parse CSV exports whose headers differ from file to file.

The input is one row per line: ``file_id`` or ``file_path``, ``line_id`` and ``line_text``. Headers
are reduced to one row per file and joined back, so a very large file is still read by many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    current_timestamp,
    explode,
    get,
    lit,
    map_values,
    posexplode,
    size,
    struct,
)

from airshed.functions.csv_cells import (
    all_cells_blank,
    cell_at,
    header_cells,
    split_cells,
)
from airshed.functions.numbers import number
from airshed.functions.text import INGEST_NULL_TOKENS, clean_text
from airshed.functions.times import format_iso_timestamp
from airshed.operators.frames import (
    broadcast_if_small,
    union_all,
    with_columns_no_pushdown,
)
from airshed.operators.headers import (
    ALL_RULES,
    HeaderRules,
    bind_headers,
    get_event_column_name,
    to_unique_names,
)
from airshed.operators.ranking import top_n_per_group
from airshed.schema import MEASURES, UNKNOWN_SENSOR


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_line_id``, ``header_text`` and array ``header``."""
    file_keys = _get_file_id_columns(lines)
    headers = lines.groupBy(*file_keys).agg(
        F.min(struct("line_id", "line_text")).alias("first")
    )
    return headers.select(
        *file_keys,
        col("first.line_id").alias("header_line_id"),
        col("first.line_text").alias("header_text"),
        header_cells(col("first.line_text")).alias("header"),
    )


def normalise_header_names(lines: DataFrame) -> DataFrame:
    """Map each header cell to a normalised column name that is unique within its file."""
    header = col("header")
    cells = arrays_zip(
        header.alias("original_name"), to_unique_names(header).alias("column_name")
    )
    return (
        extract_file_headers(lines)
        .select("file_id", posexplode(cells).alias("cell_no", "cell"))
        .select("file_id", "cell_no", "cell.*")
    )


def column_mapping(bindings: DataFrame) -> DataFrame:
    """Explode header bindings into one row per file and field for manual review."""
    fields = bindings.select("*", explode("positions").alias("field_name", "cell_no"))
    return fields.select(
        *_get_file_id_columns(bindings),
        "field_name",
        "cell_no",
        get("header", "cell_no").alias("column_name"),
        (size("missing_fields") == 0).alias("file_accepted"),
    )


def compare_bindings(
    lines: DataFrame, rule_sets: Sequence[HeaderRules] = ALL_RULES
) -> DataFrame:
    """Return every file's column mapping under each job's rules, labelled by ``rule_set``."""
    headers = extract_file_headers(lines)
    return union_all(
        column_mapping(bind_headers(headers, rules)).withColumn(
            "rule_set", lit(rules.name)
        )
        for rules in rule_sets
    )


def refused_files(bindings: DataFrame) -> DataFrame:
    """Return one row per rejected file and missing required field, with the file's header."""
    missing_field = explode("missing_fields").alias("missing_field")
    return bindings.select(
        *_get_file_id_columns(bindings), missing_field, "header_text"
    )


def extract_bound_cells(
    lines: DataFrame, bindings: DataFrame, rules: HeaderRules
) -> DataFrame:
    """Extract each field's raw text from the non-empty data lines of accepted files."""
    file_key = get_file_key_column(lines)
    accepted = bindings.filter(size("missing_fields") == 0)
    data_lines = (
        lines.filter(col("line_text") != "")
        .join(build_file_layouts(accepted, file_key), file_key)
        .filter(col("line_id") > col("header_line_id"))
        .select(
            file_key, "line_id", "layout", split_cells(col("line_text")).alias("cells")
        )
    )
    return with_columns_no_pushdown(data_lines, **cells_by_field(rules)).drop(
        "layout", "cells"
    )


def get_file_key_column(df: DataFrame) -> str:
    """Return the join and sort key for files: ``file_id`` if present, otherwise ``file_path``."""
    return _get_file_id_columns(df)[0]


def build_file_layouts(bindings: DataFrame, *columns: str) -> DataFrame:
    """Build a per-file layout lookup, kept narrow so that many files fit in a broadcast."""
    layout = map_values("positions").alias("layout")
    return broadcast_if_small(bindings.select(*columns, "header_line_id", layout))


def cells_by_field(rules: HeaderRules) -> dict[str, Column]:
    """Map each event column name to an expression that reads it from ``cells`` using ``layout``."""
    return {
        get_event_column_name(field): cell_at(col("cells"), col("layout")[i])
        for i, field in enumerate(rules.spellings)
    }


def to_events(cells: DataFrame, published_at: Column | None = None) -> DataFrame:
    """Convert raw field text to sensor events, keeping all rows. ``event_time`` stays unparsed."""
    sensor_id = clean_text(col("sensor_id"), INGEST_NULL_TOKENS)
    ingestion_ts = current_timestamp() if published_at is None else published_at
    return cells.withColumns(
        {
            "event_time": clean_text(col("event_time"), INGEST_NULL_TOKENS),
            "ingestion_time": format_iso_timestamp(ingestion_ts),
            "sensor_id": coalesce(sensor_id, lit(UNKNOWN_SENSOR)),
            **{name: number(col(name)) for name in MEASURES},
        }
    )


def preview_files(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` data lines of each file that have a non-blank cell."""
    # The header itself may be blank, so keep the first few blank and non-blank lines to find it.
    flagged = lines.withColumn("blank", all_cells_blank(col("line_text")))
    first_lines = top_n_per_group(
        flagged, ["file_id", "blank"], ["line_id"], count + 1, "place"
    )
    header_line_id = F.min("line_id").over(Window.partitionBy("file_id"))
    data_lines = first_lines.withColumn(
        "is_header", col("line_id") == header_line_id
    ).filter(~col("is_header") & ~col("blank"))
    previews = top_n_per_group(
        data_lines, ["file_id"], ["line_id"], count, "preview_no"
    )
    return previews.select("file_id", "preview_no", "line_id", "line_text")


def _get_file_id_columns(df: DataFrame) -> list[str]:
    """Return the file identifier columns in ``df``: ``file_id``, ``file_path`` or both."""
    return [name for name in ("file_id", "file_path") if name in df.columns]
