"""Prepare rows for the serving table and the bulk-load file for an external key-value store.

A serving row has ``line_id``, ``row_key`` and the six cell columns. Lines without a sensor or a
parseable timestamp are skipped and counted. Unreadable input is reported under ``report_dir``:
malformed JSON lines in ``bad_lines``, and CSV files with missing fields in ``refused_files``. In
``strict`` mode, either one fails the job instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, size, when
from pyspark.sql.types import StructType

from airshed.errors import MalformedInputError, MissingColumnError
from airshed.functions.text import clean_text, has_content
from airshed.jobs.outcome import JobResult, finish_job
from airshed.operators.exports import (
    extract_bound_cells,
    extract_file_headers,
    get_file_key_column,
    refused_files,
)
from airshed.operators.headers import SERVING_RULES, HeaderRules, bind_headers
from airshed.operators.lake_lines import (
    MEASUREMENT_FIELDS,
    detect_formats,
    parse_json_measurements,
    parse_measurements_by_format,
    filter_part_files,
)
from airshed.operators.serving import load_count_aggs, with_row_key
from airshed.schema import SERVING_CELLS
from airshed.sources.results import write_csv
from airshed.sources.text_files import with_line_numbers
from airshed.workspace import checkpointed, checkpoint_with_metrics


def parse_lake(lines: DataFrame, report_dir: str, strict: bool = False) -> JobResult:
    """Parse the measurements in a JSON lake's part files once, adding row keys where possible."""
    parsed_df = with_row_key(parse_json_measurements(filter_part_files(lines)))
    count_aggs = _row_counts(readable=col("is_read"))
    return JobResult(
        *_quarantine_malformed_lines(parsed_df, report_dir, strict, **count_aggs)
    )


def filter_loadable_rows(keyed_df: DataFrame) -> DataFrame:
    """Select the serving columns from measurements that have a row key."""
    return keyed_df.filter(col("row_key").isNotNull()).select(
        "line_id", "row_key", *SERVING_CELLS
    )


def prepare_lake_rows(
    lines: DataFrame, report_dir: str, strict: bool = False
) -> JobResult:
    """Build serving rows from the events in a JSON lake's part files."""
    keyed_df, totals = parse_lake(lines, report_dir, strict)
    return finish_job("serving rows", filter_loadable_rows(keyed_df), **totals)


def prepare_export_rows(
    lines: DataFrame,
    report_dir: str,
    strict: bool = False,
    rules: HeaderRules = SERVING_RULES,
) -> JobResult:
    """Build serving rows from CSV exports, mapping each file's columns by its own header."""
    bindings = checkpointed(bind_headers(extract_file_headers(lines), rules))
    rejected_count = report_rejected_files(bindings, report_dir, strict)
    return prepare_measurement_rows(
        extract_export_measurements(lines, bindings, rules),
        files_refused=rejected_count,
    )


def prepare_measurement_rows(
    measurements: DataFrame, **upstream_counts: int
) -> JobResult:
    """Build serving rows from parsed measurements, such as those from :func:`read_any_format`."""
    keyed_df = with_row_key(measurements).select("line_id", "row_key", *SERVING_CELLS)
    keyed_df, totals = checkpoint_with_metrics(
        keyed_df, **_row_counts(readable=lit(True))
    )
    return finish_job(
        "serving rows", filter_loadable_rows(keyed_df), **totals, **upstream_counts
    )


def read_any_format(
    lines: DataFrame,
    report_dir: str,
    strict: bool = False,
    rules: HeaderRules = SERVING_RULES,
) -> JobResult:
    """Read the six measurement fields as strings, detecting JSON or CSV format per file."""
    formats = checkpointed(detect_formats(lines, rules))
    rejected_count = report_rejected_files(
        formats.filter(col("file_format") == "csv"), report_dir, strict
    )
    measurements, totals = _quarantine_malformed_lines(
        parse_measurements_by_format(lines, formats), report_dir, strict
    )
    return finish_job(
        "measurements", measurements, **totals, files_refused=rejected_count
    )


def extract_export_measurements(
    lines: DataFrame, bindings: DataFrame, rules: HeaderRules
) -> DataFrame:
    """Extract the six measurement fields from CSV exports as cleaned strings."""
    raw_df = extract_bound_cells(lines, bindings, rules)
    return raw_df.withColumns(
        {name: clean_text(col(name)) for name in MEASUREMENT_FIELDS}
    )


def report_rejected_files(
    bindings: DataFrame, report_dir: str, strict: bool = False
) -> int:
    """Report the files with missing fields and return their count."""
    rejected_df = bindings.filter(size("missing_fields") > 0)
    rejected_count = rejected_df.count()
    if strict and rejected_count:
        first_rejected = rejected_df.orderBy(get_file_key_column(rejected_df)).first()
        raise MissingColumnError(
            f"No column of {first_rejected[get_file_key_column(rejected_df)]} holds {', '.join(first_rejected.missing_fields)} "
            f"among: {first_rejected.header_text}"
        )
    write_csv(refused_files(rejected_df), f"{report_dir}/refused_files")
    return rejected_count


def write_bulk_file(serving_df: DataFrame, output_dir: str) -> None:
    """Write the row key, four measures, date and hour to ``bulk_load`` as headerless CSV."""
    write_csv(serving_df.drop("line_id"), f"{output_dir}/bulk_load", header=False)


def audit_load(lines: DataFrame) -> JobResult:
    """Count the non-blank lines of a lake load by outcome, per part file and in total."""
    keyed_df = with_row_key(parse_json_measurements(filter_part_files(lines)))
    counts_by_file = keyed_df.groupBy("file_path").agg(*load_count_aggs())
    total_aggs = {
        name: coalesce(F.sum(name), lit(0))
        for name in counts_by_file.drop("file_path").columns
    }
    audit_df, totals = checkpoint_with_metrics(counts_by_file, **total_aggs)
    return finish_job("load audit", audit_df, **totals)


def _row_counts(readable: Column) -> dict[str, Column]:
    return {
        "rows_written": count("row_key"),
        "rows_skipped": count_if(readable & col("row_key").isNull()),
    }


def _quarantine_malformed_lines(
    parsed_df: DataFrame, report_dir: str, strict: bool, **counts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Quarantine malformed lines and return the well-formed rows with the requested counts.

    The input is checkpointed so that it is parsed only once for all outputs.
    """
    is_malformed = col("bad_line")
    line_text = col("line_text")
    flagged_df = parsed_df.withColumns(
        {
            "is_read": ~is_malformed & has_content(line_text),
            "line_text": when(is_malformed, line_text),
        }
    )
    checkpointed_df, totals = checkpoint_with_metrics(
        flagged_df, **counts, bad_lines=count_if(is_malformed)
    )
    bad_lines = checkpointed_df.filter(is_malformed)
    line_col = "line_id"
    if not totals["bad_lines"]:
        bad_lines = bad_lines.limit(0).withColumn("line_no", lit(0))
        line_col = "line_no"
    elif isinstance(checkpointed_df.schema[line_col].dataType, StructType):
        bad_lines = with_line_numbers(bad_lines, checkpointed_df)
        line_col = "line_no"
    bad_lines = bad_lines.select("file_path", line_col, "line_text")
    if strict and totals["bad_lines"]:
        first_bad_line = bad_lines.orderBy("file_path", line_col).first()
        raise MalformedInputError(
            f"Line {first_bad_line[line_col]} of {first_bad_line.file_path} is not a JSON object."
        )
    write_csv(bad_lines, f"{report_dir}/bad_lines")
    return (
        checkpointed_df.filter("is_read").drop("is_read", "bad_line", "line_text"),
        totals,
    )
