"""CLI commands that load and read the serving table."""

from argparse import Namespace

from pyspark.sql import SparkSession

from airshed.cli.options import (
    EXACT_HEADERS_OPTION,
    OUTPUT_OPTION,
    Summary,
    command,
    resolve_header_rules,
    option,
    positive,
    required,
    flag_option,
)
from airshed.errors import MissingColumnError, NoResultsError
from airshed.jobs import export_load, serving
from airshed.jobs.outcome import JobResult
from airshed.operators.headers import SERVING_RULES
from airshed.operators.lookups import scan
from airshed.sources.files import StoragePath
from airshed.sources.serving_table import ServingTable
from airshed.sources.text_files import read_lake_parts, read_ordered_lines

_TABLE_OPTION = required("--table", "folder of the serving table")
_INPUT_OPTIONS = (
    required("--input", "a lake folder, or JSON or CSV files"),
    option(
        "--format",
        "how to read the input; if not given, a folder is a lake and a file is detected",
        choices=["lake", "exports", "detect"],
    ),
    flag_option(
        "--strict",
        "stop at a line that is not a JSON object, or a file that lacks a field",
    ),
    EXACT_HEADERS_OPTION,
)


@command(*_INPUT_OPTIONS, OUTPUT_OPTION)
def bulk_file(spark: SparkSession, args: Namespace) -> Summary:
    """Write a headerless CSV for bulk loading the serving table into a key-value store."""
    result = _prepare_serving_rows(spark, args, args.output)
    serving.write_bulk_file(result.rows, args.output)
    return _raise_if_files_rejected(result, args.output)


@command(*_INPUT_OPTIONS, _TABLE_OPTION)
def serving_load(spark: SparkSession, args: Namespace) -> Summary:
    """Upsert measurements into the serving table, creating it if it does not exist."""
    report_dir = f"{args.table}/last_load"
    result = _prepare_serving_rows(spark, args, report_dir)
    ServingTable(spark, args.table).load(result.rows)
    return _raise_if_files_rejected(result, report_dir)


@command(
    required("--input", "a CSV export, or a folder of them"),
    _TABLE_OPTION,
    EXACT_HEADERS_OPTION,
)
def load_exports(spark: SparkSession, args: Namespace) -> Summary:
    """Load CSV exports into the serving table in path order and write a load audit."""
    lines = read_ordered_lines(spark, args.input)
    table = ServingTable(spark, args.table)
    report_dir = f"{args.table}/last_load"
    rules = resolve_header_rules(SERVING_RULES, args)
    result = export_load.load_exports(lines, table, report_dir, rules=rules)
    return _raise_if_files_rejected(result, report_dir)


@command(_TABLE_OPTION)
def serving_obsolete(spark: SparkSession, args: Namespace) -> Summary:
    """List table directories superseded by later loads, for manual cleanup."""
    return {"obsolete": ServingTable(spark, args.table).obsolete_versions()}


@command(
    _TABLE_OPTION,
    option("--key", "a row key, or the start of one"),
    option("--count", "rows to show", type=positive, default=10),
)
def serving_scan(spark: SparkSession, args: Namespace) -> None:
    """Print rows of the serving table in key order."""
    table = ServingTable(spark, args.table)
    if not table.exists():
        raise NoResultsError(f"{args.table} holds no serving table.")
    scan(table.read(), args.count, args.key).show(args.count, truncate=False)


def _prepare_serving_rows(
    spark: SparkSession, args: Namespace, report_dir: str
) -> JobResult:
    input_format = args.format or (
        "lake" if StoragePath(spark, args.input).is_folder() else "detect"
    )
    lines = (read_lake_parts if input_format == "lake" else read_ordered_lines)(
        spark, args.input
    )
    if input_format == "lake":
        return serving.prepare_lake_rows(lines, report_dir, args.strict)
    rules = resolve_header_rules(SERVING_RULES, args)
    if input_format == "exports":
        return serving.prepare_export_rows(lines, report_dir, args.strict, rules)
    measurements, counts = serving.read_any_format(
        lines, report_dir, args.strict, rules
    )
    return serving.prepare_measurement_rows(measurements, **counts)


def _raise_if_files_rejected(result: JobResult, report_dir: str) -> Summary:
    """Raise if any file was rejected, so that a partial load is not reported as a success."""
    if rejected_count := result.summary.get("files_refused"):
        raise MissingColumnError(
            f"{rejected_count} of the files lacked a field and were left out; "
            f"see {report_dir}/refused_files. The others gave {result.summary}."
        )
    return result.summary


COMMANDS = (bulk_file, serving_load, load_exports, serving_scan, serving_obsolete)
