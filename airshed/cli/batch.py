"""CLI commands that build reports and tables from CSV exports and the data lake."""

from argparse import Namespace

from pyspark.sql import SparkSession

from airshed.cli.options import (
    EXACT_HEADERS_OPTION,
    LIMIT,
    OUTPUT_OPTION,
    Summary,
    command,
    resolve_header_rules,
    option,
    positive,
    required,
    flag_option,
)
from airshed.jobs import portal
from airshed.jobs.charts import results_page, write_chart_data
from airshed.jobs.lake_reports import write_lake_reports
from airshed.jobs.lake_upkeep import DailyReport, compact_lake
from airshed.jobs.main_route import run_main_pipeline
from airshed.jobs.publish import map_export_columns
from airshed.jobs.screening import screen_lake
from airshed.operators.headers import BATCH_RULES, INGEST_RULES
from airshed.operators.lake_lines import PORTAL_POSITIONS, CellPositions
from airshed.operators.portal import detect_mapping
from airshed.operators.reports import LAKE_REPORTS
from airshed.sources.lake import read_lake_events
from airshed.sources.results import write_csv
from airshed.sources.text_files import read_export, read_lines, read_ordered_lines
from airshed.workspace import scratch_tables

_REPORTS = {report.name: report for report in LAKE_REPORTS}

_LAKE_OPTION = required("--input", "the lake folder")
_REPORTS_OPTION = required("--reports", "the folder that lake-reports wrote")
_EXPORT_OPTIONS = (
    required("--input", "the CSV export"),
    flag_option("--multi-line", "allow line breaks inside quoted cells"),
)


@command(
    required("--input", "a CSV export, or a folder of them"),
    OUTPUT_OPTION,
    EXACT_HEADERS_OPTION,
)
def main_route(spark: SparkSession, args: Namespace) -> Summary:
    """Run the full pipeline: exports to topic, lake, the three reports and the serving table."""
    lines = read_ordered_lines(spark, args.input)
    mapped_df = map_export_columns(
        lines, args.output, resolve_header_rules(INGEST_RULES, args)
    )
    return run_main_pipeline(mapped_df, args.output).summary


@command(
    _LAKE_OPTION,
    OUTPUT_OPTION,
    option("--only", "write just these reports", nargs="+", choices=list(_REPORTS)),
    option(
        "--positions",
        "where CSV lines have each field, counted from 0",
        nargs=len(PORTAL_POSITIONS),
        type=int,
        metavar=tuple(field.upper() for field in CellPositions._fields),
        default=list(PORTAL_POSITIONS),
    ),
    LIMIT,
)
def lake_reports(spark: SparkSession, args: Namespace) -> Summary:
    """Write daily PM2.5, NO2 per sensor and exceedance reports from a JSON and CSV lake."""
    return write_lake_reports(
        read_lines(spark, args.input),
        args.output,
        [_REPORTS[name] for name in args.only or _REPORTS],
        CellPositions(*args.positions),
        args.pm25_limit,
    ).summary


@command(
    *_EXPORT_OPTIONS,
    OUTPUT_OPTION,
    flag_option("--single-file", "one CSV file per report"),
    EXACT_HEADERS_OPTION,
    LIMIT,
)
def batch_reports(spark: SparkSession, args: Namespace) -> Summary:
    """Write five pollution reports directly from the portal export."""
    export_df = read_export(spark, args.input, args.multi_line, counted=False)
    rules = resolve_header_rules(BATCH_RULES, args)
    reports = portal.write_batch_reports(
        export_df,
        args.output,
        limit=args.pm25_limit,
        rules=rules,
        single_file=args.single_file,
    )
    return {"reports": list(reports), "mapping": detect_mapping(export_df, rules)}


@command(*_EXPORT_OPTIONS, OUTPUT_OPTION, EXACT_HEADERS_OPTION)
def validate(spark: SparkSession, args: Namespace) -> Summary:
    """Validate the portal export, writing typed readings and quarantining invalid rows."""
    export_df = read_export(spark, args.input, args.multi_line)
    rules = resolve_header_rules(BATCH_RULES, args)
    return portal.validate_export(export_df, args.output, rules).summary


@command(
    *_EXPORT_OPTIONS,
    OUTPUT_OPTION,
    option("--size", "rows to draw", type=positive, default=portal.DEFAULT_SAMPLE_SIZE),
    option(
        "--seed",
        "the same seed draws the same rows",
        type=int,
        default=portal.DEFAULT_SEED,
    ),
)
def sample(spark: SparkSession, args: Namespace) -> Summary:
    """Write a reproducible random sample of the portal export."""
    export_df = read_export(spark, args.input, args.multi_line)
    return portal.write_sample(export_df, args.output, args.size, args.seed).summary


@command(
    _REPORTS_OPTION,
    OUTPUT_OPTION,
    option("--lake", "the JSON lake, for the sensor map"),
    flag_option("--missing-ok", "draw on whichever reports exist"),
)
def charts(spark: SparkSession, args: Namespace) -> Summary:
    """Write the datasets for the trend chart, the rankings and the sensor map."""
    events = read_lake_events(spark, args.lake) if args.lake else None
    chart_names = write_chart_data(
        spark, args.reports, args.output, events, args.missing_ok
    )
    return {"charts": chart_names}


@command(_REPORTS_OPTION, OUTPUT_OPTION)
def refresh_results(spark: SparkSession, args: Namespace) -> Summary:
    """Write the dashboard results page, with an empty panel for each missing report."""
    page_df = results_page(spark, args.reports).orderBy("panel", "point_no")
    write_csv(page_df, f"{args.output}/results_page")
    return {"page": f"{args.output}/results_page"}


@command(_LAKE_OPTION, OUTPUT_OPTION)
def compact(spark: SparkSession, args: Namespace) -> Summary:
    """Compact the JSON lake into a typed, deduplicated table partitioned by day."""
    return compact_lake(read_lake_events(spark, args.input), args.output).summary


@command(_LAKE_OPTION, OUTPUT_OPTION)
def screen(spark: SparkSession, args: Namespace) -> Summary:
    """Run PM2.5 quality checks on the JSON lake, quarantine failures and write a daily report."""
    # Screening scans its input several times, so materialize it to parse the JSON only once.
    with scratch_tables(spark) as materialize:
        return screen_lake(
            materialize(read_lake_events(spark, args.input)), args.output
        ).summary


@command(_LAKE_OPTION, required("--report", "folder of the stored daily report"))
def merge_loads(spark: SparkSession, args: Namespace) -> Summary:
    """Incrementally merge new lake files into the stored daily PM2.5 report."""
    return {"weeks_merged": DailyReport(spark, args.report).merge_new_files(args.input)}


COMMANDS = (
    main_route,
    lake_reports,
    batch_reports,
    validate,
    sample,
    charts,
    refresh_results,
    compact,
    screen,
    merge_loads,
)
