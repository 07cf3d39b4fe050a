"""Reports over the lake files: daily PM2.5, NO2 per sensor and exceedances per sensor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airshed.functions.times import report_date
from airshed.jobs.outcome import JobResult, finish_job
from airshed.operators.lake_lines import PORTAL_POSITIONS, CellPositions, extract_events
from airshed.operators.reports import (
    LAKE_REPORTS,
    Report,
    line_count_aggs,
    reject_counters,
    summarise,
)
from airshed.schema import PM25_LIMIT
from airshed.sources.results import read_results, write_results
from airshed.workspace import checkpointed


def summarise_lake(
    lines: DataFrame,
    reports: Sequence[Report] = LAKE_REPORTS,
    positions: CellPositions = PORTAL_POSITIONS,
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Compute the metrics and reject counts for all ``reports`` in a single pass over the lines."""
    return _summarise_events(extract_events(lines, positions), reports, limit)


def write_lake_reports(
    lines: DataFrame,
    output_dir: str,
    reports: Sequence[Report] = LAKE_REPORTS,
    positions: CellPositions = PORTAL_POSITIONS,
    limit: float = PM25_LIMIT,
) -> JobResult:
    """Write each report to a directory named after it and count its rejected lines.

    The result's ``rows`` hold the combined summary. Use ``Report.pick`` to extract a report.
    """
    return write_event_reports(
        extract_events(lines, positions), output_dir, reports, limit
    )


def write_event_reports(
    events: DataFrame,
    output_dir: str,
    reports: Sequence[Report] = LAKE_REPORTS,
    limit: float = PM25_LIMIT,
) -> JobResult:
    """Write the same reports as :func:`write_lake_reports` from already parsed events."""
    summary = checkpointed(_summarise_events(events, reports, limit))
    for report in reports:
        write_results(report.pick(summary), f"{output_dir}/{report.name}")
    counters: dict[str, dict[str, int]] = {report.name: {} for report in reports}
    for report_name, counter_name, line_count in reject_counters(
        summary, reports
    ).collect():
        counters[report_name][counter_name] = line_count
    return finish_job("lake reports", summary, **counters)


def read_report(
    spark: SparkSession, output_dir: str, report: Report, missing_ok: bool = False
) -> DataFrame:
    """Read a report that :func:`write_lake_reports` wrote to ``output_dir``."""
    report_dir = f"{output_dir}/{report.name}"
    return read_results(spark, report_dir, report.column_types, missing_ok=missing_ok)


def _summarise_events(
    events: DataFrame, reports: Sequence[Report], limit: float
) -> DataFrame:
    dated_events = events.withColumn("event_date", report_date(col("event_time")))
    return summarise(dated_events, reports, limit, extra=line_count_aggs(reports))
