"""Queries that build each pipeline's pollution reports and their chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.jobs import charts, portal
from airshed.jobs.lake_reports import summarise_lake, write_lake_reports
from airshed.jobs.lake_upkeep import DailyReport
from airshed.jobs.main_route import run_main_pipeline
from airshed.operators.frames import union_all
from airshed.operators.portal import select_event_cells
from airshed.operators.reports import (
    AVG_NO2_BY_SENSOR,
    AVG_PM25_BY_DAY,
    LAKE_REPORTS,
    PM25_EXCEEDANCES,
    Report,
    reject_counters,
    sensor_map,
    union_reports,
)
from airshed.sources.results import write_results
from airshed.sources.tables import read_table
from airshed.workspace import checkpointed, new_folder


def lake_avg_pm25_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's mean PM2.5 per calendar day to an output directory."""
    return _build_and_write_report(
        spark, data_dir, AVG_PM25_BY_DAY, new_folder(spark, "reports")
    )


def lake_avg_no2_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake's mean NO2 per sensor to an output directory."""
    return _build_and_write_report(
        spark, data_dir, AVG_NO2_BY_SENSOR, new_folder(spark, "reports")
    )


def lake_pm25_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sensor's count of PM2.5 readings above 35 to an output directory."""
    return _build_and_write_report(
        spark, data_dir, PM25_EXCEEDANCES, new_folder(spark, "reports")
    )


def lake_reject_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lake lines rejected by each of the three reports, grouped by reason."""
    return reject_counters(
        summarise_lake(read_table(spark, data_dir, "lake_lines")), LAKE_REPORTS
    )


def batch_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five reports directly from the portal export and union the four two-column ones."""
    export_df = read_table(spark, data_dir, "portal_rows")
    reports = portal.write_batch_reports(export_df, new_folder(spark, "batch"))
    return union_reports(
        {name: reports[name] for name in reports if name != portal.SENSOR_MAP}
    )


def batch_sensor_map_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sensor's name, position and pollutant averages from the portal export."""
    export_df = read_table(spark, data_dir, "portal_rows")
    output_dir = new_folder(spark, "batch")
    return portal.write_batch_reports(export_df, output_dir, only=[portal.SENSOR_MAP])[
        portal.SENSOR_MAP
    ]


def export_to_reports_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three reports and serving table from the portal export via the topic and lake."""
    raw_events_df = select_event_cells(read_table(spark, data_dir, "portal_rows"))
    return run_main_pipeline(raw_events_df, new_folder(spark, "main-route")).rows


def incremental_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lake events into a stored daily report in weekly batches and return the change log."""
    report = DailyReport(spark, new_folder(spark, "daily-report"))
    report.merge(read_table(spark, data_dir, "lake_events"), input_id="lake_events")
    return report.change_log()


def chart_daily_pm25_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily PM2.5 report and read it back as the trend chart's series."""
    return _build_chart_from_stored_report(spark, data_dir, AVG_PM25_BY_DAY)


def chart_top_no2_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the NO2 report and return the top ten sensors by mean NO2."""
    return _build_chart_from_stored_report(spark, data_dir, AVG_NO2_BY_SENSOR)


def chart_top_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exceedance report and return the top ten sensors by exceedance count."""
    return _build_chart_from_stored_report(spark, data_dir, PM25_EXCEEDANCES)


def chart_sensor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's first position and pollutant averages for the pollution map."""
    events_df = read_table(spark, data_dir, "lake_events")
    return sensor_map(
        events_df if charts.can_draw_map(events_df) else events_df.limit(0)
    )


def dashboard_results_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three reports in sequence and return a results page snapshot for each write."""
    output_dir = new_folder(spark, "reports")
    snapshots = []
    summary_df = checkpointed(summarise_lake(read_table(spark, data_dir, "lake_lines")))
    for refresh_no, report in enumerate(LAKE_REPORTS, 1):
        write_results(report.pick(summary_df), f"{output_dir}/{report.name}")
        page_df = charts.results_page(spark, output_dir)
        snapshots.append(page_df.select(lit(refresh_no).alias("refresh_no"), "*"))
    return union_all(snapshots)


def _build_and_write_report(
    spark: SparkSession, data_dir: str, report: Report, output_dir: str
) -> DataFrame:
    lines_df = read_table(spark, data_dir, "lake_lines")
    return report.pick(write_lake_reports(lines_df, output_dir, [report]).rows)


def _build_chart_from_stored_report(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    output_dir = new_folder(spark, "reports")
    _build_and_write_report(spark, data_dir, report, output_dir)
    return charts.build_chart_points(spark, output_dir, report)
