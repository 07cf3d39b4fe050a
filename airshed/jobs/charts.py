"""Build small chart datasets from stored reports and the data lake."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from airshed.jobs.lake_reports import read_report
from airshed.operators.frames import union_all
from airshed.operators.ranking import top_sensors
from airshed.operators.reports import (
    AVG_NO2_BY_SENSOR,
    AVG_PM25_BY_DAY,
    LAKE_REPORTS,
    PM25_EXCEEDANCES,
    Report,
    sensor_map,
)
from airshed.sources.results import write_csv

_log = logging.getLogger(__name__)

_CHART_NAMES = {
    AVG_PM25_BY_DAY: "pm25_by_day",
    AVG_NO2_BY_SENSOR: "top_no2_sensors",
    PM25_EXCEEDANCES: "top_exceedances",
}
_MAP_FIELDS = ["sensor_id", "latitude", "longitude"]


def build_chart_points(
    spark: SparkSession, results_dir: str, report: Report, missing_ok: bool = False
) -> DataFrame:
    """Return a stored report's chart points: all days numbered by date, or the top ten sensors."""
    report_df = read_report(spark, results_dir, report, missing_ok)
    if report.key == "sensor_id":
        return top_sensors(report_df, report.figure)
    # An unpartitioned window is safe: there is one row per day regardless of lake size.
    return report_df.select(
        row_number().over(Window.orderBy(report.key)).alias("point_no"), "*"
    )


def list_stored_reports(spark: SparkSession, results_dir: str) -> list[Report]:
    """Return the reports that have result files, logging a warning if there are none."""
    stored_reports = [
        r for r in LAKE_REPORTS if read_report(spark, results_dir, r, True).inputFiles()
    ]
    if not stored_reports:
        _log.warning("%s holds no report yet. Run lake-reports first.", results_dir)
    return stored_reports


def results_page(spark: SparkSession, results_dir: str) -> DataFrame:
    """Build the data points for the three dashboard panels from the available reports.

    A panel with a missing or empty report gets one placeholder row with ``point_no`` 0.
    """
    stored_reports = list_stored_reports(spark, results_dir)
    placeholder_df = spark.sql(
        "SELECT 0 point_no, string(null) point_key, double(null) point_value"
    )

    def build_panel(report: Report) -> DataFrame:
        points = placeholder_df
        if report in stored_reports:
            chart_df = build_chart_points(spark, results_dir, report)
            points = points.union(
                chart_df.select(chart_df[0], chart_df[1].cast("string"), chart_df[2])
            )
        return points.select(lit(report.name).alias("panel"), "*")

    page_df = union_all(map(build_panel, LAKE_REPORTS))
    has_points = F.max("point_no").over(Window.partitionBy("panel")) > 0
    is_shown = (col("point_no") > 0) == has_points
    return page_df.withColumn("is_shown", is_shown).filter("is_shown").drop("is_shown")


def can_draw_map(events: DataFrame) -> bool:
    """Check whether any event has a sensor id and coordinates, logging a warning if none does."""
    missing_fields = [field for field in _MAP_FIELDS if field not in events.columns]
    if missing_fields:
        _log.warning(
            "Skipping the sensor map: the lake has no %s.",
            " and no ".join(missing_fields),
        )
    elif events.select(*_MAP_FIELDS).dropna().isEmpty():
        _log.warning(
            "Skipping the sensor map: the lake has no event with a sensor and position."
        )
    else:
        return True
    return False


def write_chart_data(
    spark: SparkSession,
    results_dir: str,
    output_dir: str,
    events: DataFrame | None = None,
    missing_ok: bool = False,
) -> list[str]:
    """Write the trend, ranking and (given ``events``) map datasets, and return their names.

    A missing report raises an error unless ``missing_ok`` is set, which skips its chart.
    """
    reports = list_stored_reports(spark, results_dir) if missing_ok else LAKE_REPORTS
    charts = {
        _CHART_NAMES[report]: build_chart_points(spark, results_dir, report)
        for report in reports
    }
    if events is not None and can_draw_map(events):
        charts["sensor_map"] = sensor_map(events).orderBy("sensor_id")
    for name, chart_df in charts.items():
        write_csv(chart_df, f"{output_dir}/{name}")
    return list(charts)
