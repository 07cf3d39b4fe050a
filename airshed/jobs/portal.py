"""Batch jobs that run directly on the portal export: five reports, validation and sampling."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from airshed.jobs.outcome import JobResult, finish_job
from airshed.operators.headers import BATCH_RULES, HeaderRules
from airshed.operators.portal import (
    VALID,
    detect_mapping,
    drop_blank_rows,
    parse_readings,
    filter_valid_readings,
)
from airshed.operators.ranking import top_sensors
from airshed.operators.reports import (
    AVG_NO2_BY_SENSOR,
    AVG_PM25_BY_DAY,
    AVG_PM25_BY_SENSOR,
    LAKE_REPORTS,
    PM25_EXCEEDANCES,
    first_non_null,
    summarise,
)
from airshed.operators.sampling import exact_sample
from airshed.schema import PM25_LIMIT
from airshed.sources.files import replacing
from airshed.sources.results import write_csv
from airshed.workspace import checkpointed

_log = logging.getLogger(__name__)

SENSOR_MAP = "sensor_map_data"
DEFAULT_SAMPLE_SIZE = 100_000
DEFAULT_SEED = 42


def batch_reports(
    readings: DataFrame, limit: float = PM25_LIMIT
) -> dict[str, DataFrame]:
    """Build the five sorted reports from a single scan of the valid readings."""
    metadata_aggs = [
        first_non_null(name, "row_no")
        for name in ("sensor_name", "latitude", "longitude")
    ]
    summary = checkpointed(
        summarise(readings, LAKE_REPORTS, limit, extra=metadata_aggs)
    )
    geolocated_sensors = summary.dropna(
        subset=["sensor_id", "latitude", "longitude"]
    ).select("sensor_id", "sensor_name", "avg_pm25", "avg_no2", "latitude", "longitude")
    top_pm25 = top_sensors(AVG_PM25_BY_SENSOR.pick(summary), "avg_pm25")
    exceedances = PM25_EXCEEDANCES.pick(summary)
    return {
        AVG_PM25_BY_DAY.name: AVG_PM25_BY_DAY.pick(summary).orderBy("event_date"),
        AVG_NO2_BY_SENSOR.name: AVG_NO2_BY_SENSOR.pick(summary).orderBy("sensor_id"),
        "top_pm25_sensors": top_pm25.orderBy("rank_no").drop("rank_no"),
        PM25_EXCEEDANCES.name: exceedances.orderBy(
            desc("exceedance_count"), "sensor_id"
        ),
        SENSOR_MAP: geolocated_sensors.orderBy("sensor_id"),
    }


def write_batch_reports(
    export: DataFrame,
    output_dir: str,
    only: Sequence[str] | None = None,
    limit: float = PM25_LIMIT,
    rules: HeaderRules = BATCH_RULES,
    single_file: bool = False,
) -> dict[str, DataFrame]:
    """Write and return all five reports, or those in ``only``, one CSV directory per report name."""
    _log.info("Column mapping: %s", detect_mapping(export, rules))
    reports = batch_reports(filter_valid_readings(parse_readings(export, rules)), limit)
    selected_reports = {name: reports[name] for name in only or reports}
    for name, report_df in selected_reports.items():
        write_csv(report_df, f"{output_dir}/{name}", single_file=single_file)
    return selected_reports


def validate_export(
    export: DataFrame, output_dir: str, rules: HeaderRules = BATCH_RULES
) -> JobResult:
    """Write valid rows to ``readings`` and invalid rows, with their verdict, to ``quarantine``."""
    parsed_df = checkpointed(parse_readings(export, rules))
    replacing(filter_valid_readings(parsed_df), f"{output_dir}/readings").save(
        format="parquet"
    )
    rejected_df = parsed_df.filter(col("verdict") != VALID)
    replacing(rejected_df, f"{output_dir}/quarantine").save(format="parquet")
    verdict_counts = dict(parsed_df.groupBy("verdict").count().collect())
    return finish_job("validation", parsed_df, **verdict_counts)


def write_sample(
    export: DataFrame,
    output_dir: str,
    size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> JobResult:
    """Write a random sample of non-blank rows to ``sample`` as CSV, preserving values and order."""
    sampled_rows = exact_sample(drop_blank_rows(export), "row_no", size, seed)
    sample_df = checkpointed(sampled_rows)
    write_csv(sample_df.orderBy("row_no").drop("row_no"), f"{output_dir}/sample")
    return finish_job("sample", sample_df, rows_saved=sample_df.count())
