"""Queries that load, audit and read the serving table."""

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import serving as loading
from airshed.jobs.export_load import load_exports
from airshed.operators import lookups
from airshed.operators.serving import (
    audit_cells,
    flatten_column_families,
    find_key_collisions,
    reconcile,
)
from airshed.sources.serving_table import ServingTable
from airshed.sources.tables import read_table
from airshed.workspace import new_folder


def serving_bulk_file_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table's bulk-load file from the JSON lake."""
    output_dir = new_folder(spark, "bulk")
    bulk_df = loading.prepare_lake_rows(
        read_table(spark, data_dir, "lake_lines"), output_dir
    ).rows
    loading.write_bulk_file(bulk_df, output_dir)
    return bulk_df


def serving_bulk_file_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the serving table's bulk-load file from CSV exports with differing headers."""
    output_dir = new_folder(spark, "bulk")
    bulk_df = loading.prepare_export_rows(
        read_table(spark, data_dir, "export_lines"), output_dir
    ).rows
    loading.write_bulk_file(bulk_df, output_dir)
    return bulk_df


def serving_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON lake into a copy of the serving table, keeping the latest row per key."""
    work_dir = new_folder(spark, "serving")
    updates_df = loading.prepare_lake_rows(
        read_table(spark, data_dir, "lake_lines"), work_dir
    ).rows
    table = ServingTable(spark, f"{work_dir}/table")
    table.load(updates_df, initial=_read_serving_store(spark, data_dir))
    return table.read().select("row_key", *flatten_column_families())


def exports_to_serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a copy of the serving table and return per-file load results."""
    lines_df = read_table(spark, data_dir, "export_lines")
    work_dir = new_folder(spark, "serving")
    table = ServingTable(spark, f"{work_dir}/table")
    return load_exports(
        lines_df, table, work_dir, initial=_read_serving_store(spark, data_dir)
    ).rows


def serving_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the written, skipped and unparsable lines for each lake file in a load."""
    return loading.audit_load(read_table(spark, data_dir, "lake_lines")).rows


def serving_scan_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table's first ten rows in row key order."""
    return lookups.scan(_read_serving_store(spark, data_dir))


def serving_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with data quality issues per day.

    Checks for non-numeric measures, missing pollutants or coordinates, and a date or hour that
    does not match the row key.
    """
    return audit_cells(_read_serving_store(spark, data_dir))


def serving_point_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the row matching each request's sensor and timestamp, to the second."""
    return lookups.point_lookups(
        _read_serving_requests(spark, data_dir), _read_serving_store(spark, data_dir)
    )


def serving_range_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows matching each request's sensor and time range."""
    return lookups.range_scans(
        _read_serving_requests(spark, data_dir), _read_serving_store(spark, data_dir)
    )


def serving_as_of_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each request's sensor as of the requested timestamp."""
    return lookups.as_of_lookups(
        _read_serving_requests(spark, data_dir), _read_serving_store(spark, data_dir)
    )


def serving_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List row keys shared by multiple lake events, of which a load keeps only one."""
    return find_key_collisions(read_table(spark, data_dir, "lake_events"))


def lake_serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys whose rows are missing or mismatched between the lake and the serving table."""
    return reconcile(
        read_table(spark, data_dir, "lake_events"), _read_serving_store(spark, data_dir)
    )


def _read_serving_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_store")


def _read_serving_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_requests")
