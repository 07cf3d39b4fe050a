"""Upsert CSV exports into the serving table and record a per-file load audit.

Files are read in parallel and merged in a single write, but with sequential load semantics:
a key is inserted by the first file that contains it and updated by each later one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    struct,
    when,
)

from airshed.jobs.outcome import JobResult, finish_job
from airshed.jobs.serving import (
    extract_export_measurements,
    filter_loadable_rows,
    report_rejected_files,
)
from airshed.operators.exports import extract_file_headers, get_file_key_column
from airshed.operators.frames import build_key_filter
from airshed.operators.headers import SERVING_RULES, HeaderRules, bind_headers
from airshed.operators.ranking import with_running_totals
from airshed.operators.serving import with_row_key
from airshed.schema import SERVING_CELLS
from airshed.sources.results import write_csv
from airshed.sources.serving_table import ServingTable
from airshed.workspace import checkpointed, checkpoint_with_metrics

_COUNT_COLUMNS = ("rows_written", "rows_skipped", "keys_added", "keys_replaced")


def load_exports(
    lines: DataFrame,
    table: ServingTable,
    report_dir: str,
    initial: DataFrame | None = None,
    rules: HeaderRules = SERVING_RULES,
) -> JobResult:
    """Load the files that have all six required fields, in file order, and return the load audit.

    If the table does not exist yet, it is seeded from ``initial``. The audit is also written
    under ``report_dir``, alongside the list of rejected files.
    """
    file_col = get_file_key_column(lines)
    bindings = checkpointed(bind_headers(extract_file_headers(lines), rules))
    rejected_count = report_rejected_files(bindings, report_dir)
    keyed_df = with_row_key(extract_export_measurements(lines, bindings, rules))
    keyed_df = checkpointed(
        keyed_df.select(file_col, "line_id", "row_key", *SERVING_CELLS)
    )

    existing_df = table.read() if initial is None or table.exists() else initial
    sum_exprs = {name: coalesce(F.sum(name), lit(0)) for name in _COUNT_COLUMNS}
    audit_df, totals = checkpoint_with_metrics(
        _build_load_audit(bindings, keyed_df, existing_df, file_col), **sum_exprs
    )
    table.load(
        filter_loadable_rows(
            keyed_df.withColumn("line_id", struct(file_col, "line_id"))
        ),
        initial,
    )
    write_csv(audit_df.orderBy(file_col), f"{report_dir}/ledger")
    return finish_job("export load", audit_df, **totals, files_refused=rejected_count)


def _build_load_audit(
    bindings: DataFrame, keyed_df: DataFrame, existing_df: DataFrame, file_col: str
) -> DataFrame:
    row_counts = keyed_df.groupBy(file_col).agg(
        count("row_key").alias("rows_written"),
        count_if(col("row_key").isNull()).alias("rows_skipped"),
        count_distinct("row_key").alias("keys"),
    )
    first_file_per_key = (
        keyed_df.dropna(subset="row_key")
        .groupBy("row_key")
        .agg(F.min(file_col).alias(file_col))
    )
    existing_keys = build_key_filter(first_file_per_key.select("row_key"))(
        existing_df.select("row_key")
    )
    insert_counts = (
        first_file_per_key.join(existing_keys, "row_key", "left_anti")
        .groupBy(file_col)
        .count()
    )
    file_stats = (
        bindings.select(file_col, get("missing_fields", 0).alias("missing_field"))
        .join(row_counts, file_col, "left")
        .join(insert_counts.withColumnRenamed("count", "keys_added"), file_col, "left")
        .fillna(0)
        .withColumn("keys_replaced", col("keys") - col("keys_added"))
    )
    return with_running_totals(file_stats, [file_col], growth=col("keys_added")).select(
        file_col,
        when(col("missing_field").isNull(), "loaded")
        .otherwise("failed")
        .alias("status"),
        "missing_field",
        *_COUNT_COLUMNS,
        (col("growth") + existing_df.count()).alias("table_rows"),
    )
