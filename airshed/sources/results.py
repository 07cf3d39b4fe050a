"""Text outputs: tab-separated result folders and CSV reports. Reruns overwrite earlier output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count

from airshed.errors import NoResultsError
from airshed.functions.numbers import number
from airshed.operators.frames import create_empty_df
from airshed.session import configure
from airshed.sources.files import StoragePath, replacing

# Spark's defaults would trim values and escape quotes with a backslash.
_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Reducer output from a legacy job, if present, takes precedence over other part files.
_RESULT_FILE_GLOBS = ("part-r-*", "part*")
_SMALL_RESULT_BYTES = 64 * 1024 * 1024


def write_csv(
    df: DataFrame, path: str, header: bool = True, single_file: bool = False
) -> None:
    """Write CSV with values unchanged and nulls as empty fields.

    ``single_file`` writes from a single task, so use it only for small reports.
    """
    output_df = df.coalesce(1) if single_file else df
    replacing(output_df, path).save(
        format="csv", header=header, **_VERBATIM_CSV_OPTIONS
    )


def write_results(df: DataFrame, path: str) -> None:
    """Write ``key<TAB>value`` lines without a header, sorted by key across the part files."""
    replacing(df.orderBy(df.columns[0]), path).save(
        format="csv", sep="\t", **_VERBATIM_CSV_OPTIONS
    )


def read_results(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    drop_comma_keys: bool = True,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a result folder as key and value columns of the given SQL types.

    Rows that fail to cast are dropped. By default, so are keys containing a comma, which usually
    indicates a raw CSV line that leaked into a report. A folder without result files raises an
    error unless ``missing_ok`` is set, in which case the result is empty (e.g. for a dashboard
    opened before the first report has run).
    """
    key, value = column_types
    schema = f"{key} string, {value} string"
    raw_df = _read_result_files(configure(spark), path, schema)
    if raw_df is None:
        if not missing_ok:
            raise NoResultsError(f"{path} holds no result file. Run its report first.")
        raw_df = create_empty_df(spark, schema)
    if drop_comma_keys:
        raw_df = raw_df.filter(~col(key).contains(","))
    typed_cols = [
        (
            number(col(name)) if sql_type == "double" else col(name).try_cast(sql_type)
        ).alias(name)
        for name, sql_type in column_types.items()
    ]
    return raw_df.select(*typed_cols).dropna()


def _read_result_files(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    folder = StoragePath(spark, path)
    for file_glob in _RESULT_FILE_GLOBS if folder.exists() else ():
        options = {
            "lineSep": "\n",
            "recursiveFileLookup": True,
            "pathGlobFilter": file_glob,
        }
        lines = spark.read.text(path, **options)
        if lines.inputFiles():
            # A quoted ID may contain a line break, but multiLine limits reads to one task per file.
            # For large results, enable it only if some line has unbalanced quotes.
            unbalanced_lines = lines.filter(regexp_count("value", lit('"')) % 2 == 1)
            multi_line = (
                folder.size_in_bytes() <= _SMALL_RESULT_BYTES
                or not unbalanced_lines.isEmpty()
            )
            return spark.read.csv(
                path,
                schema,
                "\t",
                multiLine=multi_line,
                **options,
                **_VERBATIM_CSV_OPTIONS,
            )
    return None
