"""Readers for raw files: lake folders and CSV exports.

A path may be a file or a folder. Folders are read recursively; a lake written by a stream is read
through its commit log, so files from uncommitted batches are ignored.

Jobs only need the relative order of lines, so ``line_id`` is a sortable struct built in a single
scan. Consecutive line numbers need an extra pass and are computed only for user-facing output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    xxhash64,
)

from airshed.errors import MalformedInputError
from airshed.functions.text import null_if_empty
from airshed.operators.frames import broadcast_if_small, column_named
from airshed.operators.ranking import with_running_totals
from airshed.schema import ARRIVAL_KEY
from airshed.session import configure
from airshed.sources.files import StoragePath

_PART_FILE_GLOB = "part*"
_RESERVED_COLUMNS = (
    "line_id line_no overall_no file_id file_path split split_key serial".split()
)
_ARRIVAL_PREFIX_PATTERN = rf'\A\{{"{ARRIVAL_KEY}":"([^"]*+)"'

# By default, a stream skips new files that are a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line as ``line_text``, with its ``file_path`` relative to ``path``."""
    return _read_text_files(spark, path).select(
        _relative_file_path(spark, path), "line_text"
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, with a ``line_id`` that sorts by path and then by line."""
    return _with_line_id(
        _read_text_files(spark, path), _relative_file_path(spark, path)
    )


def read_lake_parts(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_ordered_lines`, for a lake's part files.

    Streaming output has random file names, so lines written by the ingest job sort by message
    arrival, after all other lines. The order is stored in the data, so copying preserves it.
    """
    arrival_key = null_if_empty(regexp_extract("line_text", _ARRIVAL_PREFIX_PATTERN, 1))
    return _with_line_id(
        _read_text_files(spark, path, _PART_FILE_GLOB),
        _relative_file_path(spark, path),
        arrival_key,
    )


def stream_lake_parts(spark: SparkSession, path: str) -> DataFrame:
    """Stream a lake's part files as ``file_path`` and ``line_text``, reading each file once."""
    reader = (
        configure(spark)
        .readStream.schema("line_text string")
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    lines = reader.text(path, recursiveFileLookup=True, pathGlobFilter=_PART_FILE_GLOB)
    return lines.select(_relative_file_path(spark, path), "line_text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, with line numbers computed in an extra pass.

    Adds ``file_id`` and ``line_id``, numbered from 1 in path order, and ``line_no``, numbered
    from 1 within each file.
    """
    lines = read_ordered_lines(spark, path)
    return with_line_numbers(lines, lines).select(
        col("overall_no").alias("line_id"),
        "file_id",
        "file_path",
        "line_no",
        "line_text",
    )


def read_export(
    spark: SparkSession, path: str, multi_line: bool = False, counted: bool = True
) -> DataFrame:
    """Read CSV files that share a header as string columns, with ``row_no`` as the line order.

    With ``multi_line``, quoted fields may contain line breaks, but each file is read by one task.
    With ``counted=False``, ``row_no`` is a sort key rather than a number, which saves a pass.
    """
    reader = configure(spark).read.options(
        header=True, escape='"', multiLine=multi_line, recursiveFileLookup=True
    )
    raw_df = reader.csv(path)
    if len(raw_df.inputFiles()) > 1:
        # Spark would otherwise map every file's fields to the first header by position.
        raw_df = reader.csv(path, raw_df.schema, enforceSchema=False)
    if not raw_df.columns:
        raise MalformedInputError(f"{path} has no header line.")
    if "row_no" in raw_df.columns:
        raise MalformedInputError(
            f"{path} has a column row_no; that name is taken by the reader."
        )
    # Rename only conflicting columns: Catalyst's constraints double with each renamed column.
    temp_names = {
        name: f"_cell_{name}"
        for name in raw_df.columns
        if name.lower() in _RESERVED_COLUMNS
    }
    renamed_df = raw_df.withColumnsRenamed(temp_names) if temp_names else raw_df
    indexed_df = _with_line_id(renamed_df, _relative_file_path(spark, path))
    if counted:
        indexed_df = with_line_numbers(indexed_df, indexed_df).withColumn(
            "line_id", col("overall_no")
        )
    export_df = indexed_df.select(
        col("line_id").alias("row_no"), *map(column_named, renamed_df.columns)
    )
    return export_df.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


def with_line_numbers(lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add ``line_no``, ``overall_no`` and ``file_id`` to ``lines``, a subset of ``all_lines``.

    ``all_lines`` must contain every line of its files. Lines are counted per file split, and
    only those counts are sorted.
    """
    split_key = xxhash64("line_id.file_path", "line_id.split").alias("split_key")
    split_stats = all_lines.groupBy(
        split_key, "line_id.file_path", "line_id.split"
    ).agg(count("*").alias("size"), F.max("line_id.serial").alias("last_serial"))
    file_running_total = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = with_running_totals(
        split_stats.withColumn("line_no", file_running_total),
        ["file_path", "split"],
        overall_no=col("size"),
        file_id=(col("line_no") == col("size")).cast("int"),
    )
    number_cols = ("line_no", "overall_no")
    offsets = offsets.select(
        "split_key",
        "file_id",
        *[(col(n) - col("last_serial")).alias(n) for n in number_cols],
    )
    joined_df = (
        lines.select("*", split_key)
        .join(broadcast_if_small(offsets), "split_key")
        .drop("split_key")
    )
    return joined_df.withColumns(
        {n: col(n) + col("line_id.serial") for n in number_cols}
    )


def _read_text_files(spark: SparkSession, path: str, file_glob: str = "*") -> DataFrame:
    reader = configure(spark).read.schema("line_text string")
    return reader.text(path, recursiveFileLookup=True, pathGlobFilter=file_glob)


def _with_line_id(
    source_df: DataFrame, file_path: Column, arrival_key: Column | None = None
) -> DataFrame:
    """Add ``file_path`` and ``line_id``, whose ``serial`` field is consecutive within a split."""
    id_fields = {
        **({} if arrival_key is None else {ARRIVAL_KEY: arrival_key}),
        "file_path": file_path,
        "split": col("_metadata.file_block_start"),
        "serial": monotonically_increasing_id(),
    }
    source_cols = map(column_named, source_df.columns)
    indexed_df = source_df.select(
        *[value.alias(name) for name, value in id_fields.items()], "*"
    )
    return indexed_df.select(
        struct(*id_fields).alias("line_id"), "file_path", *source_cols
    )


def _relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return the file path relative to ``root``, so parent folders cannot make it look hidden."""
    location = StoragePath(spark, root)
    depth = location.depth() if location.is_folder() else location.depth() - 1
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/"
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    return url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_path")
