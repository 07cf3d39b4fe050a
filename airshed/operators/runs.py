"""Detect runs of consecutive rows (gaps and islands) in series of any length.

A window partitioned by sensor would put all of its readings in one task. Instead, ordered rows are
split into chunks at sampled boundaries, which may fall even within one second of one sensor. Runs
are detected within each chunk using one shuffle, then merged across chunk boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from airshed.operators.frames import estimate_task_count
from airshed.workspace import checkpointed, checkpoint_with_metrics

ContinuationPredicate = Callable[[Column, Column], Column]
# An aggregate that can merge its own partial results, such as F.sum or F.max, and its input column.
AggregateSpec = tuple[Callable[[str], Column], str]

_LEAST_CHUNK_ROWS = 100_000
_CHUNKS_PER_PARTITION = 16


def find_sensor_runs(
    events: DataFrame,
    columns: Sequence[str],
    continues: ContinuationPredicate,
    totals: Mapping[str, AggregateSpec] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Apply :func:`find_runs` per sensor to timestamped lake events, retaining ``columns``."""
    order_by = ["event_ts", "event_seq"]
    df = events.select("sensor_id", *order_by, *columns)
    return find_runs(df, ["sensor_id"], order_by, continues, totals, keep)


def run_extent_columns() -> list[Column]:
    """Return the columns describing the extent of a run from :func:`find_sensor_runs`."""
    return [
        col("sensor_id"),
        col("first.event_seq").alias("first_seq"),
        col("first.event_ts").alias("start_ts"),
        col("last.event_ts").alias("end_ts"),
        col("row_count").alias("reading_count"),
    ]


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues: ContinuationPredicate,
    totals: Mapping[str, AggregateSpec] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run in which ``continues(previous_row, row)`` is true.

    ``order_by`` is a time column followed by columns that uniquely identify a row; none may
    contain nulls. The result has the ``keys``, the ``totals`` and:

    * ``run_no``: the 1-based position among all runs for the key, before filtering;
    * ``first`` and ``last``: the run's first and last rows as structs;
    * ``row_count`` and ``time_count``: the number of rows and of distinct times;
    * ``next_start``: the start time of the key's next run, or null.

    ``keep`` filters the runs by ``first``, ``last``, the counts or the totals. It is applied as
    early as possible to avoid checkpointing and shuffling discarded runs.
    """
    totals = totals or {}
    keep = lit(True) if keep is None else keep
    at_boundary = (col("piece_no") == 1) | col("next_start").isNull()
    partial_runs = checkpointed(
        _find_partial_runs(df, keys, order_by, continues, totals).filter(
            at_boundary | keep
        )
    )

    duplicate_time_count = ((col("piece_no") == 1) & col("shares_time")).cast("int")
    return (
        partial_runs.join(
            _link_adjacent_chunks(
                partial_runs.filter(at_boundary), keys, order_by[0], continues
            ),
            [*keys, "chunk"],
        )
        .groupBy(*keys, (col("runs_before") + col("piece_no")).alias("run_no"))
        .agg(
            min_by("first", "chunk").alias("first"),
            max_by("last", "chunk").alias("last"),
            F.sum("row_count").alias("row_count"),
            F.sum(col("time_count") - duplicate_time_count).alias("time_count"),
            max_by(coalesce("next_start", "next_chunk_start"), "chunk").alias(
                "next_start"
            ),
            *[agg_func(name).alias(name) for name, (agg_func, _) in totals.items()],
        )
        .filter(keep)
    )


def _find_partial_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    continues: ContinuationPredicate,
    totals: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Find the runs within each chunk, numbered from 1 in ``piece_no``."""
    time_col = order_by[0]
    fields = [name for name in df.columns if name not in keys]
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(*order_by)
    previous = struct(*[lag(name).over(chunk_window).alias(name) for name in fields])
    is_run_start = ~coalesce(continues(col("previous"), struct(*fields)), lit(False))
    cumulative_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _partition_by_chunk(df, keys, order_by)
        .withColumns(
            {
                "previous": previous,
                "place": row_number().over(chunk_window),
                "next_start": lead(time_col).over(chunk_window),
            }
        )
        .withColumn("piece_no", count_if(is_run_start).over(cumulative_window))
        .groupBy(*keys, "chunk", "piece_no")
        .agg(
            struct(*[min_by(name, "place").alias(name) for name in fields]).alias(
                "first"
            ),
            struct(*[max_by(name, "place").alias(name) for name in fields]).alias(
                "last"
            ),
            count("*").alias("row_count"),
            count_if(is_run_start | (col("previous")[time_col] != col(time_col))).alias(
                "time_count"
            ),
            max_by("next_start", "place").alias("next_start"),
            *[
                agg_func(column).alias(name)
                for name, (agg_func, column) in totals.items()
            ],
        )
    )


def _partition_by_chunk(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``chunk`` and repartition, scaling the partition count to the estimated row count.

    A task holds all of its partial runs in memory, up to one per row. The row count is estimated
    by sampling on the row id, so the scan only parses timestamps for sampled rows.
    """
    sample = _sample_by_hash(df, order_by).select(*keys, *order_by)
    sample, metrics = checkpoint_with_metrics(sample, drawn=count("*"))
    if not metrics["drawn"]:
        return df.withColumn("chunk", lit(0))
    num_tasks = estimate_task_count(
        df.sparkSession, metrics["drawn"] * _LEAST_CHUNK_ROWS
    )
    chunk = _chunk_no(sample, keys, order_by, num_tasks)
    return df.withColumn("chunk", chunk).repartition(num_tasks, *keys, "chunk")


def _sample_by_hash(
    df: DataFrame, order_by: Sequence[str], downsample_factor: int = 1
) -> DataFrame:
    return df.filter(
        xxhash64(*order_by[1:]) % (_LEAST_CHUNK_ROWS * downsample_factor) == 0
    )


def _chunk_no(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], num_tasks: int = 1
) -> Column:
    """Count the sampled chunk boundaries at or before each row, using binary search.

    Boundaries are downsampled to a few per task or shuffle partition before being collected.
    """
    sample = _sample_by_hash(df, order_by).select(*keys, *order_by)
    sort_key = struct(*keys, *order_by)
    num_partitions = max(
        num_tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    downsampled = _sample_by_hash(
        sample, order_by, -(-sample.count() // (_CHUNKS_PER_PARTITION * num_partitions))
    )
    num_bounds, bounds_json = downsampled.agg(
        count("*"), to_json(sort_array(collect_set(sort_key)))
    ).first()
    bounds = from_json(lit(bounds_json), ArrayType(sample.schema))

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds, index + step - 1) <= sort_key, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in range(num_bounds.bit_length(), -1, -1)]
    return aggregate(lit(steps), lit(0), advance)


def _link_adjacent_chunks(
    boundary_runs: DataFrame,
    keys: Sequence[str],
    time_col: str,
    continues: ContinuationPredicate,
) -> DataFrame:
    """Return the run offset and boundary metadata for merging runs, one row per key and chunk."""
    chunks = boundary_runs.groupBy(*keys, "chunk").agg(
        min_by("first", "piece_no").alias("first"),
        max_by("last", "piece_no").alias("last"),
        F.max("piece_no").alias("pieces"),
    )
    key_window = Window.partitionBy(*keys).orderBy("chunk")
    previous = col("previous")
    first = col("first")
    is_continuation = coalesce(continues(previous, first), lit(False))
    cumulative_runs = F.sum(col("pieces") - is_continuation.cast("int")).over(
        key_window
    )
    return chunks.withColumn("previous", lag("last").over(key_window)).select(
        *keys,
        "chunk",
        (cumulative_runs - col("pieces")).alias("runs_before"),
        (is_continuation & (previous[time_col] == first[time_col])).alias(
            "shares_time"
        ),
        lead(first[time_col]).over(key_window).alias("next_chunk_start"),
    )
