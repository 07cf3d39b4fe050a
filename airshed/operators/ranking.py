"""Ranking, top-N and deduplication operators that avoid sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from airshed.operators.frames import broadcast_if_small
from airshed.workspace import checkpointed

Order = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id() uses for the row index in a partition.
_SERIAL_BITS = 33


def top_n_rows(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1 in a leading column.

    Each task keeps only its local top rows, so the window sees at most ``n`` rows.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(rank_col), "*")


def top_sensors(df: DataFrame, metric_col: str, n: int = 10) -> DataFrame:
    """Rank the ``n`` sensors with the highest ``metric_col``, breaking ties by the smaller id."""
    metrics = df.select("sensor_id", metric_col).dropna()
    return top_n_rows(metrics, [desc(metric_col), "sensor_id"], n, "rank_no")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    For ``n`` below 1000, Spark applies the group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire last row by ``order_by``, including its nulls."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(*df.columns)


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, globally or per group, with one shuffle and no large window.

    After sorting, each partition numbers its rows locally and adds a per-partition offset.
    """
    partition_id = shiftright("_serial", _SERIAL_BITS).alias("_task")
    sorted_df = df.orderBy(*keys, *order_by).withColumn(
        "_serial", monotonically_increasing_id()
    )
    # Range boundaries are sampled, so the counts and the rows must come from the same checkpoint.
    sorted_df = checkpointed(sorted_df).select("*", partition_id)
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_task"))
    offsets = (
        sorted_df.groupBy(*keys, "_task")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(*keys, "_task", (cumulative_count - col("_last")).alias("_shift"))
    )
    joined = sorted_df.join(broadcast_if_small(offsets), [*keys, "_task"])
    return joined.select(
        (col("_serial") + col("_shift")).alias(output_col), *df.columns
    )


def with_running_totals(df: DataFrame, order_by: Order, **amounts: Column) -> DataFrame:
    """Add each amount's cumulative sum using range partitioning. ``order_by`` must be unique."""
    partitioned = df.withColumns(amounts).repartitionByRange(*order_by)
    partitioned = checkpointed(partitioned.withColumn("_range", spark_partition_id()))
    sums = partitioned.groupBy("_range").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    offsets = [
        (F.sum(n).over(Window.orderBy("_range")) - col(n)).alias(n) for n in amounts
    ]
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    return (
        partitioned.join(
            sums.select("_range", struct(*offsets).alias("_before")), "_range"
        )
        .withColumns(
            {n: col("_before")[n] + F.sum(n).over(partition_window) for n in amounts}
        )
        .drop("_range", "_before")
    )
