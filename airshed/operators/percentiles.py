"""Exact percentiles for groups of any size.

Spark's built-in exact ``percentile`` holds a group's values in the memory of one task. This module
uses a histogram to find the bin that contains each target rank, and sorts only those bins.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    exists,
    floor,
    lit,
    log1p,
    signum,
    when,
)

# Log-scale bins are about 0.1% as wide as their values, which bounds the bin count for any doubles.
_BINS_PER_LOG_UNIT = 1024


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of each value per group, excluding null keys and values."""
    return (
        df.dropna(subset=[*group_cols, value_col])
        .groupBy(*group_cols, value_col)
        .count()
    )


def exact_percentiles(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's ``value_count`` and named percentiles from :func:`value_counts` output.

    Uses the nearest-rank method: percentile ``p`` of ``n`` values is the one at ascending rank
    ``ceil(p * n / 100)``. It is always an observed value, and the 50th percentile is the lower median.
    """
    signed_log = signum(value_col) * log1p(F.abs(value_col))
    # A non-nullable bin avoids an inferred null filter on one join side, so both reuse one shuffle.
    bin_id = coalesce(floor(signed_log * _BINS_PER_LOG_UNIT), lit(0))
    binned_df = counts_df.withColumn("band", bin_id)

    group_window = Window.partitionBy(*group_cols)
    target_ranks = {
        name: percentile_position(percentile, col("value_count"))
        for name, percentile in percentiles.items()
    }
    preceding_count = col("before")
    bin_size = col("size")
    contains_target_rank = exists(
        array(*target_ranks.values()),
        lambda rank: (rank - preceding_count).between(1, bin_size),
    )
    target_bins_df = (
        binned_df.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("size"))
        .withColumn(
            "before", F.sum(bin_size).over(group_window.orderBy("band")) - bin_size
        )
        .withColumn("value_count", F.sum(bin_size).over(group_window))
        .filter(contains_target_rank)
    )
    bin_window = Window.partitionBy(*group_cols, "band").orderBy(value_col)
    return (
        binned_df.join(target_bins_df, [*group_cols, "band"])
        .withColumn("up_to", preceding_count + F.sum("count").over(bin_window))
        .groupBy(*group_cols, "value_count")
        .agg(
            *[
                F.min(when(col("up_to") >= rank, col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            ]
        )
    )


def percentile_position(percentile: int, count: Column) -> Column:
    """Return the 1-based rank of a percentile among ``count`` values, using integer arithmetic."""
    return call_function("div", count * percentile + 99, lit(100))
