"""General helpers that control how Spark executes a plan without changing its result."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    StringType,
    StructField,
    StructType,
)

from airshed.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.airshed.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_FIELD_BYTES = 8
_MAX_UNICODE_CHAR = "\U0010ffff"
_ROWS_PER_TASK = 250_000
_MAX_TASKS = 4096


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parser
    would run once for the filter and again for the value. Passing the values through a
    single-row generator prevents that, while filters on other columns still reach the scan.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def checkpoint_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed ``rows`` and whether their measured size allows a broadcast."""
    checkpointed_df, can_broadcast, _ = _checkpoint_with_metrics(rows)
    return checkpointed_df, can_broadcast


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Choose the join strategy for a DataFrame that is usually small but grows with the data.

    The DataFrame is checkpointed and measured. Within the limit, it is broadcast to avoid shuffling
    the other side. Otherwise it gets a sort-merge join hint, which lets AQE split skewed partitions.
    """
    checkpointed_df, can_broadcast = checkpoint_and_check_size(rows)
    return (
        broadcast(checkpointed_df) if can_broadcast else checkpointed_df.hint("merge")
    )


def build_key_filter(
    keys_df: DataFrame, sorted_by: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to ``keys_df``, pruning rows before any shuffle.

    The min/max range of the first key column is pushed down to the file scan. With ``sorted_by``,
    the range applies to that string column instead, whose values must start with the key. The keys
    are broadcast if they are small enough.
    """
    lower_key = col(keys_df.columns[0])
    upper_key = concat(lower_key, lit(_MAX_UNICODE_CHAR)) if sorted_by else lower_key
    distinct_keys_df, can_broadcast, bounds = _checkpoint_with_metrics(
        keys_df.dropna().distinct(), low=F.min(lower_key), high=F.max(upper_key)
    )
    in_bounds = col(sorted_by or keys_df.columns[0]).between(
        bounds["low"], bounds["high"]
    )
    hinted_keys_df = (
        broadcast(distinct_keys_df) if can_broadcast else distinct_keys_df.hint("merge")
    )
    return lambda rows: rows.filter(in_bounds).join(
        hinted_keys_df, keys_df.columns, "left_semi"
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort ``row_count`` rows at a steady task size.

    The estimate is capped at ``_MAX_TASKS`` or the session's shuffle partition count, whichever is
    larger, but is never below the default parallelism.
    """
    max_tasks = max(_MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(
        spark.sparkContext.defaultParallelism,
        min(-(-row_count // _ROWS_PER_TASK), max_tasks),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that Catalyst can optimise as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def column_named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _checkpoint_with_metrics(
    rows: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, bool, dict]:
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in rows.schema), lit(_FIELD_BYTES)
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        rows, size=F.sum(row_bytes), **metric_exprs
    )
    limit = rows.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return checkpointed_df, (metrics["size"] or 0) <= int(limit), metrics


def _estimate_field_bytes(field: StructField) -> Column:
    value = column_named(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(_FIELD_BYTES)
    return _FIELD_BYTES + coalesce(octet_length(value), lit(0)).cast("bigint")
