"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import logging
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from airshed.errors import ConfigurationError
from airshed.session import is_local_mode
from airshed.sources.files import StoragePath

Store = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below the one that ``spark.checkpoint.dir`` names.

    Where the setting is missing, a local session gets a temporary folder that is removed on
    exit. A cluster is refused, because its executors would each see a different disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and _is_subpath(current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="airshed-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir.startswith("file:") and not is_local_mode(spark):
        _warn_of_local_path(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage for reuse."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **totals: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = [expression.alias(name) for name, expression in totals.items()]
    return checkpointed(rows.observe(observation, *metrics)), observation.get


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as temporary Parquet, deleted on context exit.

    Unlike a checkpoint, a Parquet copy is about as compact as the source files and supports
    column pruning on later reads.
    """
    scratch_dir = new_folder(spark, "scratch")

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        StoragePath(spark, scratch_dir).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _warn_of_local_path(path: str) -> None:
    _log.warning(
        "%s is a local path, which works only if every machine has it mounted.", path
    )


def _is_subpath(qualified_path: str, configured_dir: str) -> bool:
    """Check if a path reported by Spark is directly under ``configured_dir`` (scheme optional)."""
    parent = qualified_path.rpartition("/")[0]
    return parent.endswith(configured_dir.rpartition(":/")[2].strip("/"))
