"""Run vectorised Python functions over Arrow batches, sliced to bound memory usage."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import airshed
from airshed.llm.corpus import sanitise_text

Columns = dict[str, pa.Array | np.ndarray | list]

SLICE_BYTES = 1 << 20

_BATCH_BYTES = 5 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_ROW_BYTES = 256
_VARIABLE_WIDTH_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of batch slices and return the output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in slice_batch(batch, slice_bytes)
        )
        for columns in func(slices):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    _prepare_workers(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice of ``df``, producing any number of rows of ``schema``."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_text(
    text: Column | str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, returning one value per text."""

    def run(texts: pa.Array) -> pa.Array:
        slices = slice_batch(pa.record_batch({"text": texts}), SLICE_BYTES)
        return pa.concat_arrays([func(batch_slice["text"]) for batch_slice in slices])

    _prepare_workers(SparkSession.active())
    return arrow_udf(run, result_type)(sanitise_text(text))


def slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of at most ``slice_bytes`` plus one row."""
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in _VARIABLE_WIDTH_TYPES:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = np.cumsum(np.maximum(row_sizes, _MIN_ROW_BYTES)) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, large_binary.offset * 8
    )
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def as_binaries(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Convert ``values`` to a binary array, split at ``bounds`` or, if omitted, by matrix row."""
    if bounds is None:
        bounds = np.arange(len(values) + 1) * values.shape[1]
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    bounds = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.array(matrix.ravel()))


def _prepare_workers(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit and add the package root to the workers' PYTHONPATH.

    This keeps batches of long texts small and lets workers import the library from a checkout.
    Remote workers still need it installed or shipped with ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))
    root = str(Path(airshed.__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
