"""Store a corpus as compressed token ids, in ascending order of ``doc_id``.

A store is a folder with two Parquet tables, so Spark commits, splits and prunes it like any other
dataset. ``blocks`` has a row per block of whole documents: their ids and lengths, and their tokens
encoded by :mod:`airshed.llm.range_coder`. ``segments`` holds the starting token offset of each
segment, which is the range of documents written by one task.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, left, lit

from airshed.llm.batches import Columns, as_binaries, map_partitions
from airshed.llm.corpus import select_texts
from airshed.llm.range_coder import decode_block, encode_block
from airshed.llm.token_ids import DocumentEncoder
from airshed.llm.words import lengths_to_bounds
from airshed.operators.frames import broadcast_if_small

BLOCK_IDS = 1 << 22

_BLOCK_SCHEMA = (
    "segment int, start_in_segment bigint, n_tokens bigint, "
    "doc_ids array<bigint>, lengths array<bigint>, coded binary"
)
_SEGMENT_SCHEMA = "segment int, segment_start bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SEGMENTS_PER_GROUP = 1024
_BOUNDARY_CHARS = 64

# Keep row groups small: each row is megabytes, and readers and writers buffer a whole row group.
_BLOCK_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize ``docs`` and write them to a new store in ``folder``.

    Each document ends with ``end_id``, so a null or empty text encodes to that single token. A
    block is flushed once it reaches ``block_ids`` tokens; a very long text makes its block larger.
    Null ids sort first, rows with the same id are ordered by text, and duplicate rows are kept.
    Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(docs, tokenizer_file, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        for doc_ids, doc_tokens in _iter_token_blocks(batches, encoder, block_ids):
            ids = np.concatenate(doc_tokens)
            yield {
                "segment": [TaskContext.get().partitionId()],
                "start_in_segment": [token_offset],
                "n_tokens": [len(ids)],
                "doc_ids": [doc_ids],
                "lengths": [[len(tokens) for tokens in doc_tokens]],
                "coded": [encode_block(ids)],
            }
            token_offset += len(ids)

    # Add a text prefix to the range key so that a skewed id, such as null, can span partitions.
    partitioned = select_texts(docs).repartitionByRange(
        "doc_id", left("text", lit(_BOUNDARY_CHARS))
    )
    blocks = map_partitions(
        partitioned.sortWithinPartitions("doc_id", "text"),
        encode_partition,
        _BLOCK_SCHEMA,
    )
    blocks.write.options(**_BLOCK_WRITE_OPTIONS).parquet(f"{folder}/blocks")
    _compute_segment_offsets(_read_blocks(spark, folder)).write.parquet(
        f"{folder}/segments"
    )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode a store, verifying every block's checksums.

    Returns one row per document with its ``doc_id``, its global token offset as ``start``, its
    ``n_tokens``, and its ``ids`` as little-endian 32-bit integers.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            bounds = lengths_to_bounds(np.array(block["lengths"]))
            yield {
                "doc_id": block["doc_ids"],
                "start": block["segment_start"]
                + block["start_in_segment"]
                + bounds[:-1],
                "n_tokens": block["lengths"],
                "ids": as_binaries(decode_block(block["coded"]), bounds),
            }

    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")
    blocks = _read_blocks(spark, folder).join(broadcast_if_small(segments), "segment")
    return map_partitions(blocks, decode_partition, _DOCUMENT_SCHEMA)


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, block_ids: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Group documents into blocks, yielding each block's document ids and token arrays."""
    doc_ids, doc_tokens, token_count = [], [], 0
    for batch in batches:
        ids, bounds = encoder.encode(batch["text"])
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), pairwise(bounds), strict=True
        ):
            doc_ids.append(doc_id)
            doc_tokens.append(ids[start:end])
            token_count += end - start
            if token_count >= block_ids:
                yield doc_ids, doc_tokens
                doc_ids, doc_tokens, token_count = [], [], 0
    if doc_ids:
        yield doc_ids, doc_tokens


def _compute_segment_offsets(blocks: DataFrame) -> DataFrame:
    """Compute segment offsets with a two-level prefix sum, so no task processes every segment."""
    token_count = F.sum("n_tokens").alias("n_tokens")
    group = floor(col("segment") / _SEGMENTS_PER_GROUP).alias("group")
    segments = blocks.groupBy(group, "segment").agg(token_count)
    group_offset = F.sum("n_tokens").over(Window.orderBy("group")) - col("n_tokens")
    groups = (
        segments.groupBy("group")
        .agg(token_count)
        .select("group", group_offset.alias("before"))
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("group").orderBy("segment")
    )
    start = col("before") + running_total - col("n_tokens")
    return segments.join(groups, "group").select(
        "segment", start.alias("segment_start")
    )
