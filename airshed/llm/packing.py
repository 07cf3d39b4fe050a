"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing treats chunks of equal length as interchangeable, and likewise sequences with
equal remaining capacity. Planning therefore needs only a count per length, regardless of corpus
size. Chunks are then joined to the planned slots by length and by rank within that length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    struct,
)

from airshed.llm.batches import Columns, as_binaries, map_slices
from airshed.llm.corpus import number_within_groups, stored, select_texts
from airshed.llm.token_ids import DocumentEncoder
from airshed.llm.words import lengths_to_bounds, expand_indices

SEQUENCE_TOKENS = 4096
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class SlotRange(NamedTuple):
    """Slots assigned to chunks of one length with ranks in ``[first_rank, end_rank)``.

    The slots span consecutive sequences, each holding ``per_sequence`` contiguous chunks starting
    at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    number: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, a chunk index (``piece``), a token offset within the document
    (``start``), a ``length``, and ``ids`` encoded as little-endian 32-bit integers. Every document
    ends with ``eos_token_id``, so null or empty text yields a single one-token chunk. All rows are
    processed, including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = DocumentEncoder(docs, tokenizer_file, eos_token_id)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder.encode(batch["text"])
        doc_lengths = np.diff(bounds)
        row_idx, chunk_idx = expand_indices(-(-doc_lengths // capacity))
        chunk_lengths = np.minimum(
            doc_lengths[row_idx] - chunk_idx * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": chunk_lengths,
            "ids": as_binaries(ids, lengths_to_bounds(chunk_lengths)),
        }

    return map_slices(select_texts(docs), chunk_batch, _CHUNK_SCHEMA)


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing on a histogram of chunk lengths.

    Each length adds at most two sequence runs, and a sequence holds at most
    ``sqrt(2 * capacity)`` distinct lengths, so the plan size is bounded by ``capacity`` alone.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens.")
    plan = []
    sorted_runs = [_SequenceRun(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free, first_seq, run_size = sorted_runs.pop(
                bisect_left(sorted_runs, (length,))
            )
            # Once a sequence receives a chunk, it remains the best fit until it runs out of space.
            per_seq = min(free // length, count - rank)
            num_seqs = min(run_size, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_seqs * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            rank += num_seqs * per_seq
            insort(
                sorted_runs, _SequenceRun(free - per_seq * length, first_seq, num_seqs)
            )
            if num_seqs < run_size:
                insort(
                    sorted_runs,
                    _SequenceRun(free, first_seq + num_seqs, run_size - num_seqs),
                )
    return plan


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and token ``offset``, both zero-based with no gaps.

    ``chunks`` must contain ``doc_id``, ``piece`` and ``length``. Other columns are carried through
    a single shuffle, but existing ``sequence_id`` and ``offset`` columns are overwritten. Chunks of
    equal length are ranked by a hash of their id. Duplicate rows each get a slot, and empty input
    yields an empty result.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = dict(chunks.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(list(plan.T), SlotRange._fields)
    )

    key_columns = ["doc_id", "piece"]
    wrapped = chunks.select(*key_columns, "length", struct("*").alias("row"))
    ranked = number_within_groups(
        wrapped, "length", key_columns, "rank", sum(histogram.values())
    )
    slot_idx = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", slot_idx, col("per_sequence")
    )
    offset = col("first_offset") + slot_idx % col("per_sequence") * col("length")
    return (
        ranked.join(broadcast(slots), "length")
        .filter((slot_idx >= 0) & (col("rank") < col("end_rank")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
