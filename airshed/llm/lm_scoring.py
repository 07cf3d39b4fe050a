"""Score documents by log probability under a context-mixing language model of the corpus.

The :mod:`airshed.llm.context_mixing` model reads a text as the bytes of its tokens: each word
followed by a space, with a newline as the end token. Training uses every byte:

1. All byte windows are counted exactly, in a table that grows with the corpus.
2. Windows are hash-partitioned into blocks by the last three bytes of their context, so each block
   has complete order 3 to 5 counts for its contexts. The number of blocks scales with the corpus.
   The count tables for orders 0 to 2 are bounded by the alphabet size and broadcast to all blocks.
3. One mixer is trained online per block, and the mixers are averaged.

The model is frozen after training, so scores are independent of partitioning and of the other
documents being scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from airshed.llm.batches import Columns, flatten_bytes, map_partitions, map_slices
from airshed.llm.context_mixing import CONTEXT_BYTES, ORDERS, BitCounts, Mixer
from airshed.llm.corpus import stored, select_texts
from airshed.llm.word_baseline import (
    ROW_KEY,
    count_words,
    select_keyed_texts,
    select_most_frequent,
    score_by_frequency,
    tokenize,
)
from airshed.llm.words import lengths_to_bounds, parent_indices

# Windows are sorted in chunks of this size, with each window's row index packed into the low bits.
_SORTED_AT_ONCE = 6 << 20
_ROW_BITS = 16
_SLICE_BYTES = 6 << 20

_BLOCK_ORDER = 3
_WINDOWS_PER_BLOCK = 200_000
_PARTIAL_SCHEMA = (
    "row bigint, doc_id bigint, text_crc32 bigint, bits double, bytes bigint, "
    "other_windows array<bigint>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the ``count`` per ``window``, aggregated low-order counts and the mixer."""

    windows: DataFrame
    blocks: int
    low_orders: Broadcast
    mixer: Mixer

    def costs(self, windows: DataFrame) -> DataFrame:
        """Return each distinct ``window``, seen or unseen, and its last byte's cost in ``bits``."""
        low_orders, mixer = self.low_orders, self.mixer

        def compute_block_costs(queries: pa.Table, block: pa.Table) -> pa.Table:
            bits = mixer.cost(
                _build_count_table(block, low_orders), queries["window"].to_numpy()
            )
            return pa.table({"window": queries["window"], "bits": bits})

        distinct = windows.select(col("window").alias("window")).distinct()
        cogrouped = _group_by_block(distinct, self.blocks).cogroup(
            _group_by_block(self.windows, self.blocks)
        )
        return cogrouped.applyInArrow(compute_block_costs, "window bigint, bits double")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on all rows of ``docs``. With empty input, every bit has probability 0.5.

    Exact per-context counts are kept in a materialised table, never collected to the driver.
    """

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for windows, counts, _ in _distinct_windows(batch["text"]):
                yield {"window": windows, "count": counts}

    partial_counts = map_partitions(
        select_texts(docs), count_windows, "window bigint, count bigint", _SLICE_BYTES
    )
    windows = stored(
        partial_counts.groupBy("window").agg(F.sum("count").alias("count")), "windows"
    )
    num_blocks = -(-windows.count() // _WINDOWS_PER_BLOCK)
    low_orders = docs.sparkSession.sparkContext.broadcast(_count_low_orders(windows))
    mixer = _train_mixer(windows, num_blocks, low_orders) if num_blocks else Mixer()
    return LanguageModel(windows, max(num_blocks, 1), low_orders, mixer)


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_windows: int = 1_000_000
) -> DataFrame:
    """Compute each row's ``score`` (the log10 probability of its text) and ``bits_per_byte``.

    Rows are scored independently and without truncation. There is one output row per input row,
    including duplicates and rows with null ids, so empty input gives an empty result. A null or
    empty text is scored as the end token alone. Other columns are ignored.

    Costs for the most frequent windows are broadcast and the rest are joined, so scores do not
    depend on ``broadcast_windows``.
    """
    frequent_costs = model.costs(
        select_most_frequent(model.windows, broadcast_windows)
    ).toArrow()
    frequent_costs = frequent_costs.sort_by("window")
    # Append a sentinel larger than any window so searchsorted always returns a valid index.
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        (
            np.append(frequent_costs["window"].to_numpy(), np.iinfo(np.int64).max),
            np.append(frequent_costs["bits"].to_numpy(), 0),
        )
    )

    def score_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        frequent_windows, costs = broadcast_costs.value
        for batch in batches:
            for windows, counts, row_indices in _distinct_windows(batch["text"]):
                indices = np.searchsorted(frequent_windows, windows)
                is_rare = frequent_windows[indices] != windows
                bits = np.repeat(np.where(is_rare, 0, costs[indices]), counts)
                rare_row_indices = row_indices[np.repeat(is_rare, counts)]
                rare_windows = np.repeat(windows[is_rare], counts[is_rare])
                yield {
                    **{name: batch[name] for name in ("row", *ROW_KEY)},
                    "bits": np.bincount(row_indices, bits, len(batch)),
                    "bytes": np.bincount(row_indices, minlength=len(batch)),
                    "other_windows": pa.ListArray.from_arrays(
                        lengths_to_bounds(
                            np.bincount(rare_row_indices, minlength=len(batch))
                        ),
                        rare_windows[np.argsort(rare_row_indices, kind="stable")],
                    ),
                }

    texts = select_keyed_texts(docs).withColumn("row", monotonically_increasing_id())
    partial_scores = map_partitions(
        texts, score_frequent, _PARTIAL_SCHEMA, _SLICE_BYTES
    )
    partial_scores = stored(partial_scores, "window-scores")
    rare_windows = partial_scores.select(
        "row", *ROW_KEY, explode("other_windows").alias("window")
    )
    # Force a sort-merge join: Spark estimates exploded rows by file size and might broadcast them.
    rare_costs = rare_windows.join(
        model.costs(rare_windows).hint("merge"), "window"
    ).drop("window")
    return (
        partial_scores.drop("other_windows")
        .unionByName(rare_costs, allowMissingColumns=True)
        .groupBy("row", *ROW_KEY)
        .agg(
            (-F.sum("bits") * math.log10(2)).alias("score"),
            (F.sum("bits") / F.sum("bytes")).alias("bits_per_byte"),
        )
        .drop("row")
    )


def evaluate_language_model(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on rows that are not ``held_out``, then score all with the model and the word baseline.

    ``held_out`` is a predicate on ``doc_id``, with null treated as false. Duplicate rows each
    contribute to training and each get their own output row.
    """
    held_out = coalesce(held_out, lit(False))
    train_docs = select_texts(docs).filter(~held_out)
    vocabulary = count_words(train_docs)
    baseline_scores = score_by_frequency(docs, vocabulary).alias("base")
    model_scores = score_documents(docs, train_language_model(train_docs)).alias(
        "model"
    )
    join_condition = [
        col(f"model.{name}").eqNullSafe(col(f"base.{name}")) for name in ROW_KEY
    ]
    joined = model_scores.join(baseline_scores, join_condition).drop(col("base.doc_id"))
    return joined.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def _distinct_windows(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per chunk, the distinct windows, their counts and the row index of each occurrence.

    Row indices are ordered by window.
    """
    joined_tokens = pc.binary_join(tokenize(texts), " ")
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise("\n" * CONTEXT_BYTES, joined_tokens, "\n", "")
    )
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    # Windows that start in the last bytes of a text would cross into the next text.
    invalid_starts = (bounds[1:, None] - np.arange(1, CONTEXT_BYTES + 1)).ravel()
    for start in range(0, len(data), _SORTED_AT_ONCE):
        end = min(start + _SORTED_AT_ONCE, len(data))
        keys = uint64_view[start:end] << _ROW_BITS
        keys |= parent_indices(bounds.clip(start, end)).view(np.uint64)
        skipped = (
            invalid_starts[(invalid_starts >= start) & (invalid_starts < end)] - start
        )
        keys[skipped] = np.iinfo(np.uint64).max
        keys.sort()
        keys = keys[: len(keys) - len(skipped)]
        row_indices = keys.astype(np.uint16)
        keys >>= _ROW_BITS
        run_starts = np.flatnonzero(
            np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])
        )
        yield keys[run_starts].view(np.int64), np.diff(
            run_starts, append=len(keys)
        ), row_indices


def _count_low_orders(windows: DataFrame) -> list[BitCounts]:
    """Build counts for orders whose contexts span blocks, using each window's last three bytes."""
    suffix = col("window").bitwiseAND(-1 << 8 * (ORDERS - _BLOCK_ORDER)).alias("window")
    suffix_counts = windows.groupBy(suffix).agg(F.sum("count").alias("count")).toArrow()
    return _count_orders(suffix_counts, range(_BLOCK_ORDER))


def _count_orders(counted: pa.Table, orders: range) -> list[BitCounts]:
    windows = counted["window"].to_numpy()
    counts = counted["count"].to_numpy()
    return [BitCounts(order, windows, counts) for order in orders]


def _build_count_table(block: pa.Table, low_orders: Broadcast) -> list[BitCounts]:
    """Return counts for all orders, complete for any window assigned to this block."""
    return low_orders.value + _count_orders(block, range(_BLOCK_ORDER, ORDERS))


def _group_by_block(windows: DataFrame, num_blocks: int) -> GroupedData:
    suffix = shiftright("window", 8 * (CONTEXT_BYTES - _BLOCK_ORDER))
    context = suffix.bitwiseAND((1 << 8 * _BLOCK_ORDER) - 1)
    return windows.withColumn(
        "block", pmod(xxhash64(context), lit(num_blocks))
    ).groupBy("block")


def _train_mixer(windows: DataFrame, num_blocks: int, low_orders: Broadcast) -> Mixer:
    def train_block(block: pa.Table) -> pa.Table:
        mixer, shuffled = Mixer(), block.sort_by("draw")
        table = _build_count_table(block, low_orders)
        mixer.learn(table, shuffled["window"].to_numpy(), shuffled["count"].to_numpy())
        sums = mixer.to_sums()
        return pa.table({"place": np.arange(len(sums)), "value": sums})

    sums = (
        _group_by_block(windows.withColumn("draw", xxhash64("window")), num_blocks)
        .applyInArrow(train_block, "place bigint, value double")
        .groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return Mixer.from_sums(sums.sort_by("place")["value"].to_numpy())
