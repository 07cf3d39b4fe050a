"""Near-duplicate detection with DartMinHash (Christiani, 2020), a fast weighted MinHash.

Each shingle defines a region whose width is its weight and whose rank axis is unbounded. Points
("darts") are drawn from a Poisson process seeded only by the shingle's hash, so they are identical
across texts. Each dart is assigned to one signature coordinate, which keeps the lowest-ranked dart
within the text's regions. The probability that two texts match on a coordinate equals their
weighted Jaccard similarity. A signature of length ``k`` takes about ``k log k`` darts, rather than
``k`` hashes per shingle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from airshed.llm.banding import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    cluster_by_similarity,
)
from airshed.llm.corpus import stored, filter_by_ids, exclude_by_ids
from airshed.llm.words import (
    GOLDEN_GAMMA,
    WeightedSets,
    to_weighted_sets,
    expand_indices,
    mix64,
    parent_indices,
    shingles,
)

# A dart is one hash with three bit fields: in-cell rank, in-cell weight offset and coordinate.
_RANK_BITS = 36
_ACROSS_BITS = 12
_COORDINATE_BITS = 16
_NO_DART = np.iinfo(np.uint64).max
_SETS_PER_BATCH = 16


def _build_poisson_table() -> np.ndarray:
    """Build a lookup table that maps 16 random bits to a Poisson sample with mean 1."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


_DARTS_IN_CELL = _build_poisson_table()


@dataclass(frozen=True)
class DartMinHash:
    """Weighted MinHash signatures over word shingles.

    With the default LSH bands, the false negative rate at similarity 0.8 is 6 in 100,000.
    """

    bands: int = 32
    band_rows: int = 6
    shingle_words: int = SHINGLE_WORDS

    def sets(self, texts: pa.Array) -> WeightedSets:
        """Return each text's shingles, weighted by ``1 + ln(count)`` so repeats do not dominate."""
        counts = to_weighted_sets(*shingles(texts, self.shingle_words))
        return WeightedSets(counts.hashes, 1 + np.log(counts.weights), counts.bounds)

    def signatures(self, sets: WeightedSets) -> np.ndarray:
        """Return each coordinate's minimum dart rank, one row per set. Sets must be non-empty."""
        starts = range(0, len(sets), _SETS_PER_BATCH)
        num_hashes = self.bands * self.band_rows
        batches = (sets.part(start, start + _SETS_PER_BATCH) for start in starts)
        return np.concatenate(
            [_find_min_rank_darts(batch, num_hashes) for batch in batches]
        )


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: DartMinHash = DartMinHash(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, clustered by weighted Jaccard over shingles.

    See :func:`airshed.llm.banding.cluster_by_similarity` for the output and edge cases.
    """
    return cluster_by_similarity(docs, hasher, threshold)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Rows that share that id are deduplicated by exact text. Rows with a null id cannot be
    distinguished by id, so they are also deduplicated by exact text only. Empty input gives an
    empty result.
    """
    is_kept = col("doc_id").isNull() | (col("doc_id") == col("class_id"))
    duplicate_ids = stored(
        cluster_near_duplicates(docs, threshold)
        .groupBy("doc_id")
        .agg(bool_or(is_kept).alias("is_kept"), F.count("*").alias("rows"))
        .filter(~col("is_kept") | (col("rows") > 1)),
        "duplicates",
    )
    unique_docs = exclude_by_ids(docs, duplicate_ids)
    ids_to_deduplicate = duplicate_ids.filter("is_kept")
    if ids_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, ids_to_deduplicate).dropDuplicates(["doc_id", "text"])
    )


def _find_min_rank_darts(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Sample darts in unit cells of increasing rank until every signature coordinate is filled."""
    element_indices, column_indices = expand_indices(
        np.ceil(sets.weights).astype(np.int64)
    )
    set_indices = parent_indices(sets.bounds)[element_indices]
    column_keys = _random_values_at(sets.hashes[element_indices], column_indices)
    weight_limits = (
        np.minimum(sets.weights[element_indices] - column_indices, 1)
        * (1 << _ACROSS_BITS)
    ).astype(np.int64)

    min_ranks = np.full((len(sets), num_hashes), _NO_DART)
    sampled_levels = np.zeros(len(sets), np.int64)
    # By the coupon collector's bound, this many rank levels fill most signatures in one pass.
    num_levels = np.ceil(
        num_hashes * (math.log(num_hashes) + 1) / sets.totals()
    ).astype(np.int64)
    while num_levels.any():
        column_ids, levels = expand_indices(num_levels[set_indices])
        levels += sampled_levels[set_indices][column_ids]
        cell_keys = _random_values_at(column_keys[column_ids], levels)
        cell_indices, dart_indices = expand_indices(
            _DARTS_IN_CELL[cell_keys.astype(np.uint16)]
        )
        darts = _random_values_at(cell_keys[cell_indices], dart_indices).view(np.int64)
        column_ids = column_ids[cell_indices]

        coordinates = (
            darts & (1 << _COORDINATE_BITS) - 1
        ) * num_hashes >> _COORDINATE_BITS
        weight_offsets = darts >> _COORDINATE_BITS & (1 << _ACROSS_BITS) - 1
        ranks = (
            levels[cell_indices].view(np.uint64) << _RANK_BITS
            | darts.view(np.uint64) >> 64 - _RANK_BITS
        )
        ranks[weight_offsets >= weight_limits[column_ids]] = _NO_DART
        np.minimum.at(
            min_ranks.ravel(), set_indices[column_ids] * num_hashes + coordinates, ranks
        )

        sampled_levels += num_levels
        num_levels = (min_ranks == _NO_DART).any(axis=1) * (sampled_levels // 4 + 1)
    return min_ranks


def _random_values_at(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index in each seed's pseudorandom stream."""
    return mix64(seeds + (indices + 1).view(np.uint64) * GOLDEN_GAMMA)
