"""Full-text MinHash fingerprints (Broder, 1997) and clustering of similar documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, sequence, substring

from airshed.llm.banding import (
    SHINGLE_WORDS,
    SIMILARITY_THRESHOLD,
    cluster_by_similarity,
)
from airshed.llm.batches import as_binaries, map_text
from airshed.llm.words import (
    GOLDEN_GAMMA,
    WeightedSets,
    to_weighted_sets,
    mix64,
    shingles,
)

_VALUE_TYPE = np.dtype(">u4")
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures: a text's minimum shingle hash under each universal hash function.

    With the default LSH bands, the false negative rate at similarity 0.8 is 6 in 100,000.
    """

    bands: int = 32
    band_rows: int = 6
    shingle_words: int = SHINGLE_WORDS

    def sets(self, texts: pa.Array) -> WeightedSets:
        """Return the distinct shingles of each text, with unit weights."""
        counts = to_weighted_sets(*shingles(texts, self.shingle_words))
        return WeightedSets(counts.hashes, np.ones(len(counts.hashes)), counts.bounds)

    def signatures(self, sets: WeightedSets) -> np.ndarray:
        """Compute one signature row per set, using Dietzfelbinger's ``(a * x + b) >> 32`` hash."""
        num_hashes = self.bands * self.band_rows
        coefficients = mix64(
            np.arange(1, 2 * num_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).reshape(num_hashes, 2)
        min_hashes = np.full((num_hashes, len(sets)), np.iinfo(np.uint64).max)
        # Batch the shingles so they stay in the CPU cache while all hash functions are applied.
        for start in range(0, len(sets.hashes), _SHINGLES_PER_BATCH):
            keys = sets.hashes[start : start + _SHINGLES_PER_BATCH] >> 32
            start_set, end_set = np.searchsorted(
                sets.bounds, [start + 1, start + len(keys)]
            )
            set_slice = slice(start_set - 1, end_set)
            offsets = np.maximum(sets.bounds[set_slice] - start, 0)
            permuted = np.empty_like(keys)
            for (multiplier, addend), minima in zip(
                coefficients, min_hashes[:, set_slice], strict=True
            ):
                np.add(
                    np.multiply(keys, multiplier, out=permuted), addend, out=permuted
                )
                np.minimum(minima, np.minimum.reduceat(permuted, offsets), out=minima)
        return min_hashes.T >> 32


def fingerprint(text: Column | str, hasher: MinHash = MinHash()) -> Column:
    """Return each text's MinHash signature as a binary column of packed 32-bit values.

    Case and whitespace differences are ignored. A text shorter than the shingle size forms a single
    shingle, so null and empty texts have the same fingerprint. Long texts are not truncated.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return as_binaries(hasher.signatures(hasher.sets(texts)).astype(_VALUE_TYPE))

    return map_text(text, compute_signatures, "binary")


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two fingerprints match."""
    size = lit(_VALUE_TYPE.itemsize)
    positions = sequence(lit(1), octet_length(left), size)
    matches = F.filter(
        positions, lambda pos: substring(left, pos, size) == substring(right, pos, size)
    )
    return F.size(matches) / F.size(positions)


def with_fingerprints(
    df: DataFrame, hasher: MinHash = MinHash(), **text_cols: str
) -> DataFrame:
    """Add a :func:`fingerprint` column for each keyword argument, e.g. ``fingerprint="text"``.

    All rows are preserved, including duplicates. Existing columns with an output name are replaced.
    """
    return df.withColumns(
        {name: fingerprint(text, hasher) for name, text in text_cols.items()}
    )


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    hasher: MinHash = MinHash(),
) -> DataFrame:
    """Cluster documents by joining on LSH bands and verifying the shingles' Jaccard similarity.

    See :func:`airshed.llm.banding.cluster_by_similarity` for the output and edge cases.
    """
    return cluster_by_similarity(docs, hasher, threshold)
