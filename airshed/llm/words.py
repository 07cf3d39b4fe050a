"""Vectorised tokenisation and 64-bit hashing of words and n-grams over a batch of texts.

Variable-length lists are stored as a flat array plus offsets, called ``bounds``: list ``i`` is
``bounds[i]:bounds[i + 1]``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airshed.llm.batches import flatten_bytes

# Maps UTF-8 bytes to a boolean mask that is true for bytes that belong to a word.
WordBytes = Callable[[np.ndarray], np.ndarray]

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Tokenised texts: each word's byte span in ``data`` and its case-insensitive hash."""

    data: np.ndarray
    lowered: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class WeightedSets:
    """For each text, its distinct hashes in ascending order and a positive weight for each."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def part(self, start: int, end: int) -> "WeightedSets":
        """Return the slice of sets from ``start`` (inclusive) to ``end`` (exclusive)."""
        bounds = self.bounds[start : end + 1]
        members = slice(bounds[0], bounds[-1])
        return WeightedSets(
            self.hashes[members], self.weights[members], bounds - bounds[0]
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(parent_indices(self.bounds), self.weights, len(self))


class HashLookup:
    """Lookup table for a small list of distinct hashes, with a prefilter on the low 16 bits."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._may_be_listed = np.zeros(1 << 16, bool)
        self._may_be_listed[hashes.astype(np.uint16)] = True

    def __len__(self) -> int:
        return len(self._order)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in ``hashes`` and in the original lookup list."""
        candidates = np.flatnonzero(self._may_be_listed[hashes.view(np.int64) & 0xFFFF])
        positions = np.searchsorted(self._sorted[:-1], hashes[candidates])
        is_match = self._sorted[positions] == hashes[candidates]
        return candidates[is_match], self._order[positions[is_match]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so every output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's list index and its position within that list."""
    bounds = lengths_to_bounds(lengths)
    parents = parent_indices(bounds)
    return parents, np.arange(bounds[-1]) - bounds[parents]


def not_space(data: np.ndarray) -> np.ndarray:
    """Return the word-byte mask for splitting on ASCII whitespace only."""
    return (data != ord(" ")) & ~_in_char_range(data, "\t", "\r")


def letters_and_digits(data: np.ndarray) -> np.ndarray:
    """Return the word-byte mask for splitting on punctuation too. ``1,000.5`` stays one word."""
    digit = is_digit(data)
    mask = digit | _in_char_range(data | 0x20, "a", "z") | (data >= 0x80)
    mask[1:-1] |= (
        digit[:-2] & digit[2:] & ((data[1:-1] == ord(".")) | (data[1:-1] == ord(",")))
    )
    # In UTF-8, the symbols U+0080 to U+00BF have lead byte C2, and U+2000 to U+2FFF have E2.
    for lead_byte, num_bytes in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(num_bytes)] = False
    return mask


def is_digit(data: np.ndarray) -> np.ndarray:
    return _in_char_range(data, "0", "9")


def find_word_spans(texts: pa.Array, word_mask_fn: WordBytes) -> tuple[np.ndarray, ...]:
    """Return the flattened bytes, each word's start and end offsets, and per-text bounds."""
    data, text_bounds = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    edges = np.flatnonzero(np.diff(word_mask_fn(data), prepend=False))
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return data, starts, ends, np.searchsorted(starts, text_bounds)


def split_words(texts: pa.Array, word_mask_fn: WordBytes) -> Words:
    """Tokenise ``texts`` and hash each word, ignoring case for Latin, Greek and Cyrillic."""
    data, starts, ends, bounds = find_word_spans(texts, word_mask_fn)
    lowered = _lowercase_utf8(data)
    return Words(data, lowered, starts, ends, hash_spans(lowered, starts, ends), bounds)


def hash_words_and_stems(
    words: Words, min_len: int, max_len: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and its prefixes of ``min_len`` to ``max_len`` bytes.

    Returns the hashes and per-text bounds.
    """
    stem_counts = np.clip(words.ends - words.starts, min_len - 1, max_len) - (
        min_len - 1
    )
    word_indices, stem_indices = expand_indices(stem_counts + 1)
    starts = words.starts[word_indices]
    hashes = ~hash_spans(words.lowered, starts, starts + stem_indices + (min_len - 1))
    hashes[stem_indices == 0] = words.hashes
    return hashes, np.searchsorted(word_indices, words.bounds)


def windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first-word index of every ``width``-word n-gram within a single text."""
    count = max(len(hashes) - width + 1, 0)
    rolling_hashes = hashes[:count].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[shift : shift + count]
    text_indices = parent_indices(bounds)
    starts = np.flatnonzero(text_indices[:count] == text_indices[width - 1 :])
    return mix64(rolling_hashes[starts]), starts


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles in order, and per-text bounds.

    Words are split on whitespace. A shorter text, even an empty one, is padded to one shingle.
    """
    words = split_words(texts, not_space)
    lengths = np.diff(words.bounds)
    padding = np.maximum(width - lengths, 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
    hashes, _ = windows(padded, lengths_to_bounds(lengths + padding), width)
    return hashes, lengths_to_bounds(lengths + padding - width + 1)


def to_weighted_sets(hashes: np.ndarray, bounds: np.ndarray) -> WeightedSets:
    """Deduplicate each list of hashes, using occurrence counts as weights."""
    sorted_hashes = hashes.copy()
    for start, end in pairwise(bounds):
        sorted_hashes[start:end].sort()
    is_edge = np.ones(len(sorted_hashes) + 1, bool)
    is_edge[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    return WeightedSets(
        sorted_hashes[edges[:-1]], np.diff(edges), np.searchsorted(edges, bounds)
    )


def _in_char_range(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return (data >= ord(min_char)) & (data <= ord(max_char))


def _build_lowercase_table() -> np.ndarray:
    """Map each two-byte code point (U+0080 to U+07FF) to its lowercase UTF-8 bytes.

    A character whose lowercase form is not two bytes long maps to itself.
    """
    table = np.zeros((0x800, 2), np.uint8)
    for code_point in range(0x80, 0x800):
        lowered = chr(code_point).lower().encode()
        table[code_point] = list(
            lowered if len(lowered) == 2 else chr(code_point).encode()
        )
    return table


_TWO_BYTE_LOWERCASE_TABLE = _build_lowercase_table()


def _lowercase_utf8(data: np.ndarray) -> np.ndarray:
    """Lowercase UTF-8 text while preserving byte offsets."""
    lowered = data | (_in_char_range(data, "A", "Z").view(np.uint8) * np.uint8(0x20))
    lead_indices = np.flatnonzero((data & 0xE0) == 0xC0)
    code_points = (data[lead_indices].astype(np.int64) & 0x1F) << 6 | data[
        lead_indices + 1
    ] & 0x3F
    lowered[lead_indices], lowered[lead_indices + 1] = _TWO_BYTE_LOWERCASE_TABLE[
        code_points
    ].T
    return lowered


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in vectorised 8-byte chunks. Rare long spans fall back to per-span xxHash."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    head = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.view(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes
