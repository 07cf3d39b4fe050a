"""Logistic context mixing (Mahoney, 2005) for predicting a byte one bit at a time.

Each order counts the zeros and ones that follow a context: the preceding bytes plus the current
byte's leading bits. The per-order log-odds are mixed using a weight set selected by a gate, and an
adaptive probability map (APM) refines the result. The weights and APM are trained online by
predicting a mini-batch and then updating on it.

A *window* packs a byte and its preceding bytes into one little-endian integer, with the target byte
in the most significant position. Identical windows get identical predictions, so callers pass
deduplicated windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from airshed.llm.ordinal import sigmoid
from airshed.llm.words import lengths_to_bounds

CONTEXT_BYTES = 5
ORDERS = CONTEXT_BYTES + 1

_PRIOR = np.float32(0.2)
_LOG_ODDS_LIMIT = 12
_CONFIDENCE_STEPS = (3, 16, 256)
_NUM_GATES = (ORDERS + 1) * (len(_CONFIDENCE_STEPS) * ORDERS + 1)
_MAP_POINTS = 2 * _LOG_ODDS_LIMIT + 2
_MAP_PRIOR = 8.0
_LEARNING_RATE = 0.05
_WINDOWS_PER_BATCH = 2048
_WINDOWS_PER_UPDATE = 256


class _Prediction(NamedTuple):
    """Per-bit mixer outputs and the intermediate values needed for a training update."""

    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    map_points: np.ndarray
    map_shares: np.ndarray


class BitCounts:
    """Exact counts of the zeros and ones that follow each context, for a single order.

    Keys are sorted by context and next byte, so bytes with the same bit prefix are contiguous.
    Each count is then a difference of cumulative sums, and contexts never collide.
    """

    def __init__(self, order: int, windows: np.ndarray, counts: np.ndarray):
        self._order = order
        self._keys, inverse = np.unique(self._keys_of(windows), return_inverse=True)
        self._totals = lengths_to_bounds(np.bincount(inverse, counts))

    def look_up(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero and one counts for each target bit, by bit position and then window."""
        keys, inverse = np.unique(self._keys_of(windows), return_inverse=True)
        suffix_bits = np.arange(8, -1, -1)
        range_starts = keys[:, None] >> suffix_bits << suffix_bits
        key_ranges = np.stack(
            [range_starts, range_starts + (1 << suffix_bits)], axis=-1
        )
        totals = self._totals[np.searchsorted(self._keys, key_ranges)]
        prefix_counts = totals[..., 1] - totals[..., 0]
        parent_counts = prefix_counts[:, :-1]
        child_counts = prefix_counts[:, 1:]
        ones = np.where(
            keys[:, None] >> suffix_bits[1:] & 1,
            child_counts,
            parent_counts - child_counts,
        )
        return (parent_counts - ones)[inverse].T.ravel(), ones[inverse].T.ravel()

    def _keys_of(self, windows: np.ndarray) -> np.ndarray:
        contexts = windows & (1 << 8 * CONTEXT_BYTES) - 1
        return (
            contexts >> 8 * (CONTEXT_BYTES - self._order) << 8
            | windows >> 8 * CONTEXT_BYTES
        )


@dataclass
class Mixer:
    """Mixing weights per order and gate, plus the adaptive probability map's counts."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full((ORDERS, _NUM_GATES), 1 / ORDERS)
    )
    gate_uses: np.ndarray = field(default_factory=lambda: np.ones(_NUM_GATES))
    map_ones: np.ndarray = field(default_factory=lambda: np.zeros(256 * _MAP_POINTS))
    map_bits: np.ndarray = field(default_factory=lambda: np.zeros(256 * _MAP_POINTS))

    def to_sums(self) -> np.ndarray:
        """Flatten the state into a vector that can be summed across mixers to average them."""
        weighted = (self.weights * self.gate_uses).ravel()
        return np.concatenate([weighted, self.gate_uses, self.map_ones, self.map_bits])

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> "Mixer":
        weighted, uses, map_counts = np.split(
            sums, [ORDERS * _NUM_GATES, (ORDERS + 1) * _NUM_GATES]
        )
        return cls(
            weighted.reshape(ORDERS, _NUM_GATES) / uses, uses, *np.split(map_counts, 2)
        )

    def learn(
        self, table: Sequence[BitCounts], windows: np.ndarray, counts: np.ndarray
    ) -> None:
        """Train online on windows that occur ``counts`` times and are already counted in ``table``.

        Each bit is predicted from leave-one-out counts. Otherwise the target would leak into the
        highest order, and the mixer would overweight that order on unseen text.
        """
        squared_grads = np.ones_like(self.weights)
        for batch in _chunk_slices(len(windows), _WINDOWS_PER_UPDATE):
            bits, nodes = _bits_and_nodes(windows[batch])
            zeros, ones = _lookup_bit_counts(table, windows[batch])
            pred = self._predict(
                np.maximum(zeros - ~bits, 0), np.maximum(ones - bits, 0), nodes
            )
            sample_weights = np.tile(counts[batch], 8).astype(float)

            errors = (bits - pred.mixed) * sample_weights
            grads = np.stack(
                [np.bincount(pred.gates, errors * x, _NUM_GATES) for x in pred.inputs]
            )
            squared_grads += grads**2
            self.weights += _LEARNING_RATE * grads / np.sqrt(squared_grads)
            self.gate_uses += np.bincount(pred.gates, sample_weights, _NUM_GATES)
            for offset, interp_weights in enumerate(
                (1 - pred.map_shares, pred.map_shares)
            ):
                np.add.at(
                    self.map_ones,
                    pred.map_points + offset,
                    interp_weights * sample_weights * bits,
                )
                np.add.at(
                    self.map_bits,
                    pred.map_points + offset,
                    interp_weights * sample_weights,
                )

    def cost(self, table: Sequence[BitCounts], windows: np.ndarray) -> np.ndarray:
        """Return the cost in bits (negative log2 probability) of each window's last byte."""
        prior_probs = np.tile(sigmoid(np.arange(_MAP_POINTS) - _LOG_ODDS_LIMIT), 256)
        map_probs = (self.map_ones + _MAP_PRIOR * prior_probs) / (
            self.map_bits + _MAP_PRIOR
        )
        costs = np.empty(len(windows))
        for batch in _chunk_slices(len(windows), _WINDOWS_PER_BATCH):
            bits, nodes = _bits_and_nodes(windows[batch])
            pred = self._predict(*_lookup_bit_counts(table, windows[batch]), nodes)
            lower = map_probs.take(pred.map_points)
            upper = map_probs.take(pred.map_points + 1)
            prob_one = (pred.mixed + lower + (upper - lower) * pred.map_shares) / 2
            costs[batch] = -np.log2(np.abs(~bits - prob_one)).reshape(8, -1).sum(axis=0)
        return costs

    def _predict(
        self, zeros: np.ndarray, ones: np.ndarray, nodes: np.ndarray
    ) -> _Prediction:
        """Mix per-order log-odds, gated on how many orders have seen the context and how often."""
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        totals = zeros + ones
        gates = (totals > 0).sum(axis=0, dtype=np.uint8)
        for threshold in _CONFIDENCE_STEPS:
            gates += (totals >= threshold).sum(axis=0, dtype=np.uint8) * np.uint8(
                ORDERS + 1
            )
        weights = self.weights.astype(np.float32).take(gates, axis=1)
        log_odds = (
            (weights * inputs).sum(axis=0).clip(-_LOG_ODDS_LIMIT, _LOG_ODDS_LIMIT)
        )
        position = log_odds.astype(float) + _LOG_ODDS_LIMIT
        bucket = position.astype(np.int64)
        mixed = sigmoid(position - _LOG_ODDS_LIMIT)
        return _Prediction(
            inputs, gates, mixed, nodes * _MAP_POINTS + bucket, position - bucket
        )


def _chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def _bits_and_nodes(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the target bits and their prefix tree nodes, ordered by bit position and then window.

    A node is a sentinel 1 followed by the preceding bits of the target byte.
    """
    with_sentinel = windows >> 8 * CONTEXT_BYTES | 0x100
    prefixes = (with_sentinel >> np.arange(7, -1, -1)[:, None]).ravel()
    return (prefixes & 1).astype(bool), prefixes >> 1


def _lookup_bit_counts(
    table: Sequence[BitCounts], windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero and one counts as matrices with one row per order."""
    zeros, ones = zip(*(bit_counts.look_up(windows) for bit_counts in table))
    return np.array(zeros, np.float32), np.array(ones, np.float32)
