"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Each lane has its own range coder, but all lanes
share one model and advance in lockstep, so each step takes only a few vectorized operations. The
model is reset for every block, which allows random access to blocks.

Encoded block layout (little-endian):

- header: the id count (64 bits), the CRC-32 of the ids (32) and the alphabet field size (32);
- alphabet: a zlib-compressed bitmap of the ids present, which are encoded by their rank in it;
- payload: each lane's count of 32-bit words (16 bits), followed by the words of all lanes;
- trailer: the CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from airshed.errors import MalformedInputError
from airshed.llm.token_ids import ID_TYPE
from airshed.llm.words import lengths_to_bounds

ID_LIMIT = 1 << 20

_HEADER = struct.Struct("<QII")
_CHECKSUM = struct.Struct("<I")
_IDS_PER_LANE = 1024
_TRANSPOSE_BLOCK_ROWS = 16
_WORD_BITS = 32
_WORD_MODULUS = 1 << _WORD_BITS

_WEIGHT_BITS = 8
_WEIGHT_MASK = (1 << _WEIGHT_BITS) - 1
_ORDER_2_SLOTS = 1 << 17
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_GATES = 2 << 2 * _CONFIDENCE_BITS
_STEPS_PER_REFRESH = 32


class _MixtureModel:
    """A mixture of three next-symbol predictors, vectorized across lanes.

    Order 0 uses the symbol frequencies seen so far. Orders 1 and 2 each predict a single symbol:
    the one that recently followed the same one- or two-symbol context. Mixing weights come from
    each order's hit count, tracked separately per gate (the predictions' confidence levels and
    whether they agree). All arithmetic is exact, so decoding is deterministic across platforms.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._order_0_bits = min(max(alphabet_size.bit_length() + 4, 12), 22)
        self.precision = self._order_0_bits + _WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        self._bets = np.zeros(alphabet_size + _ORDER_2_SLOTS, np.int32)
        self._wins = np.ones((_NUM_GATES, 3), np.int64)
        self._outcomes: list[np.ndarray] = []
        self._slots = np.zeros((2, num_lanes), np.int64)
        self._slots[1] = alphabet_size
        self._nothing = np.zeros((2, num_lanes), np.int32)
        self._steps = 0
        self._refresh()
        self._predict()

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains each target value."""
        if self._symbol_at is None:
            self._symbol_at = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        predictions, mass = self._guesses, self._stakes
        first_is_lower = predictions[0] <= predictions[1]
        offsets = targets - self._order_0_weight * _take(self._starts, predictions)
        offsets[0] -= mass[1] * ~first_is_lower
        offsets[1] -= mass[0] * first_is_lower
        mass_below = np.minimum(
            np.maximum(offsets, self._nothing, out=offsets), mass, out=offsets
        )
        # Float64 division is faster, and values this small cannot round up to the next integer.
        return _take(
            self._symbol_at,
            (targets - mass_below[0] - mass_below[1]) / self._order_0_weight,
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's current interval start and size, and update the model."""
        deltas = symbols - self._guesses
        hits = deltas == 0
        mass_below = self._stakes * (deltas > 0)
        hit_mass = self._stakes * hits
        indices = symbols.astype(np.int64)
        starts = (
            self._order_0_weight * _take(self._starts, indices)
            + mass_below[0]
            + mass_below[1]
        )
        sizes = (
            self._order_0_weight * _take(self._sizes, indices)
            + hit_mass[0]
            + hit_mass[1]
        )

        np.add.at(self._counts, indices, 1)
        self._outcomes.append(
            self._gate * 4 + hits[1].view(np.int8) * 2 + hits[0].view(np.int8)
        )
        # A hit increments confidence and a miss decrements it. A miss at 0 replaces the prediction.
        has_confidence = self._confidence > 0
        increment = hits & (self._confidence < _MAX_CONFIDENCE)
        decrement = has_confidence & ~hits
        deltas *= (~has_confidence).view(np.int8) * (1 << _CONFIDENCE_BITS)
        deltas += increment.view(np.int8) - decrement.view(np.int8)
        self._bets[self._slots] = self._placed + deltas

        context_hash = (self._slots[0] * 40503 + indices) & (_ORDER_2_SLOTS - 1)
        self._slots[0], self._slots[1] = indices, len(self._counts) + context_hash
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _STEPS_PER_REFRESH == 0:
            self._count_wins()
            self._refresh()
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _predict(self) -> None:
        self._placed = _take(self._bets, self._slots)
        self._guesses = self._placed >> _CONFIDENCE_BITS
        self._confidence = self._placed.astype(np.int8) & _MAX_CONFIDENCE
        confidences = (
            self._confidence[0] * (1 << _CONFIDENCE_BITS) + self._confidence[1]
        )
        self._gate = confidences * 2 + (self._guesses[0] == self._guesses[1]).view(
            np.int8
        )
        weights = _take(self._weights, self._gate)
        self._order_0_weight = weights & _WEIGHT_MASK
        self._stakes = np.empty_like(self._placed)
        np.right_shift(weights, _WEIGHT_BITS, out=self._stakes[0])
        np.right_shift(weights, 2 * _WEIGHT_BITS, out=self._stakes[1])
        self._stakes &= _WEIGHT_MASK
        self._stakes <<= self._order_0_bits

    def _count_wins(self) -> None:
        """Count each symbol since the last refresh as a hit for the highest order predicting it."""
        outcomes = np.bincount(np.concatenate(self._outcomes), minlength=4 * _NUM_GATES)
        self._wins += np.add.reduceat(
            outcomes.reshape(_NUM_GATES, 4), [0, 1, 2], axis=1
        )
        self._outcomes.clear()

    def _refresh(self) -> None:
        """Rescale counts to the coding range, keeping all frequencies and mixing weights nonzero."""
        scale = (1 << self._order_0_bits) - len(self._counts)
        self._sizes = (1 + self._counts * scale // self._counts.sum()).astype(np.int32)
        self._starts = lengths_to_bounds(self._sizes).astype(np.int32)
        self._symbol_at = None
        scale = (1 << _WEIGHT_BITS) - 3
        weights = 1 + self._wins * scale // self._wins.sum(axis=1, keepdims=True)
        # Pack each gate's three weights into one integer so that a single lookup fetches them.
        self._weights = (weights << _WEIGHT_BITS * np.arange(3)).sum(
            axis=1, dtype=np.int32
        )
        self._wins -= self._wins // 2


def _take(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` using NumPy's fastest indexing path."""
    return table.take(indices.astype(np.int64, copy=False), mode="wrap")


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids, each below :data:`ID_LIMIT`."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    if not len(ids) or ids.max() >= ID_LIMIT:
        raise ValueError(f"A block needs one or more ids, all below {ID_LIMIT}.")
    is_present = np.zeros(ids.max() + 1, bool)
    is_present[ids] = True
    lanes, steps = _lane_shape(len(ids))
    padded = np.concatenate([ids, np.full(lanes * steps - len(ids), ids.min())])
    word_counts, words = _encode_lanes(
        _transpose_blocked(padded.reshape(lanes, steps)), is_present
    )

    alphabet = zlib.compress(np.packbits(is_present))
    header = _HEADER.pack(len(ids), zlib.crc32(ids), len(alphabet))
    body = b"".join([header, alphabet, word_counts.astype("<u2"), words.astype("<u4")])
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block of token ids. Raises :class:`MalformedInputError` if either checksum fails."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if len(body) < _HEADER.size or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise MalformedInputError("A block of token ids is damaged.")
    num_ids, ids_checksum, alphabet_bytes = _HEADER.unpack_from(body)
    lanes, steps = _lane_shape(num_ids)
    payload_offset = _HEADER.size + alphabet_bytes
    bitmap = np.frombuffer(
        zlib.decompress(body[_HEADER.size : payload_offset]), np.uint8
    )
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(ID_TYPE)
    word_counts = np.frombuffer(body, "<u2", lanes, payload_offset)
    words = np.frombuffer(body, "<u4", offset=payload_offset + word_counts.nbytes)

    ids = _transpose_blocked(
        _decode_lanes(word_counts, words, steps, alphabet)
    ).ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise MalformedInputError(
            "A block of token ids does not decode to what was written."
        )
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    lanes = -(-num_ids // _IDS_PER_LANE)
    return lanes, -(-num_ids // lanes)


def _transpose_blocked(matrix: np.ndarray) -> np.ndarray:
    """Transpose a matrix in blocks of rows for CPU cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), _TRANSPOSE_BLOCK_ROWS):
        rows = slice(start, start + _TRANSPOSE_BLOCK_ROWS)
        result[:, rows] = matrix[rows].T
    return result


def _encode_lanes(
    ids: np.ndarray, is_present: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Range-encode each column of ``ids``. Return per-lane word counts and concatenated words."""
    steps, lanes = ids.shape
    id_to_symbol = np.cumsum(is_present, dtype=np.int32) - 1
    model = _MixtureModel(int(is_present.sum()), lanes)
    low = np.zeros(lanes, np.uint64)
    width = ~low
    # Each step emits at most one word, and flushing ``low`` at the end takes two more.
    words = np.empty((lanes, steps + 2), np.uint32)
    stream = words.ravel()
    lane_offsets = np.arange(lanes) * (steps + 2)
    cursor = lane_offsets.copy()
    for row in ids:
        starts, sizes = model.advance(_take(id_to_symbol, row))
        width >>= model.precision
        starts *= width
        width *= sizes
        low += starts
        # Where ``low`` overflowed, propagate the carry back through the words already emitted.
        carry_idx = cursor[np.flatnonzero(low < starts)] - 1
        while len(carry_idx):
            stream[carry_idx] += 1
            carry_idx = carry_idx[stream[carry_idx] == 0] - 1
        renorm_idx = np.flatnonzero(width < _WORD_MODULUS)
        stream[cursor[renorm_idx]] = low[renorm_idx] >> _WORD_BITS
        cursor[renorm_idx] += 1
        low[renorm_idx] <<= _WORD_BITS
        width[renorm_idx] <<= _WORD_BITS
    stream[cursor], stream[cursor + 1] = low >> _WORD_BITS, low % _WORD_MODULUS
    word_counts = cursor + 2 - lane_offsets
    max_words = word_counts.max()
    return (
        word_counts,
        words[:, :max_words][np.arange(max_words) < word_counts[:, None]],
    )


def _decode_lanes(
    word_counts: np.ndarray, words: np.ndarray, steps: int, alphabet: np.ndarray
) -> np.ndarray:
    """Decode each lane into a column of ids. ``code`` is the encoded value relative to ``low``."""
    model = _MixtureModel(len(alphabet), len(word_counts))
    words = np.require(words, requirements=["ALIGNED"])
    cursor = lengths_to_bounds(word_counts)[:-1] + 2
    code = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    width = ~np.zeros_like(code)
    ids = np.empty((steps, len(word_counts)), ID_TYPE)
    for step in range(steps):
        width >>= model.precision
        symbols = model.locate((code // width).astype(np.int32))
        ids[step] = _take(alphabet, symbols)
        starts, sizes = model.advance(symbols)
        starts *= width
        width *= sizes
        code -= starts
        renorm_idx = np.flatnonzero(width < _WORD_MODULUS)
        code[renorm_idx] = code[renorm_idx] << _WORD_BITS | words[cursor[renorm_idx]]
        width[renorm_idx] <<= _WORD_BITS
        cursor[renorm_idx] += 1
    return ids
