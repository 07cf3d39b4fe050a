"""Encode whole documents as token ids, using a ``tokenizers`` vocabulary file."""

import os
import re
import string
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from operator import attrgetter
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from airshed.errors import ConfigurationError
from airshed.llm.words import lengths_to_bounds, hash_spans, not_space, find_word_spans

ID_TYPE = np.dtype("<u4")

# Appends a text's token ids to a list in place.
_Appender = Callable[[str, list[int]], None]

_CACHE_SLOTS = 1 << 22
_IDS_PER_SLOT = 3
_PROBE_TEXT = " It's  42,\tisn't it?\r\n\nNaïve (re)use : x_1 . "

# Latin, Greek and Cyrillic letters.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_SUFFIX_CACHE_SIZE = 4096


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder, name))


class DocumentEncoder:
    """A tokenizer whose definition is broadcast, so executors need no local copy of its file."""

    def __init__(self, docs: DataFrame, tokenizer_file: str, end_id: int):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._definition = docs.sparkSession.sparkContext.broadcast(definition)
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with the end id after each text, and per-text offsets."""
        ids, bounds = _get_worker_tokenizer(self._definition).encode(texts)
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))


class WordTokenizer:
    """A tokenizer wrapper that encodes each distinct word once and caches its token ids.

    This is many times faster, and correct for tokenizers that drop whitespace between words.
    Other tokenizers are detected with a probe text and encode whole texts instead. The cache is
    keyed by a 64-bit word hash and is cleared when it is half full.
    """

    def __init__(self, definition: str, slots: int = _CACHE_SLOTS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ids_of = partial(_encode_without_special_tokens, self._tokenizer)
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._ids_of(word)
        ]
        self._drops_white_space = per_word_ids == self._ids_of(_PROBE_TEXT)
        self._append_word = self._word_appender()
        self._slots = slots
        self._forget(slots)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        if not self._drops_white_space:
            return _encode_texts(
                texts.to_pylist(), lambda text, ids: ids.extend(self._ids_of(text))
            )
        data, starts, ends, text_bounds = find_word_spans(texts, not_space)
        is_half_full = 2 * (self._word_count + len(starts)) >= len(self._hashes)
        if is_half_full or self._id_count > _IDS_PER_SLOT * self._slots:
            self._forget(max(self._slots, 2 << len(starts).bit_length()))
        slots, misses = self._claim_slots(hash_spans(data, starts, ends) | 1)
        text_bytes = data.tobytes()
        miss_spans = zip(starts[misses].tolist(), ends[misses].tolist(), strict=True)
        self._remember(
            slots[misses], [text_bytes[start:end].decode() for start, end in miss_spans]
        )

        cache_offsets, counts = self._spans.take(slots, axis=0).T
        bounds = lengths_to_bounds(counts)
        ids = self._ids[
            np.repeat(cache_offsets - bounds[:-1], counts) + np.arange(bounds[-1])
        ]
        return ids, bounds[text_bounds]

    def _forget(self, slots: int) -> None:
        self._hashes, self._spans = np.zeros(slots, np.uint64), np.zeros(
            (slots, 2), np.int32
        )
        self._ids = np.zeros(0, ID_TYPE)
        self._word_count = self._id_count = 0

    def _claim_slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign cache slots by linear probing; return them and one index per uncached word."""
        mask = len(self._hashes) - 1
        slots = hashes.view(np.int64) >> 1 & mask
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        misses = [pending[:0]]
        while len(pending):
            at_empty_slot = pending[self._hashes[slots[pending]] == 0]
            misses.append(
                at_empty_slot[np.unique(slots[at_empty_slot], return_index=True)[1]]
            )
            self._hashes[slots[misses[-1]]] = hashes[misses[-1]]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = slots[pending] + 1 & mask
        return slots, np.concatenate(misses)

    def _remember(self, slots: np.ndarray, words: list[str]) -> None:
        ids, bounds = _encode_texts(words, self._append_word)
        end = self._id_count + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate(
                [self._ids[: self._id_count], np.empty(end, ID_TYPE)]
            )
        self._ids[self._id_count : end] = ids
        self._spans[slots] = np.column_stack(
            [self._id_count + bounds[:-1], np.diff(bounds)]
        )
        self._word_count, self._id_count = self._word_count + len(words), end

    def _word_appender(self) -> _Appender:
        """Build an appender with a fast path for plain letters followed by optional punctuation.

        Most words qualify. Their letters go straight to the model, at a third of the usual cost.
        """
        letter_map, punctuation = self._plain_letters(), self._plain_signs()
        letters, punctuation = (
            "".join(map(re.escape, chars)) for chars in (letter_map, punctuation)
        )
        # Words never contain spaces; the space only keeps the character classes non-empty.
        match_word = re.compile(f"([ {letters}]+)([ {punctuation}]{{0,8}})").fullmatch
        letter_map, tokenize = str.maketrans(letter_map), self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        encode_text = self._ids_of
        encode_suffix = lru_cache(_SUFFIX_CACHE_SIZE)(encode_text)

        def append(word: str, ids: list[int]) -> None:
            if parts := match_word(word):
                ids += map(get_id, tokenize(parts[1].translate(letter_map)))
                ids += encode_suffix(parts[2])
            else:
                ids += encode_text(word)

        return append

    def _pieces_of(self, text: str) -> list[str]:
        """Apply the normalizer and pre-tokenizer, returning the pieces passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    def _plain_letters(self) -> dict[str, str]:
        """Map each letter to its normalized form, if that is the same at any position in a word."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.content[0].isalpha() for token in added_tokens):
            return {}
        letter_map = {letter: "".join(self._pieces_of(letter)) for letter in _LETTERS}
        return {
            letter: normalized
            for letter, normalized in letter_map.items()
            if self._pieces_of(f"{letter}a{letter}{letter}")
            == [f"{normalized}a{normalized}{normalized}"]
        }

    def _plain_signs(self) -> list[str]:
        """Return the punctuation characters that the tokenizer splits from preceding letters."""
        return [
            char
            for char in string.punctuation
            if self._pieces_of(f"a{char}") == ["a", *self._pieces_of(char)]
        ]


def _encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_texts(
    texts: Iterable[str], append: _Appender
) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = [], [0]
    for text in texts:
        append(text, ids)
        bounds.append(len(ids))
    return np.fromiter(ids, ID_TYPE, len(ids)), np.array(bounds)


_TOKENIZER_CACHE: WeakKeyDictionary[Broadcast, WordTokenizer] = WeakKeyDictionary()


def _get_worker_tokenizer(definition: Broadcast) -> WordTokenizer:
    """Return this worker's tokenizer, cached across tasks until the job's broadcast is released."""
    if definition not in _TOKENIZER_CACHE:
        _TOKENIZER_CACHE[definition] = WordTokenizer(definition.value)
    return _TOKENIZER_CACHE[definition]
