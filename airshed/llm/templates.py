"""Convert texts to templates by replacing numbers, names and units with typed placeholders.

"Alice walks 3 miles" and "Mary Jane walks twelve km" are both ``NAME walks NUMBER UNIT``. A name is
a run of capitalised words that are not common function words; no model is involved.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from airshed.llm.words import (
    HashLookup,
    Words,
    is_digit,
    letters_and_digits,
    parent_indices,
    split_words,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English numerals, units of measure and currency, and function words that often start a sentence.
_WORDS_BY_KIND = {
    NUMBER: """
        zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    UNIT: """
        mm cm km meter meters metre metres kilometer kilometers kilometre kilometres
        inch inches foot feet ft yard yards mile miles mph kph
        mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
        ml liter liters litre litres cup cups gallon gallons
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen percent degree degrees""",
    LITERAL: """
        a an the this that these those each every all some i you he she it we they his her their
        there if when while after before then and but so at by for from in of on to with
        how what which who where why is are was were do does did can will""",
}


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts: each token's hash and kind, and each text's offsets."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes, with each placeholder's value replaced by its kind."""
        return np.where(self.kinds == LITERAL, self.values, self.kinds)


def verbatim(words: Words) -> Tokens:
    """Convert every word to a literal token, so duplicates match regardless of case."""
    return Tokens(
        words.hashes, np.full(len(words.hashes), LITERAL, np.uint8), words.bounds
    )


def to_template_tokens(words: Words) -> Tokens:
    """Convert words to literals and placeholders, merging multi-word names, numbers and units."""
    case_changed = words.data != words.lowered
    starts_multibyte = words.data[words.starts] >= 0x80
    is_capitalised = case_changed[words.starts] | (
        starts_multibyte & case_changed[words.starts + 1]
    )
    kinds = is_capitalised * np.uint8(NAME)
    kinds[is_digit(words.data[words.starts])] = NUMBER
    word_lookup, lookup_kinds = _build_word_kind_lookup()
    matched, lookup_indices = word_lookup.find(words.hashes)
    kinds[matched] = lookup_kinds[lookup_indices]

    text_indices = parent_indices(words.bounds)
    is_continuation = np.zeros(len(kinds), bool)
    is_continuation[1:] = (
        (kinds[1:] != LITERAL)
        & (kinds[1:] == kinds[:-1])
        & (words.starts[1:] == words.ends[:-1] + 1)
        & (text_indices[1:] == text_indices[:-1])
    )
    token_starts = np.flatnonzero(~is_continuation)
    values = np.add.reduceat(words.hashes, token_starts)
    return Tokens(
        values, kinds[token_starts], np.searchsorted(token_starts, words.bounds)
    )


@cache
def _build_word_kind_lookup() -> tuple[HashLookup, np.ndarray]:
    words = split_words(pa.array(_WORDS_BY_KIND.values()), letters_and_digits)
    return (
        HashLookup(words.hashes),
        np.array(list(_WORDS_BY_KIND), np.uint8)[parent_indices(words.bounds)],
    )
