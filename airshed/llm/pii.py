"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, URL schemes, digits and keywords.
The parsers in :mod:`airshed.llm.pii_parsers` run only at those positions, so adding a PII type does
not add another pass. No shuffle is required.
"""

import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from airshed.llm import pii_parsers as parsers
from airshed.llm.batches import map_text


class PiiType(NamedTuple):
    """A PII type, its parser, and the lowercase anchors that trigger the parser."""

    name: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], parsers.ParseResult | None]


class Span(NamedTuple):
    """A PII match covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


# English street name suffixes.
_STREET_WORDS = (
    "street avenue road boulevard lane drive court place st. ave rd blvd".split()
)

# This order breaks ties between spans with the same start offset.
PII_TYPES = (
    PiiType("email", ["@"], parsers.email),
    PiiType("ip", string.digits, parsers.ip_address),
    PiiType("card", string.digits, parsers.card),
    PiiType("phone", ["+"], parsers.international_phone),
    PiiType("masked_email", ["[at]", "(at)"], parsers.masked_email),
    PiiType("url_login", ["://"], parsers.url_login),
    PiiType("embedded_card", string.digits, parsers.card_among_numbers),
    PiiType(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax"],
        parsers.local_phone,
    ),
    PiiType("ssn", ["ssn", "social security"], parsers.social_security),
    PiiType("iban", ["iban", "account"], parsers.iban),
    PiiType(
        "account",
        ["account", "acct", "a/c", "konto", "compte", "cuenta"],
        parsers.account,
    ),
    PiiType("address", [f" {word}" for word in _STREET_WORDS], parsers.street_address),
)

# PII types that can be detected by format alone, without a context keyword.
BASE_PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` detected by :func:`find_pii_spans`.

    Each row is scanned independently and in full, so duplicates and rows with a null id each
    produce a result. Empty input yields an empty result, and null or empty text has no spans.
    Other columns are ignored.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(text) for text in texts.to_pylist()], _ARROW_SPANS_TYPE
        )

    return docs.select(
        "doc_id", map_text("text", scan_batch, _SPANS_TYPE).alias("spans")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Apply :func:`redact_text` to ``text``, keeping all rows and columns. Nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(text) for text in texts.to_pylist()], pa.string())

    redacted = when(col("text").isNotNull(), map_text("text", redact_batch, "string"))
    return docs.withColumn("text", redacted)


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then :data:`PII_TYPES` order.

    Spans of the same type are leftmost, non-overlapping matches. Spans of different types may
    overlap, but if several types match exactly the same range, only the first is reported.
    """
    min_starts = [0] * len(PII_TYPES)
    matches = []
    ascii_lowered = text.encode().lower().decode()
    for last_idx, (length, type_indices) in _build_anchor_automaton().iter(
        ascii_lowered
    ):
        start = last_idx + 1 - length
        for type_idx in type_indices:
            if start < min_starts[type_idx]:
                continue
            if parsed := PII_TYPES[type_idx].parse(
                text, start, last_idx + 1, min_starts[type_idx]
            ):
                min_starts[type_idx] = parsed.end
                if parsed.is_valid:
                    matches.append((parsed.start, type_idx, parsed.end))
    spans: dict[tuple[int, int], Span] = {}
    for start, type_idx, end in sorted(matches):
        spans.setdefault((start, end), Span(PII_TYPES[type_idx].name, start, end))
    return list(spans.values())


def redact_text(text: str) -> str:
    """Replace each PII span, or group of overlapping spans, with a placeholder like ``<EMAIL>``.

    Redacting one number can expose an adjacent match, so this repeats until no spans remain.
    The loop terminates because no parser accepts a placeholder's angle brackets.
    """
    while spans := find_pii_spans(text):
        parts, cursor = [], 0
        for pii_type, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], f"<{pii_type.upper()}>"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
    return text


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    type_indices_by_anchor = defaultdict(list)
    for type_idx, pii_type in enumerate(PII_TYPES):
        for anchor in pii_type.anchors:
            type_indices_by_anchor[anchor].append(type_idx)
    automaton = ahocorasick.Automaton()
    for anchor, type_indices in type_indices_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), type_indices))
    automaton.make_automaton()
    return automaton
