"""Whitespace trimming and null token handling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, make_valid_utf8, when

from airshed.schema import UNKNOWN_SENSOR

# Whitespace characters trimmed from both ends of a value.
PADDING = " \t\r\n"

# Case-insensitive tokens treated as null. Publishing recognizes more of them than the readers do.
NULL_TOKENS = ("null",)
INGEST_NULL_TOKENS = ("null", "none", "nan")


def trim_whitespace(text: Column) -> Column:
    """Trim surrounding whitespace. Spark's default ``trim`` leaves tabs and line breaks."""
    return btrim(text, lit(PADDING))


def has_content(text: Column) -> Column:
    """Check whether ``text`` has a non-whitespace character. Null input returns null."""
    return text.rlike(f"[^{PADDING}]")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def clean_text(text: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim ``text``, returning null if the result is empty or one of ``null_tokens``."""
    whitespace_pattern = f"[{PADDING}]*+"
    is_missing = text.rlike(
        rf"(?i)\A{whitespace_pattern}(?:{'|'.join(null_tokens)})?{whitespace_pattern}\z"
    )
    return when(~is_missing, trim_whitespace(text))


def sensor_or_unknown(sensor_id: Column) -> Column:
    """Replace a null or empty sensor id with the ``UNKNOWN_SENSOR`` placeholder."""
    return coalesce(null_if_empty(sensor_id), lit(UNKNOWN_SENSOR))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))
