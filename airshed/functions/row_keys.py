"""Serving row keys: ``<sanitized sensor id>_<yyyyMMddTHHmmss>``, sortable by sensor, then time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    left,
    length,
    lit,
    regexp_replace,
    right,
    try_to_timestamp,
    when,
)

from airshed.functions.text import clean_text

# Equivalent to [^0-9A-Za-z_-]+. Java matches \w several times faster than explicit ranges.
_UNSAFE_CHARS_PATTERN = r"[^\w-]+"
_TIME_PATTERN = "yyyyMMdd'T'HHmmss"
_TIME_SUFFIX = r"_\d{8}T\d{6}\z"
_TIME_LENGTH = 15


def safe_id(sensor_id: Column) -> Column:
    """Clean an id and replace each run of unsafe characters with ``_``. Results can collide."""
    return regexp_replace(clean_text(sensor_id), _UNSAFE_CHARS_PATTERN, "_")


def row_key(sensor_id: Column, timestamp: Column) -> Column:
    """Build a row key, truncating the timestamp to seconds; null if either input is missing."""
    return concat(safe_id(sensor_id), lit("_"), date_format(timestamp, _TIME_PATTERN))


def extract_sensor_id(key: Column) -> Column:
    """Extract the sanitized sensor id from a row key."""
    return left(key, length(key) - (_TIME_LENGTH + 1))


def extract_timestamp(key: Column) -> Column:
    """Extract the timestamp from a row key, or null if its suffix is not a valid timestamp."""
    timestamp_str = right(key, lit(_TIME_LENGTH))
    return when(
        key.rlike(_TIME_SUFFIX), try_to_timestamp(timestamp_str, lit(_TIME_PATTERN))
    )
