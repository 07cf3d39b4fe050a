"""Parsers for the timestamp formats used by sensors and exports. All timestamps are UTC.

Each string is dispatched to the only parser that could match it. Trying each in turn gives the
same result but costs an exception per failure. Invalid dates like February 30 are never corrected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    floor,
    lit,
    octet_length,
    regexp_replace,
    timestamp_seconds,
    try_to_timestamp,
    unix_seconds,
    when,
)

from airshed.functions.text import trim_whitespace

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# US (month-first) formats and their expected string lengths.
_US_12_HOUR = "MM/dd/yyyy hh:mm:ss a"
_US_12_HOUR_LENGTH = 22
_US_24_HOUR = "MM/dd/yyyy HH:mm:ss"
_US_24_HOUR_LENGTH = 19
_US_DATE, _US_DATE_LENGTH = "MM/dd/yyyy", 10

_INVALID_YEAR = "0000"
_YEAR = rf"(?!{_INVALID_YEAR})\d{{4}}"
_STARTS_WITH_US_DATE = rf"\A\d\d/\d\d/{_YEAR}(?:\s|\z)"

# ISO (year-first) formats. These guard the cast, which would accept many other formats too.
_ISO = rf"\A{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?\z"
_EXTENDED_ISO = (
    rf"\A{_YEAR}(?:-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in one of five zero-padded formats, returning null otherwise.

    The formats are ``MM/dd/yyyy hh:mm:ss AM``, ``MM/dd/yyyy HH:mm:ss``, ``yyyy-MM-dd HH:mm:ss``,
    ``yyyy-MM-ddTHH:mm:ss`` and ``yyyy-MM-dd``.
    """
    trimmed = trim_whitespace(text)
    length = when(~trimmed.contains(_INVALID_YEAR), octet_length(trimmed))
    return (
        when(length == _US_12_HOUR_LENGTH, try_to_timestamp(trimmed, lit(_US_12_HOUR)))
        .when(trimmed.rlike(_ISO), trimmed.try_cast("timestamp"))
        .when(length == _US_24_HOUR_LENGTH, try_to_timestamp(trimmed, lit(_US_24_HOUR)))
    )


def serving_time(text: Column) -> Column:
    """Parse like :func:`parse_timestamp`, but allow single digits in all fields except the year."""
    zero_padded = regexp_replace(text, r"(?<!\d)\d(?!\d)", "0$0")
    # Fast path: nearly all timestamps are already zero-padded and skip the regex replacement.
    return coalesce(parse_timestamp(text), parse_timestamp(zero_padded))


def batch_time(text: Column) -> Column:
    """Parse :func:`parse_timestamp` formats, a bare year, or ISO with a fraction or UTC offset."""
    trimmed = trim_whitespace(text)
    extended_iso_ts = when(trimmed.rlike(_EXTENDED_ISO), trimmed.try_cast("timestamp"))
    return extended_iso_ts.otherwise(parse_timestamp(text))


def report_date(text: Column) -> Column:
    """Parse a date from a :func:`parse_timestamp` format or a leading ``MM/dd/yyyy`` token.

    Both US formats start with that token, so their time component does not need to be parsed.
    """
    trimmed = trim_whitespace(text)
    us_date = try_to_timestamp(trimmed.substr(1, _US_DATE_LENGTH), lit(_US_DATE))
    return (
        when(trimmed.rlike(_STARTS_WITH_US_DATE), us_date)
        .when(trimmed.rlike(_ISO), trimmed.try_cast("timestamp"))
        .cast("date")
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO-8601 with microseconds and a UTC offset."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def epoch_period_index(timestamp: Column, seconds: int) -> Column:
    """Return the period index of ``timestamp``, in periods of ``seconds`` since the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of a period indexed by :func:`epoch_period_index`."""
    return timestamp_seconds(period_index * seconds)
