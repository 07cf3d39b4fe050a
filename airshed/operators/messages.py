"""Convert between topic messages and events. The decoders support both batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    desc,
    lit,
    lpad,
    struct,
    timestamp_seconds,
    to_json,
    try_validate_utf8,
    unix_seconds,
    when,
)

from airshed.functions.numbers import exceedance_flag, finite_or_null, number
from airshed.functions.text import null_if_empty, sensor_or_unknown, decode_utf8
from airshed.functions.times import format_iso_timestamp
from airshed.operators.json_objects import with_json_fields
from airshed.operators.ranking import top_n_rows
from airshed.schema import (
    ARRIVAL_KEY,
    ARRIVAL_ORDER,
    EVENT_FIELDS,
    MEASURES,
    MESSAGE_ID,
    PM25_LIMIT,
    TEXT_FIELDS,
)


def encode_events(events_df: DataFrame, sequence: str) -> DataFrame:
    """Encode events as JSON messages keyed by sensor, with explicit nulls and a ``sequence_no``."""
    payload = to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events_df.select(
        col(sequence).alias("sequence_no"),
        col("sensor_id").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def decode_events(
    messages: DataFrame,
    fields: Sequence[str] = EVENT_FIELDS,
    keep: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Decode ``fields`` against the event schema, passing the ``keep`` columns through.

    Quoted or non-finite measures become null, a malformed message yields null fields, and a
    missing sensor gets the placeholder ID.
    """
    parsed_df = _with_parsed_payload(messages, fields, quoted_numbers=False)

    def decode_field(name: str) -> Column:
        value = col("fields")[name]
        if name == "sensor_id":
            return sensor_or_unknown(value)
        return finite_or_null(value) if name in MEASURES else value

    return parsed_df.select(*keep, *[decode_field(name).alias(name) for name in fields])


def decode_leniently(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode messages for inspection, with looser rules than :func:`decode_events`.

    Quoted numbers are accepted, the sensor ID is unchanged, and ``raw_value`` holds malformed payloads.
    """
    payload = col("fields")
    return _with_parsed_payload(messages, fields, quoted_numbers=True).select(
        *ARRIVAL_ORDER,
        *[
            (number(payload[n]) if n in MEASURES else payload[n]).alias(n)
            for n in fields
        ],
        when(payload.isNull(), decode_utf8(col("msg_value"))).alias("raw_value"),
    )


def with_malformed_flag(messages: DataFrame) -> DataFrame:
    """Add ``is_malformed``: whether the value is null, invalid UTF-8 or not exactly one JSON object."""
    parsed_df = _with_parsed_payload(messages, ["sensor_id"], quoted_numbers=True)
    return parsed_df.select(
        *messages.columns, col("fields").isNull().alias("is_malformed")
    )


def arrival_sort_key() -> Column:
    """Build a string key whose lexicographic order matches message arrival order."""
    padded_partition_offset = lpad("partition_no", 10, "0"), lpad("offset_no", 19, "0")
    return concat_ws(
        " ", format_iso_timestamp(col("broker_ts")), "topic", *padded_partition_offset
    ).alias(ARRIVAL_KEY)


def to_lake_events(messages: DataFrame, pm25_limit: float = PM25_LIMIT) -> DataFrame:
    """Build one lake event per delivery: its arrival key, the nine fields and ``pm25_exceedance``."""
    flag = exceedance_flag(col("pm25"), pm25_limit).alias("pm25_exceedance")
    return decode_events(messages).select(arrival_sort_key(), *EVENT_FIELDS, flag)


def take_by_arrival(messages: DataFrame, limit: int, newest: bool = False) -> DataFrame:
    """Return the earliest ``limit`` distinct messages by arrival, or the latest if ``newest`` is set.

    Each distinct broker second has at least one message, so the first or last ``limit`` of them
    cover the result. Finding them reads one column, and their bounds are pushed down to the payload scan.
    """
    sort_order = desc if newest else asc
    seconds_df = messages.select(unix_seconds("broker_ts").alias("second")).distinct()
    top_seconds_df = seconds_df.orderBy(sort_order("second")).limit(limit)
    bounds = top_seconds_df.agg(F.min("second"), F.max("second") + 1).first()
    start, end = (timestamp_seconds(lit(second or 0)) for second in bounds)
    candidates_df = messages.filter(
        (col("broker_ts") >= start) & (col("broker_ts") < end)
    )
    return (
        candidates_df.distinct().orderBy(*map(sort_order, ARRIVAL_ORDER)).limit(limit)
    )


def snapshot(messages: DataFrame, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` distinct messages in arrival order, with key and value as strings."""
    ranked_df = top_n_rows(
        take_by_arrival(messages, limit), ARRIVAL_ORDER, limit, "list_no"
    )
    return ranked_df.select("list_no", *MESSAGE_ID, *key_value_text_columns())


def key_value_text_columns() -> list[Column]:
    """Return the decoded ``key_text`` and ``value_text`` columns. An empty key becomes null."""
    return [
        null_if_empty(decode_utf8(col("msg_key"))).alias("key_text"),
        decode_utf8(col("msg_value")).alias("value_text"),
    ]


def _with_parsed_payload(
    messages: DataFrame, fields: Sequence[str], quoted_numbers: bool
) -> DataFrame:
    return with_json_fields(
        messages,
        try_validate_utf8(col("msg_value").cast("string")),
        [name for name in fields if name in TEXT_FIELDS],
        [name for name in fields if name in MEASURES],
        quoted_numbers,
    )
