"""Streaming aggregations by event time.

These jobs set no watermark: which messages a watermark drops depends on micro-batch boundaries,
and sensors deliver readings up to a month late. There is one state row per stored row. Every job
writes under ``output_dir`` and returns its table's contents after the run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    get,
    lag,
    lit,
    regexp_extract_all,
    size,
    timestamp_add,
    try_divide,
    when,
    window,
)

from airshed.functions.numbers import round_for_comparison, exceedance_flag
from airshed.functions.times import (
    HOUR_SECONDS,
    epoch_period_index,
    parse_timestamp,
    report_date,
)
from airshed.operators.frames import with_columns_no_pushdown
from airshed.operators.messages import decode_events
from airshed.operators.ranking import last_per_key
from airshed.operators.reports import exceedance_count, mean_pollutants
from airshed.schema import ARRIVAL_ORDER, PM25_LIMIT, SERVING_MEASURES
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming.consumer import (
    Consumer,
    build_append_writer,
    build_upsert_writer,
)
from airshed.streaming.redeliveries import first_deliveries

_SPELLED_TIME = r'"event_time"\s*+:\s*+"([^"]*+)"'


def timed_messages(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Decode messages with a valid event time to arrival columns, sensor, measures and ``event_ts``."""
    events = decode_events(messages, ["event_time", "sensor_id", *measures])
    parsed = with_columns_no_pushdown(
        events, event_ts=parse_timestamp(col("event_time"))
    )
    return parsed.filter(col("event_ts").isNotNull()).drop("event_time")


def keep_daily_report(consumer: Consumer, output_dir: str) -> DataFrame:
    """Maintain the daily PM2.5 report. As in the lake, redeliveries are not deduplicated."""
    events = decode_events(consumer.messages(), ["event_time", "pm25"])
    daily_stats = (
        with_columns_no_pushdown(events, event_date=report_date(col("event_time")))
        .dropna(subset=["event_date", "pm25"])
        .groupBy("event_date")
        .agg(count("*").alias("reading_count"), avg("pm25").alias("avg_pm25"))
    )
    return _run_upsert_stream(consumer, daily_stats, output_dir, ["event_date"])


def keep_hourly_windows(
    consumer: Consumer,
    output_dir: str,
    grace_seconds: int = 2 * HOUR_SECONDS,
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Maintain hourly sensor aggregates in ``hours`` and route late data to ``late_messages``.

    A message is late if the broker received it more than ``grace_seconds`` after its hour ended.
    This depends only on the message itself, so the result is deterministic on replay.
    """
    hour_start = date_trunc("hour", "event_ts")
    is_late = col("is_late")
    past_deadline = col("broker_ts") > _add_seconds(
        hour_start, HOUR_SECONDS + grace_seconds
    )

    def decode_and_flag_late(messages: DataFrame) -> DataFrame:
        events = timed_messages(messages, ["pm25", "no2"])
        return events.withColumns({"hour_start": hour_start, "is_late": past_deadline})

    messages = consumer.messages()
    keys = ["sensor_id", "hour_start"]
    hourly_stats = (
        first_deliveries(decode_and_flag_late(messages).drop("broker_ts", "event_ts"))
        .withColumns({name: when(~is_late, col(name)) for name in ("pm25", "no2")})
        .groupBy(*keys)
        .agg(
            count_if(~is_late).alias("event_count"),
            count_if(is_late).alias("late_count"),
            *mean_pollutants(),
            exceedance_count(limit),
        )
    )
    table = KeyedTable(consumer.spark, f"{output_dir}/hours", keys, hourly_stats.schema)
    # Each sink reads the topic separately. Pre-filter here to skip decoding clearly on-time messages.
    late_candidates = _with_unambiguous_event_time(messages).filter(
        coalesce(past_deadline, lit(True))
    )
    late_events = first_deliveries(
        decode_and_flag_late(late_candidates).filter(is_late).drop("is_late")
    )
    consumer.run(
        hours=build_upsert_writer(hourly_stats, table),
        late=build_append_writer(late_events, f"{output_dir}/late_messages"),
    )
    return table.read()


def keep_sliding_days(
    consumer: Consumer, output_dir: str, limit: float = PM25_LIMIT
) -> DataFrame:
    """Maintain per-sensor 24-hour means with a six-hour slide, and return those above the limit.

    All windows are stored because a later reading can bring a mean back below the limit.
    """
    readings = timed_messages(consumer.messages(), ["pm25"]).dropna(subset="pm25")
    window_stats = (
        first_deliveries(readings.drop("broker_ts"))
        .groupBy("sensor_id", window("event_ts", "24 hours", "6 hours"))
        .agg(count("*").alias("reading_count"), avg("pm25").alias("avg_pm25"))
        .selectExpr(
            "sensor_id", "window.start AS period_start", "reading_count", "avg_pm25"
        )
    )
    stored_windows = _run_upsert_stream(
        consumer, window_stats, output_dir, ["sensor_id", "period_start"]
    )
    return stored_windows.filter(round_for_comparison(col("avg_pm25")) > limit)


def keep_sessions(
    consumer: Consumer, output_dir: str, gap_seconds: int = 2 * HOUR_SECONDS
) -> DataFrame:
    """Track when each sensor was online and return its sessions.

    Activity is stored in slots of ``gap_seconds``, so each slot belongs to a single session.
    A batch rewrites only the slots it touches, even if a late message merges two sessions.
    Without a watermark, Spark's session windows would rewrite the full history on every batch.
    """
    slots = (
        first_deliveries(
            timed_messages(consumer.messages(), ["pm25"]).drop("broker_ts")
        )
        .groupBy(
            "sensor_id", epoch_period_index(col("event_ts"), gap_seconds).alias("slot")
        )
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            count("*").alias("event_count"),
            count("pm25").alias("pm25_count"),
            F.sum("pm25").alias("pm25_sum"),
        )
    )
    stored_slots = _run_upsert_stream(
        consumer, slots, output_dir, ["sensor_id", "slot"]
    )
    return merge_slots_into_sessions(stored_slots, gap_seconds)


def merge_slots_into_sessions(
    slots: DataFrame, gap_seconds: int = 2 * HOUR_SECONDS
) -> DataFrame:
    """Sessionize the slots from :func:`keep_sessions`, splitting on gaps over ``gap_seconds``."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    is_new_session = col("start_ts") > _add_seconds(
        lag("end_ts").over(sensor_window), gap_seconds
    )
    return (
        slots.withColumn("after_silence", is_new_session)
        .withColumn("session_no", count_if("after_silence").over(sensor_window))
        .groupBy("sensor_id", "session_no")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("event_count").alias("event_count"),
            try_divide(F.sum("pm25_sum"), F.sum("pm25_count")).alias("avg_pm25"),
        )
        .drop("session_no")
    )


def keep_current_conditions(
    consumer: Consumer,
    output_dir: str,
    max_clock_skew_seconds: int = HOUR_SECONDS,
    limit: float = PM25_LIMIT,
) -> DataFrame:
    """Maintain the latest reading for each sensor.

    Readings dated over ``max_clock_skew_seconds`` after arrival are ignored, as they could stay
    the latest for years. A redelivery only ties with itself, so no deduplication state is needed.
    """
    valid_readings = (
        timed_messages(consumer.messages(), SERVING_MEASURES)
        .filter(
            col("event_ts") <= _add_seconds(col("broker_ts"), max_clock_skew_seconds)
        )
        .dropna(how="all", subset=["pm25", "no2"])
    )
    flag = exceedance_flag(col("pm25"), limit).alias("pm25_exceedance")
    latest_readings = last_per_key(
        valid_readings, ["sensor_id"], ["event_ts", *ARRIVAL_ORDER]
    )
    conditions = latest_readings.select(
        "sensor_id", "event_ts", *SERVING_MEASURES, flag
    )
    return _run_upsert_stream(consumer, conditions, output_dir, ["sensor_id"])


def _with_unambiguous_event_time(messages: DataFrame) -> DataFrame:
    """Add ``event_ts`` from the raw payload where it is unambiguous, and null otherwise.

    A payload with no escapes and exactly one ``event_time`` match can only decode to that time
    or to null. Regex extraction is much cheaper than full decoding.
    """
    payload = col("msg_value").cast("string")
    matches = when(
        ~payload.contains("\\"), regexp_extract_all(payload, lit(_SPELLED_TIME))
    )
    single_match = when(size("times") == 1, get("times", 0))
    extracted = with_columns_no_pushdown(messages, times=matches)
    return extracted.select(
        *messages.columns, parse_timestamp(single_match).alias("event_ts")
    )


def _run_upsert_stream(
    consumer: Consumer, aggregates: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    table = KeyedTable(consumer.spark, path, keys, aggregates.schema)
    consumer.run(table=build_upsert_writer(aggregates, table))
    return table.read()


def _add_seconds(timestamp: Column, seconds: int) -> Column:
    return timestamp_add("SECOND", lit(seconds), timestamp)
