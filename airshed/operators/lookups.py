"""Query the serving table with scans and join-based batch lookups.

A request has ``request_id``, ``sensor_id``, ``from_ts`` and, for ranges, ``to_ts``. The table has
at most one row per sensor and second, which bounds the size of every group here. Every lookup
first filters the table to the requested keys or sensors, so only their rows are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_seconds,
)

from airshed.functions.row_keys import (
    extract_sensor_id,
    extract_timestamp,
    row_key,
    safe_id,
)
from airshed.functions.times import DAY_SECONDS, epoch_period_index
from airshed.operators.frames import (
    broadcast_if_small,
    build_key_filter,
    union_all,
    with_columns_no_pushdown,
)
from airshed.operators.ranking import top_n_rows
from airshed.operators.serving import flatten_column_families
from airshed.workspace import checkpointed

_MINUTES_PER_DAY = DAY_SECONDS // 60


def scan(
    serving_df: DataFrame, limit: int = 10, key_prefix: str | None = None
) -> DataFrame:
    """Return the first ``limit`` rows in key order. A prefix or full key is pushed down to the scan."""
    matching_df = (
        serving_df.filter(col("row_key").startswith(key_prefix))
        if key_prefix
        else serving_df
    )
    return top_n_rows(
        matching_df.select("row_key", *flatten_column_families()),
        ["row_key"],
        limit,
        "scan_no",
    )


def point_lookups(requests_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Look up the row that matches each request's sensor and exact second, if any."""
    keys_df = requests_df.select(
        "request_id", row_key(col("sensor_id"), col("from_ts")).alias("row_key")
    )
    filter_by_key = build_key_filter(keys_df.select("row_key"))
    matched_df = filter_by_key(serving_df).select(
        "row_key", lit(True).alias("found"), *flatten_column_families()
    )
    results_df = keys_df.join(broadcast_if_small(matched_df), "row_key", "left").fillna(
        {"found": False}
    )
    return results_df.select("request_id", *matched_df.columns)


def range_scans(requests_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return each request's sensor readings from ``from_ts`` (inclusive) to ``to_ts`` (exclusive).

    This is a binned range join. Each request is exploded into the days that overlap its sensor's
    stored time span, pruned to the hours and minutes that have data, and joined on those minutes.
    It therefore joins at most two minutes of extra rows, however long the range or the history is.
    """
    ranges_df = requests_df.filter(col("from_ts") < col("to_ts")).select(
        "request_id",
        "from_ts",
        "to_ts",
        safe_id(col("sensor_id")).alias("safe_id"),
        _minute_no("from_ts").alias("from_minute"),
        _minute_no("to_ts").alias("to_minute"),
    )
    readings_df = _get_stored_readings(serving_df, ranges_df).withColumn(
        "minute", _minute_no("reading_ts")
    )
    readings_df = checkpointed(readings_df)
    sensor_bounds_df = readings_df.groupBy("safe_id").agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute")
    )
    overlapping_days = sequence(
        floor(greatest("from_minute", "first_minute") / _MINUTES_PER_DAY),
        floor(least("to_minute", "last_minute") / _MINUTES_PER_DAY),
    )

    def overlaps_range(start_col: str, end_col: str) -> Column:
        return (col(end_col) >= col("from_minute")) & (
            col(start_col) <= col("to_minute")
        )

    request_minutes_df = (
        ranges_df.join(sensor_bounds_df, "safe_id")
        .filter(overlaps_range("first_minute", "last_minute"))
        .select(*ranges_df.columns, explode(overlapping_days).alias("day_no"))
        .join(_build_daily_minute_index(readings_df), ["safe_id", "day_no"])
        .select(*ranges_df.columns, inline("hours"))
        .filter(overlaps_range("hour_first", "hour_last"))
        .select(*ranges_df.columns, explode("minutes").alias("minute"))
        .filter(overlaps_range("minute", "minute"))
    )
    return (
        request_minutes_df.join(readings_df, ["safe_id", "minute"])
        .filter(
            (col("reading_ts") >= col("from_ts")) & (col("reading_ts") < col("to_ts"))
        )
        .select("request_id", "row_key", "reading_ts", "pm25", "no2")
    )


def as_of_lookups(requests_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Return each request's latest sensor reading at or before ``from_ts``, with unlimited lookback.

    Distinct lookup keys and stored readings are unioned and ordered by time per sensor and day. A
    lookup with no prior reading that day falls back to the last reading from an earlier day.
    """
    request_keys_df = requests_df.select(
        "request_id",
        safe_id(col("sensor_id")).alias("safe_id"),
        unix_seconds("from_ts").alias("second"),
    )
    lookup_keys_df = request_keys_df.select("safe_id", "second").dropna().distinct()
    timeline_df = checkpointed(_latest_within_day(lookup_keys_df, serving_df))
    prior_days_window = (
        Window.partitionBy("safe_id")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = timeline_df.filter("closes_day").select(
        "safe_id",
        "day_no",
        last("latest", ignorenulls=True).over(prior_days_window).alias("carried"),
    )
    results_df = (
        timeline_df.filter("asked")
        .join(carry_forward_df, ["safe_id", "day_no"])
        .select("safe_id", "second", coalesce("latest", "carried").alias("answer"))
    )
    return request_keys_df.join(results_df, ["safe_id", "second"], "left").select(
        "request_id", "answer.row_key", "answer.reading_ts", "answer.pm25", "answer.no2"
    )


def _latest_within_day(lookup_keys_df: DataFrame, serving_df: DataFrame) -> DataFrame:
    """Forward-fill the ``latest`` reading per sensor and day.

    Only lookup rows (``asked``) and each day's last row (``closes_day``) are returned.
    """
    readings_df = _get_stored_readings(serving_df, lookup_keys_df).select(
        "safe_id",
        unix_seconds("reading_ts").alias("second"),
        struct("reading_ts", "row_key", "pm25", "no2").alias("reading"),
    )
    day_no = floor(col("second") / DAY_SECONDS)
    day_window = Window.partitionBy("safe_id", "day_no").orderBy("second", "asked")
    return (
        union_all([readings_df, lookup_keys_df])
        .withColumns({"day_no": day_no, "asked": col("reading").isNull()})
        .withColumn("latest", last("reading", ignorenulls=True).over(day_window))
        .withColumn("closes_day", lead("second").over(day_window).isNull())
        .filter("asked or closes_day")
        .drop("reading")
    )


def _build_daily_minute_index(readings_df: DataFrame) -> DataFrame:
    """Index the minutes that have readings per sensor and day, nested by hour."""
    hourly_df = readings_df.groupBy(
        "safe_id", floor(col("minute") / 60).alias("hour")
    ).agg(
        F.min("minute").alias("hour_first"),
        F.max("minute").alias("hour_last"),
        collect_set("minute").alias("minutes"),
    )
    return hourly_df.groupBy("safe_id", floor(col("hour") / 24).alias("day_no")).agg(
        collect_list(struct("hour_first", "hour_last", "minutes")).alias("hours")
    )


def _minute_no(column: str) -> Column:
    return epoch_period_index(col(column), seconds=60)


def _get_stored_readings(serving_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the readings for each requested ``safe_id``, with the timestamp parsed from the row key."""
    key = col("row_key")
    filter_by_sensor = build_key_filter(
        requests_df.select("safe_id"), sorted_by="row_key"
    )
    readings_df = filter_by_sensor(
        serving_df.select(
            extract_sensor_id(key).alias("safe_id"), key, "m.pm25", "m.no2"
        )
    )
    return with_columns_no_pushdown(
        readings_df, reading_ts=extract_timestamp(key)
    ).filter(col("reading_ts").isNotNull())
