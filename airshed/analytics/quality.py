"""Data quality checks: invalid export values, schema drift in the lake, lost or late messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    is_variant_null,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    schema_of_variant,
    sha2,
    shiftright,
    struct,
    unhex,
    unix_seconds,
    upper,
    when,
)

from airshed.functions.numbers import number
from airshed.functions.text import null_if_empty, trim_whitespace
from airshed.functions.times import HOUR_SECONDS, batch_time, report_date, serving_time
from airshed.operators.events import timed_events
from airshed.operators.frames import column_named, with_columns_no_pushdown
from airshed.operators.headers import BATCH_RULES, INGEST_RULES
from airshed.operators.json_objects import starts_with_brace, with_json_entries
from airshed.operators.lake_lines import filter_visible_files
from airshed.operators.percentiles import exact_percentiles, value_counts
from airshed.operators.portal import select_fields_by_rule_set, get_data_columns

_PARTITION_KEYS = ("topic", "partition_no")
_WORD_INDEX_SHIFT = 6


def profile_columns(export: DataFrame) -> DataFrame:
    """Profile each column: blank, numeric and distinct counts, numeric range and maximum length."""
    columns = get_data_columns(export)
    cells = export.select(
        posexplode(array(*map(column_named, columns))).alias("at", "cell")
    )
    text = coalesce("cell", lit(""))
    # Most columns have low cardinality, so aggregate first and parse each distinct value once.
    distinct_values = cells.groupBy("at", trim_whitespace(text).alias("value")).agg(
        count("*").alias("rows"), F.max(length(text)).alias("length")
    )
    # Zero-count placeholders give every column an output row even when the export is empty.
    placeholders = export.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS at", "'' AS value", "0 AS rows", "0 AS length"
    )
    is_blank = col("value") == ""
    numeric_value = col("number")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    profile = (
        distinct_values.unionByName(placeholders)
        .withColumn("number", number(col("value")))
        .groupBy("at")
        .agg(
            count_rows_where(is_blank).alias("blank_count"),
            count_rows_where(numeric_value.isNotNull()).alias("number_count"),
            count_if(~is_blank).alias("distinct_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.max("length").alias("max_length"),
        )
    )
    return profile.select(get(lit(columns), "at").alias("column_name"), "*").drop("at")


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count the lines, files, string values and null values for each top-level JSON key."""
    object_lines = filter_visible_files(lines).filter(
        starts_with_brace(col("line_text"))
    )
    entries = with_json_entries(object_lines, col("line_text"))
    value_type = schema_of_variant("json_value")
    return entries.groupBy("json_key").agg(
        count("*").alias("line_count"),
        count_distinct("file_path").alias("file_count"),
        count_if(value_type == "STRING").alias("string_count"),
        count_if(is_variant_null("json_value")).alias("null_count"),
    )


def find_sensor_id_variants(events: DataFrame) -> DataFrame:
    """Find sensor ids that differ from their canonical form only in case or padding.

    The canonical form, ``usual_id``, is the most frequent spelling. Per-sensor metrics treat each
    variant as a separate sensor.
    """
    id_counts = (
        events.groupBy("sensor_id")
        .agg(count("*").alias("event_count"))
        .withColumn("folded", upper(trim_whitespace(col("sensor_id"))))
    )
    most_frequent_id = min_by("sensor_id", struct(-col("event_count"), "sensor_id"))
    canonical = id_counts.groupBy("folded").agg(
        most_frequent_id.alias("usual_id"),
        F.max("event_count").alias("usual_event_count"),
    )
    variants = id_counts.join(canonical, "folded").filter(
        col("sensor_id") != col("usual_id")
    )
    return variants.drop("folded")


def compare_timestamp_parsing(events: DataFrame) -> DataFrame:
    """Return each ``event_time`` as parsed by the batch job, the reports and the serving load."""
    raw_time = col("event_time")
    return events.select(
        "event_seq",
        batch_time(raw_time).alias("batch_ts"),
        report_date(raw_time).alias("lake_date"),
        serving_time(raw_time).alias("serving_ts"),
    )


def compare_pipelines(export: DataFrame) -> DataFrame:
    """Compare an export's daily PM2.5 under the streaming and batch pipelines' parsing rules."""
    has_sensor = null_if_empty(col("batch.sensor_id")).isNotNull()
    date_by_pipeline = {
        "main": report_date(col("main.event_time")),
        "batch": when(has_sensor, batch_time(col("batch.event_time"))).cast("date"),
    }
    readings, metrics = [], []
    for pipeline, date in date_by_pipeline.items():
        value = number(col(pipeline)["pm25"]).alias("pm25")
        readings.append(
            struct(lit(pipeline).alias("route"), date.alias("event_date"), value)
        )
        pm25 = when(col("route") == pipeline, col("pm25"))
        metrics.append(count(pm25).alias(f"{pipeline}_readings"))
        metrics.append(avg(pm25).alias(f"{pipeline}_avg_pm25"))
    fields = select_fields_by_rule_set(export, main=INGEST_RULES, batch=BATCH_RULES)
    return (
        fields.select(inline(array(*readings)))
        .dropna()
        .groupBy("event_date")
        .agg(*metrics)
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report missing offsets, redeliveries and duplicate payloads per topic partition.

    A skewed partition can hold most of the topic, so partitions are never sorted or collected.
    Payloads are hashed with SHA-256 before the shuffle.
    """
    digest = when(length("msg_value") > 0, unhex(sha2("msg_value", 256)))
    deduplicated = messages.groupBy(
        *_PARTITION_KEYS, "offset_no", digest.alias("digest")
    ).count()
    totals = deduplicated.groupBy(*_PARTITION_KEYS).agg(
        F.sum("count").alias("deliveries"),
        count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        (count("digest") - count_distinct("digest")).alias("resent_messages"),
    )
    expected_count = col("last_offset") - col("first_offset") + 1
    return totals.join(_count_offset_gaps(messages), list(_PARTITION_KEYS)).select(
        *_PARTITION_KEYS,
        "deliveries",
        "messages",
        "first_offset",
        "last_offset",
        (expected_count - col("messages")).alias("missing_offsets"),
        "gap_count",
        "resent_messages",
    )


def _count_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count the gaps in each topic partition's offsets.

    A gap starts at each missing offset that follows a present one, except after the last offset.
    Offsets are packed into two bitmaps of 64-bit words: one of ``offset``, one of ``offset + 1``.
    """
    offset = col("offset")
    is_shifted = col("shift") == 1
    offsets = messages.select(
        *_PARTITION_KEYS,
        posexplode(array("offset_no", col("offset_no") + 1)).alias("shift", "offset"),
    )
    bit_index = pmod(offset, lit(1 << _WORD_INDEX_SHIFT)).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmaps = offsets.groupBy(
        *_PARTITION_KEYS, shiftright(offset, _WORD_INDEX_SHIFT)
    ).agg(
        bit_or(when(~is_shifted, bit_mask).otherwise(0)).alias("present"),
        bit_or(when(is_shifted, bit_mask).otherwise(0)).alias("follows"),
    )
    gap_starts = bit_count(col("follows").bitwiseAND(bitwise_not("present")))
    return bitmaps.groupBy(*_PARTITION_KEYS).agg(
        (F.sum(gap_starts) - 1).alias("gap_count")
    )


def compute_ingestion_lag(
    events: DataFrame, late_after_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Compute each day's late event count and median, p95 and maximum ingestion lag in seconds."""
    ingested_at = unix_seconds(batch_time(col("ingestion_time")))
    lags = with_columns_no_pushdown(
        timed_events(events), lag=ingested_at - unix_seconds("event_ts")
    )
    lag_counts = value_counts(lags, ["event_date"], "lag")
    percents = {"median_lag_s": 50, "p95_lag_s": 95, "max_lag_s": 100}
    late_rows = when(col("lag") > late_after_seconds, col("count")).otherwise(0)
    late_counts = lag_counts.groupBy("event_date").agg(
        F.sum(late_rows).alias("late_count")
    )
    return (
        exact_percentiles(lag_counts, ["event_date"], "lag", percents)
        .join(late_counts, "event_date")
        .select(
            "event_date",
            col("value_count").alias("event_count"),
            "late_count",
            *percents,
        )
    )
