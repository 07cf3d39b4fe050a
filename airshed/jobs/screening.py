"""Data quality screening of the lake's PM2.5: clean readings, a quarantine and an impact report."""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    to_date,
    unix_date,
    unix_seconds,
    when,
    xxhash64,
)

from airshed.analytics.health import find_spikes, find_stuck_runs
from airshed.errors import RowCountMismatchError
from airshed.functions.numbers import finite_or_null
from airshed.functions.times import parse_timestamp
from airshed.jobs.outcome import JobResult, finish_job
from airshed.operators.events import with_finite_measures
from airshed.operators.frames import (
    broadcast_if_small,
    checkpoint_and_check_size,
    estimate_task_count,
)
from airshed.schema import MEASURES
from airshed.sources.files import replacing
from airshed.sources.results import write_csv
from airshed.workspace import (
    Store,
    checkpointed,
    checkpoint_with_metrics,
    scratch_tables,
)

SCREENING_RULES = ("superseded", "invalid", "stuck", "spike")

_SENSOR_TIME_KEYS = ["sensor_id", "event_ts"]
_SENSOR_DAY_KEYS = ["sensor_id", "event_date"]
_ROWS_PER_DRAW = 10_000


def screen_lake(events: DataFrame, output_dir: str) -> JobResult:
    """Screen events and write ``readings``, ``quarantine`` and ``daily_report`` to ``output_dir``.

    The result's ``rows`` hold the daily report: the number of rows rejected by each rule, the
    number kept, and the mean PM2.5 before and after screening.
    """
    with scratch_tables(events.sparkSession) as materialise:
        screened_df, rows_read = with_rejection_reasons(events, materialise)
        return _write_outputs(screened_df, rows_read, events.columns, output_dir)


def _write_outputs(
    screened_df: DataFrame, rows_read: int, event_columns: list[str], output_dir: str
) -> JobResult:
    spark = screened_df.sparkSession
    is_accepted = col("reason").isNull()
    accepted_df = with_finite_measures(screened_df.filter(is_accepted)).select(
        "event_seq", "sensor_id", "event_ts", "event_date", *MEASURES
    )
    outputs = {
        "readings": accepted_df,
        "quarantine": screened_df.filter(~is_accepted).select(*event_columns, "reason"),
    }
    written_tables = {}
    for name, df in outputs.items():
        replacing(df, f"{output_dir}/{name}").save(format="parquet")
        written_tables[name] = spark.read.schema(df.schema).parquet(
            f"{output_dir}/{name}"
        )

    # Compute both the row counts and the report from a single read of the written files.
    daily_metrics, totals = checkpoint_with_metrics(
        _compute_daily_metrics(**written_tables),
        readings=F.sum("kept_rows"),
        quarantine=F.sum("removed_rows"),
    )
    rows_written = {name: totals[name] or 0 for name in outputs}
    if sum(rows_written.values()) != rows_read:
        raise RowCountMismatchError(
            f"Screening read {rows_read} rows but wrote {rows_written}."
        )

    report = daily_metrics.dropna(subset="event_date").drop("removed_rows")
    write_csv(report.orderBy("event_date"), f"{output_dir}/daily_report")
    return finish_job("screening", report, **rows_written)


def _compute_daily_metrics(readings: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Compute the report columns and ``removed_rows`` per day. Undated events get a null date."""
    accepted_df = readings.select("event_date", "pm25")
    event_date = to_date(parse_timestamp(col("event_time"))).alias("event_date")
    rejected_df = quarantine.select(event_date, "pm25", "reason")
    is_accepted = col("reason").isNull()
    pm25 = finite_or_null(col("pm25"))
    grouped_by_day = accepted_df.unionByName(
        rejected_df, allowMissingColumns=True
    ).groupBy("event_date")
    return grouped_by_day.agg(
        *[
            count_if(col("reason") == rule).alias(f"{rule}_rows")
            for rule in SCREENING_RULES
        ],
        count_if(is_accepted).alias("kept_rows"),
        avg(pm25).alias("raw_avg_pm25"),
        avg(when(is_accepted, pm25)).alias("screened_avg_pm25"),
        count("reason").alias("removed_rows"),
    )


def with_rejection_reasons(
    events: DataFrame, materialise: Store = checkpointed
) -> tuple[DataFrame, int]:
    """Return the events with a timestamp and nullable rejection ``reason``, and the input count.

    ``undated`` events are flagged first, then each rule in :data:`SCREENING_RULES` applies only to
    rows that are still unflagged. Replayed events can be numerous, so they are flagged in a single
    shuffle whose result is persisted with ``materialise``. Stuck runs and spikes are rare, so they
    are detected separately and joined back to flag the rows.
    """
    sample_df, rows_read = _sample_and_count(events)
    timestamped_df = events.withColumn("event_ts", parse_timestamp(col("event_time")))
    flagged_df = materialise(
        _flag_undated_and_superseded(
            timestamped_df,
            sample_df,
            estimate_task_count(events.sparkSession, rows_read),
        )
    )

    is_valid = coalesce(finite_or_null(col("pm25")) >= 0, lit(False))
    flagged_df = flagged_df.withColumn(
        "reason", coalesce("reason", when(~is_valid, "invalid"))
    )

    # Unflagged rows are now unique per sensor and timestamp, so a run's time range defines its rows.
    run_dates = explode(sequence(to_date("start_ts"), to_date("end_ts")))
    stuck_runs = (
        find_stuck_runs(_filter_unflagged(flagged_df))
        .withColumn("event_date", run_dates)
        .groupBy("sensor_id", "event_date")
        .agg(collect_list(struct("start_ts", "end_ts")).alias("runs"))
    )
    is_stuck = exists(
        "runs", lambda run: col("event_ts").between(run.start_ts, run.end_ts)
    )
    flagged_df = _flag_rows(
        flagged_df,
        "stuck",
        stuck_runs,
        ["sensor_id", "event_date"],
        is_stuck,
        materialise,
    )

    # With at most one row per second, every sensor-day is small enough to sort in a single task.
    spikes = find_spikes(_filter_unflagged(flagged_df), crowded_above=None)
    spikes = spikes.select("event_seq", lit(True).alias("is_spike"))
    return (
        _flag_rows(
            flagged_df, "spike", spikes, ["event_seq"], col("is_spike"), materialise
        ),
        rows_read,
    )


def _sample_and_count(events: DataFrame) -> tuple[DataFrame, int]:
    """Return a sample for skew detection and the total event count from a single scan."""
    observation = Observation()
    sample_df = (
        events.select("event_seq", "sensor_id", "event_time")
        .observe(observation, count("*").alias("events"))
        .filter(xxhash64("event_seq") % _ROWS_PER_DRAW == 0)
        .withColumn("event_ts", parse_timestamp(col("event_time")))
        .withColumn("event_date", to_date("event_ts"))
    )
    return checkpointed(sample_df), observation.get["events"]


def _flag_undated_and_superseded(
    events: DataFrame, sample_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Add ``event_date`` and set ``reason`` for undated and superseded events.

    Each sensor-day stays in one partition so that it compresses well. A sensor-day sampled more
    than once is treated as a hot key and salted with the event's epoch second.

    A sensor with a frozen clock can have any number of rows with the same timestamp. Rows written
    before a sampled row with that timestamp are known to be superseded, so only the few remaining
    rows need to be in the same partition.
    """
    event_seq = col("event_seq")

    def find_hot_keys(keys: list[str], agg_expr: Column) -> DataFrame:
        key_stats = sample_df.groupBy(*keys).agg(agg_expr, count("*").alias("drawn"))
        return broadcast_if_small(key_stats.filter(col("drawn") > 1).drop("drawn"))

    is_resolved = (
        (event_seq < col("last_drawn")) | isnull("sensor_id") | isnull("event_ts")
    )
    salt = (
        when(is_resolved, xxhash64(event_seq))
        .when(col("is_busy"), unix_seconds("event_ts"))
        .otherwise(unix_date(to_date("event_ts")))
    )
    latest_seq = greatest(
        F.max(event_seq).over(Window.partitionBy(*_SENSOR_TIME_KEYS, "lot")),
        "last_drawn",
    )
    is_superseded = isnotnull("sensor_id") & (event_seq < latest_seq)
    reason = when(isnull("event_ts"), "undated").when(is_superseded, "superseded")
    return (
        events.withColumn("event_date", to_date("event_ts"))
        .join(
            find_hot_keys(_SENSOR_DAY_KEYS, lit(True).alias("is_busy")),
            _SENSOR_DAY_KEYS,
            "left",
        )
        .join(
            find_hot_keys(_SENSOR_TIME_KEYS, F.max(event_seq).alias("last_drawn")),
            _SENSOR_TIME_KEYS,
            "left",
        )
        .withColumn("lot", salt)
        .repartition(num_partitions, "sensor_id", "lot")
        .withColumns({"event_date": to_date("event_ts"), "reason": reason})
        .drop("is_busy", "last_drawn", "lot")
    )


def _filter_unflagged(df: DataFrame) -> DataFrame:
    return df.filter(col("reason").isNull())


def _flag_rows(
    df: DataFrame,
    reason: str,
    anomalies: DataFrame,
    join_keys: list[str],
    condition: Column,
    materialise: Store,
) -> DataFrame:
    anomalies, can_broadcast = checkpoint_and_check_size(anomalies)
    joined_df = df.join(
        broadcast(anomalies) if can_broadcast else anomalies.hint("merge"),
        join_keys,
        "left",
    )
    flagged_df = joined_df.withColumn(
        "reason", coalesce("reason", when(condition, reason))
    )
    flagged_df = flagged_df.select(*df.columns)
    # Materialise a sort-merge join's result to avoid reshuffling all rows on every later read.
    return flagged_df if can_broadcast else materialise(flagged_df)
