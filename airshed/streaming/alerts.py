"""Alerts that are raised when PM2.5 exceeds the limit and cleared when it no longer does.

Late readings are applied in event-time order and can add or retract alerts, so all readings are
retained in a table partitioned by day and sorted by sensor. A batch reads only its own sensors,
and recomputes only the affected days and the day that follows each. For earlier days it needs
only the closing (last) reading.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, lag, lit, to_date, when

from airshed.operators.frames import broadcast_if_small, build_key_filter, union_all
from airshed.operators.ranking import last_per_key
from airshed.operators.runs import find_runs
from airshed.schema import ARRIVAL_ORDER, ARRIVAL_SCHEMA, MESSAGE_ID, PM25_LIMIT
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming.consumer import Consumer, build_foreach_batch_writer
from airshed.streaming.event_time import timed_messages
from airshed.workspace import checkpointed

_SENSOR_DAY_KEY = ["sensor_id", "event_date"]
_READING_ORDER = ["event_ts", *ARRIVAL_ORDER]
_ALERT_KEY = [*_SENSOR_DAY_KEY, *MESSAGE_ID]
_READING_SCHEMA = f"{ARRIVAL_SCHEMA}, sensor_id string, pm25 double, event_ts timestamp, event_date date"


def keep_alerts(
    consumer: Consumer, output_dir: str, limit: float = PM25_LIMIT
) -> DataFrame:
    """Maintain the alert table under ``output_dir`` and return its contents after the run."""
    store = AlertStore(consumer.spark, output_dir, limit)
    readings = timed_messages(consumer.messages(), ["pm25"]).dropna(subset="pm25")
    consumer.run(alerts=build_foreach_batch_writer(readings, store.add))
    return store.alerts()


class AlertStore:
    """Storage for alerts and the readings needed to recompute them.

    A duplicate reading sorts next to the original with the same value, so it changes no alert.
    Processing is therefore idempotent for redeliveries and batches replayed after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, limit: float = PM25_LIMIT):
        self._spark = spark
        self._limit = limit
        self._readings_path = f"{path}/readings"
        self._closings = KeyedTable(
            spark,
            f"{path}/closings",
            _SENSOR_DAY_KEY,
            _READING_SCHEMA,
            precedence=_READING_ORDER,
        )
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", _ALERT_KEY, f"{_READING_SCHEMA}, alert string"
        )

    def alerts(self) -> DataFrame:
        """Return one row per alert state change, with the reading that caused it."""
        current_alerts = self._alerts.read().dropna(subset="alert")
        return current_alerts.select(
            *MESSAGE_ID, "sensor_id", "event_ts", "alert", "pm25"
        )

    def add(self, batch_df: DataFrame) -> None:
        """Store a batch of new readings and update the alerts."""
        readings = checkpointed(batch_df.withColumn("event_date", to_date("event_ts")))
        if readings.isEmpty():
            return
        sorted_df = readings.hint("rebalance", "event_date").sortWithinPartitions(
            *_SENSOR_DAY_KEY[::-1]
        )
        sorted_df.write.parquet(
            self._readings_path, mode="append", partitionBy="event_date"
        )
        self._closings.upsert(last_per_key(readings, _SENSOR_DAY_KEY, _READING_ORDER))

        sensor_filter = build_key_filter(readings.select("sensor_id"))
        affected_days = broadcast_if_small(
            self._days_to_rework(readings, self._closings.read(sensor_filter))
        )
        # Distinct dates are few enough to collect, and literal dates let the scans prune the rest.
        dates = affected_days.agg(
            collect_set(col("event_date").cast("string"))
        ).first()[0]
        is_affected_date = col("event_date").isin(
            [lit(date).cast("date") for date in dates]
        )

        def filter_to_affected_days(df: DataFrame) -> DataFrame:
            return sensor_filter(df.filter(is_affected_date)).join(
                affected_days, _SENSOR_DAY_KEY
            )

        history = self._spark.read.schema(_READING_SCHEMA).parquet(self._readings_path)
        new_alerts = self._changes_in(filter_to_affected_days(history))
        existing_keys = (
            self._alerts.read(filter_to_affected_days)
            .dropna(subset="alert")
            .select(*_ALERT_KEY)
        )
        # An existing alert that no longer applies is retracted with a tombstone (a null alert).
        self._alerts.upsert(
            last_per_key(union_all([new_alerts, existing_keys]), _ALERT_KEY, ["alert"])
        )

    def _days_to_rework(
        self, readings: DataFrame, closing_readings: DataFrame
    ) -> DataFrame:
        """Return the batch's sensor-days and their successors, each with an ``opens_high`` flag."""
        batch_days = readings.select(
            *_SENSOR_DAY_KEY, lit(True).alias("touched")
        ).distinct()
        sensor_window = Window.partitionBy("sensor_id").orderBy("event_date")
        was_above_limit = lag(col("pm25") > self._limit, default=False).over(
            sensor_window
        )
        return (
            closing_readings.join(batch_days, _SENSOR_DAY_KEY, "left")
            .withColumns(
                {
                    "opens_high": was_above_limit,
                    "follows": lag("touched").over(sensor_window),
                }
            )
            .filter(col("touched") | col("follows"))
            .select(*_SENSOR_DAY_KEY, "opens_high")
        )

    def _changes_in(self, readings: DataFrame) -> DataFrame:
        def is_above_limit(reading: Column) -> Column:
            return reading["pm25"] > self._limit

        runs = find_runs(
            readings,
            _SENSOR_DAY_KEY,
            _READING_ORDER,
            lambda a, b: is_above_limit(a) == is_above_limit(b),
        )
        first_reading = col("first")
        is_state_change = (col("run_no") > 1) | (
            is_above_limit(first_reading) != first_reading["opens_high"]
        )
        alert = (
            when(is_above_limit(first_reading), "raised")
            .otherwise("cleared")
            .alias("alert")
        )
        return (
            runs.filter(is_state_change)
            .select(*_SENSOR_DAY_KEY, "first.*", alert)
            .drop("opens_high")
        )
