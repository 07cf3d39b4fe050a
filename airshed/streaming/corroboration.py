"""Validate streaming exceedances against nearby sensors to separate pollution from isolated spikes.

Event time is bucketed into slots of ``GAP_SECONDS``. A nearby sensor matches a reading if it
reported in the same slot, late enough in the previous one, or early enough in the next. Only the
min and max timestamps are therefore stored per sensor, site and slot, however often it reports.

Each batch re-evaluates exceedances near its readings, however old, so arrival order is irrelevant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    struct,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from airshed.functions.geo import distance_km, site
from airshed.functions.times import epoch_period_index
from airshed.operators.events import filter_valid_positions
from airshed.operators.frames import build_key_filter
from airshed.operators.proximity import candidate_block_keys, block_key
from airshed.schema import MESSAGE_ID, PM25_LIMIT, UNKNOWN_SENSOR
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming.consumer import Consumer, build_foreach_batch_writer
from airshed.streaming.event_time import timed_messages
from airshed.workspace import checkpointed

GAP_SECONDS = 1800
RADIUS_KM = 2.0

_GRID_CELL_KEY = ["slot", "block"]
_READING_COLUMNS = [*MESSAGE_ID, "sensor_id", "event_ts", "pm25"]
_VERDICT_SCHEMA = (
    "topic string, partition_no int, offset_no bigint, sensor_id string, event_ts timestamp, "
    "pm25 double, site struct<latitude: double, longitude: double>, slot bigint, block bigint, "
    "nearby_sensors bigint, high_sensors bigint"
)


def keep_verdicts(
    consumer: Consumer, output_dir: str, limit: float = PM25_LIMIT
) -> DataFrame:
    """Maintain the verdict table under ``output_dir`` and return its contents after the run."""
    store = VerdictStore(consumer.spark, output_dir, limit)
    events = timed_messages(consumer.messages(), ["pm25", "latitude", "longitude"])
    readings = filter_valid_positions(events.dropna(subset="pm25"))
    known_sensor_readings = readings.filter(col("sensor_id") != UNKNOWN_SENSOR)
    consumer.run(verdicts=build_foreach_batch_writer(known_sensor_readings, store.add))
    return store.verdicts()


class VerdictStore:
    """Storage for verdicts and for the locations and time ranges in which each sensor reported.

    A duplicate reading changes neither the min/max timestamps nor the sensor counts, so updates
    are idempotent under redeliveries and batch replays after a restart.
    """

    def __init__(self, spark: SparkSession, path: str, limit: float = PM25_LIMIT):
        self._spark = spark
        self._limit = limit
        self._presence_path = f"{path}/presence"
        self._table = KeyedTable(
            spark, f"{path}/verdicts", [*_GRID_CELL_KEY, *MESSAGE_ID], _VERDICT_SCHEMA
        )

    def verdicts(self) -> DataFrame:
        """Return exceedances with neighbor counts, labeled ``unchecked``, ``confirmed`` or ``isolated``."""
        verdict = (
            when(col("nearby_sensors") == 0, "unchecked")
            .when(col("high_sensors") > 0, "confirmed")
            .otherwise("isolated")
        )
        df = self._table.read()
        return df.select(
            *_READING_COLUMNS,
            "nearby_sensors",
            "high_sensors",
            verdict.alias("verdict"),
        )

    def add(self, batch: DataFrame) -> None:
        """Ingest a batch of readings and upsert the affected verdicts."""
        position = site(col("latitude"), col("longitude"))
        grid_columns = {
            "site": position,
            "slot": epoch_period_index(col("event_ts"), GAP_SECONDS),
            "block": _hash_block(block_key(position, RADIUS_KM)),
        }
        readings = checkpointed(
            batch.withColumns(grid_columns).select(*_READING_COLUMNS, *grid_columns)
        )
        if readings.isEmpty():
            return
        is_high = col("pm25") > self._limit
        presence = readings.groupBy(
            *_GRID_CELL_KEY, "sensor_id", "site", is_high.alias("is_high")
        ).agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))
        presence.sortWithinPartitions(*_GRID_CELL_KEY).write.parquet(
            self._presence_path, mode="append"
        )

        neighbor_filter = build_key_filter(
            _explode_neighbor_cells(readings.select("slot", "site").distinct()).select(
                *_GRID_CELL_KEY
            )
        )
        existing_exceedances = self._table.read(neighbor_filter).select(
            *readings.columns
        )
        exceedances = checkpointed(
            readings.filter(is_high).union(existing_exceedances).distinct()
        )
        self._table.upsert(self._judged(exceedances))

    def _judged(self, exceedances: DataFrame) -> DataFrame:
        probes = _explode_neighbor_cells(
            exceedances.select(struct("*").alias("high"), "slot", "site")
        ).drop("site")
        presence = build_key_filter(probes.select(*_GRID_CELL_KEY))(
            self._spark.read.parquet(self._presence_path)
        )
        event_seconds = unix_seconds("high.event_ts")
        sensor_id = col("sensor_id")
        # Every exceedance matches its own sensor, so the inner join keeps those without neighbors.
        return (
            probes.join(presence, _GRID_CELL_KEY)
            .filter(unix_seconds("first_ts") <= event_seconds + GAP_SECONDS)
            .filter(unix_seconds("last_ts") >= event_seconds - GAP_SECONDS)
            .filter(distance_km(col("high.site"), col("site")) <= RADIUS_KM)
            .groupBy(
                "high",
                when(sensor_id != col("high.sensor_id"), sensor_id).alias("witness"),
            )
            .agg(F.max("is_high").alias("is_high"))
            .groupBy("high")
            .agg(
                count("witness").alias("nearby_sensors"),
                count(when(col("is_high"), col("witness"))).alias("high_sensors"),
            )
            .select("high.*", "nearby_sensors", "high_sensors")
            .sortWithinPartitions(*_GRID_CELL_KEY)
        )


def _explode_neighbor_cells(df: DataFrame) -> DataFrame:
    """Explode each row into every ``slot`` and ``block`` that could contain a matching sensor."""
    slots = sequence(col("slot") - 1, col("slot") + 1)
    blocks = transform(candidate_block_keys(col("site"), RADIUS_KM), _hash_block)
    return df.withColumn("block", explode(blocks)).withColumn("slot", explode(slots))


def _hash_block(block: Column) -> Column:
    return xxhash64(block)
