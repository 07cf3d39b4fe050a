"""Main streaming job: ingest messages into the JSON lake and maintain per-sensor aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from airshed.operators.messages import decode_events, to_lake_events
from airshed.operators.reports import exceedance_count, mean_pollutants
from airshed.schema import PM25_LIMIT
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming.consumer import (
    Consumer,
    build_append_writer,
    build_foreach_batch_writer,
)

AVERAGES = "averages"
EXCEEDANCES = "exceedances"


def running_averages(messages: DataFrame) -> DataFrame:
    """Compute all-time pollutant means per sensor, including late messages."""
    events = decode_events(messages, ["sensor_id", "pm25", "no2"])
    return events.groupBy("sensor_id").agg(*mean_pollutants())


def running_exceedances(messages: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Compute the all-time exceedance count per sensor, including sensors with none."""
    events = decode_events(messages, ["sensor_id", "pm25"])
    return events.groupBy("sensor_id").agg(
        exceedance_count(limit).alias("pm25_exceedance_count")
    )


def run_ingest(
    consumer: Consumer,
    lake_dir: str | None,
    figures_dir: str,
    figures: Sequence[str] = (AVERAGES, EXCEEDANCES),
    limit: float = PM25_LIMIT,
    show: bool = False,
) -> dict[str, DataFrame]:
    """Append every delivery to the lake, unless ``lake_dir`` is None, and maintain aggregates.

    Each aggregate named in ``figures`` is rewritten in full under ``figures_dir`` after every
    batch; ``show`` also prints its first rows. Returns the tables' contents after the run.
    """
    messages = consumer.messages()
    writers, tables = {}, {}
    if lake_dir is not None:
        writers["lake"] = build_append_writer(
            to_lake_events(messages, limit), lake_dir, "json"
        )
    aggregations = {
        AVERAGES: running_averages,
        EXCEEDANCES: lambda stream: running_exceedances(stream, limit),
    }
    for name in figures:
        aggregates = aggregations[name](messages)
        tables[name] = KeyedTable(
            consumer.spark, f"{figures_dir}/{name}", schema=aggregates.schema
        )
        writers[name] = _build_publish_writer(aggregates, tables[name], show)
    consumer.run(**writers)
    return {name: table.read() for name, table in tables.items()}


def _build_publish_writer(
    aggregates: DataFrame, table: KeyedTable, show: bool
) -> DataStreamWriter:
    def publish(batch: DataFrame) -> None:
        table.replace(batch)
        if show:
            table.read().orderBy("sensor_id").show(truncate=False)

    return build_foreach_batch_writer(aggregates, publish, "complete")
