"""Streaming jobs that maintain the live dashboard tables.

Messages are decoded leniently and deduplicated, so each is counted once. Deduplication runs
after decoding so that only the fields a view needs are shuffled. Every job writes to
``output_dir`` and returns the table's contents after the run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from airshed.operators.events import filter_finite_coordinates
from airshed.operators.frames import create_empty_df, union_all
from airshed.operators.messages import decode_leniently, take_by_arrival
from airshed.operators.ranking import top_n_rows, top_sensors
from airshed.operators.reports import headline_figures, sensor_totals
from airshed.schema import ARRIVAL_ORDER, EVENT_FIELDS, MESSAGE_ID
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming.consumer import Consumer, build_foreach_batch_writer
from airshed.streaming.redeliveries import first_deliveries


def keep_event_feed(consumer: Consumer, output_dir: str) -> DataFrame:
    """Append every message as an event, with malformed payloads kept as raw text."""
    events = decode_leniently(consumer.messages()).select(
        *MESSAGE_ID, *EVENT_FIELDS, "raw_value"
    )
    return consumer.append_to(first_deliveries(events), output_dir)


def keep_map_points(consumer: Consumer, output_dir: str) -> DataFrame:
    """Append every event that has both coordinates."""
    fields = ["sensor_id", "latitude", "longitude", "pm25"]
    points = filter_finite_coordinates(decode_leniently(consumer.messages(), fields))
    return consumer.append_to(
        first_deliveries(points.select(*MESSAGE_ID, *fields)), output_dir
    )


def keep_kpis(consumer: Consumer, output_dir: str) -> DataFrame:
    """Maintain the four KPIs: event count, sensor count, mean PM2.5 and exceedance count."""
    return _maintain_view(consumer, output_dir, headline_figures)


def keep_top_pm25(consumer: Consumer, output_dir: str, count: int = 10) -> DataFrame:
    """Maintain the top ``count`` sensors by mean PM2.5."""
    return _maintain_view(
        consumer, output_dir, lambda totals: top_sensors(totals, "avg_pm25", count)
    )


def keep_top_exceedances(
    consumer: Consumer, output_dir: str, count: int = 10
) -> DataFrame:
    """Maintain the top ``count`` sensors by exceedances. Sensors with none may be included."""
    return _maintain_view(
        consumer,
        output_dir,
        lambda totals: top_sensors(totals, "exceedance_count", count),
    )


def keep_latest_events(
    consumer: Consumer, output_dir: str, count: int = 50
) -> DataFrame:
    """Maintain the latest ``count`` messages in arrival order, oldest first.

    The table is the only state: a redelivered message is either already in it or too old to qualify.
    """
    fields = ["event_time", "sensor_id", "pm25", "no2"]
    messages = consumer.messages()

    def get_latest_events(batch: DataFrame, *existing_dfs: DataFrame) -> DataFrame:
        new_events = decode_leniently(
            take_by_arrival(batch, count, newest=True), fields
        )
        candidates = union_all(
            [new_events.select(*MESSAGE_ID, "broker_ts", *fields), *existing_dfs]
        )
        latest_events = (
            candidates.distinct().orderBy(*map(desc, ARRIVAL_ORDER)).limit(count)
        )
        return top_n_rows(latest_events, ARRIVAL_ORDER, count, "list_no")

    table = _create_view_table(consumer, output_dir, messages, get_latest_events)

    def refresh(batch: DataFrame) -> None:
        table.replace(get_latest_events(batch, table.read().drop("list_no")))

    consumer.run(view=build_foreach_batch_writer(messages, refresh))
    return table.read()


def _maintain_view(
    consumer: Consumer, output_dir: str, build_view: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    fields = ["sensor_id", "pm25"]
    readings = decode_leniently(consumer.messages(), fields).select(
        *MESSAGE_ID, *fields
    )
    totals = sensor_totals(first_deliveries(readings))
    table = _create_view_table(consumer, output_dir, totals, build_view)
    consumer.run(
        view=build_foreach_batch_writer(
            totals, lambda batch: table.replace(build_view(batch)), "complete"
        )
    )
    return table.read()


def _create_view_table(
    consumer: Consumer,
    path: str,
    stream: DataFrame,
    build_view: Callable[[DataFrame], DataFrame],
) -> KeyedTable:
    """Create the view's table, deriving its schema by applying ``build_view`` to an empty batch."""
    empty_batch = create_empty_df(consumer.spark, stream.schema)
    return KeyedTable(consumer.spark, path, schema=build_view(empty_batch).schema)
