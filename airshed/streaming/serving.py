"""Write streaming events directly to the serving table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.operators.messages import decode_events
from airshed.operators.serving import with_row_key
from airshed.schema import ARRIVAL_ORDER, SERVING_CELLS, SERVING_MEASURES
from airshed.sources.serving_table import ServingTable
from airshed.streaming.consumer import Consumer, build_foreach_batch_writer
from airshed.workspace import cached

_log = logging.getLogger(__name__)


def maintain_serving_table(
    consumer: Consumer, table: ServingTable, initial_df: DataFrame | None = None
) -> int:
    """Upsert each batch into ``table``, seeding it from ``initial_df`` if the table is new.

    The latest message per key in arrival order is kept, regardless of delivery order. Returns the
    number of deliveries skipped in this run for a missing sensor or unparseable event time.
    """
    if initial_df is not None:
        table.start_from(initial_df)
    events = decode_events(
        consumer.messages(), ["event_time", "sensor_id", *SERVING_MEASURES]
    )
    keyed_events = with_row_key(events).select(
        "row_key", *SERVING_CELLS, *ARRIVAL_ORDER
    )
    skipped_per_batch = []

    def upsert(batch: DataFrame) -> None:
        with cached(batch):
            table.apply_messages(batch.filter(col("row_key").isNotNull()))
            skipped_per_batch.append(batch.filter(col("row_key").isNull()).count())
        _log.info(
            "Skipped %d messages without a sensor or time.", skipped_per_batch[-1]
        )

    consumer.run(serving=build_foreach_batch_writer(keyed_events, upsert))
    return sum(skipped_per_batch)
