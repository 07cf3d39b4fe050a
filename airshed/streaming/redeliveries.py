"""Exact deduplication of redelivered messages, with no limit on how late a duplicate can arrive.

Spark's ``dropDuplicates`` would keep one state row for every message ever seen, and bounding that
with a watermark would drop valid late messages. Offsets are dense, so one bit per offset is
enough: the state is one small bitmap per block of consecutive offsets. Blocks also distribute a
hot topic partition across many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airshed.schema import MESSAGE_ID

_BLOCK_BITS = 12
_BLOCK_SIZE = 1 << _BLOCK_BITS

_PandasBatches = Iterator[pd.DataFrame]


def first_deliveries(df: DataFrame) -> DataFrame:
    """Deduplicate a stream by message ID. Timestamp columns must not contain nulls."""

    # Both functions are nested so they are pickled by value and need no import on the executors.
    def deduplicate_batches(batches: _PandasBatches) -> _PandasBatches:
        """Deduplicate before the shuffle so a heavily redelivered message cannot overload one task."""
        for pdf in batches:
            yield pdf.drop_duplicates(list(MESSAGE_ID))

    def drop_seen_offsets(
        _key: tuple, batches: _PandasBatches, state: GroupState
    ) -> _PandasBatches:
        bitmap = state.get[0] if state.exists else bytes(_BLOCK_SIZE // 8)
        seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
        for pdf in batches:
            bit_positions, first_indices = np.unique(
                pdf["offset_no"] % _BLOCK_SIZE, return_index=True
            )
            yield pdf.iloc[first_indices[seen[bit_positions] == 0]]
            seen[bit_positions] = 1
        state.update((np.packbits(seen).tobytes(),))

    # Pass timestamps as epoch microseconds because they can fall outside the range pandas supports.
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    encoded = df.withColumns(
        {
            "block": shiftright("offset_no", _BLOCK_BITS),
            **{c: unix_micros(c) for c in timestamp_columns},
        }
    )
    batch_deduped = encoded.mapInPandas(deduplicate_batches, encoded.schema)
    deduped = batch_deduped.groupBy(
        "topic", "partition_no", "block"
    ).applyInPandasWithState(
        drop_seen_offsets,
        encoded.schema,
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deduped.withColumns(
        {c: timestamp_micros(c) for c in timestamp_columns}
    ).drop("block")
