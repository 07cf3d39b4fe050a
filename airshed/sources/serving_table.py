"""The stored serving table: one row per sensor and second, sorted by key for fast lookups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from airshed.operators.frames import build_key_filter, union_all
from airshed.operators.messages import arrival_sort_key
from airshed.operators.ranking import last_per_key
from airshed.operators.serving import to_column_families
from airshed.schema import ARRIVAL_KEY, SERVING_FAMILIES, SERVING_SCHEMA
from airshed.sources.keyed_table import KeyedTable

_COLUMNS = ("row_key", *SERVING_FAMILIES)


class ServingTable:
    """A table of ``row_key`` and the column families ``m``, ``l`` and ``t``.

    Each row also stores the arrival key of its latest message, whether streamed or loaded from
    the lake, so that an older message delivered out of order cannot overwrite it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SERVING_SCHEMA}, {ARRIVAL_KEY} string, is_loaded boolean"
        self._table = KeyedTable(
            spark, path, ["row_key"], schema, [ARRIVAL_KEY, "is_loaded"]
        )

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table does not exist."""
        return self._table.read().select(*_COLUMNS)

    def obsolete_versions(self) -> list[str]:
        """List the version folders that can be deleted once no reader is using them."""
        return self._table.obsolete_versions()

    def start_from(self, initial: DataFrame) -> None:
        """Create the table as a copy of ``initial`` if it does not already exist."""
        if not self.exists():
            self._table.replace(initial.select(*_COLUMNS).orderBy("row_key"))

    def load(self, df: DataFrame, initial: DataFrame | None = None) -> None:
        """Merge flat keyed rows. For each key, the highest ``line_id`` replaces the stored row.

        A missing table is created, seeded from ``initial`` if given. For an existing table only
        the loaded keys are written, and the rest is rewritten only after a large load.
        """
        cells = df.select(
            "row_key", "line_id", *to_column_families(), _extract_line_arrival(df)
        )
        updates = last_per_key(cells, ["row_key"], ["line_id"]).drop("line_id")
        updates = updates.withColumn("is_loaded", lit(True))
        if self.exists():
            stored_df = self._table.read(build_key_filter(df.select("row_key")))
            self._table.upsert(_merge_with_stored_rows(updates, stored_df))
            self._table.compact()
        else:
            self._table.replace(
                _merge_with_stored_rows(
                    updates, *([] if initial is None else [initial])
                )
            )

    def apply_messages(self, df: DataFrame) -> None:
        """Upsert flat keyed rows that include their message's arrival columns."""
        updates = df.select("row_key", *to_column_families(), arrival_sort_key())
        latest_df = last_per_key(updates, ["row_key"], [ARRIVAL_KEY])
        self._table.upsert(latest_df.sortWithinPartitions("row_key"))


def _extract_line_arrival(df: DataFrame) -> Column:
    """Extract the arrival key from ``line_id``; null unless the line is from a streamed lake."""
    line_id_type = df.schema["line_id"].dataType
    has_arrival_key = (
        isinstance(line_id_type, StructType) and ARRIVAL_KEY in line_id_type.names
    )
    arrival_key = (
        col("line_id")[ARRIVAL_KEY] if has_arrival_key else lit(None).cast("string")
    )
    return arrival_key.alias(ARRIVAL_KEY)


def _merge_with_stored_rows(updates: DataFrame, *stored_dfs: DataFrame) -> DataFrame:
    """Merge by key, preferring loaded cells to stored ones and keeping the later arrival key."""
    cells = F.max(struct("is_loaded", *SERVING_FAMILIES)).alias("cells")
    # With at most two rows per key, one range shuffle covers both the merge and the sort by key.
    return (
        union_all([updates, *stored_dfs])
        .repartitionByRange("row_key")
        .groupBy("row_key")
        .agg(cells, F.max(ARRIVAL_KEY).alias(ARRIVAL_KEY))
        .select("row_key", "cells.*", ARRIVAL_KEY)
        .select(*_COLUMNS, ARRIVAL_KEY, "is_loaded")
        .sortWithinPartitions("row_key")
    )
