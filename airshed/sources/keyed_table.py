"""Upserts on plain Parquet, for clusters without a transactional table format.

Every write goes to a new numbered subfolder, either a full ``snapshot`` or only the ``changes``,
and becomes visible once Spark has marked it complete. As a result, an interrupted write is safe,
a write can read the table it replaces, and the cost of an upsert is proportional to its own rows.
A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct
from pyspark.sql.types import StructType

from airshed.errors import NoResultsError
from airshed.operators.frames import broadcast_if_small, create_empty_df
from airshed.operators.ranking import last_per_key
from airshed.session import configure
from airshed.sources.files import StoragePath, is_complete

# Older tables may contain merged changes such as ``0000000020-since-5``, read as regular changes.
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION_NAME = re.compile(rf"(\d{{10}})-(?:{_SNAPSHOT}|{_CHANGES}|since-\d+)\Z")

_MOST_CHANGE_FOLDERS = 16
_FOLD_AT_SHARE = 0.1


class KeyedTable:
    """A stored table with one row per combination of ``keys``.

    When two rows share a key, the one with the greater ``precedence`` columns is returned, with
    ties going to the later write. If ``schema`` is given, a table with no writes reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        precedence: Sequence[str] = (),
        keep_history: bool = False,
    ):
        self._spark = configure(spark)
        self._path = path
        self._keys = keys
        self._schema = schema
        self._precedence = precedence
        self._keep_history = keep_history
        self._written_here: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has completed."""
        return bool(self._live_versions())

    def read(
        self, narrow: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current table, applying the optional key filter ``narrow`` to each scan.

        Only changed keys are shuffled. The remaining snapshot rows avoid the shuffle as long as
        the set of changed keys is small enough to broadcast.
        """
        versions = self._live_versions()
        if len(versions) <= 1:
            return narrow(self._read(versions))
        base = narrow(self._versioned(versions[:1]))
        changes = narrow(self._versioned(versions[1:]))
        changed_keys = broadcast_if_small(
            changes.select(struct(*self._keys).alias("_changed"))
        )
        join_condition = [
            col(key).eqNullSafe(col("_changed")[key]) for key in self._keys
        ]
        candidates = base.join(changed_keys, join_condition, "left_semi").unionByName(
            changes
        )
        unchanged_df = base.join(changed_keys, join_condition, "left_anti").drop(
            "_version"
        )
        return unchanged_df.unionByName(self._winners(candidates))

    def history(self) -> DataFrame:
        """Return every row ever upserted into a table opened with ``keep_history``."""
        change_versions = [
            version for version in self._all_versions() if version.endswith(_CHANGES)
        ]
        return self._read(
            [
                version
                for version in change_versions
                if is_complete(self._spark, version)
            ]
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows`` and delete expired versions to limit disk usage.

        The previous state is retained for in-flight readers, and versions written by earlier
        runs are never deleted.
        """
        expired_versions = (
            set()
            if self._keep_history
            else self._written_here - set(self._live_versions())
        )
        self._write(rows, _SNAPSHOT)
        for version in expired_versions:
            StoragePath(self._spark, version).remove()
        self._written_here -= expired_versions

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows``, which must have distinct keys."""
        self._write(rows, _CHANGES)
        if len(self._live_versions()) > _MOST_CHANGE_FOLDERS:
            self.compact()

    def compact(self) -> None:
        """Merge changes into a new snapshot once their count or relative size hits a threshold."""
        versions = self._live_versions()
        if len(versions) <= 1:
            return
        base_size, *change_sizes = (
            StoragePath(self._spark, v).size_in_bytes() for v in versions
        )
        if (
            len(change_sizes) >= _MOST_CHANGE_FOLDERS
            or sum(change_sizes) >= _FOLD_AT_SHARE * base_size
        ):
            self.replace(self.read().orderBy(*self._keys))

    def obsolete_versions(self) -> list[str]:
        """List the folders no new read uses. The table owner must delete those of earlier runs."""
        live = self._live_versions()
        superseded = [
            v for v in self._all_versions() if live and v < live[-1] and v not in live
        ]
        return [
            v for v in superseded if not (self._keep_history and v.endswith(_CHANGES))
        ]

    def _write(self, rows: DataFrame, kind: str) -> None:
        version_number = (
            max(map(_parse_version_number, self._all_versions()), default=0) + 1
        )
        version = f"{self._path}/{version_number:010d}-{kind}"
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(version)
        self._schema = self._schema or rows.schema
        self._written_here.add(version)

    def _read(self, versions: list[str]) -> DataFrame:
        if versions:
            return self._spark.read.load(versions, "parquet", self._schema)
        if self._schema is None:
            raise NoResultsError(f"{self._path} holds no table.")
        return create_empty_df(self._spark, self._schema)

    def _versioned(self, versions: list[str]) -> DataFrame:
        version_number = regexp_extract(
            "_metadata.file_path", r"/(\d+)-[^/]+/[^/]+\z", 1
        )
        if len(versions) == 1:
            version_number = lit(_parse_version_number(versions[0]))
        return self._read(versions).withColumn(
            "_version", version_number.cast("bigint")
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self._keys, [*self._precedence, "_version"]).drop(
            "_version"
        )

    def _all_versions(self) -> list[str]:
        names = StoragePath(self._spark, self._path).child_names()
        return [f"{self._path}/{name}" for name in names if _VERSION_NAME.match(name)]

    def _live_versions(self) -> list[str]:
        """Return the latest complete snapshot and the complete changes after it, oldest first."""
        live: list[str] = []
        for version in reversed(self._all_versions()):
            if version in self._written_here or is_complete(self._spark, version):
                live.insert(0, version)
                if version.endswith(_SNAPSHOT):
                    break
        return live


def _parse_version_number(version: str) -> int:
    return int(_VERSION_NAME.search(version)[1])
