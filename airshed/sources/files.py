"""Path utilities built on the Hadoop FileSystem API for local disks, HDFS and object stores."""

import re
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from airshed.errors import ConfigurationError

# Matches Spark output: part files, partition directories, commit markers and staging directories.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?(?:part-.*|_SUCCESS.*|_temporary|spark-staging-.*)|\w+=.*"
)


class StoragePath:
    """A file or directory on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path: Any = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system: Any = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return (
            self.exists() and self._file_system.getFileStatus(self._path).isDirectory()
        )

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._file_system.makeQualified(self._path).depth()

    def child_names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size_in_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories the caller has just written."""
        self._file_system.delete(self._path, True)


def is_complete(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return StoragePath(spark, f"{output_dir}/_SUCCESS").exists()


def replacing(df: DataFrame, output_dir: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``output_dir`` holds anything but job output."""
    names = StoragePath(df.sparkSession, output_dir).child_names()
    unexpected_names = [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise ConfigurationError(
            f"Not replacing {output_dir}: {unexpected_names[0]} is not a job's output."
        )
    return df.write.mode("overwrite").options(
        path=output_dir, partitionOverwriteMode="static"
    )
