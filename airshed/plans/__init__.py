"""Named queries that run preconfigured jobs and analyses on the tables in a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory in the shared workspace and never modify their input. Each module has a matching ``_sql``
module with equivalent DuckDB SQL, and the tests compare the results of the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.plans import (
    analysis,
    ingestion,
    learning,
    quality,
    reports,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in (
            ingestion,
            reports,
            serving,
            streams,
            quality,
            analysis,
            learning,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
