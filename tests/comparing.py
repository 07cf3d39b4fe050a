"""Helpers for comparing Spark results with DuckDB results or rows computed in plain Python."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.sources.tables import TABLE_SCHEMAS, table_path


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples with naive UTC timestamps, regardless of the system time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for v in column.to_pylist()
        ]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL against the tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same columns and rows as the DuckDB query result."""
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, collect_rows(expected))


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
