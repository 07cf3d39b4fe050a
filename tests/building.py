"""Helpers for building small test inputs. Naive timestamps are treated as UTC."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.sources.tables import TABLE_SCHEMAS
from tests.comparing import collect_rows


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        r if isinstance(r, dict) else dict(zip(struct.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, dtype: str = "string"
) -> list:
    """Evaluate an expression on the ``value`` column for each of ``values``, in input order."""
    df = make_df(spark, f"place int, value {dtype}", enumerate(values))
    return [
        result for _, result in sorted(collect_rows(df.select("place", expression)))
    ]


def make_event(
    sensor_id: str,
    timestamp: datetime | str | None,
    pm25: float | None = None,
    **extra_fields,
) -> dict:
    """Build a lake event without an ``event_seq``."""
    event_time = str(timestamp) if isinstance(timestamp, datetime) else timestamp
    return {
        "sensor_id": sensor_id,
        "event_time": event_time,
        "pm25": pm25,
        **extra_fields,
    }


def lake(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Create a ``lake_events`` DataFrame, assigning ``event_seq`` in input order."""
    records = ({"event_seq": seq, **fields} for seq, fields in enumerate(events, 1))
    return make_df(spark, TABLE_SCHEMAS["lake_events"], records)


def make_message(
    offset_no: int, broker_ts: datetime, payload: dict | bytes | None, **extra_fields
) -> dict:
    """Build a message for partition 0 of the ``trial`` topic."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    message_id = {"topic": "trial", "partition_no": 0, "offset_no": offset_no}
    return {**message_id, "broker_ts": broker_ts, "msg_value": value, **extra_fields}


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    """Write text files at paths relative to ``base_dir`` and return that directory."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(content, encoding="utf-8")
    return str(base_dir)


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from the part files in ``output_dir``, in filename order."""
    part_files = sorted(output_dir.glob("part*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
