"""Tables in a data folder. Each is stored at ``<name>.parquet``, as a single file or a folder."""

from pyspark.sql import DataFrame, SparkSession

from airshed.schema import EVENT_SCHEMA, MESSAGE_SCHEMA, SERVING_SCHEMA
from airshed.session import configure

# The export's columns come from its header, so ``portal_rows`` has no fixed schema.
TABLE_SCHEMAS = {
    "lake_events": f"event_seq bigint, {EVENT_SCHEMA}",
    "lake_lines": "line_id bigint, file_path string, line_text string",
    "export_lines": "line_id bigint, file_id bigint, line_text string",
    "portal_rows": None,
    "topic_messages": MESSAGE_SCHEMA,
    "serving_store": SERVING_SCHEMA,
    "serving_requests": "request_id bigint, sensor_id string, from_ts timestamp, to_ts timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`TABLE_SCHEMAS`."""
    reader = configure(spark).read
    if schema := TABLE_SCHEMAS[name]:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
