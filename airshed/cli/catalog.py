"""CLI commands for running named queries and importing their input tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from airshed.cli.options import Summary, command, option, required
from airshed.operators.ranking import with_row_number
from airshed.plans import get_query_catalog
from airshed.sources.lake import read_lake_events
from airshed.sources.serving_table import ServingTable
from airshed.sources.tables import TABLE_SCHEMAS, table_path
from airshed.sources.text_files import read_export, read_numbered_lines
from airshed.sources.topics import open_topic


def _read_numbered_events(spark: SparkSession, path: str) -> DataFrame:
    events = read_lake_events(spark, path).withColumnRenamed("event_seq", "place")
    return with_row_number(events, ["place"], "event_seq").drop("place")


_IMPORTERS = {
    "lake_events": _read_numbered_events,
    "lake_lines": read_numbered_lines,
    "export_lines": read_numbered_lines,
    "portal_rows": read_export,
    "topic_messages": lambda spark, location: open_topic(location).read(spark),
    "serving_store": lambda spark, path: ServingTable(spark, path).read(),
    "serving_requests": lambda spark, path: spark.read.csv(
        path, TABLE_SCHEMAS["serving_requests"], header=True, escape='"'
    ),
}

_DATA_OPTION = required("--data", "the folder of tables")


@command(
    option("table", "the table to create", choices=list(_IMPORTERS)),
    required(
        "--input", "the lake, export, topic, serving table or CSV of requests to read"
    ),
    _DATA_OPTION,
)
def import_table(spark: SparkSession, args: Namespace) -> Summary:
    """Create an input table for the named queries. An existing table is not overwritten."""
    path = table_path(args.data, args.table)
    _IMPORTERS[args.table](spark, args.input).write.parquet(path)
    return {"table": path}


@command(
    option(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_query_catalog()),
        metavar="name",
    ),
    _DATA_OPTION,
    option("--output", "a new folder for the result as Parquet; printed if not given"),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of tables."""
    result_df = get_query_catalog()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


COMMANDS = (import_table, query)
