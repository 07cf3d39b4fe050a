"""CLI commands that publish to or consume from the topic."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from airshed.cli.options import (
    EXACT_HEADERS_OPTION,
    LIMIT,
    OUTPUT_OPTION,
    Summary,
    command,
    resolve_header_rules,
    option,
    positive,
    required,
    flag_option,
)
from airshed.errors import ConfigurationError
from airshed.jobs.archive import TopicArchive
from airshed.jobs.publish import map_export_columns, publish_events
from airshed.operators.headers import INGEST_RULES
from airshed.operators.messages import snapshot
from airshed.sources.lake import read_lake_events
from airshed.sources.serving_table import ServingTable
from airshed.sources.text_files import read_ordered_lines
from airshed.sources.topics import EARLIEST, open_topic, parse_offsets
from airshed.streaming import alerts, corroboration, event_time, live
from airshed.streaming.busiest import keep_busiest_sensors
from airshed.streaming.consumer import Consumer, build_foreach_batch_writer
from airshed.streaming.ingest import run_ingest
from airshed.streaming.serving import maintain_serving_table
from airshed.streaming.unusual import keep_unusual_readings, compute_baseline_limits
from airshed.workspace import new_folder

_VIEWS = {
    "event-feed": live.keep_event_feed,
    "kpis": live.keep_kpis,
    "top-pm25": live.keep_top_pm25,
    "top-exceedances": live.keep_top_exceedances,
    "latest-events": live.keep_latest_events,
    "map-points": live.keep_map_points,
    "daily-report": event_time.keep_daily_report,
    "hourly-windows": event_time.keep_hourly_windows,
    "sliding-days": event_time.keep_sliding_days,
    "sessions": event_time.keep_sessions,
    "current-conditions": event_time.keep_current_conditions,
    "alerts": alerts.keep_alerts,
    "verdicts": corroboration.keep_verdicts,
}

_TOPIC_OPTION = required(
    "--topic", "kafka://host:port/name, or a folder that stands in for the topic"
)
_START_OPTION = option(
    "--start", "earliest, or latest for new messages only", default=EARLIEST
)
_FOLLOW_OPTION = flag_option(
    "--follow", "keep waiting for messages instead of ending when caught up"
)
_CHECKPOINT_OPTION = required(
    "--progress", "folder of this job's saved progress; reuse it to resume"
)
_CONSUMER_OPTIONS = (_TOPIC_OPTION, _CHECKPOINT_OPTION, _START_OPTION, _FOLLOW_OPTION)
_OFFSET_RANGE_OPTIONS = (
    option(
        "--from-offsets",
        'the first offsets, as {"topic": {"0": 23}}',
        type=parse_offsets,
    ),
    option(
        "--to-offsets",
        "the offsets before which the read stops, alike",
        type=parse_offsets,
    ),
)


@command(
    required("--input", "a CSV export, or a folder of them"),
    _TOPIC_OPTION,
    option("--limit", "send only this many rows; 0 sends all", type=int, default=0),
    option(
        "--report",
        "folder for the column mapping; a new one in the workspace if not given",
    ),
    EXACT_HEADERS_OPTION,
)
def publish(spark: SparkSession, args: Namespace) -> Summary:
    """Publish the rows of CSV exports as sensor events."""
    report_dir = args.report or new_folder(spark, "publish")
    lines = read_ordered_lines(spark, args.input)
    mapped_df = map_export_columns(
        lines, report_dir, resolve_header_rules(INGEST_RULES, args)
    )
    sent_count = publish_events(mapped_df, open_topic(args.topic), args.limit)
    return {"messages_sent": sent_count, "report": report_dir}


@command(
    *_CONSUMER_OPTIONS,
    option("--lake", "folder of the JSON lake"),
    flag_option("--no-lake", "keep only the running figures"),
    option(
        "--figures",
        "folder for the running figures; below the progress folder if not given",
    ),
    flag_option("--show", "print the running figures after each batch"),
    LIMIT,
)
def ingest(spark: SparkSession, args: Namespace) -> Summary:
    """Stream the topic into the JSON lake and maintain running aggregates per sensor."""
    if not args.lake and not args.no_lake:
        raise ConfigurationError("Give --lake, or --no-lake to do without one.")
    lake_dir = None if args.no_lake else args.lake
    aggregates_dir = args.figures or f"{args.progress}/figures"
    consumer = _create_consumer(spark, args)
    run_ingest(
        consumer, lake_dir, aggregates_dir, limit=args.pm25_limit, show=args.show
    )
    return {"lake": lake_dir, "figures": aggregates_dir}


@command(
    option("view", "the table to keep", choices=list(_VIEWS)),
    *_CONSUMER_OPTIONS,
    OUTPUT_OPTION,
)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Maintain the selected streaming view from the topic."""
    _VIEWS[args.view](_create_consumer(spark, args), args.output).show(truncate=False)


@command(*_CONSUMER_OPTIONS, required("--table", "folder of the serving table"))
def stream_serving(spark: SparkSession, args: Namespace) -> Summary:
    """Upsert streaming events directly into the serving table."""
    table = ServingTable(spark, args.table)
    return {
        "messages_skipped": maintain_serving_table(_create_consumer(spark, args), table)
    }


@command(
    *_CONSUMER_OPTIONS,
    required("--lake", "the JSON lake that holds the sensors' history"),
    OUTPUT_OPTION,
)
def stream_unusual(spark: SparkSession, args: Namespace) -> None:
    """Flag readings that are anomalously high relative to their sensor's baseline."""
    baseline_limits = compute_baseline_limits(read_lake_events(spark, args.lake))
    keep_unusual_readings(
        _create_consumer(spark, args), args.output, baseline_limits
    ).show(truncate=False)


@command(*_CONSUMER_OPTIONS)
def stream_busiest(spark: SparkSession, args: Namespace) -> None:
    """Find heavy hitters: sensors that send at least 1 percent of all messages."""
    heavy_hitters = keep_busiest_sensors(_create_consumer(spark, args))
    heavy_hitters.orderBy("approx_rows", ascending=False).show(
        heavy_hitters.count(), truncate=False
    )


@command(
    _TOPIC_OPTION,
    _START_OPTION,
    _FOLLOW_OPTION,
    *_OFFSET_RANGE_OPTIONS,
    option("--count", "messages to show", type=positive, default=500),
)
def peek(spark: SparkSession, args: Namespace) -> None:
    """Print the first messages of the topic or of each batch without advancing consumer offsets."""

    def show_messages(messages: DataFrame) -> None:
        snapshot(messages, args.count).show(args.count, truncate=False)

    topic = open_topic(args.topic, args.start)
    if args.follow and (args.from_offsets or args.to_offsets):
        raise ConfigurationError(
            "A read between offsets ends there, so it cannot --follow."
        )
    if args.follow:
        console_consumer = Consumer(
            spark, topic, new_folder(spark, "peek"), follow=True
        )
        console_consumer.run(
            console=build_foreach_batch_writer(
                console_consumer.messages(), show_messages
            )
        )
    else:
        show_messages(topic.read(spark, args.from_offsets, args.to_offsets))


@command(
    _TOPIC_OPTION,
    required("--archive", "folder of the archive; created if there is none"),
)
def archive(spark: SparkSession, args: Namespace) -> Summary:
    """Archive new messages from the topic and update the archive manifest."""
    return TopicArchive(spark, args.archive).catch_up(open_topic(args.topic)).summary


@command(
    option("--topic", "the topic to read"),
    option("--archive", "or else the archive to read"),
    *_OFFSET_RANGE_OPTIONS,
    required("--output", "a new folder, which any command can then read as a topic"),
)
def replay(spark: SparkSession, args: Namespace) -> Summary:
    """Copy the messages in an offset range, unchanged, from a topic or an archive."""
    if bool(args.topic) == bool(args.archive):
        raise ConfigurationError("Give either --topic or --archive.")
    offset_range = args.from_offsets, args.to_offsets
    if args.archive:
        messages = TopicArchive(spark, args.archive).read(*offset_range)
    else:
        messages = open_topic(args.topic).read(spark, *offset_range)
    messages.write.parquet(args.output)
    return {"messages_copied": open_topic(args.output).read(spark).count()}


def _create_consumer(spark: SparkSession, args: Namespace) -> Consumer:
    topic = open_topic(args.topic, args.start)
    return Consumer(spark, topic, args.progress, args.follow)


COMMANDS = (
    publish,
    ingest,
    stream,
    stream_serving,
    stream_unusual,
    stream_busiest,
    peek,
    archive,
    replay,
)
