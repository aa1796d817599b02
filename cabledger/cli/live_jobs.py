"""Streaming job commands. Each job resumes from its checkpoint on restart."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabledger.cli.options import (
    Command,
    add_command,
    add_multiline_arg,
    add_duration_arg,
    add_topic_args,
    build_topic,
    load_zone_map,
)
from cabledger.functions.clock import HOUR, SECOND
from cabledger.operators.expenses import normalize
from cabledger.operators.idle_spells import IDLE_LIMIT
from cabledger.operators.messages import parse_messages
from cabledger.sources.lake import Lake
from cabledger.sources.landing import LandingFolder
from cabledger.sources.store import Store
from cabledger.sources.topics import Topic
from cabledger.streaming.batches import StreamConfig, await_queries
from cabledger.streaming.ingest import (
    PositionLog,
    Quarantine,
    expense_table,
    start_expense_ingest,
    start_lake_ingest,
)
from cabledger.streaming.pickup_waits import start_pickup_waits, waits_table
from cabledger.streaming.running_profit import (
    running_profit_table,
    start_running_profit,
)
from cabledger.streaming.speed_layer import start_speed_layer
from cabledger.streaming.unique_readings import (
    unique_readings_table,
    start_unique_readings,
)
from cabledger.streaming.zone_metrics import (
    ALLOWED_LATENESS,
    lateness_table,
    start_lateness_audit,
)


def register(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = _add_streaming_command(subparsers, live, "zones", "lake", "store")
    _add_quarantine_arg(parser)
    add_duration_arg(parser, "--window", HOUR, "length of a zone metrics window")
    add_duration_arg(
        parser,
        "--lateness",
        ALLOWED_LATENESS,
        "how long a window stays open after its end",
    )
    add_duration_arg(
        parser, "--idle-limit", IDLE_LIMIT, "idle time that raises an alert"
    )

    parser = _add_streaming_command(subparsers, ingest, "zones", "lake")
    _add_quarantine_arg(parser)
    parser.add_argument(
        "--positions", metavar="PATH", help="a log of what each batch covered"
    )

    parser = add_command(subparsers, watch_expenses, "landing", "table")
    add_multiline_arg(parser)
    _add_run_args(parser)

    add_multiline_arg(
        _add_streaming_command(subparsers, running_profit, "landing", "table")
    )
    _add_streaming_command(subparsers, pickup_waits, "zones", "table")
    _add_streaming_command(subparsers, unique_readings, "table")

    parser = _add_streaming_command(
        subparsers, lateness_audit, "zones", "lake", "table"
    )
    add_duration_arg(parser, "--lateness", ALLOWED_LATENESS, "the allowance to try out")


def live(spark: SparkSession, options: Namespace) -> None:
    """Stream a topic into the lake, vehicle status, idle alerts, zone metrics and heartbeats."""
    queries = start_speed_layer(
        _build_streaming_topic(options),
        load_zone_map(spark, options),
        Lake(spark, options.lake),
        Store(spark, options.store),
        _build_run(options),
        window=options.window,
        lateness=options.lateness,
        idle_limit=options.idle_limit,
        quarantine=options.quarantine and Quarantine(spark, options.quarantine),
    )
    await_queries(*queries)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Run lake ingestion only. No other job may ingest the same topic into the same lake."""
    query = start_lake_ingest(
        _build_streaming_topic(options),
        load_zone_map(spark, options),
        Lake(spark, options.lake),
        _build_run(options),
        quarantine=options.quarantine and Quarantine(spark, options.quarantine),
        positions=options.positions and PositionLog(spark, options.positions),
    )
    await_queries(query)


def watch_expenses(spark: SparkSession, options: Namespace) -> None:
    """Ingest each daily expense file once, as it arrives in the landing folder."""
    landing = LandingFolder(spark, options.landing, options.multiline)
    await_queries(
        start_expense_ingest(
            landing, expense_table(spark, options.table), _build_run(options)
        )
    )


def running_profit(spark: SparkSession, options: Namespace) -> None:
    """Track each vehicle's fares against the previous day's costs and record break-even times."""
    landing = LandingFolder(spark, options.landing, options.multiline)

    def load_expenses(days: Sequence[date]) -> DataFrame:
        return normalize(landing.rows(set(days) & set(landing.days())))

    table = running_profit_table(spark, options.table)
    await_queries(
        start_running_profit(
            _read_telemetry_stream(spark, options),
            load_expenses,
            table,
            _build_run(options),
        )
    )


def pickup_waits(spark: SparkSession, options: Namespace) -> None:
    """Record each trip's wait time from dispatch to pickup."""
    readings_df = load_zone_map(spark, options).label(
        _read_telemetry_stream(spark, options)
    )
    await_queries(
        start_pickup_waits(
            readings_df, waits_table(spark, options.table), _build_run(options)
        )
    )


def unique_readings(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the telemetry stream by dropping resent readings."""
    table = unique_readings_table(spark, options.table)
    await_queries(
        start_unique_readings(
            _read_telemetry_stream(spark, options), table, _build_run(options)
        )
    )


def lateness_audit(spark: SparkSession, options: Namespace) -> None:
    """Like `ingest`, but also measure the data a lateness threshold would drop from live metrics."""
    readings_df = load_zone_map(spark, options).label(
        _read_telemetry_stream(spark, options)
    )
    lake = Lake(spark, options.lake)
    table = lateness_table(spark, options.table)
    await_queries(
        start_lateness_audit(
            readings_df, lake, table, _build_run(options), options.lateness
        )
    )


def _add_streaming_command(subparsers, run: Command, *path_args: str) -> ArgumentParser:
    parser = add_command(subparsers, run, *path_args)
    add_topic_args(parser)
    parser.add_argument(
        "--start",
        choices=["earliest", "latest"],
        help="where a new job joins the topic (default: latest on Kafka, earliest in a folder)",
    )
    parser.add_argument(
        "--fail-on-loss", action="store_true", help="stop if messages were lost"
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most messages, or files, in one batch"
    )
    _add_run_args(parser)
    return parser


def _add_quarantine_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", metavar="PATH", help="where unreadable messages go"
    )


def _add_run_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, metavar="PATH", help="the job's progress"
    )
    add_duration_arg(parser, "--trigger", 10 * SECOND, "how often to look for input")
    parser.add_argument(
        "--once", action="store_true", help="take in what is waiting, then stop"
    )


def _build_run(options: Namespace) -> StreamConfig:
    return StreamConfig(
        options.checkpoint, every=None if options.once else options.trigger
    )


def _build_streaming_topic(options: Namespace) -> Topic:
    start_kwargs = {"from_start": options.start == "earliest"} if options.start else {}
    return build_topic(
        options, options.batch_limit, fail_on_loss=options.fail_on_loss, **start_kwargs
    )


def _read_telemetry_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return parse_messages(
        _build_streaming_topic(options).stream(spark, options.checkpoint)
    )
