"""Shared CLI options and argument type parsers."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import SparkSession

from cabledger.functions.clock import date_range
from cabledger.operators.zones import ZoneMap, build_zone_map
from cabledger.schemas import ZONES, to_ddl
from cabledger.sources.csv_files import CSV_OPTIONS
from cabledger.sources.topics import FolderTopic, KafkaTopic, Topic

# A command returns an exit code, or None if it only signals failure by raising an exception.
Command = Callable[[SparkSession, Namespace], int | None]

_PATH_HELP = {
    "lake": "the lake of all readings",
    "landing": "where the daily expense files land",
    "store": "the five result tables",
    "reports": "where the daily reports go",
    "zones": "the boxes that name areas, as Parquet or .csv",
    "table": "the table that the job keeps",
    "snapshot": "an export of the fleet's tables",
}


def add_command(subparsers, run: Command, *path_args: str) -> ArgumentParser:
    """Add a subcommand with required path options, using the name and docstring of `run`."""
    name = run.__name__.replace("_", "-")
    summary = run.__doc__.splitlines()[0]
    parser = subparsers.add_parser(name, help=summary, description=run.__doc__)
    parser.set_defaults(run=run)
    for arg in path_args:
        parser.add_argument(
            f"--{arg}", required=True, metavar="PATH", help=_PATH_HELP[arg]
        )
    return parser


def add_days_arg(parser: ArgumentParser, otherwise: str) -> None:
    """Add the `--days` option. `otherwise` describes its default in the help text."""
    help_text = f"dates or ranges, as in 2026-03-01,2026-03-05..2026-03-09 (default: {otherwise})"
    parser.add_argument("--days", type=_days, help=help_text)


def add_multiline_arg(parser: ArgumentParser) -> None:
    """Add the `--multiline` flag for expense files whose records can span multiple lines."""
    parser.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )


def add_topic_args(parser: ArgumentParser) -> None:
    """Add the options used by `build_topic`."""
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--brokers", metavar="HOST:PORT", help="the Kafka brokers"
    )
    source_group.add_argument(
        "--topic-folder", metavar="FOLDER", help="a topic kept as Parquet files"
    )
    parser.add_argument(
        "--topic", default="telemetry", help="on Kafka (default: %(default)s)"
    )


def build_topic(
    options: Namespace, batch_limit: int | None = None, **kwargs: bool
) -> Topic:
    """Build the configured topic. `batch_limit` counts messages for Kafka and files otherwise."""
    if options.brokers:
        return KafkaTopic(
            options.brokers, options.topic, max_messages_per_batch=batch_limit, **kwargs
        )
    return FolderTopic(options.topic_folder, max_files_per_batch=batch_limit, **kwargs)


def load_zone_map(spark: SparkSession, options: Namespace) -> ZoneMap:
    """Load the zone map from the Parquet or CSV path given by `--zones`."""
    reader = spark.read.schema(to_ddl(ZONES))
    if not options.zones.endswith(".csv"):
        return build_zone_map(reader.parquet(options.zones))
    return build_zone_map(
        reader.csv(options.zones, **CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    )


def add_duration_arg(
    parser: ArgumentParser, flag: str, default: timedelta, description: str
) -> None:
    """Add an option that accepts a duration such as 90s, 10m or 1h."""
    help_text = f"{description}, as in 90s, 10m or 1h (default: {default})"
    parser.add_argument(
        flag, type=_span, default=default, metavar="SPAN", help=help_text
    )


def _span(text: str) -> timedelta:
    unit = {"s": "seconds", "m": "minutes", "h": "hours"}.get(text[-1:])
    if not (unit and text[:-1].isdigit()):
        raise ArgumentTypeError(
            f"{text!r} is not a length of time such as 90s, 10m or 1h"
        )
    return timedelta(**{unit: int(text[:-1])})


def _days(text: str) -> list[date]:
    days = set()
    for part in text.split(","):
        start, _, end = part.partition("..")
        try:
            days_in_range = date_range(
                date.fromisoformat(start), date.fromisoformat(end or start)
            )
        except ValueError as error:
            raise ArgumentTypeError(f"{part!r}: {error}") from error
        if not days_in_range:
            raise ArgumentTypeError(f"{part!r} ends before it begins")
        days.update(days_in_range)
    return sorted(days)
