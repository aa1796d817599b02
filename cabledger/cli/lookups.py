"""Query commands that print their results or write them as Parquet."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cabledger.cli.options import add_command
from cabledger.operators.health import BATCH_STALE_SECONDS, STREAM_STALE_SECONDS
from cabledger.queries import catalog
from cabledger.sources.store import Store
from cabledger.views import Views

# Maps each view parameter to its CLI flag and `add_argument` keyword arguments.
_VIEW_OPTIONS = {
    "day": ("--date", {"type": date.fromisoformat, "required": True}),
    "now": ("--now", {"type": datetime.fromisoformat}),
    "limit": ("--limit", {"type": int}),
    "zone": ("--zone", {}),
    "status": ("--status", {}),
    "open_only": ("--with-resolved", {"action": "store_false"}),
}


def register(subparsers) -> None:
    """Register the `show` and `query` subcommands."""
    parser = add_command(subparsers, show, "store")
    parser.add_argument(
        "--stream-stale-seconds", type=int, default=STREAM_STALE_SECONDS
    )
    parser.add_argument("--batch-stale-seconds", type=int, default=BATCH_STALE_SECONDS)
    view_subparsers = parser.add_subparsers(required=True, metavar="VIEW")
    for name, view in vars(Views).items():
        if inspect.isfunction(view) and not name.startswith("_"):
            parser = view_subparsers.add_parser(
                name.replace("_", "-"), help=view.__doc__
            )
            parser.set_defaults(view=view)
            for parameter in list(inspect.signature(view).parameters.values())[1:]:
                flag, kwargs = _VIEW_OPTIONS[parameter.name]
                parser.add_argument(
                    flag, dest=parameter.name, default=parameter.default, **kwargs
                )
            _add_output_args(parser)

    parser = add_command(subparsers, query, "snapshot")
    parser.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="%(choices)s"
    )
    _add_output_args(parser)


def show(spark: SparkSession, options: Namespace) -> None:
    """Show pipeline health, live metrics, alerts or daily profit."""
    store = Store(spark, options.store)
    views = Views(store, options.stream_stale_seconds, options.batch_stale_seconds)
    view_kwargs = {
        name: value for name, value in vars(options).items() if name in _VIEW_OPTIONS
    }
    _write_or_show(options.view(views, **view_kwargs), options)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a snapshot of the fleet tables."""
    _write_or_show(catalog()[options.name](spark, options.snapshot), options)


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=50, help="to print (default: %(default)s)"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for all rows, as Parquet"
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)
