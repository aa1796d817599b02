"""Batch job commands. All are safe to rerun, so a scheduler can retry them."""

import logging
import os
from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from cabledger.cli.options import (
    add_command,
    add_days_arg,
    add_multiline_arg,
    add_duration_arg,
    add_topic_args,
    build_topic,
    load_zone_map,
)
from cabledger.functions.clock import DAY, HOUR, utc_now
from cabledger.operators.expenses import VEHICLE_DAY_KEY, normalize
from cabledger.operators.idle_spells import IDLE_LIMIT
from cabledger.operators.messages import encode
from cabledger.plans import daily as plans
from cabledger.plans import history
from cabledger.sources.database import StagingTable
from cabledger.sources.lake import ROWS_PER_FILE, Lake
from cabledger.sources.landing import LandingFolder
from cabledger.sources.report_files import ReportFolder
from cabledger.sources.store import TABLE_NAMES, Store

# Maps JDBC properties to environment variables, keeping credentials off the command line.
_CREDENTIALS = {"user": "CABLEDGER_JDBC_USER", "password": "CABLEDGER_JDBC_PASSWORD"}

_DATE_COLUMNS = {"profit": "report_date", "zone_metrics": "window_date"}

_log = logging.getLogger(__name__)


def register(subparsers) -> None:
    """Register the batch subcommands."""
    parser = add_command(subparsers, reconcile, "lake", "landing", "store", "reports")
    add_days_arg(parser, otherwise="yesterday, in UTC")
    add_multiline_arg(parser)

    parser = add_command(subparsers, daily, "lake", "landing", "store", "reports")
    parser.add_argument(
        "--date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add_multiline_arg(parser)

    parser = add_command(subparsers, backfill, "lake", "landing", "store")
    add_days_arg(parser, otherwise="all with an expense file")
    add_multiline_arg(parser)

    parser = add_command(subparsers, restate_metrics, "lake", "store")
    add_days_arg(parser, otherwise="all")
    add_duration_arg(
        parser, "--window", HOUR, "the live job's window, which has to divide a day"
    )

    add_days_arg(
        add_command(subparsers, report, "store", "reports"),
        otherwise="all with profit rows",
    )

    parser = add_command(subparsers, rebuild, "lake", "landing", "store")
    add_duration_arg(parser, "--window", HOUR, "the live job's window")
    add_duration_arg(
        parser, "--idle-limit", IDLE_LIMIT, "idle time that raises an alert"
    )
    add_multiline_arg(parser)

    parser = add_command(subparsers, rezone, "zones", "lake", "store")
    add_duration_arg(
        parser, "--window", HOUR, "the live job's window, which has to divide a day"
    )

    parser = add_command(subparsers, compact, "lake")
    parser.add_argument(
        "--into", metavar="PATH", help="an archive that gets the days instead"
    )
    add_days_arg(parser, otherwise="all")
    parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)

    parser = add_command(subparsers, republish, "lake")
    add_days_arg(parser, otherwise="all")
    add_topic_args(parser)

    parser = add_command(subparsers, export, "store")
    parser.add_argument("name", choices=TABLE_NAMES)
    add_days_arg(parser, otherwise="all; only for profit and zone_metrics")
    _add_database_args(parser)

    parser = add_command(subparsers, publish, "store")
    add_days_arg(parser, otherwise="yesterday, in UTC")
    parser.add_argument("--target", required=True, help="the database's profit table")
    _add_database_args(parser)


def _add_database_args(parser: ArgumentParser) -> None:
    parser.add_argument("--jdbc-url", required=True)
    parser.add_argument(
        "--table", required=True, help="the staging table, which is replaced"
    )
    parser.add_argument(
        "--connections", type=int, default=4, help="most tasks writing at once"
    )


def reconcile(spark: SparkSession, options: Namespace) -> int:
    """Validate each day's expense file, publish the days that pass, and verify the output.

    Exits with code 1 if any day is rejected or has no results. A missing file is not a failure.
    """
    outcomes = sorted(
        _build_daily_run(spark, options).reconcile(options.days).collect()
    )
    for row in outcomes:
        level = logging.ERROR if row.outcome in plans.FAILED_OUTCOMES else logging.INFO
        _log.log(
            level, ", ".join(f"{name} {value}" for name, value in row.asDict().items())
        )
    return int(any(row.outcome in plans.FAILED_OUTCOMES for row in outcomes))


def daily(spark: SparkSession, options: Namespace) -> None:
    """Publish one day's profit, loss alerts and reports, without validating its expense file."""
    _build_daily_run(spark, options).publish_day(options.date)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute historical profit rows without generating alerts or reports."""
    landing = LandingFolder(spark, options.landing, options.multiline)
    days = [
        day for day in landing.days() if options.days is None or day in options.days
    ]
    readings_df = Lake(spark, options.lake).read(days)
    expenses_df = normalize(landing.rows(days))
    plans.backfill(
        readings_df, expenses_df, days, Store(spark, options.store), utc_now()
    )


def restate_metrics(spark: SparkSession, options: Namespace) -> None:
    """Replace approximate streaming zone metrics with exact values computed from the lake."""
    readings_df = Lake(spark, options.lake).read(options.days)
    plans.restate_zone_metrics(
        readings_df, Store(spark, options.store), utc_now(), options.window
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Write the daily CSV, HTML and unprofitable-vehicle reports, even for days with no rows."""
    profit_table = Store(spark, options.store).profit
    profit_df = (
        profit_table.read(report_date=options.days)
        if options.days
        else profit_table.read()
    )
    plans.write_reports(
        profit_df, options.days or [], ReportFolder(spark, options.reports)
    )


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the store from the lake and the expense files after data loss."""
    landing = LandingFolder(spark, options.landing, options.multiline)
    lake = Lake(spark, options.lake)
    store = Store(spark, options.store)
    history.rebuild_store(
        lake, landing, store, utc_now(), options.window, options.idle_limit
    )


def rezone(spark: SparkSession, options: Namespace) -> None:
    """Apply new zones to the entire lake and the zone metrics, and log reassignment counts."""
    lake = Lake(spark, options.lake)
    store = Store(spark, options.store)
    changes_df = history.rezone(
        lake, store, load_zone_map(spark, options), utc_now(), options.window
    )
    totals_df = (
        changes_df.filter("moved_in + moved_out > 0")
        .groupBy("zone")
        .sum("moved_in", "moved_out")
    )
    for row in totals_df.orderBy("zone").toLocalIterator():
        _log.info("%s gained %d readings and lost %d", *row)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact daily lake partitions into evenly sized files and deduplicate retried writes."""
    lake = Lake(spark, options.lake)
    if options.into:
        lake.compact_into(
            Lake(spark, options.into), options.days, options.rows_per_file
        )
    else:
        lake.compact(options.days, options.rows_per_file)


def republish(spark: SparkSession, options: Namespace) -> None:
    """Replay readings from the lake to a topic in the original tracker message format."""
    build_topic(options).publish(encode(Lake(spark, options.lake).read(options.days)))


def export(spark: SparkSession, options: Namespace) -> None:
    """Export a store table to a staging table in a SQL database.

    Credentials are read from CABLEDGER_JDBC_USER and CABLEDGER_JDBC_PASSWORD.
    """
    if options.days and options.name not in _DATE_COLUMNS:
        raise SystemExit(f"--days applies only to {' and '.join(_DATE_COLUMNS)}")
    filters = {_DATE_COLUMNS[options.name]: options.days} if options.days else {}
    _build_staging_table(options).overwrite(
        getattr(Store(spark, options.store), options.name).read(**filters)
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Stage each day's profit in a SQL database and merge it into the target table.

    Credentials are read from CABLEDGER_JDBC_USER and CABLEDGER_JDBC_PASSWORD.
    """
    profit_table = Store(spark, options.store).profit
    for day in options.days or [utc_now().date() - DAY]:
        _build_staging_table(options).publish(
            profit_table.read(report_date=[day]), VEHICLE_DAY_KEY, options.target
        )


def _build_staging_table(options: Namespace) -> StagingTable:
    credentials = {
        key: os.environ[var] for key, var in _CREDENTIALS.items() if var in os.environ
    }
    return StagingTable(
        options.jdbc_url, options.table, credentials, options.connections
    )


def _build_daily_run(spark: SparkSession, options: Namespace) -> plans.DailyRun:
    return plans.DailyRun(
        Lake(spark, options.lake),
        LandingFolder(spark, options.landing, options.multiline),
        Store(spark, options.store),
        ReportFolder(spark, options.reports),
    )
