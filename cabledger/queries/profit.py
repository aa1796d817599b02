"""Queries for computing and publishing daily vehicle profit and analysing losses."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from cabledger.functions.clock import timestamp_literal, day_start
from cabledger.functions.money import total
from cabledger.operators import audits, losses
from cabledger.operators import profit as ledger
from cabledger.operators.alerts import LONG_IDLE, UNPROFITABLE
from cabledger.operators.expense_checks import HEADER
from cabledger.operators.idle_spells import find_long_idle_periods
from cabledger.parallel import run_concurrently
from cabledger.plans.daily import DailyRun, backfill
from cabledger.plans.history import rebuild_store
from cabledger.queries import defaults
from cabledger.schemas import PROFIT
from cabledger.scratch import create_scratch_folder
from cabledger.sources.landing import daily_file_name, restore_files
from cabledger.sources.report_files import ReportFolder
from cabledger.sources.snapshot import Snapshot


def daily_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vehicle's daily fares net of fuel and maintenance, with its primary zone."""
    snapshot = Snapshot(spark, folder)
    return ledger.daily_profit_with_zone(snapshot.zoned_readings, snapshot.expenses)


def vehicle_day_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate completed trips and fares per vehicle and day."""
    return ledger.vehicle_day_earnings(Snapshot(spark, folder).readings)


def vehicle_zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per vehicle, day and zone, and flag the primary zone."""
    return ledger.zone_activity(Snapshot(spark, folder).zoned_readings)


def daily_profitability_job(
    spark: SparkSession,
    folder: str,
    day: date = defaults.JOB_DAY,
    now: datetime = defaults.NOW,
) -> DataFrame:
    """Run the batch job for one day and return its stored profit rows with loss alert counts."""
    expense_file = spark.range(0, 1, numPartitions=1).select(
        lit(daily_file_name(day)).alias("file_name"),
        lit(HEADER).alias("header_line"),
        timestamp_literal(now).alias("landed_at"),
    )
    run = _restore_run(Snapshot(spark, folder), expense_file, now)
    run.publish_day(day)
    alerts = run.store.alerts.read(kind=[UNPROFITABLE])
    counts = (
        alerts.filter(col("sim_time") == day_start(lit(day)))
        .groupBy("vehicle_id")
        .count()
    )
    return (
        run.store.profit.read(report_date=[day])
        .join(counts, "vehicle_id", "left")
        .select(*PROFIT, zeroifnull("count").alias("loss_alerts"))
    )


def daily_reconciliation(
    spark: SparkSession,
    folder: str,
    days: Sequence[date] = defaults.DAYS_TO_RECONCILE,
    now: datetime = defaults.NOW,
) -> DataFrame:
    """Run the batch job with validation checks for the given days and return each day's outcome."""
    snapshot = Snapshot(spark, folder)
    return _restore_run(snapshot, snapshot["expense_files"], now).reconcile(days)


def _restore_run(
    snapshot: Snapshot, expense_files: DataFrame, now: datetime
) -> DailyRun:
    reports = ReportFolder(
        snapshot.spark, create_scratch_folder(snapshot.spark, "reports")
    )
    lake, (landing, _), store = run_concurrently(
        snapshot.spark,
        snapshot.restore_lake,
        lambda: restore_files(expense_files, snapshot["expense_rows"]),
        lambda: snapshot.restore_store("profit", "alerts"),
    )
    return DailyRun(lake, landing, store, reports, now)


def serving_store_rebuild(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Rebuild the serving store from the lake and expense files, and summarize it by vehicle."""
    snapshot = Snapshot(spark, folder)
    # A rebuild skips header validation and loads rows from every listed file.
    files = snapshot["expense_files"].fillna({"header_line": HEADER})
    lake, (landing, _) = run_concurrently(
        spark,
        snapshot.restore_lake,
        lambda: restore_files(files, snapshot["expense_rows"]),
    )
    store = snapshot.restore_store()
    rebuild_store(lake, landing, store, now)

    profit = store.profit.read().groupBy("vehicle_id")
    totals = profit.agg(
        count("*").alias("profit_days"), total("profit").alias("total_profit")
    )
    is_idle = col("alert_type") == LONG_IDLE
    alert_counts = (
        store.alerts.read()
        .groupBy("vehicle_id")
        .agg(
            count_if(is_idle).alias("idle_alerts"),
            count_if(is_idle & ~col("resolved")).alias("open_idle_alerts"),
            count_if(col("alert_type") == UNPROFITABLE).alias("loss_alerts"),
        )
    )
    return (
        store.status.read()
        .select("vehicle_id", "zone", "status", "idle_since", "last_event_ts")
        .join(totals, "vehicle_id", "full")
        .join(alert_counts, "vehicle_id", "left")
        .fillna(0)
    )


def profitability_backfill(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Backfill every day that has an expense file and return the full profit table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store("profit")
    backfill(snapshot.readings, snapshot.expenses, snapshot.expense_days(), store, now)
    return store.profit.read()


def profit_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicle-days that violate serving profit table constraints, with the failed rule."""
    snapshot = Snapshot(spark, folder)
    return audits.find_profit_violations(snapshot.readings, snapshot.expenses)


def zone_profitability(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate profit and loss per zone and day."""
    return losses.zone_profitability(daily_profitability(spark, folder))


def losses_by_idle_and_service(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the share of unprofitable days by long idle periods and service expenses."""
    snapshot = Snapshot(spark, folder)
    profit = ledger.daily_profit(snapshot.readings, snapshot.expenses)
    return losses.losses_by_cause(profit, find_long_idle_periods(snapshot.readings))


def late_fare_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return vehicle-days and profitability flags restated by fares that arrived after midnight."""
    snapshot = Snapshot(spark, folder)
    return losses.late_fare_restatement(snapshot.readings, snapshot.expenses)


def unbilled_vehicle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicle-days with fares but no expense row, and estimate their costs."""
    snapshot = Snapshot(spark, folder)
    return losses.find_days_missing_expenses(
        ledger.vehicle_day_earnings(snapshot.readings), snapshot.expenses
    )


def becoming_unprofitable(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles with a net loss over the last seven days but not the previous seven."""
    return losses.becoming_unprofitable(Snapshot(spark, folder)["stored_profit"])


def loss_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find vehicles with three or more consecutive unprofitable days."""
    return losses.loss_streaks(Snapshot(spark, folder)["stored_profit"])


def fuel_cost_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find fuel costs per kilometre that far exceed the fleet's rate for the same day."""
    return losses.fuel_cost_outliers(Snapshot(spark, folder)["stored_profit"])
