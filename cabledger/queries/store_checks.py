"""Integrity and consistency checks for the stored tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabledger.functions.clock import utc_date
from cabledger.operators import store_checks
from cabledger.operators.expenses import of_days
from cabledger.operators.health import latest_heartbeats_from_log
from cabledger.operators.profit import to_profit_table_rows, daily_profit
from cabledger.operators.zone_metrics import zone_windows
from cabledger.queries import defaults
from cabledger.sources.snapshot import Snapshot


def store_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return serving constraint violations in all five result tables, with the failed rule."""
    snapshot = Snapshot(spark, folder)
    names = ("status", "alerts", "profit", "zone_metrics")
    tables = {name: snapshot[f"stored_{name}"] for name in names}
    tables["heartbeats"] = latest_heartbeats_from_log(snapshot["heartbeats"])
    return store_checks.find_constraint_violations(tables)


def staged_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged rows that violate serving database constraints, with the failed rule."""
    snapshot = Snapshot(spark, folder)
    names = ("alerts", "zone_metrics", "heartbeats")
    return store_checks.find_constraint_violations(
        {name: snapshot[f"staged_{name}"] for name in names}
    )


def alert_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find alerts that are missing, duplicated or inconsistent with stored status and profit."""
    snapshot = Snapshot(spark, folder)
    return store_checks.audit_alert_log(
        snapshot["stored_alerts"], snapshot["stored_status"], snapshot["stored_profit"]
    )


def live_metrics_drift(
    spark: SparkSession, folder: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Measure drift of stored hourly streaming metrics from the lake, optionally for given days."""
    snapshot = Snapshot(spark, folder)
    stored = snapshot["stored_zone_metrics"]
    readings = snapshot.zoned_readings
    if days is not None:
        stored = stored.filter(utc_date("window_start").isin(list(days)))
        readings = readings.filter(utc_date("event_time").isin(list(days)))
    return store_checks.metrics_drift(stored, zone_windows(readings))


def backfill_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profit rows a backfill would insert or update, and stale rows it would leave."""
    snapshot = Snapshot(spark, folder)
    days = snapshot.expense_days()
    recomputed = to_profit_table_rows(
        daily_profit(snapshot.readings, snapshot.expenses), defaults.NOW
    )
    stored = of_days(snapshot["stored_profit"], days)
    return store_checks.profit_restatements(stored, of_days(recomputed, days))
