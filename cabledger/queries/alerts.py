"""Alert queries for long-idle and unprofitable vehicles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators import alerts
from cabledger.operators.idle_spells import find_long_idle_periods
from cabledger.queries import defaults
from cabledger.queries.profit import daily_profitability
from cabledger.sources.snapshot import Snapshot


def raise_idle_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return new alerts for vehicles idle for at least an hour that have no open idle alert."""
    snapshot = Snapshot(spark, folder)
    return alerts.idle_alerts(snapshot["stored_status"], snapshot["stored_alerts"])


def raise_loss_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return new alerts for unprofitable vehicle-days with no previous loss alert."""
    existing_alerts = Snapshot(spark, folder)["stored_alerts"]
    return alerts.loss_alerts(daily_profitability(spark, folder), existing_alerts)


def resolve_idle_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve idle alerts for vehicles that are moving again and return the full alert log."""
    snapshot = Snapshot(spark, folder)
    alerts_table = snapshot.restore_store("alerts").alerts
    idle_alerts = alerts_table.read(kind=[alerts.LONG_IDLE])
    alerts_table.upsert(
        alerts.resolve_ended_idle_alerts(idle_alerts, snapshot["stored_status"])
    )
    return alerts_table.read()


def alert_log(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Append all new idle and loss alerts and return the full alert log."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store("alerts")
    existing_alerts = store.alerts.read()
    idle_alerts = alerts.idle_alerts(snapshot["stored_status"], existing_alerts)
    loss_alerts = alerts.loss_alerts(
        daily_profitability(spark, folder), existing_alerts
    )
    store.append_alerts(idle_alerts.unionByName(loss_alerts), now)
    return store.alerts.read()


def alert_feed(
    spark: SparkSession, folder: str, limit: int = 50, open_only: bool = True
) -> DataFrame:
    """Return the `limit` (1 to 500) most recently inserted alerts, optionally only open ones."""
    return alerts.get_latest_alerts(
        Snapshot(spark, folder)["stored_alerts"], limit, open_only
    )


def idle_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every idle period of an hour or more from all readings in event-time order."""
    snapshot = Snapshot(spark, folder)
    return snapshot.zones.label(find_long_idle_periods(snapshot.readings)).select(
        "vehicle_id",
        "idle_since",
        "alert_time",
        "zone",
        "idle_minutes",
        "last_idle_at",
        "resolved_at",
        "resolved",
    )
