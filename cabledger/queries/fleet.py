"""Queries for vehicle status, working time and tracking system health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabledger.functions.telemetry import is_usable
from cabledger.operators import health, pools, working_time, zone_views
from cabledger.operators import status as state
from cabledger.queries import defaults
from cabledger.sources.snapshot import Snapshot


def latest_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each vehicle."""
    snapshot = Snapshot(spark, folder)
    latest = snapshot.zones.label(state.latest_readings(snapshot.readings))
    return latest.select(
        "vehicle_id", "driver_id", "zone", "status", "lat", "lon", "last_event_ts"
    )


def merge_vehicle_status(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Merge each vehicle's latest usable reading into the status table and return the table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store("status")
    latest = snapshot.zones.label(
        state.latest_readings(snapshot.readings.filter(is_usable()))
    )
    store.status.merge(
        latest, lambda stored, updates: state.merge_latest(stored, updates, now)
    )
    return store.status.read()


def vehicle_list(
    spark: SparkSession, folder: str, status: str | None = None
) -> DataFrame:
    """Return each vehicle's stored state and idle minutes, optionally filtered by status."""
    return state.vehicle_list(Snapshot(spark, folder)["stored_status"], status)


def fleet_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet size, status counts and utilization from the status table."""
    return state.fleet_snapshot(Snapshot(spark, folder)["stored_status"])


def realtime_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute current fleet utilization and the latest hour's earnings directly from readings."""
    snapshot = Snapshot(spark, folder)
    fleet = state.fleet_snapshot(
        state.latest_readings(snapshot.readings.filter(is_usable()))
    )
    return zone_views.overview(
        fleet, zone_views.newest_zone_windows(snapshot.zoned_readings)
    )


def stored_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the `realtime_overview` metrics from stored tables only, for dashboard polling."""
    snapshot = Snapshot(spark, folder)
    fleet = state.fleet_snapshot(snapshot["stored_status"])
    return zone_views.overview(fleet, snapshot["stored_zone_metrics"])


def fleet_status_by_hour(
    spark: SparkSession,
    folder: str,
    first: datetime = defaults.FIRST_SNAPSHOT_HOUR,
    last: datetime = defaults.LAST_SNAPSHOT_HOUR,
) -> DataFrame:
    """Return fleet status counts as of the start of each hour."""
    return state.hourly_snapshots(Snapshot(spark, folder).readings, first, last)


def vehicle_time_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time spent in each status per vehicle and day."""
    return working_time.time_utilization(Snapshot(spark, folder).readings)


def driver_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each taxi driver's shifts with their vehicles, trips and earnings."""
    return working_time.driver_shifts(Snapshot(spark, folder).readings)


def vehicle_driver_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each vehicle to a pool: its connected component in the vehicle-driver graph."""
    return pools.vehicle_pools(Snapshot(spark, folder).readings)


def upsert_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the heartbeat log into an empty heartbeat table and return the table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store()
    store.record_beats(health.latest_heartbeats_from_log(snapshot["heartbeats"]))
    return store.heartbeats.read().drop("beat_id")


def component_health(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Classify each component as fresh or stale based on its latest heartbeat."""
    return health.component_health(
        health.latest_heartbeats_from_log(Snapshot(spark, folder)["heartbeats"]), now
    )


def overall_health(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Return the overall health status of the system."""
    return health.overall_health(
        health.latest_heartbeats_from_log(Snapshot(spark, folder)["heartbeats"]), now
    )


def component_outages(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Find past and ongoing heartbeat gaps during which a component was stale."""
    return health.find_outages(Snapshot(spark, folder)["heartbeats"], now)
