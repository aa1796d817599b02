"""Queries for utilization and earnings by zone and time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators import messages, places, sketches, zone_metrics, zone_views
from cabledger.plans.daily import restate_zone_metrics
from cabledger.queries import defaults
from cabledger.scratch import create_scratch_folder
from cabledger.sources.snapshot import Snapshot
from cabledger.sources.tables import KeyedTable


def assign_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each reading a zone, or "Unknown" if it is outside all bounding boxes."""
    return Snapshot(spark, folder).zoned_readings.select(
        "event_seq", "lat", "lon", "zone"
    )


def assign_nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each reading a zone by bounding box, falling back to the nearest zone centre."""
    snapshot = Snapshot(spark, folder)
    return snapshot.zones.label_nearest(
        snapshot.readings.select("event_seq", "lat", "lon")
    )


def zone_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact utilization and earnings per hour and zone."""
    return zone_metrics.zone_windows(Snapshot(spark, folder).zoned_readings)


def zone_approx_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate counts of vehicles and completed trips per hour and zone."""
    return sketches.approximate_zone_counts(Snapshot(spark, folder).zoned_readings)


def upsert_zone_metrics(
    spark: SparkSession, folder: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Upsert exact hourly metrics over the stored streaming metrics and return the full table."""
    snapshot = Snapshot(spark, folder)
    store = snapshot.restore_store("zone_metrics")
    restate_zone_metrics(snapshot.zoned_readings, store, now)
    return store.zone_metrics.read()


def merged_zone_view(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact hourly metrics from the lake combined with messages not yet ingested."""
    snapshot = Snapshot(spark, folder)
    pending_readings = snapshot.zones.label(
        messages.parse_messages(snapshot["telemetry_messages"])
    )
    return zone_metrics.merged_zone_windows(snapshot.zoned_readings, pending_readings)


def latest_zone_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest hourly window per zone, excluding zones with no recent activity."""
    metrics = zone_views.newest_zone_windows(Snapshot(spark, folder).zoned_readings)
    return zone_views.latest_windows(metrics)


def recent_zone_windows(
    spark: SparkSession, folder: str, limit: int = 24, zone: str | None = None
) -> DataFrame:
    """Return the latest `limit` hourly rows (1 to 200), optionally filtered by zone."""
    readings = Snapshot(spark, folder).zoned_readings
    if zone is not None:
        readings = readings.filter(readings.zone == zone)
    metrics = zone_views.newest_zone_windows(readings, hours=max(limit, 1))
    return zone_views.recent_windows(metrics, limit)


def earnings_chart(spark: SparkSession, folder: str, limit: int = 96) -> DataFrame:
    """Pivot recent earnings to one row per hour and one column per zone, filling gaps with 0."""
    readings = Snapshot(spark, folder).zoned_readings
    metrics = zone_views.newest_zone_windows(readings, hours=max(limit, 1))
    return zone_views.pivot_earnings(metrics, limit)


def earnings_pivot(spark: SparkSession, folder: str, limit: int = 96) -> DataFrame:
    """Unpivot `earnings_chart` to one row per hour and zone."""
    return zone_views.unpivot_earnings(earnings_chart(spark, folder, limit))


def zone_time_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate utilization and earnings per zone and hour of day across all days."""
    return zone_metrics.aggregate_by_hour_of_day(Snapshot(spark, folder).zoned_readings)


def earnings_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up earnings, trips and vehicles by day and zone, with subtotals and a grand total."""
    return zone_metrics.earnings_rollup(Snapshot(spark, folder).zoned_readings)


def fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate fare quantiles per zone and hour of day."""
    return sketches.fare_quantiles(Snapshot(spark, folder).zoned_readings)


def zone_weekly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily zone sketches and estimate distinct vehicles and drivers per trailing week."""
    sketch_table = KeyedTable(
        spark,
        create_scratch_folder(spark, "reach"),
        sketches.REACH_SUMMARIES,
        ["event_date", "zone"],
        {"month": "trunc(event_date, 'month')"},
    )
    sketch_table.upsert(
        sketches.build_reach_sketches(Snapshot(spark, folder).zoned_readings)
    )
    return sketches.weekly_reach(sketch_table.read())


def uncovered_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize fleet activity and earnings in areas outside all zones."""
    return places.uncovered_areas(Snapshot(spark, folder).zoned_readings)
