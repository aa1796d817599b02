"""Queries for trips, fleet movement and idle locations."""

from pyspark.sql import DataFrame, SparkSession

from cabledger.operators import places, trips
from cabledger.sources.snapshot import Snapshot


def trip_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each trip's request, pickup, drop-off, distance and fare."""
    snapshot = Snapshot(spark, folder)
    return trips.trip_summaries(snapshot.readings, snapshot.zones)


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips, earnings and median ride time per origin-destination zone pair."""
    snapshot = Snapshot(spark, folder)
    return trips.zone_flows(snapshot.readings, snapshot.zones)


def idle_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous areas where vehicles sit idle."""
    return places.idle_hotspots(Snapshot(spark, folder).readings)


def fleet_drift_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stationary distribution of vehicle locations, assuming only passenger trips."""
    return places.compute_stationary_shares(
        trips.aggregate_trip_endpoints(Snapshot(spark, folder).readings)
    )
