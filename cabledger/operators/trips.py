"""Reconstruct trips from their readings.

The pickup is a trip's first on_trip reading and the drop-off is its last reading with a fare.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, struct, when

from cabledger.functions.clock import seconds_between
from cabledger.functions.geo import is_valid_position
from cabledger.functions.money import cents, from_cents, total
from cabledger.functions.telemetry import EVENT_ORDER, ON_TRIP, has_fare, has_status
from cabledger.operators.ordering import compute_median_bounds
from cabledger.operators.tracks import with_steps
from cabledger.operators.zones import ZoneMap
from cabledger.scratch import materialize

TRIP = ["vehicle_id", "trip_id"]
_ENDS = ("pickup", "dropoff")


def filter_trip_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with non-null vehicle and trip ids."""
    return readings.filter(isnotnull("vehicle_id") & isnotnull("trip_id"))


def aggregate_trip_endpoints(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Compute each trip's endpoint times and positions, outcome, fare and any `extra_aggs`."""
    endpoint_columns = (*EVENT_ORDER, "lat", "lon")
    trips = (
        filter_trip_readings(readings)
        .groupBy(*TRIP)
        .agg(
            F.min("event_time").alias("requested_at"),
            F.min(when(has_status(ON_TRIP), struct(*endpoint_columns))).alias("pickup"),
            F.max(when(has_fare(), struct(*endpoint_columns, "fare"))).alias("dropoff"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
    outcome = (
        when(isnotnull("dropoff"), "completed")
        .when(isnotnull("pickup"), "unpaid")
        .otherwise("cancelled")
    )
    return trips.select(
        *TRIP,
        outcome.alias("outcome"),
        "requested_at",
        *(
            col(f"{endpoint}.{field}").alias(f"{endpoint}_{suffix}")
            for endpoint in _ENDS
            for field, suffix in (("event_time", "at"), ("lat", "lat"), ("lon", "lon"))
        ),
        from_cents(cents("dropoff.fare")).alias("fare"),
        *extra_aggs,
    )


def with_end_zones(trips: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add `pickup_zone` and `dropoff_zone`, null where that endpoint is missing."""
    for endpoint in _ENDS:
        zone_column = f"{endpoint}_zone"
        trips = zones.label(
            trips, f"{endpoint}_lat", f"{endpoint}_lon", zone_column
        ).withColumn(zone_column, when(isnotnull(f"{endpoint}_at"), col(zone_column)))
    return trips


def aggregate_trips_with_distance(readings: DataFrame) -> DataFrame:
    """Compute `aggregate_trip_endpoints` plus the `distance_km` driven with the passenger.

    Position jumps are excluded from the distance.
    """
    on_board = (
        (has_status(ON_TRIP) & is_valid_position()).eqNullSafe(True).alias("on_board")
    )
    trip_readings = filter_trip_readings(readings).select(
        *TRIP, on_board, *EVENT_ORDER, "lat", "lon", "status", "fare"
    )
    distance = expr("sum(IF(on_board AND NOT is_jump, distance_km, 0))")
    return aggregate_trip_endpoints(
        with_steps(trip_readings, *TRIP, "on_board"), distance_km=distance
    )


def trip_summaries(readings: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return one summary row per trip, including cancelled and unpaid trips."""
    trips = with_end_zones(aggregate_trips_with_distance(readings), zones)
    endpoint_columns = (
        f"{endpoint}_{suffix}"
        for endpoint in _ENDS
        for suffix in ("at", "lat", "lon", "zone")
    )
    return trips.select(
        *TRIP, "outcome", "requested_at", *endpoint_columns, "distance_km", "fare"
    )


def zone_flows(readings: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute trip count, earnings and exact median duration per origin-destination zone pair."""
    route_keys = ("pickup_zone", "dropoff_zone")
    trips = aggregate_trip_endpoints(readings).filter(
        isnotnull("pickup_at") & isnotnull("dropoff_at")
    )
    histogram = materialize(
        with_end_zones(trips, zones)
        .groupBy(
            *route_keys, seconds_between("pickup_at", "dropoff_at").alias("seconds")
        )
        .agg(count("*").alias("count"), total("fare").alias("earnings"))
    )
    totals = histogram.groupBy(*route_keys).agg(
        F.sum("count").alias("trips"), total("earnings").alias("earnings")
    )
    medians = compute_median_bounds(histogram, route_keys, "seconds").selectExpr(
        *route_keys, "(lower_middle + upper_middle) / 2 AS median_seconds"
    )
    return totals.join(medians, list(route_keys))
