"""Constants and column expressions for interpreting tracker readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, struct, timestamp_micros, when

IDLE = "idle"
ENROUTE = "enroute"
ON_TRIP = "on_trip"
STATUSES = (IDLE, ENROUTE, ON_TRIP)

# Sort keys for event-time and arrival order. The source position breaks timestamp ties.
EVENT_ORDER = ("event_time", "event_seq")
ARRIVAL_ORDER = ("arrived_at", "event_seq")


def has_status(*statuses: str) -> Column:
    """Check for an exact match with any of `statuses`: "IDLE" and "idle " do not match "idle"."""
    return col("status").isin(*statuses)


def is_usable() -> Column:
    """Check whether a reading has the vehicle ID and valid status needed to update vehicle state."""
    return col("vehicle_id").isNotNull() & has_status(*STATUSES)


def has_fare() -> Column:
    """Check whether a reading completes a trip. Only the final reading has a fare, which may be 0."""
    return col("fare").isNotNull()


def paid_trip() -> Column:
    """Return the trip ID if the reading completes a trip, otherwise null.

    Use a distinct count on the result, because trackers can send duplicates.
    """
    return when(has_fare(), col("trip_id"))


def event_order() -> Column:
    """Return the `EVENT_ORDER` columns as a sortable struct."""
    return struct(*EVENT_ORDER)


def initial_arrival_columns() -> list[Column]:
    """Return sentinel `ARRIVAL_ORDER` columns that sort a stored row before its key's readings.

    Sorting stored rows with the readings replaces a join, which would shuffle all rows for a hot
    key to one partition.
    """
    min_timestamp = timestamp_micros(lit(-(2**62)))
    return [min_timestamp.alias("arrived_at"), lit(0).cast("bigint").alias("event_seq")]


def explode_for_counts(readings_df: DataFrame, column: str) -> DataFrame:
    """Explode readings so one aggregation can count both `column` values and completed trips.

    Each reading produces a row with the value of `column` in `counted`. The few readings with a
    fare produce a second row with `is_fare` set and the trip ID in `counted`. Without this, Spark
    would need a second scan or two extra copies of every reading.
    """
    fare_flags = when(has_fare(), lit([False, True])).otherwise(lit([False]))
    count_key = when(col("is_fare"), col("trip_id")).otherwise(col(column))
    return readings_df.withColumn("is_fare", explode(fare_flags)).withColumn(
        "counted", count_key
    )
