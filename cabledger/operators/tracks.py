"""Distances between consecutive vehicle readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, try_divide, zeroifnull

from cabledger.functions.clock import seconds_between
from cabledger.functions.geo import haversine_km, is_valid_position
from cabledger.functions.telemetry import EVENT_ORDER
from cabledger.operators.expenses import VEHICLE_DAY_KEY, deduplicate_vehicle_days
from cabledger.operators.profit import with_report_date
from cabledger.operators.slices import Slices

TOP_SPEED_KMH = 150


def with_steps(
    positions: DataFrame, *partition_keys: str, top_speed: float = TOP_SPEED_KMH
) -> DataFrame:
    """Deduplicate readings and add the `gap_seconds` and `distance_km` since the previous one.

    `is_jump` flags steps whose implied speed exceeds `top_speed` (km/h). All three columns are null
    for the first reading of each track, as identified by `partition_keys`.
    """
    step_columns = {
        "gap_seconds": seconds_between("previous_event_time", "event_time"),
        "distance_km": haversine_km("previous_lat", "previous_lon", "lat", "lon"),
    }
    return (
        Slices(positions, partition_keys, EVENT_ORDER)
        .with_previous("lat", "lon")
        .withColumns(step_columns)
        .withColumn(
            "is_jump", col("distance_km") > col("gap_seconds") * top_speed / 3600
        )
    )


def position_jumps(readings: DataFrame, top_speed: float = TOP_SPEED_KMH) -> DataFrame:
    """Find steps faster than `top_speed`, which indicate faulty trackers or shared vehicle ids."""
    jumps = _vehicle_steps(readings, top_speed).filter("is_jump")
    return jumps.withColumnRenamed("previous_event_seq", "previous_seq").select(
        "event_seq",
        "previous_seq",
        "vehicle_id",
        "event_time",
        "gap_seconds",
        "distance_km",
    )


def distance_reconciliation(
    readings: DataFrame, expenses: DataFrame, top_speed: float = TOP_SPEED_KMH
) -> DataFrame:
    """Compare the garage-reported distance with the tracked distance for each vehicle-day."""
    tracked_distances = (
        with_report_date(_vehicle_steps(readings, top_speed).filter("NOT is_jump"))
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.sum("distance_km").alias("tracked_km"))
    )
    return (
        deduplicate_vehicle_days(expenses)
        .join(tracked_distances, VEHICLE_DAY_KEY, "left")
        .select(
            *VEHICLE_DAY_KEY,
            col("distance_covered").alias("reported_km"),
            zeroifnull("tracked_km").alias("tracked_km"),
            try_divide("distance_covered", "tracked_km").alias("reported_ratio"),
        )
    )


def _vehicle_steps(readings: DataFrame, top_speed: float) -> DataFrame:
    valid_readings = readings.filter(isnotnull("vehicle_id") & is_valid_position())
    positions = valid_readings.select("vehicle_id", *EVENT_ORDER, "lat", "lon")
    return with_steps(positions, "vehicle_id", top_speed=top_speed)
