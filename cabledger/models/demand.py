"""Forecast completed trips per zone and hour."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    zeroifnull,
)

from cabledger.functions.clock import HOUR, hour_number, period_index, period_start
from cabledger.functions.lookup import values_to_df
from cabledger.functions.telemetry import has_fare
from cabledger.operators.zones import UNKNOWN
from cabledger.scratch import materialize

# Prior strength: the expected trip count at which zone history and the fleet profile weigh equally.
_PRIOR_TRIPS = 50


def forecast_trips(
    zoned_readings: DataFrame,
    zones: DataFrame,
    train_from: datetime,
    forecast_from: datetime,
    forecast_until: datetime,
) -> DataFrame:
    """Return predicted and actual trips per zone and hour, trained on the preceding hours.

    The prior distributes a zone's trips over the day using the fleet-wide hourly profile. It is
    then blended with the zone's observed trips for that hour, which gain weight as volume grows.
    Window functions run over aggregates by zone and hour of day, never over raw readings.
    """
    start, split, end = map(hour_number, (train_from, forecast_from, forecast_until))
    hour, trips = col("hour"), zeroifnull("trips")
    start_time, end_time = (period_start(lit(index), HOUR) for index in (start, end))
    event_time = col("event_time")
    hourly_trips = materialize(
        zoned_readings.filter(
            has_fare() & (event_time >= start_time) & (event_time < end_time)
        )
        .groupBy(period_index("event_time", HOUR).alias("hour"), "zone")
        .agg(count_distinct("trip_id").alias("trips"))
    )
    unknown_zone = values_to_df(zones.sparkSession, "zone", [UNKNOWN], "string")
    all_hours = explode(sequence(lit(start), lit(end - 1)).cast("array<bigint>"))
    is_training = hour < split
    zone_hours = (
        zones.select("zone")
        .union(unknown_zone)
        .withColumn("hour", all_hours)
        .join(hourly_trips, ["hour", "zone"], "left")
        .withColumn("hour_of_day", pmod("hour", lit(24)))
    )

    zone_window = Window.partitionBy("zone")
    hour_window = Window.partitionBy("hour_of_day")
    expected = try_divide(
        F.sum("seen").over(zone_window) * col("fleet"), F.sum("fleet").over(zone_window)
    )
    adjustment = (col("seen") + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    rates = (
        zone_hours.filter(is_training)
        .groupBy("zone", "hour_of_day")
        .agg(F.sum(trips).cast("double").alias("seen"), count("*").alias("days"))
        .withColumn("fleet", F.sum("seen").over(hour_window))
        .select(
            "zone", "hour_of_day", (expected * adjustment / col("days")).alias("rate")
        )
    )
    return (
        zone_hours.filter(~is_training)
        .join(rates, ["zone", "hour_of_day"], "left")
        .select(
            period_start(hour, HOUR).alias("window_start"),
            "zone",
            trips.alias("actual_trips"),
            zeroifnull("rate").alias("predicted_trips"),
        )
    )
