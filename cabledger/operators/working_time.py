"""Vehicle utilization, telemetry gaps and driver shifts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    least,
    lit,
    when,
    zeroifnull,
)

from cabledger.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    whole_seconds_between,
)
from cabledger.functions.money import cents, sum_cents, ratio
from cabledger.functions.telemetry import (
    ENROUTE,
    EVENT_ORDER,
    ON_TRIP,
    STATUSES,
    has_status,
    is_usable,
    paid_trip,
)
from cabledger.operators.expenses import VEHICLE_DAY_KEY
from cabledger.operators.joins import join_aggregates
from cabledger.operators.profit import with_report_date
from cabledger.operators.slices import Slices
from cabledger.operators.zones import ZoneMap


def time_utilization(
    readings: DataFrame, longest: timedelta = 10 * MINUTE
) -> DataFrame:
    """Compute seconds in each status and the share spent on a job, per vehicle and day.

    A status lasts until the next reading, capped at `longest`. Unlike a ratio of reading counts,
    the result is not distorted by duplicates or signal gaps.
    """
    gap_seconds = zeroifnull(whole_seconds_between("event_time", "next_event_time"))
    durations = _with_next_reading(readings.filter(is_usable()), "status").withColumn(
        "seconds", least(gap_seconds, lit(longest // SECOND))
    )

    def sum_status_seconds(*statuses: str) -> Column:
        return F.sum(when(has_status(*statuses), col("seconds")).otherwise(0))

    return (
        with_report_date(durations)
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            *(
                sum_status_seconds(status).alias(f"{status}_seconds")
                for status in STATUSES
            ),
            ratio(sum_status_seconds(ENROUTE, ON_TRIP), F.sum("seconds")).alias(
                "utilization"
            ),
        )
    )


def signal_gaps(
    readings: DataFrame, zones: ZoneMap, longest: timedelta = 15 * MINUTE
) -> DataFrame:
    """Find signal gaps longer than `longest` that began during a job and may have lost a fare.

    An ongoing gap is measured up to the latest event time across the fleet.
    """
    vehicle_readings = readings.filter(isnotnull("vehicle_id"))
    gap_end = coalesce("next_event_time", readings.agg(F.max("event_time")).scalar())
    exceeds_threshold = micros_between("event_time", gap_end) > to_micros(longest)
    readings_with_next = _with_next_reading(
        vehicle_readings, "status", "trip_id", "lat", "lon"
    )
    gaps = readings_with_next.filter(has_status(ENROUTE, ON_TRIP) & exceeds_threshold)
    return zones.label(gaps).select(
        "vehicle_id",
        col("event_time").alias("silent_from"),
        col("next_event_time").alias("resumed_at"),
        "trip_id",
        "zone",
    )


def _with_next_reading(readings: DataFrame, *columns: str) -> DataFrame:
    projected = readings.select("vehicle_id", *EVENT_ORDER, *columns)
    return Slices(projected, ["vehicle_id"], EVENT_ORDER).with_next()


def driver_shifts(readings: DataFrame, session_gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each driver's readings into shifts, splitting on gaps longer than `session_gap`.

    Readings within one period of that length always belong to the same shift, so sessionization
    needs only one row per driver and period, however many readings a driver ID has.
    """
    period_keys = ["driver_id", "period"]
    driver_readings = (
        readings.filter(isnotnull("driver_id"))
        .withColumns({"paid_trip": paid_trip(), "cents": cents()})
        .select(
            "event_seq", "driver_id", "vehicle_id", "event_time", "paid_trip", "cents"
        )
        .withColumn("period", period_index("event_time", session_gap))
    )
    driver_window = Window.partitionBy("driver_id").orderBy("period")
    gap = micros_between(lag("last_time").over(driver_window), "first_time")
    shift_start = when(gap.isNull() | (gap > to_micros(session_gap)), col("first_time"))
    shifts = (
        driver_readings.groupBy(*period_keys)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .withColumn("shift_start", F.max(shift_start).over(driver_window))
    )
    partial_totals = (
        driver_readings.distinct()
        .groupBy(*period_keys, "vehicle_id", "paid_trip")
        .agg(count("*").alias("readings"), F.sum("cents").alias("cents"))
    )
    return (
        join_aggregates(partial_totals, shifts, period_keys)
        .groupBy("driver_id", "shift_start")
        .agg(
            F.max("last_time").alias("shift_end"),
            F.sum("readings").alias("readings"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_distinct("paid_trip").alias("trips"),
            sum_cents("cents").alias("earnings"),
        )
    )
