"""Current vehicle and fleet status, and historical hourly snapshots."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from cabledger.functions.clock import (
    HOUR,
    hour_number,
    hour_start,
    timestamp_literal,
    minutes_between,
    period_index,
    period_start,
)
from cabledger.functions.money import ratio
from cabledger.functions.telemetry import (
    ENROUTE,
    IDLE,
    ON_TRIP,
    event_order,
    has_status,
    is_usable,
)
from cabledger.schemas import VEHICLE_STATUS

_COUNTED_STATUSES = (ON_TRIP, ENROUTE, IDLE)


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return each vehicle's latest reading of any status, with its time as `last_event_ts`."""
    last_event_ts = col("event_time").alias("last_event_ts")
    state = struct("driver_id", "status", "lat", "lon", last_event_ts)
    return (
        readings.filter(isnotnull("vehicle_id"))
        .groupBy("vehicle_id")
        .agg(max_by(state, event_order()).alias("latest"))
        .select("vehicle_id", "latest.*")
    )


def merge_latest(stored: DataFrame, updates: DataFrame, now: datetime) -> DataFrame:
    """Return the status table with one zoned reading per vehicle upserted, ignoring stale ones.

    An idle period continues if the stored row and the reading are both idle. For a result that does
    not depend on batch boundaries, process every reading with `idle_spells.track_idle_periods`.
    """
    state_columns = [name for name in VEHICLE_STATUS if name != "vehicle_id"]
    existing = stored.select("vehicle_id", struct(*state_columns).alias("old"))
    previous_idle_since = when(col("old.status") == IDLE, col("old.idle_since"))
    should_update = isnull("old") | expr("last_event_ts >= old.last_event_ts")
    return (
        existing.join(updates, "vehicle_id", "full")
        .withColumns(
            {
                "idle_since": when(
                    has_status(IDLE), coalesce(previous_idle_since, "last_event_ts")
                ),
                "updated_at": timestamp_literal(now),
            }
        )
        .withColumn(
            "merged", when(should_update, struct(*state_columns)).otherwise(col("old"))
        )
        .select("vehicle_id", "merged.*")
    )


def vehicle_list(vehicle_status: DataFrame, status: str | None = None) -> DataFrame:
    """List vehicles in id order with their idle duration, optionally filtered by status.

    Idle duration is measured in event time, so it does not grow while a vehicle is not reporting.
    """
    vehicles = (
        vehicle_status if status is None else vehicle_status.filter(has_status(status))
    )
    idle_minutes = minutes_between("idle_since", "last_event_ts")
    return (
        vehicles.drop("updated_at")
        .withColumn("idle_minutes", idle_minutes)
        .orderBy("vehicle_id")
    )


def fleet_snapshot(vehicle_status: DataFrame) -> DataFrame:
    """Return one row of status counts. Here only on-trip and en-route vehicles count as active."""
    counts = vehicle_status.agg(
        count("*").alias("fleet_size"),
        *(count_if(has_status(status)).alias(status) for status in _COUNTED_STATUSES),
        F.max("last_event_ts").alias("sim_time"),
    )
    return counts.select(
        "fleet_size",
        *_COUNTED_STATUSES,
        _busy_count().alias("active_vehicles"),
        ratio(col(IDLE), col("fleet_size")).alias("idle_ratio"),
        ratio(_busy_count(), col("fleet_size")).alias("utilization"),
        "sim_time",
    )


def hourly_snapshots(
    readings: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the fleet's status counts as of every full hour from `start_time` to `end_time`.

    To avoid a cross join of vehicles and hours, this takes running totals of the net hourly change
    in each status. No window partition has more than one row per hour.
    """
    start_hour = hour_number(start_time)
    end_hour = hour_number(end_time)
    round_up = (col("event_time") > hour_start("event_time")).cast("int")
    effective_hour = greatest(
        period_index("event_time", HOUR) + round_up, lit(start_hour)
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("hour")
    deltas = (
        readings.filter(
            is_usable() & (col("event_time") <= period_start(lit(end_hour), HOUR))
        )
        .groupBy("vehicle_id", effective_hour.alias("hour"))
        .agg(max_by("status", event_order()).alias("status"))
        .withColumn("before", lag("status").over(vehicle_window))
        .groupBy("hour")
        .agg(
            *(
                (count_if(has_status(s)) - count_if(col("before") == s)).alias(s)
                for s in _COUNTED_STATUSES
            )
        )
    )
    hours = readings.sparkSession.range(start_hour, end_hour + 1, numPartitions=1).toDF(
        "hour"
    )
    running_window = Window.orderBy("hour")
    fleet_size = _busy_count() + col(IDLE)
    return (
        hours.join(deltas, "hour", "left")
        .withColumns(
            {
                status: zeroifnull(F.sum(status).over(running_window))
                for status in _COUNTED_STATUSES
            }
        )
        .select(
            period_start(col("hour"), HOUR).alias("as_of"),
            fleet_size.alias("fleet_size"),
            *_COUNTED_STATUSES,
            ratio(_busy_count(), fleet_size).alias("utilization"),
        )
    )


def _busy_count() -> Column:
    return col(ON_TRIP) + col(ENROUTE)
