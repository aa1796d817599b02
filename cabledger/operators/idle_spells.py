"""Idle period detection, shared by live status, live alerts and the alert history.

An idle period is a vehicle's consecutive idle readings plus the moving reading that ends them.
The `spell` column numbers each vehicle's periods from 0. A period that contains only a moving
reading has a null `idle_since`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from cabledger.functions.clock import (
    HOUR,
    timestamp_literal,
    to_micros,
    micros_between,
    minutes_between,
)
from cabledger.functions.telemetry import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    IDLE,
    initial_arrival_columns,
    event_order,
    has_status,
    is_usable,
)
from cabledger.operators.joins import join_aggregates
from cabledger.operators.slices import Slices, Summary
from cabledger.schemas import VEHICLE_STATUS
from cabledger.scratch import materialize

IDLE_LIMIT = HOUR

_STATE_COLUMNS = ("driver_id", "zone", "status", "lat", "lon")


def find_long_idle_periods(
    readings: DataFrame,
    limit: timedelta = IDLE_LIMIT,
    place: tuple[str, ...] = ("lat", "lon"),
) -> DataFrame:
    """Find idle periods that reached `limit`, using event-time order to handle late readings.

    The `place` columns give the vehicle's location when it reached the limit.
    """
    valid_readings = readings.filter(is_usable()).select(
        "vehicle_id", *EVENT_ORDER, *place, (~has_status(IDLE)).alias("moving")
    )
    slices = Slices(valid_readings, ["vehicle_id"], EVENT_ORDER)
    event_time = col("event_time")
    is_idle = ~col("moving")
    return (
        _find_idle_boundary_rows(slices, slices.rows, when(is_idle, event_time), limit)
        .filter(_has_reached_limit(limit))
        .groupBy("vehicle_id", "spell", "idle_since")
        .agg(
            F.min(when(is_idle, struct(*EVENT_ORDER, *place))).alias("alert"),
            F.max(when(is_idle, event_time).otherwise(col("previous_time"))).alias(
                "last_idle_at"
            ),
            F.max(when(~is_idle, event_time)).alias("resolved_at"),
        )
        .filter(isnotnull("alert"))
        .select(
            "vehicle_id",
            "idle_since",
            col("alert.event_time").alias("alert_time"),
            *(f"alert.{name}" for name in place),
            minutes_between("idle_since", "alert.event_time").alias("idle_minutes"),
            "last_idle_at",
            "resolved_at",
            isnotnull("resolved_at").alias("resolved"),
        )
    )


def arrivals(zoned_readings: DataFrame) -> DataFrame:
    """Select the rows and columns that can change vehicle state. Supports streaming DataFrames."""
    valid_readings = zoned_readings.filter(is_usable())
    return valid_readings.select(
        "vehicle_id", *ARRIVAL_ORDER, "event_time", *_STATE_COLUMNS
    )


def track_idle_periods(
    stored_status: DataFrame, zoned_readings: DataFrame, limit: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Apply a batch of readings to the stored state, as if processed one by one in arrival order.

    Readings older than one that arrived earlier are skipped. The result holds each vehicle's last
    period, its long periods, and period 0, which continues from the stored row. Each period has
    its `latest` row, an `ended` flag and the `alert` reading that first reached `limit`, if any.
    """
    is_idle = has_status(IDLE)
    initial_state = stored_status.select(
        "vehicle_id",
        *initial_arrival_columns(),
        col("last_event_ts").alias("event_time"),
        *_STATE_COLUMNS,
        struct("idle_since", "updated_at").alias("stored"),
    )
    is_new = isnull("stored")
    event_micros = unix_micros("event_time")
    rows = initial_state.unionByName(arrivals(zoned_readings), allowMissingColumns=True)
    slices = Slices(rows, ["vehicle_id"], ARRIVAL_ORDER)
    in_order_rows = (
        slices.rows.withColumn("newest", slices.running_max(event_micros))
        .filter(event_micros == col("newest"))
        .withColumn("moving", is_new & ~is_idle)
    )
    idle_start = when(is_idle & is_new, col("event_time")).when(
        is_idle, col("stored.idle_since")
    )
    row = struct(*ARRIVAL_ORDER, *_STATE_COLUMNS, "idle_since", "event_time", "stored")
    return (
        _find_idle_boundary_rows(slices, in_order_rows, idle_start, limit)
        .filter(
            col("is_last") | _has_reached_limit(limit) | expr("moving AND spell = 0")
        )
        .groupBy("vehicle_id", "spell")
        .agg(
            F.max(row).alias("latest"),
            bool_or("moving").alias("ended"),
            F.min(when(is_new & is_idle & _has_reached_limit(limit), row)).alias(
                "alert"
            ),
        )
    )


def build_status_rows(periods: DataFrame, now: datetime) -> DataFrame:
    """Build status rows from `track_idle_periods` output. Changed rows get `updated_at = now`."""
    new_timestamps = struct(
        when(has_status(IDLE), col("idle_since")).alias("idle_since"),
        timestamp_literal(now).alias("updated_at"),
    )
    return (
        periods.groupBy("vehicle_id")
        .agg(max_by("latest", "spell").alias("latest"))
        .select("vehicle_id", "latest.*")
        .withColumn("stored", coalesce("stored", new_timestamps))
        .select(
            "vehicle_id",
            *_STATE_COLUMNS,
            col("event_time").alias("last_event_ts"),
            "stored.*",
        )
        .select(*VEHICLE_STATUS)
    )


def get_changed_status_rows(periods: DataFrame, now: datetime) -> DataFrame:
    """Return only the rows of `build_status_rows` that a new reading changed."""
    return build_status_rows(periods.filter(isnull("latest.stored")), now)


def rebuild_status_from_history(zoned_readings: DataFrame) -> DataFrame:
    """Rebuild each vehicle's state from all readings in event-time order, without `updated_at`."""
    valid_readings = arrivals(zoned_readings)
    is_idle = has_status(IDLE)
    last_moves = (
        valid_readings.filter(~is_idle)
        .groupBy("vehicle_id")
        .agg(F.max(event_order()).alias("last_move"))
    )
    state = struct(*_STATE_COLUMNS, col("event_time").alias("last_event_ts"))
    return (
        join_aggregates(valid_readings, last_moves, ["vehicle_id"], "left")
        .filter(isnull("last_move") | (event_order() >= col("last_move")))
        .groupBy("vehicle_id")
        .agg(
            max_by(state, event_order()).alias("latest"),
            F.min(when(is_idle, col("event_time"))).alias("idle_since"),
        )
        .select("vehicle_id", "latest.*", "idle_since")
    )


def _find_idle_boundary_rows(
    slices: Slices, rows: DataFrame, idle_start: Column, limit: timedelta
) -> DataFrame:
    """Return idle period boundary rows with `spell`, `idle_since` and a per-slice `is_last` flag.

    Keeps the rows where a period reaches the limit, the rows that end such a period or a slice,
    and all rows of a slice's first period, since it may have started in an earlier slice.

    `idle_start` is the start time of a period beginning at this row, or null if it is not idle.
    """
    window = slices.window
    is_idle = idle_start.isNotNull()
    is_moving = col("moving")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    latest_start = last(when(~col("was_idle"), idle_start), ignorenulls=True).over(
        window
    )
    already_reached = (
        is_idle & col("was_idle") & _has_reached_limit(limit, "previous_time")
    )
    boundary_rows = (
        rows.withColumns(
            {
                "spell": count_if(is_moving).over(preceding_window),
                "was_idle": lag(is_idle, default=False).over(window),
                "previous_time": lag("event_time").over(window),
                "is_last": lead(is_moving).over(window).isNull(),
            }
        )
        .withColumn("idle_since", when(is_idle | col("was_idle"), latest_start))
        .filter(
            expr("spell = 0 OR is_last")
            | (_has_reached_limit(limit) & ~already_reached)
        )
    )
    if not slices.has_hot_key:
        return boundary_rows

    boundary_rows = materialize(boundary_rows)
    summary_aggs = [
        expr("max(spell + int(moving))"),
        F.max(when(col("is_last") & is_idle, unix_micros("idle_since"))),
    ]
    prior_moves, open_since = slices.carried(
        boundary_rows, summary_aggs, _merge_summaries
    )
    prior_idle_since = when(col("spell") == 0, timestamp_micros(open_since))
    return boundary_rows.withColumns(
        {
            "spell": col("spell") + zeroifnull(prior_moves),
            "idle_since": coalesce(prior_idle_since, "idle_since"),
        }
    )


def _merge_summaries(first: Summary, second: Summary) -> Summary:
    """Merge consecutive slice summaries into (moving reading count, open idle period start)."""
    (first_moves, first_since), (second_moves, second_since) = first, second
    is_still_idle = first_since is not None and second_moves == 0
    return first_moves + second_moves, first_since if is_still_idle else second_since


def _has_reached_limit(limit: timedelta, time_col: str = "event_time") -> Column:
    return micros_between("idle_since", time_col) >= to_micros(limit)
