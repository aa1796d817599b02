"""Raise and resolve alerts, deduplicated so that each condition produces a single alert."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    format_string,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from cabledger.functions.clock import (
    timestamp_literal,
    to_micros,
    micros_between,
    day_start,
    minutes_between,
)
from cabledger.functions.money import CURRENCY
from cabledger.functions.telemetry import IDLE, has_status
from cabledger.operators.idle_spells import IDLE_LIMIT
from cabledger.operators.joins import anti_join
from cabledger.operators.ordering import top
from cabledger.schemas import ALERTS
from cabledger.session import get_shuffle_partitions

LONG_IDLE = "LONG_IDLE"
UNPROFITABLE = "UNPROFITABLE"
SEVERITIES = ("INFO", "WARNING", "CRITICAL")
MAX_FEED_ROWS = 500


def exceeds_idle_limit(limit: timedelta = IDLE_LIMIT) -> Column:
    """Return whether a status row has been idle for at least `limit`, in event time."""
    return has_status(IDLE) & (
        micros_between("idle_since", "last_event_ts") >= to_micros(limit)
    )


def idle_alerts(
    vehicle_status: DataFrame, alert_log: DataFrame, limit: timedelta = IDLE_LIMIT
) -> DataFrame:
    """Build alerts for vehicles that reached the idle limit and have no open idle alert."""
    idle_vehicles = vehicle_status.filter(exceeds_idle_limit(limit))
    candidates = idle_vehicles.select(
        *_idle_alert_columns("zone", "idle_since", "last_event_ts")
    )
    return anti_join(candidates, open_idle_alerts(alert_log), ["vehicle_id"])


def resolve_ended_idle_alerts(
    alert_log: DataFrame, vehicle_status: DataFrame
) -> DataFrame:
    """Return the open idle alerts of vehicles known to be moving again, marked as resolved."""
    return _resolve(alert_log, vehicle_status.filter(~has_status(IDLE)))


def idle_alert_changes(
    periods: DataFrame, alert_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return new alerts and newly resolved log rows from `idle_spells.track_idle_periods` output.

    An idle period that starts and ends within the batch produces an already resolved alert.
    """
    long_periods = periods.filter(isnotnull("alert"))
    already_open = open_idle_alerts(alert_log).withColumn("spell", lit(0))
    new_alerts = anti_join(long_periods, already_open, ["vehicle_id", "spell"]).select(
        *_idle_alert_columns("alert.zone", "alert.idle_since", "alert.event_time"),
        col("ended").alias("resolved"),
    )
    return new_alerts, _resolve(alert_log, periods.filter("spell = 0 AND ended"))


def backfill_idle_alerts(history: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Build the historical idle alerts that are missing from the log.

    `history` is the output of `idle_spells.find_long_idle_periods` with a `zone` column.
    """
    alerts = history.select(
        *_idle_alert_columns("zone", "idle_since", "alert_time"), "resolved"
    )
    existing_alerts = alert_log.filter(col("alert_type") == LONG_IDLE)
    return anti_join(alerts, existing_alerts, ["vehicle_id", "sim_time"])


def loss_alerts(
    profit_with_zone: DataFrame, alert_log: DataFrame, currency: str = CURRENCY
) -> DataFrame:
    """Build alerts for unprofitable vehicle-days with no existing loss alert, open or resolved."""
    loss = F.round(F.abs("profit")).cast("bigint")
    parts = (loss, lit(currency), col("report_date"), col("trips"))
    message = format_string(
        "Lost %s %s on %s (%s trips)", *(p.cast("string") for p in parts)
    )
    alerts = profit_with_zone.filter("is_unprofitable").select(
        *_alert(
            UNPROFITABLE,
            "CRITICAL",
            col("main_zone"),
            message,
            day_start("report_date"),
        )
    )
    existing_alerts = alert_log.filter(col("alert_type") == UNPROFITABLE)
    return anti_join(alerts, existing_alerts, ["vehicle_id", "sim_time"])


def to_log_rows(alerts: DataFrame, max_id: int, now: datetime) -> DataFrame:
    """Convert new alerts to log rows with a creation time and unique IDs above `max_id`.

    Idle alerts get odd IDs and all others get even IDs, so the live and daily jobs need no shared
    counter. Alerts are hashed into buckets and numbered in parallel using per-bucket offsets.
    """
    num_buckets = lit(get_shuffle_partitions(alerts.sparkSession))
    bucketed = alerts.withColumn(
        "bucket", pmod(xxhash64("vehicle_id", "sim_time"), num_buckets)
    )
    offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets = (
        bucketed.groupBy("bucket").count().select("bucket", offset.alias("before"))
    )
    rank = row_number().over(Window.partitionBy("bucket").orderBy(*alerts.columns))
    row_index = col("before") + rank - 1
    next_even_id = max_id + 2 - max_id % 2
    parity = (col("alert_type") == LONG_IDLE).cast("int")
    new_columns = {
        "alert_id": row_index * 2 + parity + next_even_id,
        "created_at": timestamp_literal(now),
    }
    if "resolved" not in alerts.columns:
        new_columns["resolved"] = lit(False)
    # The offsets are small enough to broadcast: one row per bucket.
    return (
        bucketed.join(broadcast(offsets), "bucket")
        .withColumns(new_columns)
        .select(*ALERTS)
    )


def get_latest_alerts(
    alert_log: DataFrame, limit: int = 50, open_only: bool = True
) -> DataFrame:
    """Return the most recently inserted alerts, newest first."""
    alerts = alert_log.filter("NOT resolved") if open_only else alert_log
    return top(alerts, limit, desc("alert_id"), most=MAX_FEED_ROWS)


def open_idle_alerts(alert_log: DataFrame) -> DataFrame:
    """Return the unresolved idle alerts."""
    return alert_log.filter((col("alert_type") == LONG_IDLE) & ~col("resolved"))


def _resolve(alert_log: DataFrame, moving_vehicles: DataFrame) -> DataFrame:
    to_resolve = open_idle_alerts(alert_log).join(
        moving_vehicles, "vehicle_id", "left_semi"
    )
    return to_resolve.withColumn("resolved", lit(True)).select(*ALERTS)


def _idle_alert_columns(zone_col: str, since_col: str, time_col: str) -> list[Column]:
    message = format_string(
        "Idle for %s simulated minutes", minutes_between(since_col, time_col)
    )
    return _alert(LONG_IDLE, "WARNING", col(zone_col), message, col(time_col))


def _alert(
    alert_type: str, severity: str, zone: Column, message: Column, time: Column
) -> list[Column]:
    return [
        lit(alert_type).alias("alert_type"),
        lit(severity).alias("severity"),
        col("vehicle_id"),
        zone.alias("zone"),
        message.alias("message"),
        time.alias("sim_time"),
    ]
