"""Heartbeat-based health checks for running components."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    max_by,
    struct,
    when,
)

from cabledger.functions.clock import (
    SECOND,
    timestamp_literal,
    to_micros,
    micros_between,
    seconds_between,
)
from cabledger.operators.slices import Slices
from cabledger.schemas import LATEST_HEARTBEATS

OK = "OK"
STALE = "STALE"
STREAM_STALE_SECONDS = 60
BATCH_STALE_SECONDS = 3000


def latest_heartbeats_from_log(heartbeat_log: DataFrame) -> DataFrame:
    """Return each component's latest logged heartbeat in the heartbeat table's schema."""
    rows = heartbeat_log.withColumnsRenamed(
        {"sent_at": "last_seen", "records": "records_last"}
    )
    return deduplicate_heartbeats(rows)


def deduplicate_heartbeats(rows: DataFrame) -> DataFrame:
    """Keep the latest heartbeat table row per component, regardless of load order."""
    latest = max_by(struct(*LATEST_HEARTBEATS), struct("last_seen", "beat_id"))
    return rows.groupBy("component").agg(latest.alias("newest")).select("newest.*")


def component_health(
    heartbeats: DataFrame,
    now: datetime,
    stream_seconds: int = STREAM_STALE_SECONDS,
    batch_seconds: int = BATCH_STALE_SECONDS,
) -> DataFrame:
    """Return each component's reported status, or "STALE" if its last heartbeat is too old.

    Components whose names start with "batch" run infrequently and use the longer threshold.
    """
    threshold = _staleness_threshold(stream_seconds, batch_seconds)
    age = micros_between("last_seen", timestamp_literal(now)).cast(
        "decimal(20,0)"
    ) / to_micros(SECOND)
    return heartbeats.select(
        "component",
        when(_is_stale(now, threshold), STALE).otherwise(col("status")).alias("status"),
        "last_seen",
        age.cast("decimal(18,1)").alias("seconds_since"),
        threshold.alias("stale_after_seconds"),
        "records_last",
        "details",
    ).orderBy("component")


def overall_health(
    heartbeats: DataFrame,
    now: datetime,
    stream_seconds: int = STREAM_STALE_SECONDS,
    batch_seconds: int = BATCH_STALE_SECONDS,
) -> DataFrame:
    """Return one summary row, "healthy" only if components exist and all are fresh and OK."""
    is_stale = _is_stale(now, _staleness_threshold(stream_seconds, batch_seconds))
    counts = heartbeats.agg(
        count("*").alias("components"),
        count_if(is_stale).alias("stale"),
        count_if(~is_stale & (col("status") != OK)).alias("failing"),
    )
    is_healthy = expr("components > 0 AND stale = 0 AND failing = 0")
    return counts.select(
        when(is_healthy, "healthy").otherwise("degraded").alias("status"),
        timestamp_literal(now).alias("checked_at"),
        "*",
    )


def find_outages(
    heartbeat_log: DataFrame,
    now: datetime,
    stream_seconds: int = STREAM_STALE_SECONDS,
    batch_seconds: int = BATCH_STALE_SECONDS,
) -> DataFrame:
    """Find gaps in the heartbeat log that exceed the component's staleness threshold.

    An ongoing outage has a null `resumed_at` and is measured up to `now`.
    """
    order_cols = ["sent_at", "beat_id"]
    heartbeats = heartbeat_log.filter(col("sent_at") <= timestamp_literal(now)).select(
        "component", *order_cols, "status"
    )
    gap_seconds = seconds_between(
        "sent_at", coalesce("next_sent_at", timestamp_literal(now))
    )
    return (
        Slices(heartbeats, ["component"], order_cols)
        .with_next()
        .filter(gap_seconds > _staleness_threshold(stream_seconds, batch_seconds))
        .select(
            "component",
            col("sent_at").alias("silent_from"),
            col("next_sent_at").alias("resumed_at"),
            gap_seconds.alias("silent_seconds"),
            col("status").alias("last_status"),
        )
    )


def _staleness_threshold(stream_seconds: int, batch_seconds: int) -> Column:
    return when(col("component").startswith("batch"), batch_seconds).otherwise(
        stream_seconds
    )


def _is_stale(now: datetime, threshold: Column) -> Column:
    return micros_between("last_seen", timestamp_literal(now)) > threshold.cast(
        "bigint"
    ) * to_micros(SECOND)
