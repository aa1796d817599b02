"""Passenger wait times from vehicle dispatch to pickup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import whole_seconds_between
from cabledger.functions.telemetry import ENROUTE, ON_TRIP, has_status
from cabledger.operators.trips import TRIP, filter_trip_readings
from cabledger.sources.tables import KeyedTable
from cabledger.streaming.batches import Batch, StreamConfig

_PICKUP_WAITS_SCHEMA = {
    "vehicle_id": "string",
    "trip_id": "string",
    "dispatched_at": "timestamp",
    "pickup": "struct<event_time: timestamp, event_seq: bigint, zone: string>",
    "wait_seconds": "bigint",
}


def waits_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each trip's earliest known dispatch and pickup. Either may be null."""
    return KeyedTable(
        spark, path, _PICKUP_WAITS_SCHEMA, TRIP, combine=_aggregate_earliest_events
    )


def dispatched_trips(table: KeyedTable) -> DataFrame:
    """Return dispatched trips with their dispatch time and, if any, pickup time, zone and wait."""
    dispatched = table.read().filter(isnotnull("dispatched_at"))
    pickup_exprs = ("pickup.event_time AS pickup_at", "pickup.zone AS pickup_zone")
    return dispatched.selectExpr(*TRIP, "dispatched_at", *pickup_exprs, "wait_seconds")


def start_pickup_waits(
    zoned_readings: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert the trips that have a dispatch or pickup event in each batch.

    Both values are minimums, so merging is order-independent and idempotent. The table is therefore
    the only state, batches write without reading existing rows, and lateness is unbounded.
    """
    milestones = filter_trip_readings(
        zoned_readings.filter(has_status(ENROUTE, ON_TRIP))
    ).select(
        *TRIP,
        when(has_status(ENROUTE), col("event_time")).alias("dispatched_at"),
        when(has_status(ON_TRIP), struct("event_time", "event_seq", "zone")).alias(
            "pickup"
        ),
    )

    def process_batch(batch: Batch) -> None:
        table.amend(_aggregate_earliest_events(batch.rows))

    return config.start("pickup-waits", milestones, process_batch)


def _aggregate_earliest_events(milestones: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("dispatched_at", "pickup"))
    wait_seconds = whole_seconds_between("dispatched_at", "pickup.event_time")
    return (
        milestones.groupBy(*TRIP)
        .agg(*min_exprs)
        .withColumn("wait_seconds", wait_seconds)
    )
