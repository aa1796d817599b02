"""Streaming hourly metrics per zone, and an audit of the late data dropped by their watermark."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import (
    HOUR,
    MINUTE,
    hour_start,
    timestamp_literal,
    to_micros,
    micros_between,
    utc_date_sql,
)
from cabledger.functions.money import cents, sum_cents, sum_fares
from cabledger.functions.telemetry import paid_trip
from cabledger.operators.sketches import estimated_distinct
from cabledger.operators.zone_metrics import idle_ratio, status_count_conditions
from cabledger.parallel import run_concurrently
from cabledger.schemas import MONEY
from cabledger.session import SHUFFLE_PARTITIONS
from cabledger.sources.lake import Lake
from cabledger.sources.store import Store
from cabledger.sources.tables import KeyedTable
from cabledger.streaming.batches import Batch, StreamConfig, format_interval

ALLOWED_LATENESS = 10 * MINUTE
# State scales with the number of zones rather than fleet size, and each state partition writes a
# file per batch, so this is set independently of the session's shuffle partition count.
STATE_PARTITIONS = 8

_LATENESS_METRICS = {
    "counted_readings": "bigint",
    "dropped_readings": "bigint",
    "counted_earnings": MONEY,
    "dropped_earnings": MONEY,
}
_ZONE_HOUR_KEY = {"window_start": "timestamp", "zone": "string"}


def start_zone_metrics(
    zoned_readings: DataFrame,
    store: Store,
    config: StreamConfig,
    window: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    component: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Upsert changed windows, including open ones, and record heartbeats for `component` if set.

    State holds a few counters and two sketches per open window and zone. A window is evicted once
    event time is `lateness` past its end; later arrivals are left to the batch layer.
    """
    windowed_metrics = (
        zoned_readings.withWatermark("event_time", format_interval(lateness))
        .groupBy(F.window("event_time", format_interval(window)), "zone")
        .agg(
            estimated_distinct(col("vehicle_id")).alias("active_vehicles"),
            estimated_distinct(paid_trip()).alias("trips_completed"),
            sum_fares().alias("earnings"),
            *(
                count_if(condition).alias(name)
                for name, condition in status_count_conditions().items()
            ),
        )
        .withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "idle_ratio": idle_ratio(),
            }
        )
    )

    def process_batch(batch: Batch) -> None:
        get_row_count = store.zone_metrics.amend(
            batch.rows.withColumn("updated_at", timestamp_literal(batch.now))
        )
        if component and (row_count := get_row_count()):
            store.beat(
                component, batch.now, batch.number, row_count, f"batch {batch.number}"
            )

    settings = {SHUFFLE_PARTITIONS: str(state_partitions)}
    return config.start(
        "zone-metrics",
        windowed_metrics,
        process_batch,
        mode="update",
        settings=settings,
    )


def lateness_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of counted and dropped (late) readings and earnings per hour and zone."""
    schema = {**_ZONE_HOUR_KEY, **_LATENESS_METRICS, "newest_event": "timestamp"}
    date_partition = {"window_date": utc_date_sql("window_start")}
    return KeyedTable(spark, path, schema, list(_ZONE_HOUR_KEY), date_partition)


def start_lateness_audit(
    zoned_readings: DataFrame,
    lake: Lake,
    audit_table: KeyedTable,
    config: StreamConfig,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append every reading to the lake and count those too late for the streaming hourly totals.

    A reading counts as dropped if its hour ended at least `lateness` before the maximum event time
    of earlier batches. Spark's watermark would discard such rows without identifying them, so the
    maximum event time is stored in the audit table and committed together with the metrics.
    """

    def update_audit(batch: Batch) -> None:
        if audit_table.has_load(batch.load_id):
            return
        latest_partition = audit_table.read(
            window_date=audit_table.partition_values("window_date")[-1:]
        )
        max_event_time = (
            latest_partition.select("newest_event")
            .orderBy(desc("newest_event"))
            .limit(1)
            .scalar()
        )
        audit_table.merge(
            _compute_lateness_metrics(batch.rows, max_event_time, lateness),
            _merge_lateness_metrics,
            batch.load_id,
        )

    def process_batch(batch: Batch) -> None:
        run_concurrently(
            lake.spark,
            lambda: lake.append(batch.rows, batch.load_id),
            lambda: update_audit(batch),
        )

    return config.start("lateness-audit", zoned_readings, process_batch)


def _compute_lateness_metrics(
    zoned_readings: DataFrame, max_event_time: Column, lateness: timedelta
) -> DataFrame:
    is_window_closed = micros_between("window_start", max_event_time) >= to_micros(
        HOUR + lateness
    )
    is_dropped = col("dropped")
    return (
        zoned_readings.withColumn("window_start", hour_start("event_time"))
        .withColumn("dropped", is_window_closed.eqNullSafe(True))
        .groupBy(*_ZONE_HOUR_KEY)
        .agg(
            count_if(~is_dropped).alias("counted_readings"),
            count_if(is_dropped).alias("dropped_readings"),
            sum_cents(when(~is_dropped, cents())).alias("counted_earnings"),
            sum_cents(when(is_dropped, cents())).alias("dropped_earnings"),
            F.max("event_time").alias("newest_event"),
        )
    )


def _merge_lateness_metrics(stored: DataFrame, new: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _LATENESS_METRICS)
    max_event_time = F.max("newest_event").alias("newest_event")
    return (
        stored.unionByName(new).groupBy(*_ZONE_HOUR_KEY).agg(*sum_exprs, max_event_time)
    )
