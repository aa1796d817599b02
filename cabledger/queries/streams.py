"""Queries that run the streaming jobs by replaying snapshot tables in arrival order.

Each replay includes every row of its table but prunes the columns that its job does not read.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cabledger.operators.alerts import LONG_IDLE
from cabledger.operators.expenses import of_days
from cabledger.operators.profit import to_profit_table_rows, daily_profit
from cabledger.operators.reports import day_totals
from cabledger.parallel import run_concurrently
from cabledger.queries.defaults import DELIVERIES, NOW
from cabledger.scratch import create_scratch_folder
from cabledger.sources.lake import Lake
from cabledger.sources.snapshot import HISTORY_LOAD, Snapshot
from cabledger.sources.topics import FolderTopic
from cabledger.streaming import (
    ingest,
    pickup_waits,
    running_profit,
    unique_readings,
    vehicle_state,
    zone_metrics,
)
from cabledger.streaming.batches import StreamConfig, await_queries
from cabledger.streaming.replay import Replay
from cabledger.streaming.speed_layer import start_speed_layer


def speed_layer_job(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Run the full speed layer on pending messages and return a summary per vehicle."""
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    store, replay = run_concurrently(
        spark,
        lambda: snapshot.restore_store("status", "alerts", "zone_metrics"),
        lambda: Replay.in_parts(snapshot["telemetry_messages"], deliveries),
    )
    topic = FolderTopic(replay.path)
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    replay.run(lambda: start_speed_layer(topic, snapshot.zones, lake, store, config))

    alert_counts = (
        store.alerts.read(kind=[LONG_IDLE])
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("idle_alerts"),
            expr("count_if(NOT resolved) open_idle_alerts"),
        )
    )
    reading_counts = (
        lake.read().groupBy("vehicle_id").agg(count("*").alias("lake_readings"))
    )
    return (
        store.status.read()
        .drop("lat", "lon", "updated_at")
        .join(alert_counts, "vehicle_id", "left")
        .join(reading_counts, "vehicle_id", "left")
        .fillna(0)
    )


def stream_lake_ingest(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Stream pending messages into an empty lake and return the ingested rows."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    _drain_messages(Snapshot(spark, folder), lake, deliveries)
    return (
        lake.read()
        .withColumnRenamed("event_seq", "message_id")
        .drop("arrived_at", "load_id")
    )


def messages_to_daily_profit(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES, now: datetime = NOW
) -> DataFrame:
    """Ingest pending messages into the existing lake, upsert profit and return daily totals."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.restore_lake()
    store = snapshot.restore_store()
    _drain_messages(snapshot, lake, deliveries)
    readings = lake.read()
    store.profit.upsert(
        to_profit_table_rows(daily_profit(readings, snapshot.expenses), now)
    )

    streamed = readings.filter(col("load_id") != HISTORY_LOAD)
    counts = streamed.groupBy(col("event_date").alias("report_date")).count()
    return (
        day_totals(store.profit.read())
        .join(counts, "report_date", "left")
        .select(
            "report_date",
            "vehicles",
            "unprofitable",
            "trips",
            "fleet_earnings",
            "fleet_cost",
            "fleet_profit",
            zeroifnull("count").alias("streamed_readings"),
        )
    )


def _drain_messages(snapshot: Snapshot, lake: Lake, deliveries: int) -> None:
    config = _new_run(snapshot.spark)
    replay = Replay.in_parts(snapshot["telemetry_messages"], deliveries)
    topic = FolderTopic(replay.path)
    replay.run(lambda: ingest.start_lake_ingest(topic, snapshot.zones, lake, config))


def live_topic_ingest(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Consume a topic from its latest offset, tolerating data loss and offset resets.

    The earliest messages are published before the job starts, so they are skipped. For each
    subsequent batch, the result reports its offsets, the number of messages parsed into readings,
    and any offset discontinuity from the previous batch.
    """
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    quarantine = ingest.Quarantine(spark, create_scratch_folder(spark, "quarantine"))
    offset_log = ingest.PositionLog(spark, create_scratch_folder(spark, "positions"))
    replay = Replay.in_parts(snapshot["telemetry_messages"], 1 + deliveries)
    topic = FolderTopic(replay.path, from_start=False, fail_on_loss=False)

    def start_ingest() -> StreamingQuery:
        return ingest.start_lake_ingest(
            topic, snapshot.zones, lake, config, quarantine, offset_log
        )

    next(replay.deliver(), None)
    await_queries(start_ingest())
    replay.run(start_ingest)
    return offset_log.continuity()


def stream_zone_metrics(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Aggregate hourly zone metrics from the stream with a 10-minute watermark."""
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    store = snapshot.restore_store()
    replay = Replay.in_parts(
        snapshot.readings.drop("event_seq", "driver_id", "speed"), deliveries
    )
    readings = snapshot.zones.label(replay.stream())
    replay.run(lambda: zone_metrics.start_zone_metrics(readings, store, config))
    return store.zone_metrics.read().drop("updated_at")


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Replay one batch per arrival date and report how much data is counted or dropped as late."""
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    table = zone_metrics.lateness_table(spark, create_scratch_folder(spark, "lateness"))
    replay = Replay.by_day(snapshot.readings)
    readings = snapshot.zones.label(replay.stream())
    replay.run(lambda: zone_metrics.start_lateness_audit(readings, lake, table, config))
    return table.read().drop("newest_event")


def stream_vehicle_status(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Update the status table from the stream and return its final rows."""
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    store = snapshot.restore_store("status")
    replay = Replay.in_parts(
        snapshot.readings.drop("trip_id", "speed", "fare"), deliveries
    )
    readings = snapshot.zones.label(replay.stream())
    replay.run(lambda: vehicle_state.start_vehicle_status(readings, store, config))
    return store.status.read().drop("updated_at")


def stream_idle_alerts(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Raise and resolve idle alerts from the stream and return them all; new ones have null IDs."""
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    store, replay = run_concurrently(
        spark,
        lambda: snapshot.restore_store("status", "alerts"),
        lambda: Replay.in_parts(
            snapshot.readings.drop("trip_id", "speed", "fare"), deliveries
        ),
    )
    readings = snapshot.zones.label(replay.stream())
    replay.run(lambda: vehicle_state.start_idle_alerts(readings, store, config))

    was_stored = (
        col("alert_id") <= snapshot["stored_alerts"].agg(F.max("alert_id")).scalar()
    )
    return (
        store.alerts.read(kind=[LONG_IDLE])
        .select(when(was_stored, col("alert_id")).alias("stored_alert_id"), "*")
        .drop("alert_id", "created_at")
    )


def stream_unique_readings(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Deduplicate the stream and return the unique readings."""
    config = _new_run(spark)
    table = unique_readings.unique_readings_table(
        spark, create_scratch_folder(spark, "sightings")
    )
    replay = Replay.in_parts(Snapshot(spark, folder).readings, deliveries)
    replay.run(
        lambda: unique_readings.start_unique_readings(replay.stream(), table, config)
    )
    return table.read().select(*unique_readings.UNIQUE_READING_SCHEMA)


def stream_running_profit(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Track each vehicle's fares against the previous day's costs and record break-even time."""
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    table = running_profit.running_profit_table(
        spark, create_scratch_folder(spark, "running-profit")
    )
    get_expenses = partial(of_days, snapshot.expenses)
    fares = snapshot.readings.select(
        "event_seq", "vehicle_id", "fare", "event_time", "arrived_at"
    )
    replay = Replay.in_parts(fares, deliveries)
    readings = replay.stream()
    replay.run(
        lambda: running_profit.start_running_profit(
            readings, get_expenses, table, config
        )
    )
    return table.read()


def stream_pickup_waits(
    spark: SparkSession, folder: str, deliveries: int = DELIVERIES
) -> DataFrame:
    """Match each trip's dispatch and pickup events in the stream and return the wait times."""
    snapshot = Snapshot(spark, folder)
    config = _new_run(spark)
    table = pickup_waits.waits_table(spark, create_scratch_folder(spark, "waits"))
    replay = Replay.in_parts(
        snapshot.readings.drop("driver_id", "speed", "fare"), deliveries
    )
    readings = snapshot.zones.label(replay.stream())
    replay.run(lambda: pickup_waits.start_pickup_waits(readings, table, config))
    return pickup_waits.dispatched_trips(table)


def _new_run(spark: SparkSession) -> StreamConfig:
    return StreamConfig(create_scratch_folder(spark, "progress"), clock=lambda: NOW)
