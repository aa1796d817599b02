"""Queries for parsing, ingesting and auditing vehicle telemetry."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabledger.functions.clock import HOUR, timestamp_literal, period_index
from cabledger.functions.money import sum_fares
from cabledger.operators import audits, messages, sketches, tracks, working_time
from cabledger.queries import defaults
from cabledger.schemas import QUARANTINE
from cabledger.scratch import create_scratch_folder
from cabledger.sources.lake import Lake
from cabledger.sources.snapshot import Snapshot
from cabledger.sources.topics import FolderTopic
from cabledger.streaming.ingest import Quarantine


def parse_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw messages into typed readings, dropping those without a valid event time."""
    readings = messages.parse_messages(Snapshot(spark, folder)["telemetry_messages"])
    return readings.withColumnRenamed("event_seq", "message_id").drop("arrived_at")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unparseable messages and return them with the rejection reason."""
    decoded = messages.decode(Snapshot(spark, folder)["telemetry_messages"])
    quarantine = Quarantine(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.append(messages.rejected(decoded), "waiting")
    return quarantine.read().select(*QUARANTINE)


def telemetry_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all readings as keyed JSON to a file-based topic and return the messages."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    topic.publish(messages.encode(Snapshot(spark, folder).readings))
    return topic.read(spark).selectExpr(
        "message_id AS event_seq", "message_key", "payload"
    )


def lake_append_day_scan(
    spark: SparkSession,
    folder: str,
    day: date = defaults.LAKE_DAY,
    second_load_from: datetime = defaults.SECOND_LOAD_FROM,
) -> DataFrame:
    """Append two loads to a lake and read one day, including late data from the second load."""
    readings = Snapshot(spark, folder).zoned_readings
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    is_first_load = col("arrived_at") < timestamp_literal(second_load_from)
    lake.append(readings.filter(is_first_load), "first")
    lake.append(readings.filter(~is_first_load), "second")
    return lake.read([day]).drop("arrived_at", "load_id")


def lake_compaction(
    spark: SparkSession, folder: str, load_span: timedelta = 4 * HOUR
) -> DataFrame:
    """Compact a lake with one load per arrival interval; compare daily totals before and after."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    unzoned = Snapshot(spark, folder).readings.withColumn(
        "zone", lit(None).cast("string")
    )
    lake.append(unzoned, period_index("arrived_at", load_span).cast("string"))
    before = lake.read()
    lake.compact()

    def aggregate_by_day(readings: DataFrame, stage: str) -> DataFrame:
        count = F.count("*").alias(f"rows_{stage}")
        fares = sum_fares().alias(f"earnings_{stage}")
        return readings.groupBy("event_date").agg(count, fares)

    return (
        aggregate_by_day(before, "before")
        .join(aggregate_by_day(lake.read(), "after"), "event_date", "left")
        .select(
            "event_date",
            "rows_before",
            "rows_after",
            "earnings_before",
            "earnings_after",
        )
    )


def telemetry_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily duplicates, missing fields, invalid statuses and positions, and late data."""
    return audits.data_quality_scorecard(Snapshot(spark, folder).zoned_readings)


def status_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return readings that violate the serving status table's constraints, with the failed rule."""
    return audits.find_status_violations(Snapshot(spark, folder).readings)


def repeated_fare_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips with duplicate fares and the amount by which they overstate earnings."""
    return audits.find_duplicate_fares(Snapshot(spark, folder).readings)


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find implausible position changes between consecutive readings of a vehicle."""
    return tracks.position_jumps(Snapshot(spark, folder).readings)


def signal_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Locate mid-trip telemetry gaps longer than 15 minutes."""
    snapshot = Snapshot(spark, folder)
    return working_time.signal_gaps(snapshot.readings, snapshot.zones)


def arrival_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of reading arrival delay per day."""
    return sketches.arrival_delay_quantiles(Snapshot(spark, folder).readings)
