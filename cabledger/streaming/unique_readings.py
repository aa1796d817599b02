"""Streaming deduplication of readings, removing the resends and retries that inflate earnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, xxhash64
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import hour_of_day, hour_start, utc_date
from cabledger.schemas import TRACKER_FIELDS
from cabledger.sources.tables import AppendTable
from cabledger.streaming.batches import Batch, StreamConfig

UNIQUE_READING_SCHEMA = {**TRACKER_FIELDS, "event_time": "timestamp"}
# 16 MB at eight bytes per hash.
MAX_BROADCAST_HASHES = 2_000_000


def unique_readings_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the deduplicated readings table. It omits offset and arrival time, which vary by resend."""
    hour_partition = {"event_hour": hour_of_day("event_time")}
    return AppendTable(
        spark,
        path,
        UNIQUE_READING_SCHEMA,
        "event_date",
        "event_time",
        within_day=hour_partition,
    )


def start_unique_readings(
    readings: DataFrame, table: AppendTable, run: StreamConfig
) -> StreamingQuery:
    """Append the first occurrence of each reading, dropping duplicates however late they arrive.

    Without a watermark, `dropDuplicates` would keep every reading in its state forever. Instead,
    each batch is deduplicated against the table, scanning only the matching hourly partitions.
    """

    def process_batch(batch: Batch) -> None:
        partition_cols = (utc_date("event_time"), hour_of_day("event_time"))
        row_counts = {
            row[:2]: row["count"]
            for row in batch.rows.groupBy(*partition_cols).count().collect()
        }
        # Ignore rows from an interrupted attempt at this batch, as they are about to be replaced.
        existing = table.read_periods(row_counts).filter(
            col("load_id") != batch.load_id
        )
        if sum(row_counts.values()) <= MAX_BROADCAST_HASHES:
            existing = _find_duplicate_candidates(existing, batch.rows)
        new_readings = (
            batch.rows.unionByName(existing, allowMissingColumns=True)
            .groupBy(*UNIQUE_READING_SCHEMA)
            .agg(count("load_id").alias("times_seen"))
            .filter("times_seen = 0")
            .withColumn("hour", hour_start("event_time"))
            .hint("rebalance", "hour")
        )
        table.append(new_readings, batch.load_id)

    return run.start(
        "unique-readings", readings.select(*UNIQUE_READING_SCHEMA), process_batch
    )


def _find_duplicate_candidates(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter existing rows by a small batch's broadcast key hashes to avoid shuffling them all."""
    key_hash = xxhash64("vehicle_id", "event_time")
    batch_hashes = broadcast(batch.select(key_hash.alias("hash")))
    return existing.join(batch_hashes, key_hash == col("hash"), "left_semi")
