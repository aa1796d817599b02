"""Exactly-once ingestion of messages and expense files into append-only tables."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cabledger import schemas
from cabledger.functions.clock import timestamp_literal
from cabledger.operators import messages as codec
from cabledger.operators.expenses import normalize
from cabledger.operators.zones import ZoneMap
from cabledger.scratch import cached
from cabledger.sources.lake import Lake
from cabledger.sources.landing import LandingFolder
from cabledger.sources.tables import AppendTable
from cabledger.sources.topics import Topic
from cabledger.streaming.batches import Batch, StreamConfig

_POSITION_LOG_SCHEMA = {
    "logged_at": "timestamp",
    "batch_no": "bigint",
    "shard": "int",
    "first_position": "bigint",
    "last_position": "bigint",
    "messages": "bigint",
    "readings": "bigint",
}


class Quarantine(AppendTable):
    """Invalid messages and their rejection reasons, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.QUARANTINE, "arrival_date", dated_by="arrived_at"
        )


class PositionLog(AppendTable):
    """Offset ranges consumed by each batch, used to detect when a job continued after data loss."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, _POSITION_LOG_SCHEMA, "log_date", dated_by="logged_at"
        )

    def record(self, batch: Batch) -> None:
        """Log the offset range and counts per shard for a batch of decoded messages."""
        offset_ranges = batch.rows.groupBy("shard").agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            count("*").alias("messages"),
            count("event_time").alias("readings"),
            timestamp_literal(batch.now).alias("logged_at"),
            lit(batch.number).cast("bigint").alias("batch_no"),
        )
        self.append(offset_ranges, batch.load_id)

    def continuity(self) -> DataFrame:
        """Return each batch and shard with the offsets `skipped` before it and a `reset` flag."""
        shard_window = Window.partitionBy("shard").orderBy("logged_at", "batch_no")
        gap = col("first_position") - lag("last_position").over(shard_window) - 1
        return self.read().select(
            *(name for name in _POSITION_LOG_SCHEMA if name != "logged_at"),
            greatest(gap, lit(0)).alias("skipped"),
            (zeroifnull(gap) < 0).alias("reset"),
        )


def start_lake_ingest(
    topic: Topic,
    zones: ZoneMap,
    lake: Lake,
    config: StreamConfig,
    quarantine: Quarantine | None = None,
    positions: PositionLog | None = None,
) -> StreamingQuery:
    """Append every reading from a topic to the lake, including late or anomalous readings."""

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) if quarantine or positions else nullcontext():
            lake.append(
                zones.label(codec.extract_valid_readings(batch.rows)), batch.load_id
            )
            if quarantine:
                quarantine.append(codec.rejected(batch.rows), batch.load_id)
            if positions:
                positions.record(batch)

    return config.start(
        "lake", codec.decode(topic.stream(lake.spark, config.checkpoint)), process_batch
    )


def expense_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of typed expense rows, partitioned by report date."""
    return AppendTable(spark, path, schemas.EXPENSES, "report_date")


def start_expense_ingest(
    landing: LandingFolder, expenses: AppendTable, config: StreamConfig
) -> StreamingQuery:
    """Normalize and append each daily expense file exactly once, as it arrives."""

    def process_batch(batch: Batch) -> None:
        report_dates = [row.report_date for row in batch.rows.collect()]
        expenses.append(normalize(landing.rows(report_dates)), batch.load_id)

    return config.start("expenses", landing.arrivals(), process_batch)
