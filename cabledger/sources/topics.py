"""Topics of raw tracker messages, backed by a Kafka broker or a directory of Parquet files.

Both sources stream the `schemas.MESSAGES` columns, plus `shard` (partition) and `position` (offset).
"""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft

from cabledger.schemas import MESSAGES, to_ddl
from cabledger.sources.folder import ALL_FILES_OPTIONS, Folder

MESSAGES_PER_TASK = 250_000
_SHARD_BITS = 16
_BACKLOG = "backlog"


class Topic(Protocol):
    """Topic interface used by the streaming jobs."""

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        """Return the message stream for the job checkpointed under `checkpoint_path`."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on Spark's classpath.

    A new job starts at the latest offsets unless `from_start` is set; a restarted job resumes from
    its checkpoint. If the broker has lost or reset those offsets, the job continues from the
    available offsets unless `fail_on_loss` is set.
    """

    brokers: str
    name: str
    from_start: bool = False
    fail_on_loss: bool = False
    max_messages_per_batch: int | None = None

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest" if self.from_start else "latest",
            "failOnDataLoss": self.fail_on_loss,
            # Messages are keyed by vehicle, so split skewed partitions across multiple tasks.
            "maxRecordsPerPartition": MESSAGES_PER_TASK,
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = self.max_messages_per_batch
        return spark.readStream.load(format="kafka", **options).select(
            (shiftleft("offset", _SHARD_BITS) + col("partition")).alias("message_id"),
            col("key").cast("string").alias("message_key"),
            col("value").cast("string").alias("payload"),
            col("timestamp").alias("arrived_at"),
            col("partition").alias("shard"),
            col("offset").alias("position"),
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("message_key AS key", "payload AS value")
        options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
        records.write.save(format="kafka", mode="append", **options)


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic for replaying archived messages.

    The options match those of `KafkaTopic`, but a replay starts from the beginning by default.
    Progress is tracked per file, regardless of the file's age or the IDs and timestamps in it.
    """

    path: str
    from_start: bool = True
    fail_on_loss: bool = False
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        options = {
            "recursiveFileLookup": True,
            "ignoreMissingFiles": not self.fail_on_loss,
        }
        if self.max_files_per_batch:
            options["maxFilesPerTrigger"] = self.max_files_per_batch
        reader = spark.readStream.schema(to_ddl(MESSAGES)).options(
            **options, **ALL_FILES_OPTIONS
        )
        messages = reader.parquet(self.path)
        if not self.from_start:
            backlog = self._backlog(spark, Folder(spark, checkpoint_path))
            with_file_path = messages.select("_metadata.file_path", *MESSAGES)
            messages = with_file_path.join(backlog, "file_path", "left_anti").drop(
                "file_path"
            )
        return messages.withColumns({"shard": lit(0), "position": col("message_id")})

    def publish(self, messages: DataFrame) -> None:
        messages.select(*MESSAGES).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return spark.read.schema(to_ddl(MESSAGES)).parquet(
            self.path, recursiveFileLookup=True
        )

    def _backlog(self, spark: SparkSession, checkpoint_dir: Folder) -> DataFrame:
        """Return the `file_path` of each file that existed when the job first started."""
        if not checkpoint_dir.exists(_BACKLOG):
            staging_name = f"{_BACKLOG}-{uuid.uuid4().hex}"
            files = self.read(spark).select("_metadata.file_path").distinct()
            files.write.parquet(checkpoint_dir / staging_name)
            checkpoint_dir.move(staging_name, checkpoint_dir / _BACKLOG)
        return spark.read.schema("file_path string").parquet(checkpoint_dir / _BACKLOG)
