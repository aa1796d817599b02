"""Helpers for running `foreachBatch` handlers with support for exactly-once writes."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import to_micros, utc_now
from cabledger.session import (
    ARTIFACT_SHARING_SETTINGS,
    settings_applied,
    get_unset_defaults,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its rows and `load_id` stay the same when it is retried after a restart."""

    rows: DataFrame
    number: int
    load_id: str
    now: datetime


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger interval and clock for a streaming job.

    If `every` is not set, the job processes all available input and then stops.
    """

    checkpoint: str
    every: timedelta | None = None
    clock: Callable[[], datetime] = utc_now

    def start(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[Batch], None],
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `handler` on each micro-batch, with optional Spark settings."""

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so the query ID keeps load IDs unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            start_time = time.monotonic()
            handler(Batch(batch_df, batch_id, f"{query_id}-{batch_id}", self.clock()))
            _log.info(
                "%s: batch %d took %.1f s",
                name,
                batch_id,
                time.monotonic() - start_time,
            )

        writer = stream.writeStream.foreachBatch(on_batch).outputMode(mode)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.every))
        spark = stream.sparkSession
        with settings_applied(
            spark,
            {
                **get_unset_defaults(spark, ARTIFACT_SHARING_SETTINGS),
                **(settings or {}),
            },
        ):
            return writer.start(checkpointLocation=f"{self.checkpoint}/{name}")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
