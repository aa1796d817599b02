"""Replay archived rows through a streaming job in arrival order.

Rows are partitioned by arrival time into deliveries, each of which becomes one micro-batch. The job
is restarted for every delivery, so a replay also exercises checkpoint recovery.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import DAY, period_index
from cabledger.scratch import create_scratch_folder
from cabledger.sources.folder import ALL_FILES_OPTIONS, Folder
from cabledger.streaming.batches import await_queries


class Replay:
    """Stages numbered deliveries and moves them into `path`, a temporary stream source directory."""

    def __init__(self, rows: DataFrame, delivery_id: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = Folder(
            self._spark, create_scratch_folder(self._spark, "deliveries")
        )
        self.path = create_scratch_folder(self._spark, "inbox")
        with_delivery_id = rows.withColumn("delivery", delivery_id)
        with_delivery_id.write.mode("append").partitionBy("delivery").parquet(
            self._waiting.path
        )

    @classmethod
    def in_parts(cls, rows: DataFrame, num_parts: int) -> "Replay":
        """Split rows into similarly sized deliveries, keeping equal arrival times together."""
        arrival = unix_micros("arrived_at")
        quantiles = [i / num_parts for i in range(num_parts)]
        bounds = rows.agg(percentile_approx(arrival, quantiles, 100)).first()[0] or []
        return cls(
            rows, sum(((arrival > bound).cast("int") for bound in bounds[1:]), lit(0))
        )

    @classmethod
    def by_day(cls, rows: DataFrame) -> "Replay":
        """Split rows into one delivery per UTC arrival date."""
        return cls(rows, period_index("arrived_at", DAY))

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        reader = self._spark.readStream.schema(self._schema).options(
            **ALL_FILES_OPTIONS
        )
        return reader.parquet(self.path, recursiveFileLookup=True)

    def deliver(self) -> Iterator[int]:
        """Move pending deliveries into the source directory one at a time, yielding each ID."""
        delivery_ids = (
            int(name.partition("=")[2]) for name in self._waiting.glob("delivery=*")
        )
        for delivery_id in sorted(delivery_ids):
            self._waiting.move(
                f"delivery={delivery_id}", f"{self.path}/delivery-{delivery_id}"
            )
            yield delivery_id

    def run(
        self, start_job: Callable[[], StreamingQuery | Sequence[StreamingQuery]]
    ) -> None:
        """After each delivery, start the job and wait until it has caught up and stopped."""
        for _ in self.deliver():
            queries = start_job()
            await_queries(*queries if isinstance(queries, Sequence) else [queries])
