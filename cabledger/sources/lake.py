"""The master data lake: every reading ever received, partitioned by event date."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, map_from_arrays, pmod

from cabledger.functions.lookup import array_literal
from cabledger.schemas import LAKE
from cabledger.sources.tables import AppendTable

ROWS_PER_FILE = 5_000_000

_FILE_ORDER = ("vehicle_id", "event_time")
_REWRITTEN = "rewritten"
_COMPACTED = f"{_REWRITTEN}-compact"
_REPLACES = "_REPLACES"


class Lake(AppendTable):
    """Zoned readings with their `load_id`, partitioned by `event_date` however late they arrive.

    Rewriting a partition adds a new load, which becomes active once its marker file lists the loads
    it supersedes. Readers then skip those. Nothing is deleted, so an interrupted job loses no data
    and concurrent appends are unaffected. Only one job at a time may rewrite a given partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LAKE, "event_date", dated_by="event_time")

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all readings, or only the given days without listing other partitions."""
        paths = []
        for partition, loads in self._loads(days).items():
            active_paths = [
                f"{partition}/{load}" for load, is_active in loads.items() if is_active
            ]
            paths += [partition] if all(loads.values()) else active_paths
        return self._scan([self.folder / path for path in paths])

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Iterable[date] | None = None,
    ) -> None:
        """Replace the readings with `transform(readings)`, which must preserve their dates."""
        self._replace(self._loads(days), transform, _REWRITTEN)

    def compact(
        self, days: Iterable[date] | None = None, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        """Compact partitions into a few evenly sized files, dropping duplicates from retries.

        Partitions with no new loads since their last compaction are skipped.
        """
        to_compact = {
            partition: loads
            for partition, loads in self._loads(days).items()
            if any(
                is_active and _COMPACTED not in load
                for load, is_active in loads.items()
            )
        }
        # Deduplicate before repartitioning, or a heavily retried reading would skew one task.
        self._replace(
            to_compact,
            lambda df: _repartition_by_day_size(df.distinct(), df, rows_per_file),
            _COMPACTED,
        )

    def compact_into(
        self,
        target: "Lake",
        days: Iterable[date] | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Archive partitions to another lake, using the same file layout as `compact`.

        The source is not modified, and only readings missing from the target are appended. No data
        is lost if the job is interrupted, or rerun after a source partition has been deleted.
        """
        if target.folder.path == self.folder.path:
            raise ValueError("a lake cannot be archived into itself")
        days = [
            date.fromisoformat(partition_dir.partition("=")[2])
            for partition_dir in self._loads(days)
        ]
        source_df, archived_df = (
            lake.read(days).drop("load_id") for lake in (self, target)
        )
        missing_df = _repartition_by_day_size(
            source_df.distinct().subtract(archived_df), source_df, rows_per_file
        )
        target.append(missing_df, f"archived-{uuid.uuid4().hex}", _FILE_ORDER)

    def superseded(self) -> list[str]:
        """List load directories no new reader will use. Delete them only while no rewrite runs."""
        partitions = self._loads(None).items()
        return [
            self.folder / f"{part}/{load}"
            for part, loads in partitions
            for load in loads
            if not loads[load]
        ]

    def _loads(self, days: Iterable[date] | None) -> dict[str, dict[str, bool]]:
        """Map each date partition to its load directories and whether each is active."""
        date_glob = "*" if days is None else "{%s}" % ",".join(map(str, set(days)))
        loads_by_partition = defaultdict(dict)
        for path in self.folder.glob(f"event_date={date_glob}/load_id=*"):
            partition, load = path.split("/")
            loads_by_partition[partition][load] = not load.startswith(
                f"load_id={_REWRITTEN}-"
            )
        for partition, loads in loads_by_partition.items():
            markers = {
                load: f"{partition}/{load}/{_REPLACES}"
                for load in loads
                if not loads[load]
            }
            committed = [
                load for load, marker in markers.items() if self.folder.exists(marker)
            ]
            loads.update(dict.fromkeys(committed, True))
            for load in committed:
                replaced = self.folder.read_text(markers[load]).splitlines()
                loads.update(dict.fromkeys(loads.keys() & replaced, False))
        return loads_by_partition

    def _replace(
        self,
        days: dict[str, dict[str, bool]],
        transform: Callable[[DataFrame], DataFrame],
        load_prefix: str,
    ) -> None:
        active_paths = [
            f"{partition}/{load}"
            for partition, loads in days.items()
            for load in loads
            if loads[load]
        ]
        if not active_paths:
            return
        load_id = f"{load_prefix}-{uuid.uuid4().hex}"
        df = self._scan([self.folder / path for path in active_paths]).drop("load_id")
        self.append(transform(df), load_id, _FILE_ORDER)
        for partition, loads in days.items():
            marker = f"{partition}/load_id={load_id}/{_REPLACES}"
            self.folder.write_text(f"{marker}.draft", "\n".join(loads))
            self.folder.move(f"{marker}.draft", self.folder / marker)


def _repartition_by_day_size(
    df: DataFrame, sizing_df: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition `df` to one task per output file, based on daily row counts in `sizing_df`."""
    row_counts = dict(sizing_df.groupBy("event_date").count().collect())
    if not row_counts:
        return df
    file_counts = [math.ceil(count / rows_per_file) for count in row_counts.values()]
    tasks_by_day = map_from_arrays(
        array_literal(list(row_counts), "date"),
        array_literal(
            list(zip(accumulate(file_counts, initial=0), file_counts)), "array<int>"
        ),
    )
    first_task, num_tasks = (tasks_by_day[col("event_date")][index] for index in (0, 1))
    return df.repartitionById(
        sum(file_counts), first_task + pmod(F.hash("event_seq"), num_tasks)
    )
