"""Crash-safe append-only and keyed Parquet tables."""

import threading
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, max_by, struct

from cabledger.functions.clock import utc_date
from cabledger.schemas import Schema, to_ddl
from cabledger.scratch import materialize
from cabledger.session import default_applied
from cabledger.sources.commits import Commit, add_commit, get_latest_commit
from cabledger.sources.folder import Folder

# How long superseded files are retained so that in-flight queries can finish reading them.
READER_GRACE_SECONDS = 3600
# When a keyed table partition exceeds this many layers, its newest layers are compacted into one.
MAX_LAYERS = 12
# Maximum concurrent output files per append task. Each buffers one row group in memory.
MAX_OPEN_FILES = 16
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
ROW_GROUP_BYTES = 16 << 20

Layers = Mapping[str, Sequence[tuple[str, int]]]


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    return spark.range(0).selectExpr(*columns).limit(0)


class AppendTable:
    """An append-only table, partitioned as `<date column>=.../load_id=...`.

    Retrying a load overwrites its previous attempt, which gives appends exactly-once semantics.
    Unlike Spark's file sink, this lets streaming and batch jobs write to the same table.

    The partition date is the UTC date of the `dated_by` timestamp column if given; otherwise the
    rows must contain it. `within_day` defines integer sub-partition columns, such as the hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        date_column: str,
        dated_by: str | None = None,
        within_day: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._date_column = date_column
        date_expr = utc_date(dated_by) if dated_by else col(date_column)
        subpartitions = within_day or {}
        self._periods = {date_column: date_expr, **subpartitions}
        partition_schema = {
            date_column: "date",
            **dict.fromkeys(subpartitions, "int"),
            "load_id": "string",
        }
        self._schema = {**schema, **partition_schema}

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only the given days without listing other partitions."""
        if days is None:
            return self._scan([self.folder.path] if self.folder.exists() else [])
        return self.read_periods((day,) for day in days)

    def read_periods(self, periods: Iterable[tuple]) -> DataFrame:
        """Read the given periods, each a tuple of a date and any `within_day` values."""
        partition_dirs = {
            "/".join(map("{}={}".format, self._periods, period)) for period in periods
        }
        return self._scan(
            sorted(
                self.folder / name
                for name in filter(self.folder.exists, partition_dirs)
            )
        )

    def append(
        self, rows: DataFrame, load_id: str | Column, file_order: Sequence[str] = ()
    ) -> None:
        """Append rows without a shuffle. `load_id` is a single ID or a column of per-row IDs.

        Without `file_order`, rows are written directly to their files, so tasks do not buffer their
        input. A task that reaches `MAX_OPEN_FILES` partitions falls back to sorting the remainder.
        """
        partition_cols = [*self._periods, "load_id"]
        load_df = rows.withColumns({**self._periods, "load_id": lit(load_id)}).select(
            *self._schema
        )
        if file_order:
            writer = load_df.sortWithinPartitions(*partition_cols, *file_order).write
            conf_context = nullcontext()
        else:
            writer = load_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
            conf_context = default_applied(
                rows.sparkSession, MAX_OPEN_FILES_SETTING, str(MAX_OPEN_FILES)
            )
        with conf_context:
            overwrite_writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            overwrite_writer.partitionBy(*partition_cols).parquet(self.folder.path)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return _scan(self.spark, self.folder, paths, self._schema)


class KeyedTable:
    """A versioned table that supports upserts by key, stored as `version=.../<partition>=...`.

    Parquet has no MERGE, and overwriting a partition in place loses data if the job fails midway.
    Each write therefore creates a new version directory, which becomes visible once committed.
    Batch jobs rewrite whole partitions (copy-on-write). Streaming jobs `amend` them with delta
    layers containing only the changed rows (merge-on-read). Reads take each key from its latest
    layer, or use `combine` to merge all rows for that key.

    `partitions` maps column names to SQL expressions whose value is a date or a path-safe string
    and never changes for a given key. Concurrent writes are safe as long as they target different
    partitions. Files are sorted by key unless `file_order` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        partitions: Mapping[str, str] | None = None,
        file_order: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._partitions = dict(partitions or {})
        self._file_order = [*self._partitions, *(file_order or keys)]
        self._combine = combine
        # Directories created by this instance, mapped to the time they became unreferenced.
        self._own: dict[str, float | None] = {}
        self._committing = threading.Lock()

    def read(self, **partition_filters: Iterable) -> DataFrame:
        """Read the current rows, optionally filtered by partition column values."""
        return self._resolve(self._layers(partition_filters))

    def lookup(self, rows: DataFrame, **partition_filters: Iterable) -> DataFrame:
        """Read the current rows for the keys in `rows`, filtering before deduplication."""
        keys_df = rows.select(*self._keys).distinct()
        return self._one_per_key(
            self._stacked(self._layers(partition_filters)).join(
                keys_df, self._keys, "semi"
            )
        )

    def keys(self) -> DataFrame:
        """Return all keys using only a scan. The result may contain duplicates."""
        return self._stacked(self._layers({})).select(*self._keys)

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted values of a partition column as strings, without reading any rows."""
        index = list(self._partitions).index(column)
        partitions = get_latest_commit(self._folder).layers
        return sorted(
            {part.split("/")[index].removeprefix(f"{column}=") for part in partitions}
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether `load_id` (`<stream>-<batch>`) is its stream's latest committed load."""
        return load_id in get_latest_commit(self._folder).loads.values()

    def amend(
        self, changes_df: DataFrame, load_id: str | None = None
    ) -> Callable[[], int]:
        """Upsert rows as a delta layer, and return a function that counts the rows written.

        Compaction is size-tiered, so a row is rewritten about once each time its partition doubles
        in size, however small the batches are.
        """
        new_layers = self._write(changes_df)
        commit = self._commit(new_layers, lambda part, layers: layers, load_id)
        to_compact = {
            part: _select_layers_to_compact(commit.layers[part]) for part in new_layers
        }
        if to_compact := {
            part: layers for part, layers in to_compact.items() if layers
        }:
            compacted_layers = self._write(self._resolve(to_compact))
            self._commit(
                compacted_layers, lambda part, layers: layers[: -len(to_compact[part])]
            )
        return lambda: self._stacked(new_layers).count() if new_layers else 0

    def upsert(
        self, changes_df: DataFrame, load_id: str | None = None, kept: bool = False
    ) -> int:
        """Upsert rows by rewriting the affected partitions. See `merge`."""

        def replace_by_key(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return stored_df.join(new_df, self._keys, "left_anti").unionByName(new_df)

        return self.merge(
            changes_df.select(*self._schema), replace_by_key, load_id, kept
        )

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
        kept: bool = False,
    ) -> int:
        """Rewrite the affected partitions with `combine(stored_df, changes_df)`.

        The changes are materialized once, unless `kept` indicates the caller has already done so.
        Returns the row count of `changes_df`. Nothing is written if it is empty.
        """
        changes_df = changes_df if kept else materialize(changes_df)
        path_segments = (
            expr(f"'{name}=' || string({sql})")
            for name, sql in self._partitions.items()
        )
        row_counts = dict(
            changes_df.groupBy(concat_ws("/", *path_segments)).count().collect()
        )
        if row_counts:
            layers = get_latest_commit(self._folder).layers
            stored_df = self._resolve(
                {part: layers[part] for part in row_counts.keys() & layers.keys()}
            )
            self.rewrite(combine(stored_df, changes_df), load_id)
        return sum(row_counts.values())

    def rewrite(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Atomically overwrite the partitions present in `rows`."""
        self._commit(self._write(rows), lambda part, layers: [], load_id)

    def superseded(self) -> list[str]:
        """List version directories no new reader will use. Delete them only while no job writes."""
        unused = (
            set(self._folder.glob("version=*"))
            - get_latest_commit(self._folder).versions()
        )
        return [self._folder / version for version in sorted(unused)]

    def _write(self, rows: DataFrame) -> Layers:
        """Write a new uncommitted version, and return its single layer for each partition."""
        version = f"version={get_latest_commit(self._folder).number + 1:010}-{uuid.uuid4().hex}"
        cast_exprs = (
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self._schema.items()
        )
        (
            rows.selectExpr(*cast_exprs)
            .withColumns({name: expr(sql) for name, sql in self._partitions.items()})
            .hint("rebalance", *self._partitions)
            .sortWithinPartitions(*self._file_order)
            .write.partitionBy(*self._partitions)
            .parquet(self._folder / version)
        )
        layer_dirs = self._folder.glob(
            "/".join([version, *(f"{n}=*" for n in self._partitions)])
        )
        if not layer_dirs:
            self._folder.discard(version)
        return {
            name.partition("/")[2]: [(version, self._folder.size(name))]
            for name in layer_dirs
        }

    def _commit(
        self,
        new_layers: Layers,
        select_retained: Callable[[str, list], list],
        load_id: str | None = None,
    ) -> Commit:
        """Commit each partition's new layers on top of those returned by `select_retained`."""

        def update_commit(commit: Commit) -> None:
            for part, part_layers in new_layers.items():
                commit.layers[part] = [
                    *select_retained(part, commit.layers.get(part, [])),
                    *part_layers,
                ]
            if load_id:
                commit.loads[load_id.rpartition("-")[0]] = load_id

        with self._committing:
            commit = add_commit(self._folder, update_commit)
            self._own |= dict.fromkeys(
                {commit.folder, *Commit(layers=new_layers).versions()}
            )
            self._discard_own({commit.folder, *commit.versions()})
        return commit

    def _discard_own(self, in_use: set[str]) -> None:
        """Delete this instance's unreferenced directories after the reader grace period.

        This stops long-running streams from accumulating directories. Those of other runs are kept.
        """
        now = time.monotonic()
        for name in self._own.keys() - in_use:
            unused_since = self._own[name] = self._own[name] or now
            if now - unused_since >= READER_GRACE_SECONDS:
                self._folder.discard(name)
                del self._own[name]

    def _layers(self, partition_filters: Mapping[str, Iterable]) -> Layers:
        layers = get_latest_commit(self._folder).layers
        for column, values in partition_filters.items():
            segments = {f"{column}={value}" for value in values}
            layers = {
                part: part_layers
                for part, part_layers in layers.items()
                if segments & set(part.split("/"))
            }
        return layers

    def _stacked(self, layers: Layers, layer_slice: slice = slice(None)) -> DataFrame:
        """Read all rows from the selected layers of each partition, including their `version`."""
        layer_dirs = (
            f"{version}/{part}"
            for part in layers
            for version, _ in layers[part][layer_slice]
        )
        schema = {**self._schema, "version": "string"}
        return _scan(
            self._spark,
            self._folder,
            [self._folder / name for name in layer_dirs],
            schema,
        )

    def _resolve(self, layers: Layers) -> DataFrame:
        """Merge layers into one row per key. Without `combine`, only delta layers are grouped."""
        multi_layer = {
            part: part_layers
            for part, part_layers in layers.items()
            if len(part_layers) > 1
        }
        if multi_layer and self._combine:
            return self._one_per_key(self._stacked(layers))
        single_layer = {
            part: part_layers
            for part, part_layers in layers.items()
            if part not in multi_layer
        }
        single_layer_df = self._stacked(single_layer).drop("version")
        if not multi_layer:
            return single_layer_df
        base_df, deltas_df = (
            self._stacked(multi_layer, layer_slice)
            for layer_slice in (slice(1), slice(1, None))
        )
        unchanged_df = base_df.drop("version").join(deltas_df, self._keys, "left_anti")
        return single_layer_df.unionByName(unchanged_df).unionByName(
            self._one_per_key(deltas_df)
        )

    def _one_per_key(self, versioned_df: DataFrame) -> DataFrame:
        if self._combine:
            return self._combine(versioned_df)
        latest_row = max_by(struct(*self._schema), "version").alias("row")
        return versioned_df.groupBy(*self._keys).agg(latest_row).select("row.*")


def _select_layers_to_compact(
    layers: Sequence[tuple[str, int]],
) -> Sequence[tuple[str, int]]:
    """Return the newest layers to compact, or an empty list if there are at most `MAX_LAYERS`.

    Older layers are included until one is more than twice the combined size of those selected.
    """
    if len(layers) <= MAX_LAYERS:
        return []
    start = MAX_LAYERS - 1
    while start and layers[start - 1][1] <= 2 * sum(size for _, size in layers[start:]):
        start -= 1
    return layers[start:]


def _scan(
    spark: SparkSession, table: Folder, paths: Sequence[str], schema: Schema
) -> DataFrame:
    if not paths:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(to_ddl(schema)).option("basePath", table.path)
    return reader.parquet(*paths).select(*schema)
