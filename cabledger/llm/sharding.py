"""Byte-balanced sharding using histogram sort.

Spark counts the exact bytes and rows below candidate boundaries of the sort key. New candidates
are placed between the nearest ones until every splitter is within the tolerance, and then the rows
are shuffled once. See Solomonik and Kale, "Highly Scalable Parallel Sorting" (2010).

Each shard is sorted as several partitions of bounded size to keep parallelism high with few shards.
No key can separate exact duplicate rows. When a boundary must fall among them, they are shuffled to
each of their partitions as one row with a count, and exploded there.
"""

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from cabledger.functions.lookup import array_literal, with_floor_index
from cabledger.llm.hashing import content_key
from cabledger.llm.tables import explode_copies, all_columns, stored

PROBES_PER_PASS = 4096
MIN_PROBES_PER_TARGET = 3

_TEXT_BITS, _ROW_BITS = 38, 24


def byte_size() -> Column:
    """Return a row's size in a shard: the UTF-8 length of `text` plus one terminator byte."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.001,
    part_bytes: int = 128 << 20,
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot` in the shard, consecutive from 0.

    Rows are ordered by a hash of `text`, then of the whole row. This randomises the order and keeps
    identical texts adjacent, splitting them only where a shard must end. Each boundary is off by at
    most `tolerance` of a shard's bytes, or else falls on the nearest row boundary.

    A null text counts as one byte, and a text larger than a shard leaves other shards empty. All
    rows are kept, and duplicates fill as many slots and shards as needed. Empty input gives no
    rows. Existing `shard` and `slot` columns are replaced. Input partitioning has no effect on the
    result.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    columns = docs.drop("shard", "slot").columns
    # Use temporary names to avoid collisions with the helper columns added below.
    aliases = [
        "text" if name.lower() == "text" else f"field_{n}"
        for n, name in enumerate(columns)
    ]
    renamed = docs.drop("shard", "slot").toDF(*aliases)
    content_hash = content_key(*all_columns(renamed.drop("text")))
    key = _sort_key(content_hash).alias("key")
    keys = stored(renamed.select(key, byte_size().alias("size")), "sort-keys")
    boundaries = _count_below(keys, np.empty(0, np.int64))
    total_bytes = int(boundaries["bytes"].iloc[-1])
    parts_per_shard = max(1, ceil(total_bytes / shards / part_bytes))
    part_ids = np.arange(shards * parts_per_shard)
    # Partition boundaries within a shard only balance task load, so they can be approximate.
    slack = np.where(
        part_ids % parts_per_shard, 0.25, min(0.25, tolerance * parts_per_shard)
    )
    bytes_per_part = total_bytes / len(part_ids)
    splitters = _refine_boundaries(
        keys, boundaries, part_ids * bytes_per_part, slack * bytes_per_part
    )

    first_rows = splitters["first_row"].to_numpy()
    first_slot = _lookup_by_partition(
        first_rows - first_rows[part_ids - part_ids % parts_per_shard]
    )
    row_offset = _copies_before(Window.partitionBy("part").orderBy("key", "content"))
    keyed = renamed.select("*", key, content_hash.alias("content"))
    shuffled = _assign_partitions(keyed, splitters).repartitionById(
        len(part_ids), "part"
    )
    return (
        explode_copies(shuffled.withColumn("slot", first_slot + row_offset))
        .selectExpr(*aliases, f"int(part DIV {parts_per_shard})", "slot + copy")
        .toDF(*columns, "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new folder, as `shard=N` with a file per sort partition."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key(content_hash: Column) -> Column:
    text_hash = xxhash64("text")
    high_bits = shiftrightunsigned(text_hash, 64 - _TEXT_BITS)
    low_bits = shiftrightunsigned(xxhash64(text_hash, content_hash), 64 - _ROW_BITS)
    return shiftleft(high_bits, _ROW_BITS) + low_bits


def _assign_partitions(keyed: DataFrame, splitters: pd.DataFrame) -> DataFrame:
    """Add each row's partition id, `part`, and the number of `copies` it represents there."""
    split_keys = (
        splitters["key"][splitters["first_row"] > splitters["rows"]].unique().tolist()
    )
    is_split = col("key").isin(split_keys)
    unsplit = _with_last_partition(keyed.where(~is_split), splitters).withColumn(
        "copies", lit(1)
    )
    return unsplit.union(
        _split_boundary_duplicates(keyed.where(is_split), splitters).select(
            *unsplit.columns
        )
    )


def _split_boundary_duplicates(keyed: DataFrame, splitters: pd.DataFrame) -> DataFrame:
    """Count duplicate rows whose key spans a boundary, and divide the counts among partitions."""
    first_rows = splitters["first_row"].to_numpy()
    group_cols = ("key", "content", "text")
    first_values = (first(name).alias(name) for name in keyed.drop(*group_cols).columns)
    deduplicated = keyed.groupBy(*group_cols).agg(
        count("*").alias("copies"), *first_values
    )
    row_offset = _copies_before(Window.partitionBy("key").orderBy("content", "text"))
    key_offset = _lookup_by_partition(splitters["rows"].to_numpy())
    runs = _with_last_partition(deduplicated, splitters).withColumn(
        "start", key_offset + row_offset
    )
    start = greatest("start", _lookup_by_partition(first_rows))
    end = least(col("start") + col("copies"), _lookup_by_partition(first_rows[1:]))
    return (
        with_floor_index(
            runs, "first_part", first_rows.tolist(), "bigint", col("start")
        )
        .withColumn("part", explode(sequence("first_part", "part")))
        .withColumn("copies", end - start)
        .where("copies > 0")
    )


def _with_last_partition(keyed: DataFrame, splitters: pd.DataFrame) -> DataFrame:
    """Add `part`: the last partition containing `key`, and the only one unless the key is split."""
    return with_floor_index(
        keyed, "part", splitters["key"].tolist(), "bigint", col("key")
    )


def _lookup_by_partition(values: np.ndarray) -> Column:
    """Look up the value at the row's `part` index, or null if it is out of range."""
    return get(array_literal(values.tolist(), "bigint"), "part")


def _copies_before(window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("copies").over(running_window) - col("copies")


def _refine_boundaries(
    keys: DataFrame, boundaries: pd.DataFrame, targets: np.ndarray, slack: np.ndarray
) -> pd.DataFrame:
    """Return the `first_row` near each target byte offset, along with its key's boundary.

    Each pass at least halves the key range around every unresolved target.
    """
    for _ in range(_TEXT_BITS + _ROW_BITS + 2):
        cum_bytes, cum_rows, key = (
            boundaries[name].to_numpy() for name in ("bytes", "rows", "key")
        )
        upper = np.searchsorted(cum_bytes, targets)
        lower = np.maximum(upper - 1, 0)
        nearest = np.where(
            targets - cum_bytes[lower] <= cum_bytes[upper] - targets, lower, upper
        )
        off_target = np.abs(cum_bytes[nearest] - targets) > slack
        unresolved = off_target & (key[upper] - key[lower] > 1)
        if not unresolved.any():
            # A target still out of tolerance lies within one key, whose rows are all the same size.
            fraction = (targets - cum_bytes[lower]) / np.maximum(
                cum_bytes[upper] - cum_bytes[lower], 1
            )
            copies = np.rint(fraction * (cum_rows[upper] - cum_rows[lower])).astype(
                np.int64
            )
            is_split = np.isin(upper, upper[off_target]) & (
                cum_rows[lower] + copies < cum_rows[upper]
            )
            selected = np.where(is_split, lower, nearest)
            return boundaries.iloc[selected].assign(
                first_row=cum_rows[selected] + is_split * copies
            )
        ranges, target_counts = np.unique(lower[unresolved], return_counts=True)
        probes = _generate_probe_keys(key[ranges], key[ranges + 1], target_counts)
        combined = pd.concat([boundaries, _count_below(keys, probes)])
        boundaries = combined.drop_duplicates("key").sort_values("key")
    raise RuntimeError("the sort keys changed while they were being counted")


def _generate_probe_keys(
    low: np.ndarray, high: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Generate evenly spaced keys in each range, in proportion to its number of targets.

    Keys are hashes, so most targets get a nearby probe in one pass, however many there are.
    """
    steps = target_counts * max(
        MIN_PROBES_PER_TARGET, PROBES_PER_PASS // target_counts.sum()
    )
    widths = -((low - high) // steps)
    range_ids = np.repeat(np.arange(len(steps)), steps + 1)
    offsets = np.arange(len(range_ids)) - np.searchsorted(range_ids, range_ids)
    return np.unique(
        np.minimum(low[range_ids] + widths[range_ids] * offsets, high[range_ids])
    )


def _count_below(keys: DataFrame, probes: np.ndarray) -> pd.DataFrame:
    """Bucket rows by probe; count exact `bytes` and `rows` below each bucket's start and end key."""
    ranges = (
        with_floor_index(keys, "range", probes.tolist(), "bigint", col("key"))
        .groupBy("range")
        .agg(F.min("key"), F.max("key") + 1, F.sum("size"), count("*"))
        .toDF("range", "start", "end", "bytes", "rows")
        .toArrow()
        .to_pandas()
        .sort_values("range")
    )
    range_totals = ranges[["bytes", "rows"]]
    origin = pd.DataFrame({"bytes": [0], "rows": [0], "key": [0]})
    starts = (range_totals.cumsum() - range_totals).assign(key=ranges["start"])
    ends = range_totals.cumsum().assign(key=ranges["end"])
    return pd.concat([origin, starts, ends]).drop_duplicates("key").sort_values("key")
