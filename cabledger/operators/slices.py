"""Window functions that stay parallel under data skew.

A window partitioned by vehicle sends all of a vehicle's rows to one task, and every unregistered
tracker reports under the same id. `Slices` range-partitions such hot keys into slices and runs the
window within each. Results are exact: sampling only determines the slice boundaries. Rows are
shuffled once, and without a hot key the plan is a regular window.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    rand,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from cabledger.functions.lookup import array_literal, with_floor_index
from cabledger.session import get_shuffle_partitions

MIN_SLICE_ROWS = 25_000
_MAX_SLICES = 20_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 20
# Upper bound on the row size of any input, so row counts estimated from bytes err on the low side.
_BYTES_PER_ROW = 400
_SLICE = "_slice"

Summary = Sequence[int | None]
SliceBoundaries = dict[tuple, list[tuple]]


class Slices:
    """A skew-aware window partitioned by `keys` and sorted by `order_by`, all non-null columns.

    Rows that are equal in all of these columns must be duplicates that are safe to drop. Apply
    `window` to `rows`, or to any derived DataFrame that keeps its columns.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._columns = rows.columns
        self._order = list(order_by)
        self.window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)

        # Convert timestamps to microseconds so the sort key round-trips through the driver exactly.
        timestamp_columns = {
            name for name, dtype in rows.dtypes if dtype == "timestamp"
        }
        sort_key = [
            unix_micros(c).alias(c) if c in timestamp_columns else col(c)
            for c in (*keys, *order_by)
        ]
        boundaries = _compute_hot_key_boundaries(rows.select(*sort_key), len(keys))
        self.has_hot_key = bool(boundaries)
        if self.has_hot_key:
            self.rows = self._cut(rows, keys, sort_key, boundaries)
        else:
            self.rows = rows.withColumn(_SLICE, lit(0))

    def _cut(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        place: Sequence[Column],
        boundaries: SliceBoundaries,
    ) -> DataFrame:
        """Assign slice indexes to hot-key rows by the sort key `place`. Other rows get null."""
        if any(
            len(set(key_bounds)) < len(key_bounds) for key_bounds in boundaries.values()
        ):
            # Duplicates of one row fill more than a slice, and no boundary can split them.
            rows = rows.distinct()

        # Nulls sort first, so a key padded with nulls is the lower bound of its first slice.
        self._starts = [
            start
            for key, key_bounds in boundaries.items()
            for start in (key + (None,) * len(self._order), *sorted(set(key_bounds)))
        ]
        schema = rows.select(*place).schema
        starts = [dict(zip(schema.names, start)) for start in self._starts]
        slice_start = get(array_literal(starts, schema.simpleString()), _SLICE)
        self._is_cut = slice_start == struct(*place)
        self._may_be_hot = _all(
            col(k).isin(set(values)) for k, values in zip(keys, zip(*boundaries))
        )

        search_key = when(self._may_be_hot, struct(*place))
        rows = with_floor_index(rows, _SLICE, starts, schema.simpleString(), search_key)
        is_hot = _all(slice_start[key] == col(key) for key in keys)
        return rows.withColumn(_SLICE, when(is_hot, col(_SLICE)))

    def with_previous(self, *columns: str) -> DataFrame:
        """Deduplicate and add the previous row's ordering columns and `columns` as `previous_*`."""
        return self._with_neighbour("previous", lag, columns, home=-1)

    def with_next(self, *columns: str) -> DataFrame:
        """Deduplicate and add the next row's ordering columns and `columns` as `next_*`."""
        return self._with_neighbour("next", lead, columns, home=0)

    def _with_neighbour(
        self,
        prefix: str,
        offset_fn: Callable[[str], Column],
        columns: Sequence[str],
        home: int,
    ) -> DataFrame:
        # Replicate each boundary row to both adjacent slices so lag and lead work across slices.
        # `home` selects the copy to keep: the one that starts a slice (0) or ends a slice (-1).
        rows, is_primary_copy = self.rows, lit(True)
        if self.has_hot_key:
            rows = rows.withColumn(
                "_side", explode_outer(when(self._is_cut, lit([-1, 0])))
            )
            rows = rows.withColumn(_SLICE, col(_SLICE) + zeroifnull("_side"))
            is_primary_copy = isnull("_side") | (col("_side") == home)
        offset_columns = {
            f"{prefix}_{c}": offset_fn(c).over(self.window)
            for c in (*self._order, *columns)
        }
        is_duplicate = _all(
            col(f"{prefix}_{c}").eqNullSafe(col(c)) for c in self._order
        )
        return (
            rows.withColumns(offset_columns)
            .filter(is_primary_copy & ~is_duplicate)
            .select(*self._columns, *offset_columns)
        )

    def running_sum(self, number: Column) -> Column:
        """Return the per-key running sum of a non-null integer column over `rows`."""
        (prefix_sum,) = self.carried(
            self.rows, [F.sum(number)], lambda a, b: [a[0] + b[0]]
        )
        return F.sum(number).over(self.window) + zeroifnull(prefix_sum)

    def running_max(self, number: Column) -> Column:
        """Return the per-key running maximum of a non-null integer column over `rows`."""
        (prefix_max,) = self.carried(self.rows, [F.max(number)], max)
        return greatest(F.max(number).over(self.window), prefix_max)

    def carried(
        self,
        rows: DataFrame,
        aggregates: Sequence[Column],
        merge_fn: Callable[[Summary, Summary], Summary],
    ) -> list[Column]:
        """Return the merged summary of the preceding slices of each row's key, or nulls if none.

        `aggregates` summarize a slice as a few integers, and `merge_fn` merges the summaries of two
        consecutive ranges. This eagerly scans the hot keys and collects one row per slice.
        """
        if not self.has_hot_key:
            return [lit(None).cast("bigint") for _ in aggregates]
        hot_slices = rows.filter(self._may_be_hot).groupBy(_SLICE)
        summaries = dict(hot_slices.agg(array(*aggregates)).collect())
        prefix_summaries, acc = [], None
        for slice_index, start in enumerate(self._starts):
            if start[-1] is None:
                acc = None
            prefix_summaries.append(acc)
            if summary := summaries.get(slice_index):
                acc = merge_fn(acc, summary) if acc else summary
        prefix_summary = get(array_literal(prefix_summaries, "array<bigint>"), _SLICE)
        return [get(prefix_summary, index) for index in range(len(aggregates))]


def _compute_hot_key_boundaries(
    sort_keys: DataFrame, num_key_columns: int
) -> SliceBoundaries:
    """Return evenly spaced boundary rows for each key larger than two slices, in key order.

    The sample has about `_SAMPLES_PER_SLICE` rows per slice, regardless of input size.
    """
    max_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(sort_keys.sparkSession), _MAX_SLICES
    )
    candidates, estimated_count = _sample_rows(
        sort_keys, max_slices * _SAMPLES_PER_SLICE
    )
    if estimated_count <= 2 * MIN_SLICE_ROWS:
        return {}
    num_slices = min(max_slices, estimated_count / MIN_SLICE_ROWS)
    step = min(_SAMPLES_PER_SLICE, int(estimated_count / num_slices))
    sample = candidates[: round(step * num_slices)]
    groups = groupby(sorted(sample), key=lambda sort_key: sort_key[:num_key_columns])
    samples_by_key = {key: list(group) for key, group in groups}
    return {
        key: group[step::step]
        for key, group in samples_by_key.items()
        if len(group) > 2 * step
    }


def _sample_rows(rows: DataFrame, size: int) -> tuple[list[tuple], float]:
    """Sample up to `size` rows in random order and estimate the row count, normally in one pass.

    Each row gets a random key and the lowest keys are kept; the largest kept key gives the count
    estimate. Tasks prefilter with a threshold based on the input size in bytes. If that leaves too
    few rows, this falls back to counting the rows and resampling.
    """

    def take_sample(min_row_count: float) -> list:
        keyed_rows = rows.withColumn("_lot", rand(seed=0))
        return (
            keyed_rows.filter(col("_lot") * min_row_count < size)
            .orderBy("_lot")
            .take(size)
        )

    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        leaves.apply(n).stats().sizeInBytes() for n in range(leaves.size())
    )
    estimated_count = input_bytes / _BYTES_PER_ROW
    sample = take_sample(estimated_count)
    if len(sample) < size < estimated_count:
        sample = take_sample(rows.count() / 2)
    return [row[:-1] for row in sample], (
        size / sample[-1][-1] if len(sample) == size else len(sample)
    )


def _all(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)
