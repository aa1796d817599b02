"""Distributed ranking, top-N and medians that avoid sorting a whole table or group in one task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from cabledger.functions.lookup import array_literal
from cabledger.operators.slices import Slices
from cabledger.scratch import materialize


def with_position(df: DataFrame, *order_cols: str) -> DataFrame:
    """Sort a DataFrame of any size and prepend a 1-based `position` column.

    Each task numbers one range partition. Only partition sizes and first row IDs are collected.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=1)
    offsets = {
        partition: start - min_id
        for (partition, min_id, _), start in zip(stats, starts)
    }
    offset_lookup = array_literal(
        [offsets.get(n) for n in range(max(offsets, default=0) + 1)], "bigint"
    )
    position = col("_serial") + get(offset_lookup, "_range")
    return partitioned.select(position.alias("position"), *df.columns)


def top(df: DataFrame, limit: int, *order_cols: Column | str, most: int) -> DataFrame:
    """Return the top `limit` rows with `position` prepended. Each task keeps only its own top N."""
    check_limit(limit, most)
    position = row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(limit).select(position.alias("position"), "*")


def check_limit(limit: int, most: int) -> None:
    """Raise ValueError unless the page size is between 1 and `most`, inclusive."""
    if not 1 <= limit <= most:
        raise ValueError(f"limit must be from 1 to {most}, not {limit}")


def compute_median_bounds(
    histogram: DataFrame, keys: tuple[str, ...], value_col: str
) -> DataFrame:
    """Return each group's `lower_middle` and `upper_middle` values, equal for odd-sized groups.

    The histogram has a `count` per group and distinct value. Unlike Spark's exact percentile,
    this never holds a whole group in one task's memory.
    """
    slices = Slices(histogram, keys, [value_col])
    cumulative_counts = slices.rows.withColumn(
        "reached", slices.running_sum(col("count"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("size"))
    midpoint_offset = col("reached") * 2 - col("size")
    return (
        cumulative_counts.join(group_sizes, list(keys))
        .groupBy(*keys)
        .agg(
            F.min(when(midpoint_offset >= 0, col(value_col))).alias("lower_middle"),
            F.min(when(midpoint_offset > 0, col(value_col))).alias("upper_middle"),
        )
    )
