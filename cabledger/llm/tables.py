"""Helpers for materialising intermediate tables in the shared scratch folder and joining them."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr

from cabledger.scratch import create_scratch_folder
from cabledger.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000
COPIES_PER_BATCH = 1024


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise the rows as a Parquet table that survives executor loss, and read it back."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialised table of narrow, fixed-width rows is small enough."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def filter_by_key(
    rows: DataFrame, key: Column, keys: DataFrame, listed: bool
) -> DataFrame:
    """Semi-join (if `listed`) or anti-join the rows with a materialised single-column key table."""
    key_col = f"key_{uuid.uuid4().hex}"
    lookup = broadcast_if_small(keys.toDF(key_col))
    return rows.join(
        lookup, key == col(key_col), "left_semi" if listed else "left_anti"
    )


def explode_copies(df: DataFrame, spread_by: str | None = None) -> DataFrame:
    """Repeat each row `copies` times (at least once), adding a zero-based `copy` index.

    Copies are generated in batches of bounded size. If `spread_by` names a column that identifies
    each row, the batches are first repartitioned across all tasks.
    """
    batch_starts = expr(f"sequence(0L, copies - 1, {COPIES_PER_BATCH}L)")
    batches = df.withColumn("copy", explode(batch_starts))
    if spread_by:
        batches = batches.repartition(
            get_shuffle_partitions(df.sparkSession), spread_by, "copy"
        )
    copy_indices = expr(f"sequence(copy, least(copy + {COPIES_PER_BATCH}, copies) - 1)")
    return batches.withColumn("copy", explode(copy_indices))


def all_columns(rows: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted to handle special characters in their names."""
    return [col("`{}`".format(name.replace("`", "``"))) for name in rows.columns]
