"""Join helpers that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates back onto each row.

    A direct join would reuse the aggregation's partitioning and send a hot key to a single task.
    Rebalancing adds a shuffle, which lets Spark measure the aggregates and broadcast them if they
    are small; otherwise it can split the hot key across several tasks.
    """
    return df.join(aggregates.hint("rebalance"), list(keys), how)


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows of `left` with no matching key in `right`, deduplicating the right keys first."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_anti").select(
        *left.columns
    )
