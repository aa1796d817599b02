"""Small lookup tables embedded in the query plan to avoid joins."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, get, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal as a single plan node. `lit` would create one node per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def values_to_df(
    spark: SparkSession, column: str, values: Sequence, element_type: str
) -> DataFrame:
    """Create a single-column DataFrame from a few local values without using a Python worker."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        explode(array_literal(values, element_type)).alias(column)
    )


def with_floor_index(
    df: DataFrame,
    output_col: str,
    sorted_values: Sequence,
    element_type: str,
    target: Column,
) -> DataFrame:
    """Add the index of the last value in `sorted_values` that is <= `target`, or -1 if none is.

    Uses a binary search that supports any element type. Each step is a separate projection so that
    Spark can apply code generation; a loop written as a higher-order function would be interpreted.
    """
    df = df.withColumns({"_target": target, output_col: lit(0)})
    for power in reversed(range(len(sorted_values).bit_length())):
        pivots = array_literal(
            sorted_values[2**power - 1 :: 2 ** (power + 1)], element_type
        )
        in_upper_half = (col("_target") >= get(pivots, output_col)).eqNullSafe(True)
        df = df.withColumn(output_col, col(output_col) * 2 + in_upper_half.cast("int"))
    return df.withColumn(output_col, col(output_col) - 1).drop("_target")


def with_bucket_indices(
    df: DataFrame, buckets: Mapping[str, tuple[str, Sequence[float]]]
) -> DataFrame:
    """Add a bucket index column for each `output_col: (input_col, bounds)` entry in `buckets`.

    The bounds must be ascending, and the index is the number of bounds at or below the value.
    Uses a binary search over doubles. An equivalent CASE expression would quickly exceed the JVM's
    method size limit for JIT compilation and run more than ten times slower.
    """
    # The search orders -0.0 before 0.0, so split at -0.0 to put both zeros in the upper bucket.
    splits = [
        [-math.inf, *(b or -0.0 for b in bounds), math.inf]
        for _, bounds in buckets.values()
    ]
    return Bucketizer(
        inputCols=[input_col for input_col, _ in buckets.values()],
        outputCols=list(buckets),
        splitsArray=splits,
        handleInvalid="keep",
    ).transform(df)
