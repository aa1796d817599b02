"""Check that sliced windows exactly match the results of a single window per key."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, row_number

from cabledger.operators.slices import Slices
from tests.support import create_dataframe, values

pytestmark = pytest.mark.usefixtures("tiny_slices")

SCHEMA = {"key": "string", "step": "bigint", "number": "bigint"}


def generate_skewed_rows(seed: int) -> list[tuple]:
    """Generate rows for two hot keys and for small keys sorting before, between and after them."""
    rng = Random(seed)
    rows_per_key = {"": 3, "hot": 300, "hot ": 4, "z": 1, "é": 200, "🚕": 6}
    return [
        (key, step, rng.randrange(-50, 50))
        for key, row_count in rows_per_key.items()
        for step in sorted(rng.sample(range(-999, 999), row_count))
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def create_slices(spark, rows: list[tuple]) -> Slices:
    return Slices(
        create_dataframe(spark, SCHEMA, Random(0).sample(rows, len(rows))),
        ["key"],
        ["step"],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_lag_and_lead_cross_slice_boundaries_and_ignore_duplicates(spark, seed):
    rows = generate_skewed_rows(seed)
    slices = create_slices(spark, rows + rows[::3])
    null_row = (None, None, None)

    expected_lag = [
        a + b[1:]
        for group in group_by_key(rows)
        for a, b in zip(group, [null_row, *group])
    ]
    expected_lead = [
        a + b[1:]
        for group in group_by_key(rows)
        for a, b in zip(group, [*group[1:], null_row])
    ]
    assert values(slices.with_previous("number")) == expected_lag
    assert values(slices.with_next("number")) == expected_lead


def test_running_aggregates_span_slices_and_reset_per_key(spark):
    rows = generate_skewed_rows(3)
    slices = create_slices(spark, rows)
    number_col = col("number")
    result_df = slices.rows.select(
        *SCHEMA, slices.running_sum(number_col), slices.running_max(number_col)
    )

    expected = []
    for group in group_by_key(rows):
        numbers = [row[2] for row in group]
        running_aggregates = zip(accumulate(numbers), accumulate(numbers, max))
        expected += [
            row + aggregates for row, aggregates in zip(group, running_aggregates)
        ]
    assert values(result_df) == expected


def test_hot_keys_are_split_into_small_window_partitions(spark):
    slices = create_slices(spark, generate_skewed_rows(4))
    row_numbers_df = slices.rows.select(row_number().over(slices.window))
    assert max(values(row_numbers_df)) < (50,)


def test_rows_are_deduplicated_before_windowing(spark):
    slices = create_slices(
        spark, [("hot", 1, 7), *[("hot", 2, 8)] * 400, ("hot", 3, 9)]
    )
    assert slices.rows.count() == 3
    assert values(slices.with_previous(), "step", "previous_step") == [
        (1, None),
        (2, 1),
        (3, 2),
    ]
