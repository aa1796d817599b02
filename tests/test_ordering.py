import statistics
from collections import Counter
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from cabledger.operators.ordering import compute_median_bounds, top, with_position
from cabledger.schemas import RATE
from tests.support import create_dataframe, values


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_position(
        session.range(1000).selectExpr("id * 37 % 1000 AS rank"), "rank"
    )
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert values(numbered_df) == [(rank + 1, rank) for rank in range(1000)]


@pytest.mark.parametrize("limit", [0, 201])
def test_top_rejects_out_of_range_limit(spark, limit):
    with pytest.raises(ValueError, match="from 1 to 200"):
        top(spark.range(3), limit, "id", most=200)


def test_medians_are_exact_for_skewed_groups(spark, tiny_slices):
    rng = Random(1)
    costs_by_day = {
        date(2026, 3, day): [
            Decimal(rng.randrange(-300, 300)) / 100 for _ in range(size)
        ]
        for day, size in enumerate([1, 2, 5, 600, 601], start=1)
    }
    counts = [
        (day, *entry)
        for day, costs in costs_by_day.items()
        for entry in Counter(costs).items()
    ]
    histogram_df = create_dataframe(
        spark, {"day": "date", "cost": RATE, "count": "bigint"}, counts
    )
    assert values(compute_median_bounds(histogram_df, ("day",), "cost")) == [
        (day, statistics.median_low(costs), statistics.median_high(costs))
        for day, costs in costs_by_day.items()
    ]
