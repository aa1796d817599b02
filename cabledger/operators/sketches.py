"""Approximate distinct counts and quantiles from bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from cabledger.functions.clock import hour_of_day, hour_start, seconds_between, utc_date
from cabledger.functions.money import cents, from_cents
from cabledger.functions.telemetry import has_fare, paid_trip

REACH_SUMMARIES = {
    "event_date": "date",
    "zone": "string",
    "readings": "bigint",
    "vehicles": "binary",
    "drivers": "binary",
}

# An HLL sketch with 2**bits registers has a relative error of about 1.04 / sqrt(2**bits), and is
# nearly exact at low cardinality.
_HOURLY_BITS = 12
_REACH_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def distinct_sketch(ids: Column, bits: int) -> Column:
    """Aggregate the non-null ids into a mergeable HyperLogLog (HLL) sketch."""
    # Hash the ids because the sketch ignores empty strings, which count as ids here.
    return hll_sketch_agg(when(ids.isNotNull(), xxhash64(ids)), bits)


def estimated_distinct(ids: Column) -> Column:
    """Aggregate ids into an approximate distinct count. Unlike an exact count, works on streams."""
    return hll_sketch_estimate(distinct_sketch(ids, _HOURLY_BITS))


def approximate_zone_counts(zoned_readings: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and completed trips per hour and zone, as the live layer does."""
    return zoned_readings.groupBy(
        hour_start("event_time").alias("window_start"), "zone"
    ).agg(
        estimated_distinct(col("vehicle_id")).alias("active_vehicles"),
        estimated_distinct(paid_trip()).alias("trips_completed"),
    )


def build_reach_sketches(zoned_readings: DataFrame) -> DataFrame:
    """Build HLL sketches of the vehicles and drivers per day and zone, about 16 KB each."""
    return zoned_readings.groupBy(
        utc_date("event_time").alias("event_date"), "zone"
    ).agg(
        count("*").alias("readings"),
        distinct_sketch(col("vehicle_id"), _REACH_BITS).alias("vehicles"),
        distinct_sketch(col("driver_id"), _REACH_BITS).alias("drivers"),
    )


def weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate trailing 7-day distinct vehicles and drivers per zone."""
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("event_date", "age").alias("event_date"), "zone")
        .agg(
            F.sum(when(col("age") == 0, col("readings"))).alias("readings"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("vehicles_7d"),
            hll_sketch_estimate(hll_union_agg("drivers")).alias("drivers_7d"),
        )
        .filter(isnotnull("readings"))
    )


def fare_quantiles(zoned_readings: DataFrame) -> DataFrame:
    """Estimate fare quantiles per zone and hour of day, deduplicating retried writes."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    hour = hour_of_day("event_time").alias("hour_of_day")
    quantiles = _quantiles(col("cents"), probabilities)
    return (
        zoned_readings.filter(has_fare())
        .select("event_seq", "zone", hour, cents().alias("cents"))
        .distinct()
        .groupBy("zone", "hour_of_day")
        .agg(
            count("*").alias("fares"),
            *(from_cents(quantile).alias(name) for name, quantile in quantiles.items()),
        )
    )


def arrival_delay_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate daily arrival delay quantiles in seconds, for tuning the live layer's watermark."""
    delay = seconds_between("event_time", "arrived_at")
    quantiles = _quantiles(delay, {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p999": 0.999})
    return readings.groupBy(utc_date("arrived_at").alias("arrival_date")).agg(
        count("*").alias("readings"),
        *(quantile.alias(name) for name, quantile in quantiles.items()),
        F.max(delay).alias("max_delay"),
    )


def _quantiles(value: Column, probabilities: dict[str, float]) -> dict[str, Column]:
    """Return approximate quantile aggregates by name, all computed from a single sketch."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return {name: quantiles[index] for index, name in enumerate(probabilities)}
