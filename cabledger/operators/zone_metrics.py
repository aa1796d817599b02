"""Utilization and earnings by zone and time, from readings with a `zone` column.

These are plain aggregations. Spark partially aggregates before the shuffle and partitions exact
distinct counts by the counted value, so a hot zone or hour never lands in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from cabledger.functions.clock import (
    HOUR,
    hour_of_day,
    period_index,
    period_start,
    utc_date,
)
from cabledger.functions.lookup import values_to_df
from cabledger.functions.money import cents, sum_cents, sum_fares, ratio
from cabledger.functions.telemetry import (
    ENROUTE,
    ON_TRIP,
    STATUSES,
    has_status,
    explode_for_counts,
)
from cabledger.schemas import ZONE_WINDOWS


def status_count_conditions() -> dict[str, Column]:
    """Map each of the three status count columns to its filter condition."""
    return {f"{status}_events": has_status(status) for status in STATUSES}


def idle_ratio() -> Column:
    """Return the idle share of a window's readings with a known status, or 0 if there are none."""
    denominator = expr("greatest(on_trip_events + idle_events + enroute_events, 1)")
    return ratio(col("idle_events"), denominator)


def zone_windows(zoned_readings: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Compute exact metrics per tumbling window and zone, including late and duplicate readings.

    A vehicle is active if it has at least one reading in that window and zone.
    """
    return _aggregate_by_window(zoned_readings, window).select(*ZONE_WINDOWS)


def merged_zone_windows(
    landed: DataFrame, live: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Compute `zone_windows` over lake and in-flight readings, adding an `origin` column.

    The inputs are unioned before aggregation because distinct counts are not additive.
    """
    df = landed.unionByName(
        live.withColumn("is_live", lit(True)), allowMissingColumns=True
    )
    windows = _aggregate_by_window(
        df, window, landed=isnull("is_live"), live=col("is_live")
    )
    origin = expr(
        "CASE WHEN live = 0 THEN 'lake' WHEN landed = 0 THEN 'live' ELSE 'both' END"
    )
    return windows.select(*ZONE_WINDOWS, origin.alias("origin"))


def _aggregate_by_window(
    zoned_readings: DataFrame, window: timedelta, **extra_conditions: Column
) -> DataFrame:
    """Aggregate metrics by window and zone, adding a reading count for each extra condition."""
    conditions = {**status_count_conditions(), **extra_conditions}
    window_number = col("window_number")
    counts = (
        count_if(cond & ~col("is_fare")).alias(name)
        for name, cond in conditions.items()
    )
    return (
        explode_for_counts(zoned_readings, "vehicle_id")
        .withColumn("window_number", period_index("event_time", window))
        .groupBy(window_number, "zone", "is_fare", "counted")
        .agg(_fare_cents(), *counts)
        .groupBy(window_number, "zone")
        .agg(
            _distinct_vehicles().alias("active_vehicles"),
            _distinct_trips().alias("trips_completed"),
            sum_cents("cents").alias("earnings"),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .withColumns(
            {
                "window_start": period_start(window_number, window),
                "window_end": period_start(window_number + 1, window),
                "idle_ratio": idle_ratio(),
            }
        )
    )


def aggregate_by_hour_of_day(zoned_readings: DataFrame) -> DataFrame:
    """Aggregate metrics by zone and hour of day, ranking each zone's hours by earnings."""
    busy_count = count_if(has_status(ENROUTE, ON_TRIP))
    known_count = count_if(has_status(*STATUSES))
    rank_window = Window.partitionBy("zone").orderBy(desc("earnings"), "hour_of_day")
    return (
        zoned_readings.groupBy("zone", hour_of_day("event_time").alias("hour_of_day"))
        .agg(
            count("*").alias("readings"),
            count_distinct(utc_date("event_time")).alias("active_days"),
            ratio(busy_count, known_count).alias("utilization"),
            count("fare").alias("fares"),
            sum_fares().alias("earnings"),
        )
        .withColumn("hour_rank", row_number().over(rank_window))
    )


def earnings_rollup(zoned_readings: DataFrame) -> DataFrame:
    """Aggregate vehicles, trips and earnings by day and zone, by day, by zone and overall.

    Distinct counts are exact at every level. The grand total row is present even for empty input.
    """
    dimensions = ["event_date", "zone"]
    distinct_keys = ["is_fare", "counted"]
    # Grouping sets replicate their input, so pre-aggregate the readings first.
    partial_totals = (
        explode_for_counts(zoned_readings, "vehicle_id")
        .withColumn("event_date", utc_date("event_time"))
        .groupBy(*dimensions, *distinct_keys)
        .agg(_fare_cents())
        .groupingSets(
            [
                [*keys, *distinct_keys]
                for keys in (dimensions, ["event_date"], ["zone"], [])
            ],
            *dimensions,
            *distinct_keys,
        )
        .agg(F.sum("cents").alias("cents"))
    )
    zero_total = values_to_df(zoned_readings.sparkSession, "cents", [0], "bigint")
    level = (
        when(isnotnull("event_date") & isnotnull("zone"), "day_zone")
        .when(isnotnull("event_date"), "day")
        .when(isnotnull("zone"), "zone")
        .otherwise("total")
    )
    return (
        partial_totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            _distinct_vehicles().alias("vehicles"),
            _distinct_trips().alias("trips"),
            sum_cents("cents").alias("earnings"),
        )
        .select(level.alias("level"), "*")
    )


def _fare_cents() -> Column:
    """Sum fares in cents over `explode_for_counts` output without double counting."""
    return F.sum(when(col("is_fare"), cents())).alias("cents")


def _distinct_vehicles() -> Column:
    """Count distinct vehicles, assuming one row per `counted` value."""
    return expr("count_if(NOT is_fare AND counted IS NOT NULL)")


def _distinct_trips() -> Column:
    """Count distinct trips, assuming one row per `counted` value."""
    return expr("count_if(is_fare AND counted IS NOT NULL)")
