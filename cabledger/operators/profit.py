"""Daily profit per vehicle, computed from fares and expenses.

Every step is keyed by date and vehicle, so one plan covers any number of days, and every input is
reduced to one row per key before it is joined.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    some,
    struct,
    when,
    zeroifnull,
)

from cabledger.functions.clock import timestamp_literal, utc_date
from cabledger.functions.money import cents, sum_cents, sum_fares, amount_or_zero, ratio
from cabledger.functions.telemetry import has_fare, explode_for_counts
from cabledger.operators.expenses import VEHICLE_DAY_KEY, deduplicate_vehicle_days
from cabledger.schemas import MONEY, PROFIT, PROFIT_REPORT, RATE


def with_report_date(readings: DataFrame) -> DataFrame:
    """Drop readings with a null vehicle id and add the UTC event date as `report_date`."""
    vehicle_readings = readings.filter(isnotnull("vehicle_id"))
    return vehicle_readings.withColumn("report_date", utc_date("event_time"))


def vehicle_day_earnings(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate readings with a fare into trip counts, earnings and `extra_aggs` per vehicle-day.

    A trip that spans midnight is attributed to its drop-off date.
    """
    return (
        with_report_date(readings.filter(has_fare()))
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            count_distinct("trip_id").alias("trips"),
            sum_fares().alias("earnings"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def zone_activity(zoned_readings: DataFrame) -> DataFrame:
    """Count readings per vehicle, day and zone.

    `is_main` flags the busiest zone of each vehicle-day, with ties broken by ascending zone name.
    """
    rank_window = Window.partitionBy(*VEHICLE_DAY_KEY).orderBy(desc("readings"), "zone")
    return (
        with_report_date(zoned_readings)
        .groupBy(*VEHICLE_DAY_KEY, "zone")
        .agg(count("*").alias("readings"))
        .withColumn("is_main", row_number().over(rank_window) == 1)
    )


def daily_profit(readings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compute the profit of every vehicle-day that has a fare or an expense row."""
    profit = join_expenses(vehicle_day_earnings(readings), expenses)
    return profit.select("report_date", *PROFIT_REPORT)


def daily_profit_with_zone(zoned_readings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Compute `daily_profit` with each vehicle's `main_zone`, null if it has no readings that day.

    The main zone helps to investigate a loss. It is computed in the same scan as the fares.
    """
    is_fare = col("is_fare")
    count_key = col("counted")
    busiest_zone = F.min(when(~is_fare, struct(-col("readings"), count_key)))
    daily_activity = (
        explode_for_counts(with_report_date(zoned_readings), "zone")
        .groupBy(*VEHICLE_DAY_KEY, is_fare, count_key)
        .agg(count("*").alias("readings"), F.sum(cents()).alias("cents"))
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(
            busiest_zone["counted"].alias("main_zone"),
            count(when(is_fare, count_key)).alias("trips"),
            when(some(is_fare), sum_cents(when(is_fare, col("cents")))).alias(
                "earnings"
            ),
        )
    )
    metric_columns = (name for name in PROFIT_REPORT if name != "vehicle_id")
    return join_expenses(daily_activity, expenses).select(
        *VEHICLE_DAY_KEY, "main_zone", *metric_columns
    )


def join_expenses(daily_earnings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Join expenses to vehicle-day `trips` and `earnings`, and compute costs and profit.

    Input `earnings` must be null for a vehicle-day without a fare. A full outer join keeps vehicles
    with costs but no trips, which are the most important losses to detect.
    """
    earnings = col("earnings")
    profit = col("profit")
    amounts = {
        name: amount_or_zero(name)
        for name in ("earnings", "fuel_cost", "maintenance_cost")
    }
    return (
        deduplicate_vehicle_days(expenses)
        .withColumn("is_billed", lit(True))
        .join(daily_earnings, VEHICLE_DAY_KEY, "full")
        .filter("is_billed OR earnings IS NOT NULL")
        .withColumns({**amounts, "trips": zeroifnull("trips")})
        .withColumn("total_cost", expr("fuel_cost + maintenance_cost").cast(MONEY))
        .withColumn("profit", expr("earnings - total_cost").cast(MONEY))
        .withColumns(
            {
                "profit_margin": when(earnings > 0, ratio(profit, earnings, RATE)),
                "is_unprofitable": profit < 0,
            }
        )
    )


def to_profit_table_rows(profit: DataFrame, now: datetime) -> DataFrame:
    """Conform rows to the profit table: add `computed_at` and default `service_flag` to false."""
    timestamped = profit.withColumn("computed_at", timestamp_literal(now))
    return timestamped.fillna({"service_flag": False}).select(*PROFIT)
