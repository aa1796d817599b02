"""Reporting views of the profit table for fleet managers."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    when,
    zeroifnull,
)

from cabledger.functions.lookup import values_to_df
from cabledger.functions.money import amount_or_zero, total
from cabledger.functions.text import format_amount, format_percent
from cabledger.operators.ordering import with_position

PROFIT_SORT_ORDER = ("profit", "vehicle_id")


def day_totals(profit: DataFrame) -> DataFrame:
    """Aggregate fleet earnings, cost, profit and unprofitable vehicles for each day with rows."""
    return profit.groupBy("report_date").agg(
        count("*").alias("vehicles"),
        total("earnings").alias("fleet_earnings"),
        total("total_cost").alias("fleet_cost"),
        total("profit").alias("fleet_profit"),
        count_if("is_unprofitable").alias("unprofitable"),
        F.sum("trips").alias("trips"),
    )


def reconciled_days(profit: DataFrame) -> DataFrame:
    """Return the totals of each day that has a report, newest first."""
    return day_totals(profit).drop("trips").orderBy(desc("report_date"))


def check_daily_results(profit: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return summary metrics for each expected day. `passed` is true if it has any profit row."""
    return (
        values_to_df(profit.sparkSession, "report_date", sorted(set(days)), "date")
        .join(day_totals(profit), "report_date", "left")
        .select(
            "report_date",
            zeroifnull("vehicles").alias("vehicles"),
            amount_or_zero("fleet_profit").alias("fleet_profit"),
            zeroifnull("unprofitable").alias("unprofitable"),
            isnotnull("vehicles").alias("passed"),
        )
    )


def day_report(profit: DataFrame, day: date) -> DataFrame:
    """Rank one day's vehicles by ascending profit and add the fleet totals to each row."""
    day_rows = profit.filter(col("report_date") == day)
    totals = day_totals(day_rows).select(
        "report_date",
        "fleet_earnings",
        "fleet_cost",
        "fleet_profit",
        col("unprofitable").alias("unprofitable_count"),
    )
    # One day's totals are a single row, so they are safe to broadcast.
    ranked = with_position(day_rows, *PROFIT_SORT_ORDER).join(
        broadcast(totals), "report_date"
    )
    return ranked.drop("report_date")


def unprofitable_vehicles(profit: DataFrame, day: date) -> DataFrame:
    """Return one day's unprofitable vehicles, ranked by ascending profit."""
    losses = profit.filter((col("report_date") == day) & col("is_unprofitable")).select(
        "vehicle_id",
        "trips",
        "earnings",
        "total_cost",
        "profit",
        "profit_margin",
        "service_flag",
    )
    return with_position(losses, *PROFIT_SORT_ORDER)


def format_report_rows(profit: DataFrame, *extra_columns: str) -> DataFrame:
    """Format profit rows for display in the report, passing `extra_columns` through unchanged."""
    return profit.select(
        "report_date",
        "vehicle_id",
        "trips",
        format_amount("earnings").alias("earnings_text"),
        format_amount("total_cost").alias("cost_text"),
        format_amount("profit").alias("profit_text"),
        format_percent(col("profit_margin")).alias("margin_text"),
        when(col("is_unprofitable"), "loss").otherwise("").alias("row_class"),
        *extra_columns,
    )
