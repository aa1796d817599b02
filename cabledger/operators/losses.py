"""Loss analysis by vehicle, period, zone and cause.

Per-vehicle windows over profit rows are safe at any fleet size: each has one row per calendar day.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from cabledger.functions.clock import utc_date
from cabledger.functions.money import cents, sum_cents, ratio, total
from cabledger.operators.expenses import VEHICLE_DAY_KEY, daily_costs
from cabledger.operators.joins import join_aggregates
from cabledger.operators.ordering import compute_median_bounds
from cabledger.operators.profit import join_expenses, vehicle_day_earnings
from cabledger.schemas import MONEY, RATE
from cabledger.scratch import materialize

NO_ZONE = "(none)"


def becoming_unprofitable(profit: DataFrame) -> DataFrame:
    """Find vehicle-days with a net loss over the trailing 7 days but not over the 7 days before."""
    window = Window.partitionBy("vehicle_id").orderBy(unix_date("report_date"))
    current_week = window.rangeBetween(-6, 0)
    prior_week = window.rangeBetween(-13, -7)
    return profit.select(
        *VEHICLE_DAY_KEY,
        F.sum("profit").over(current_week).cast(MONEY).alias("profit_7d"),
        F.sum("profit").over(prior_week).cast(MONEY).alias("profit_prior_7d"),
        count("*").over(current_week).alias("days_7d"),
        count_if("is_unprofitable").over(current_week).alias("loss_days_7d"),
    ).filter("profit_7d < 0 AND profit_prior_7d >= 0")


def loss_streaks(profit: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least `min_days` consecutive unprofitable days.

    A streak is `ongoing` if it includes the vehicle's latest report date.
    """
    vehicle_window = Window.partitionBy("vehicle_id")
    running_loss_count = count_if("is_unprofitable").over(
        vehicle_window.orderBy("report_date")
    )
    return (
        profit.withColumns(
            {
                # Gaps and islands: day number minus loss count is constant only within a streak.
                "streak": unix_date("report_date") - running_loss_count,
                "newest_date": F.max("report_date").over(vehicle_window),
            }
        )
        .filter("is_unprofitable")
        .groupBy("vehicle_id", "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count("*").alias("loss_days"),
            total("profit").alias("profit"),
            F.sum("trips").alias("trips"),
            bool_or(expr("report_date = newest_date")).alias("ongoing"),
        )
        .filter(col("loss_days") >= min_days)
        .drop("streak")
    )


def zone_profitability(profit_with_zone: DataFrame) -> DataFrame:
    """Aggregate daily profit by main operating zone, with each zone's least profitable vehicle."""
    return (
        profit_with_zone.fillna({"main_zone": NO_ZONE})
        .groupBy("report_date", "main_zone")
        .agg(
            count("*").alias("vehicles"),
            count_if("is_unprofitable").alias("unprofitable"),
            count_if(expr("is_unprofitable AND service_flag")).alias("serviced_losses"),
            F.sum("trips").alias("trips"),
            *(
                total(amount).alias(amount)
                for amount in ("earnings", "total_cost", "profit")
            ),
            min_by("vehicle_id", struct("profit", "vehicle_id")).alias(
                "worst_vehicle_id"
            ),
        )
    )


def losses_by_cause(profit: DataFrame, long_idle_periods: DataFrame) -> DataFrame:
    """Compute the share of unprofitable vehicle-days by long idle period count and service flag."""
    idle_counts = long_idle_periods.groupBy(
        utc_date("alert_time").alias("report_date"), "vehicle_id"
    ).count()
    vehicle_days = count("*")
    loss_days = count_if("is_unprofitable")
    return (
        profit.join(idle_counts, VEHICLE_DAY_KEY, "left")
        .groupBy(
            zeroifnull("count").alias("idle_spells"),
            coalesce("service_flag", lit(False)).alias("serviced"),
        )
        .agg(
            vehicle_days.alias("vehicle_days"),
            loss_days.alias("loss_days"),
            ratio(loss_days, vehicle_days).alias("loss_share"),
            total("profit").alias("profit"),
        )
    )


def late_fare_restatement(readings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Restate profit for vehicle-days with fares that arrived after the midnight UTC close."""
    late_cents = when(utc_date("arrived_at") > col("report_date"), cents())
    earnings = vehicle_day_earnings(
        readings, late_fares=count(late_cents), late_earnings=sum_cents(late_cents)
    )
    restated = join_expenses(earnings, expenses).filter("late_fares > 0")
    profit_at_close = expr("profit - late_earnings").cast(MONEY)
    return restated.select(
        *VEHICLE_DAY_KEY,
        "late_fares",
        "late_earnings",
        profit_at_close.alias("profit_at_close"),
        "profit",
        ((profit_at_close < 0) != col("is_unprofitable")).alias("verdict_changed"),
    )


def find_days_missing_expenses(
    earnings: DataFrame, expenses: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Find vehicle-days with fares but no expense row, whose reported profit assumes zero cost.

    `usual_cost` is the vehicle's mean cost over lookback days that have both fares and an expense
    row. `likely_profit` is earnings minus that cost. Both are null if there are no such days.
    """
    window = Window.partitionBy("vehicle_id").orderBy(unix_date("report_date"))
    lookback = window.rangeBetween(-lookback_days, -1)
    mean_cost = ratio(F.sum("cost").over(lookback), count("cost").over(lookback), MONEY)
    return (
        earnings.join(daily_costs(expenses), VEHICLE_DAY_KEY, "left")
        .withColumn("usual_cost", mean_cost)
        .filter(isnull("cost"))
        .withColumn("likely_profit", expr("earnings - usual_cost").cast(MONEY))
        .drop("cost")
    )


def fuel_cost_outliers(
    profit: DataFrame, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Find fuel costs per kilometre above `factor` times the fleet's exact median for the day."""
    cost_per_km = ratio(col("fuel_cost"), col("distance_covered"), RATE)
    fuel_costs = profit.filter("distance_covered > 0").select(
        *VEHICLE_DAY_KEY,
        "fuel_cost",
        "distance_covered",
        cost_per_km.alias("cost_per_km"),
    )
    histogram = materialize(fuel_costs.groupBy("report_date", "cost_per_km").count())
    medians = compute_median_bounds(histogram, ("report_date",), "cost_per_km").select(
        "report_date", col("lower_middle").alias("day_median")
    )
    is_outlier = col("cost_per_km") > col("day_median") * factor
    return join_aggregates(fuel_costs, medians, ["report_date"]).filter(is_outlier)
