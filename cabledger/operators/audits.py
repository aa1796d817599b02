"""Data quality audits for the tracker feed and constraint checks for the serving database."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    when,
)

from cabledger.functions.clock import MINUTE, to_micros, micros_between, utc_date
from cabledger.functions.money import cents, from_cents
from cabledger.functions.telemetry import STATUSES, event_order, has_fare, has_status
from cabledger.operators.expenses import VEHICLE_DAY_KEY
from cabledger.operators.profit import daily_profit
from cabledger.operators.trips import TRIP, filter_trip_readings
from cabledger.operators.zones import UNKNOWN

# Serving database column limits: maximum ID length and exclusive bounds on absolute values.
MAX_ID_LENGTH = 10
DEGREES_LIMIT = 1000
MARGIN_LIMIT = 100


def data_quality_scorecard(
    zoned_readings: DataFrame, late_threshold: timedelta = 10 * MINUTE
) -> DataFrame:
    """Count the readings that fail each quality check per day. A reading can fail several."""
    delay = micros_between("event_time", "arrived_at")
    no_position = isnull("lat") | isnull("lon")
    checks = {
        "no_vehicle": isnull("vehicle_id"),
        "bad_status": isnull("status") | ~has_status(*STATUSES),
        "no_position": no_position,
        "outside_zones": ~no_position & (col("zone") == UNKNOWN),
        "fare_without_trip": has_fare() & isnull("trip_id"),
        "late": delay > to_micros(late_threshold),
        "early": delay < 0,
    }
    return zoned_readings.groupBy(utc_date("event_time").alias("event_date")).agg(
        count("*").alias("readings"),
        (count("*") - count_distinct("event_seq")).alias("retried_rows"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )


def find_duplicate_fares(readings: DataFrame) -> DataFrame:
    """Find trips with more than one recorded fare, and the resulting `excess` earnings."""
    first_fare_cents = min_by(cents(), event_order())
    total_cents = F.sum(cents())
    return (
        filter_trip_readings(readings.filter(has_fare()))
        .groupBy(*TRIP)
        .agg(
            count("*").alias("fare_rows"),
            count_distinct("event_seq").alias("messages"),
            from_cents(first_fare_cents).alias("first_fare"),
            from_cents(total_cents).alias("counted_total"),
            from_cents(total_cents - first_fare_cents).alias("excess"),
        )
        .filter("fare_rows > 1")
    )


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, Column], *columns: str
) -> DataFrame:
    """Return one row per violation, with `columns` and the `rule` name, in a single scan.

    A row violates a rule when the rule's condition is true.
    """
    violations = array(*(when(condition, rule) for rule, condition in rules.items()))
    return df.select(*columns, explode(violations).alias("rule")).filter(
        isnotnull("rule")
    )


def find_status_violations(readings: DataFrame) -> DataFrame:
    """Find readings that violate the constraints of the serving database's status table."""
    rules = {
        "vehicle_id_null": isnull("vehicle_id"),
        "vehicle_id_too_long": length("vehicle_id") > MAX_ID_LENGTH,
        "driver_id_too_long": length("driver_id") > MAX_ID_LENGTH,
        "status_unknown": ~has_status(*STATUSES),
        "lat_out_of_range": F.abs("lat") >= DEGREES_LIMIT,
        "lon_out_of_range": F.abs("lon") >= DEGREES_LIMIT,
    }
    violations = find_rule_violations(readings, rules, "event_seq", "vehicle_id")
    return violations.select("event_seq", "rule", "vehicle_id").distinct()


def find_profit_violations(readings: DataFrame, expenses: DataFrame) -> DataFrame:
    """Find vehicle-days that would fail to load into the serving database's profit table."""
    has_vehicle_id = isnotnull("vehicle_id")
    expense_violations = find_rule_violations(
        expenses.groupBy(*VEHICLE_DAY_KEY).count(),
        {
            "vehicle_id_null": ~has_vehicle_id,
            "duplicate_key": has_vehicle_id & (col("count") > 1),
        },
        *VEHICLE_DAY_KEY,
    )
    fare_violations = readings.filter(has_fare() & ~has_vehicle_id).select(
        utc_date("event_time"), "vehicle_id", lit("vehicle_id_null")
    )
    profit_violations = find_rule_violations(
        daily_profit(readings, expenses),
        {
            "vehicle_id_too_long": length("vehicle_id") > MAX_ID_LENGTH,
            "margin_out_of_range": F.abs("profit_margin") >= MARGIN_LIMIT,
        },
        *VEHICLE_DAY_KEY,
    )
    return expense_violations.union(fare_violations).union(profit_violations).distinct()
