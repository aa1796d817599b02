"""Parse the garages' daily expense files into typed rows."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, min_by, regexp_extract, struct

from cabledger.functions.money import amount_or_zero
from cabledger.functions.text import DATE_PATTERN, parse_amount

DAILY_FILE_PATTERN = rf"expenses_({DATE_PATTERN})\.csv"
AMOUNT_COLUMNS = ("fuel_cost", "maintenance_cost", "distance_covered")
VEHICLE_DAY_KEY = ["report_date", "vehicle_id"]


def filter_daily_files(rows: DataFrame) -> DataFrame:
    """Keep what has a `file_name` like expenses_2026-03-01.csv, and add that `report_date`.

    Half-written files, copies and names with an impossible date are left out.
    """
    report_date = regexp_extract("file_name", rf"^{DAILY_FILE_PATTERN}\z", 1).try_cast(
        "date"
    )
    return rows.withColumn("report_date", report_date).filter(isnotnull("report_date"))


def of_days(rows: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return the rows whose `report_date` is in `days`."""
    return rows.filter(col("report_date").isin(list(days)))


def normalize(raw_rows: DataFrame) -> DataFrame:
    """Parse rows from daily files into typed columns. Non-numeric amounts become null.

    Only "true" (case-insensitive) sets the service flag; "1" and "yes" do not.
    """
    typed_columns = {name: parse_amount(col(name)) for name in AMOUNT_COLUMNS}
    typed_columns["service_flag"] = col("service_flag").rlike(r"^(?i)true\z")
    return filter_daily_files(raw_rows).withColumns(typed_columns).drop("file_name")


def deduplicate_vehicle_days(expenses: DataFrame) -> DataFrame:
    """Deduplicate typed expenses by vehicle and day, keeping the first row in file order."""
    return (
        expenses.filter(isnotnull("vehicle_id"))
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(min_by(struct(*AMOUNT_COLUMNS, "service_flag"), "row_seq").alias("first"))
        .select(*VEHICLE_DAY_KEY, "first.*")
    )


def daily_costs(expenses: DataFrame) -> DataFrame:
    """Compute `cost` per billed vehicle-day as fuel plus maintenance, treating nulls as 0."""
    cost = amount_or_zero("fuel_cost") + amount_or_zero("maintenance_cost")
    return deduplicate_vehicle_days(expenses).select(
        *VEHICLE_DAY_KEY, cost.alias("cost")
    )
