"""Queries that read, normalize and validate the daily expense files."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from cabledger.functions.money import total
from cabledger.operators import expense_checks, tracks
from cabledger.operators.expenses import normalize
from cabledger.queries import defaults
from cabledger.schemas import EXPENSES
from cabledger.scratch import create_scratch_folder
from cabledger.sources.landing import LandingFolder, restore_files
from cabledger.sources.snapshot import Snapshot
from cabledger.streaming.batches import StreamConfig, await_queries
from cabledger.streaming.ingest import expense_table, start_expense_ingest


def normalize_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return expense rows with their date, amounts cast to money and the flag cast to boolean."""
    return Snapshot(spark, folder).expenses.select("row_seq", *EXPENSES)


def expense_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the landing folder and read its daily CSV files as typed rows."""
    snapshot = Snapshot(spark, folder)
    landing, _ = restore_files(snapshot["expense_files"], snapshot["expense_rows"])
    return normalize(landing.rows(landing.days())).select(*EXPENSES)


def expense_arrivals(
    spark: SparkSession, folder: str, deliveries: int = defaults.DELIVERIES
) -> DataFrame:
    """Replay file arrivals in order, ingest each file once and aggregate the expenses by day."""
    snapshot = Snapshot(spark, folder)
    archive, file_names = restore_files(
        snapshot["expense_files"], snapshot["expense_rows"]
    )
    landing = LandingFolder(
        spark, create_scratch_folder(spark, "landing"), archive.multiline
    )
    table = expense_table(spark, create_scratch_folder(spark, "expenses"))
    stream_config = StreamConfig(create_scratch_folder(spark, "progress"))

    batch_size = math.ceil(len(file_names) / deliveries) or 1
    for start in range(0, len(file_names), batch_size):
        for file_name in file_names[start : start + batch_size]:
            archive.folder.move(file_name, landing.folder / file_name)
        await_queries(start_expense_ingest(landing, table, stream_config))

    return (
        table.read()
        .groupBy("report_date")
        .agg(
            count("*").alias("data_rows"),
            count_distinct("vehicle_id").alias("vehicles"),
            *(
                total(column).alias(column)
                for column in ("fuel_cost", "maintenance_cost")
            ),
        )
    )


def expense_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each daily file is empty or has an invalid header."""
    snapshot = Snapshot(spark, folder)
    return expense_checks.find_file_problems(
        snapshot["expense_files"], snapshot["expense_rows"]
    )


def expense_row_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate vehicles and negative or non-numeric amounts in the daily files."""
    return expense_checks.row_problems(Snapshot(spark, folder)["expense_rows"])


def expense_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each daily file, with a warning if its row count differs from the fleet size."""
    snapshot = Snapshot(spark, folder)
    fleet_size = snapshot["stored_status"].count()
    return expense_checks.validate_daily_files(
        snapshot["expense_files"], snapshot["expense_rows"], fleet_size
    )


def distance_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the kilometres reported by garages with those recorded by trackers."""
    snapshot = Snapshot(spark, folder)
    return tracks.distance_reconciliation(snapshot.readings, snapshot.expenses)
