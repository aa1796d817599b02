"""Batch layer that builds profit rows, alerts and reports from the lake and expense files.

All requested days share one set of Spark jobs rather than one set per day. Every step upserts by
key or skips existing data, so a run interrupted at any point can be recovered by rerunning it.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnull, when, zeroifnull

from cabledger.functions.clock import (
    DAY,
    HOUR,
    to_utc,
    timestamp_literal,
    utc_date,
    utc_now,
)
from cabledger.functions.money import is_oversized, format_oversized_warning
from cabledger.operators.alerts import UNPROFITABLE, loss_alerts
from cabledger.operators.expense_checks import validate_daily_files
from cabledger.operators.expenses import VEHICLE_DAY_KEY, normalize, of_days
from cabledger.operators.profit import (
    to_profit_table_rows,
    daily_profit,
    daily_profit_with_zone,
)
from cabledger.operators.reports import check_daily_results
from cabledger.operators.zone_metrics import zone_windows
from cabledger.parallel import run_concurrently
from cabledger.scratch import materialize
from cabledger.sources.lake import Lake
from cabledger.sources.landing import LandingFolder, daily_file_name
from cabledger.sources.report_files import ReportFolder
from cabledger.sources.store import Store
from cabledger.sources.tables import empty_dataframe

COMPONENT = "batch_job"
FAILED_OUTCOMES = ("rejected", "no_results")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """A single batch run. `now` is captured once so that "yesterday" cannot change mid-run."""

    lake: Lake
    landing: LandingFolder
    store: Store
    reports: ReportFolder
    now: datetime = field(default_factory=utc_now)

    def publish_day(self, day: date) -> None:
        """Compute and publish one day from its expense file, skipping data quality checks."""
        if day not in self.landing.days():
            raise FileNotFoundError(self.landing.folder / daily_file_name(day))
        self._publish([day], normalize(self.landing.rows([day])))

    def reconcile(self, days: Iterable[date] | None = None) -> DataFrame:
        """Validate, publish and verify `days` (default: yesterday), returning each `outcome`.

        A day is "skipped" if its file has not landed and "rejected" if the file fails validation.
        Neither case writes anything or blocks other days. A published day is "reconciled", or
        "no_results" if the profit table has no row for it afterwards.
        """
        days = [to_utc(self.now).date() - DAY] if days is None else sorted(set(days))
        landed_days = sorted(set(days) & set(self.landing.days()))
        # Materialize so that validation and publishing use exactly the same rows.
        raw_expenses, fleet_size = run_concurrently(
            self.lake.spark,
            lambda: materialize(self.landing.rows(landed_days)),
            self.store.status.read().count,
        )
        file_checks = materialize(
            validate_daily_files(
                self.landing.headers(landed_days), raw_expenses, fleet_size
            )
        )

        passed_checks = file_checks.filter("passed").collect()
        for check in passed_checks:
            if fleet_size and check.count_warning:
                _log.warning(
                    "%s has %d expense rows for a fleet of %d",
                    check.report_date,
                    check.data_rows,
                    fleet_size,
                )
        alerts = self._publish(
            sorted(c.report_date for c in passed_checks), normalize(raw_expenses)
        )
        return self._outcomes(days, file_checks, alerts)

    def _publish(self, days: Sequence[date], expenses: DataFrame) -> DataFrame:
        """Write profit, alerts, reports and a heartbeat for ascending `days`; return new alerts."""
        if not days:
            return empty_dataframe(self.lake.spark, {"sim_time": "timestamp"})
        readings = self.lake.read(days)
        profit = materialize(daily_profit_with_zone(readings, of_days(expenses, days)))
        self.store.profit.upsert(to_profit_table_rows(profit, self.now), kept=True)

        # Base alerts and reports on the table, which retains rows that this run did not recompute.
        published = self.store.profit.read(report_date=days)
        profit_with_zone = published.join(
            profit.select(*VEHICLE_DAY_KEY, "main_zone"), VEHICLE_DAY_KEY, "left"
        )
        alerts, last_day_totals, oversized_count, _ = run_concurrently(
            self.lake.spark,
            lambda: self._alert(profit_with_zone, days),
            check_daily_results(
                self.store.profit.read(report_date=days[-1:]), days[-1:]
            ).first,
            # Parquet statistics let Spark skip the scan unless there are oversized values.
            readings.filter(is_oversized()).count,
            lambda: write_reports(published, days, self.reports),
        )
        self._beat(last_day_totals, oversized_count)
        return alerts

    def _alert(self, profit_with_zone: DataFrame, days: Sequence[date]) -> DataFrame:
        existing_alerts = self.store.alerts_around(UNPROFITABLE, days)
        alerts = materialize(loss_alerts(profit_with_zone, existing_alerts))
        self.store.append_alerts(alerts, self.now)
        return alerts

    def _beat(self, totals: Row, oversized_count: int) -> None:
        day = totals.report_date
        details = f"{day}: fleet profit {totals.fleet_profit}, {totals.unprofitable} unprofitable"
        if oversized_count:
            details += f"; {format_oversized_warning(oversized_count)}"
        _log.log(
            logging.WARNING if oversized_count else logging.INFO,
            "published up to %s",
            details,
        )
        self.store.beat(COMPONENT, self.now, day.toordinal(), totals.vehicles, details)

    def _outcomes(
        self, days: Sequence[date], file_checks: DataFrame, alerts: DataFrame
    ) -> DataFrame:
        files = file_checks.selectExpr(
            "report_date", "passed AS file_passed", "message AS reason"
        )
        alert_counts = alerts.groupBy(utc_date("sim_time").alias("report_date")).count()
        outcome = (
            when(isnull("file_passed"), "skipped")
            .when(~col("file_passed"), "rejected")
            .when(col("passed"), "reconciled")
            .otherwise("no_results")
        )
        return (
            check_daily_results(self.store.profit.read(report_date=days), days)
            .join(files, "report_date", "left")
            .join(alert_counts, "report_date", "left")
            .select(
                "report_date",
                outcome.alias("outcome"),
                "reason",
                "vehicles",
                "fleet_profit",
                "unprofitable",
                zeroifnull("count").alias("new_alerts"),
            )
        )


def write_reports(
    profit: DataFrame, days: Sequence[date], reports: ReportFolder
) -> None:
    """Write reports for `days` and any other dates in `profit`; log loss report paths for `days`."""
    reports.write(profit, days)
    for day in days:
        _log.info("the loss-makers of %s are in %s", day, reports.path("losses", day))


def backfill(
    readings: DataFrame,
    expenses: DataFrame,
    days: Sequence[date],
    store: Store,
    now: datetime,
) -> None:
    """Recompute and upsert profit for past days without raising alerts or rewriting reports."""
    store.profit.upsert(
        to_profit_table_rows(of_days(daily_profit(readings, expenses), days), now)
    )


def restate_zone_metrics(
    zoned_readings: DataFrame, store: Store, now: datetime, window: timedelta = HOUR
) -> None:
    """Replace the streaming layer's estimates with exact metrics that include late readings."""
    exact_metrics = zone_windows(zoned_readings, window)
    store.zone_metrics.upsert(
        exact_metrics.withColumn("updated_at", timestamp_literal(now))
    )
