"""Operational views for fleet operators, backed only by the serving store."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from cabledger.functions.clock import utc_now
from cabledger.operators import alerts, health, reports, zone_views
from cabledger.operators.status import fleet_snapshot, vehicle_list
from cabledger.sources.store import Store


@dataclass(frozen=True)
class Views:
    """Serving queries that never read the lake. Daily and recent-hour views prune date partitions.

    The two thresholds set how many seconds without a heartbeat make a component stale.
    """

    store: Store
    stream_stale_seconds: int = health.STREAM_STALE_SECONDS
    batch_stale_seconds: int = health.BATCH_STALE_SECONDS

    def health(self, now: datetime | None = None) -> DataFrame:
        """Return the overall system health status."""
        return health.overall_health(*self._health_inputs(now))

    def components(self, now: datetime | None = None) -> DataFrame:
        """Return each component's latest heartbeat and whether it is stale."""
        return health.component_health(*self._health_inputs(now))

    def overview(self) -> DataFrame:
        """Return current fleet utilization and earnings for the latest hour."""
        return zone_views.overview(
            fleet_snapshot(self.store.status.read()), self._newest_days(2)
        )

    def zones(self) -> DataFrame:
        """Return each zone's latest hourly window, excluding inactive zones."""
        return zone_views.latest_windows(self._newest_days(2)).orderBy("zone")

    def zone_windows(self, limit: int = 24, zone: str | None = None) -> DataFrame:
        """Return the latest hourly rows, optionally filtered by zone."""
        # Every date partition has at least one row, but not necessarily one for every zone.
        metrics = (
            self._newest_days(limit) if zone is None else self.store.zone_metrics.read()
        )
        return zone_views.recent_windows(metrics, limit, zone)

    def earnings_chart(self, limit: int = 96) -> DataFrame:
        """Return recent earnings, pivoted to one row per hour and one column per zone."""
        return zone_views.pivot_earnings(self._newest_days(limit), limit)

    def vehicles(self, status: str | None = None) -> DataFrame:
        """Return each vehicle's last known state, optionally filtered by status."""
        return vehicle_list(self.store.status.read(), status)

    def alerts(self, limit: int = 50, open_only: bool = True) -> DataFrame:
        """Return the most recently inserted alerts."""
        return alerts.get_latest_alerts(self.store.alerts.read(), limit, open_only)

    def days(self) -> DataFrame:
        """Return fleet totals for each reconciled day."""
        return reports.reconciled_days(self.store.profit.read())

    def profit(self, day: date) -> DataFrame:
        """Return a day's profit per vehicle, least profitable first, with fleet totals."""
        return reports.day_report(self.store.profit.read(report_date=[day]), day)

    def losses(self, day: date) -> DataFrame:
        """Return a day's unprofitable vehicles, largest loss first."""
        return reports.unprofitable_vehicles(
            self.store.profit.read(report_date=[day]), day
        )

    def _newest_days(self, num_days: int) -> DataFrame:
        metrics = self.store.zone_metrics
        return metrics.read(
            window_date=metrics.partition_values("window_date")[-num_days:]
        )

    def _health_inputs(
        self, now: datetime | None
    ) -> tuple[DataFrame, datetime, int, int]:
        heartbeats = self.store.heartbeats.read()
        return (
            heartbeats,
            now or utc_now(),
            self.stream_stale_seconds,
            self.batch_stale_seconds,
        )
