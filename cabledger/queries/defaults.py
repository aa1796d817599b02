"""Default dates and timestamps for query parameters."""

from datetime import date, datetime, timezone

from cabledger.functions.clock import date_range


def _utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


NOW = _utc(2026, 3, 17, 0, 30)

REPORT_DAY = date(2026, 2, 15)
JOB_DAY = date(2026, 3, 3)
LAKE_DAY = date(2026, 3, 5)
SECOND_LOAD_FROM = _utc(2026, 3, 6)

EXPECTED_DAYS = date_range(date(2026, 2, 1), date(2026, 3, 5))
DAYS_TO_RECONCILE = date_range(date(2026, 3, 1), date(2026, 3, 16))

FIRST_SNAPSHOT_HOUR = _utc(2026, 3, 1, 1)
LAST_SNAPSHOT_HOUR = _utc(2026, 3, 15)

TARIFF_LEARNED_BEFORE = _utc(2026, 3, 11)
FIRST_RISK_DAY = date(2026, 2, 22)
LAST_RISK_DAY = date(2026, 2, 28)
DEMAND_LEARNED_FROM = _utc(2026, 3, 1)
FORECAST_FROM = _utc(2026, 3, 12)
FORECAST_UNTIL = _utc(2026, 3, 14)

# Number of micro-batches a table is split into for replay. The stream restarts between batches.
DELIVERIES = 2
