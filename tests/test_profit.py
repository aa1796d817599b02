from datetime import date
from decimal import Decimal

import pytest

from cabledger.operators.alerts import loss_alerts
from cabledger.operators.losses import find_days_missing_expenses
from cabledger.operators.profit import daily_profit_with_zone, vehicle_day_earnings
from cabledger.operators.reports import format_report_rows
from cabledger.schemas import ALERTS, PROFIT
from tests.support import (
    at,
    expenses,
    fare,
    create_dataframe,
    reading,
    readings,
    values,
)

DAY = date(2026, 3, 3)


@pytest.fixture(scope="module")
def profit(spark, zones):
    readings_df = readings(
        spark,
        fare("08:00", 1000, "T1", vehicle_id="ordinary"),
        fare("23:59:59", 500, "T2", vehicle_id="ordinary", lon=1.5),
        fare("08:00", 200, vehicle_id="unbilled", lat=None),
        reading("08:00", vehicle_id="only idle"),
        fare("08:00", 500, None, vehicle_id="even"),
        *[fare("08:00", 300, vehicle_id="resent")] * 2,
        fare("08:00", 150, vehicle_id="repaired"),
        fare("08:00", 999, vehicle_id=None),
    )
    expenses_df = expenses(
        spark,
        (DAY, "ordinary", 400, 100),
        (DAY, "parked", 300, Decimal("49.50")),
        (DAY, "even", 450, 50),
        (DAY, "resent", 100, None),
        (DAY, "resent", 7777, 7777),
        (DAY, "repaired", 3000, 15_000),
        (DAY, None, 1, 1),
    )
    return daily_profit_with_zone(zones.label(readings_df), expenses_df)


def test_daily_profit_matches_manual_calculation(profit):
    columns = (
        "vehicle_id",
        "trips",
        "profit",
        "profit_margin",
        "is_unprofitable",
        "main_zone",
    )
    assert values(profit, *columns) == [
        ("even", 0, 0, 0, False, "West"),
        ("ordinary", 2, 1000, Decimal("0.6667"), False, "East"),
        ("parked", 0, Decimal("-349.50"), None, True, None),
        ("repaired", 1, -17_850, -119, True, "West"),
        ("resent", 1, 500, Decimal("0.8333"), False, "West"),
        ("unbilled", 1, 200, 1, False, "Unknown"),
    ]


def test_loss_alert_is_not_duplicated_even_if_resolved(spark, profit):
    resolved_alert = {
        "alert_type": "UNPROFITABLE",
        "sim_time": at("00:00"),
        "resolved": True,
    }
    existing_alerts = [
        {**resolved_alert, "vehicle_id": "repaired"},
        {**resolved_alert, "vehicle_id": "Parked"},
    ]
    assert values(
        loss_alerts(profit, create_dataframe(spark, ALERTS, existing_alerts)),
        "vehicle_id",
        "message",
    ) == [("parked", "Lost 350 LKR on 2026-03-03 (0 trips)")]


def test_missing_expenses_are_estimated_from_prior_working_days(spark):
    days = ("2026-02-02", "2026-02-27", "2026-03-02", "2026-03-03")
    earnings_df = vehicle_day_earnings(
        readings(spark, *(fare(day, 100) for day in days))
    )
    expenses_df = expenses(
        spark,
        (date(2026, 2, 2), "V1", 5000, 0),
        (date(2026, 2, 27), "V1", 90, 20),
        (date(2026, 3, 1), "V1", 0, 0),
        (date(2026, 3, 2), "V1", Decimal("130.01"), None),
    )
    assert values(find_days_missing_expenses(earnings_df, expenses_df)) == [
        (DAY, "V1", 1, 100, Decimal("120.01"), Decimal("-20.01"))
    ]


def test_report_rows_are_formatted_for_display(spark):
    profits_and_margins = [
        ("1234.5", "0.6665"),
        ("-1234567", "-119"),
        ("0", "-0.0004"),
        ("5", None),
    ]
    rows = (
        {
            "trips": n,
            "profit": Decimal(profit),
            "profit_margin": margin and Decimal(margin),
        }
        for n, (profit, margin) in enumerate(profits_and_margins)
    )
    formatted_df = format_report_rows(create_dataframe(spark, PROFIT, rows))
    assert values(formatted_df, "trips", "profit_text", "margin_text") == [
        (0, "1,234.50", "66.7%"),
        (1, "-1,234,567.00", "-11900.0%"),
        (2, "0.00", "-0.0%"),
        (3, "5.00", "-"),
    ]
