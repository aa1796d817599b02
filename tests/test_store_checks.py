from datetime import date

from cabledger.operators import store_checks
from cabledger.schemas import ALERTS, PROFIT, VEHICLE_STATUS, ZONE_METRICS
from tests.support import NOW, at, create_dataframe, values


def test_reports_key_null_domain_length_and_range_violations(spark):
    status_rows = [
        {"vehicle_id": "V1", "status": "parked", "lat": 999.9},
        {"vehicle_id": "V1", "status": None, "lon": -1000.0},
        {"vehicle_id": "é" * 10, "zone": "z" * 21},
        {"vehicle_id": None},
    ]
    timestamps = {"last_event_ts": NOW, "updated_at": NOW}
    alert_row = (7, "NO_DATA", "warning", None, None, None, None, NOW, False)
    metrics_row = (at("08:00"), at("09:00"), "West", 0, 0, 0, 0, 0, 0, 0, NOW)
    tables = {
        "status": create_dataframe(
            spark, VEHICLE_STATUS, ({**row, **timestamps} for row in status_rows)
        ),
        "alerts": create_dataframe(spark, ALERTS, [alert_row]),
        "zone_metrics": create_dataframe(
            spark, ZONE_METRICS, [metrics_row, metrics_row]
        ),
    }
    assert values(store_checks.find_constraint_violations(tables)) == [
        ("alerts", "7", "message_null"),
        ("alerts", "7", "severity_unknown"),
        ("status", "", "vehicle_id_null"),
        ("status", "V1", "duplicate_key"),
        ("status", "V1", "lon_out_of_range"),
        ("status", "V1", "status_unknown"),
        ("status", "é" * 10, "zone_too_long"),
        ("zone_metrics", "2026-03-03 08:00:00 / West", "duplicate_key"),
    ]


def test_alert_log_is_reconciled_with_status_and_profit(spark):
    idle_period = {"idle_since": at("08:00"), "last_event_ts": at("09:00")}
    statuses = {"alerted": "idle", "overlooked": "idle", "moving": "enroute"}
    status_rows = [
        {"vehicle_id": vehicle_id, "status": status, **idle_period}
        for vehicle_id, status in statuses.items()
    ]
    loss_flags = {"alerted": True, "overlooked": True, "moving": False}
    profit_rows = [
        {
            "report_date": date(2026, 3, 3),
            "vehicle_id": vehicle_id,
            "is_unprofitable": is_loss,
        }
        for vehicle_id, is_loss in loss_flags.items()
    ]
    alert_rows = [
        {
            "alert_type": alert_type,
            "vehicle_id": vehicle_id,
            "sim_time": at("00:00"),
            "resolved": False,
        }
        for alert_type in ("LONG_IDLE", "UNPROFITABLE")
        for vehicle_id in ("alerted", "moving", "moving", "sold")
    ]

    findings_df = store_checks.audit_alert_log(
        create_dataframe(spark, ALERTS, alert_rows),
        create_dataframe(spark, VEHICLE_STATUS, status_rows),
        create_dataframe(spark, PROFIT, profit_rows),
    )

    assert values(findings_df, "vehicle_id", "rule", "alerts") == [
        ("moving", "idle_alert_not_resolved", 2),
        ("moving", "idle_alert_repeated", 2),
        ("moving", "loss_alert_repeated", 2),
        ("moving", "loss_alert_without_loss", 2),
        ("overlooked", "idle_alert_missing", 0),
        ("overlooked", "loss_alert_missing", 0),
        ("sold", "idle_alert_unknown_vehicle", 1),
        ("sold", "loss_alert_without_loss", 1),
    ]


def test_reports_counts_that_overflow_int32(spark):
    def create_metrics_row(zone: str, n: int) -> tuple:
        return at("08:00"), at("09:00"), zone, n, n, n, n, 0, n, 0, NOW

    def create_profit_row(vehicle_id: str, trips: int) -> tuple:
        return (
            date(2026, 3, 3),
            vehicle_id,
            trips,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            False,
            False,
            NOW,
        )

    counts = {"top": 2**31 - 1, "bottom": -(2**31), "over": 2**31, "under": -(2**63)}
    tables = {
        "zone_metrics": create_dataframe(
            spark, ZONE_METRICS, map(create_metrics_row, counts, counts.values())
        ),
        "profit": create_dataframe(
            spark, PROFIT, map(create_profit_row, counts, counts.values())
        ),
    }
    violations = values(
        store_checks.find_constraint_violations(tables), "rule", "row_key"
    )
    columns = "active_vehicles enroute_events idle_events on_trip_events trips_completed trips"
    assert [(rule, key.split(" / ")[1]) for rule, key in violations] == [
        (f"{column}_out_of_range", label)
        for column in columns.split()
        for label in ("over", "under")
    ]
