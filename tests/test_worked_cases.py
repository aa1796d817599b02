"""Edge-case tests for queries, using small inputs and hand-calculated expected results."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pytest import approx

from cabledger.operators.expense_checks import HEADER
from cabledger.queries import catalog
from cabledger.schemas import ZONE_METRICS, ZONES
from tests.support import NOW, at, fare, message, reading, values, write_snapshot

DAY, NEXT_DAY = date(2026, 3, 3), date(2026, 3, 4)
EXPENSES_FILENAME = "expenses_2026-03-03.csv"
ZONE_BOUNDING_BOXES = [("West", 1, 0.0, 1.0, 0.0, 1.0), ("east", 2, 0.0, 1.0, 1.0, 2.0)]
# Distance in km spanned by 0.01 degrees of latitude.
STEP_KM = 6371 * math.radians(0.01)


@pytest.fixture
def ask(spark, tmp_path):
    """Provide a function that queries the given readings and tables and returns sorted rows."""

    def run_query(
        name: str, *events: dict, columns: str = "", **tables: list[dict]
    ) -> list[tuple]:
        tables["zones"] = [dict(zip(ZONES, box)) for box in ZONE_BOUNDING_BOXES]
        tables["expense_files"] = [
            {"file_name": EXPENSES_FILENAME, "header_line": HEADER, "landed_at": NOW}
        ]
        snapshot_dir = write_snapshot(
            tmp_path, {"telemetry_readings": events, **tables}
        )
        return values(catalog()[name](spark, snapshot_dir), *columns.split())

    return run_query


def bills(*rows: tuple) -> list[dict]:
    """Build expense rows for `DAY` from (vehicle ID, fuel cost[, distance[, service flag]])."""
    fields = ("vehicle_id", "fuel_cost", "distance_covered", "service_flag")
    return [
        {"row_seq": n, "file_name": EXPENSES_FILENAME, **dict(zip(fields, r))}
        for n, r in enumerate(rows)
    ]


def profit(day: int, amount: int, vehicle_id: str = "V1", **fields) -> dict:
    metrics = {"profit": amount, "is_unprofitable": amount < 0, "trips": 1, **fields}
    return {"report_date": date(2026, 3, day), "vehicle_id": vehicle_id, **metrics}


def test_trip_spans_first_pickup_to_last_fare_and_excludes_position_jumps(ask):
    rows = [
        reading("08:00", "enroute", trip_id="T1"),
        reading("08:05", "on_trip", trip_id="T1"),
        fare("08:10", 90, lat=0.51),
        fare("08:11", 100, lat=0.51, lon=1.5),
        reading("09:00", "on_trip", trip_id="T2"),
        reading("10:00", "enroute", trip_id="T3"),
    ]
    columns = "trip_id outcome requested_at pickup_at dropoff_zone distance_km fare"
    assert ask("trip_summaries", *rows, columns=columns) == [
        ("T1", "completed", at("08:00"), at("08:05"), "east", approx(STEP_KM), 100),
        ("T2", "unpaid", at("09:00"), at("09:00"), None, 0, None),
        ("T3", "cancelled", at("10:00"), None, None, 0, None),
    ]


def test_median_trip_duration_is_interpolated_for_even_count(ask):
    end_times = {"A": "08:01:00", "B": "08:02:00", "C": "08:02:01", "D": "09:00:00"}
    rows = [
        reading("08:00", "on_trip", trip_id=trip) for trip in (*end_times, "unpaid")
    ]
    rows += [fare(time, 10, trip, lon=1.5) for trip, time in end_times.items()]
    assert ask("zone_flows", *rows, rows[-1]) == [("West", "east", 4, 40, 120.5)]


def test_position_jumps_include_instant_moves_but_not_moves_below_speed_limit(ask):
    # Covering STEP_KM takes 26.7 seconds at 150 km/h.
    track = [("08:00:00", 0.5), ("08:00:00", 0.5), ("08:00:00", 0.51)]
    track += [("08:00:27", 0.52), ("08:00:30", 9999.0), ("08:00:53", 0.53)]
    rows = (reading(time, lat=lat, event_seq=n) for n, (time, lat) in enumerate(track))
    actual = ask(
        "position_jumps",
        *rows,
        columns="event_seq previous_seq gap_seconds distance_km",
    )
    assert actual == [(2, 1, 0, approx(STEP_KM)), (5, 3, 26, approx(STEP_KM))]


def test_distance_across_midnight_is_attributed_to_later_day(ask):
    rows = [
        reading("2026-03-02 23:59"),
        reading("00:01", lat=0.51),
        reading("00:02", lat=0.9),
    ]
    expenses = bills(("V1", "0", "2"), ("V2", "0", "5"))
    actual = ask("distance_reconciliation", *rows, expense_rows=expenses)
    assert actual == [
        (DAY, "V1", 2, approx(STEP_KM), approx(2 / STEP_KM)),
        (DAY, "V2", 5, 0, None),
    ]


def test_signal_gap_must_exceed_fifteen_minutes(ask):
    rows = [reading(time, "on_trip") for time in ("08:00", "08:15")]
    rows += [
        reading("08:30:01"),
        reading("10:00"),
        reading("09:44", "enroute", vehicle_id="V2"),
    ]
    assert ask("signal_gaps", *rows, columns="vehicle_id silent_from resumed_at") == [
        ("V1", at("08:15"), at("08:30:01")),
        ("V2", at("09:44"), None),
    ]


def test_gap_of_exactly_one_hour_does_not_end_shift(ask):
    fare_row = fare("2026-03-04 00:30", 70, vehicle_id="V2")
    rows = [reading("23:30"), fare_row, fare_row, reading("2026-03-04 01:30:01")]
    assert ask("driver_shifts", *({**row, "driver_id": "D1"} for row in rows)) == [
        ("D1", at("23:30"), at("2026-03-04 00:30"), 2, 2, 1, 70),
        ("D1", at("2026-03-04 01:30:01"), at("2026-03-04 01:30:01"), 1, 1, 0, 0),
    ]


def test_status_duration_is_capped_at_ten_minutes_and_attributed_to_start_day(ask):
    rows = [reading("23:00"), reading("23:05", "IDLE"), reading("23:54", "enroute")]
    rows += [reading("23:56", "on_trip"), reading("2026-03-04 00:04")]
    assert ask("vehicle_time_utilization", *rows) == [
        (DAY, "V1", 600, 120, 480, Decimal("0.5")),
        (NEXT_DAY, "V1", 0, 0, 0, None),
    ]


def test_hourly_status_includes_boundary_reading_and_forward_fills_indefinitely(ask):
    rows = [
        reading("08:00"),
        reading("08:00:01", "on_trip"),
        reading("08:30", vehicle_id="V2"),
    ]
    by_hour = {row[0]: row[1:] for row in ask("fleet_status_by_hour", *rows)}
    assert len(by_hour) == 14 * 24
    assert by_hour[at("07:00")] == (0, 0, 0, 0, None) and by_hour[at("08:00")] == (
        1,
        0,
        0,
        1,
        0,
    )
    assert (
        by_hour[at("09:00")]
        == by_hour[at("2026-03-15")]
        == (2, 1, 0, 1, Decimal("0.5"))
    )


def test_profit_trend_uses_seven_calendar_days_and_requires_prior_week_data(ask):
    profits = [profit(1, 0), profit(7, -5), profit(8, 4), profit(14, -9)]
    profits += [profit(1, 9, "V2"), profit(15, -1, "V2")]
    assert ask("becoming_unprofitable", stored_profit=profits) == [
        (date(2026, 3, 8), "V1", -1, 0, 2, 1)
    ]


def test_missing_day_ends_loss_streak(ask):
    profits = [profit(day, -day) for day in (1, 2, 4, 5, 6, 8, 9, 10)]
    assert ask("loss_streaks", stored_profit=profits) == [
        ("V1", date(2026, 3, 4), date(2026, 3, 6), 3, -15, 3, False),
        ("V1", date(2026, 3, 8), date(2026, 3, 10), 3, -27, 3, True),
    ]


def test_vehicles_without_readings_get_placeholder_zone_and_ties_use_lowest_id(ask):
    expenses = bills(("V1", "30"), ("a", "8"), ("B", "8", None, "TRUE"))
    assert ask(
        "zone_profitability", fare("08:00", 50, lon=9.0), expense_rows=expenses
    ) == [
        (DAY, "(none)", 2, 2, 1, 0, 0, 16, -16, "B"),
        (DAY, "Unknown", 1, 0, 0, 1, 50, 30, 20, "V1"),
    ]


def test_idle_period_is_attributed_to_day_it_reaches_one_hour(ask):
    rows = [
        reading("2026-03-02 23:30"),
        reading("00:30"),
        fare("08:00", 9, vehicle_id="V2"),
    ]
    expenses = bills(
        ("V1", "5"), ("V2", "5"), ("V3", "5"), ("V4", "5"), ("V5", "7", None, "true")
    )
    assert ask("losses_by_idle_and_service", *rows, expense_rows=expenses) == [
        (0, False, 3, 2, Decimal("0.6667"), -6),
        (0, True, 1, 1, 1, -7),
        (1, False, 1, 1, 1, -5),
    ]


def test_fare_arriving_at_midnight_is_late_and_zero_profit_is_not_a_loss(ask):
    on_time = fare("08:00", 60, arrived_at=at("23:59:59"))
    late = fare("23:59", 20, arrived_at=at("2026-03-04"))
    actual = ask(
        "late_fare_restatement", on_time, late, late, expense_rows=bills(("V1", "100"))
    )
    assert actual == [(DAY, "V1", 2, 40, -40, 0, True)]


def test_fuel_cost_outlier_must_exceed_150_percent_of_lower_median(ask):
    costs_and_distances = [(10, 10), (20, 10), (30, 10), (31, 10), (99, 0), (99, None)]
    profits = [
        profit(3, 0, f"V{n}", fuel_cost=fuel_cost, distance_covered=km)
        for n, (fuel_cost, km) in enumerate(costs_and_distances)
    ]
    actual = ask("fuel_cost_outliers", stored_profit=profits)
    assert actual == [(DAY, "V3", 31, 10, Decimal("3.1"), 2)]


def test_quality_report_counts_each_issue_and_ten_minute_delay_is_not_late(ask):
    duplicate = reading("08:00", "idle ", vehicle_id=None, lat=None)
    rows = [duplicate, duplicate, fare("08:00", 0, None, vehicle_id="", lon=2.0)]
    rows += [
        reading("08:00", arrived_at=at(time), lon=2.1) for time in ("08:10", "08:10:01")
    ]
    rows += [reading("08:00", None, arrived_at=at("07:59:59"))]
    assert ask("telemetry_quality_by_day", *rows) == [(DAY, 6, 1, 2, 3, 2, 2, 1, 1, 1)]


def test_trip_excess_sums_all_fares_except_earliest(ask):
    duplicate = fare("08:01", 12)
    rows = [duplicate, duplicate, fare("08:00", 10), fare("08:00", 10, vehicle_id="V2")]
    assert ask("repeated_fare_audit", *rows) == [("V1", "T1", 3, 2, 10, 34, 24)]


def test_status_constraints_count_code_points_and_null_violates_only_one_rule(ask):
    invalid = reading("08:00", "", event_seq=2, driver_id="D" * 10 + " ", lon=-1000.0)
    valid = reading("08:00", None, vehicle_id="🚕" * 10, lat=999.9)
    missing_id = reading("08:00", event_seq=1, vehicle_id=None, lat=None)
    assert ask("status_constraint_violations", valid, missing_id, invalid, invalid) == [
        (1, "vehicle_id_null", None),
        *(
            (2, rule, "V1")
            for rule in ("driver_id_too_long", "lon_out_of_range", "status_unknown")
        ),
    ]


def test_margin_of_exactly_minus_one_hundred_is_out_of_range(ask):
    rows = [
        fare("08:00", 1),
        fare("08:00", 1, vehicle_id="V2"),
        fare("08:00", 1, vehicle_id=None),
    ]
    expenses = bills(
        ("V1", "101"), ("V2", "100.99"), ("V2", "999"), ("x" * 11, "1"), (None, "1")
    )
    assert ask("profit_constraint_violations", *rows, expense_rows=expenses) == [
        (DAY, None, "vehicle_id_null"),
        (DAY, "V1", "margin_out_of_range"),
        (DAY, "V2", "duplicate_key"),
        (DAY, "x" * 11, "vehicle_id_too_long"),
    ]


def test_uncovered_cells_round_down_and_zone_boundary_is_inclusive(ask):
    rows = [
        reading("08:00", lat=0.0),
        reading("08:00", lat=91.0),
        reading("08:00", lat=-0.001),
    ]
    fare_row = fare("08:00", 7, lat=-0.009, vehicle_id=None)
    assert ask("uncovered_areas", *rows, fare_row) == [(-1, 50, 2, 1, 7)]


def test_dense_cells_connect_diagonally_but_not_through_sparse_cell(ask):
    cell_counts = {(0, 1): 5, (1, 0): 5, (2, 0): 4, (3, 0): 6}
    rows = [
        reading(
            "08:00",
            lat=(lat + 0.5) / 1000,
            lon=(lon + 0.5) / 1000,
            vehicle_id=f"V{n % 2}",
        )
        for (lat, lon), count in cell_counts.items()
        for n in range(count)
    ]
    assert ask("idle_hotspots", *rows, *rows) == [(0, 1, 2, 10, 2), (3, 0, 1, 6, 2)]


def test_pools_connect_through_shared_drivers_but_not_empty_or_colliding_ids(ask):
    edges = [
        ("V3", "D1"),
        ("V2", "D1"),
        ("V2", "D2"),
        ("V1", "D2"),
        ("V1", ""),
        ("V9", ""),
    ]
    edges += [("D1", "V1"), ("V3", None)]
    rows = (
        fare("08:00", 10, vehicle_id=vehicle, driver_id=driver)
        for vehicle, driver in edges
    )
    assert ask("vehicle_driver_pools", *rows) == [
        ("D1", "D1", 1, 1, 10),
        *((vehicle, "V1", 3, 2, 60) for vehicle in ("V1", "V2", "V3")),
    ]


def test_rollup_computes_distinct_counts_at_each_level(ask):
    assert ask("earnings_rollup", fare("08:00", 1), fare("2026-03-04", 2, lon=1.5)) == [
        ("day", DAY, None, 1, 1, 1),
        ("day", NEXT_DAY, None, 1, 1, 2),
        ("day_zone", DAY, "West", 1, 1, 1),
        ("day_zone", NEXT_DAY, "east", 1, 1, 2),
        ("total", None, None, 1, 1, 3),
        ("zone", None, "West", 1, 1, 1),
        ("zone", None, "east", 1, 1, 2),
    ]


def test_earnings_rank_breaks_ties_by_earliest_hour(ask):
    rows = [fare("23:00", 5), reading("23:59:59"), fare("2026-03-04 23:30", 0)]
    assert ask("zone_time_of_day", *rows, reading("07:00", "parked", fare=5.0)) == [
        ("West", 7, 1, 1, None, 1, 5, 1),
        ("West", 23, 3, 2, Decimal("0.6667"), 2, 5, 2),
    ]


def test_trip_in_both_layers_is_counted_once_with_fares_summed(ask):
    messages = [message(fare("09:30", 10)), message(reading("10:00"))]
    columns = "window_start active_vehicles trips_completed earnings origin"
    lake_rows = [reading("08:59:59"), fare("09:00", 10)]
    assert ask(
        "merged_zone_view", *lake_rows, columns=columns, telemetry_messages=messages
    ) == [
        (at("08:00"), 1, 0, 0, "lake"),
        (at("09:00"), 1, 1, 20, "both"),
        (at("10:00"), 1, 0, 0, "live"),
    ]


def test_main_zone_tiebreak_sorts_uppercase_first(ask):
    rows = [reading("08:00", None, lon=lon) for lon in (1.5, 1.5, 1.0, 0.5, 9.0)]
    assert ask("vehicle_zone_activity", *rows, columns="zone readings is_main") == [
        ("Unknown", 1, False),
        ("West", 2, True),
        ("east", 2, False),
    ]


def test_resolves_only_idle_alerts_for_moving_vehicles(ask):
    states = {"moving": "enroute", "idle": "idle", "blank": None}
    cases = [
        *(("LONG_IDLE", v) for v in ("moving", *states, "sold", None)),
        ("NO_DATA", "moving"),
    ]
    alerts = [
        {
            "alert_id": n,
            "alert_type": kind,
            "vehicle_id": v,
            "created_at": NOW,
            "resolved": False,
        }
        for n, (kind, v) in enumerate(cases)
    ]
    status_rows = [
        {"vehicle_id": vehicle, "status": state} for vehicle, state in states.items()
    ]
    actual = ask("resolve_idle_alerts", stored_alerts=alerts, stored_status=status_rows)
    assert [row[-1] for row in actual] == [
        True,
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_hour_missing_from_either_layer_is_reported_as_drift(ask):
    rows = [
        (at(time), None, "West", 1, 1, 0, 0, 0, 1, 10, NOW)
        for time in ("07:00", "08:00")
    ]
    metrics = [dict(zip(ZONE_METRICS, row)) for row in rows]
    lake_rows = [fare("08:30", 10), fare("09:30", 25)]
    assert ask("live_metrics_drift", *lake_rows, stored_zone_metrics=metrics) == [
        (at("07:00"), "West", 1, 1, 1, 10),
        (at("09:00"), "West", -1, -1, -1, -25),
    ]


def test_backfill_preview_shows_only_changed_rows_for_days_with_expenses(ask):
    metrics = {
        "trips": 0,
        "earnings": 0,
        "fuel_cost": 5,
        "maintenance_cost": 0,
        "total_cost": 5,
    }
    profits = [
        profit(3, -5, "same", service_flag=False, **metrics),
        profit(4, 1, "other day"),
    ]
    profits += [profit(3, 7, "wrong"), profit(3, 2, "sold")]
    expenses = bills(("same", "5"), ("wrong", "5"), ("new", "5"))
    assert ask("backfill_preview", stored_profit=profits, expense_rows=expenses) == [
        (DAY, "new", "added", None, -5, None),
        (DAY, "sold", "orphaned", 2, None, None),
        (DAY, "wrong", "restated", 7, -5, True),
    ]
