"""Generate a small fleet dataset with every kind of data quality issue, at exaggerated rates.

All IDs, amounts and malformed messages in this module are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from cabledger.functions.clock import DAY, HOUR, MINUTE, SECOND, date_range
from cabledger.operators.expense_checks import HEADER
from cabledger.schemas import TRACKER_FIELDS, ZONES
from tests.support import NOW, at

SHARED_ID = "V0"
VEHICLES = [
    "V1",
    "V2",
    "V3",
    "V4",
    "v1",
    " V1",
    "",
    "Vé🚕",
    'V,"5"',
    "V\n6",
    "V-far-too-long",
]
DRIVERS = ["D1", "D2", "D3", "D4", "D5", "D6", "V1", "", "D-far-too-long", None]

BOXES = [
    ("Émile's Quay", 1, 10.02, 10.03, 20.02, 20.03),
    ('North, "upper"', 2, 10.025, 10.05, 20.0, 20.05),
    ("a.b`c", 3, 10.0, 10.025, 20.0, 20.025),
    ("Zone with a very long name", 5, 10.0, 10.02, 20.025, 20.04),
    ("Never wins", 8, 10.03, 10.04, 20.01, 20.02),
    ("Origin", 13, -0.5, 0.0, -0.5, 0.0),
]
_EDGE_CASE_COORDINATES = [
    (None, 20.0),
    (10.0, None),
    (0.0, -0.0),
    (9999.0, 20.0),
    (-33.5, -70.25),
]
_BOUNDARY_COORDINATES = [(10.025, 20.025), (10.02, 20.03), (10.05, 20.05), (10.0, 20.0)]
_EDGE_CASE_AMOUNTS = [
    *(
        None,
        "n/a",
        "NaN",
        "inf",
        "1,204.50",
        "1d",
        "0x10",
        "١٢",
        "1e12",
        "it's 100%",
        'a "b"\nc',
    ),
    *(
        "-0.001",
        "-0",
        "-12.345",
        " 7.5 ",
        "+3",
        ".5",
        "5.",
        "1.5e2",
        "2E-3",
        "0.005",
        "99999.995",
    ),
]
_READING_GAPS = [0, 1, 60, 300, 300, 300, 600, 601, 900, 901, 1770, 3599, 3600, 3601]
_ARRIVAL_DELAYS = [2] * 12 + [-90, 0, 600, 601, 4200, 30_000, 100_000]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all snapshot tables. A third of the readings share one vehicle, driver and trip ID."""
    rng = Random(seed)
    shifts = [
        _generate_shift_readings(
            rng, vehicle_id, at(f"2026-03-{day:02} {rng.choice(['06', '21'])}:00")
        )
        for day in (1, 3, 5, 11, 12)
        for vehicle_id in [*VEHICLES, None, *[SHARED_ID] * 6]
    ]
    events = [row for shift in shifts for row in shift]
    events += rng.sample(events, 80)
    rng.shuffle(events)
    readings = [
        {
            **row,
            "event_seq": n,
            "arrived_at": row["event_time"] + rng.choice(_ARRIVAL_DELAYS) * SECOND,
        }
        for n, row in enumerate(events)
    ]
    expense_files, expense_rows = _generate_expenses(rng)
    return {
        "telemetry_readings": readings + rng.sample(readings, 80),
        "telemetry_messages": [
            _generate_message(rng, row) for row in rng.sample(readings, 900)
        ],
        "zones": [dict(zip(ZONES, box)) for box in reversed(BOXES)],
        "expense_files": expense_files,
        "expense_rows": expense_rows,
        "heartbeats": [_beat(rng, n) for n in range(200)],
        "stored_status": [
            _generate_status(rng, vehicle_id)
            for vehicle_id in [*VEHICLES[2:], SHARED_ID, "Parked"]
        ],
        "stored_alerts": [_alert(rng, n * 3) for n in range(150)],
        "stored_profit": _generate_profit(rng),
        "stored_zone_metrics": _generate_zone_metrics(rng),
    }


def _generate_shift_readings(
    rng: Random, vehicle_id: str | None, event_time: datetime
) -> list[dict]:
    rows, lat, lon = [], rng.uniform(10, 10.05), rng.uniform(20, 20.05)
    default_driver_id = (
        DRIVERS[VEHICLES.index(vehicle_id) % len(DRIVERS)]
        if vehicle_id in VEHICLES
        else "D0"
    )
    driver_id = rng.choice(DRIVERS) if rng.random() < 0.05 else default_driver_id
    for _ in range(3):
        trip_id = "T0" if vehicle_id == SHARED_ID else f"T{rng.randrange(300)}"
        statuses = ["idle"] * rng.randrange(9) + ["enroute"] * rng.randrange(3)
        statuses += ["on_trip"] * rng.randrange(5)
        for step, status in enumerate(statuses, start=1):
            event_time += timedelta(
                seconds=rng.choice(_READING_GAPS) + rng.choice([0] * 9 + [0.250001])
            )
            if status != "idle":
                lat, lon = (
                    round(x + rng.uniform(-0.008, 0.008), 5) for x in (lat, lon)
                )
            coordinates = rng.choice(
                [(lat, lon)] * 60 + _EDGE_CASE_COORDINATES + _BOUNDARY_COORDINATES
            )
            has_fare = rng.random() < (0.9 if step == len(statuses) else 0.03)
            amount = (
                rng.choice([0, -4050, 1, *[rng.randrange(10_000, 90_000)] * 9]) / 100
            )
            fields = (
                trip_id if status != "idle" and rng.random() < 0.95 else None,
                driver_id,
                vehicle_id,
                *coordinates,
                rng.choice([None, 0.0, 31.5, -1.0, 1e-7]),
                rng.choice([status] * 60 + ["IDLE", "idle ", "", None]),
                amount if has_fare else None,
            )
            rows.append({**dict(zip(TRACKER_FIELDS, fields)), "event_time": event_time})
    return rows


def _generate_message(rng: Random, row: dict) -> dict:
    event_time = row["event_time"] + 3 * DAY
    utc_iso, local_iso = (
        t.replace(tzinfo=None).isoformat()
        for t in (event_time, event_time + 330 * MINUTE)
    )
    timestamp_variants = [
        utc_iso + "Z",
        utc_iso.replace("T", " "),
        local_iso + "+05:30",
        None,
        "",
        "soon",
    ]
    body = {name: row[name] for name in TRACKER_FIELDS}
    body["timestamp"] = rng.choice(
        [utc_iso] * 30 + timestamp_variants + ["2026-02-30T10:00:00"]
    )
    body.update(
        rng.choice([{}] * 20 + [{"fare": "free"}, {"Fare": 9}, {"gps": {"lat": 1}}])
    )
    payload = json.dumps(
        body, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.5
    )
    malformed_payloads = [
        None,
        "",
        "  ",
        payload[:-9],
        payload + " x",
        f"[{payload}]",
        "null",
        "{}",
        "hello",
    ]
    return {
        "message_id": row["event_seq"],
        "message_key": row["vehicle_id"],
        "payload": rng.choice([payload] * 60 + malformed_payloads),
        "arrived_at": row["arrived_at"] + 3 * DAY,
    }


def _generate_expenses(rng: Random) -> tuple[list[dict], list[dict]]:
    headers = {
        f"expenses_2026-03-{day:02}.csv": HEADER for day in (1, 2, 3, 4, 6, 8, 11, 12)
    }
    headers |= {
        "expenses_2026-03-07.csv": HEADER.upper(),
        "expenses_2026-03-09.csv": None,
        "expenses_2026-02-30.csv": HEADER,
        "expenses_2026-03-10.csv.tmp": HEADER,
        "../notes [1].txt": "call the garage",
    }
    dirty_days = ("03-03", "03-04", "03-12")
    empty_days = ("03-08", "03-09")
    rows = []
    for file_name in [*headers, "expenses_2026-03-13.csv"]:
        if any(day in file_name for day in empty_days):
            continue
        is_dirty = any(day in file_name for day in dirty_days)
        vehicle_ids = rng.sample(
            [vehicle_id for vehicle_id in [*VEHICLES, SHARED_ID] if vehicle_id], 9
        )
        for vehicle_id in (
            vehicle_ids + [None, None, *vehicle_ids[:3], vehicle_ids[0]] * is_dirty
        ):
            amounts = [f"{rng.uniform(0, 900):.2f}" for _ in range(20)]
            fuel_cost, maintenance_cost, distance = rng.sample(
                amounts + _EDGE_CASE_AMOUNTS * is_dirty, 3
            )
            rows.append(
                {
                    "row_seq": len(rows) * 2,
                    "file_name": file_name,
                    "vehicle_id": vehicle_id,
                    "fuel_cost": fuel_cost,
                    "maintenance_cost": maintenance_cost,
                    "distance_covered": distance,
                    "service_flag": rng.choice(
                        ["true", "TRUE", "false", "1", " true", None]
                    ),
                }
            )
    files = [
        {
            "file_name": file_name,
            "header_line": header,
            "landed_at": NOW - rng.randrange(9) * DAY,
        }
        for file_name, header in headers.items()
    ]
    return files, rows


def _beat(rng: Random, heartbeat_id: int) -> dict:
    age_seconds = rng.choice([-5, 60, 60.05, 3000, 3001, *[rng.randrange(9000)] * 60])
    return {
        "beat_id": heartbeat_id,
        "component": rng.choice(
            ["raw", "raw", "raw", "RAW", "batch_job", "Batch", "a/b=c", ""]
        ),
        "sent_at": NOW - age_seconds * SECOND,
        "status": rng.choice(["OK", "OK", "ok", "ERROR", "OUT OF MEMORY"]),
        "records": rng.choice([None, 0, 2**40]),
        "details": rng.choice([None, "", "batch 7"]),
    }


def _generate_status(rng: Random, vehicle_id: str) -> dict:
    last_event_ts = at(
        rng.choice(["2026-02-28 23:00", "2026-03-01 06:00", "2026-03-04", "2026-04-01"])
    )
    return {
        "vehicle_id": vehicle_id,
        "driver_id": rng.choice(DRIVERS),
        "zone": rng.choice([None, "Retired"]),
        "status": rng.choice(["idle", "idle", "idle", "enroute", "on_trip", None]),
        "idle_since": rng.choice(
            [None, *(last_event_ts - s * SECOND for s in (3599, 3600, 3630, -90))]
        ),
        "last_event_ts": last_event_ts,
        "updated_at": last_event_ts,
    }


def _alert(rng: Random, alert_id: int) -> dict:
    sim_times = [
        None,
        at("2026-03-01"),
        at("2026-03-03"),
        at("2026-02-15"),
        at("1969-12-31 08:00"),
    ]
    return {
        "alert_id": alert_id,
        "alert_type": rng.choice(
            ["LONG_IDLE", "UNPROFITABLE", "long_idle", "NO_DATA", ""]
        ),
        "severity": rng.choice(["INFO", "WARNING", "CRITICAL"]),
        "vehicle_id": rng.choice([*VEHICLES, *[SHARED_ID] * 5, "Sold", None]),
        "message": f"alert {alert_id}",
        "sim_time": rng.choice(sim_times),
        "created_at": NOW - rng.randrange(30) * DAY,
        "resolved": rng.random() < 0.5,
    }


def _generate_profit(rng: Random) -> list[dict]:
    rows = []
    for day in date_range(date(2026, 2, 8), date(2026, 3, 3)):
        for vehicle_id in rng.sample([*VEHICLES, SHARED_ID, "Sold"], 11):
            earnings, fuel_cost = (
                Decimal(rng.choice([0, 5, 70_025, 123_450])) / 100 for _ in "ab"
            )
            profit = earnings - fuel_cost
            rows.append(
                {
                    "report_date": day,
                    "vehicle_id": vehicle_id,
                    "trips": rng.randrange(9),
                    "earnings": earnings,
                    "distance_covered": rng.choice([None, 0, 8, Decimal("31.07"), 160]),
                    "fuel_cost": fuel_cost,
                    "maintenance_cost": 0,
                    "total_cost": fuel_cost,
                    "profit": profit,
                    "profit_margin": round(profit / earnings, 4) if earnings else None,
                    "service_flag": rng.random() < 0.2,
                    "is_unprofitable": profit < 0,
                    "computed_at": NOW - DAY,
                }
            )
    return rows


def _generate_zone_metrics(rng: Random) -> list[dict]:
    count_columns = (
        "active_vehicles",
        "on_trip_events",
        "idle_events",
        "enroute_events",
    )
    return [
        {
            "window_start": window_start,
            "window_end": window_start + HOUR,
            "zone": zone,
            **{
                name: rng.randrange(5)
                for name in (*count_columns, "trips_completed", "earnings")
            },
            "idle_ratio": Decimal("0.5"),
            "updated_at": window_start,
        }
        for window_start in (at("2026-02-28 22:00") + step * HOUR for step in range(12))
        for zone in rng.sample(["Retired", "Unknown", BOXES[1][0], BOXES[3][0]], 3)
    ]
