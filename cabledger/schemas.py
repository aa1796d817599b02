"""Ordered column names and types for every dataset. The library never infers schemas."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MONEY = "decimal(18,2)"
SHARE = "decimal(5,4)"
RATE = "decimal(22,4)"

TRACKER_FIELDS = {
    "trip_id": "string",
    "driver_id": "string",
    "vehicle_id": "string",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "status": "string",
    "fare": "double",
}

PAYLOAD_FIELDS = {**TRACKER_FIELDS, "timestamp": "string"}

MESSAGES = {
    "message_id": "bigint",
    "message_key": "string",
    "payload": "string",
    "arrived_at": "timestamp",
}

QUARANTINE = {**MESSAGES, "reason": "string"}

READINGS = {
    "event_seq": "bigint",
    **TRACKER_FIELDS,
    "event_time": "timestamp",
    "arrived_at": "timestamp",
}

LAKE = {**READINGS, "zone": "string"}

ZONES = {
    "zone": "string",
    "priority": "bigint",
    "lat_min": "double",
    "lat_max": "double",
    "lon_min": "double",
    "lon_max": "double",
}

EXPENSE_FIELDS = {
    "vehicle_id": "string",
    "fuel_cost": "string",
    "maintenance_cost": "string",
    "distance_covered": "string",
    "service_flag": "string",
}

EXPENSE_FILES = {
    "file_name": "string",
    "header_line": "string",
    "landed_at": "timestamp",
}

EXPENSE_ROWS = {"row_seq": "bigint", "file_name": "string", **EXPENSE_FIELDS}

EXPENSES = {
    "report_date": "date",
    "vehicle_id": "string",
    "fuel_cost": MONEY,
    "maintenance_cost": MONEY,
    "distance_covered": MONEY,
    "service_flag": "boolean",
}

HEARTBEAT_LOG = {
    "beat_id": "bigint",
    "component": "string",
    "sent_at": "timestamp",
    "status": "string",
    "records": "bigint",
    "details": "string",
}

LATEST_HEARTBEATS = {
    "component": "string",
    "last_seen": "timestamp",
    "status": "string",
    "records_last": "bigint",
    "details": "string",
    "beat_id": "bigint",
}

VEHICLE_STATUS = {
    "vehicle_id": "string",
    "driver_id": "string",
    "zone": "string",
    "status": "string",
    "lat": "double",
    "lon": "double",
    "idle_since": "timestamp",
    "last_event_ts": "timestamp",
    "updated_at": "timestamp",
}

ALERTS = {
    "alert_id": "bigint",
    "alert_type": "string",
    "severity": "string",
    "vehicle_id": "string",
    "zone": "string",
    "message": "string",
    "sim_time": "timestamp",
    "created_at": "timestamp",
    "resolved": "boolean",
}

PROFIT_REPORT = {
    "vehicle_id": "string",
    "trips": "bigint",
    "earnings": MONEY,
    "distance_covered": MONEY,
    "fuel_cost": MONEY,
    "maintenance_cost": MONEY,
    "total_cost": MONEY,
    "profit": MONEY,
    "profit_margin": RATE,
    "service_flag": "boolean",
    "is_unprofitable": "boolean",
}

PROFIT = {"report_date": "date", **PROFIT_REPORT, "computed_at": "timestamp"}

ZONE_WINDOWS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "zone": "string",
    "active_vehicles": "bigint",
    "on_trip_events": "bigint",
    "idle_events": "bigint",
    "enroute_events": "bigint",
    "idle_ratio": SHARE,
    "trips_completed": "bigint",
    "earnings": MONEY,
}

ZONE_METRICS = {**ZONE_WINDOWS, "updated_at": "timestamp"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
