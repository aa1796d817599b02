"""Tests that vehicle status and idle alerts match the result of sequential processing."""

import math
from operator import itemgetter

import pytest

from cabledger.functions.clock import HOUR, MINUTE
from cabledger.functions.telemetry import STATUSES
from cabledger.operators.alerts import to_log_rows, idle_alerts
from cabledger.operators.idle_spells import find_long_idle_periods
from cabledger.operators.status import latest_readings, merge_latest
from cabledger.schemas import ALERTS, LAKE, VEHICLE_STATUS
from cabledger.sources.store import Store
from cabledger.streaming.batches import Batch
from cabledger.streaming.vehicle_state import update_status_and_alerts
from tests import odd_fleet
from tests.support import NOW, at, create_dataframe, reading, readings, values

COMPARED_COLUMNS = (
    "alert_type",
    "vehicle_id",
    "zone",
    "message",
    "sim_time",
    "resolved",
)


def process_sequentially(status_rows: list[dict], log: list[dict], events: list[dict]):
    state, log = {row["vehicle_id"]: row for row in status_rows}, [
        dict(alert) for alert in log
    ]
    for event in events:
        vehicle, time = event["vehicle_id"], event["event_time"]
        previous = state.get(vehicle, {"status": None, "last_event_ts": time})
        if (
            vehicle is None
            or event["status"] not in STATUSES
            or time < previous["last_event_ts"]
        ):
            continue
        matching = (
            a
            for a in log
            if (a["alert_type"], a["vehicle_id"]) == ("LONG_IDLE", vehicle)
        )
        unresolved = [alert for alert in matching if not alert["resolved"]]
        since = None
        if event["status"] != "idle":
            for alert in unresolved:
                alert["resolved"] = True
        else:
            since = (previous["status"] == "idle" and previous["idle_since"]) or time
            if time - since >= HOUR and not unresolved:
                message = f"Idle for {math.floor((time - since) / MINUTE + 0.5)} simulated minutes"
                alert = ("LONG_IDLE", vehicle, event["zone"], message, time, False)
                log.append(dict(zip(COMPARED_COLUMNS, alert)))
        state[vehicle] = {
            **event,
            "idle_since": since,
            "last_event_ts": time,
            "updated_at": NOW,
        }
    return state.values(), log


@pytest.mark.parametrize("seed, batches", [(2, 1), (3, 4)])
def test_result_is_independent_of_batching_and_slicing(
    spark, store, tiny_slices, seed, batches
):
    tables = odd_fleet.tables(seed)
    status_rows = tables["stored_status"]
    log = tables["stored_alerts"]
    events = [
        {**row, "zone": f"zone {row['event_seq'] % 5}"}
        for row in sorted(
            tables["telemetry_readings"], key=itemgetter("arrived_at", "event_seq")
        )
    ]
    store.status.rewrite(create_dataframe(spark, VEHICLE_STATUS, status_rows))
    store.alerts.rewrite(create_dataframe(spark, ALERTS, log))

    batch_size = math.ceil(len(events) / batches)
    for batch_id in range(batches):
        batch_df = create_dataframe(
            spark, LAKE, events[batch_id * batch_size :][:batch_size]
        )
        update_status_and_alerts(
            Batch(batch_df, batch_id, f"batch{batch_id}", NOW), store, HOUR
        )

    state, alerts = process_sequentially(status_rows, log, events)
    assert values(store.status.read()) == values(
        create_dataframe(spark, VEHICLE_STATUS, state)
    )
    assert values(store.alerts.read(), *COMPARED_COLUMNS) == values(
        create_dataframe(spark, ALERTS, alerts), *COMPARED_COLUMNS
    )
    ids = [alert_id for (alert_id,) in values(store.alerts.read(), "alert_id")]
    assert len(set(ids)) == len(ids) > len(log)
    assert ids[: len(log)] == [alert["alert_id"] for alert in log]


def test_idle_period_can_span_multiple_slices(spark, tiny_slices):
    idle_rows = [
        reading(f"{8 + minute // 60:02}:{minute % 60:02}") for minute in range(300)
    ]
    df = readings(
        spark, reading("07:00", "on_trip"), *idle_rows, reading("14:00", "enroute")
    )
    periods_df = find_long_idle_periods(df).drop("vehicle_id", "lat", "lon")
    assert values(periods_df) == [
        (at("08:00"), at("09:00"), 60, at("12:59"), at("14:00"), True)
    ]


def test_late_reading_splits_historical_idle_period(spark):
    late = reading("08:05", "on_trip", arrived_at=at("12:00"))
    times = ("08:00", "08:10", "09:09:59", "09:10:30")
    df = readings(spark, *map(reading, times), late, reading("08:30", "ON_TRIP"))
    assert values(
        find_long_idle_periods(df), "idle_since", "idle_minutes", "resolved"
    ) == [(at("08:10"), 61, False)]


def make_idle_row(vehicle_id: str, idle_since: str, last_event_ts: str) -> dict:
    timestamps = {"idle_since": at(idle_since), "last_event_ts": at(last_event_ts)}
    return {"vehicle_id": vehicle_id, "status": "idle", **timestamps}


def test_merge_latest_ignores_stale_readings(spark, zones):
    vehicles = ("behind", "level", "silent", "waiting")
    status_df = create_dataframe(
        spark,
        VEHICLE_STATUS,
        (make_idle_row(name, "07:00", "08:00") for name in vehicles),
    )
    batch_df = readings(
        spark,
        reading("07:59", "on_trip", vehicle_id="behind"),
        reading("08:00", "enroute", vehicle_id="level"),
        reading("08:30", vehicle_id="new"),
        reading("08:10", "on_trip", vehicle_id="waiting"),
        reading("08:20", vehicle_id="waiting"),
    )
    merged_df = merge_latest(status_df, zones.label(latest_readings(batch_df)), NOW)
    assert values(merged_df, "vehicle_id", "status", "idle_since", "updated_at") == [
        ("behind", "idle", at("07:00"), None),
        ("level", "enroute", None, NOW),
        ("new", "idle", at("08:30"), NOW),
        ("silent", "idle", at("07:00"), None),
        ("waiting", "idle", at("07:00"), NOW),
    ]


def test_idle_alert_requires_full_hour_and_is_raised_once(spark, store):
    rows = [
        make_idle_row("nearly", "08:00", "08:59:59"),
        make_idle_row("due", "08:00", "09:00"),
    ]
    for _ in range(2):
        alerts_df = idle_alerts(
            create_dataframe(spark, VEHICLE_STATUS, rows), store.alerts.read()
        )
        store.append_alerts(alerts_df, NOW)
    assert values(store.alerts.read(), *COMPARED_COLUMNS) == [
        ("LONG_IDLE", "due", None, "Idle for 60 simulated minutes", at("09:00"), False)
    ]


def test_concurrent_streaming_and_batch_jobs_assign_unique_alert_ids(spark, tmp_path):
    def make_alerts(kind: str):
        rows = (
            {"alert_type": kind, "vehicle_id": f"V{n}", "resolved": False}
            for n in range(30)
        )
        return create_dataframe(spark, ALERTS, rows)

    streaming_store = Store(spark, tmp_path)
    batch_store = Store(spark, tmp_path)
    for _ in range(2):
        pending_df = to_log_rows(
            make_alerts("LONG_IDLE"), streaming_store.highest_alert_id(), NOW
        )
        batch_store.append_alerts(make_alerts("UNPROFITABLE"), NOW)
        streaming_store.alerts.upsert(pending_df)

    ids = values(batch_store.alerts.read(), "alert_id")
    assert len(ids) == len(set(ids)) == 120
    assert max(ids) == (121,)
