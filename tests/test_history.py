from decimal import Decimal

import pytest

from cabledger.functions.clock import DAY
from cabledger.operators.expense_checks import HEADER
from cabledger.operators.zones import build_zone_map
from cabledger.plans.daily import restate_zone_metrics
from cabledger.plans.history import rebuild_store, rezone
from cabledger.schemas import LAKE, ZONES
from cabledger.sources.folder import Folder
from cabledger.sources.landing import LandingFolder
from cabledger.streaming.batches import await_queries
from cabledger.streaming.vehicle_state import start_idle_alerts
from tests.support import (
    NOW,
    Inbox,
    at,
    fare,
    create_dataframe,
    reading,
    readings,
    stopped_at,
    values,
)


def test_rebuild_recovers_from_interruption_and_streaming_resumes(
    spark, zones, lake, store, run, tmp_path
):
    late_event = fare("09:10", 40, arrived_at=at("23:00"))
    idle_readings = [
        reading("08:00"),
        reading("09:00", lon=1.5),
        reading("09:20"),
        reading("10:30"),
    ]
    lake.append(zones.label(readings(spark, *idle_readings, late_event)), "history")
    (tmp_path / "expenses_2026-03-03.csv").write_text(f"{HEADER}\nV1,100,0,5,\n")
    landing = LandingFolder(spark, tmp_path)

    def collect_tables() -> list:
        tables = (store.status, store.alerts, store.profit, store.zone_metrics)
        return [values(table.read()) for table in tables]

    with stopped_at(store.profit, "rewrite", "after"):
        rebuild_store(lake, landing, store, NOW)
    rebuild_store(lake, landing, store, NOW)
    rebuilt_tables = collect_tables()
    rebuild_store(lake, landing, store, NOW + DAY)

    assert (
        collect_tables() == rebuilt_tables
        and len(set(values(store.alerts.read(), "alert_id"))) == 3
    )
    idle_period = values(store.status.read(), "idle_since", "last_event_ts")
    assert idle_period == [(at("09:20"), at("10:30"))]
    assert values(store.alerts.read(), "sim_time", "zone", "message", "resolved") == [
        (at("00:00"), "West", "Lost 60 LKR on 2026-03-03 (1 trips)", False),
        (at("09:00"), "East", "Idle for 60 simulated minutes", True),
        (at("10:30"), "West", "Idle for 70 simulated minutes", False),
    ]

    inbox = Inbox(tmp_path / "readings")
    inbox.deliver(reading("11:00"), reading("11:05", "enroute"))
    await_queries(start_idle_alerts(zones.label(inbox.stream(spark)), store, run))
    assert values(store.alerts.read(kind=["LONG_IDLE"]), "resolved") == [(True,)] * 2


@pytest.mark.parametrize("stop", [None, "after"])
def test_rezone_updates_all_readings_and_metrics_idempotently(
    spark, zones, lake, store, stop
):
    duplicate_fare = fare("08:00", 10.25)
    rows = [
        duplicate_fare,
        duplicate_fare,
        fare("09:00", 5, lon=1.5),
        reading("2026-03-04", lon=2.5),
    ]
    lake.append(zones.label(readings(spark, *rows)), "history")
    restate_zone_metrics(lake.read(), store, NOW)
    merged_zones = build_zone_map(
        create_dataframe(spark, ZONES, [("East", 1, 0.0, 1.0, 0.0, 3.0)])
    )

    if stop:
        with stopped_at(Folder, "move", stop):
            rezone(lake, store, merged_zones, NOW)
        assert lake.read().count() == 4
    else:
        assert values(rezone(lake, store, merged_zones, NOW)) == [
            (at("08:00").date(), "East", 1, 3, 2, 0, 5, Decimal("25.50"), 2),
            (at("08:00").date(), "West", 2, 0, 0, 2, Decimal("20.50"), 0, 0),
            (at("2026-03-04").date(), "East", 0, 1, 1, 0, 0, 0, 1),
            (at("2026-03-04").date(), "Unknown", 1, 0, 0, 1, 0, 0, 0),
        ]
    rezone(lake, store, merged_zones, NOW)

    assert values(lake.read(), *LAKE) == values(
        merged_zones.label(readings(spark, *rows)), *LAKE
    )
    assert values(store.zone_metrics.read(), "zone") == [("East",)] * 3
