from decimal import Decimal

import pytest

from cabledger.functions.clock import SECOND
from cabledger.operators.health import (
    component_health,
    latest_heartbeats_from_log,
    find_outages,
    overall_health,
)
from cabledger.schemas import HEARTBEAT_LOG
from tests.support import NOW, create_dataframe, values


def create_heartbeats_df(spark, *heartbeats: tuple):
    """Build a heartbeat log from (ID, component, age in seconds, status) tuples."""
    rows = (
        (heartbeat_id, component, NOW - age * SECOND, *rest)
        for heartbeat_id, component, age, *rest in heartbeats
    )
    return create_dataframe(spark, HEARTBEAT_LOG, rows)


def test_component_is_stale_only_when_timeout_is_exceeded(spark):
    ages = {
        "a": 60,
        "b": 60.04,
        "batch": 3000,
        "batch_job": 3000.05,
        "Batch": 61,
        "fast": -2.25,
    }
    heartbeats_df = create_heartbeats_df(
        spark, *((n, name, age, "OK") for n, (name, age) in enumerate(ages.items()))
    )
    assert values(
        component_health(latest_heartbeats_from_log(heartbeats_df), NOW),
        "seconds_since",
        "status",
    ) == [
        (Decimal("-2.3"), "OK"),
        (Decimal("60.0"), "OK"),
        (Decimal("60.0"), "STALE"),
        (Decimal("61.0"), "STALE"),
        (Decimal("3000.0"), "OK"),
        (Decimal("3000.1"), "STALE"),
    ]


@pytest.mark.parametrize(
    "sent, verdict",
    [
        ([], ("degraded", 0, 0)),
        ([(1, "raw", 9, "ERROR"), (2, "raw", 9, "OK")], ("healthy", 0, 0)),
        ([(1, "raw", 9, "ok")], ("degraded", 0, 1)),
        ([(1, "raw", 99, "ERROR")], ("degraded", 1, 0)),
    ],
)
def test_system_is_healthy_only_if_all_components_are_healthy(spark, sent, verdict):
    health_df = overall_health(
        latest_heartbeats_from_log(create_heartbeats_df(spark, *sent)), NOW
    )
    assert values(health_df, "status", "stale", "failing") == [verdict]


def test_outages_are_heartbeat_gaps_exceeding_timeout(spark):
    heartbeats_df = create_heartbeats_df(
        spark, *((n, "raw", age, "OK") for n, age in enumerate([500, 440, 100, -50]))
    )
    assert values(find_outages(heartbeats_df, NOW), "silent_seconds", "resumed_at") == [
        (100.0, None),
        (340.0, NOW - 100 * SECOND),
    ]


def test_upsert_ignores_late_and_duplicate_heartbeats(spark, store):
    newer = (2, "raw", 5, "OK", None)
    older = (3, "raw", 50, "ERROR", 7)
    for heartbeat in (newer, older, newer):
        store.record_beats(
            latest_heartbeats_from_log(create_heartbeats_df(spark, heartbeat))
        )
    assert values(store.heartbeats.read(), "status", "records_last") == [("OK", None)]
