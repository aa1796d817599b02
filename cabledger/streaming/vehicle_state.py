"""Streaming vehicle status and idle alerts.

State is kept in the status table. A stateful operator keyed by vehicle would send all readings for
a shared ID to one task; `track_idle_periods` splits them, and its result is independent of batch
boundaries. Each batch looks up only its own vehicles' stored rows and writes those that changed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cabledger.operators.alerts import LONG_IDLE, to_log_rows, idle_alert_changes
from cabledger.operators.idle_spells import (
    IDLE_LIMIT,
    arrivals,
    track_idle_periods,
    get_changed_status_rows,
)
from cabledger.parallel import run_concurrently
from cabledger.scratch import cached, materialize
from cabledger.sources.store import Store
from cabledger.streaming.batches import Batch, StreamConfig


def start_vehicle_status(
    zoned_readings: DataFrame, store: Store, config: StreamConfig
) -> StreamingQuery:
    """Keep the status table up to date, without alerting."""

    def process_batch(batch: Batch) -> None:
        if not store.status.has_load(batch.load_id):
            with cached(batch.rows), cached(
                store.status.lookup(batch.rows)
            ) as stored_status:
                idle_periods = track_idle_periods(stored_status, batch.rows)
                store.status.amend(
                    get_changed_status_rows(idle_periods, batch.now), batch.load_id
                )

    return config.start("vehicle-status", arrivals(zoned_readings), process_batch)


def start_idle_alerts(
    zoned_readings: DataFrame,
    store: Store,
    config: StreamConfig,
    idle_limit: timedelta = IDLE_LIMIT,
) -> StreamingQuery:
    """Keep the status table and the idle alerts up to date."""

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows):
            update_status_and_alerts(batch, store, idle_limit)

    return config.start("idle-alerts", arrivals(zoned_readings), process_batch)


def update_status_and_alerts(batch: Batch, store: Store, idle_limit: timedelta) -> None:
    """Apply one batch of zoned readings to the status and alerts tables exactly once.

    Status is committed last. A retry before that commit starts from the same state and skips the
    alerts if they were already written; a retry after it is a no-op.
    """
    if store.status.has_load(batch.load_id):
        return
    with cached(store.status.lookup(batch.rows)) as stored_status:
        idle_periods, max_alert_id = run_concurrently(
            stored_status.sparkSession,
            lambda: materialize(
                track_idle_periods(stored_status, batch.rows, idle_limit)
            ),
            store.highest_alert_id,
        )
    if not store.alerts.has_load(batch.load_id):
        raised, resolved = idle_alert_changes(
            idle_periods, store.alerts.read(kind=[LONG_IDLE])
        )
        new_alerts = to_log_rows(raised, max_alert_id, batch.now)
        store.alerts.amend(new_alerts.unionByName(resolved), batch.load_id)
    store.status.amend(get_changed_status_rows(idle_periods, batch.now), batch.load_id)
