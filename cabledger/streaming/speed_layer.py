"""Speed layer: streams one topic into the lake, vehicle status, idle alerts and zone metrics."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import StreamingQuery

from cabledger.functions.clock import HOUR
from cabledger.functions.money import is_oversized, format_oversized_warning
from cabledger.operators import messages
from cabledger.operators.idle_spells import IDLE_LIMIT
from cabledger.operators.zones import ZoneMap
from cabledger.parallel import run_concurrently
from cabledger.scratch import cached
from cabledger.sources.lake import Lake
from cabledger.sources.store import Store
from cabledger.sources.topics import Topic
from cabledger.streaming.batches import Batch, StreamConfig
from cabledger.streaming.ingest import Quarantine
from cabledger.streaming.vehicle_state import update_status_and_alerts
from cabledger.streaming.zone_metrics import ALLOWED_LATENESS, start_zone_metrics

RAW_COMPONENT = "speed_layer_raw"
METRICS_COMPONENT = "speed_layer_metrics"

_log = logging.getLogger(__name__)


def start_speed_layer(
    topic: Topic,
    zones: ZoneMap,
    lake: Lake,
    store: Store,
    config: StreamConfig,
    window: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    idle_limit: timedelta = IDLE_LIMIT,
    quarantine: Quarantine | None = None,
) -> list[StreamingQuery]:
    """Start the zone metrics and raw ingestion queries, each with its own heartbeat.

    The queries are separate so that the watermark applies only to the zone metrics: the lake and
    the vehicle state receive every reading. Invalid messages go to `quarantine`, if provided.
    """
    decoded = messages.decode(topic.stream(lake.spark, config.checkpoint))

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows):
            if quarantine:
                quarantine.append(messages.rejected(batch.rows), batch.load_id)
            readings = zones.label(messages.extract_valid_readings(batch.rows))
            row_count, oversized_count = readings.agg(
                count("*"), count_if(is_oversized())
            ).first()
            if not row_count:
                return
            run_concurrently(
                readings.sparkSession,
                lambda: lake.append(readings, batch.load_id),
                lambda: update_status_and_alerts(
                    replace(batch, rows=readings), store, idle_limit
                ),
            )
            details = f"batch {batch.number}"
            if oversized_count:
                details += f": {format_oversized_warning(oversized_count)}"
                _log.warning(details)
            store.beat(RAW_COMPONENT, batch.now, batch.number, row_count, details)

    zoned_readings = zones.label(messages.extract_valid_readings(decoded))
    return [
        start_zone_metrics(
            zoned_readings, store, config, window, lateness, METRICS_COMPONENT
        ),
        config.start(
            "raw", decoded if quarantine else decoded.drop("payload"), process_batch
        ),
    ]
