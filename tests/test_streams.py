"""Tests for streaming jobs, including recovery from failures injected at critical points."""

import json
from unittest import mock

import pytest
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamReader

from cabledger.functions.clock import SECOND
from cabledger.schemas import MESSAGES, VEHICLE_STATUS
from cabledger.sources.tables import empty_dataframe
from cabledger.sources.topics import FolderTopic, KafkaTopic
from cabledger.streaming import (
    ingest,
    pickup_waits,
    running_profit,
    unique_readings,
    zone_metrics,
)
from cabledger.streaming.batches import StreamConfig, await_queries
from cabledger.streaming.speed_layer import start_speed_layer
from tests.support import (
    Inbox,
    at,
    expenses,
    fare,
    message,
    reading,
    count_rows_per_file,
    stopped_at,
    values,
)


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "readings")


@pytest.fixture
def topic(tmp_path):
    return Inbox(tmp_path / "topic", MESSAGES)


@pytest.mark.parametrize("table", ["alerts", "status", "zone_metrics"])
def test_speed_layer_is_idempotent_after_restart(zones, lake, store, run, topic, table):
    def run_speed_layer():
        await_queries(
            *start_speed_layer(FolderTopic(topic.path), zones, lake, store, run)
        )

    events = [reading("08:00"), reading("09:00"), fare("09:30", 250), reading("09:30")]
    topic.deliver(*map(message, events))
    with stopped_at(getattr(store, table), "amend", "after"):
        run_speed_layer()
    run_speed_layer()

    assert lake.read().count() == 4
    assert values(store.status.read(), "status", "idle_since") == [
        ("idle", at("09:30"))
    ]
    assert values(store.alerts.read(), "sim_time", "resolved") == [(at("09:00"), True)]
    assert values(store.zone_metrics.read(), "idle_events", "earnings") == [
        (1, 0),
        (2, 250),
    ]
    assert values(store.heartbeats.read(), "component", "records_last") == [
        ("speed_layer_metrics", 2),
        ("speed_layer_raw", 4),
    ]


def test_batch_without_valid_readings_is_quarantined_and_emits_no_heartbeat(
    spark, zones, lake, store, run, topic, tmp_path
):
    quarantine = ingest.Quarantine(spark, tmp_path / "quarantine")
    topic.deliver(
        {**message(reading("08:00")), "payload": json.dumps({"vehicle_id": "V1"})}
    )
    source = FolderTopic(topic.path)
    await_queries(
        *start_speed_layer(source, zones, lake, store, run, quarantine=quarantine)
    )
    assert values(quarantine.read(), "reason") == [("no_timestamp",)]
    assert store.heartbeats.read().isEmpty()


def test_hourly_window_accepts_late_readings_until_watermark_evicts_state(
    spark, zones, store, run, inbox
):
    for times in (["10:50", "11:09:59"], ["10:06", "11:10"], ["10:07", "11:11"]):
        inbox.deliver(*map(reading, times))
        await_queries(
            zone_metrics.start_zone_metrics(
                zones.label(inbox.stream(spark)), store, run
            )
        )

    assert values(
        store.zone_metrics.read(), "window_start", "idle_events", "active_vehicles"
    ) == [
        (at("10:00"), 2, 1),
        (at("11:00"), 3, 1),
    ]
    state_df = spark.read.format("statestore").load(f"{run.checkpoint}/zone-metrics")
    assert values(state_df, "key.window.start") == [(at("11:00"),)]


def test_lateness_audit_keeps_cutoff_and_counts_once_after_restart(
    spark, zones, lake, run, inbox, tmp_path
):
    audit_table = zone_metrics.lateness_table(spark, tmp_path / "tallies")
    stream = zones.label(inbox.stream(spark))

    inbox.deliver(fare("10:50", 1), reading("11:10"))
    with stopped_at(audit_table, "rewrite", "after"):
        await_queries(zone_metrics.start_lateness_audit(stream, lake, audit_table, run))
    inbox.deliver(fare("10:59:59", 20), fare("11:00", 300))
    await_queries(zone_metrics.start_lateness_audit(stream, lake, audit_table, run))

    assert values(audit_table.read().drop("zone", "newest_event")) == [
        (at("10:00"), 1, 1, 1, 20),
        (at("11:00"), 2, 0, 300, 0),
    ]
    assert lake.read().count() == 4


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_deduplication_drops_late_duplicates_without_data_loss_after_restart(
    spark, run, inbox, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(unique_readings, "MAX_BROADCAST_HASHES", broadcast_limit)
    table = unique_readings.unique_readings_table(spark, tmp_path / "sightings")

    inbox.deliver(reading("08:00", None), reading("08:00", None), reading("08:00"))
    with stopped_at(table, "append", "after"):
        await_queries(
            unique_readings.start_unique_readings(inbox.stream(spark), table, run)
        )
    inbox.deliver(
        *(reading("08:00", s, arrived_at=at("2026-09-09")) for s in (None, "enroute"))
    )
    await_queries(
        unique_readings.start_unique_readings(inbox.stream(spark), table, run)
    )

    assert values(table.read(), "status") == [(None,), ("enroute",), ("idle",)]


def test_running_profit_counts_fares_once_and_keeps_break_even_time(
    spark, run, inbox, tmp_path
):
    table = running_profit.running_profit_table(spark, tmp_path / "running")
    costs_df = expenses(spark, (at("2026-03-02").date(), "V1", 90, 10))

    def run_query():
        stream = inbox.stream(spark)
        await_queries(
            running_profit.start_running_profit(stream, lambda _: costs_df, table, run)
        )

    inbox.deliver(fare("08:00", 60), fare("08:00", 5, vehicle_id="V2"))
    with stopped_at(table, "amend", "after"):
        run_query()
    inbox.deliver(fare("07:00", 40, arrived_at=at("09:00")), fare("10:00", -30))
    run_query()

    assert values(table.read().drop("report_date")) == [
        ("V1", 70, 100, -30, at("09:00")),
        ("V2", 5, None, None, None),
    ]


def test_pickup_wait_survives_restart_and_is_updated_by_late_reading(
    spark, zones, run, inbox, tmp_path
):
    table = pickup_waits.waits_table(spark, tmp_path / "waits")
    late_dispatch = reading(
        "07:58", "enroute", trip_id="T1", arrived_at=at("2026-04-01")
    )
    for event, expected_wait in [
        (reading("08:00", "enroute", trip_id="T1"), None),
        (reading("08:05", "on_trip", trip_id="T1"), 300),
        (late_dispatch, 420),
    ]:
        inbox.deliver(event)
        await_queries(
            pickup_waits.start_pickup_waits(
                zones.label(inbox.stream(spark)), table, run
            )
        )
        assert values(table.read(), "trip_id", "wait_seconds") == [
            ("T1", expected_wait)
        ]


def test_ingest_starts_at_latest_offset_and_tolerates_gaps_and_resets(
    spark, zones, lake, topic, tmp_path
):
    offset_log = ingest.PositionLog(spark, tmp_path / "positions")
    source = FolderTopic(topic.path, from_start=False)
    topic.deliver(message(reading("07:00", event_seq=10)))

    config = StreamConfig(str(tmp_path / "progress"), every=SECOND / 10)
    query = ingest.start_lake_ingest(source, zones, lake, config, positions=offset_log)
    try:
        query.processAllAvailable()
        for time, offset in (("08:00", 11), ("09:00", 15), ("10:00", 0)):
            topic.deliver(message(reading(time, event_seq=offset)))
            query.processAllAvailable()
    finally:
        query.stop()

    assert values(lake.read(), "event_seq") == [(0,), (11,), (15,)]
    assert values(offset_log.continuity(), "batch_no", "skipped", "reset") == [
        (1, 0, False),
        (2, 3, False),
        (3, 0, True),
    ]


def test_ingest_skips_only_files_present_before_first_start(zones, lake, run, topic):
    source = FolderTopic(topic.path, from_start=False)
    topic.deliver(message(reading("08:00", event_seq=100)))
    await_queries(ingest.start_lake_ingest(source, zones, lake, run))
    reset = reading("08:00", event_seq=0)
    backdated = reading("2026-01-01", event_seq=101)
    topic.deliver(message(reset), message(backdated))
    await_queries(ingest.start_lake_ingest(source, zones, lake, run))
    assert values(lake.read(), "event_seq") == [(0,), (101,)]


def test_ingest_reads_restored_file_regardless_of_age(zones, lake, run, topic):
    for offset, days_old in ((1, 0), (2, 8), (3, 0)):
        topic.deliver(message(reading("08:00", event_seq=offset)), days_old=days_old)
        await_queries(
            ingest.start_lake_ingest(FolderTopic(topic.path), zones, lake, run)
        )
    assert values(lake.read(), "event_seq") == [(1,), (2,), (3,)]


def test_speed_layer_reports_oversized_fares_without_failing(
    zones, lake, store, run, topic
):
    topic.deliver(*(message(fare("08:00", amount)) for amount in (250, 2e16, -1e20)))
    await_queries(*start_speed_layer(FolderTopic(topic.path), zones, lake, store, run))
    assert values(lake.read(), "fare") == [(-1e20,), (250,), (2e16,)]
    assert values(store.zone_metrics.read(), "earnings") == [(250,)]
    expected_details = "batch 0: 2 fare(s) of 1,000,000,000,000 or more counted as 0"
    assert (expected_details,) in values(store.heartbeats.read(), "details")


def test_single_reading_writes_one_row_to_large_status_table(
    spark, zones, lake, store, run, topic, tmp_path
):
    fleet = spark.range(100_000).selectExpr(
        "'V' || id AS vehicle_id", "'idle' AS status"
    )
    fleet = fleet.withColumns(
        dict.fromkeys(("idle_since", "last_event_ts"), lit(at("07:00")))
    )
    store.status.rewrite(
        empty_dataframe(spark, VEHICLE_STATUS).unionByName(fleet, True)
    )
    before = count_rows_per_file(tmp_path / "store/status")

    topic.deliver(message(reading("08:00")))
    await_queries(*start_speed_layer(FolderTopic(topic.path), zones, lake, store, run))

    assert (
        sum(count_rows_per_file(tmp_path / "store/status").values())
        == sum(before.values()) + 1
    )
    assert values(store.alerts.read(), "vehicle_id") == [("V1",)]
    counts_df = store.status.read().groupBy("idle_since", "last_event_ts").count()
    assert values(counts_df) == [
        (at("07:00"), at("07:00"), 99_999),
        (at("07:00"), at("08:00"), 1),
    ]


@pytest.mark.parametrize("job", ["running profit", "pickup waits"])
def test_single_fare_writes_one_row_to_large_partition(
    spark, zones, run, inbox, tmp_path, job
):
    path = tmp_path / "table"
    load_expenses = mock.Mock()
    load_expenses.return_value = expenses(
        spark, (at("2026-03-02").date(), "V1", 90, 10)
    )

    for num_vehicles in (100_000, 1):
        inbox.deliver(
            *(fare("08:00", 5, vehicle_id=f"V{n}") for n in range(num_vehicles))
        )
        stream = zones.label(inbox.stream(spark))
        if job == "running profit":
            table = running_profit.running_profit_table(spark, path)
            await_queries(
                running_profit.start_running_profit(stream, load_expenses, table, run)
            )
        else:
            table = pickup_waits.waits_table(spark, path)
            await_queries(pickup_waits.start_pickup_waits(stream, table, run))

    assert (
        sum(count_rows_per_file(path).values()) == 100_001
        and table.read().count() == 100_000
    )


def test_deduplication_scans_only_hour_partitions_in_batch(spark, run, inbox, tmp_path):
    table = unique_readings.unique_readings_table(spark, tmp_path / "sightings")
    inbox.deliver(reading("07:59:59"), reading("08:00"))
    await_queries(
        unique_readings.start_unique_readings(inbox.stream(spark), table, run)
    )
    # Deliberately corrupt the earlier hour's partition so that any batch reading it fails.
    next(tmp_path.glob("sightings/*/event_hour=7/*/*.parquet")).write_bytes(
        b"unreadable"
    )

    inbox.deliver(reading("08:00"), reading("08:01"))
    await_queries(
        unique_readings.start_unique_readings(inbox.stream(spark), table, run)
    )
    assert table.read_periods([(at("08:00").date(), 8)]).count() == 2


def test_out_of_order_files_produce_one_row_per_trip(
    spark, zones, run, inbox, tmp_path
):
    table = pickup_waits.waits_table(spark, tmp_path / "waits")
    pickup = reading("2026-03-04 00:02", "on_trip", trip_id="T1")
    for event, expected in (
        (pickup, []),
        (reading("23:59", "enroute", trip_id="T1"), [(180,)]),
    ):
        inbox.deliver(event)
        await_queries(
            pickup_waits.start_pickup_waits(
                zones.label(inbox.stream(spark)), table, run
            )
        )
        assert values(pickup_waits.dispatched_trips(table), "wait_seconds") == expected


def test_kafka_records_map_to_messages_with_distinct_ids(spark):
    # Synthetic rows matching the schema of Spark's Kafka source.
    kafka_df = spark.range(4).select(
        lit(b"V1").alias("key"),
        lit("é".encode()).alias("value"),
        expr("int(id % 2)").alias("partition"),
        expr("id div 2").alias("offset"),
        lit(at("08:00")).alias("timestamp"),
    )
    with mock.patch.object(
        DataStreamReader, "load", return_value=kafka_df
    ) as mock_load:
        messages_df = KafkaTopic("broker.example:9092", "telemetry").stream(
            spark, "unused"
        )

    assert mock_load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "telemetry",
        "startingOffsets": "latest",
        "failOnDataLoss": False,
        "maxRecordsPerPartition": 250_000,
    }
    assert values(messages_df, "message_key", "payload") == [("V1", "é")] * 4
    assert len(set(values(messages_df, "message_id"))) == 4
