"""Check queries that have no SQL equivalent against expected results computed row by row."""

import json
import math
from operator import itemgetter

import pytest

from cabledger.queries import catalog, duckdb_sql
from cabledger.schemas import TRACKER_FIELDS
from tests import odd_fleet
from tests.brute_force import group_rows
from tests.support import (
    NOW,
    assert_same_rows,
    data_folder,
    records,
    run_sql,
    write_snapshot,
)

zone_hour_key = itemgetter("window_start", "zone")
zone_day_key = itemgetter("event_date", "zone")


@pytest.fixture(scope="module", params=["sample", "odd"])
def snapshot(request, tmp_path_factory):
    if request.param == "sample":
        return data_folder("sf0.01")
    return write_snapshot(tmp_path_factory.mktemp("odd"), odd_fleet.tables())


@pytest.fixture(scope="module")
def answer(spark, snapshot):
    return lambda name: records(catalog()[name](spark, snapshot))


@pytest.fixture(scope="module")
def exact(snapshot):
    return lambda name: records(run_sql(snapshot, duckdb_sql(name)))


def pair_with_expected(rows: list[dict], expected_by_key: dict, key_fn) -> list[tuple]:
    """Pair each row with its expected value, asserting that the keys match exactly."""
    assert sorted(map(key_fn, rows)) == sorted(expected_by_key)
    return [(row, expected_by_key[key_fn(row)]) for row in rows]


def assert_is_quantile(estimate, samples: list, quantile: float, slack: float) -> None:
    assert estimate in samples
    assert sum(sample <= estimate for sample in samples) >= (quantile - slack) * len(
        samples
    )
    assert sum(sample < estimate for sample in samples) <= (quantile + slack) * len(
        samples
    )


def test_delay_quantiles_are_within_rank_tolerance(answer, exact):
    readings_by_day = group_rows(
        exact("dated_readings"), lambda row: row["arrived_at"].date()
    )
    for row, day_readings in pair_with_expected(
        answer("arrival_delay_quantiles"), readings_by_day, itemgetter("arrival_date")
    ):
        delays = [
            (reading["arrived_at"] - reading["event_time"]).total_seconds()
            for reading in day_readings
        ]
        assert (row["readings"], row["max_delay"]) == (len(delays), max(delays))
        for column, quantile in {
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
            "p999": 0.999,
        }.items():
            assert_is_quantile(row[column], delays, quantile, slack=0.0005)


def test_encoded_messages_decode_to_original_readings(answer, exact):
    messages = answer("telemetry_encode")
    assert_same_rows(
        ({**json.loads(message.pop("payload")), **message} for message in messages),
        (
            {
                **{name: row[name] for name in ("event_seq", *TRACKER_FIELDS)},
                "message_key": row["vehicle_id"],
                "timestamp": f"{row['event_time']:%Y-%m-%dT%H:%M:%S}",
            }
            for row in exact("dated_readings")
        ),
    )


def test_live_topic_ingest_consumes_every_message_after_backlog(answer, exact):
    batches = answer("live_topic_ingest")
    sorted_messages = sorted(exact("decoded_messages"), key=itemgetter("arrived_at"))
    consumed_ids = {
        row["message_id"]
        for row in sorted_messages[-sum(b["messages"] for b in batches) :]
    }
    valid_ids = {row["message_id"] for row in exact("parse_telemetry")}
    assert len(consumed_ids) == pytest.approx(len(sorted_messages) * 2 / 3, rel=0.05)
    assert min(batch["first_position"] for batch in batches) == min(consumed_ids)
    assert sum(batch["readings"] for batch in batches) == len(consumed_ids & valid_ids)
