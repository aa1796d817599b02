"""All payloads in this module, including the malformed ones, are synthetic test data."""

import json

from cabledger.operators.messages import decode, encode, parse_messages
from cabledger.schemas import MESSAGES, PAYLOAD_FIELDS, TRACKER_FIELDS
from tests import odd_fleet
from tests.support import (
    assert_same_rows,
    at,
    create_dataframe,
    readings,
    records,
    values,
)

TIMESTAMP_JSON_PREFIX = '{"timestamp": "2026-03-03T08:00:00"'


def messages(spark, payloads):
    return create_dataframe(
        spark,
        MESSAGES,
        ({"message_id": n, "payload": p} for n, p in enumerate(payloads)),
    )


def test_decode_assigns_rejection_reason_to_invalid_messages(spark):
    expected_reasons = {
        None: "empty",
        "": "empty",
        "   ": "empty",
        "hello": "malformed",
        "null": "malformed",
        "42": "malformed",
        TIMESTAMP_JSON_PREFIX: "malformed",
        TIMESTAMP_JSON_PREFIX + ', "fare": 1': "malformed",
        TIMESTAMP_JSON_PREFIX + "} trailing": "malformed",
        TIMESTAMP_JSON_PREFIX + "}, {}": "malformed",
        TIMESTAMP_JSON_PREFIX + "}]": "malformed",
        TIMESTAMP_JSON_PREFIX + "},null] junk": "malformed",
        TIMESTAMP_JSON_PREFIX + '},{"timestamp":"0"}] junk': "malformed",
        "[" + TIMESTAMP_JSON_PREFIX + "}]": "malformed",
        "{}": "no_timestamp",
        '{"timestamp": null}': "no_timestamp",
        '{"Timestamp": "2026-03-03T08:00:00"}': "no_timestamp",
        '{"inner": ' + TIMESTAMP_JSON_PREFIX + "}}": "no_timestamp",
        '{"timestamp": ""}': "bad_timestamp",
        '{"timestamp": "2026"}': "bad_timestamp",
        '{"timestamp": "2026-02-30T08:00:00"}': "bad_timestamp",
        '{"timestamp": "2026-03-03T25:00:00"}': "bad_timestamp",
        " " + TIMESTAMP_JSON_PREFIX + "}\n": None,
    }
    assert (
        dict(values(decode(messages(spark, expected_reasons)), "payload", "reason"))
        == expected_reasons
    )


def test_parses_timezone_offsets_and_fractional_seconds(spark):
    expected_times = {
        "2026-03-03T08:00:00": "08:00",
        "2026-03-03 08:00:00Z": "08:00",
        "2026-03-04T01:30:00+05:30": "20:00",
        "2026-03-02T23:00:00.125-03:00": "02:00:00.125",
    }
    parsed_df = parse_messages(
        messages(spark, (json.dumps({"timestamp": text}) for text in expected_times))
    )
    assert values(parsed_df, "event_seq", "event_time") == list(
        enumerate(map(at, expected_times.values()))
    )


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    payload = (
        '{"lat": "north", "fare": "NaN", "lon": 3, "status": " Idle", '
        + TIMESTAMP_JSON_PREFIX[1:]
        + "}"
    )
    parsed_df = parse_messages(messages(spark, [payload]))
    assert values(parsed_df, "lat", "fare", "lon", "status") == [
        (None, None, 3.0, " Idle")
    ]


def test_readings_round_trip_at_second_precision(spark):
    rows = odd_fleet.tables()["telemetry_readings"]
    encoded_df = encode(readings(spark, *rows))

    for message in records(encoded_df):
        payload = json.loads(message["payload"])
        assert list(payload) == list(PAYLOAD_FIELDS) == [*TRACKER_FIELDS, "timestamp"]
        assert payload["vehicle_id"] == message["message_key"]
        assert len(payload["timestamp"]) == 19 and "\n" not in message["payload"]
    expected_rows = (
        {**r, "event_time": r["event_time"].replace(microsecond=0)} for r in rows
    )
    assert_same_rows(records(parse_messages(encoded_df)), expected_rows)
