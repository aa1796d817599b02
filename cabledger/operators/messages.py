"""Convert between JSON messages and typed readings. All functions support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    trim,
    when,
    xxhash64,
)

from cabledger.functions.text import parse_timestamp
from cabledger.schemas import (
    PAYLOAD_FIELDS,
    QUARANTINE,
    READINGS,
    TRACKER_FIELDS,
    to_ddl,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def decode(messages: DataFrame) -> DataFrame:
    """Parse payloads, adding the tracker fields, `event_time` and a rejection `reason`.

    `reason` is set only if a message has no valid event time. Any other invalid field becomes
    null without rejecting the message.
    """
    # `from_json` ignores text after the first value, so wrap the payload in an array that ends in
    # a sentinel (its hash). The sentinel is second only if the payload is one complete value.
    sentinel = xxhash64("payload").cast("string")
    parsed_array = from_json(
        concat(lit("["), "payload", lit(',{"timestamp":"'), sentinel, lit('"}]')),
        f"array<struct<{to_ddl(PAYLOAD_FIELDS)}>>",
        _STRICT_JSON,
    )
    body = when(get("_pair", 1)["timestamp"] == sentinel, get("_pair", 0))
    reason = (
        when(isnotnull("_time"), None)
        .when(isnotnull("_body.timestamp"), "bad_timestamp")
        .when(isnotnull("_body"), "no_timestamp")
        .when(trim("payload") != "", "malformed")
        .otherwise("empty")
    )
    decoded = struct(
        *(col(f"_body.{field}").alias(field) for field in TRACKER_FIELDS),
        col("_time").alias("event_time"),
        reason.alias("reason"),
    )
    # The `inline` generator blocks predicate pushdown, so filters do not parse the JSON again.
    return (
        messages.withColumn("_pair", parsed_array)
        .withColumn("_body", body)
        .withColumn("_time", parse_timestamp(col("_body.timestamp")))
        .select(*messages.columns, inline(array(decoded)))
    )


def extract_valid_readings(decoded: DataFrame) -> DataFrame:
    """Return the valid readings from decoded messages, renaming `message_id` to `event_seq`."""
    valid_messages = decoded.filter(isnull("reason"))
    return valid_messages.withColumnRenamed("message_id", "event_seq").select(*READINGS)


def rejected(decoded: DataFrame) -> DataFrame:
    """Return rejected messages in their original form, with the rejection reason."""
    return decoded.filter(isnotnull("reason")).select(*QUARANTINE)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse raw messages and return the valid readings."""
    return extract_valid_readings(decode(messages))


def encode(readings: DataFrame) -> DataFrame:
    """Encode readings as tracker messages: keyed by vehicle, explicit nulls, second precision."""
    body = struct(*TRACKER_FIELDS, col("event_time").alias("timestamp"))
    return readings.select(
        col("event_seq").alias("message_id"),
        col("vehicle_id").alias("message_key"),
        to_json(body, _JSON_WRITE_OPTIONS).alias("payload"),
        "arrived_at",
    )
