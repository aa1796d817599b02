"""UTC date and time helpers. They use epoch offsets to be independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc_now() -> datetime:
    """Return the current UTC time. Jobs call this once so the whole run shares one timestamp."""
    return datetime.now(timezone.utc)


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def date_range(start: date, end: date) -> tuple[date, ...]:
    """Return the dates from `start` to `end`, inclusive."""
    return tuple(start + offset * DAY for offset in range((end - start).days + 1))


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a UTC timestamp literal."""
    return lit(to_utc(moment))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, the unit used by `micros_between`."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / (period // SECOND))


def period_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(index.cast("bigint") * (period // SECOND))


def hour_number(moment: datetime) -> int:
    """Return the hourly `period_index` of a Python datetime."""
    return int(to_utc(moment).timestamp() // (HOUR // SECOND))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return period_start(period_index(timestamp, HOUR), HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def utc_date(timestamp: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return expr(utc_date_sql(timestamp))


def utc_date_sql(timestamp: str) -> str:
    """Return the SQL equivalent of `utc_date` for a timestamp expression."""
    return (
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY // SECOND})))"
    )


def format_utc_timestamp(timestamp: str) -> Column:
    """Format a timestamp in UTC, e.g. "2026-03-01 08:00:00"."""
    return expr(
        f"string(timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970'))"
    )


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return period_start(unix_date(day), DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference `end - start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` after truncating both timestamps to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in whole minutes, rounding half away from zero."""
    exact_minutes = micros_between(start, end).cast("decimal(20,0)") / to_micros(MINUTE)
    return F.round(exact_minutes).cast("bigint")
