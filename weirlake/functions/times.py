"""Exact UTC date and time arithmetic on epoch values, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    try_multiply,
    try_subtract,
    unix_micros,
)

from weirlake.functions.columns import as_column

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
HOUR_MS = HOUR_US // 1000
DAY_MS = DAY_US // 1000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(timestamp: datetime | str) -> int:
    """Convert a datetime or ISO string to epoch microseconds. Naive values are treated as UTC."""
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return duration_to_micros(timestamp - _EPOCH)


def timestamp_literal(timestamp: datetime | str) -> Column:
    return timestamp_micros(lit(epoch_micros(timestamp)))


def duration_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_to(column: Column | str, step: int) -> Column:
    """Round ``column`` down to a multiple of ``step``, returning null on overflow."""
    return try_subtract(column, pmod(column, lit(step)))


def floor_div(column: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    truncated = call_function("div", column, lit(divisor))
    return truncated - (as_column(column) % divisor < 0).cast("int")


def millis_to_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null if out of range."""
    return timestamp_micros(try_multiply(millis, lit(1000)))


def micros_to_date(micros: Column | str) -> Column:
    return date_from_unix_date(floor_div(micros, DAY_US))


def timestamp_to_date(timestamp: Column | str) -> Column:
    return micros_to_date(unix_micros(timestamp))


def micros_to_month(micros: Column | str) -> Column:
    """Convert epoch microseconds to the first day of the UTC month."""
    return trunc(micros_to_date(micros), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the UTC hour."""
    return timestamp_micros(floor_to(unix_micros(timestamp), HOUR_US))
