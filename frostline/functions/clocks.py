"""Arithmetic on epoch seconds and UTC ``timestamp_ntz`` values.

Spark's built-in truncation and conversion functions use the session time zone and shift values
around daylight-saving transitions. These helpers use interval arithmetic, which is independent of
the time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, timestamp_seconds, unix_micros, when

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sensor clocks are unsigned 32-bit counters; out-of-range values (e.g. milliseconds) are invalid.
EVENT_TIME_LIMIT = 2**32


def is_event_time(ts: Column) -> Column:
    return (ts >= 0) & (ts < EVENT_TIME_LIMIT)


def interval_seconds(seconds: Column | int) -> Column:
    """Return an interval of the given number of seconds."""
    return expr("INTERVAL 1 SECOND") * seconds


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def from_epoch(epoch_seconds: Column) -> Column:
    return _epoch() + interval_seconds(epoch_seconds)


def to_epoch(timestamp: Column) -> Column:
    """Return whole seconds since the epoch, rounded down."""
    truncated = (timestamp - _epoch()).cast("bigint")
    return when(timestamp >= _epoch(), truncated).otherwise(
        truncated - (from_epoch(truncated) > timestamp).cast("bigint")
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a time-zone-aware timestamp."""
    return timestamp_seconds((timestamp - _epoch()).cast("decimal(18, 6)"))


def floor_to(value: Column, step: int, offset: int = 0) -> Column:
    """Round the value down to the nearest ``offset + k * step``."""
    return value - pmod(value - offset, lit(step))


def period_start(timestamp: Column, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    return from_epoch(floor_to(to_epoch(timestamp), period_seconds))


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
