"""Validation predicates for readings, and text formatting for readings and alerts."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, isnotnull, lit, when

from frostline.functions.clocks import from_epoch, is_event_time, timestamp_ntz_literal
from frostline.functions.numbers import double_text
from frostline.functions.temperatures import is_finite

# Downstream consumers match on these formats. The rise message means "temperature keeps rising".
RECORD_FORMAT = "SensorReading({},{},{})"
LINE_FORMAT = "{}, {}, {}"
FREEZE_MESSAGE_FORMAT = "freezing alert for {}"
RISE_MESSAGE_FORMAT = "sensor_{}温度连续上升"

# Id prefix of monitored sensors. Note that it also matches sensor_10 and sensor_17.
WATCHED_PREFIX = "sensor_1"

# Measurement range of a working probe, in degrees Fahrenheit.
PLAUSIBLE_RANGE = (-100.0, 300.0)

# By default, models train on readings received before this cutoff and score the rest.
TRAINING_END = datetime(2025, 3, 12)


def is_complete() -> Column:
    """Check that sensor id, timestamp and temperature are non-null. The temperature may be NaN."""
    return isnotnull("sensor_id") & isnotnull("ts") & isnotnull("temperature")


def has_finite_temperature() -> Column:
    """Check that the reading is complete and its temperature is finite."""
    return is_complete() & is_finite(col("temperature"))


def is_plausible() -> Column:
    """Check that the reading is complete and its temperature is within ``PLAUSIBLE_RANGE``."""
    return is_complete() & col("temperature").between(*PLAUSIBLE_RANGE)


def has_event_time() -> Column:
    """Check that the reading is complete and ``ts`` is a valid event time."""
    return is_complete() & is_event_time(col("ts"))


def is_watched(prefix: str = WATCHED_PREFIX) -> Column:
    return col("sensor_id").startswith(prefix)


def received_before(cutoff: datetime) -> Column:
    return col("received_at") < timestamp_ntz_literal(cutoff)


def event_time() -> Column:
    """Convert ``ts`` to a UTC ``timestamp_ntz``, or null if it is out of range."""
    return when(is_event_time(col("ts")), from_epoch(col("ts")))


def arrival_day() -> Column:
    return col("received_at").cast("date")


def record_text() -> Column:
    """Format the reading for publishing and printing."""
    return _format_reading(RECORD_FORMAT)


def line_text() -> Column:
    """Serialize the reading as a line in the input format."""
    return _format_reading(LINE_FORMAT)


def freeze_message() -> Column:
    return format_template(FREEZE_MESSAGE_FORMAT, col("sensor_id"))


def rise_message() -> Column:
    return format_template(RISE_MESSAGE_FORMAT, col("sensor_id"))


def tuple_text(*values: Column) -> Column:
    """Format the values as ``(first,second)``."""
    return format_template(f"({','.join('{}' for _ in values)})", *values)


def format_template(template: str, *values: Column) -> Column:
    """Substitute one value for each ``{}`` placeholder using plain concatenation."""
    prefix, *literals = template.split("{}")
    parts = [lit(prefix)]
    for value, literal in zip(values, literals, strict=True):
        parts += [value.cast("string"), lit(literal)]
    return concat(*parts)


def _format_reading(template: str) -> Column:
    return format_template(
        template, col("sensor_id"), col("ts"), double_text(col("temperature"))
    )
