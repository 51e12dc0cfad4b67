"""NaN-aware temperature comparisons and aggregates.

Spark orders NaN above every number, so a faulty probe would register as a high temperature. Here,
comparisons with NaN are false, and the minimum propagates NaN instead of ignoring it.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnan, lit, when

# Default alert thresholds, in degrees Fahrenheit.
HIGH_THRESHOLD = 30.0
FREEZING_THRESHOLD = 32.0
JUMP_THRESHOLD = 10.0


def is_finite(value: Column) -> Column:
    return (value > -math.inf) & (value < math.inf)


def is_above(value: Column, threshold: Column | float) -> Column:
    """Check that the value strictly exceeds the threshold; false if either is NaN."""
    return (value > threshold) & ~isnan(value)


def is_high(threshold: float = HIGH_THRESHOLD) -> Column:
    return is_above(col("temperature"), threshold)


def is_freezing(threshold: float = FREEZING_THRESHOLD) -> Column:
    return col("temperature") < threshold


def abs_temperature_change() -> Column:
    """Return the absolute change from ``last_temperature``, or null if that is missing."""
    return F.abs(col("temperature") - col("last_temperature"))


def is_jump(threshold: Column | float = JUMP_THRESHOLD) -> Column:
    """Check that the absolute change exceeds the threshold; false with no previous temperature."""
    return coalesce(is_above(abs_temperature_change(), threshold), lit(False))


def min_propagating_nan(column: str) -> Column:
    """Aggregate to the minimum, or NaN if any value is NaN. Treats -0.0 as less than 0.0."""
    value, minimum = col(column), F.min(column)
    has_negative_zero = bool_or((value == 0) & (F.pow(value, -1) < 0))
    nan_case = when(bool_or(isnan(value)), math.nan)
    return nan_case.when((minimum == 0) & has_negative_zero, -F.abs(minimum)).otherwise(
        minimum
    )
