"""Alert rules for temperature jumps and continuous rises between consecutive sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from frostline.functions.clocks import interval_seconds
from frostline.functions.temperatures import is_above
from frostline.operators.timeline import Timeline
from frostline.operators.timers import run_timers

# How long a temperature must go without falling before the rise alert fires.
RISE_SECONDS = 10


def with_last_temperature(
    timeline: Timeline, *, unset: float | None = None, forget_after: int | None = None
) -> Timeline:
    """Add ``last_temperature`` and ``last_received_at`` from the sensor's previous reading.

    ``last_temperature`` defaults to ``unset`` for the first reading, and for any reading received
    at least ``forget_after`` seconds after the previous one.
    """
    timeline = timeline.with_previous(
        last_temperature="temperature", last_received_at="received_at"
    )
    previous = col("last_temperature")
    if forget_after is not None:
        expires_at = col("last_received_at") + interval_seconds(forget_after)
        previous = when(col("received_at") >= expires_at, None).otherwise(previous)
    return timeline.with_columns(
        last_temperature=coalesce(previous, lit(unset).cast("double"))
    )


def starts_rise() -> Column:
    """Return whether a reading is above the previous one, which defaults to 0.0."""
    return is_above(col("temperature"), _last_or_zero())


def ends_rise() -> Column:
    """Return whether a reading is below the previous one, or the previous one is exactly 0.0.

    NaN is never considered lower than another value.
    """
    return is_above(_last_or_zero(), col("temperature")) | (_last_or_zero() == 0.0)


def with_rise_timers(
    timeline: Timeline, clock: str, hold_seconds: int = RISE_SECONDS
) -> DataFrame:
    """Add ``last_temperature``, and set ``due`` on readings whose timer is never cancelled.

    A reading that starts a rise sets the timer if none is running. Otherwise, a reading that ends
    a rise cancels it.

    When resuming a timeline, carry over each sensor's last reading and the reading whose timer is
    still running, including its ``due``.
    """
    starts, stops = starts_rise(), ends_rise()
    if "is_new" in timeline.order:
        starts = when(col("is_new"), starts).otherwise(isnotnull("due"))
        stops = col("is_new") & stops
    timeline = timeline.with_previous(last_temperature="temperature")
    return run_timers(timeline, clock, hold_seconds, starts=starts, stops=stops)


def _last_or_zero() -> Column:
    return coalesce("last_temperature", lit(0.0))
