"""Per-sensor processing-time timers.

All readings in a micro-batch share the same processing time, so their effect on a timer reduces to
a single command. Pre-aggregating them protects the stateful operator from hot keys: it receives
one row per sensor per batch and relies on Spark's timers to track expiry.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from frostline.functions.clocks import to_utc_ntz
from frostline.operators.rolling import value_where
from frostline.operators.scans import next_non_null
from frostline.operators.timeline import Timeline
from frostline.session import register_module_by_value
from frostline.streaming.job import Job

register_module_by_value(__name__)

COMMAND_SCHEMA = (
    "sensor_id string, command_no bigint, cancels boolean, runs_if_idle boolean,"
    " runs_if_running boolean"
)


def get_timer_job(spark: SparkSession, output: str) -> Job:
    """Return the timer job that consumes the commands written by the job at ``output``."""
    return Job(spark, f"{output}/alarm")


def timer_commands(timeline: Timeline, is_start: Column, is_stop: Column) -> DataFrame:
    """Reduce each sensor's rows to one timer command, assuming no time elapses between rows.

    An ``is_start`` row starts the timer if it is idle; otherwise, an ``is_stop`` row cancels it.
    A row matching exactly one condition sets the timer's state; a row matching both toggles it.
    """
    decision = when(is_start != is_stop, is_start)
    is_final = isnull("_later_decision")
    aggregated_df = (
        timeline.scan(_later_decision=next_non_null(decision))
        .with_columns(_decision=decision)
        .to_frame()
        .filter(is_start | is_stop)
        .groupBy("sensor_id")
        .agg(
            bool_or(is_stop).alias("cancels"),
            value_where(is_final, "_decision").alias("_decided"),
            (count_if(is_final & is_start & is_stop) % 2 == 1).alias("_flipped"),
        )
    )

    def is_running_after(was_running: bool) -> Column:
        return coalesce("_decided", lit(was_running)) != col("_flipped")

    outcomes = {
        "runs_if_idle": is_running_after(False),
        "runs_if_running": is_running_after(True),
    }
    return aggregated_df.withColumns(outcomes).drop("_decided", "_flipped")


def get_fired_timers(commands_df: DataFrame, hold_seconds: int) -> DataFrame:
    """Apply a command stream and return ``sensor_id`` and ``alert_at`` for each expired timer."""
    fired_df = commands_df.groupBy("sensor_id").transformWithState(
        SensorTimer(hold_seconds * 1000),
        "sensor_id string, due bigint",
        "append",
        "processingTime",
    )
    return fired_df.select(
        "sensor_id", to_utc_ntz(timestamp_millis("due")).alias("alert_at")
    )


class SensorTimer(StatefulProcessor):
    """Applies a sensor's commands to a processing-time timer, in order and exactly once."""

    def __init__(self, hold_ms: int):
        self._hold_ms = hold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._state = handle.getValueState("timer", "command_no bigint, due bigint")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        last_command_no, registered_expiry = self._state.get() or (-1, None)
        expiry = registered_expiry
        # Spark processes input rows before expired timers, so fire an overdue timer first.
        if expiry is not None and expiry <= now:
            yield Row(sensor_id=key[0], due=expiry)
            expiry = None
        for command in sorted(rows, key=lambda row: row.command_no):
            if command.command_no > last_command_no:
                last_command_no = command.command_no
                expiry = self._due_after(command, expiry, now)
        if registered_expiry not in (None, expiry):
            self._timers.deleteTimer(registered_expiry)
        if expiry not in (None, registered_expiry):
            self._timers.registerTimer(expiry)
        self._state.update((last_command_no, expiry))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        last_command_no, expiry = self._state.get()
        if expiry == expiredTimerInfo.getExpiryTimeInMs():
            self._state.update((last_command_no, None))
            yield Row(sensor_id=key[0], due=expiry)

    def _due_after(self, command: Row, expiry: int | None, now: int) -> int | None:
        if expiry is not None and not command.cancels:
            return expiry
        should_run = command.runs_if_idle if expiry is None else command.runs_if_running
        return now + self._hold_ms if should_run else None
