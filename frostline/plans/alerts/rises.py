"""Alert when a temperature starts rising and does not fall for ten seconds.

The same rule is implemented for arrival time, event time and processing (wall-clock) time.
"""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.readings import has_event_time, rise_message
from frostline.operators.alerts import (
    RISE_SECONDS,
    ends_rise,
    starts_rise,
    with_last_temperature,
    with_rise_timers,
)
from frostline.operators.picking import max_as_literal, latest_per_key
from frostline.operators.timeline import ARRIVAL_ORDER, Timeline, resume_timeline
from frostline.sinks.datasets import KeyedStore, AppendLog
from frostline.sources.tables import READING_LINES, READINGS
from frostline.storage import SharedPath, create_scratch_folder
from frostline.streaming.deadlines import (
    get_affected_state,
    arrival_clock,
    build_pending_state_writes,
)
from frostline.streaming.intake import PARSED_READINGS, start_lines_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay
from frostline.streaming.wall_clock import (
    COMMAND_SCHEMA,
    get_timer_job,
    get_fired_timers,
    timer_commands,
)

RISE_ALERTS = AppendLog(
    "alerts", "sensor_id string, alert_at timestamp_ntz, message string"
)
# Each sensor's latest reading, plus the reading with a pending timer and its due time.
RISE_STATE = KeyedStore(
    "rise_state",
    "sensor_id string, received_at timestamp_ntz, reading_id bigint, temperature double,"
    " due timestamp_ntz",
)
LAST_TEMPERATURES = KeyedStore(
    "last_temperatures", "sensor_id string, temperature double"
)
TIMER_COMMANDS = AppendLog("timer_commands", COMMAND_SCHEMA)


def start_rise_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    hold_seconds: int = RISE_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream over raw lines that emits parsed readings and arrival-time rise alerts.

    A line from any sensor advances the clock, so timers also fire for idle sensors.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        timeline = resume_timeline(
            get_affected_state(job, RISE_STATE, readings), readings.drop("ts")
        )
        timers = with_rise_timers(timeline, "received_at", hold_seconds)
        timers_or_latest = job.cache(timers.filter("due IS NOT NULL OR is_last"))
        now = arrival_clock(job, timers_or_latest)
        is_pending = col("due") > now
        new_state = timers_or_latest.withColumn("due", when(is_pending, col("due")))
        return {
            RISE_ALERTS: _to_alerts(timers_or_latest.filter(~is_pending)),
            PARSED_READINGS: readings,
            **build_pending_state_writes(RISE_STATE, new_state, isnotnull("due"), now),
        }

    return start_lines_stream(spark, source, output, process_batch, every)


def finish_rise_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Signal end of input to a rise job, fire its pending timers and return all alerts."""
    job = Job(spark, output)
    job.finish(
        lambda: {RISE_ALERTS: _to_alerts(job.read(RISE_STATE).filter(isnotnull("due")))}
    )
    return job.read(RISE_ALERTS)


def rise_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rises that lasted ten seconds in arrival time, or until the end of the input."""
    job = replay(spark, start_rise_alerts, data_dir, READING_LINES)
    return finish_rise_alerts(spark, job.output)


def rise_alert_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rises that lasted ten seconds in event time, regardless of delivery delays.

    Timers due after the maximum ``ts`` across all sensors do not fire.
    """
    readings = READINGS.load(spark, data_dir).filter(has_event_time())
    timers = with_rise_timers(
        Timeline.of(readings, ["sensor_id"], ["ts", *ARRIVAL_ORDER]), "ts"
    )
    return timers.filter(col("due") <= max_as_literal(readings, "ts")).select(
        "sensor_id",
        col("due").alias("alert_ts"),
        col("reading_id").alias("start_reading_id"),
        col("temperature").alias("start_temperature"),
    )


def start_rise_watch(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Start stage one of the wall-clock alert: reduce each batch to a timer command per sensor."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        timeline = resume_timeline(job.look_up(LAST_TEMPERATURES, readings), readings)
        is_new = col("is_new")
        commands = timer_commands(
            with_last_temperature(timeline),
            is_new & starts_rise(),
            is_new & ends_rise(),
        )
        rows = timeline.to_frame().drop("is_last")
        return {
            TIMER_COMMANDS: commands.withColumn(
                "command_no", lit(job.next_batch).cast("bigint")
            ),
            LAST_TEMPERATURES: latest_per_key(rows, timeline.keys, timeline.order),
            PARSED_READINGS: readings,
        }

    return start_lines_stream(spark, source, output, process_batch, every)


def start_rise_alarm(
    spark: SparkSession,
    output: str,
    *,
    hold_seconds: int = RISE_SECONDS,
    every: str = "1 second",
) -> StreamingQuery:
    """Start stage two of the wall-clock alert: run the commands in ``output`` in processing time.

    Alerts are written to ``output/alarm/alerts``, even while the source is idle.
    """

    def process_batch(job: Job, timers: DataFrame) -> Writes:
        return {RISE_ALERTS: timers.withColumn("message", rise_message())}

    folder = TIMER_COMMANDS.folder(output)
    SharedPath(spark, folder).make_folder()
    commands = spark.readStream.schema(COMMAND_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )
    fired_timers = get_fired_timers(commands, hold_seconds)
    return get_timer_job(spark, output).start(
        fired_timers, process_batch, every, has_timers=True
    )


def rise_alert_wall_clock(
    spark: SparkSession,
    data_dir: str,
    hold_seconds: int = RISE_SECONDS,
    batches: int = 3,
    pause_seconds: float = RISE_SECONDS / 2,
) -> DataFrame:
    """Replay the lines in batches while wall-clock timers run, and return the alerts.

    Rise duration is measured in processing time, so the result depends on execution speed.
    """
    output = create_scratch_folder(spark, "watch")
    alarm_query = start_rise_alarm(spark, output, hold_seconds=hold_seconds)
    options = {
        "batches": batches,
        "after_each": partial(alarm_query.awaitTermination, pause_seconds),
    }
    try:
        watch_job = replay(
            spark, start_rise_watch, data_dir, READING_LINES, output=output, **options
        )
        if watch_job.next_batch:
            timers_set_at = _wait_for_trigger(alarm_query, datetime.now(UTC))
            _wait_for_trigger(
                alarm_query, timers_set_at + timedelta(seconds=hold_seconds)
            )
    finally:
        alarm_query.stop()
    return get_timer_job(spark, output).read(RISE_ALERTS)


def _wait_for_trigger(query: StreamingQuery, after: datetime) -> datetime:
    """Block until a trigger that started after ``after`` completes, and return its start time."""
    while not query.awaitTermination(0.1):
        progress = query.lastProgress
        if (
            progress
            and (started_at := datetime.fromisoformat(progress.timestamp)) > after
        ):
            return started_at
    raise RuntimeError("the alarm was stopped before its timers ran out")


def _to_alerts(timers: DataFrame) -> DataFrame:
    return timers.withColumns({"alert_at": col("due"), "message": rise_message()})
