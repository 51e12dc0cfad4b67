"""Freeze alerts: per reading, throttled, grouped into episodes, and after a temperature jump."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import MINUTE, interval_seconds
from frostline.functions.readings import (
    freeze_message,
    is_complete,
    has_finite_temperature,
)
from frostline.functions.temperatures import FREEZING_THRESHOLD, is_freezing, is_jump
from frostline.operators.rolling import value_where
from frostline.operators.routing import connect_streams, split_freezing_alerts, union
from frostline.operators.scans import next_non_null, running_sum, total
from frostline.operators.timeline import ARRIVAL_ORDER, resume_timeline
from frostline.operators.timers import run_timers
from frostline.sinks.datasets import TOMBSTONE_COL, KeyedStore, AppendLog
from frostline.sources.tables import READING_LINES, READINGS
from frostline.streaming.deadlines import (
    get_affected_state,
    arrival_clock,
    build_pending_state_writes,
)
from frostline.streaming.intake import start_lines_stream, start_readings_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

MAIN_OUTPUT = AppendLog("main", READINGS.schema)
FREEZING_ALERTS = AppendLog("freezing_alerts", "reading_id bigint, message string")

SENT_ALERTS = AppendLog(
    "sent_alerts",
    "reading_id bigint, sensor_id string, sent_at timestamp_ntz, message string, held_back bigint",
)
# Each sensor's last sent alert, and its count of freezing readings since then (inclusive).
LAST_SENT = KeyedStore(
    "last_sent", "sensor_id string, received_at timestamp_ntz, readings bigint"
)

_EPISODE_SCHEMA = (
    "first_reading_id bigint, sensor_id string, started_at timestamp_ntz,"
    " recovered_at timestamp_ntz, reading_count bigint, min_temperature double"
)
ENDED_EPISODES = AppendLog("ended_episodes", _EPISODE_SCHEMA)
OPEN_EPISODES = KeyedStore("open_episodes", _EPISODE_SCHEMA)

JUMP_FREEZE_MATCHES = AppendLog(
    "matches",
    "jump_reading_id bigint, sensor_id string, jump_temperature double, freeze_reading_id bigint,"
    " freeze_temperature double",
)
# Each sensor's last reading, and its unmatched jumps that have not yet expired.
PENDING_JUMPS = KeyedStore(
    "waiting_jumps",
    "sensor_id string, received_at timestamp_ntz, reading_id bigint, temperature double,"
    " is_waiting boolean",
)


def start_freeze_side_output(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    limit: float = FREEZING_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Parse lines, routing freezing readings to an alert side output and the rest to main."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        main_df, alerts_df = split_freezing_alerts(readings, limit)
        return {MAIN_OUTPUT: main_df, FREEZING_ALERTS: alerts_df}

    return start_lines_stream(spark, source, output, process_batch, every)


def freeze_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line as a reading or a freeze alert, tagged with its output ``channel``."""
    job = replay(spark, start_freeze_side_output, data_dir, READING_LINES)
    tagged_df = connect_streams(
        job.read(MAIN_OUTPUT).withColumn("channel", lit("main")),
        job.read(FREEZING_ALERTS).withColumn("channel", lit("freezing alert")),
    )
    line_id = col("reading_id").alias("line_id")
    return tagged_df.select(
        line_id, "channel", "sensor_id", "ts", "temperature", "message"
    )


def start_freeze_throttle(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    quiet_seconds: int = MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Send a freeze alert, then suppress further alerts for that sensor for ``quiet_seconds``."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        freezing_df = readings.filter(is_complete() & is_freezing()).drop(
            "ts", "temperature"
        )
        new_df = freezing_df.withColumn("readings", lit(1))
        timeline = resume_timeline(job.look_up(LAST_SENT, new_df), new_df)
        # A reverse running count per sensor gives the number of readings between sent alerts.
        # Its value on the last sent alert is the state that the next batch needs.
        counted = timeline.scan(
            through=running_sum("readings"), overall=total("readings")
        )
        remaining_count = col("overall") - col("through") + col("readings")
        counted = counted.with_columns(readings=remaining_count).drop(
            "through", "overall"
        )
        timers_df = run_timers(counted, "received_at", quiet_seconds, starts=lit(True))

        # A plain window is safe here: even a hot key has only one sent alert per quiet period.
        alert_window = Window.partitionBy("sensor_id").orderBy("received_at")
        suppressed_count = lag("readings").over(alert_window) - col("readings") - 1
        window_cols = {
            "held_back": coalesce(suppressed_count, lit(0)),
            "is_last": lead("readings").over(alert_window).isNull(),
        }
        sent_df = job.cache(timers_df.filter(isnotnull("due")).withColumns(window_cols))
        alert_cols = {"sent_at": col("received_at"), "message": freeze_message()}
        return {
            SENT_ALERTS: sent_df.filter("is_new").withColumns(alert_cols),
            LAST_SENT: sent_df.filter("is_last"),
        }

    return start_readings_stream(spark, source, output, process_batch, every)


def freeze_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one freeze alert per sensor per minute and the number suppressed before it."""
    return replay(spark, start_freeze_throttle, data_dir, READINGS).read(SENT_ALERTS)


def start_freeze_episodes(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Group each sensor's consecutive freezing readings into episodes that end on recovery."""
    return start_readings_stream(spark, source, output, _track_episodes, every)


def freeze_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all freeze episodes; ``recovered_at`` is null for those still open."""
    job = replay(spark, start_freeze_episodes, data_dir, READINGS)
    return union(job.read(ENDED_EPISODES), job.read(OPEN_EPISODES))


def start_jump_then_freeze(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    within_seconds: int = MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Match each jump to its sensor's next freezing reading, at most ``within_seconds`` later."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.filter(has_finite_temperature()).drop("ts")
        timeline = resume_timeline(
            get_affected_state(job, PENDING_JUMPS, readings), readings
        )
        freeze_event = when(
            col("is_new") & is_freezing(), struct(*ARRIVAL_ORDER, "temperature")
        )
        flagged = (
            timeline.with_previous(last_temperature="temperature")
            .scan(freeze=next_non_null(freeze_event))
            .with_columns(jumped=coalesce("is_waiting", is_jump()))
        )
        candidates_df = job.cache(flagged.to_frame().filter("jumped OR is_last"))

        now = arrival_clock(job, candidates_df)
        deadline = col("received_at") + interval_seconds(within_seconds)
        is_unmatched = col("jumped") & isnull("freeze")
        state_df = candidates_df.withColumn(
            "is_waiting", is_unmatched & (deadline >= now)
        )
        matches_df = candidates_df.filter(
            col("jumped") & (col("freeze.received_at") <= deadline)
        ).select(
            col("reading_id").alias("jump_reading_id"),
            "sensor_id",
            col("temperature").alias("jump_temperature"),
            col("freeze.reading_id").alias("freeze_reading_id"),
            col("freeze.temperature").alias("freeze_temperature"),
        )
        state_writes = build_pending_state_writes(
            PENDING_JUMPS, state_df, col("is_waiting"), now
        )
        return {JUMP_FREEZE_MATCHES: matches_df, **state_writes}

    return start_readings_stream(spark, source, output, process_batch, every)


def jump_then_freeze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jumps followed within a minute by a freezing reading from the same sensor."""
    return replay(spark, start_jump_then_freeze, data_dir, READINGS).read(
        JUMP_FREEZE_MATCHES
    )


def _track_episodes(job: Job, readings: DataFrame) -> Writes:
    new_df = readings.filter(has_finite_temperature()).withColumn(
        "reading_count", lit(1)
    )
    # Prepend each open episode as a single freezing reading with the episode's reading count.
    open_episodes_df = job.look_up(OPEN_EPISODES, new_df).withColumnsRenamed(
        {
            "first_reading_id": "reading_id",
            "started_at": "received_at",
            "min_temperature": "temperature",
        }
    )
    is_freezing_now = is_freezing()
    was_freezing = coalesce("froze", lit(False))
    is_episode_start = is_freezing_now & ~was_freezing
    is_thawed = (~is_freezing_now).cast("int")
    episodes_df = (
        resume_timeline(open_episodes_df, new_df)
        .with_previous(froze=is_freezing_now)
        .scan(thawed=running_sum(is_thawed))
        .to_frame()
        .filter(is_freezing_now | was_freezing)
        .groupBy("sensor_id", (col("thawed") - is_thawed).alias("thawed_before"))
        .agg(
            value_where(is_episode_start, "reading_id").alias("first_reading_id"),
            value_where(is_episode_start, "received_at").alias("started_at"),
            value_where(~is_freezing_now, "received_at").alias("recovered_at"),
            F.sum(when(is_freezing_now, col("reading_count"))).alias("reading_count"),
            F.min("temperature").alias("min_temperature"),
        )
    )
    episodes_df = job.cache(episodes_df)
    has_ended = isnotnull("recovered_at")
    # Only the episode before a sensor's first non-freezing reading can already be in the store.
    state_updates_df = episodes_df.filter(~has_ended | (col("thawed_before") == 0))
    return {
        ENDED_EPISODES: episodes_df.filter(has_ended),
        OPEN_EPISODES: state_updates_df.withColumn(TOMBSTONE_COL, has_ended),
    }
