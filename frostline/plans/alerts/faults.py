"""Detect sensors that have stopped reporting or are stuck on the same value."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lead, struct
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import MINUTE, floor_to, interval_seconds, to_epoch
from frostline.functions.readings import is_complete, has_finite_temperature
from frostline.operators.picking import aggregate_sorted, max_as_literal
from frostline.operators.rolling import runs
from frostline.operators.routing import split_side_output, union
from frostline.operators.timeline import ARRIVAL_ORDER, build_arrival_timeline
from frostline.sinks.datasets import AppendLog, SnapshotStore
from frostline.sources.tables import READINGS
from frostline.streaming.intake import start_readings_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

SILENCE_ALERTS = AppendLog(
    "alerts",
    "last_reading_id bigint, sensor_id string, last_temperature double, alert_at timestamp_ntz",
)
# The last reading of each sensor whose timer is still running.
RUNNING_TIMERS = SnapshotStore(
    "running_timers",
    "sensor_id string, received_at timestamp_ntz, reading_id bigint, temperature double",
)

SILENCE_SECONDS = 5 * MINUTE
MIN_STUCK_READINGS = 20


def start_silence_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    silence_seconds: int = SILENCE_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Emit one alert each time a sensor sends no readings for ``silence_seconds``.

    Any sensor's reading advances the clock, so alerts do not wait for the silent sensor to resume.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        due = col("received_at") + interval_seconds(silence_seconds)
        combined_df = union(
            job.read(RUNNING_TIMERS), readings.filter(is_complete()).drop("ts")
        )
        last_per_bucket_df = _get_last_reading_per_bucket(combined_df, silence_seconds)
        timers_df = job.cache(
            last_per_bucket_df.filter(isnull("next_at") | (col("next_at") >= due))
        )
        running_df, fired_df = split_side_output(
            timers_df, due <= max_as_literal(timers_df, "received_at")
        )
        alerts_df = fired_df.withColumn("alert_at", due).withColumnsRenamed(
            {"reading_id": "last_reading_id", "temperature": "last_temperature"}
        )
        return {SILENCE_ALERTS: alerts_df, RUNNING_TIMERS: running_df}

    return start_readings_stream(spark, source, output, process_batch, every)


def silent_sensor_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert with the sensor's last reading each time it was silent for five minutes."""
    return replay(spark, start_silence_alerts, data_dir, READINGS).read(SILENCE_ALERTS)


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Return long runs of identical temperatures per sensor, which the jump alert cannot detect."""
    readings = READINGS.load(spark, data_dir).filter(has_finite_temperature())
    stuck_runs_df = runs(build_arrival_timeline(readings), "temperature").filter(
        col("reading_count") >= min_readings
    )
    return stuck_runs_df.select(
        col("reading_id").alias("first_reading_id"),
        "sensor_id",
        "temperature",
        "reading_count",
        col("received_at").alias("started_at"),
        "ended_at",
    )


def _get_last_reading_per_bucket(readings: DataFrame, bucket_seconds: int) -> DataFrame:
    """Return each sensor's last reading per time bucket, with its next arrival time as ``next_at``.

    A gap of ``bucket_seconds`` cannot fit inside a bucket, so only a bucket's last reading can
    start one. The window function sees one row per bucket, however many readings a sensor sends.
    """
    buckets_df = aggregate_sorted(
        readings.withColumn(
            "stretch", floor_to(to_epoch(col("received_at")), bucket_seconds)
        ),
        ["sensor_id", "stretch"],
        F.min("received_at").alias("first_at"),
        F.max(struct(*ARRIVAL_ORDER, "temperature")).alias("last"),
    )
    next_at = lead("first_at").over(Window.partitionBy("sensor_id").orderBy("stretch"))
    return buckets_df.select("sensor_id", "last.*", next_at.alias("next_at"))
