"""Alert when the change from a sensor's previous temperature exceeds a threshold.

The variants differ only in the baseline they use when there is no previous temperature.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import MINUTE, interval_seconds
from frostline.functions.readings import (
    is_complete,
    has_finite_temperature,
    has_event_time,
)
from frostline.functions.temperatures import JUMP_THRESHOLD, is_finite, is_jump
from frostline.operators.alerts import with_last_temperature
from frostline.operators.picking import max_as_literal
from frostline.operators.timeline import resume_timeline
from frostline.operators.windows import TUMBLING, Windows
from frostline.sinks.datasets import TOMBSTONE_COL, KeyedStore, AppendLog
from frostline.sources.tables import READING_LINES, READINGS, TEMPERATURES
from frostline.streaming.intake import (
    PARSED_READINGS,
    start_lines_stream,
    start_readings_stream,
)
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

JUMP_ALERTS = AppendLog(
    "alerts",
    "reading_id bigint, sensor_id string, last_temperature double, temperature double,"
    " is_first_reading boolean",
)
LAST_TEMPERATURES = KeyedStore(
    "last_temperatures",
    "sensor_id string, received_at timestamp_ntz, temperature double",
)


def start_line_jump_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    limit: float = JUMP_THRESHOLD,
    unset: float | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream over raw lines that emits parsed readings and exactly-once jump alerts.

    A sensor's first reading is compared with ``unset``, or never alerts if ``unset`` is None.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        return _detect_jumps(job, readings, limit, unset, None) | {
            PARSED_READINGS: readings
        }

    return start_lines_stream(spark, source, output, process_batch, every)


def jump_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose temperature differs from the sensor's previous one by over 10 degrees."""
    alerts = replay(spark, start_line_jump_alerts, data_dir, READING_LINES).read(
        JUMP_ALERTS
    )
    return alerts.withColumnRenamed("reading_id", "line_id").drop("is_first_reading")


def start_jump_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    limit: float = JUMP_THRESHOLD,
    unset: float | None = None,
    initial: str | None = None,
    forget_after: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream over typed readings that emits exactly-once jump alerts.

    A new job seeds its state with each sensor's maximum finite temperature in the relational table
    ``initial``. Sensors without state default to ``unset``. State is evicted after
    ``forget_after`` seconds of inactivity, and the sensor then falls back to ``unset`` as well.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        return _detect_jumps(
            job, readings.filter(is_complete()), limit, unset, forget_after
        )

    if initial:
        Job(spark, output).seed(
            lambda: {LAST_TEMPERATURES: _read_stored_temperatures(spark, initial)}
        )
    return start_readings_stream(spark, source, output, process_batch, every)


def jump_alert_zero_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jump alerts with state defaulting to zero, so a first reading can also alert."""
    job = replay(spark, start_jump_alerts, data_dir, READINGS, unset=0.0)
    return job.read(JUMP_ALERTS).drop("is_first_reading")


def jump_alert_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jump alerts, comparing each sensor's first reading with its stored temperature."""
    job = replay(
        spark,
        start_jump_alerts,
        data_dir,
        READINGS,
        initial=TEMPERATURES.path(data_dir),
    )
    return job.read(JUMP_ALERTS).withColumnRenamed("is_first_reading", "from_store")


def jump_alert_expiring_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jumps between readings less than a minute apart, ignoring those across idle gaps."""
    job = replay(spark, start_jump_alerts, data_dir, READINGS, forget_after=MINUTE)
    return job.read(JUMP_ALERTS).drop("is_first_reading")


def window_min_jump_alert(
    spark: SparkSession, data_dir: str, limit: float = JUMP_THRESHOLD
) -> DataFrame:
    """Return jumps in a sensor's minimum temperature between adjacent 10-second windows."""
    readings = READINGS.load(spark, data_dir).filter(
        has_event_time() & has_finite_temperature()
    )
    # Each sliding window spans two adjacent tumbling windows, so one aggregation gives both minima.
    windowed = Windows(2 * TUMBLING.size, TUMBLING.size).assign(readings, col("ts"))
    midpoint = col("window_start") + TUMBLING.size
    in_first_half = col("ts") < midpoint
    temperature = col("temperature")
    minima = windowed.groupBy("sensor_id", midpoint.alias("window_start")).agg(
        F.min(when(in_first_half, temperature)).alias("previous_min"),
        F.min(when(~in_first_half, temperature)).alias("min_temperature"),
    )
    return minima.filter(F.abs(col("min_temperature") - col("previous_min")) > limit)


def _detect_jumps(
    job: Job,
    readings: DataFrame,
    limit: float,
    unset: float | None,
    forget_after: int | None,
) -> Writes:
    # With a TTL, scan the full state: it stays small, and idle sensors must be read to be evicted.
    has_ttl = forget_after is not None
    state = (
        job.read(LAST_TEMPERATURES)
        if has_ttl
        else job.look_up(LAST_TEMPERATURES, readings)
    )
    timeline = resume_timeline(state, readings.drop("ts"))
    flagged = with_last_temperature(
        timeline, unset=unset, forget_after=forget_after
    ).with_columns(
        alerts=col("is_new") & is_jump(limit),
        is_first_reading=isnull("last_received_at"),
    )
    alerts_or_latest = job.cache(flagged.to_frame().filter("alerts OR is_last"))
    new_state = alerts_or_latest.filter("is_last")
    if has_ttl:
        cutoff = max_as_literal(new_state, "received_at") - interval_seconds(
            forget_after
        )
        new_state = new_state.withColumn(TOMBSTONE_COL, col("received_at") <= cutoff)
    return {
        JUMP_ALERTS: alerts_or_latest.filter("alerts"),
        LAST_TEMPERATURES: new_state,
    }


def _read_stored_temperatures(spark: SparkSession, table: str) -> DataFrame:
    return (
        TEMPERATURES.read(spark, table)
        .filter(is_finite(col("temp")))
        .groupBy(col("sensor").alias("sensor_id"))
        .agg(F.max("temp").alias("temperature"))
        .withColumn("received_at", lit(None).cast("timestamp_ntz"))
    )
