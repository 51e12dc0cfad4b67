"""Running aggregates emitted for every reading, in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.readings import is_complete, has_finite_temperature
from frostline.operators.rolling import offsetting_reduce
from frostline.operators.scans import running_row_count, running_sum
from frostline.operators.smoothing import smooth
from frostline.operators.timeline import (
    ARRIVAL_ORDER,
    Timeline,
    build_arrival_timeline,
    resume_timeline,
)
from frostline.sinks.datasets import KeyedStore, AppendLog
from frostline.sources.tables import READING_LINES, READINGS
from frostline.storage import materialize
from frostline.streaming.intake import start_lines_stream, start_readings_stream
from frostline.streaming.job import Job, Writes, build_result_and_state_writes
from frostline.streaming.replay import replay

_TOTALS_SCHEMA = (
    "reading_id bigint, sensor_id string, running_count bigint, running_sum double"
)
_REDUCED_SCHEMA = "reading_id bigint, sensor_id string, ts bigint, temperature double"
_SMOOTHED_SCHEMA = "reading_id bigint, sensor_id string, smoothed double"

RUNNING_TOTALS = AppendLog("running_totals", _TOTALS_SCHEMA)
LAST_TOTALS = KeyedStore("last_totals", _TOTALS_SCHEMA)
REDUCED_READINGS = AppendLog("reduced", _REDUCED_SCHEMA)
LAST_REDUCED = KeyedStore("last_reduced", _REDUCED_SCHEMA)
SMOOTHED_READINGS = AppendLog("smoothed", _SMOOTHED_SCHEMA)
LAST_SMOOTHED = KeyedStore("last_smoothed", _SMOOTHED_SCHEMA)

# Exponential smoothing factor (alpha): the weight given to each new temperature.
SMOOTHING_WEIGHT = 0.2


def running_temperature_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-sensor running temperature sum for each finite reading."""
    readings = READINGS.load(spark, data_dir).filter(has_finite_temperature())
    summed = build_arrival_timeline(readings).scan(
        running_sum=running_sum("temperature")
    )
    return summed.to_frame().select("reading_id", "sensor_id", "running_sum")


def running_reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-sensor and global running counts for each complete reading."""
    readings = READINGS.load(spark, data_dir).filter(is_complete())
    global_counts = (
        Timeline.of(readings, [], ARRIVAL_ORDER)
        .scan(total_count=running_row_count())
        .to_frame()
    )
    # Materialize because the second timeline reads its input more than once.
    global_counts = materialize(
        global_counts.select(*ARRIVAL_ORDER, "sensor_id", "total_count"), "numbered"
    )
    numbered = (
        build_arrival_timeline(global_counts)
        .scan(sensor_count=running_row_count())
        .to_frame()
    )
    return numbered.select("reading_id", "sensor_id", "sensor_count", "total_count")


def start_running_totals(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Emit the per-sensor running count and temperature sum for each finite reading."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        timeline = resume_timeline(
            job.look_up(LAST_TOTALS, readings),
            readings.filter(has_finite_temperature()),
        ).scan(
            running_count=running_sum(coalesce("running_count", lit(1))),
            running_sum=running_sum(coalesce("running_sum", "temperature")),
        )
        return build_result_and_state_writes(
            job, timeline.to_frame(), RUNNING_TOTALS, LAST_TOTALS
        )

    return start_readings_stream(spark, source, output, process_batch, every)


def running_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the running count and sum emitted for each reading."""
    return replay(spark, start_running_totals, data_dir, READINGS).read(RUNNING_TOTALS)


def start_rolling_reduce(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Emit every intermediate result of the per-sensor offsetting reduce as lines arrive."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        reduced = offsetting_reduce(
            resume_timeline(job.look_up(LAST_REDUCED, readings), readings)
        )
        return build_result_and_state_writes(
            job, reduced.to_frame(), REDUCED_READINGS, LAST_REDUCED
        )

    return start_lines_stream(spark, source, output, process_batch, every)


def rolling_reduce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the reduced reading emitted for each valid line."""
    reduced = replay(spark, start_rolling_reduce, data_dir, READING_LINES).read(
        REDUCED_READINGS
    )
    return reduced.withColumnRenamed("reading_id", "line_id")


def start_smoothing(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    weight: float = SMOOTHING_WEIGHT,
    every: str | None = None,
) -> StreamingQuery:
    """Emit the per-sensor exponentially smoothed temperature for each finite reading."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        previous_state = job.look_up(LAST_SMOOTHED, readings).withColumnRenamed(
            "smoothed", "temperature"
        )
        timeline = resume_timeline(
            previous_state, readings.filter(has_finite_temperature()).drop("ts")
        )
        smoothed = smooth(timeline, "temperature", weight)
        return build_result_and_state_writes(
            job, smoothed, SMOOTHED_READINGS, LAST_SMOOTHED
        )

    return start_readings_stream(spark, source, output, process_batch, every)


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the smoothed temperature emitted for each reading."""
    return replay(spark, start_smoothing, data_dir, READINGS).read(SMOOTHED_READINGS)
