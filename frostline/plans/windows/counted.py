"""Count-based windows, sized by number of readings rather than by time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.readings import is_complete
from frostline.operators.routing import connect_streams, split_side_output
from frostline.operators.scans import running_row_count, running_sum
from frostline.operators.timeline import build_arrival_timeline, resume_timeline
from frostline.operators.windows import compute_count_window_minima
from frostline.sinks.datasets import TOMBSTONE_COL, KeyedStore, AppendLog
from frostline.sources.tables import READINGS
from frostline.streaming.intake import start_readings_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

_MINIMA_SCHEMA = (
    "sensor_id string, window_no bigint, first_reading_id bigint, last_reading_id bigint,"
    " reading_count bigint, min_temperature double"
)
COMPLETED_WINDOWS = AppendLog("windows", _MINIMA_SCHEMA)
PARTIAL_WINDOWS = KeyedStore("filling_windows", _MINIMA_SCHEMA)
READING_COUNTS = KeyedStore("reading_counts", "sensor_id string, readings bigint")

# A window is emitted every SLIDE_READINGS readings; a sliding window spans three slides.
SLIDE_READINGS = 5
SLIDING_WINDOW_READINGS = 15


def start_count_windows(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = SLIDE_READINGS,
    slide: int = SLIDE_READINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Emit the minimum of each sensor's last ``size`` readings, every ``slide`` readings."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        new_readings = readings.filter(is_complete()).withColumn("readings", lit(1))
        previous_counts = job.look_up(READING_COUNTS, new_readings)
        timeline = resume_timeline(previous_counts, new_readings).scan(
            reading_no=running_sum("readings")
        )
        numbered = timeline.to_frame().filter("is_new")
        previous_windows = job.look_up(PARTIAL_WINDOWS, new_readings)
        minima = job.cache(
            compute_count_window_minima(numbered, size, slide, previous_windows)
        )
        partial, completed = split_side_output(minima, isnotnull("last_reading_id"))
        partial = connect_streams(
            partial, previous_windows.withColumn(TOMBSTONE_COL, lit(True))
        )
        by_sensor = connect_streams(previous_counts, new_readings).groupBy("sensor_id")
        counts = by_sensor.agg(F.sum("readings").alias("readings"))
        return {
            COMPLETED_WINDOWS: completed,
            PARTIAL_WINDOWS: partial,
            READING_COUNTS: counts,
        }

    return start_readings_stream(spark, source, output, process_batch, every)


def count_window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return each sensor's minimum per tumbling window of 5 readings."""
    job = replay(spark, start_count_windows, data_dir, READINGS)
    return job.read(COMPLETED_WINDOWS).drop("reading_count")


def count_window_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return each sensor's minimum per 15-reading window, sliding by 5."""
    job = replay(
        spark, start_count_windows, data_dir, READINGS, size=SLIDING_WINDOW_READINGS
    )
    return job.read(COMPLETED_WINDOWS).drop("first_reading_id")


def count_window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature per 15-reading window, sliding by 5."""
    readings = READINGS.load(spark, data_dir).filter(is_complete())
    numbered = (
        build_arrival_timeline(readings).scan(reading_no=running_row_count()).to_frame()
    )
    minima = compute_count_window_minima(
        numbered, SLIDING_WINDOW_READINGS, SLIDE_READINGS
    )
    return minima.filter(isnotnull("last_reading_id")).drop("first_reading_id")
