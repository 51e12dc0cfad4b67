"""Streaming event-time windows, each emitted once when the watermark passes its end."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from frostline.operators.routing import split_side_output
from frostline.operators.watermarks import has_closed
from frostline.operators.windows import Windows, compute_window_minima
from frostline.sinks.datasets import AppendLog, SnapshotStore
from frostline.streaming.job import Job, Writes

_WINDOW_MIN_SCHEMA = (
    "sensor_id string, window_start bigint, window_end bigint, min_temperature double,"
    " reading_count bigint"
)
CLOSED_WINDOWS = AppendLog("windows", _WINDOW_MIN_SCHEMA)
OPEN_WINDOWS = SnapshotStore("open_windows", _WINDOW_MIN_SCHEMA)
WATERMARK = SnapshotStore("watermark", "watermark bigint")


def get_saved_watermark(job: Job) -> Column:
    """Return the watermark saved by the previous batch, or null before the first batch."""
    return job.read(WATERMARK).scalar()


def close_windows(
    job: Job, assigned_df: DataFrame, windows: Windows, watermark: Column
) -> Writes:
    """Merge readings into their windows, emit closed windows, and keep open ones in state."""
    minima_df = job.cache(
        compute_window_minima(assigned_df, windows, job.read(OPEN_WINDOWS))
    )
    open_df, closed_df = split_side_output(
        minima_df, has_closed(col("window_end"), watermark)
    )
    return {CLOSED_WINDOWS: closed_df, OPEN_WINDOWS: open_df}


def finish_windows(spark: SparkSession, output: str) -> DataFrame:
    """Signal end of input to a window job, flush its open windows, and return all windows."""
    job = Job(spark, output)
    job.finish(lambda: {CLOSED_WINDOWS: job.read(OPEN_WINDOWS)})
    return job.read(CLOSED_WINDOWS)
