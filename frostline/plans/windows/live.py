"""Stateful streaming window aggregations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import HOUR, MINUTE, from_epoch, to_epoch
from frostline.functions.numbers import double_text
from frostline.functions.readings import (
    is_complete,
    has_finite_temperature,
    has_event_time,
    record_text,
    tuple_text,
)
from frostline.operators.ranges import find_covering_ranges, overlaps
from frostline.operators.routing import connect_streams, split_side_output, union
from frostline.operators.watermarks import WATERMARK_DELAY, WindowClosings, has_closed
from frostline.operators.windows import (
    SLIDING,
    TUMBLING,
    Windows,
    sessions,
    compute_window_minima,
)
from frostline.sinks.console import ConsoleSink, format_with_label
from frostline.sinks.datasets import TOMBSTONE_COL, KeyedStore, AppendLog
from frostline.sources.tables import READING_LINES, READINGS
from frostline.streaming.intake import (
    PARSED_READINGS,
    REJECTED_READINGS,
    start_lines_stream,
    start_readings_stream,
)
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay
from frostline.streaming.windows import (
    CLOSED_WINDOWS,
    OPEN_WINDOWS,
    WATERMARK,
    close_windows,
    finish_windows,
    get_saved_watermark,
)

ARRIVAL_WINDOWS = KeyedStore(
    "windows",
    CLOSED_WINDOWS.schema,
    keys=("sensor_id", "window_start"),
    sorted_by="window_start",
)
# File-based alternative to the console. Uses JSON so a newline in an ID cannot split a record.
PRINTED_RECORDS = AppendLog("printed", "label string, line string", format="json")
SESSIONS = KeyedStore(
    "sessions",
    "sensor_id string, session_start bigint, session_end bigint, reading_count bigint,"
    " min_temperature double",
    keys=("sensor_id", "session_start"),
    sorted_by="session_start",
)
TOTALS = KeyedStore(
    "totals",
    "sensor_id string, reading_count bigint, min_temperature double, max_temperature double,"
    " mean_temperature double, first_seen timestamp_ntz, last_seen timestamp_ntz",
)


def start_sliding_minima(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = SLIDING.size,
    slide: int = SLIDING.slide,
    offset: int = 0,
    delay: int = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Parse raw lines and emit each sensor's minimum temperature per sliding event-time window.

    A window is emitted once, when any sensor's event time passes its end by ``delay`` seconds.
    Readings that arrive later are excluded from that window.
    """
    windows = Windows(size, slide, offset)

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        valid, rejected = split_side_output(readings, ~has_event_time())
        return _update_event_time_minima(job, valid, windows, delay) | {
            PARSED_READINGS: readings,
            REJECTED_READINGS: rejected.withColumn(
                "reason", lit("unusable_event_time")
            ),
        }

    return start_lines_stream(spark, source, output, process_batch, every)


def sliding_min_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor minima over 15-second windows sliding by 5, flushed at end of input."""
    job = replay(spark, start_sliding_minima, data_dir, READING_LINES)
    return finish_windows(spark, job.output).drop("reading_count")


def start_shifted_minima(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = SLIDING.size,
    slide: int = SLIDING.slide,
    offset: int = 0,
    delay: int = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Stream readings and emit minima for windows starting at ``offset + n * slide``.

    The offset may be negative or longer than the slide.
    """
    windows = Windows(size, slide, offset)

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        return _update_event_time_minima(
            job, readings.filter(has_event_time()), windows, delay
        )

    return start_readings_stream(spark, source, output, process_batch, every)


def sliding_min_offset(
    spark: SparkSession, data_dir: str, offset: int = -(8 * HOUR + 2)
) -> DataFrame:
    """Replay the stream and return per-sensor minima for sliding windows shifted by ``offset``."""
    job = replay(spark, start_shifted_minima, data_dir, READINGS, offset=offset)
    return finish_windows(spark, job.output)


def start_printed_minima(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    print_to: str = "console",
    limit: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Print a labelled line for each incoming reading and each closed sliding window's minimum.

    Set ``print_to`` to ``console``, or to ``files`` to write to ``output/printed``. All records
    are printed unless a per-batch ``limit`` is set.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.filter(has_event_time())
        writes = _update_event_time_minima(job, readings, SLIDING, WATERMARK_DELAY)
        input_lines = format_with_label(
            readings.select(record_text().alias("text")), "input data"
        )
        return writes | _build_print_writes(
            union(input_lines, _format_minima(writes[CLOSED_WINDOWS])), print_to, limit
        )

    return start_readings_stream(spark, source, output, process_batch, every)


def finish_printed_minima(
    spark: SparkSession,
    output: str,
    *,
    print_to: str = "console",
    limit: int | None = None,
) -> DataFrame:
    """Finalize the job, print any open windows and return the records printed to files."""
    job = Job(spark, output)

    def flush_open_windows() -> Writes:
        open_windows = job.read(OPEN_WINDOWS)
        return {CLOSED_WINDOWS: open_windows} | _build_print_writes(
            _format_minima(open_windows), print_to, limit
        )

    job.finish(flush_open_windows)
    return job.read(PRINTED_RECORDS)


def labelled_print_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all input readings and results printed by the sliding-minimum job."""
    job = replay(spark, start_printed_minima, data_dir, READINGS, print_to="files")
    return finish_printed_minima(spark, job.output, print_to="files")


def start_tumbling_minima(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = TUMBLING.size,
    offset: int = 0,
    delay: int = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Stream readings and emit each sensor's minimum as each tumbling event-time window closes."""
    return start_shifted_minima(
        spark,
        source,
        output,
        size=size,
        slide=size,
        offset=offset,
        delay=delay,
        every=every,
    )


def tumbling_min_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stream and return the closed 10-second windows, without flushing open ones."""
    return replay(spark, start_tumbling_minima, data_dir, READINGS).read(CLOSED_WINDOWS)


def start_processing_time_minima(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = TUMBLING.size,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each sensor's minimum temperature per arrival-time window; no reading is ever late.

    A file that arrives out of order updates the windows covering its ``received_at`` times.
    """
    windows = Windows(size, size)

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        windowed = windows.assign(
            readings.filter(is_complete()), to_epoch(col("received_at"))
        )
        previous_minima = job.look_up(ARRIVAL_WINDOWS, windowed)
        return {
            ARRIVAL_WINDOWS: compute_window_minima(windowed, windows, previous_minima)
        }

    return start_readings_stream(spark, source, output, process_batch, every)


def processing_time_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum per 10-second arrival-time window, regardless of event time."""
    job = replay(spark, start_processing_time_minima, data_dir, READINGS)
    minima = job.read(ARRIVAL_WINDOWS).drop("window_end")
    return minima.withColumn("window_start", from_epoch(col("window_start")))


def start_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    gap: int = MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain session windows per sensor. A late reading can extend a session or merge two.

    A batch only updates sessions within ``gap`` of its event-time range for that sensor.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.filter(has_event_time())
        sensor_ranges = readings.groupBy(col("sensor_id").alias("sensor")).agg(
            F.min("ts").alias("earliest"), (F.max("ts") + gap).alias("reach")
        )
        join_condition = (
            "sensor_id = sensor AND session_end >= earliest AND session_start <= reach"
        )
        time_ranges = find_covering_ranges(readings, "ts") if job.next_batch else []
        padded_ranges = [(earliest, latest + gap) for earliest, latest in time_ranges]
        stored_sessions = job.read(SESSIONS).filter(
            overlaps("session_start", "session_end", padded_ranges)
        )
        affected_sessions = job.cache(
            stored_sessions.join(sensor_ranges, expr(join_condition), "left_semi")
        )
        tombstones = affected_sessions.withColumn(TOMBSTONE_COL, lit(True))
        return {
            SESSIONS: connect_streams(
                sessions(readings, gap, affected_sessions), tombstones
            )
        }

    return start_readings_stream(spark, source, output, process_batch, every)


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's session windows (one-minute gap) with their minimum temperature."""
    return replay(spark, start_sessions, data_dir, READINGS).read(SESSIONS)


def start_totals(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain all-time aggregates per sensor in a global window."""

    def process_batch(job: Job, updates: DataFrame) -> Writes:
        return {TOTALS: updates}

    totals = (
        READINGS.stream(spark, source)
        .filter(has_finite_temperature())
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reading_count"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            avg("temperature").alias("mean_temperature"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    return Job(spark, output).start(totals, process_batch, every, mode="update")


def global_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor count, min, max, mean and first/last arrival time of finite temperatures."""
    return replay(spark, start_totals, data_dir, READINGS).read(TOTALS)


def _format_minima(minima: DataFrame) -> DataFrame:
    text = tuple_text(col("sensor_id"), double_text(col("min_temperature")))
    return format_with_label(minima.select(text.alias("text")), "min temp")


def _build_print_writes(lines: DataFrame, print_to: str, limit: int | None) -> Writes:
    sinks = {"console": ConsoleSink(), "files": PRINTED_RECORDS}
    if print_to not in sinks:
        raise ValueError(
            f"print_to must be one of {', '.join(sinks)}, not {print_to!r}"
        )
    return {sinks[print_to]: lines if limit is None else lines.limit(limit)}


def _update_event_time_minima(
    job: Job, readings: DataFrame, windows: Windows, delay: int
) -> Writes:
    closings = WindowClosings(readings, windows, delay)
    previous_watermark = get_saved_watermark(job)
    on_time = closings.assigned().filter(
        ~col("is_late") & ~has_closed(windows.end, previous_watermark)
    )
    new_watermark = greatest(previous_watermark, lit(closings.watermark))
    watermark_state = job.spark.range(1, numPartitions=1).withColumn(
        "watermark", new_watermark
    )
    return close_windows(job, on_time, windows, new_watermark) | {
        WATERMARK: watermark_state
    }
