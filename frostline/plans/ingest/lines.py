"""Land raw reading lines and load them into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.readings import arrival_day, event_time
from frostline.operators.parsing import parse_lines, parse_or_fail, get_rejected_lines
from frostline.sinks.datasets import AppendLog, Report
from frostline.sources.lines import RECORDED_PREFIX, read_numbered_lines
from frostline.sources.tables import READING_LINES
from frostline.storage import create_scratch_folder
from frostline.streaming.intake import (
    LANDED_LINES,
    REJECTED_LINES,
    start_landing_stream,
    start_lines_stream,
)
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

TYPED_READINGS = AppendLog(
    "typed_readings",
    "line_id bigint, sensor_id string, ts bigint, temperature double, event_time timestamp_ntz,"
    " arrival_day date",
    partition_by=("arrival_day",),
)
QUARANTINE = Report("rejected_lines", REJECTED_LINES.schema)
LOADED_READINGS = Report(
    "loaded_readings",
    "line_id bigint, received_at timestamp_ntz, file_name string, sensor_id string, ts bigint,"
    " temperature double",
)
FILE_CHECKS = Report(
    "file_checks",
    "file_name string, line_count bigint, bad_lines bigint, first_bad_line_id bigint,"
    " status string",
)


def start_line_intake(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Land the lines from ``socket://host:port``, or any other line source, in ``output/lines``.

    Sockets are not replayable, so jobs that must survive a restart read the landed files.
    Lines are stored unmodified, with their arrival time and an ID that preserves their order.
    """
    return start_landing_stream(spark, source, output, every)


def socket_line_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay only line text and arrival times, and return the landed lines with assigned IDs."""
    job = replay(
        spark, start_line_intake, data_dir, READING_LINES, prefix=RECORDED_PREFIX
    )
    return job.read(LANDED_LINES).drop("file_name")


def start_ingest(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Ingest each incoming line exactly once into a typed table partitioned by arrival day."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        enriched = readings.withColumns(
            {"event_time": event_time(), "arrival_day": arrival_day()}
        )
        return {TYPED_READINGS: enriched.withColumnRenamed("reading_id", "line_id")}

    return start_lines_stream(spark, source, output, process_batch, every)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line as a typed reading; ``event_time`` is null if ``ts`` is invalid."""
    return replay(spark, start_ingest, data_dir, READING_LINES).read(TYPED_READINGS)


def quarantine_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write malformed lines to quarantine, unmodified, for repair and replay."""
    QUARANTINE.replace(
        get_rejected_lines(parse_lines(read_numbered_lines(spark, source))), output
    )
    return QUARANTINE.read(spark, output)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed line with its source file and rejection reason."""
    output = create_scratch_folder(spark, "quarantine")
    return quarantine_lines(spark, READING_LINES.path(data_dir), output).drop(
        "received_at"
    )


def load_clean_files(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load valid files and return a per-file report. One malformed line rejects its whole file."""
    lines = read_numbered_lines(spark, source)
    FILE_CHECKS.replace(_check_files(lines), output)
    checks = FILE_CHECKS.read(spark, output)
    # The checks are materialized, so AQE can broadcast this join or split a skewed partition.
    clean_lines = lines.join(checks.filter("bad_lines > 0"), "file_name", "left_anti")
    LOADED_READINGS.replace(parse_or_fail(clean_lines), output)
    loaded_counts = LOADED_READINGS.read(spark, output).groupBy("file_name").count()
    loaded_rows = coalesce("count", lit(0)).alias("loaded_rows")
    return checks.join(loaded_counts, "file_name", "left").select(
        *checks.columns, loaded_rows
    )


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's load status and first malformed line."""
    return load_clean_files(
        spark, READING_LINES.path(data_dir), create_scratch_folder(spark, "load")
    )


def _check_files(lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy("file_name").agg(count("*").alias("line_count"))
    first_bad_id = min_by("line_id", struct(*READING_LINES.arrival))
    error_stats = (
        get_rejected_lines(parse_lines(lines))
        .groupBy("file_name")
        .agg(count("*").alias("bad_lines"), first_bad_id.alias("first_bad_line_id"))
    )
    checks = line_counts.join(error_stats, "file_name", "left").fillna(0, ["bad_lines"])
    return checks.withColumn(
        "status", when(col("bad_lines") > 0, "failed").otherwise("loaded")
    )
