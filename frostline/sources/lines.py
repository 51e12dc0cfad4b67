"""Read lines of text from any of these locations:

* ``socket://host:port``, a live connection;
* ``recorded:PATH``, Parquet files that simulate a socket: only each line's text and timestamp are
  used, and they follow the same code path as socket input;
* ``text:PATH``, plain text files, using each file's modification time as the arrival time;
* any other path, Parquet files of lines that already have a ``line_id`` and a ``received_at``.

All but the last produce raw lines, which are assigned ids by :func:`number_lines`.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from frostline.functions.clocks import from_utc_ntz, to_utc_ntz
from frostline.operators.scans import running_row_count
from frostline.operators.timeline import Timeline
from frostline.sources.tables import READING_LINES, Table, create_file_stream_reader
from frostline.storage import materialize

SOCKET_PREFIX = "socket://"
RECORDED_PREFIX = "recorded:"
TEXT_PREFIX = "text:"


def is_socket(location: str) -> bool:
    return location.startswith(SOCKET_PREFIX)


def is_socket_like(location: str) -> bool:
    """Return whether the location is a live or recorded socket."""
    return location.startswith((SOCKET_PREFIX, RECORDED_PREFIX))


def read_lines(
    spark: SparkSession, location: str, table: Table = READING_LINES
) -> DataFrame:
    """Read the lines at a location as a batch DataFrame."""
    if location.startswith(TEXT_PREFIX):
        path = location.removeprefix(TEXT_PREFIX)
        return _from_files(spark.read.text(path, recursiveFileLookup=True))
    return table.read(spark, location)


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines of sensor readings as a batch DataFrame, assigning ids if they have none."""
    lines = read_lines(spark, location)
    return number_lines(lines) if is_raw(lines) else lines


def stream_lines(
    spark: SparkSession, location: str, table: Table = READING_LINES
) -> DataFrame:
    """Read the lines at a location as a streaming DataFrame."""
    if is_socket(location):
        socket_rows = (
            spark.readStream.format("socket")
            .options(**build_socket_options(location))
            .load()
        )
        return from_socket(socket_rows, location)
    if location.startswith(RECORDED_PREFIX):
        recorded = table.stream(spark, location.removeprefix(RECORDED_PREFIX))
        socket_cols = {
            "value": col("line"),
            "timestamp": from_utc_ntz(col("received_at")),
        }
        return from_socket(recorded.withColumns(socket_cols), location)
    if location.startswith(TEXT_PREFIX):
        path = location.removeprefix(TEXT_PREFIX)
        return _from_files(create_file_stream_reader(spark).text(path))
    return table.stream(spark, location)


def build_socket_options(location: str) -> dict[str, str]:
    """Build options for Spark's socket source, using a single partition to preserve line order."""
    address = urlsplit(location)
    if not address.hostname or not address.port:
        raise ValueError(f"expected {SOCKET_PREFIX}host:port, got {location!r}")
    return {
        "host": address.hostname,
        "port": str(address.port),
        "includeTimestamp": "true",
        "numPartitions": "1",
    }


def from_socket(socket_rows: DataFrame, location: str) -> DataFrame:
    """Convert the socket source's ``value`` and ``timestamp`` columns to the raw line schema."""
    return socket_rows.select(
        to_utc_ntz(col("timestamp")).alias("received_at"),
        lit(location).alias("file_name"),
        lit(0).cast("bigint").alias("block_start"),
        col("value").alias("line"),
    )


def is_raw(lines: DataFrame) -> bool:
    return "line_id" not in lines.columns


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign a sequential ``line_id`` from 1, ordered by arrival time, file and position."""
    # Materialize the lines so that their read order stays stable if a task is retried.
    lines = materialize(
        raw_lines.withColumn("_read", monotonically_increasing_id()), "lines"
    )
    order_by = ["received_at", "file_name", "block_start", "_read"]
    numbered = Timeline.of(lines, [], order_by, payload=["line"]).scan(
        line_id=running_row_count()
    )
    return numbered.to_frame().select("line_id", "received_at", "file_name", "line")


def _from_files(text_rows: DataFrame) -> DataFrame:
    return text_rows.select(
        to_utc_ntz(col("_metadata.file_modification_time")).alias("received_at"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )
