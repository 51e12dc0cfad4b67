"""Export typed readings as text files that the line-based jobs can replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, ltrim, when

from frostline.functions.readings import arrival_day, is_complete, line_text
from frostline.operators.routing import split_side_output
from frostline.sinks.datasets import Report
from frostline.sources.tables import READINGS
from frostline.storage import SharedPath, create_scratch_folder

EXPORTED_LINES = Report(
    "lines",
    "arrival_day date, line string",
    format="text",
    partition_by=("arrival_day",),
)
REJECTED_EXPORT_READINGS = Report(
    "refused_readings", f"{READINGS.schema}, reason string"
)

# Limits each file to a few tens of megabytes.
LINES_PER_FILE = 1_000_000

# The format has no quoting, so IDs cannot contain delimiters, and parsing would trim any padding.
_UNWRITABLE_ID_PATTERN = r"[,\r\n]|\A[\x00-\x20]|[\x00-\x20]\z"
_BYTE_ORDER_MARK = "\ufeff"


def export_readings(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write UTF-8 lines partitioned by arrival day, overwriting any previous export.

    Readings that would not round-trip are written separately with a rejection reason.
    """
    readings = READINGS.read(spark, source).withColumn("reason", _rejection_reason())
    valid, rejected = split_side_output(readings, isnotnull("reason"))
    # Readers strip a BOM at the start of a file, so prepend a space to preserve one in an ID.
    padding = when(col("sensor_id").startswith(_BYTE_ORDER_MARK), " ").otherwise("")
    line = concat(padding, line_text())
    lines = valid.withColumns({"arrival_day": arrival_day(), "line": line})
    EXPORTED_LINES.replace(lines, output, maxRecordsPerFile=LINES_PER_FILE)
    REJECTED_EXPORT_READINGS.replace(rejected, output)
    if not SharedPath(spark, EXPORTED_LINES.folder(output)).entries():
        return EXPORTED_LINES.empty(spark)
    return EXPORTED_LINES.read(spark, output).withColumn("line", ltrim("line"))


def reading_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings and return each arrival day's lines, read back from the files."""
    return export_readings(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "export")
    )


def _rejection_reason() -> Column:
    is_unwritable = col("sensor_id").rlike(_UNWRITABLE_ID_PATTERN)
    return when(~is_complete(), "incomplete").when(is_unwritable, "unwritable_id")
