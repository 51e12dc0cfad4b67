"""Maintain the document index, which stores each reading as a JSON document with string fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.numbers import double_text, parse_double, parse_long
from frostline.operators.parsing import READING_FIELDS, expand_struct_once
from frostline.operators.routing import split_side_output
from frostline.sinks.datasets import AppendLog, Report
from frostline.sources.tables import READING_LINES, SENSOR_DOCUMENTS
from frostline.storage import create_scratch_folder
from frostline.streaming.intake import start_lines_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

DOCUMENT_INDEX = AppendLog(
    "sensor", "sensor_id string, temperature string, ts string", format="json"
)
COMPACTED_DOCUMENTS = Report(
    "compacted",
    "doc_id bigint, sensor_id string, ts bigint, temperature double, copies bigint",
)
UNREADABLE_DOCUMENTS = Report("unreadable", f"{SENSOR_DOCUMENTS.schema}, reason string")


def start_document_append(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    initial: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append a document for each valid line to the index, optionally seeded from ``initial``."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        string_cols = {
            "temperature": double_text(col("temperature")),
            "ts": col("ts").cast("string"),
        }
        return {DOCUMENT_INDEX: readings.withColumns(string_cols)}

    if initial:
        Job(spark, output).seed(
            lambda: {DOCUMENT_INDEX: SENSOR_DOCUMENTS.read(spark, initial)}
        )
    return start_lines_stream(spark, source, output, process_batch, every)


def document_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all reading lines and return the indexed documents, read back from JSON."""
    initial = SENSOR_DOCUMENTS.path(data_dir)
    job = replay(spark, start_document_append, data_dir, READING_LINES, initial=initial)
    return job.read(DOCUMENT_INDEX)


def compact_documents(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the documents as typed, deduplicated readings and quarantine the invalid ones."""
    numeric_fields = struct(
        parse_long(col("ts")).alias("_ts"),
        parse_double(col("temperature")).alias("_temperature"),
    )
    reason = (
        when(isnull("sensor_id"), "no_sensor")
        .when(isnull("_ts"), "bad_ts")
        .when(isnull("_temperature"), "bad_temperature")
    )
    parsed = SENSOR_DOCUMENTS.read(spark, source).select(
        "*", expand_struct_once(numeric_fields)
    )
    valid, invalid = split_side_output(
        parsed.withColumn("reason", reason), isnotnull("reason")
    )
    compacted = (
        valid.withColumns({"ts": col("_ts"), "temperature": col("_temperature")})
        .groupBy(*READING_FIELDS)
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    COMPACTED_DOCUMENTS.replace(compacted, output)
    UNREADABLE_DOCUMENTS.replace(invalid, output)
    return COMPACTED_DOCUMENTS.read(spark, output)


def document_index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's distinct readings, each with the number of copies left by write retries."""
    output = create_scratch_folder(spark, "compaction")
    return compact_documents(spark, SENSOR_DOCUMENTS.path(data_dir), output)
