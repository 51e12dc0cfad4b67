"""Ingest multiple feeds in one job, and infer element types for a mixed-type feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.elements import parse_json_element
from frostline.functions.readings import is_complete, record_text
from frostline.operators.parsing import (
    READING_FIELDS,
    get_valid_readings,
    expand_struct_once,
    parse_lines,
    get_rejected_lines,
)
from frostline.operators.routing import connect_streams, split_side_output, union
from frostline.sinks.datasets import AppendLog
from frostline.sources.lines import stream_lines
from frostline.sources.tables import (
    MIXED_ELEMENTS,
    READING_LINES,
    READINGS,
    TOPIC_RECORDS,
)
from frostline.sources.topics import stream_records
from frostline.streaming.intake import (
    mark_consumed,
    start_with_replayable_source,
    filter_unconsumed_records,
)
from frostline.streaming.job import Job, RunningQuery, Writes
from frostline.streaming.replay import replay

LABELLED_ELEMENTS = AppendLog("elements", "source string, content string")
MERGED_READINGS = AppendLog(
    "merged_readings",
    "feed string, sensor_id string, ts bigint, temperature double, arrived_at timestamp_ntz",
)
REJECTED_FEED_LINES = AppendLog(
    "rejected_lines",
    "feed string, arrived_at timestamp_ntz, line string, reason string",
)

_OFFSET_COLS = ("partition_id", "record_offset")


def start_source_fan_in(
    spark: SparkSession,
    readings: str,
    elements: str,
    lines: str,
    topic: str,
    output: str,
    *,
    every: str | None = None,
) -> RunningQuery:
    """Union four sources and emit each element as unparsed text, labelled with its source."""

    def label_source(
        stream: DataFrame, label: str, *columns: Column | str
    ) -> DataFrame:
        return stream.select(lit(label).alias("source"), *columns)

    def process_batch(job: Job, batch: DataFrame) -> Writes:
        non_topic_rows, topic_records = _consume_topic(job, batch)
        is_typed = col("source") == "collection"
        text = col("text")
        content = when(is_typed, record_text()).otherwise(text)
        valid_rows = union(non_topic_rows, topic_records).filter(
            is_complete() | text.isNotNull()
        )
        elements = valid_rows.withColumn("content", content)
        return {LABELLED_ELEMENTS: elements} | mark_consumed(job, topic_records)

    sources = connect_streams(
        label_source(READINGS.stream(spark, readings), "collection", *READING_FIELDS),
        label_source(
            MIXED_ELEMENTS.stream(spark, elements),
            "element",
            col("literal").alias("text"),
        ),
        label_source(
            stream_records(spark, topic),
            "topic",
            col("payload").alias("text"),
            *_OFFSET_COLS,
        ),
    )

    def start_query(lines_path: str) -> StreamingQuery:
        file_stream = label_source(
            stream_lines(spark, lines_path), "file", col("line").alias("text")
        )
        return Job(spark, output).start(
            connect_streams(sources, file_stream), process_batch, every
        )

    return start_with_replayable_source(spark, lines, output, every, start_query)


def source_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every typed reading, mixed element, file line and topic record as labelled text."""
    feeds = (READINGS, MIXED_ELEMENTS, READING_LINES, TOPIC_RECORDS)
    return replay(spark, start_source_fan_in, data_dir, *feeds).read(LABELLED_ELEMENTS)


def start_feed_union(
    spark: SparkSession,
    readings: str,
    lines: str,
    topic: str,
    output: str,
    *,
    every: str | None = None,
) -> RunningQuery:
    """Union the typed, file and topic feeds into one stream, keeping duplicate readings."""

    def label_feed(
        stream: DataFrame, name: str, arrival_col: str, *columns: Column | str
    ) -> DataFrame:
        return stream.select(
            lit(name).alias("feed"), col(arrival_col).alias("arrived_at"), *columns
        )

    def process_batch(job: Job, batch: DataFrame) -> Writes:
        raw, typed = split_side_output(batch, col("feed") == "typed")
        parsed = job.cache(parse_lines(raw.drop(*READING_FIELDS)))
        file_lines, topic_records = _consume_topic(job, parsed)
        new_lines = union(file_lines, topic_records)
        return {
            REJECTED_FEED_LINES: get_rejected_lines(new_lines),
            MERGED_READINGS: connect_streams(
                typed.filter(is_complete()), get_valid_readings(new_lines)
            ),
        } | mark_consumed(job, topic_records)

    payload = col("payload").alias("line")
    feeds = connect_streams(
        label_feed(
            READINGS.stream(spark, readings), "typed", "received_at", *READING_FIELDS
        ),
        label_feed(
            stream_records(spark, topic), "topic", "appended_at", payload, *_OFFSET_COLS
        ),
    )

    def start_query(lines_path: str) -> StreamingQuery:
        file_stream = label_feed(
            stream_lines(spark, lines_path), "file", "received_at", "line"
        )
        return Job(spark, output).start(
            connect_streams(feeds, file_stream), process_batch, every
        )

    return start_with_replayable_source(spark, lines, output, every, start_query)


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid readings from all three feeds in a common schema."""
    feeds = (READINGS, READING_LINES, TOPIC_RECORDS)
    return replay(spark, start_feed_union, data_dir, *feeds).read(MERGED_READINGS)


def mixed_element_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element's inferred type (integer, double, string or other) and typed value."""
    elements = MIXED_ELEMENTS.load(spark, data_dir)
    return elements.select(
        "element_id", expand_struct_once(parse_json_element(col("literal")))
    )


def _consume_topic(job: Job, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into non-topic rows and topic records, dropping redelivered records."""
    non_topic_rows, topic_records = split_side_output(batch, isnotnull("record_offset"))
    return non_topic_rows, job.cache(filter_unconsumed_records(job, topic_records))
