"""Shared ingestion for streaming jobs: turns a feed into micro-batches of typed readings."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr, lit, shiftright
from pyspark.sql.streaming import StreamingQuery

from frostline.operators.parsing import (
    get_valid_readings,
    parse_lines,
    get_rejected_lines,
)
from frostline.operators.picking import max_as_literal
from frostline.sinks.datasets import KeyedStore, AppendLog, SnapshotStore
from frostline.sources.lines import (
    is_socket_like,
    is_raw,
    is_socket,
    number_lines,
    stream_lines,
)
from frostline.sources.tables import READING_LINES, READINGS, TOPIC_RECORDS
from frostline.sources.topics import stream_records
from frostline.storage import SharedPath
from frostline.streaming.job import QueryChain, Job, RunningQuery, Step, Writes

LANDED_LINES = AppendLog("lines", READING_LINES.schema)
PARSED_READINGS = AppendLog("readings", READINGS.schema)
REJECTED_LINES = AppendLog("rejected_lines", f"{READING_LINES.schema}, reason string")
REJECTED_RECORDS = AppendLog(
    "rejected_records", f"{TOPIC_RECORDS.schema}, reason string"
)
REJECTED_READINGS = AppendLog("refused_readings", f"{READINGS.schema}, reason string")

LINE_COUNTER = SnapshotStore("line_counter", "line_id bigint")
# Each partition's last offset when the consumer joined. Records at or below it are skipped.
JOIN_OFFSETS = SnapshotStore("offsets", "partition_id bigint, last_offset bigint")
# A bitmap of consumed offsets, in blocks of 64. Log files may arrive out of order, so a
# high-water mark alone cannot distinguish a redelivery from a late record.
CONSUMED_OFFSETS = KeyedStore(
    "consumed_offsets",
    "partition_id bigint, block bigint, consumed bigint",
    keys=("partition_id", "block"),
    sorted_by="block",
)


def start_readings_stream(
    spark: SparkSession, source: str, output: str, step: Step, every: str | None
) -> StreamingQuery:
    """Run ``step`` on typed readings as they arrive in a folder."""
    return Job(spark, output).start(READINGS.stream(spark, source), step, every)


def start_lines_stream(
    spark: SparkSession, source: str, output: str, step: Step, every: str | None
) -> StreamingQuery:
    """Run ``step`` on readings parsed from lines, and quarantine invalid lines.

    Each ``line_id`` becomes the ``reading_id`` of the parsed reading.
    """
    lines = stream_lines(spark, source)
    process_batch = partial(_parse_lines, step)
    return Job(spark, output).start(
        lines, process_batch, every, replayable=not is_socket(source)
    )


def start_topic_stream(
    spark: SparkSession, source: str, output: str, step: Step, every: str | None
) -> StreamingQuery:
    """Run ``step`` on readings from deduplicated topic records, and quarantine invalid payloads."""
    records = stream_records(spark, source)
    return Job(spark, output).start(records, partial(_parse_records, step), every)


def start_landing_stream(
    spark: SparkSession, source: str, output: str, every: str | None
) -> StreamingQuery:
    """Store lines unmodified, with their arrival time and a sequential id."""

    def land_lines(job: Job, lines: DataFrame) -> Writes:
        numbered, counter_writes = with_line_ids(job, lines)
        return {LANDED_LINES: numbered} | counter_writes

    lines = stream_lines(spark, source)
    return Job(spark, output).start(
        lines, land_lines, every, replayable=not is_socket(source)
    )


def start_with_replayable_source(
    spark: SparkSession,
    source: str,
    output: str,
    every: str | None,
    start_query: Callable[[str], StreamingQuery],
) -> RunningQuery:
    """Start a job by calling ``start_query`` with the location of a replayable source.

    Socket input is first landed in ``output/intake``, and the job reads it from there.
    """
    if not is_socket_like(source):
        return start_query(source)
    landing_path = LANDED_LINES.folder(f"{output}/intake")
    SharedPath(spark, landing_path).make_folder()
    landing_query = start_landing_stream(spark, source, f"{output}/intake", every)
    if not every:
        landing_query.awaitTermination()
        return start_query(landing_path)
    try:
        return QueryChain(landing_query, start_query(landing_path))
    except Exception:
        landing_query.stop()
        raise


def with_line_ids(job: Job, lines: DataFrame) -> tuple[DataFrame, Writes]:
    """Return the lines with ids, and any counter update. New ids continue from the job's last."""
    if not is_raw(lines):
        return lines, {}
    counter = job.read(LINE_COUNTER)
    last_id = coalesce(max_as_literal(counter, "line_id"), lit(0))
    numbered = job.cache(
        number_lines(lines).withColumn("line_id", last_id + col("line_id"))
    )
    new_counter = counter.unionByName(numbered.select("line_id")).agg(
        F.max("line_id").alias("line_id")
    )
    return numbered, {LINE_COUNTER: new_counter}


def filter_unconsumed_records(job: Job, records: DataFrame) -> DataFrame:
    """Return the distinct topic records the job has not yet consumed, however late they arrive."""
    keyed = records.withColumn("block", _offset_block())
    joined = keyed.join(
        job.look_up(CONSUMED_OFFSETS, keyed), list(CONSUMED_OFFSETS.keys), "left"
    )
    is_consumed = col("consumed").bitwiseAND(_offset_bit()) != 0
    is_before_start = col("record_offset") <= col("last_offset")
    is_new = ~(is_consumed | is_before_start).eqNullSafe(True)
    new_records = joined.join(job.read(JOIN_OFFSETS), "partition_id", "left").filter(
        is_new
    )
    return new_records.select(records.columns).distinct()


def mark_consumed(job: Job, records: DataFrame) -> Writes:
    """Build the write that marks these records' offsets as consumed."""
    bits = records.select(
        "partition_id", _offset_block(), _offset_bit().alias("consumed")
    )
    blocks = (
        job.look_up(CONSUMED_OFFSETS, bits)
        .unionByName(bits)
        .groupBy(*CONSUMED_OFFSETS.keys)
    )
    return {CONSUMED_OFFSETS: blocks.agg(bit_or("consumed").alias("consumed"))}


def _offset_block() -> Column:
    return shiftright("record_offset", 6).alias("block")


def _offset_bit() -> Column:
    return expr("shiftleft(1L, int(record_offset & 63))")


def _parse_lines(step: Step, job: Job, lines: DataFrame) -> Writes:
    lines, counter_writes = with_line_ids(job, lines)
    parsed = job.cache(parse_lines(lines))
    readings = (
        get_valid_readings(parsed)
        .withColumnRenamed("line_id", "reading_id")
        .drop("file_name")
    )
    return (
        step(job, readings)
        | {REJECTED_LINES: get_rejected_lines(parsed)}
        | counter_writes
    )


def _parse_records(step: Step, job: Job, records: DataFrame) -> Writes:
    parsed = job.cache(parse_lines(filter_unconsumed_records(job, records), "payload"))
    readings = get_valid_readings(parsed, "payload")
    return (
        step(job, readings)
        | {REJECTED_RECORDS: get_rejected_lines(parsed)}
        | mark_consumed(job, parsed)
    )
