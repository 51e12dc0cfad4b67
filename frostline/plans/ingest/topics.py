"""Consume a topic of reading lines, relay it to another topic, and audit its offsets."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_remove,
    bit_count,
    bit_or,
    btrim,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    size,
    split,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import floor_to, timestamp_ntz_literal
from frostline.functions.readings import record_text
from frostline.functions.temperatures import min_propagating_nan
from frostline.operators.parsing import (
    get_valid_readings,
    parse_records,
    get_rejected_lines,
)
from frostline.operators.routing import union
from frostline.operators.timeline import Timeline
from frostline.sinks.datasets import KeyedStore, AppendLog
from frostline.sinks.topics import KafkaSink
from frostline.sources.tables import TOPIC_RECORDS, Table
from frostline.sources.topics import is_kafka_location
from frostline.storage import SharedPath, materialize, create_scratch_folder
from frostline.streaming.intake import JOIN_OFFSETS, start_topic_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

RELAYED_MESSAGES = AppendLog(
    "sinkTest", "partition_id bigint, record_offset bigint, message string"
)
CONSUMED_READINGS = AppendLog(
    "consumed_readings",
    "partition_id bigint, record_offset bigint, sensor_id string, ts bigint, temperature double",
)
UNREADABLE_MESSAGES = AppendLog(
    "unreadable_messages", f"{RELAYED_MESSAGES.schema}, reason string"
)
SENSOR_TOTALS = KeyedStore(
    "sensor_totals",
    "sensor_id string, reading_count bigint, max_ts bigint, min_temperature double",
)

# The time at which the consumer first subscribes to the topic during a replay.
CONSUMER_JOINED_AT = datetime(2025, 3, 11)


def start_topic_relay(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    publish_to: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Serialize each valid topic record and publish it exactly once to ``output/sinkTest``.

    If ``publish_to`` is set to a Kafka location, the messages are also published there.
    """

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        messages = readings.withColumn("message", record_text())
        return {RELAYED_MESSAGES: messages} | (
            {KafkaSink(publish_to): messages} if publish_to else {}
        )

    return start_topic_stream(spark, source, output, process_batch, every)


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published messages with their source partition and offset."""
    return replay(spark, start_topic_relay, data_dir, TOPIC_RECORDS).read(
        RELAYED_MESSAGES
    )


def start_relay_consumer(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Parse the relayed messages in the ``source`` folder and aggregate them per sensor.

    The consumer can start before the relay, and either can stop or crash independently.
    """
    SharedPath(spark, source).make_folder()
    messages = Table(RELAYED_MESSAGES.name, RELAYED_MESSAGES.schema).stream(
        spark, source
    )
    return Job(spark, output).start(messages, _update_totals, every)


def relay_consumer_chain(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return per-sensor totals from a consumer that catches up after each relay batch."""
    relay_dir = create_scratch_folder(spark, "relay")
    consumer_dir = create_scratch_folder(spark, "consumer")

    def run_consumer() -> None:
        start_relay_consumer(
            spark, RELAYED_MESSAGES.folder(relay_dir), consumer_dir
        ).awaitTermination()

    options = {"batches": batches, "output": relay_dir, "after_each": run_consumer}
    replay(spark, start_topic_relay, data_dir, TOPIC_RECORDS, **options)
    return Job(spark, consumer_dir).read(SENSOR_TOTALS)


def join_topic(
    spark: SparkSession, log: str, output: str, at: datetime | None = None
) -> None:
    """Initialize a new consumer's offsets to the end of a stored log, as of ``at`` if given.

    An existing consumer keeps its saved offsets.
    """
    job = Job(spark, output)
    skipped_records = TOPIC_RECORDS.read(spark, log)
    if at:
        skipped_records = skipped_records.filter(
            col("appended_at") < timestamp_ntz_literal(at)
        )
    last_offsets = skipped_records.groupBy("partition_id").agg(
        F.max("record_offset").alias("last_offset")
    )
    job.seed(lambda: {JOIN_OFFSETS: last_offsets})


def start_topic_ingest(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Ingest readings from the topic's latest offsets, or resume from saved offsets on restart."""

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        return {CONSUMED_READINGS: readings}

    if not is_kafka_location(source):
        join_topic(spark, source, output)
    return start_topic_stream(spark, source, output, process_batch, every)


def topic_ingest_from_latest(
    spark: SparkSession, data_dir: str, joined_at: datetime = CONSUMER_JOINED_AT
) -> DataFrame:
    """Return the readings ingested by a consumer that subscribed at ``joined_at``."""
    output = create_scratch_folder(spark, "consumer")
    join_topic(spark, TOPIC_RECORDS.path(data_dir), output, joined_at)
    job = replay(spark, start_topic_ingest, data_dir, TOPIC_RECORDS, output=output)
    return job.read(CONSUMED_READINGS)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redelivery counts, offset gaps and the next offset for each topic partition."""
    offset = col("record_offset")
    # Pre-aggregate each block of 64 offsets, with redeliveries, to one bitmap row before shuffling.
    blocks = (
        TOPIC_RECORDS.load(spark, data_dir)
        .groupBy("partition_id", floor_to(offset, 64).alias("block"))
        .agg(
            bit_or(expr("shiftleft(1L, int(pmod(record_offset, 64)))")).alias(
                "present"
            ),
            count("*").alias("deliveries"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
        )
    )
    ordered_blocks = Timeline.of(
        materialize(blocks, "offsets"), ["partition_id"], ["block"]
    )
    record_count = F.sum(bit_count("present"))
    next_offset = F.max("last") + 1
    return (
        ordered_blocks.with_previous(before="last")
        .to_frame()
        .withColumn("gaps", _gap_lengths())
        .groupBy("partition_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            record_count.alias("records"),
            (F.sum("deliveries") - record_count).alias("redeliveries"),
            F.min("first").alias("first_offset"),
            next_offset.alias("next_offset"),
            F.sum(size("gaps")).alias("gaps"),
            (next_offset - F.min("first") - record_count).alias("missing_offsets"),
            coalesce(F.max(array_max("gaps")), lit(0)).alias("longest_gap"),
        )
    )


def _update_totals(job: Job, messages: DataFrame) -> Writes:
    parsed = job.cache(parse_records(messages, "message"))
    updates = get_valid_readings(parsed, "message").select(
        "sensor_id",
        lit(1).alias("reading_count"),
        col("ts").alias("max_ts"),
        col("temperature").alias("min_temperature"),
    )
    by_sensor = union(job.look_up(SENSOR_TOTALS, updates), updates).groupBy("sensor_id")
    totals = by_sensor.agg(
        F.sum("reading_count").alias("reading_count"),
        F.max("max_ts").alias("max_ts"),
        min_propagating_nan("min_temperature").alias("min_temperature"),
    )
    return {SENSOR_TOTALS: totals, UNREADABLE_MESSAGES: get_rejected_lines(parsed)}


def _gap_lengths() -> Column:
    """Return a block's gap lengths: zero runs between set bits, plus any preceding offset gap."""
    zero_runs = split(btrim(F.bin("present"), lit("0")), "1+")
    internal_gaps = transform(zero_runs, lambda run: length(run).cast("bigint"))
    leading_gap = coalesce(col("first") - col("before") - 1, lit(0))
    return array_remove(array_append(internal_gaps, leading_gap), 0)
