"""Deduplicate readings resent by sensors and collectors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import HOUR, floor_to, is_event_time
from frostline.functions.readings import is_complete
from frostline.operators.parsing import READING_FIELDS
from frostline.operators.picking import first_per_key
from frostline.sinks.datasets import PartitionedLog
from frostline.sources.tables import READINGS
from frostline.streaming.intake import start_readings_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

# The partition column ``slot`` is the reading's event time truncated to the hour.
DEDUPLICATED_READINGS = PartitionedLog(
    "readings", f"{READINGS.schema}, slot bigint", partition_by=("slot",)
)

# Readings with an invalid event time are hashed into this many partitions with negative keys.
CLOCK_FAULT_PARTITIONS = 16


def start_resend_filter(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate readings on sensor, ``ts`` and temperature, keeping the first arrival.

    The output doubles as the deduplication state, so duplicates are detected however late they
    arrive. Duplicates share a ``ts``, so each batch reads only the hourly partitions it touches.
    """
    return start_readings_stream(spark, source, output, _deduplicate_readings, every)


def drop_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first arrival of each distinct reading, unchanged."""
    job = replay(spark, start_resend_filter, data_dir, READINGS)
    return job.read(DEDUPLICATED_READINGS).drop("slot")


def _deduplicate_readings(job: Job, readings: DataFrame) -> Writes:
    readings = readings.filter(is_complete())
    existing = DEDUPLICATED_READINGS.read_slots(
        job.output, readings.withColumn("slot", _partition_key())
    )
    deduplicated = first_per_key(readings, READING_FIELDS, READINGS.arrival)
    new_readings = deduplicated.join(existing, list(READING_FIELDS), "left_anti")
    return {DEDUPLICATED_READINGS: new_readings.withColumn("slot", _partition_key())}


def _partition_key() -> Column:
    """Return the event hour (at most 2**32 / 3600 values), or a hash bucket for invalid ``ts``."""
    fallback_bucket = -1 - pmod(xxhash64("sensor_id"), lit(CLOCK_FAULT_PARTITIONS))
    return when(is_event_time(col("ts")), floor_to(col("ts"), HOUR)).otherwise(
        fallback_bucket
    )
