"""Approximate aggregates using mergeable sketches, which stay small regardless of input size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import HOUR, period_start, to_epoch
from frostline.functions.readings import (
    is_complete,
    has_finite_temperature,
    has_event_time,
)
from frostline.operators.picking import aggregate_sorted
from frostline.operators.routing import connect_streams
from frostline.sinks.datasets import KeyedStore
from frostline.sources.tables import READINGS
from frostline.streaming.intake import start_readings_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay

ACTIVE_SENSORS = KeyedStore(
    "active_sensors",
    "hour_start timestamp_ntz, reading_count bigint, active_sensors bigint, sketch binary",
    keys=("hour_start",),
)

# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
TEMPERATURE_ACCURACY = 1_000
DELAY_ACCURACY = 5_000


def start_active_sensors(
    spark: SparkSession, source: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Maintain an approximate distinct count of sensors per arrival hour.

    Hourly sketches are persisted, so readings from late files still count towards the correct hour.
    """
    return start_readings_stream(spark, source, output, _update_hourly_sketches, every)


def active_sensors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and approximate distinct sensor count for each hour."""
    job = replay(spark, start_active_sensors, data_dir, READINGS)
    return job.read(ACTIVE_SENSORS).drop("sketch")


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's p05, p50 and p95 temperature, for setting alert thresholds."""
    return aggregate_sorted(
        READINGS.load(spark, data_dir).filter(has_finite_temperature()),
        ["sensor_id"],
        count("*").alias("reading_count"),
        *_approx_quantiles(col("temperature"), (5, 50, 95), TEMPERATURE_ACCURACY),
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delay quantiles in seconds, for choosing a watermark delay."""
    delay = to_epoch(col("received_at")) - col("ts")
    return (
        READINGS.load(spark, data_dir)
        .filter(has_event_time())
        .groupBy(period_start(col("received_at"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("reading_count"),
            F.max(delay).alias("max_delay"),
            *_approx_quantiles(delay, (50, 95, 99), DELAY_ACCURACY),
        )
    )


def _update_hourly_sketches(job: Job, readings: DataFrame) -> Writes:
    hour = period_start(col("received_at"), HOUR).alias("hour_start")
    # Hash the ID first: the sketch ignores empty strings, but an empty sensor ID is valid.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), REGISTER_BITS).alias("sketch")
    by_hour = readings.filter(is_complete()).groupBy(hour)
    batch_sketches = job.cache(by_hour.agg(count("*").alias("reading_count"), sketch))
    merged = (
        connect_streams(job.look_up(ACTIVE_SENSORS, batch_sketches), batch_sketches)
        .groupBy("hour_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    return {
        ACTIVE_SENSORS: merged.withColumn(
            "active_sensors", hll_sketch_estimate("sketch")
        )
    }


def _approx_quantiles(
    value: Column, percentiles: tuple[int, ...], accuracy: int
) -> list[Column]:
    """Build approximate percentile aggregates, named like ``p05``, that share a single sketch."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        estimates[i].alias(f"p{percentile:02}")
        for i, percentile in enumerate(percentiles)
    ]
