"""Batch event-time windows over historical data, including all late readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, lit, struct

from frostline.functions.clocks import DAY, HOUR, MINUTE, floor_to, from_epoch
from frostline.functions.readings import has_finite_temperature, has_event_time
from frostline.operators.picking import aggregate_sorted, top_per_group
from frostline.operators.routing import union
from frostline.operators.windows import SLIDING, Windows, compute_window_minima
from frostline.sinks.datasets import Report
from frostline.sources.tables import READINGS
from frostline.storage import create_scratch_folder
from frostline.streaming.windows import CLOSED_WINDOWS

BACKFILLED_WINDOWS = Report("backfilled_windows", CLOSED_WINDOWS.schema)
ROLLUPS = Report(
    "rollups",
    "sensor_id string, size_seconds int, window_start bigint, min_temperature double,"
    " max_temperature double, reading_count bigint",
    partition_by=("size_seconds",),
)

# Each size is a multiple of the previous one.
ROLLUP_SIZES = (MINUTE, HOUR, DAY)

# UTC offset of the sensors' local time zone, in seconds.
ZONE_OFFSET = 8 * HOUR


def backfill_minima(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = SLIDING.size,
    slide: int = SLIDING.slide,
    offset: int = 0,
) -> DataFrame:
    """Write each sensor's minimum temperature per sliding window, overwriting previous output."""
    windows = Windows(size, slide, offset)
    readings = READINGS.read(spark, source).filter(has_event_time())
    minima = compute_window_minima(windows.assign(readings, col("ts")), windows)
    BACKFILLED_WINDOWS.replace(minima, output)
    return BACKFILLED_WINDOWS.read(spark, output)


def sliding_min_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 15-second sliding minima, including all late readings."""
    return backfill_minima(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "backfill")
    )


def build_rollups(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write per-sensor min/max rollups by minute, hour and day, each built from the previous one."""
    readings = READINGS.read(spark, source).filter(
        has_event_time() & has_finite_temperature()
    )
    rollup = readings.select(
        "sensor_id",
        col("ts").alias("window_start"),
        col("temperature").alias("min_temperature"),
        col("temperature").alias("max_temperature"),
        lit(1).alias("reading_count"),
    )
    rollups = []
    for size in ROLLUP_SIZES:
        window_start = floor_to(col("window_start"), size).alias("window_start")
        rollup = rollup.groupBy("sensor_id", window_start).agg(
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            F.sum("reading_count").alias("reading_count"),
        )
        rollups.append(rollup.withColumn("size_seconds", lit(size)))
    ROLLUPS.replace(union(*rollups), output)
    return ROLLUPS.read(spark, output)


def min_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample readings to minute, hour and day granularity for long-term charts."""
    return build_rollups(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "rollups")
    )


def local_day_min(
    spark: SparkSession, data_dir: str, zone_offset: int = ZONE_OFFSET
) -> DataFrame:
    """Return each sensor's minimum temperature per local calendar day and when it first occurred."""
    readings = READINGS.load(spark, data_dir).filter(
        has_event_time() & has_finite_temperature()
    )
    daily_minima = aggregate_sorted(
        Windows(DAY, DAY, -zone_offset).assign(readings, col("ts")),
        ["sensor_id", "window_start"],
        F.min(struct("temperature", "ts")).alias("coldest"),
        count("*").alias("reading_count"),
    )
    return daily_minima.select(
        "sensor_id",
        from_epoch(col("window_start") + zone_offset).cast("date").alias("local_day"),
        "window_start",
        col("coldest.temperature").alias("min_temperature"),
        col("coldest.ts").alias("min_ts"),
        "reading_count",
    )


def coldest_sensors_per_hour(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` coldest sensors per event-time hour, breaking ties by sensor ID."""
    minima = (
        READINGS.load(spark, data_dir)
        .filter(has_event_time() & has_finite_temperature())
        .groupBy(floor_to(col("ts"), HOUR).alias("hour_start"), "sensor_id")
        .agg(F.min("temperature").alias("min_temperature"))
    )
    order_by = [asc("min_temperature"), asc("sensor_id")]
    coldest = top_per_group(minima, "hour_start", order_by, top_n)
    return coldest.select("hour_start", "place", "sensor_id", "min_temperature")
