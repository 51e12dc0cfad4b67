"""Late data: detection, data loss metrics, watermark diagnostics and window corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.clocks import MINUTE, floor_to, from_epoch, to_epoch
from frostline.functions.readings import has_finite_temperature, has_event_time
from frostline.operators.picking import upsert
from frostline.operators.scans import preceding_max, running_min
from frostline.operators.timeline import ARRIVAL_ORDER, Timeline, build_arrival_timeline
from frostline.operators.watermarks import (
    WATERMARK_DELAY,
    assign_with_lateness,
    has_closed,
    with_watermark,
)
from frostline.operators.windows import SLIDING, TUMBLING, Windows
from frostline.sinks.datasets import AppendLog, Report
from frostline.sources.tables import READINGS
from frostline.storage import materialize, create_scratch_folder
from frostline.streaming.intake import start_readings_stream
from frostline.streaming.job import Job, Writes
from frostline.streaming.replay import replay
from frostline.streaming.windows import WATERMARK, get_saved_watermark

LATE_READINGS = AppendLog(
    "late_readings", f"{READINGS.schema}, watermark bigint, missed_windows int"
)
STREAMED_MINIMA = Report(
    "streamed_minima", "sensor_id string, window_start bigint, min_temperature double"
)
CORRECTED_MINIMA = Report("corrected_minima", STREAMED_MINIMA.schema)
CORRECTIONS = Report(
    "corrections",
    "sensor_id string, window_start bigint, streamed_min double, corrected_min double,"
    " dropped_count bigint",
)

# Watermark delays to compare: none, one second and one minute.
CANDIDATE_DELAYS = (0, WATERMARK_DELAY, MINUTE)


def start_late_readings(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    size: int = SLIDING.size,
    slide: int = SLIDING.slide,
    delay: int = WATERMARK_DELAY,
    every: str | None = None,
) -> StreamingQuery:
    """Route readings that arrive after any of their windows has closed to a side output."""
    windows = Windows(size, slide)

    def process_batch(job: Job, readings: DataFrame) -> Writes:
        readings = readings.filter(has_event_time())
        missed_windows = windows.count_ended(col("ts"), by=col("watermark"))
        watermarked = with_watermark(
            readings, delay, get_saved_watermark(job), matters=missed_windows > 0
        )
        late = watermarked.withColumn("missed_windows", missed_windows).filter(
            "missed_windows > 0"
        )
        new_watermark = greatest(col("ts") - delay, get_saved_watermark(job)).alias(
            "watermark"
        )
        max_event_time = readings.agg(F.max("ts").alias("ts"))
        return {LATE_READINGS: late, WATERMARK: max_event_time.select(new_watermark)}

    return start_readings_stream(spark, source, output, process_batch, every)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings late for any of their three sliding windows (data loss if late for all)."""
    job = replay(spark, start_late_readings, data_dir, READINGS)
    return job.read(LATE_READINGS).drop("received_at", "temperature")


def correct_minima(
    spark: SparkSession, source: str, output: str, *, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Write the streamed 10-second minima, their corrections and the upserted result."""
    readings = READINGS.read(spark, source).filter(
        has_event_time() & has_finite_temperature()
    )
    is_dropped = col("is_late")
    streamed_min = col("streamed_min")
    corrected_min = col("corrected_min")
    comparison = (
        assign_with_lateness(readings, TUMBLING, delay)
        .groupBy("sensor_id", "window_start")
        .agg(
            F.min(when(~is_dropped, col("temperature"))).alias("streamed_min"),
            F.min("temperature").alias("corrected_min"),
            count_if(is_dropped).alias("dropped_count"),
        )
    )
    minima = materialize(comparison, "minima")
    streamed = minima.filter(streamed_min.isNotNull()).withColumn(
        "min_temperature", streamed_min
    )
    STREAMED_MINIMA.replace(streamed, output)
    CORRECTIONS.replace(minima.filter(~streamed_min.eqNullSafe(corrected_min)), output)
    corrections = CORRECTIONS.read(spark, output)
    updates = corrections.withColumn("min_temperature", corrected_min)
    merged = upsert(
        STREAMED_MINIMA.read(spark, output), updates, "sensor_id", "window_start"
    )
    CORRECTED_MINIMA.replace(merged, output)
    return corrections


def late_window_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-second minima that were wrong or missing due to dropped late readings."""
    return correct_minima(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "corrections")
    )


def watermark_delay_loss(
    spark: SparkSession, data_dir: str, delays: tuple[int, ...] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count readings behind the watermark, dropped readings and fully lost windows per delay.

    All delays are evaluated in a single pass, since each is just an offset of the same watermark.
    """

    def build_loss_aggs(delay: int) -> list[Column]:
        watermark = col("watermark") - delay
        return [
            count_if(col("ts") < watermark).alias(f"behind_{delay}"),
            count_if(has_closed(TUMBLING.end, watermark)).alias(f"dropped_{delay}"),
        ]

    def build_report(delay: int) -> Column:
        return struct(
            lit(delay).alias("delay_seconds"),
            F.sum("readings").alias("reading_count"),
            F.sum(f"behind_{delay}").alias("behind_count"),
            F.sum(f"dropped_{delay}").alias("dropped_count"),
            count_if(col(f"dropped_{delay}") == col("readings")).alias("lost_windows"),
        )

    readings = READINGS.load(spark, data_dir).filter(has_event_time())
    watermarked = with_watermark(
        readings, delay=0, matters=col("ts") < col("watermark")
    )
    per_window = (
        TUMBLING.assign(watermarked, col("ts"))
        .groupBy("sensor_id", "window_start")
        .agg(
            count("*").alias("readings"),
            *(agg for delay in delays for agg in build_loss_aggs(delay)),
        )
    )
    reports = per_window.agg(array(*map(build_report, delays)).alias("reports"))
    return reports.select(inline("reports")).fillna(0)


def watermark_progress(
    spark: SparkSession, data_dir: str, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Return the global watermark at the end of each minute and the sensor that advanced it."""
    # The smallest key has the latest ts, with ties broken by earliest arrival.
    sort_key = struct((-col("ts")).alias("negated_ts"), *ARRIVAL_ORDER, "sensor_id")
    per_minute = (
        READINGS.load(spark, data_dir)
        .filter(has_event_time())
        .groupBy(floor_to(to_epoch(col("received_at")), MINUTE).alias("minute"))
        .agg(count("*").alias("reading_count"), F.min(sort_key).alias("claim"))
    )
    timeline = Timeline.of(materialize(per_minute, "minutes"), [], ["minute"])
    watermark = -col("leader.negated_ts") - delay
    return (
        timeline.scan(leader=running_min("claim"))
        .to_frame()
        .select(
            from_epoch(col("minute")).alias("minute_start"),
            "reading_count",
            watermark.alias("watermark"),
            col("leader.sensor_id").alias("leader_sensor_id"),
            (col("minute") + MINUTE - watermark).alias("lag_seconds"),
        )
    )


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's out-of-order reading counts and maximum event-time lag."""
    readings = READINGS.load(spark, data_dir).filter(has_event_time())
    lag_seconds = greatest(col("reached") - col("ts"), lit(0))
    return (
        build_arrival_timeline(readings)
        .scan(reached=preceding_max("ts"))
        .to_frame()
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(lag_seconds > 0).alias("out_of_order_count"),
            count_if(lag_seconds > 1).alias("beyond_one_second_count"),
            F.max(lag_seconds).alias("max_behind_seconds"),
        )
    )
