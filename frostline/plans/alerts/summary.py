"""Daily totals of the freeze, jump and rise alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from frostline.functions.readings import arrival_day, has_finite_temperature
from frostline.functions.temperatures import is_freezing, is_jump
from frostline.operators.alerts import with_rise_timers
from frostline.operators.timeline import build_arrival_timeline
from frostline.sinks.datasets import Report
from frostline.sources.tables import READINGS
from frostline.storage import create_scratch_folder

DAILY_SUMMARY = Report(
    "alert_summary",
    "sensor_id string, arrival_day date, reading_count bigint, freeze_alerts bigint,"
    " jump_alerts bigint, rise_alerts bigint",
    partition_by=("arrival_day",),
)


def summarize_alerts(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Evaluate all three rules in one ordered pass and write totals per sensor and arrival day.

    Rule state is not reset at midnight, and a rise is attributed to the day it started.
    """
    readings = READINGS.read(spark, source).filter(has_finite_temperature()).drop("ts")
    totals = (
        with_rise_timers(build_arrival_timeline(readings), "received_at")
        .groupBy("sensor_id", arrival_day().alias("arrival_day"))
        .agg(
            count("*").alias("reading_count"),
            count_if(is_freezing()).alias("freeze_alerts"),
            count_if(is_jump()).alias("jump_alerts"),
            count("due").alias("rise_alerts"),
        )
    )
    DAILY_SUMMARY.replace(totals, output)
    return DAILY_SUMMARY.read(spark, output)


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of readings and of freeze, jump and rise alerts per sensor and day."""
    return summarize_alerts(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "summary")
    )
