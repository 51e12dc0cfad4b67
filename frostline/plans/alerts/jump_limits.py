"""Tune jump thresholds on historical readings, fleet-wide or per sensor."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from frostline.functions.readings import (
    TRAINING_END,
    is_complete,
    has_finite_temperature,
    received_before,
)
from frostline.functions.temperatures import (
    JUMP_THRESHOLD,
    is_jump,
    abs_temperature_change,
)
from frostline.operators.alerts import with_last_temperature
from frostline.operators.rolling import exact_quantiles
from frostline.operators.routing import split_side_output
from frostline.operators.timeline import build_arrival_timeline
from frostline.sinks.datasets import Report
from frostline.sources.tables import READINGS
from frostline.storage import materialize, create_scratch_folder

JUMP_LIMITS = Report(
    "jump_limits", "sensor_id string, jump_limit double, learned boolean"
)

BACKTEST_THRESHOLDS = (1, 2, 5, 10, 20)

# Given enough samples, a sensor's limit is a multiple of a high quantile of its absolute changes.
LIMIT_FACTOR = 4
LIMIT_QUANTILE = Fraction(95, 100)
MIN_TRAINING_STEPS = 30


def jump_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: tuple[int, ...] = BACKTEST_THRESHOLDS,
) -> DataFrame:
    """Return each threshold's alert count, alerting sensor count and maximum alerts per sensor."""

    def summarize_threshold(threshold: int) -> Column:
        alert_count = col(f"above_{threshold}")
        return struct(
            lit(threshold).alias("threshold"),
            F.sum(alert_count).alias("alert_count"),
            count_if(alert_count > 0).alias("sensor_count"),
            F.max(alert_count).alias("max_alerts_per_sensor"),
        )

    readings = READINGS.load(spark, data_dir).filter(is_complete())
    sensor_counts = (
        with_last_temperature(build_arrival_timeline(readings))
        .to_frame()
        .groupBy("sensor_id")
        .agg(
            *(count_if(is_jump(limit)).alias(f"above_{limit}") for limit in thresholds)
        )
    )
    reports = sensor_counts.agg(
        array(*map(summarize_threshold, thresholds)).alias("reports")
    )
    return reports.select(inline("reports")).fillna(0)


def learn_jump_limits(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Learn and write per-sensor jump limits, and return post-training jumps that exceed them."""
    readings = READINGS.read(spark, source).filter(has_finite_temperature())
    lagged = with_last_temperature(build_arrival_timeline(readings)).to_frame()
    is_training = received_before(training_end).alias("trains")
    deltas = lagged.select(
        "reading_id", "sensor_id", abs_temperature_change().alias("step"), is_training
    )
    deltas = materialize(deltas, "steps")
    holdout, training = split_side_output(
        deltas.filter(isnotnull("step")), col("trains")
    )

    quantiles = exact_quantiles(
        training, "sensor_id", "step", "reading_id", usual=LIMIT_QUANTILE
    )
    has_enough_samples = coalesce("value_count", lit(0)) >= MIN_TRAINING_STEPS
    limit = when(has_enough_samples, LIMIT_FACTOR * col("usual")).otherwise(
        JUMP_THRESHOLD
    )
    sensors = deltas.select("sensor_id").distinct().join(quantiles, "sensor_id", "left")
    JUMP_LIMITS.replace(
        sensors.withColumns({"jump_limit": limit, "learned": has_enough_samples}),
        output,
    )

    # Both sides are materialized, so AQE can broadcast this join or split a skewed partition.
    with_limits = holdout.join(JUMP_LIMITS.read(spark, output), "sensor_id")
    alerts = with_limits.filter(col("step") > col("jump_limit"))
    return alerts.select("reading_id", "sensor_id", "step", "jump_limit", "learned")


def learned_jump_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-training readings whose temperature change exceeds their sensor's limit."""
    return learn_jump_limits(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "limits")
    )
