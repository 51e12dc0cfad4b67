"""Sigma clipping: iteratively remove outliers that are far from their key's mean.

Keys that fit in one task run all passes as window functions after a single shuffle. A hot key is
never shuffled into one partition: each pass aggregates its values within the current bounds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, stddev_pop, when

from frostline.operators.timeline import Timeline
from frostline.storage import materialize

# Prevents rounding errors from clipping values that are all equal or exactly on the threshold.
CLIP_TOLERANCE = 1e-6


def sigma_clip(
    timeline: Timeline, value_col: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip ``value_col`` and return summary statistics for each key.

    Each pass permanently removes values more than ``sigmas`` population standard deviations from
    the mean of the remaining values. Returns ``value_count``, ``kept_count``, the ``low``, ``high``
    and ``mean`` of the remaining values, and the number of ``passes`` that removed at least one
    value. Keys must not be null.
    """
    columns = [*timeline.keys, col(value_col).alias("_kept")]
    ordinary_values = timeline.ordinary_rows.select(*columns)
    clipped = _clip_in_place(ordinary_values, timeline.keys, sigmas, max_passes)
    if not timeline.is_split:
        return clipped
    hot_values = materialize(timeline.hot_rows.select(*columns), "hot-values")
    return clipped.unionByName(
        _clip_by_bounds(hot_values, timeline.keys, sigmas, max_passes)
    )


def _clip_in_place(
    values: DataFrame, keys: tuple[str, ...], sigmas: float, max_passes: int
) -> DataFrame:
    window = Window.partitionBy(*keys)
    stats = {
        "mean": avg("_kept").over(window),
        "_deviation": stddev_pop("_kept").over(window),
    }
    is_outlier = _is_outlier(sigmas)
    inlier = when(~is_outlier, col("_kept"))
    values = values.withColumn("_lost_in", lit(0))
    for pass_number in range(1, max_passes + 1):
        clipped_in_pass = when(is_outlier, pass_number).otherwise(col("_lost_in"))
        values = values.withColumns(stats).withColumns(
            {"_kept": inlier, "_lost_in": clipped_in_pass}
        )
    counts = [count("*").alias("value_count"), F.max("_lost_in").alias("passes")]
    return values.groupBy(*keys).agg(*counts, *_summary_aggregates()).drop("_deviation")


def _clip_by_bounds(
    values: DataFrame, keys: tuple[str, ...], sigmas: float, max_passes: int
) -> DataFrame:
    """Clip hot keys using one aggregation per pass.

    The statistics have one row per hot key, so ``MAX_CUTS`` keeps them small enough to collect and
    broadcast.
    """
    spark = values.sparkSession
    counts = [count("*").alias("value_count"), lit(0).alias("passes")]
    stats = values.groupBy(*keys).agg(*counts, *_summary_aggregates()).toArrow()
    for pass_number in range(1, max_passes + 1):
        is_outlier = _is_outlier(sigmas)
        passes = when(is_outlier, pass_number).otherwise(col("passes"))
        stats = (
            values.join(broadcast(spark.createDataFrame(stats)), list(keys))
            .filter(col("_kept").between(col("low"), col("high")))
            .withColumns({"_kept": when(~is_outlier, col("_kept")), "passes": passes})
            .groupBy(*keys, "value_count")
            .agg(F.max("passes").alias("passes"), *_summary_aggregates())
            .toArrow()
        )
        if pass_number not in stats["passes"].to_pylist():
            break
    return spark.createDataFrame(stats).drop("_deviation")


def _is_outlier(sigmas: float) -> Column:
    return (
        F.abs(col("_kept") - col("mean")) > sigmas * col("_deviation") + CLIP_TOLERANCE
    )


def _summary_aggregates() -> list[Column]:
    return [
        count("_kept").alias("kept_count"),
        F.min("_kept").alias("low"),
        F.max("_kept").alias("high"),
        avg("_kept").alias("mean"),
        stddev_pop("_kept").alias("_deviation"),
    ]
