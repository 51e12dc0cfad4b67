"""Per-sensor baseline temperature ranges and clustering of similar sensors."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from frostline.functions.readings import has_finite_temperature, is_plausible
from frostline.operators.clipping import sigma_clip
from frostline.operators.clustering import cluster
from frostline.operators.rolling import exact_quantiles
from frostline.operators.timeline import build_arrival_timeline
from frostline.sources.tables import READINGS
from frostline.storage import materialize

# A sensor's profile is the range between its 10th and 90th temperature percentiles.
PROFILE_QUANTILES = {"low": Fraction(1, 10), "high": Fraction(9, 10)}


def robust_sensor_baseline(
    spark: SparkSession, data_dir: str, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Return each sensor's normal range after sigma-clipping outliers like spikes and error codes."""
    readings = READINGS.load(spark, data_dir).filter(has_finite_temperature())
    return sigma_clip(
        build_arrival_timeline(readings), "temperature", sigmas, max_passes
    ).select(
        "sensor_id",
        col("value_count").alias("reading_count"),
        "kept_count",
        col("passes").alias("rounds"),
        *(col(name).alias(f"{name}_temperature") for name in ("low", "high", "mean")),
    )


def sensor_profile_clusters(
    spark: SparkSession, data_dir: str, classes: int = 4
) -> DataFrame:
    """Return each sensor's profile and cluster, so that similar sensors can share thresholds."""
    readings = READINGS.load(spark, data_dir).filter(is_plausible())
    profiles = exact_quantiles(
        readings, "sensor_id", "temperature", "reading_id", **PROFILE_QUANTILES
    )
    return cluster(
        materialize(profiles, "profiles"), "sensor_id", "low", "high", classes
    ).select(
        "sensor_id",
        "low",
        "high",
        "cluster_no",
        col("centre")[0].alias("centre_low"),
        col("centre")[1].alias("centre_high"),
    )
