"""Temperature history (SCD Type 2) and reconciliation between stores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from frostline.functions.clocks import timestamp_ntz_literal
from frostline.functions.readings import has_finite_temperature
from frostline.operators.rolling import runs
from frostline.operators.timeline import build_arrival_timeline
from frostline.sinks.datasets import Report
from frostline.sources.tables import READINGS, SENSOR_TEMPERATURE, TEMPERATURES
from frostline.storage import create_scratch_folder

TEMPERATURE_HISTORY = Report(
    "temperature_history",
    "reading_id bigint, sensor_id string, version bigint, temperature double,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, reading_count bigint",
)

# Numeric format accepted by consumers of the hash: no padding, leading plus, NaN or infinity.
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def build_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a version for every change in a sensor's temperature, valid until the next change."""
    readings = READINGS.read(spark, source).filter(has_finite_temperature())
    versions = runs(build_arrival_timeline(readings), "temperature").withColumnsRenamed(
        {
            "run_no": "version",
            "received_at": "valid_from",
            "next_started_at": "valid_to",
        }
    )
    TEMPERATURE_HISTORY.replace(versions, output)
    return TEMPERATURE_HISTORY.read(spark, output)


def temperature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each sensor's temperature; ``valid_to`` is null for the current one."""
    return build_history(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "history")
    )


def get_versions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version that was valid at ``as_of`` for each sensor."""
    is_expired = coalesce(col("valid_to") <= timestamp_ntz_literal(as_of), lit(False))
    return history.filter(
        (col("valid_from") <= timestamp_ntz_literal(as_of)) & ~is_expired
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the relational table with the hash and return a status for each sensor in either."""
    table_stats = (
        TEMPERATURES.load(spark, data_dir)
        .groupBy(col("sensor").alias("sensor_id"))
        .agg(
            count("*").alias("rows"),
            F.min("temp").alias("low"),
            F.max("temp").alias("high"),
        )
    )
    hash_text = col("temperature")
    hash_value = hash_text.try_cast("double")
    status = (
        when(hash_text.isNull(), "table_only")
        .when(isnull("rows"), "hash_only")
        .when(~hash_text.rlike(_DECIMAL_PATTERN), "unreadable")
        .when((hash_value == col("low")) & (hash_value == col("high")), "equal")
        .otherwise("different")
    )
    return table_stats.join(
        SENSOR_TEMPERATURE.load(spark, data_dir), "sensor_id", "full"
    ).select(
        "sensor_id",
        coalesce("rows", lit(0)).alias("table_rows"),
        hash_text.alias("hash_text"),
        status.alias("status"),
    )
