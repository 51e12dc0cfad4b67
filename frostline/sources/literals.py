"""Build DataFrames from small in-memory collections, for testing a rule on sample values."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.sources.tables import MIXED_ELEMENTS, READINGS


def from_readings(
    spark: SparkSession, readings: Iterable[tuple[str, int, float]]
) -> DataFrame:
    """``(sensor_id, ts, temperature)`` tuples as readings that arrive now, in the given order."""
    now = datetime.now(UTC).replace(tzinfo=None)
    rows = [(row_id, now, *reading) for row_id, reading in enumerate(readings, start=1)]
    return spark.createDataFrame(rows, READINGS.schema)


def from_elements(spark: SparkSession, *elements: int | float | str) -> DataFrame:
    """Create a DataFrame of mixed-type values, JSON-encoded to preserve their types."""
    rows = [
        (row_id, json.dumps(element))
        for row_id, element in enumerate(elements, start=1)
    ]
    return spark.createDataFrame(rows, MIXED_ELEMENTS.schema)
