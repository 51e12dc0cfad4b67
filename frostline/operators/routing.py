"""Split and union batch or streaming DataFrames. None of these operations cause a shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_overlap, concat, lit, when

from frostline.functions.readings import freeze_message
from frostline.functions.temperatures import (
    FREEZING_THRESHOLD,
    HIGH_THRESHOLD,
    is_freezing,
    is_high,
)
from frostline.operators.parsing import READING_FIELDS


def tag(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a ``tags`` column with the names of all matching rules, in alphabetical order."""
    empty_tags = array().cast("array<string>")
    tag_arrays = [
        when(rules[name], array(lit(name))).otherwise(empty_tags)
        for name in sorted(rules)
    ]
    return df.withColumn("tags", concat(*tag_arrays))


def filter_by_tags(tagged_df: DataFrame, *tags: str) -> DataFrame:
    """Return the rows that have any of the given tags, once each even if several tags match."""
    return tagged_df.filter(arrays_overlap("tags", array(*map(lit, tags))))


def union(*streams: DataFrame) -> DataFrame:
    """Union streams that have the same columns, keeping duplicates."""
    return reduce(DataFrame.unionByName, streams)


def connect_streams(*streams: DataFrame) -> DataFrame:
    """Union streams that have different columns, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def split_side_output(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into a main output (condition false or null) and a side output (condition true)."""
    return df.filter(~condition.eqNullSafe(True)), df.filter(condition)


def build_level_rules(threshold: float = HIGH_THRESHOLD) -> dict[str, Column]:
    """Build rules that tag every reading as either ``high`` or ``low``; NaN is low."""
    return {"high": is_high(threshold), "low": ~is_high(threshold)}


def build_status_reports(high_df: DataFrame, low_df: DataFrame) -> DataFrame:
    """Union high readings as ``warning`` with a temperature and low ones as ``health`` without."""
    return connect_streams(
        high_df.drop("ts").withColumn("status", lit("warning")),
        low_df.drop("ts", "temperature").withColumn("status", lit("health")),
    )


def split_freezing_alerts(
    readings: DataFrame, threshold: float = FREEZING_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return the non-freezing readings and an alert ``message`` per reading below the threshold."""
    main_df, freezing_df = split_side_output(readings, is_freezing(threshold))
    return main_df, freezing_df.withColumn("message", freeze_message()).drop(
        *READING_FIELDS
    )
