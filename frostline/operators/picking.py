"""Select the first, latest or top-N rows of each group.

Rows are reduced map-side before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct, xxhash64


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group and aggregate in cases where Spark uses sort-based aggregation, e.g. ``min`` of a struct.

    The sort compares an eight-byte prefix first, which most sensor IDs share. Adding a hash as the
    leading grouping key makes the prefix comparison effective.
    """
    grouped = df.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(*aggregates).drop("_hash")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    return _pick_per_key(df, keys, order, F.min)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key in the given sort order."""
    return _pick_per_key(df, keys, order, F.max)


def top_per_group(
    df: DataFrame, group_col: str, order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def upsert(target: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Return ``target`` with ``updates`` inserted, replacing existing rows with the same key."""
    return target.join(updates, list(keys), "left_anti").unionByName(
        updates.select(target.columns)
    )


def max_as_literal(df: DataFrame, column: str) -> Column:
    """Eagerly compute the column's maximum and return it as a literal, null if there is none."""
    max_str = df.agg(F.max(column).cast("string")).first()[0]
    return lit(max_str).cast(df.schema[column].dataType)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    # Grouping normalises -0.0 to 0.0, so floating-point keys are read from the selected row instead.
    exact_keys = [
        name for name, dtype in df.dtypes if name in keys and dtype != "double"
    ]
    other_cols = [name for name in df.columns if name not in (*exact_keys, *order)]
    selected = aggregate_sorted(
        df, keys, aggregate(struct(*order, *other_cols)).alias("_picked")
    )
    return selected.select(*exact_keys, "_picked.*").select(df.columns)
