"""Summarise a batch's integer values as a few ranges for Parquet data skipping."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

MAX_RANGES = 16

# Buckets span 2**12 values (about an hour in seconds). Only a limited number are collected.
_BUCKET_BITS = 12
_MAX_BUCKETS = 4096


def find_covering_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return closed ranges that cover an integer column's values and exclude the widest gaps."""
    values_df = df.select(column).dropna()
    min_max = (F.min(column), F.max(column))
    buckets_df = values_df.groupBy(shiftright(column, _BUCKET_BITS)).agg(*min_max)
    bounds = sorted((low, high) for _, low, high in buckets_df.take(_MAX_BUCKETS + 1))
    if len(bounds) > _MAX_BUCKETS:
        return [tuple(values_df.agg(*min_max).first())]
    if not bounds:
        return []
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_indices = sorted([0, *indices_by_gap[: MAX_RANGES - 1], len(bounds)])
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in pairwise(split_indices)
    ]


def overlaps(start_col: str, end_col: str, ranges: list[tuple[int, int]]) -> Column:
    """Check whether the closed interval ``[start_col, end_col]`` overlaps any of the ranges."""
    conditions = (
        (col(start_col) <= high) & (col(end_col) >= low) for low, high in ranges
    )
    return reduce(or_, conditions, lit(False))
