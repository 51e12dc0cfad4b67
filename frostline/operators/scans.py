"""Window functions that a timeline can compute chunk by chunk. All of them ignore nulls."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
)

Value = Column | str
Aggregate = Callable[[str], Column]
Summary = Callable[[str, Column], Column]
WindowFunction = Callable[[str, WindowSpec], Column]

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_FULL_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A window function over ``value``, decomposed so that no task has to process a whole key.

    ``within`` runs over the rows of a chunk. ``summary`` aggregates a chunk to one value, given the
    rows' sort position, and ``across`` runs over those summaries. ``combine`` merges both results.
    """

    value: Value
    within: WindowFunction
    summary: Summary
    across: WindowFunction
    combine: Callable[[Column, Column], Column]


def next_non_null(value: Value) -> Scan:
    """Return a scan for the next non-null value after each row."""

    def lead_ignore_nulls(name: str, window: WindowSpec) -> Column:
        return expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    return Scan(value, lead_ignore_nulls, _first_non_null, lead_ignore_nulls, coalesce)


def first_value(value: Value) -> Scan:
    """Return a scan for the key's first non-null value up to and including each row."""
    first = partial(F.first, ignorenulls=True)
    return replace(
        _build_aggregate_scan(
            value, first, _RUNNING_FRAME, _PRECEDING_FRAME, _coalesce_cross_chunk
        ),
        summary=_first_non_null,
    )


def preceding_max(value: Value) -> Scan:
    """Return a scan for the maximum over all preceding rows."""
    return _build_aggregate_scan(
        value, F.max, _PRECEDING_FRAME, _PRECEDING_FRAME, greatest
    )


def running_max(value: Value) -> Scan:
    """Return a scan for the maximum up to and including each row."""
    return _build_aggregate_scan(
        value, F.max, _RUNNING_FRAME, _PRECEDING_FRAME, greatest
    )


def running_min(value: Value) -> Scan:
    """Return a scan for the minimum up to and including each row."""
    return _build_aggregate_scan(value, F.min, _RUNNING_FRAME, _PRECEDING_FRAME, least)


def running_sum(value: Value) -> Scan:
    """Return a scan for the sum up to and including each row."""

    def add(inside: Column, outside: Column) -> Column:
        return coalesce(outside + inside, inside, outside)

    return _build_aggregate_scan(value, F.sum, _RUNNING_FRAME, _PRECEDING_FRAME, add)


def running_row_count() -> Scan:
    """Return a scan for the 1-based row number within each key, as a bigint."""
    return running_sum(lit(1))


def total(value: Value) -> Scan:
    """Return a scan for the sum over all rows of the key."""
    return _build_aggregate_scan(
        value, F.sum, _FULL_FRAME, _FULL_FRAME, _coalesce_cross_chunk
    )


def _first_non_null(name: str, position: Column) -> Column:
    return min_by(name, when(isnotnull(name), position))


def _coalesce_cross_chunk(inside: Column, outside: Column) -> Column:
    return coalesce(outside, inside)


def _build_aggregate_scan(
    value: Value,
    aggregate: Aggregate,
    row_frame: tuple[int, int],
    chunk_frame: tuple[int, int],
    combine: Callable[[Column, Column], Column],
) -> Scan:
    def aggregate_over(frame: tuple[int, int]) -> WindowFunction:
        return lambda name, window: aggregate(name).over(window.rowsBetween(*frame))

    return Scan(
        value,
        aggregate_over(row_frame),
        lambda name, _: aggregate(name),
        aggregate_over(chunk_frame),
        combine,
    )
