"""Time, session and count windows over readings.

Each aggregation can merge previous partial results with new readings, so the same code handles
both batch tables and streaming micro-batches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from frostline.functions.clocks import floor_to
from frostline.functions.temperatures import min_propagating_nan


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` that start at every ``offset + k * slide``, with an exclusive end.

    The unit is seconds for time windows and readings for count windows.
    """

    size: int
    slide: int
    offset: int = 0

    def __post_init__(self):
        if not 0 < self.slide <= self.size:
            raise ValueError("a window's slide must be above 0 and at most its size")

    @property
    def end(self) -> Column:
        return col("window_start") + self.size

    def assign(self, df: DataFrame, point: Column) -> DataFrame:
        """Emit each row once per window that contains ``point``, adding ``window_start``."""
        if self.size == self.slide:
            return df.withColumn("window_start", self._last_start(point))
        return df.withColumn("window_start", explode(self.starts(point, point)))

    def starts(self, low: Column, high: Column) -> Column:
        """Return an array of the starts of all windows that overlap ``[low, high]``."""
        return sequence(self._first_start(low), self._last_start(high), lit(self.slide))

    def last_ended(self, by: Column) -> Column:
        """Return the start of the last window that ends at or before ``by``."""
        return self._last_start(by - self.size)

    def count_ended(self, point: Column, by: Column) -> Column:
        """Count the windows containing ``point`` that end at or before ``by``; null if none do."""
        first_start = self._first_start(point)
        max_start = by - self.size
        count = floor((least(max_start, point) - first_start) / self.slide) + 1
        return when(first_start <= max_start, count.cast("int"))

    def _last_start(self, point: Column) -> Column:
        return floor_to(point, self.slide, self.offset)

    def _first_start(self, point: Column) -> Column:
        return self.last_ended(point) + self.slide


# Standard windows for the minimum temperature reports, in seconds.
TUMBLING = Windows(size=10, slide=10)
SLIDING = Windows(size=15, slide=5)


def compute_window_minima(
    assigned_df: DataFrame, windows: Windows, previous_df: DataFrame | None = None
) -> DataFrame:
    """Compute window bounds, ``reading_count`` and ``min_temperature`` per sensor and window."""
    partials_df = _union_previous(
        assigned_df.select("sensor_id", "window_start", *_partial_agg_columns()),
        previous_df,
    )
    merged_df = partials_df.groupBy("sensor_id", "window_start").agg(
        *_merge_agg_columns()
    )
    return merged_df.withColumn("window_end", windows.end)


def sessions(
    readings: DataFrame, gap: int, previous_df: DataFrame | None = None
) -> DataFrame:
    """Sessionize each sensor's readings, grouping those at most ``gap`` seconds apart.

    A session ends ``gap`` seconds after its last reading. Rows that start in the same gap-sized
    time bucket always share a session, so they are pre-aggregated. The window function then sees
    one row per bucket, however many readings a sensor sends.
    """
    partials_df = readings.select(
        "sensor_id",
        col("ts").alias("session_start"),
        (col("ts") + gap).alias("session_end"),
        *_partial_agg_columns(),
    )
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *_merge_agg_columns(),
    ]
    sensor_window = Window.partitionBy("sensor_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if("_is_break").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _union_previous(partials_df, previous_df)
        .groupBy("sensor_id", floor_to(col("session_start"), gap).alias("_stretch"))
        .agg(*session_aggs)
        .withColumn("_is_break", col("session_start") > previous_end)
        .withColumn("_session", session_id)
        .groupBy("sensor_id", "_session")
        .agg(*session_aggs)
        .drop("_session")
    )


def compute_count_window_minima(
    numbered_df: DataFrame, size: int, slide: int, previous_df: DataFrame | None = None
) -> DataFrame:
    """Compute the minimum of each sensor's last ``size`` readings, every ``slide`` readings.

    ``numbered_df`` must have a 1-based ``reading_no``. Window k ends at reading number k * slide,
    and its ``last_reading_id`` is null until that reading arrives.
    """
    windows = Windows(size, slide, offset=1 - size)
    reading_no = col("reading_no")
    reading_id = col("reading_id")
    first_no = greatest("window_start", lit(1))
    last_no = windows.end - 1
    new_partials_df = windows.assign(numbered_df, reading_no).select(
        "sensor_id",
        floor(last_no / slide).alias("window_no"),
        when(reading_no == first_no, reading_id).alias("first_reading_id"),
        when(reading_no == last_no, reading_id).alias("last_reading_id"),
        *_partial_agg_columns(),
    )
    boundary_aggs = [
        F.max(name).alias(name) for name in ("first_reading_id", "last_reading_id")
    ]
    partials_df = _union_previous(new_partials_df, previous_df)
    return partials_df.groupBy("sensor_id", "window_no").agg(
        *boundary_aggs, *_merge_agg_columns()
    )


def _union_previous(partials_df: DataFrame, previous_df: DataFrame | None) -> DataFrame:
    return (
        partials_df
        if previous_df is None
        else partials_df.unionByName(previous_df.select(partials_df.columns))
    )


def _partial_agg_columns() -> list[Column]:
    initial_count = lit(1).cast("bigint")
    return [
        initial_count.alias("reading_count"),
        col("temperature").alias("min_temperature"),
    ]


def _merge_agg_columns() -> list[Column]:
    return [
        F.sum("reading_count").alias("reading_count"),
        min_propagating_nan("min_temperature").alias("min_temperature"),
    ]
