"""A watermark that advances with every reading.

Spark's built-in watermark advances once per micro-batch, so lateness depends on batch boundaries.
This watermark depends only on arrival order, so a replay drops exactly the same readings as the
live run.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from frostline.functions.clocks import floor_to, to_epoch
from frostline.operators.routing import connect_streams, split_side_output
from frostline.operators.scans import preceding_max, running_max, running_min
from frostline.operators.timeline import ARRIVAL_ORDER, Timeline
from frostline.operators.windows import Windows
from frostline.storage import materialize

# Default out-of-order tolerance for event-time jobs, in seconds.
WATERMARK_DELAY = 1

# Each window counts once per slide it spans, so this is about three weeks of the standard sliding
# windows. Above this threshold, a shuffle join is used.
MAX_BROADCAST_WINDOWS = 1_000_000


def with_watermark(
    readings: DataFrame,
    delay: int = WATERMARK_DELAY,
    initial_watermark: Column | None = None,
    matters: Column | None = None,
) -> DataFrame:
    """Add ``watermark``: the maximum ``ts`` of all earlier arrivals, minus the delay.

    The watermark is shared by all sensors and is null for the very first reading.
    ``initial_watermark`` is its value before these readings arrived.

    ``matters`` is a predicate on the watermark that, once true, stays true as it advances. If it is
    still false at the end of a reading's arrival second, that reading gets a null watermark. Only
    the remaining readings and the first arrival of each ``ts`` are sorted by arrival order.
    """
    arrival_second = to_epoch(col("received_at")).alias("_second")
    arrival_key = struct(*ARRIVAL_ORDER)
    lower_bound = lit(initial_watermark).cast("bigint")
    delayed_ts = (col("ts") - delay).alias("_reached")
    first_arrivals_df = readings.groupBy(arrival_second, delayed_ts).agg(
        F.min(arrival_key).alias("_first")
    )
    first_arrivals_df = materialize(first_arrivals_df, "steps")
    max_per_second_df = first_arrivals_df.groupBy("_second").agg(
        F.max("_reached").alias("watermark")
    )
    upper_bounds = Timeline.of(max_per_second_df, [], ["_second"]).scan(
        watermark=running_max("watermark")
    )
    upper_bounds = upper_bounds.with_columns(
        watermark=greatest("watermark", lower_bound)
    ).to_frame()
    upper_bounds = materialize(upper_bounds, "ceilings")
    bounded_df = (
        readings.select("*", arrival_second)
        .join(upper_bounds, "_second")
        .drop("_second")
    )
    unaffected_df, candidates_df = split_side_output(
        bounded_df, lit(True) if matters is None else matters
    )

    updates_df = first_arrivals_df.groupBy("_reached").agg(
        F.min("_first").alias("_first")
    )
    updates_df = updates_df.select("_first.*", "_reached", lit(True).alias("_raises"))
    combined_df = materialize(
        connect_streams(candidates_df.withColumn("_raises", lit(False)), updates_df),
        "suspects",
    )
    timeline = Timeline.of(combined_df, [], [*ARRIVAL_ORDER, "_raises"]).scan(
        watermark=preceding_max("_reached")
    )
    watermarked_df = timeline.rows.filter("NOT _raises").select(
        *readings.columns, greatest("watermark", lower_bound).alias("watermark")
    )
    return connect_streams(watermarked_df, unaffected_df.drop("watermark"))


def assign_with_lateness(
    readings: DataFrame, windows: Windows, delay: int = WATERMARK_DELAY
) -> DataFrame:
    """Assign readings to windows, setting ``is_late`` if the window closed before they arrived."""
    return WindowClosings(readings, windows, delay).assigned()


class WindowClosings:
    """The arrival that closed each window, and the final ``watermark`` after all readings.

    Windowing needs nothing else from the watermark. This takes one row per window regardless of
    the number of sensors, and avoids sorting the readings by arrival order.
    """

    def __init__(self, readings: DataFrame, windows: Windows, delay: int):
        self._readings, self._windows = readings, windows
        self._closers = materialize(
            _find_first_closing_arrivals(readings, windows, delay), "closers"
        )
        self._count, self.watermark = self._closers.agg(
            count("*"), F.max("_reached")
        ).first()

    def assigned(self) -> DataFrame:
        """Return one row per reading and window with an ``is_late`` flag, using a single join."""
        windows, pane = self._windows, col("_pane")
        # An arrival that closes a window also closes all earlier windows.
        with_age_df = self._closers.withColumn("_age", -col("window_start"))
        closings_df = (
            Timeline.of(with_age_df, [], ["_age"])
            .scan(_closed_by=running_min("_closer"))
            .rows
        )
        panes = sequence("window_start", windows.end - 1, lit(windows.slide))
        by_pane = closings_df.withColumn("_pane", explode(panes)).groupBy(pane)
        pane_windows_df = by_pane.agg(
            collect_list(struct("window_start", "_closed_by")).alias("_held")
        )
        if (
            self._count * math.ceil(windows.size / windows.slide)
            <= MAX_BROADCAST_WINDOWS
        ):
            pane_windows_df = broadcast(pane_windows_df)
        reading_pane = floor_to(col("ts"), windows.slide, windows.offset)
        joined_df = self._readings.join(pane_windows_df, reading_pane == pane)
        assigned_df = joined_df.select(*self._readings.columns, inline("_held"))
        is_late = coalesce(col("_closed_by") < struct(*ARRIVAL_ORDER), lit(False))
        in_window_df = assigned_df.filter(col("ts") < windows.end)
        return in_window_df.withColumn("is_late", is_late).drop("_closed_by")


def has_closed(window_end: Column, watermark: Column) -> Column:
    """Return whether a window ends at or before the watermark; false if the watermark is null."""
    return coalesce(window_end <= watermark, lit(False))


def _find_first_closing_arrivals(
    readings: DataFrame, windows: Windows, delay: int
) -> DataFrame:
    """For each relevant window, find the first arrival that closes it but no later window."""
    progress_df = readings.groupBy(
        windows.last_ended(col("ts") - delay).alias("_closes")
    ).agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("_first"),
        (F.max("ts") - delay).alias("_reached"),
        windows.starts(F.min("ts"), F.max("ts")).alias("_enters"),
    )
    window_start = explode(array_append("_enters", col("_closes")))
    closing_arrival = when(col("window_start") == col("_closes"), col("_first"))
    by_window = progress_df.withColumn("window_start", window_start).groupBy(
        "window_start"
    )
    return by_window.agg(
        F.min(closing_arrival).alias("_closer"), F.max("_reached").alias("_reached")
    )
