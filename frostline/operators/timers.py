"""One timer per key, set and cancelled by the key's rows in order.

Whether a row sets the timer depends on which row set it last. Window functions cannot express this
sequential dependency, so each chunk is processed in a short Arrow pass instead. Chunks of a hot key
still run in parallel: each first computes a transition table from every possible inherited timer to
its outgoing timer. Applying those tables in order resolves the timer each chunk actually inherits.
"""

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when
from pyspark.sql.types import LongType

from frostline.functions.clocks import interval_seconds
from frostline.operators.pieces import FIRST_CHUNK_COL, CHUNK_COL
from frostline.operators.timeline import Timeline
from frostline.session import register_module_by_value

register_module_by_value(__name__)

# Sentinel due time for "no timer": it is already expired at any clock value.
_NO_TIMER = -(2**63)
_NEVER = 2**63 - 1
_CONTROL_COLS = ["_starts", "_stops", "_opens", "_inherited", "_later_stop"]


def run_timers(
    timeline: Timeline,
    clock: str,
    duration_seconds: int,
    *,
    starts: Column,
    stops: Column | None = None,
) -> DataFrame:
    """Add ``due`` to each row that sets its key's timer, unless it is cancelled before expiry.

    A timer is due ``duration_seconds`` after it is set, and has expired once a row's clock reaches
    that time. A ``starts`` row sets the timer if none is running; otherwise, a ``stops`` row
    cancels it. ``clock`` names a non-decreasing column of timestamps or epoch seconds.
    """
    if duration_seconds <= 0:
        raise ValueError("a timer must run for at least a second")
    is_epoch_seconds = isinstance(timeline.rows.schema[clock].dataType, LongType)
    duration_ticks = (
        duration_seconds if is_epoch_seconds else duration_seconds * 1_000_000
    )
    due = col(clock) + (
        duration_seconds if is_epoch_seconds else interval_seconds(duration_seconds)
    )
    input_df = timeline.to_frame().drop("due")

    timeline = timeline.with_columns(
        _starts=starts,
        _stops=lit(False) if stops is None else stops,
        _opens=timeline.opens_piece,
    )
    if timeline.is_split:
        timeline = timeline.with_piece_values(
            _compute_chunk_context(timeline, clock, duration_ticks)
        )
    control_cols = [name for name in _CONTROL_COLS if name in timeline.rows.columns]
    events_df = timeline.sorted_pieces().select(*input_df.columns, *control_cols)
    schema = input_df.schema.toNullable().add("_lasts", "boolean")
    marked_df = events_df.mapInArrow(
        partial(_mark_uncancelled_timers, clock=clock, hold=duration_ticks), schema
    )
    return marked_df.withColumn("due", when(col("_lasts"), due)).drop("_lasts")


def _mark_uncancelled_timers(
    batches: Iterator[pa.RecordBatch], clock: str, hold: int
) -> Iterator[pa.RecordBatch]:
    """Mark rows that set an uncancelled timer, buffering a batch while one of its timers runs."""
    buffered: deque[tuple[pa.RecordBatch, np.ndarray]] = deque()
    due, setter_marks, setter_idx = _NO_TIMER, None, 0
    for batch in filter(len, batches):
        chains = _TimerChains(batch, clock, hold, carried=due)
        if setter_marks is not None and chains.cancels_carried:
            setter_marks[setter_idx] = False
        if not chains.keeps_carried:
            due = chains.leaving
            setter_idx = chains.running_setter
            setter_marks = None if setter_idx is None else chains.marks
        buffered.append((batch, chains.marks))
        while buffered and buffered[0][1] is not setter_marks:
            yield _apply_timer_marks(*buffered.popleft(), clock, hold)
    yield from (
        _apply_timer_marks(batch, marks, clock, hold) for batch, marks in buffered
    )


class _TimerChains:
    """Find the rows of an Arrow batch that set a timer (setters), vectorized across its chunks.

    For each row, compute the next setter assuming that row sets a timer. Pointer doubling then
    marks the rows reachable from the first setter of each chunk.
    """

    def __init__(self, batch: pa.RecordBatch, clock: str, hold: int, carried: int):
        num_rows = len(batch)
        times = _to_int_array(batch, clock, 0)
        starts, stops, is_chunk_start = (
            _to_int_array(batch, name, 0) == 1 for name in _CONTROL_COLS[:3]
        )
        is_continuation, is_chunk_start[0] = not is_chunk_start[0], True
        chunk_starts = np.flatnonzero(is_chunk_start)
        chunk_ids = np.cumsum(is_chunk_start) - 1
        row_idx = np.arange(num_rows)
        inherited_due = _to_int_array(batch, "_inherited", _NO_TIMER)[chunk_starts]
        if is_continuation:
            inherited_due[0] = carried

        # Candidate timers: one per row, as if it set one, followed by each chunk's inherited timer.
        due = np.append(times + hold, inherited_due)
        timer_chunk_ids = np.append(chunk_ids, chunk_ids[chunk_starts])
        next_row = np.append(row_idx + 1, chunk_starts)
        chunk_end = np.append(chunk_starts[1:], num_rows)[timer_chunk_ids]
        sorted_times = np.sort(times)
        search_keys = np.maximum.accumulate(
            chunk_ids * (num_rows + 1) + np.searchsorted(sorted_times, times)
        )
        expiry_idx = np.searchsorted(
            search_keys,
            timer_chunk_ids * (num_rows + 1) + np.searchsorted(sorted_times, due),
        )
        expiry_idx = np.maximum(expiry_idx, next_row)
        stop_idx = _next_flagged_indices(stops)[next_row]
        is_cancelled = stop_idx < expiry_idx
        successor = _next_flagged_indices(starts)[np.minimum(expiry_idx, stop_idx + 1)]

        timer_ids = np.arange(len(due))
        jump = np.where(successor < chunk_end, successor, timer_ids)
        is_set = timer_ids >= num_rows
        while not is_set[jump[is_set]].all():
            is_set[jump[is_set]] = True
            jump = jump[jump]

        last_timer = np.append(
            timer_ids[-1], row_idx[is_set[:num_rows] & (chunk_ids == chunk_ids[-1])]
        )[-1]
        is_running = expiry_idx[last_timer] == num_rows and not is_cancelled[last_timer]
        self.marks = (is_set & ~is_cancelled)[:num_rows]
        self.leaving = due[last_timer] if is_running else _NO_TIMER
        self.running_setter = (
            last_timer if is_running and last_timer < num_rows else None
        )
        self.cancels_carried = is_continuation and is_cancelled[num_rows]
        self.keeps_carried = is_continuation and is_running and last_timer == num_rows


def _next_flagged_indices(flags: np.ndarray) -> np.ndarray:
    """Return the first flagged index at or after each position, or ``len(flags)`` if there is none.

    The result includes an entry for position ``len(flags)``.
    """
    flagged_idx = np.append(
        np.where(flags, np.arange(len(flags)), len(flags)), len(flags)
    )
    return np.minimum.accumulate(flagged_idx[::-1])[::-1]


def _apply_timer_marks(
    batch: pa.RecordBatch, marks: np.ndarray, clock: str, hold: int
) -> pa.RecordBatch:
    """Replace the control columns with ``_lasts``, unmarking timers that a later chunk cancels."""
    expires_by_stop = _to_int_array(batch, clock, 0) + hold <= _to_int_array(
        batch, "_later_stop", _NEVER
    )
    output_batch = batch.select(
        [name for name in batch.schema.names if name not in _CONTROL_COLS]
    )
    return output_batch.append_column("_lasts", pa.array(marks & expires_by_stop))


def _to_int_array(
    data: pa.RecordBatch | pa.Table, name: str, default: int
) -> np.ndarray:
    """Convert a column to an integer array, using ``default`` for nulls or a missing column."""
    if name not in data.schema.names:
        return np.full(data.num_rows, default)
    return data[name].cast(pa.int64()).fill_null(default).to_numpy()


def _compute_chunk_context(timeline: Timeline, clock: str, hold: int) -> DataFrame:
    """Compute each chunk's inherited timer and the time of the first ``stops`` row after it."""
    order = timeline.order

    def build_transition_table(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by(
            [(name, "ascending") for name in order], null_placement="at_start"
        )
        times = np.maximum.accumulate(_to_int_array(chunk, clock, 0))
        starts, stops = (
            _to_int_array(chunk, name, 0) == 1 for name in ("_starts", "_stops")
        )
        due_bounds, outgoing_due = _compute_chunk_transitions(
            times, starts, stops, hold
        )
        return pa.table(
            {
                FIRST_CHUNK_COL: chunk[FIRST_CHUNK_COL][:1],
                CHUNK_COL: chunk[CHUNK_COL][:1],
                "first_stop": [times[stops].min(initial=_NEVER)],
                "latest_due": [due_bounds],
                "leaving": [outgoing_due],
            }
        )

    base_schema = f"{FIRST_CHUNK_COL} int, {CHUNK_COL} int, first_stop bigint"
    required_cols = dict.fromkeys(
        [FIRST_CHUNK_COL, *timeline.grouping, *order, clock, "_starts", "_stops"]
    )
    reverse_window = Window.partitionBy(FIRST_CHUNK_COL).orderBy(desc(CHUNK_COL))
    later_stop = F.min("first_stop").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        timeline.hot_rows.select(*required_cols)
        .groupBy(*timeline.grouping)
        .applyInArrow(
            build_transition_table,
            f"{base_schema}, latest_due array<bigint>, leaving array<bigint>",
        )
        .repartition(FIRST_CHUNK_COL)
        .sortWithinPartitions(CHUNK_COL)
        .mapInArrow(_propagate_timers, f"{base_schema}, _inherited bigint")
        .select(CHUNK_COL, "_inherited", later_stop.alias("_later_stop"))
    )


def _compute_chunk_transitions(
    clock: np.ndarray, starts: np.ndarray, stops: np.ndarray, hold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a chunk's outgoing timer as a step function of its inherited timer.

    Returns ``(due_bounds, outgoing_due)``. The first bound at or after the inherited due time
    selects the outgoing due time. A timer due after all bounds passes through the chunk unchanged.
    """
    # Two sentinel indices past the last row mean "no next setter": either no row starts a timer
    # after the current one ends, or the current one is still running at the end of the chunk.
    num_rows = len(clock)
    idle_sentinel = num_rows
    running_sentinel = num_rows + 1
    next_start = np.append(_next_flagged_indices(starts), running_sentinel)
    next_stop = _next_flagged_indices(stops)

    def find_next_setter(first_row: np.ndarray | int, due: np.ndarray) -> np.ndarray:
        """Find the next setter after the timer running at ``first_row`` expires or is cancelled."""
        expiry_idx = np.searchsorted(clock, due)
        idle_idx = np.minimum(
            np.where(expiry_idx < num_rows, expiry_idx, running_sentinel),
            next_stop[first_row] + 1,
        )
        return next_start[idle_idx]

    # Treat every row as a setter and use pointer doubling to find the last setter in its chain.
    successor = find_next_setter(np.arange(1, num_rows + 1), clock + hold)
    last_setter = np.append(
        np.where(successor == running_sentinel, np.arange(num_rows), successor),
        idle_sentinel,
    )
    while not np.array_equal(last_setter, doubled := last_setter[last_setter]):
        last_setter = doubled
    outgoing_by_setter = np.append(clock + hold, _NO_TIMER)[last_setter]

    # An inherited timer was set before the chunk began, so it is due by ``clock[0] + hold``.
    due_bounds = np.unique(clock[: np.searchsorted(clock, clock[0] + hold) + 1])
    if stops.any():
        due_bounds = np.append(due_bounds, _NEVER)
    outgoing_due = outgoing_by_setter[find_next_setter(0, due_bounds)]
    is_step = np.append(outgoing_due[:-1] != outgoing_due[1:], True)
    return due_bounds[is_step], outgoing_due[is_step]


def _propagate_timers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve each chunk's inherited timer by applying its key's transition tables in order."""
    due = _NO_TIMER
    for batch in batches:
        inherited_due = []
        for first_chunk_id, chunk_id, _, due_bounds, outgoing_due in zip(
            *batch.columns, strict=True
        ):
            if chunk_id == first_chunk_id:
                due = _NO_TIMER
            inherited_due.append(due)
            step_idx = np.searchsorted(due_bounds.values.to_numpy(), due)
            if step_idx < len(outgoing_due):
                due = outgoing_due.values[step_idx].as_py()
        output_batch = batch.drop_columns(["latest_due", "leaving"])
        yield output_batch.append_column(
            "_inherited", pa.array(inherited_due, pa.int64())
        )
