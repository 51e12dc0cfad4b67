"""Test timers against a row-by-row reference implementation."""

import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from frostline.operators import timers
from frostline.operators.timeline import Timeline
from frostline.streaming.wall_clock import timer_commands
from tests.comparing import collect_sorted_rows


def simulate_timer(events, hold, due=None):
    """Replay (clock, starts, stops) events; return the fired due times and the pending one, if any."""
    fired = []
    for clock, starts, stops in events:
        if due is not None and due <= clock:
            fired.append(due)
            due = None
        if starts and due is None:
            due = clock + hold
        elif stops:
            due = None
    return fired, due


@settings(max_examples=500, deadline=None, database=None)
@given(
    steps=st.lists(
        st.tuples(st.integers(0, 4), st.booleans(), st.booleans()), min_size=1
    ),
    hold=st.integers(1, 12),
    set_before=st.none() | st.integers(0, 15),
)
def test_chunk_transitions_match_reference_for_any_incoming_timer(
    steps, hold, set_before
):
    time_deltas, starts, stops = map(np.array, zip(*steps, strict=True))
    clock = np.cumsum(time_deltas)
    incoming_due = None if set_before is None else clock[0] - set_before + hold
    _, expected = simulate_timer(
        zip(clock, starts, stops, strict=True), hold, incoming_due
    )

    latest_due, outgoing_due = timers._compute_chunk_transitions(
        clock, starts, stops, hold
    )
    index = np.searchsorted(
        latest_due, timers._NO_TIMER if incoming_due is None else incoming_due
    )
    actual = outgoing_due[index] if index < len(outgoing_due) else incoming_due
    assert (actual if actual > clock[-1] else None) == expected


@settings(max_examples=500, deadline=None, database=None)
@given(
    keys=st.lists(
        st.lists(st.tuples(st.integers(0, 4), st.booleans(), st.booleans()), min_size=1)
    ),
    hold=st.integers(1, 12),
    batch_rows=st.integers(1, 30),
)
def test_timer_chains_match_reference_for_any_batch_size(keys, hold, batch_rows):
    rows, expected = [], []
    for steps in keys:
        time_deltas, *flags = zip(*steps, strict=True)
        events = list(zip(accumulate(time_deltas), *flags, strict=True))
        fired, pending = simulate_timer(events, hold)
        expected += [due for due in [*fired, pending] if due is not None]
        columns = "clock", "_starts", "_stops", "_opens"
        rows += [
            dict(zip(columns, (*event, not n), strict=True))
            for n, event in enumerate(events)
        ]
    marked_batches = timers._mark_uncancelled_timers(
        pa.Table.from_pylist(rows).to_batches(batch_rows), "clock", hold
    )
    marked_rows = [row for batch in marked_batches for row in batch.to_pylist()]
    assert [row["clock"] + hold for row in marked_rows if row["_lasts"]] == expected


@pytest.mark.parametrize(("hold", "stop_share"), [(3, 0.3), (100, 0.005), (40, 0.0)])
def test_timers_match_reference_across_many_chunks(spark, either_way, hold, stop_share):
    rng = random.Random(hold)
    timestamps = accumulate(rng.choices([0, 0, 1, 2], k=1500))
    events = [(ts, rng.random() < 0.4, rng.random() < stop_share) for ts in timestamps]
    rows = [(n, rng.choice("aaaabbbcd"), *event) for n, event in enumerate(events)]
    expected = []
    for key in "abcd":
        fired, pending = simulate_timer(
            [row[2:] for row in rows if row[1] == key], hold
        )
        expected += [(key, due) for due in [*fired, pending] if due is not None]

    df = spark.createDataFrame(
        rows, "n int, key string, clock bigint, up boolean, down boolean"
    )
    timeline = Timeline.of(df, ["key"], ["clock", "n"])
    actual = timers.run_timers(
        timeline, "clock", hold, starts=col("up"), stops=col("down")
    )
    assert (
        collect_sorted_rows(actual.filter("due IS NOT NULL"), "key", "due") == expected
    )


def test_simultaneous_events_reduce_to_one_equivalent_timer_command(spark):
    flags = list(product([False, True], repeat=2))
    sequences = {
        str(n): sequence for n, sequence in enumerate(product(flags, repeat=4))
    }
    rows = [
        (key, n, *pair)
        for key, pairs in sequences.items()
        for n, pair in enumerate(pairs)
    ]
    df = spark.createDataFrame(
        rows, "sensor_id string, n int, up boolean, down boolean"
    )
    commands = timer_commands(
        Timeline.of(df, ["sensor_id"], ["n"]), col("up"), col("down")
    )

    expected = []
    for key, pairs in sequences.items():
        if any(starts or stops for starts, stops in pairs):
            events = [(0, *pair) for pair in pairs]
            due_if_idle = simulate_timer(events, 10)[1]
            due_if_pending = simulate_timer(events, 10, due=5)[1]
            expected.append(
                (key, due_if_pending != 5, bool(due_if_idle), bool(due_if_pending))
            )
    assert collect_sorted_rows(commands) == sorted(expected)
