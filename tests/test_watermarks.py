"""Test watermarks and late-data detection against a reference computed in arrival order."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from frostline.operators import watermarks
from frostline.operators.windows import Windows
from frostline.session import overridden
from frostline.sources.tables import READINGS
from tests.comparing import collect_sorted_rows
from tests.tables import timestamp_at, write_table


@pytest.fixture(scope="module")
def clocks() -> list[int]:
    """Return mostly increasing event times in arrival order, with gaps, late events and clock skew."""
    rng = random.Random(5)
    base_times = accumulate(
        rng.choices([0, 1, 2, 40], [10, 10, 5, 1], k=500), initial=100
    )
    return [
        ts + rng.choices([0, -1, -3, -20, -90, 9], [20, 3, 3, 2, 1, 1])[0]
        for ts in base_times
    ]


@pytest.fixture
def readings(spark, tmp_path, clocks):
    rows = [
        (n, timestamp_at(n // 4), f"s{n % 3}", ts, 0.0) for n, ts in enumerate(clocks)
    ]
    return READINGS.load(spark, write_table(tmp_path, READINGS, reversed(rows)))


def test_watermark_is_max_preceding_event_time_minus_delay(
    readings, clocks, either_way
):
    expected = [None, *(max_ts - 2 for max_ts in accumulate(clocks[:-1], max))]
    watermarked_df = watermarks.with_watermark(readings, delay=2)
    assert collect_sorted_rows(watermarked_df, "reading_id", "watermark") == list(
        enumerate(expected)
    )


def test_watermark_is_set_only_on_readings_that_may_match_predicate(readings, clocks):
    watermarked_df = watermarks.with_watermark(
        readings, 0, matters=col("ts") + 5 < col("watermark")
    )
    watermark_by_id = dict(
        collect_sorted_rows(
            watermarked_df.dropna(subset="watermark"), "reading_id", "watermark"
        )
    )
    late_ids = {n for n in range(1, len(clocks)) if clocks[n] + 5 < max(clocks[:n])}
    assert watermark_by_id == {
        n: max(clocks[:n]) for n in watermark_by_id.keys() | late_ids
    }
    assert (
        len(watermark_by_id) < len(clocks) / 2 < watermarked_df.count() == len(clocks)
    )


@pytest.mark.parametrize(
    ("windows", "delay"),
    [(Windows(15, 5), 1), (Windows(10, 10), 0), (Windows(7, 3, -8), 60)],
)
def test_reading_is_late_for_windows_closed_before_arrival(
    readings, clocks, either_way, windows, delay
):
    expected = [
        (n, start, n > 0 and start + windows.size <= max(clocks[:n]) - delay)
        for n, ts in enumerate(clocks)
        for start in range(ts - windows.size + 1, ts + 1)
        if (start - windows.offset) % windows.slide == 0
    ]
    windowed_df = watermarks.assign_with_lateness(readings, windows, delay)
    assert (
        collect_sorted_rows(windowed_df, "reading_id", "window_start", "is_late")
        == expected
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_window_close_events_are_broadcast_only_within_limit(
    spark, readings, monkeypatch, capsys, limit, join
):
    expected = collect_sorted_rows(
        watermarks.assign_with_lateness(readings, Windows(15, 5))
    )
    monkeypatch.setattr(watermarks, "MAX_BROADCAST_WINDOWS", limit)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        windowed_df = watermarks.assign_with_lateness(readings, Windows(15, 5))
        windowed_df.explain()
        assert collect_sorted_rows(windowed_df) == expected
    assert join in capsys.readouterr().out
