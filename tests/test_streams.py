"""Test streaming job output and state after each input batch, with restarts between batches."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from frostline.operators.pieces import MIN_PIECE_ROWS_SETTING
from frostline.plans.alerts import faults, freezes, jumps, rises
from frostline.plans.ingest import resends, topics
from frostline.plans.stores import upserts
from frostline.plans.windows import counted, live
from frostline.plans.words import counts, trends
from frostline.session import overridden
from frostline.sources.tables import READING_LINES, TEMPERATURES
from frostline.streaming import intake
from frostline.streaming.wall_clock import get_timer_job
from frostline.streaming.windows import CLOSED_WINDOWS, finish_windows
from tests.comparing import collect_sorted_rows
from tests.tables import timestamp_at, write_table
from tests.waiting import count_input_rows, running, wait_until

WINDOW_COLUMNS = ("window_start", "sensor_id", "min_temperature")


def test_tumbling_window_closes_on_global_watermark_with_one_second_delay(readings_in):
    def run_batch(*readings):
        readings_in.land(*((0, *reading) for reading in readings))
        return collect_sorted_rows(
            readings_in.run(live.start_tumbling_minima).read(CLOSED_WINDOWS),
            *WINDOW_COLUMNS,
        )

    assert run_batch(("a", 199, 35.8), ("b", 200, 16.0)) == []
    assert run_batch(("b", 201, 15.4)) == [(190, "a", 35.8)]
    too_late = ("a", 199, 1.0)
    out_of_order = ("a", 201, 27.0)
    assert run_batch(("a", 209, 29.0), ("a", 210, 28.0), too_late, out_of_order) == [
        (190, "a", 35.8)
    ]
    assert run_batch(("a", 211, 26.0)) == [
        (190, "a", 35.8),
        (200, "a", 27.0),
        (200, "b", 15.4),
    ]


def test_sliding_windows_close_incrementally_and_flush_at_end_of_input(spark, lines_in):
    def run_batch(*lines):
        lines_in.land_lines(*lines)
        return collect_sorted_rows(
            lines_in.run(live.start_sliding_minima).read(CLOSED_WINDOWS),
            *WINDOW_COLUMNS,
        )

    # The last two lines are corrupted on purpose.
    first_output = run_batch(
        "a, 199, 35.8", "a, 200, 34", "a, 201,33", "a, 201000000000, 0", "a, ERR"
    )
    assert first_output == [(185, "a", 35.8)]
    assert run_batch("a, 204,30", "a, 205,29") == first_output
    assert run_batch("a, 206,28") == [*first_output, (190, "a", 30.0)]
    job = lines_in.job
    final_output = collect_sorted_rows(
        finish_windows(spark, job.output), *WINDOW_COLUMNS
    )
    assert final_output[2:] == [(195, "a", 28.0), (200, "a", 28.0), (205, "a", 28.0)]
    assert job.read(intake.PARSED_READINGS).count() == 7
    assert collect_sorted_rows(job.read(intake.REJECTED_READINGS), "reading_id") == [
        (4,)
    ]
    assert collect_sorted_rows(job.read(intake.REJECTED_LINES), "line") == [("a, ERR",)]


def test_out_of_order_file_updates_its_arrival_window(readings_in):
    readings_in.land((1, "a", 0, 5.0), (12, "a", 0, 6.0))
    readings_in.run(live.start_processing_time_minima)
    readings_in.land((2, "a", 0, 1.0))
    windows = readings_in.run(live.start_processing_time_minima).read(
        live.ARRIVAL_WINDOWS
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(windows, *WINDOW_COLUMNS, "reading_count")
    ] == [(1.0, 2), (6.0, 1)]


def test_late_reading_merges_two_sessions(readings_in):
    readings_in.land((0, "a", 0, 5.0), (0, "a", 120, 4.0), (0, "a", 181, 3.0))
    assert readings_in.run(live.start_sessions).read(live.SESSIONS).count() == 3
    readings_in.land((9000, "a", 60, 9.0))
    sessions = readings_in.run(live.start_sessions).read(live.SESSIONS)
    assert collect_sorted_rows(sessions) == [
        ("a", 0, 180, 3, 4.0),
        ("a", 181, 241, 1, 3.0),
    ]


def test_sliding_count_windows_fill_across_batches(readings_in):
    for temperatures in ([1.0], [5.0, 4.0], [6.0, 7.0, 8.0, 0.0]):
        readings_in.land(*((0, "a", 0, temperature) for temperature in temperatures))
        job = readings_in.run(counted.start_count_windows, size=3, slide=2)
    assert collect_sorted_rows(job.read(counted.COMPLETED_WINDOWS)) == [
        ("a", 1, 1, 2, 2, 1.0),
        ("a", 2, 2, 4, 3, 4.0),
        ("a", 3, 4, 6, 3, 6.0),
    ]


def test_rise_alert_fires_when_another_sensor_advances_the_clock(lines_in):
    def run_batch(line, seconds):
        lines_in.land_lines(line, seconds=seconds)
        return collect_sorted_rows(
            lines_in.run(rises.start_rise_alerts).read(rises.RISE_ALERTS)
        )

    assert run_batch("sensor_1, 0, 20", 0) == []
    assert run_batch("sensor_1, 0, 20", 9.999) == []
    assert run_batch("other, 0, -5", 10) == [
        ("sensor_1", timestamp_at(10), "sensor_sensor_1温度连续上升")
    ]


@pytest.mark.parametrize("piece_rows", [16, 20_000])
def test_wall_clock_timers_fire_unless_cancelled_by_temperature_drop(
    spark, tmp_path, piece_rows
):
    lines = [
        "up, 0, 1",
        "down, 0, 5",
        "again, 0, 5",
        "up, 0, 2",
        "again, 0, 4",
        "cold, 0, -1",
    ]
    lines += ["up, 0, 2", "down, 0, 4", "again, 0, 6"]
    rows = [(n, timestamp_at(n), "collector.txt", line) for n, line in enumerate(lines)]
    start_time = datetime.now(UTC).replace(tzinfo=None)
    data_dir = write_table(tmp_path, READING_LINES, rows)
    with overridden(spark, {MIN_PIECE_ROWS_SETTING: piece_rows}):
        result = rises.rise_alert_wall_clock(
            spark, data_dir, 2, batches=1, pause_seconds=0.1
        )
    alerts = collect_sorted_rows(result, "sensor_id", "alert_at")
    assert [sensor for sensor, _ in alerts] == ["again", "up"]
    end_time = datetime.now(UTC).replace(tzinfo=None)
    assert all(
        start_time + timedelta(seconds=2) <= alert_at <= end_time
        for _, alert_at in alerts
    )


def test_sustained_rise_alerts_again_after_timer_fires(spark, tmp_path):
    rows = [(n, timestamp_at(n), "collector.txt", f"up, 0, {n + 1}") for n in range(16)]
    data_dir = write_table(tmp_path, READING_LINES, rows)
    result = rises.rise_alert_wall_clock(spark, data_dir, 1, batches=2, pause_seconds=4)
    (first_alert_at,), (second_alert_at,) = collect_sorted_rows(
        result.filter("sensor_id = 'up'"), "alert_at"
    )
    assert second_alert_at - first_alert_at >= timedelta(seconds=1)


def test_pending_timer_survives_restart_and_can_be_cancelled_by_later_batch(
    spark, lines_in
):
    output = lines_in.job.output
    lines_in.land_lines("up, 0, 1", "down, 0, 5")
    lines_in.run(rises.start_rise_watch)
    with running(
        rises.start_rise_alarm(spark, output, hold_seconds=3600)
    ) as alarm_query:
        wait_until(lambda: count_input_rows(alarm_query) == 2)

    # A sensor can only register the short timer if its one-hour timer was cancelled.
    for batch in (["up, 0, 2", "down, 0, 4"], ["up, 0, 3", "down, 0, 6"]):
        lines_in.land_lines(*batch)
        lines_in.run(rises.start_rise_watch)
    job = get_timer_job(spark, output)
    with running(rises.start_rise_alarm(spark, output, hold_seconds=1)):
        wait_until(lambda: not job.read(rises.RISE_ALERTS).isEmpty())
    assert collect_sorted_rows(job.read(rises.RISE_ALERTS), "sensor_id") == [("down",)]


def test_wall_clock_run_terminates_on_empty_input(spark, empty_dir):
    assert (
        rises.rise_alert_wall_clock(spark, empty_dir, 1, pause_seconds=0.1).collect()
        == []
    )


def test_silence_alert_fires_once_without_waiting_for_sensor_to_resume(readings_in):
    def run_batch(seconds, sensor):
        readings_in.land((seconds, sensor, 0, 1.0))
        return collect_sorted_rows(
            readings_in.run(faults.start_silence_alerts).read(faults.SILENCE_ALERTS)
        )

    assert run_batch(0, "quiet") == []
    assert run_batch(300, "other") == [(1, "quiet", 1.0, timestamp_at(300))]
    assert run_batch(400, "quiet") == [(1, "quiet", 1.0, timestamp_at(300))]


def test_inactive_sensors_are_evicted_from_jump_state(readings_in):
    readings_in.land(
        (0, "asleep", 0, 1.0), (0.001, "dozing", 0, 1.0), (60, "awake", 0, 1.0)
    )
    job = readings_in.run(jumps.start_jump_alerts, forget_after=60)
    assert collect_sorted_rows(job.read(jumps.LAST_TEMPERATURES), "sensor_id") == [
        ("awake",),
        ("dozing",),
    ]


def test_warm_start_loads_initial_state_only_once(readings_in, tmp_path):
    initial_state_path = TEMPERATURES.path(
        write_table(tmp_path, TEMPERATURES, [("a", 0.0)])
    )
    for temperature in (50.0, 51.0):
        readings_in.land((0, "a", 0, temperature))
        job = readings_in.run(jumps.start_jump_alerts, initial=initial_state_path)
    assert collect_sorted_rows(job.read(jumps.JUMP_ALERTS)) == [
        (1, "a", 0.0, 50.0, True)
    ]


def test_jump_then_freeze_pattern_matches_across_batches(readings_in):
    readings_in.land(
        (0, "a", 0, 80.0), (1, "a", 0, 60.0), (2, "a", 0, 40.0), (62, "a", 0, 39.0)
    )
    readings_in.run(freezes.start_jump_then_freeze)
    readings_in.land((62, "a", 0, 31.0))
    matches = readings_in.run(freezes.start_jump_then_freeze).read(
        freezes.JUMP_FREEZE_MATCHES
    )
    assert collect_sorted_rows(matches) == [(3, "a", 40.0, 5, 31.0)]


def test_deduplicates_readings_resent_weeks_later_after_restart(readings_in):
    readings_in.land((0, "a", 5, -0.0), (0, "a", -1, math.nan))
    readings_in.run(resends.start_resend_filter)
    readings_in.land(
        (10**7, "a", 5, 0.0), (10**7, "a", -1, math.nan), (10**7, "a", 5, 0.1)
    )
    job = readings_in.run(resends.start_resend_filter)
    deduplicated = collect_sorted_rows(
        job.read(resends.DEDUPLICATED_READINGS), "reading_id", "temperature"
    )
    assert repr(deduplicated) == "[(1, -0.0), (2, nan), (5, 0.1)]"


def test_consumer_resumes_from_saved_offsets_instead_of_latest(topic_in):
    topic_in.land_rows((0, 10, timestamp_at(0), "old, 0, 1"))
    assert (
        topic_in.run(topics.start_topic_ingest).read(topics.CONSUMED_READINGS).isEmpty()
    )
    topic_in.land_rows(
        (0, 12, timestamp_at(1), "new, 0, 1"), (1, 3, timestamp_at(1), None)
    )
    topic_in.run(topics.start_topic_ingest)
    topic_in.land_rows(
        (0, 12, timestamp_at(1), "new, 0, 1"),
        (1, 3, timestamp_at(1), None),
        (1, 4, timestamp_at(2), "new, 0, 1"),
    )
    job = topic_in.run(topics.start_topic_ingest)
    offset_columns = ("partition_id", "record_offset")
    assert collect_sorted_rows(job.read(topics.CONSUMED_READINGS), *offset_columns) == [
        (0, 12),
        (1, 4),
    ]
    assert collect_sorted_rows(job.read(intake.REJECTED_RECORDS), *offset_columns) == [
        (1, 3)
    ]


def test_upsert_rejects_readings_that_violate_table_constraints(lines_in):
    lines_in.land_lines(
        "a, 0, 1", "a, 0, NaN", f"{'x' * 21}, 0, 1", f"{'🌡' * 20}, 0, 2"
    )
    job = lines_in.run(upserts.start_table_upsert)
    assert collect_sorted_rows(job.read(upserts.TABLE_STORE)) == [
        ("a", 1.0),
        ("🌡" * 20, 2.0),
    ]
    rejected = collect_sorted_rows(
        job.read(intake.REJECTED_READINGS), "reading_id", "reason"
    )
    assert rejected == [(2, "not_finite"), (3, "id_too_long")]


def test_word_counts_are_written_as_tuples_with_every_batch(text_in):
    for line in ("hello world", "hello"):
        text_in.land((0, line))
        job = text_in.run(counts.start_word_count)
    lines = collect_sorted_rows(job.read(counts.COUNT_UPDATE_LINES))
    assert lines == [("(hello,1)",), ("(hello,2)",), ("(world,1)",)]


def test_top_words_ranking_accumulates_counts_across_batches(text_in):
    for line in ("a a a b b", "b b"):
        text_in.land((0, line))
        job = text_in.run(trends.start_top_words, places=1)
    assert collect_sorted_rows(job.read(trends.TOP_WORDS)) == [
        (timestamp_at(0), 1, "b", 4)
    ]
