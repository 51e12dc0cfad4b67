"""Test that micro-batches write state incrementally instead of rewriting it in full."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from frostline.functions.clocks import DAY, HOUR
from frostline.operators.ranges import MAX_RANGES, find_covering_ranges
from frostline.plans.alerts import freezes, jumps, rises
from frostline.plans.ingest import resends
from frostline.plans.stores import upserts
from frostline.plans.windows import live
from frostline.plans.words import counts
from frostline.sinks.datasets import TOMBSTONE_COL, KeyedStore
from frostline.sources.tables import READING_LINES, READINGS, TEXT_LINES
from tests.comparing import collect_sorted_rows
from tests.tables import LandingZone, timestamp_at

ROW_FACTORIES = {
    READINGS: lambda key: (0, key, 0, 1.0),
    READING_LINES: lambda key: (0, "collector.txt", f"{key}, 0, 1"),
    TEXT_LINES: lambda key: (0, key),
}


def count_rows_on_disk(directory) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    ("start", "table", "store"),
    [
        (live.start_sessions, READINGS, live.SESSIONS),
        (counts.start_running_word_count, TEXT_LINES, counts.LAST_COUNTS),
        (upserts.start_hash_upsert, READING_LINES, upserts.HASH_STORE),
        (upserts.start_table_upsert, READING_LINES, upserts.TABLE_STORE),
        (jumps.start_line_jump_alerts, READING_LINES, jumps.LAST_TEMPERATURES),
        (freezes.start_freeze_episodes, READINGS, freezes.OPEN_EPISODES),
        (freezes.start_jump_then_freeze, READINGS, freezes.PENDING_JUMPS),
    ],
)
def test_single_row_batch_does_not_rewrite_full_state(
    spark, tmp_path, start, table, store
):
    landing_zone = LandingZone(spark, tmp_path, table)
    make_row = ROW_FACTORIES[table]
    landing_zone.land(*(make_row(f"key_{n}") for n in range(2000)))
    count_before = count_rows_on_disk(landing_zone.run(start).output)
    landing_zone.land(make_row("key_7"))
    job = landing_zone.run(start)
    assert 0 < count_rows_on_disk(job.output) - count_before <= 3
    assert job.read(store).count() == 2000


def test_timers_fire_for_sensors_absent_from_batch_without_rewriting_idle_state(
    lines_in,
):
    lines_in.land_lines(*(f"idle_{n}, 0, -1" for n in range(2000)), "rising, 0, 5")
    job = lines_in.run(rises.start_rise_alerts)
    count_before = count_rows_on_disk(rises.RISE_STATE.folder(job.output))
    for seconds, expected_alerts in [
        (9, []),
        (10, [("rising", timestamp_at(10))]),
        (30, [("rising", timestamp_at(10))]),
    ]:
        lines_in.land_lines("idle_7, 0, -1", seconds=seconds)
        lines_in.run(rises.start_rise_alerts)
        assert (
            collect_sorted_rows(job.read(rises.RISE_ALERTS), "sensor_id", "alert_at")
            == expected_alerts
        )
    assert (
        count_rows_on_disk(rises.RISE_STATE.folder(job.output)) - count_before
        == 2 + 2 + 1
    )
    assert job.read(rises.RISE_STATE).count() == 2001


def test_late_file_does_not_move_arrival_watermark_backwards(lines_in):
    lines_in.land_lines("a, 0, -5", seconds=100)
    lines_in.run(rises.start_rise_alerts)
    lines_in.land_lines("a, 0, -4", seconds=20)
    job = lines_in.run(rises.start_rise_alerts)
    assert collect_sorted_rows(
        job.read(rises.RISE_ALERTS), "sensor_id", "alert_at"
    ) == [("a", timestamp_at(30))]


def test_ended_episode_is_removed_or_replaced_in_open_episodes(readings_in):
    readings_in.land((0, "thaws", 0, 1.0), (0, "again", 0, 2.0), (0, "silent", 0, 3.0))
    readings_in.run(freezes.start_freeze_episodes)
    readings_in.land((1, "thaws", 0, 40.0), (1, "again", 0, 40.0), (2, "again", 0, 5.0))
    job = readings_in.run(freezes.start_freeze_episodes)
    columns = "sensor_id", "min_temperature"
    assert collect_sorted_rows(job.read(freezes.OPEN_EPISODES), *columns) == [
        ("again", 5.0),
        ("silent", 3.0),
    ]
    assert collect_sorted_rows(job.read(freezes.ENDED_EPISODES), *columns) == [
        ("again", 2.0),
        ("thaws", 1.0),
    ]


def test_keyed_store_matches_dict_without_rewriting_base_data(spark, tmp_path):
    store = KeyedStore("store", "key int, value int", keys=("key",))
    output_dir = str(tmp_path)
    rng, expected = random.Random(1), {}
    for batch_id in range(14):
        keys = rng.sample(range(8), 3) if batch_id else range(20_000)
        changes = {key: [batch_id] * rng.randrange(3) for key in keys}
        expected |= changes
        rows = [
            (key, value, value is None)
            for key in keys
            for value in changes[key] or [None]
        ]
        changes_df = spark.createDataFrame(
            rows, f"{store.schema}, {TOMBSTONE_COL} boolean"
        ).coalesce(1)
        store.revise(changes_df, output_dir, output_dir, batch_id)
        result_df = store.read(spark, output_dir, batch_id, spark.range(9).toDF("key"))
        assert collect_sorted_rows(result_df) == [
            (key, value) for key in range(9) for value in expected[key]
        ]
        *delta_dirs, base_dir = store.folders_in_use(spark, output_dir, batch_id)
        # Up to four single-batch deltas await compaction; larger compacted directories
        # are merged only with others of similar size.
        assert len(delta_dirs) <= 4 + 2 and base_dir.endswith("_0_0")
    assert store.read(spark, output_dir, 13).count() == sum(map(len, expected.values()))


def test_sorted_store_lookup_pushes_down_time_range_filters(spark, tmp_path, capsys):
    store = KeyedStore("store", "t bigint", keys=("t",), sorted_by="t")
    output_dir = str(tmp_path)
    store.revise(spark.range(50_000, 0, -1, 1).toDF("t"), output_dir, output_dir, 0)
    assert pq.read_table(tmp_path)["t"].to_pylist() == list(range(1, 50_001))
    result_df = store.read(
        spark, output_dir, 0, spark.range(3, 50_000, 40_000).toDF("t")
    )
    result_df.explain("formatted")
    assert (
        "And(LessThanOrEqual(t,3),GreaterThanOrEqual(t,3))" in capsys.readouterr().out
    )
    assert collect_sorted_rows(result_df) == [(3,), (40_003,)]


@pytest.mark.parametrize("count", [0, 1, 40, 5000])
def test_bounded_number_of_ranges_covers_all_values(spark, count):
    rng = random.Random(count)
    values = [rng.randrange(-(2**63), 2**63) for _ in range(count)]
    ranges = find_covering_ranges(
        spark.createDataFrame(zip([*values, None]), "n bigint"), "n"
    )
    assert len(ranges) <= min(count, MAX_RANGES)
    assert all(any(low <= value <= high for low, high in ranges) for value in values)


def test_outlier_timestamp_does_not_rewrite_intervening_sessions(readings_in):
    readings_in.land(*((0, "a", day * DAY, 1.0) for day in range(1, 200)))
    count_before = count_rows_on_disk(readings_in.run(live.start_sessions).output)
    readings_in.land((1, "a", 3, 1.0), (1, "a", 199 * DAY - 60, 1.0))
    job = readings_in.run(live.start_sessions)
    assert count_rows_on_disk(job.output) - count_before == 3
    assert job.read(live.SESSIONS).count() == 200


def test_resend_filter_prunes_hourly_partitions(spark, readings_in):
    for sensor_id in "ab":
        readings_in.land(*((0, sensor_id, hour * HOUR, 1.0) for hour in range(3)))
        output_dir = readings_in.run(resends.start_resend_filter).output
    pruned_df = resends.DEDUPLICATED_READINGS.read_slots(
        output_dir, spark.range(HOUR, HOUR + 1).toDF("slot")
    )
    assert [Path(file).parents[1].name for file in pruned_df.inputFiles()] == [
        "slot=3600"
    ] * 2
    assert collect_sorted_rows(pruned_df, "sensor_id", "ts") == [
        ("a", HOUR),
        ("b", HOUR),
    ]
