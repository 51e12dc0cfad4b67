"""Test that files arriving days late and out of order cause no data loss or stale overwrites."""

import pytest

from frostline.functions.clocks import DAY
from frostline.plans.ingest import feeds, topics
from frostline.plans.statistics import sketches
from frostline.plans.stores import upserts
from frostline.plans.words import trends
from frostline.sources.tables import MIXED_ELEMENTS, READING_LINES, READINGS
from tests.comparing import collect_sorted_rows
from tests.tables import timestamp_at


def test_late_data_updates_hourly_top_words(text_in):
    for day, line in ((9, "new"), (0, "a b b"), (5, "between"), (0, "a a")):
        text_in.land((day * DAY, line))
        job = text_in.run(trends.start_top_words, places=1)
    expected = [
        (timestamp_at(0), 1, "a", 3),
        (timestamp_at(5 * DAY), 1, "between", 1),
        (timestamp_at(9 * DAY), 1, "new", 1),
    ]
    assert collect_sorted_rows(job.read(trends.TOP_WORDS)) == expected


def test_late_data_updates_hourly_active_sensors(readings_in):
    for day, sensor_id in ((0, "a"), (9, "a"), (0, "a"), (0, "b")):
        readings_in.land((day * DAY, sensor_id, 0, 1.0))
        job = readings_in.run(sketches.start_active_sensors)
    hourly_df = job.read(sketches.ACTIVE_SENSORS).drop("sketch")
    assert collect_sorted_rows(hourly_df) == [
        (timestamp_at(0), 3, 2),
        (timestamp_at(9 * DAY), 1, 1),
    ]


@pytest.mark.parametrize(
    ("start", "other_feeds", "dataset"),
    [
        (topics.start_topic_relay, [], topics.RELAYED_MESSAGES),
        (topics.start_topic_ingest, [], topics.CONSUMED_READINGS),
        (feeds.start_feed_union, [READINGS, READING_LINES], feeds.MERGED_READINGS),
        (
            feeds.start_source_fan_in,
            [READINGS, MIXED_ELEMENTS, READING_LINES],
            feeds.LABELLED_ELEMENTS,
        ),
    ],
)
def test_out_of_order_offsets_are_consumed_exactly_once(
    spark, empty_dir, topic_in, start, other_feeds, dataset
):
    sources = [*(feed.path(empty_dir) for feed in other_feeds), str(topic_in.source)]
    topic_in.source.mkdir()
    counts = []
    for offsets in ([], [127, 12], [11, 12, 63], [127, 11, -1]):
        if offsets:
            topic_in.land_rows(
                *((0, n, timestamp_at(n * DAY), f"a, {n}, 1") for n in offsets)
            )
        start(spark, *sources, topic_in.job.output).awaitTermination()
        counts.append(topic_in.job.read(dataset).count())
    assert counts == [0, 2, 4, 5] and topic_in.job.read(dataset).distinct().count() == 5


@pytest.mark.parametrize(
    ("start", "store", "expected"),
    [
        (upserts.start_hash_upsert, upserts.HASH_STORE, [("a", "50.0"), ("b", "1.0")]),
        (upserts.start_table_upsert, upserts.TABLE_STORE, [("a", 50.0), ("b", 1.0)]),
    ],
)
def test_late_upsert_does_not_overwrite_newer_value(lines_in, start, store, expected):
    lines_in.land_lines("a, 0, 50", seconds=100)
    lines_in.run(start)
    lines_in.land_lines("a, 0, 10", "b, 0, 1", seconds=0)
    assert collect_sorted_rows(lines_in.run(start).read(store)) == expected


def test_late_reading_is_archived_without_replacing_latest(readings_in):
    for seconds, temperature in ((100, 50.0), (0, 10.0)):
        readings_in.land((seconds, "a", 0, temperature))
        job = readings_in.run(upserts.start_multi_sink_fan_out)
    assert collect_sorted_rows(job.read(upserts.LATEST_READINGS), "temperature") == [
        (50.0,)
    ]
    assert (
        job.read(upserts.ARCHIVE).count(),
        job.read(upserts.FREEZE_LOG).count(),
    ) == (2, 1)
