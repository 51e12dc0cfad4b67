"""Test the long-running jobs on six readings against hand-computed results.

Every stream is restarted halfway through its input. The malformed line is synthetic.
"""

from pathlib import Path

import pytest

from frostline.plans.alerts import freezes, jumps, rises
from frostline.plans.ingest import feeds, lines, topics
from frostline.plans.stores import documents, upserts
from frostline.plans.transforms import custom, routing, running
from frostline.plans.windows import history, live
from frostline.plans.words import counts
from frostline.sources import tables
from frostline.streaming import intake
from frostline.streaming.job import Job
from frostline.streaming.windows import finish_windows
from tests.comparing import collect_sorted_rows
from tests.tables import timestamp_at, write_table

READINGS = [
    ("sensor_1", 199, 35.8),
    ("sensor_6", 201, 15.4),
    ("sensor_7", 202, 6.7),
    ("sensor_10", 205, 38.1),
    ("sensor_1", 206, 35.1),
    ("sensor_1", 207, 31.0),
]
LINES = ["{}, {}, {}".format(*reading) for reading in READINGS]
MALFORMED_LINE = "sensor_1, soon, 1"
FIELDS = ("sensor_id", "ts", "temperature")
LATEST_TEMPERATURES = [
    ("sensor_1", 31.0),
    ("sensor_10", 38.1),
    ("sensor_6", 15.4),
    ("sensor_7", 6.7),
]


@pytest.fixture
def run(lines_in):
    """Return a helper that runs a job on the sample lines and checks its side outputs.

    Each reading's ``ts`` is used as its arrival time.
    """

    def run_job(start, emits_input=False, **options):
        rows = [
            (ts, "collector.txt", line) for (_, ts, _), line in zip(READINGS, LINES)
        ]
        for batch in (rows[:4], [*rows[4:], (207, "collector.txt", MALFORMED_LINE)]):
            lines_in.land(*batch)
            job = lines_in.run(start, **options)
        assert collect_sorted_rows(
            job.read(intake.REJECTED_LINES), "line", "reason"
        ) == [(MALFORMED_LINE, "bad_ts")]
        assert (
            collect_sorted_rows(job.read(intake.PARSED_READINGS), *FIELDS)
            == sorted(READINGS) * emits_input
        )
        return job

    return run_job


def test_word_counts_match_in_batch_and_streaming(spark, tmp_path):
    (tmp_path / "text").write_text("hello world\nhello you\n\n   \nsee  you \n")
    expected = [("", 2), ("hello", 2), ("see", 1), ("world", 1), ("you", 2)]
    assert (
        collect_sorted_rows(counts.count_words(spark, f"text:{tmp_path}/text"))
        == expected
    )
    job = Job(spark, str(tmp_path / "output"))
    counts.start_word_count(
        spark, f"text:{tmp_path}/text", job.output
    ).awaitTermination()
    assert collect_sorted_rows(job.read(counts.COUNT_UPDATES)) == expected


def test_fan_in_labels_rows_by_source(spark, tmp_path):
    write_table(tmp_path, tables.READINGS, [(1, timestamp_at(0), *READINGS[5])])
    write_table(tmp_path, tables.MIXED_ELEMENTS, [(1, "1"), (2, '"text"')])
    write_table(
        tmp_path,
        tables.READING_LINES,
        [(1, timestamp_at(0), "collector.txt", MALFORMED_LINE)],
    )
    write_table(tmp_path, tables.TOPIC_RECORDS, [(0, 5, timestamp_at(0), LINES[0])] * 2)
    assert collect_sorted_rows(feeds.source_fan_in(spark, str(tmp_path))) == [
        ("collection", "SensorReading(sensor_1,207,31.0)"),
        ("element", '"text"'),
        ("element", "1"),
        ("file", MALFORMED_LINE),
        ("topic", "sensor_1, 199, 35.8"),
    ]


def test_fan_out_branches_match_in_batch_and_streaming(spark, tmp_path, lines_in, run):
    job = run(routing.start_fan_out)
    batch_df = routing.fan_out_lines(
        spark, str(lines_in.source), str(tmp_path / "stored")
    )
    rows_with_ids = [
        (reading_id, *reading) for reading_id, reading in enumerate(READINGS, 1)
    ]
    expected = {
        "reduced": [
            *rows_with_ids[:4],
            (5, "sensor_1", 200, 45.1),
            (6, "sensor_1", 201, 41.0),
        ],
        "high": [rows_with_ids[0], *rows_with_ids[3:]],
        "low": rows_with_ids[1:3],
        "all": rows_with_ids,
        "union": rows_with_ids,
        "prefix": [rows_with_ids[0], *rows_with_ids[3:]],
        "status": [
            (1, "sensor_1", 35.8, "warning"),
            (2, "sensor_6", None, "health"),
            (3, "sensor_7", None, "health"),
            (4, "sensor_10", 38.1, "warning"),
            (5, "sensor_1", 35.1, "warning"),
            (6, "sensor_1", 31.0, "warning"),
        ],
    }
    for branch, log in routing.BRANCH_LOGS.items():
        assert collect_sorted_rows(job.read(log)) == expected[branch]
        assert (
            collect_sorted_rows(
                batch_df.filter(batch_df.branch == branch), *log.columns
            )
            == expected[branch]
        )


@pytest.mark.parametrize("cut", [2, 3])
def test_rolling_reduce_ts_wraps_on_overflow_within_and_across_batches(lines_in, cut):
    input_lines = [f"a, {ts}, 1" for ts in (2**63 - 1, 5, 7)]
    for batch in filter(None, (input_lines[:cut], input_lines[cut:])):
        lines_in.land_lines(*batch)
        job = lines_in.run(running.start_rolling_reduce)
    actual = collect_sorted_rows(job.read(running.REDUCED_READINGS), "reading_id", "ts")
    assert actual == [(1, 2**63 - 1), (2, -(2**63)), (3, 1 - 2**63)]


def test_sliding_window_min_temperature(spark, run):
    minima_df = finish_windows(
        spark, run(live.start_sliding_minima, emits_input=True).output
    )
    assert collect_sorted_rows(
        minima_df, "sensor_id", "window_start", "min_temperature"
    ) == [
        *(("sensor_1", start, 35.8) for start in (185, 190)),
        *(("sensor_1", start, 31.0) for start in (195, 200, 205)),
        *(("sensor_10", start, 38.1) for start in (195, 200, 205)),
        *(("sensor_6", start, 15.4) for start in (190, 195, 200)),
        *(("sensor_7", start, 6.7) for start in (190, 195, 200)),
    ]


def test_rise_alerts(spark, run):
    alerts_df = rises.finish_rise_alerts(
        spark, run(rises.start_rise_alerts, emits_input=True).output
    )
    expected = [
        (timestamp_at(211), "sensor_6"),
        (timestamp_at(212), "sensor_7"),
        (timestamp_at(215), "sensor_10"),
    ]
    assert collect_sorted_rows(alerts_df, "alert_at", "sensor_id") == expected


def test_freeze_side_output(run):
    job = run(freezes.start_freeze_side_output)
    assert collect_sorted_rows(job.read(freezes.MAIN_OUTPUT), "temperature") == [
        (35.1,),
        (35.8,),
        (38.1,),
    ]
    assert collect_sorted_rows(job.read(freezes.FREEZING_ALERTS)) == [
        (2, "freezing alert for sensor_6"),
        (3, "freezing alert for sensor_7"),
        (6, "freezing alert for sensor_1"),
    ]


def test_jump_alerts(run):
    alerts_df = run(jumps.start_line_jump_alerts, emits_input=True, limit=0.5).read(
        jumps.JUMP_ALERTS
    )
    expected = [(5, "sensor_1", 35.8, 35.1, False), (6, "sensor_1", 35.1, 31.0, False)]
    assert collect_sorted_rows(alerts_df) == expected


def test_topic_relay_and_consumer_process_each_record_once(spark, tmp_path, topic_in):
    consumer = Job(spark, str(tmp_path / "consumer"))
    relay_dir = topics.RELAYED_MESSAGES.folder(topic_in.job.output)
    records = [
        (0, n, timestamp_at(0), text)
        for n, text in enumerate([MALFORMED_LINE, *LINES[3:], "(x), 1, 2e23"])
    ]
    for batch in (records[:3], records[2:]):
        topic_in.land_rows(*batch)
        relay = topic_in.run(topics.start_topic_relay)
        topics.start_relay_consumer(
            spark, relay_dir, consumer.output
        ).awaitTermination()
    assert collect_sorted_rows(relay.read(topics.RELAYED_MESSAGES)) == [
        (0, 1, "SensorReading(sensor_10,205,38.1)"),
        (0, 2, "SensorReading(sensor_1,206,35.1)"),
        (0, 3, "SensorReading(sensor_1,207,31.0)"),
        (0, 4, "SensorReading((x),1,2.0E23)"),
    ]
    assert collect_sorted_rows(relay.read(intake.REJECTED_RECORDS)) == [
        (*records[0], "bad_ts")
    ]
    expected_totals = [
        ("(x)", 1, 1, 2e23),
        ("sensor_1", 2, 207, 31.0),
        ("sensor_10", 1, 205, 38.1),
    ]
    assert collect_sorted_rows(consumer.read(topics.SENSOR_TOTALS)) == expected_totals


def test_hash_upsert_merges_latest_values_into_initial_entries(tmp_path, run):
    write_table(
        tmp_path, tables.SENSOR_TEMPERATURE, [("old", "n/a"), ("sensor_1", "1")]
    )
    initial_path = tables.SENSOR_TEMPERATURE.path(tmp_path)
    entries_df = run(
        upserts.start_hash_upsert, emits_input=True, initial=initial_path
    ).read(upserts.HASH_STORE)
    assert collect_sorted_rows(entries_df) == [
        ("old", "n/a"),
        *((key, str(value)) for key, value in LATEST_TEMPERATURES),
    ]


def test_table_upsert_updates_all_matching_rows_and_inserts_new_keys(tmp_path, run):
    write_table(
        tmp_path,
        tables.TEMPERATURES,
        [("old", 1.0), ("sensor_1", 2.0), ("sensor_1", 3.0)],
    )
    job = run(upserts.start_table_upsert, initial=tables.TEMPERATURES.path(tmp_path))
    assert collect_sorted_rows(job.read(upserts.TABLE_STORE)) == [
        ("old", 1.0),
        ("sensor_1", 31.0),
        *LATEST_TEMPERATURES,
    ]


def test_document_index_stores_readings_as_json(lines_in, run):
    run(documents.start_document_append)
    lines_in.land_lines('"温\\, 0, 1e7')
    index_dir = Path(
        documents.DOCUMENT_INDEX.folder(
            lines_in.run(documents.start_document_append).output
        )
    )
    json_text = "".join(file.read_text("utf-8") for file in index_dir.rglob("*.json"))
    assert sorted(json_text.splitlines()) == [
        '{"sensor_id":"\\"温\\\\","temperature":"1.0E7","ts":"0"}',
        '{"sensor_id":"sensor_1","temperature":"31.0","ts":"207"}',
        '{"sensor_id":"sensor_1","temperature":"35.1","ts":"206"}',
        '{"sensor_id":"sensor_1","temperature":"35.8","ts":"199"}',
        '{"sensor_id":"sensor_10","temperature":"38.1","ts":"205"}',
        '{"sensor_id":"sensor_6","temperature":"15.4","ts":"201"}',
        '{"sensor_id":"sensor_7","temperature":"6.7","ts":"202"}',
    ]


def test_cleared_drift_state_is_not_restored_on_restart(readings_in):
    for temperatures in ([20.0, 30.0], [30.5, float("nan")], [31.0]):
        readings_in.land(*((0, "a", 0, temperature) for temperature in temperatures))
        job = readings_in.run(custom.start_fold, fold=custom.DRIFT_EVENTS)
    assert collect_sorted_rows(
        job.read(custom.get_fold_output_log(custom.DRIFT_EVENTS)).drop("sensor_id")
    ) == [
        (1, "open", 20.0, 1),
        (3, "close", 20.0, 2),
        (3, "open", 30.5, 1),
        (4, "close", 30.5, 1),
        (5, "open", 31.0, 1),
    ]


def test_output_tables_are_partitioned_by_arrival_day_or_window_size(
    spark, tmp_path, run
):
    def list_partitions(output_dir, pattern):
        return {path.name for path in Path(output_dir).rglob(pattern)}

    assert list_partitions(run(lines.start_ingest).output, "arrival_day=*") == {
        "arrival_day=2025-03-11"
    }
    source = write_table(
        tmp_path / "readings", tables.READINGS, [(1, timestamp_at(0), *READINGS[0])]
    )
    history.build_rollups(spark, source, str(tmp_path / "rollups"))
    expected_partitions = {f"size_seconds={size}" for size in (60, 3600, 86400)}
    assert (
        list_partitions(tmp_path / "rollups", "size_seconds=*") == expected_partitions
    )
