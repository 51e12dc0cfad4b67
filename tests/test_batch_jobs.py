"""Tests for the outputs written by batch jobs. The malformed lines are synthetic."""

import math
import random
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from frostline.operators.parsing import READING_FIELDS, parse_or_fail
from frostline.plans.alerts import jump_limits
from frostline.plans.ingest import export, lines, topics
from frostline.plans.stores import audits, documents
from frostline.plans.transforms import routing
from frostline.plans.windows import history, lateness
from frostline.plans.words.counts import count_words
from frostline.sources.lines import read_lines
from frostline.sources.tables import READINGS, SENSOR_DOCUMENTS, TOPIC_RECORDS
from tests.comparing import collect_sorted_rows
from tests.tables import timestamp_at, write_table


def write_readings(directory, *readings) -> str:
    rows = [
        (n, timestamp_at(seconds), *fields)
        for n, (seconds, *fields) in enumerate(readings, start=1)
    ]
    return READINGS.path(write_table(directory, READINGS, rows))


def test_text_file_fans_out_into_seven_branches(spark, tmp_path):
    (tmp_path / "in.txt").write_text(
        "sensor_1, 199, 35.8\nsensor_6, 201, 15.4\nERR\n"
        "sensor_10, 205, 30\nsensor_1, 206, 35.1\nsensor_1, 207, 31.0\n"
    )
    result = routing.fan_out_lines(spark, f"text:{tmp_path}/in.txt", f"{tmp_path}/out")

    def collect_branch(name, *columns):
        return collect_sorted_rows(
            result.filter(col("branch") == name), "line_id", *columns
        )

    assert collect_branch("high") == [(1,), (5,), (6,)]
    assert collect_branch("low") == [(2,), (4,)]
    assert (
        collect_branch("all")
        == collect_branch("union")
        == [(1,), (2,), (4,), (5,), (6,)]
    )
    assert collect_branch("prefix") == [(1,), (4,), (5,), (6,)]
    statuses = collect_branch("status", "temperature", "status")
    assert statuses[:2] == [(1, 35.8, "warning"), (2, None, "health")]
    assert collect_branch("reduced", "ts", "temperature")[3:] == [
        (5, 200, 45.1),
        (6, 201, 41.0),
    ]
    assert collect_sorted_rows(
        lines.QUARANTINE.read(spark, f"{tmp_path}/out"), "line"
    ) == [("ERR",)]
    assert len(list((tmp_path / "out").iterdir())) == 8


def test_counts_words_in_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("hello world\nhello you\n")
    (tmp_path / "b.txt").write_text("see you")
    counts = dict(collect_sorted_rows(count_words(spark, f"text:{tmp_path}")))
    assert counts == {"hello": 2, "you": 2, "world": 1, "see": 1}


def test_failed_file_loads_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/good.txt").write_text("good, 1, 2\n")
    (tmp_path / "in/bad.txt").write_text("bad, 1, 2\n\nbad, 2, 3\n")
    report = lines.load_clean_files(spark, f"text:{tmp_path}/in", str(tmp_path))
    assert collect_sorted_rows(report, "status", "line_count", "loaded_rows") == [
        ("failed", 3, 0),
        ("loaded", 1, 1),
    ]
    assert collect_sorted_rows(
        lines.LOADED_READINGS.read(spark, str(tmp_path)), "sensor_id"
    ) == [("good",)]


def test_exported_readings_round_trip(spark, small_dir, tmp_path):
    export.export_readings(spark, READINGS.path(small_dir), str(tmp_path))
    parsed = parse_or_fail(read_lines(spark, f"text:{tmp_path}/lines")).select(
        *READING_FIELDS
    )
    rejected = export.REJECTED_EXPORT_READINGS.read(spark, str(tmp_path)).select(
        *READING_FIELDS
    )
    original = collect_sorted_rows(READINGS.load(spark, small_dir), *READING_FIELDS)
    assert repr(collect_sorted_rows(parsed.union(rejected))) == repr(original)


def test_export_overwrites_previous_output_and_preserves_byte_order_mark(
    spark, tmp_path
):
    for reading in [(0, "old", 1, 2.0), (10**6, "\ufeffnew", 1, math.nan)]:
        source = write_readings(tmp_path, reading)
        exported = export.export_readings(spark, source, f"{tmp_path}/out")
    assert collect_sorted_rows(exported) == [
        (timestamp_at(10**6).date(), "\ufeffnew, 1, NaN")
    ]


def test_backfill_overwrites_previous_output(spark, tmp_path):
    for sensor in ("old", "new"):
        source = write_readings(tmp_path, (0, sensor, 3, 1.0))
        windows = history.backfill_minima(spark, source, f"{tmp_path}/out")
    assert collect_sorted_rows(windows, "sensor_id", "window_start") == [
        ("new", -10),
        ("new", -5),
        ("new", 0),
    ]


def test_readings_are_partitioned_by_tag(spark, tmp_path):
    source = write_readings(
        tmp_path, (0, "sensor_17", 0, 31.0), (0, "sensor_2", 0, math.nan)
    )
    routing.route_by_tags(spark, source, str(tmp_path))
    for tag, reading_id in {"freezing": 1, "high": 1, "watched": 1, "low": 2}.items():
        tagged = spark.read.parquet(f"{tmp_path}/tagged/tag={tag}")
        assert collect_sorted_rows(tagged, "reading_id") == [(reading_id,)]


def test_corrections_are_merged_into_streamed_minima(spark, tmp_path):
    on_time_readings = [(0, "a", 1, 5.0), (1, "a", 30, 7.0)]
    source = write_readings(
        tmp_path, *on_time_readings, (2, "a", 2, 4.0), (3, "a", 12, 6.0)
    )
    lateness.correct_minima(spark, source, str(tmp_path))
    streamed = collect_sorted_rows(lateness.STREAMED_MINIMA.read(spark, str(tmp_path)))
    corrected = collect_sorted_rows(
        lateness.CORRECTED_MINIMA.read(spark, str(tmp_path))
    )
    assert streamed == [("a", 0, 5.0), ("a", 30, 7.0)]
    assert corrected == [("a", 0, 4.0), ("a", 10, 6.0), ("a", 30, 7.0)]


def test_stores_jump_limit_for_every_sensor(spark, tmp_path):
    steady_readings = [(n, "steady", 0, n % 2 / 2) for n in range(31)]
    source = write_readings(
        tmp_path, *steady_readings, (0, "lone", 0, 1.0), (10**6, "late", 0, 1.0)
    )
    jump_limits.learn_jump_limits(spark, source, str(tmp_path))
    limits = collect_sorted_rows(jump_limits.JUMP_LIMITS.read(spark, str(tmp_path)))
    assert limits == [
        ("late", 10.0, False),
        ("lone", 10.0, False),
        ("steady", 2.0, True),
    ]


def test_history_supports_point_in_time_queries(spark, tmp_path):
    source = write_readings(
        tmp_path, (0, "a", 0, 1.0), (10, "a", 0, 2.0), (10, "a", 0, 3.0)
    )
    versions = audits.build_history(spark, source, str(tmp_path))
    snapshots = [
        collect_sorted_rows(
            audits.get_versions_as_of(versions, timestamp_at(s)), "temperature"
        )
        for s in (-1, 9, 10)
    ]
    assert snapshots == [[], [(1.0,)], [(3.0,)]]


def test_offset_audit_finds_gaps_within_and_across_blocks(spark, tmp_path, either_way):
    rng = random.Random(3)
    steps = rng.choices([0, 1, 2, 63, 64, 65, 1000], [5, 70, 10, 3, 3, 3, 3], k=3000)
    offsets = list(accumulate(steps, initial=-70))
    data_dir = write_table(
        tmp_path,
        TOPIC_RECORDS,
        [(0, offset, timestamp_at(0), None) for offset in offsets],
    )
    gaps = [step - 1 for step in steps if step > 1]
    distinct_count = len(set(offsets))
    assert collect_sorted_rows(topics.topic_offset_audit(spark, data_dir)) == [
        (
            0,
            3001,
            distinct_count,
            3001 - distinct_count,
            -70,
            offsets[-1] + 1,
            len(gaps),
            sum(gaps),
            max(gaps),
        )
    ]


def test_compaction_accounts_for_every_document(spark, odd_dir, tmp_path):
    compacted = documents.compact_documents(
        spark, SENSOR_DOCUMENTS.path(odd_dir), str(tmp_path)
    )
    unreadable_count = documents.UNREADABLE_DOCUMENTS.read(spark, str(tmp_path)).count()
    total_copies = compacted.agg(F.sum("copies")).first()[0]
    assert (
        total_copies + unreadable_count == SENSOR_DOCUMENTS.load(spark, odd_dir).count()
    )
