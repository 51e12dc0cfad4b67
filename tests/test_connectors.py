"""Source and sink tests that need no external server. All addresses are placeholders."""

import os
from collections import Counter
from datetime import UTC

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col

from frostline.functions.elements import parse_json_element
from frostline.functions.readings import record_text
from frostline.operators.parsing import parse_lines
from frostline.plans.alerts.jumps import start_line_jump_alerts
from frostline.plans.catalog import discover_entry_points
from frostline.plans.ingest.export import export_readings
from frostline.plans.ingest.lines import socket_line_intake, start_line_intake
from frostline.plans.stores.upserts import start_table_upsert
from frostline.plans.windows.live import finish_printed_minima, start_printed_minima
from frostline.plans.words.counts import LINE_COUNT_UPDATES, start_socket_word_count
from frostline.session import overridden
from frostline.sinks import console
from frostline.sinks.jdbc import JdbcUpsertSink, execute
from frostline.sinks.topics import KafkaSink, to_kafka
from frostline.sources import lines, literals, topics
from frostline.sources.tables import (
    MIXED_ELEMENTS,
    READING_LINES,
    READINGS,
    TOPIC_RECORDS,
)
from frostline.streaming.intake import LANDED_LINES
from frostline.streaming.job import Job
from tests.comparing import collect_sorted_rows
from tests.tables import timestamp_at
from tests.waiting import count_input_rows, running


@pytest.fixture
def database(spark, request) -> str:
    """Return the URL of a seeded in-memory Derby database in Spark's JVM (no port is opened)."""
    url = f"jdbc:derby:memory:{request.node.name};create=true"
    execute(
        spark,
        url,
        "CREATE TABLE temperatures (sensor VARCHAR(20) NOT NULL, temp DOUBLE NOT NULL)",
        "INSERT INTO temperatures VALUES ('twice', 1), ('twice', 2), ('idle', 3)",
    )
    return url


def test_line_ids_are_sequential_across_file_splits_and_restarts(spark, lines_in):
    lines_in.source.mkdir()
    job = lines_in.job
    texts = [f"line {n}" for n in range(300)]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        for filenames, first_line in (["zy", 0], ["x", 200]):
            for start, filename in zip(
                range(first_line, 300, 100), filenames, strict=False
            ):
                (lines_in.source / filename).write_text(
                    "\n".join(texts[start : start + 100])
                )
                mtime = timestamp_at(start).replace(tzinfo=UTC).timestamp()
                os.utime(lines_in.source / filename, (mtime, mtime))
            start_line_intake(
                spark, f"text:{lines_in.source}", job.output
            ).awaitTermination()
    expected = [
        (n + 1, timestamp_at(n // 100 * 100), text) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(job.read(LANDED_LINES), "line_id", "received_at", "line")
        == expected
    )


def test_socket_uri_creates_raw_line_stream(spark):
    stream = lines.stream_lines(spark, "socket://collector.invalid:7777")
    assert stream.isStreaming and lines.is_raw(stream)
    assert (
        lines.build_socket_options("socket://collector.invalid:7777")["port"] == "7777"
    )
    with pytest.raises(ValueError, match="host:port"):
        lines.build_socket_options("socket://collector.invalid")


def test_socket_lines_with_equal_timestamps_preserve_order(spark):
    rows = [(text, timestamp_at(0).replace(tzinfo=UTC)) for text in "cab"]
    socket_df = spark.createDataFrame(rows, "value string, timestamp timestamp")
    numbered = lines.number_lines(
        lines.from_socket(socket_df, "socket://collector.invalid:7777")
    )
    expected = [
        (1, timestamp_at(0), "c"),
        (2, timestamp_at(0), "a"),
        (3, timestamp_at(0), "b"),
    ]
    assert collect_sorted_rows(numbered, "line_id", "received_at", "line") == expected


def test_kafka_uris_are_parsed_into_connector_options():
    servers = {"kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092"}
    uri = "kafka://a.invalid:9092,b.invalid:9092/sensor"
    assert topics.build_consumer_options(
        f"{uri}?group.id=alerts&minPartitions=9"
    ) == servers | {
        "minPartitions": "9",
        "kafka.group.id": "alerts",
        "subscribe": "sensor",
        "startingOffsets": "latest",
    }
    earliest_options = topics.build_consumer_options(
        f"{uri}?auto.offset.reset=earliest"
    )
    assert earliest_options == servers | {
        "subscribe": "sensor",
        "startingOffsets": "earliest",
    }
    assert KafkaSink(uri).options == servers | {"topic": "sensor"}
    with pytest.raises(ValueError, match="topic"):
        topics.build_consumer_options("kafka://a.invalid:9092")


def test_kafka_records_are_decoded_and_messages_encoded(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = spark.createDataFrame(
        [(2, 7, timestamp_at(0).replace(tzinfo=UTC), "温,1,2".encode())], schema
    )
    records = topics.from_kafka(kafka_df)
    assert collect_sorted_rows(records) == [(2, 7, timestamp_at(0), "温,1,2")]
    assert collect_sorted_rows(
        to_kafka(records.withColumnRenamed("payload", "message"))
    ) == [("2:7", "温,1,2")]


def test_jdbc_upsert_updates_and_inserts_rows(spark, lines_in, database):
    for batch in (["twice, 0, 5", "o'new, 0, 6"], ["o'new, 9, 7", "o'new, 0, 8"]):
        lines_in.land_lines(*batch)
        lines_in.run(start_table_upsert, jdbc_url=database)
    expected = [("idle", 3.0), ("o'new", 8.0), ("twice", 5.0), ("twice", 5.0)]
    assert collect_sorted_rows(spark.read.jdbc(database, "temperatures")) == expected


def test_failed_upsert_leaves_target_unchanged_and_drops_staging_table(spark, database):
    changes = spark.createDataFrame(
        [("idle", 9.0), ("x" * 21, 9.0)], "sensor string, temp double"
    )
    with pytest.raises(Py4JJavaError, match="truncation"):
        JdbcUpsertSink(database, "temperatures", "sensor", "temp").write(changes, "", 0)
    assert collect_sorted_rows(spark.read.jdbc(database, "temperatures"))[0] == (
        "idle",
        3.0,
    )
    table_names_query = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') t"
    assert collect_sorted_rows(spark.read.jdbc(database, table_names_query)) == [
        ("TEMPERATURES",)
    ]


def test_collections_are_converted_to_readings_and_typed_elements(spark):
    readings = literals.from_readings(spark, [("sensor_1", 1547718207, 31.0)])
    assert readings.dtypes == spark.createDataFrame([], READINGS.schema).dtypes
    assert (
        readings.select(record_text()).first()[0]
        == "SensorReading(sensor_1,1547718207,31.0)"
    )
    elements = literals.from_elements(spark, 1, 2.0, "String")
    element_types = elements.withColumn(
        "literal", parse_json_element(col("literal"))["kind"]
    )
    assert collect_sorted_rows(element_types) == [
        (1, "integer"),
        (2, "double"),
        (3, "string"),
    ]


def test_console_prefixes_batch_and_streaming_rows_with_label(
    spark, readings_in, capsys
):
    readings_in.land((0, "a", None, 1.5))
    readings = READINGS.read(spark, str(readings_in.source))
    console.show(readings.select("sensor_id", "ts", "temperature"), "high")
    assert "high> (a,null,1.5)" in capsys.readouterr().out

    with running(
        console.show(READINGS.stream(spark, str(readings_in.source)), "input")
    ) as query:
        query.processAllAvailable()
        assert count_input_rows(query) == 1
    assert capsys.readouterr().out == "input> (1,2025-03-11 21:00:00,a,null,1.5)\n"


def test_console_prints_all_rows_unless_limit_is_set(spark, capsys):
    for limit, expected_count in ((None, 500), (3, 3)):
        console.show(spark.range(500), "n", limit)
        assert len(capsys.readouterr().out.splitlines()) == expected_count


def test_job_prints_configured_outputs(spark, lines_in, capsys):
    lines_in.land_lines("a, 5, 1", "a, 6, 20")
    with overridden(spark, {console.PRINT_SETTING: "alerts=jump, last_temperatures"}):
        lines_in.run(start_line_jump_alerts)
    assert capsys.readouterr().out.splitlines() == [
        "jump> (2,a,1.0,20.0,false)",
        "last_temperatures> (a,2025-03-11 21:00:00,20.0)",
    ]


def test_prints_readings_on_arrival_and_minima_on_window_close(
    spark, readings_in, capsys
):
    readings_in.land((0, "a", 9, 0.0), (1, "a", 9, -0.0))
    readings_in.run(start_printed_minima)
    expected_inputs = [
        "input data> SensorReading(a,9,0.0)",
        "input data> SensorReading(a,9,-0.0)",
    ]
    assert capsys.readouterr().out.splitlines() == expected_inputs
    readings_in.land((2, "b", 11, 2e23))
    output_dir = readings_in.run(start_printed_minima).output
    assert (
        capsys.readouterr().out
        == "input data> SensorReading(b,11,2.0E23)\nmin temp> (a,-0.0)\n"
    )
    finish_printed_minima(spark, output_dir)
    flushed_lines = Counter(capsys.readouterr().out.splitlines())
    assert flushed_lines == {"min temp> (a,-0.0)": 2, "min temp> (b,2.0E23)": 3}


def test_ingestion_renumbers_recorded_lines_in_arrival_order(
    spark, odd_dir, either_way
):
    line_ids, timestamps, texts = zip(
        *collect_sorted_rows(socket_line_intake(spark, odd_dir)), strict=True
    )
    assert line_ids == tuple(range(1, len(line_ids) + 1)) and list(
        timestamps
    ) == sorted(timestamps)
    source_rows = collect_sorted_rows(
        READING_LINES.load(spark, odd_dir), "received_at", "line"
    )
    assert Counter(zip(timestamps, texts, strict=True)) == Counter(source_rows)


def test_socket_word_count_persists_input_and_recovers_state_on_restart(spark, text_in):
    source = f"recorded:{text_in.source}"
    job = text_in.job
    for batch in (["a a b", "a a b"], ["a"]):
        text_in.land(*((0, line) for line in batch))
        with running(
            start_socket_word_count(spark, source, job.output, every="1 second")
        ) as queries:
            queries.processAllAvailable()
    assert collect_sorted_rows(job.read(LINE_COUNT_UPDATES)) == [
        ("a", 4, 2),
        ("a", 5, 3),
        ("b", 2, 2),
    ]
    ingested_lines = Job(spark, f"{job.output}/intake").read(LANDED_LINES)
    assert collect_sorted_rows(ingested_lines, "line_id", "line") == [
        (1, "a a b"),
        (2, "a a b"),
        (3, "a"),
    ]
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        ("start_word_count", [None]),
        ("start_top_words", [None]),
        ("start_frequent_words", [None]),
        ("start_source_fan_in", [READINGS, MIXED_ELEMENTS, None, TOPIC_RECORDS]),
        ("start_feed_union", [READINGS, None, TOPIC_RECORDS]),
    ],
)
def test_jobs_requiring_replay_persist_socket_input_first(
    spark, odd_dir, tmp_path, job, feeds
):
    def start_job(source_uri):
        sources = (feed.path(odd_dir) if feed else source_uri for feed in feeds)
        return discover_entry_points()[job](spark, *sources, str(tmp_path))

    with pytest.raises(ValueError, match="live connection"):
        start_job("socket://collector.invalid:7777")
    start_job(f"recorded:{READING_LINES.path(odd_dir)}").awaitTermination()
    ingested_lines = Job(spark, f"{tmp_path}/intake").read(LANDED_LINES)
    assert ingested_lines.count() == READING_LINES.load(spark, odd_dir).count()
    assert Job(spark, str(tmp_path)).last_batch == 0


def test_export_preserves_sensor_id_byte_order_mark_at_start_of_file(
    spark, readings_in
):
    readings_in.land((0, "\ufeffs", 5, 1.0))
    exported = export_readings(spark, str(readings_in.source), readings_in.job.output)
    assert collect_sorted_rows(exported, "line") == [("\ufeffs, 5, 1.0",)]
    parsed = parse_lines(
        lines.read_lines(spark, f"text:{readings_in.job.output}/lines")
    )
    assert collect_sorted_rows(parsed, "sensor_id") == [("\ufeffs",)]
