"""Test user-defined folds, mappings and exponential smoothing against plain Python results."""

import math
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from frostline.operators.enrichment import RichMap, map_with_resource
from frostline.operators.fold import Fold
from frostline.plans.transforms.custom import (
    get_fold_output_log,
    fold_readings,
    start_fold,
)
from frostline.plans.transforms.running import smoothed_temperature, start_smoothing
from frostline.sources.tables import READINGS
from frostline.streaming.replay import replay
from tests.comparing import collect_sorted_rows, run_sql
from tests.tables import timestamp_at, write_table


def checksum_fold() -> Fold:
    """Build a running checksum fold that resets only on a negative temperature.

    Its state includes a NaN, and it emits up to two rows per reading.
    """

    def step(reading, state):
        if reading.temperature < 0:
            return [], None
        checksum = ((state[0] if state else 0) * 31 + reading.reading_id) % 1009
        return [(reading.reading_id, checksum)] * (checksum % 3), (checksum, math.nan)

    input_cols = ("reading_id", "temperature")
    return Fold(
        step,
        input_cols,
        "reading_id bigint, checksum int",
        "checksum int, spare double",
    )


def test_fold_output_matches_in_batch_and_streaming(spark, tmp_path, either_way):
    fold = checksum_fold()
    rows = [
        (
            n,
            timestamp_at(n // 3),
            "hot" if n % 10 else f"s{n % 40}",
            0,
            -1.0 if n in (99, 150) else 1.0,
        )
        for n in range(330)
    ]
    data_dir = write_table(tmp_path, READINGS, rows)
    expected, states = [], {}
    for reading in READINGS.load(spark, data_dir).orderBy("reading_id").collect():
        outputs, states[reading.sensor_id] = fold.step(
            reading, states.get(reading.sensor_id)
        )
        expected += [(reading.sensor_id, *output) for output in outputs]

    assert collect_sorted_rows(
        fold_readings(READINGS.load(spark, data_dir), fold)
    ) == sorted(expected)
    job = replay(spark, start_fold, data_dir, READINGS, fold=fold)
    assert collect_sorted_rows(job.read(get_fold_output_log(fold))) == sorted(expected)


def test_fold_receives_only_valid_states_and_job_count_is_bounded(spark):
    def step(reading, state):
        if (state or (0,)) != (reading.reading_id,):
            raise ValueError("a false state")
        return [state] if reading.reading_id % 1000 == 999 else [], (
            reading.reading_id + 1,
        )

    fold = Fold(step, ("reading_id",), "seen bigint", "seen bigint")
    job_ids = []
    columns = (
        "id reading_id",
        "id received_at",
        "'hot' sensor_id",
        "0 ts",
        "0d temperature",
    )
    for size in (1000, 200_000):
        spark.sparkContext.setJobGroup(f"fold of {size}", "")
        assert (
            fold_readings(spark.range(size).selectExpr(*columns), fold).count()
            == size // 1000
        )
        job_ids.append(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"fold of {size}")
        )
    assert len(job_ids[1]) <= len(job_ids[0]) + 1 <= 4


def test_mergeable_fold_splits_hot_keys_without_changing_output(
    spark, odd_dir, splitting
):
    state_inits = spark.sparkContext.accumulator(0)

    def count_readings(reading, state):
        state_inits.add(state is None and reading.sensor_id == "sensor_17")
        count = (state[0] if state else 0) + 1
        return [(reading.reading_id, count)], (count,)

    sequential = Fold(
        count_readings,
        ("sensor_id", "reading_id"),
        "id bigint, number int",
        "number int",
    )
    mergeable = replace(
        sequential, merge=lambda acc, partial: (sum(acc or ()) + partial[0],)
    )
    expected = sorted(
        map(tuple, fold_readings(READINGS.load(spark, odd_dir), sequential).collect())
    )
    assert state_inits.value == 1
    assert (
        collect_sorted_rows(fold_readings(READINGS.load(spark, odd_dir), mergeable))
        == expected
    )
    assert state_inits.value > 10
    job = replay(spark, start_fold, odd_dir, READINGS, fold=mergeable)
    assert collect_sorted_rows(job.read(get_fold_output_log(mergeable))) == expected


def test_smoothing_matches_sequential_recurrence(spark, odd_dir, either_way):
    readings = run_sql(
        "SELECT * FROM readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL"
        " AND isfinite(temperature) ORDER BY received_at, reading_id",
        odd_dir,
    )
    expected, smoothed = {}, {}
    for row in readings.to_pylist():
        sensor_id = row["sensor_id"]
        value = row["temperature"]
        smoothed[sensor_id] = (
            0.8 * smoothed[sensor_id] + 0.2 * value if sensor_id in smoothed else value
        )
        expected[row["reading_id"]] = smoothed[sensor_id]
    actual = collect_sorted_rows(
        smoothed_temperature(spark, odd_dir), "reading_id", "smoothed"
    )
    assert len(actual) == len(expected)
    assert dict(actual) == pytest.approx(expected, rel=1e-10, abs=1e-9)


def test_smoothing_rejects_out_of_range_weight(readings_in):
    readings_in.land((0, "s", 0, 1.0))
    with pytest.raises(Exception, match="weight of a new value"):
        readings_in.run(start_smoothing, weight=1.5)


def test_resource_is_opened_and_closed_once_per_task(spark):
    open_count = spark.sparkContext.accumulator(0)
    close_count = spark.sparkContext.accumulator(0)

    @contextmanager
    def open_calibration(task_context, shift):
        open_count.add(1)
        yield shift * (task_context.partitionId() + 1)
        close_count.add(1)

    mapping = RichMap(
        open_calibration,
        lambda offset, batch: batch + offset,
        "id bigint",
        {"shift": 1000},
    )
    shifted_df = map_with_resource(spark.range(0, 200, numPartitions=2), mapping)
    assert sorted(row.id for row in shifted_df.collect()) == [
        *range(1000, 1100),
        *range(2100, 2200),
    ]
    assert (open_count.value, close_count.value) == (2, 2)


def test_resource_is_closed_when_map_function_fails(spark, tmp_path):
    @contextmanager
    def open_connection(task_context, receipt):
        try:
            yield
        finally:
            receipt.touch()

    mapping = RichMap(
        open_connection, lambda *_: 1 / 0, "id bigint", {"receipt": tmp_path / "closed"}
    )
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        map_with_resource(spark.range(1, numPartitions=1), mapping).collect()
    assert (tmp_path / "closed").exists()
