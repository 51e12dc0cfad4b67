"""Test streaming job guarantees across stops, failures and restarts."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from frostline.plans.words.counts import COUNT_UPDATES, start_word_count
from frostline.session import overridden
from frostline.sinks.datasets import AppendLog, SnapshotStore
from frostline.sources.tables import MAX_BATCH_BYTES_SETTING, READINGS, TEXT_LINES
from frostline.storage import (
    CHECKPOINT_DIR_SETTING,
    SharedPath,
    create_scratch_folder,
    scratch_scope,
)
from frostline.streaming.intake import start_readings_stream
from frostline.streaming.job import RETAINED_VERSIONS, Job
from frostline.streaming.replay import replay
from tests.comparing import collect_sorted_rows
from tests.tables import LandingZone, timestamp_at, write_table
from tests.waiting import running, wait_until

IDS_LOG = AppendLog("ids", "reading_id bigint")
SEEN_STORE = SnapshotStore("seen", "reading_id bigint")


class FailingSink:
    def write(self, df, output, batch_id):
        raise OSError("the store is down")


def record(job, readings):
    return {
        IDS_LOG: readings,
        SEEN_STORE: job.read(SEEN_STORE).union(readings.select("reading_id")),
    }


def start(spark, source, output, step=record, every=None):
    return start_readings_stream(spark, source, output, step, every)


def read_output_and_state(job):
    return collect_sorted_rows(job.read(IDS_LOG)), collect_sorted_rows(
        job.read(SEEN_STORE)
    )


def test_partially_written_batch_is_invisible_and_commits_once_on_retry(readings_in):
    readings_in.land((0, "s", 0, 1.0))
    job = readings_in.run(start)
    readings_in.land((1, "s", 1, 2.0))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        readings_in.run(
            start, step=lambda job, df: record(job, df) | {FailingSink(): df}
        )
    assert not Path(IDS_LOG.batch_folder(job.output, 1)).exists()
    assert read_output_and_state(job) == ([(1,)], [(1,)])
    assert read_output_and_state(readings_in.run(start)) == ([(1,), (2,)], [(1,), (2,)])
    assert read_output_and_state(readings_in.run(start)) == ([(1,), (2,)], [(1,), (2,)])


def test_downstream_job_receives_no_duplicates_after_crash(
    spark, tmp_path, readings_in
):
    def consume_downstream():
        source = IDS_LOG.folder(readings_in.job.output)
        output = str(tmp_path / "downstream")
        start(spark, source, output).awaitTermination()
        return collect_sorted_rows(Job(spark, output).read(IDS_LOG))

    readings_in.land((0, "s", 0, 1.0))
    readings_in.run(start)
    readings_in.land((1, "s", 1, 2.0))
    with pytest.raises(StreamingQueryException, match="the store is down"):
        readings_in.run(
            start, step=lambda job, df: record(job, df) | {FailingSink(): df}
        )
    assert consume_downstream() == [(1,)]
    readings_in.run(start)
    assert consume_downstream() == [(1,), (2,)]


def test_interrupted_commit_recovers_without_rewriting_data(readings_in, monkeypatch):
    original_move_to = SharedPath.move_to

    def fail_on_store_move(path, target):
        if SEEN_STORE.folder(job.output) in target.location:
            raise OSError("the machine is gone")
        original_move_to(path, target)

    job = readings_in.job
    readings_in.land((0, "s", 0, 1.0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(SharedPath, "move_to", fail_on_store_move)
        readings_in.run(start)
    assert read_output_and_state(job) == ([], [])
    readings_in.run(start, step=lambda job, df: {FailingSink(): df})
    assert read_output_and_state(job) == ([(1,)], [(1,)])


def test_replay_enforces_snapshot_retention(spark, odd_dir):
    job = replay(spark, start, odd_dir, READINGS, batches=6)
    assert job.next_batch == 6
    assert len(list(Path(SEEN_STORE.folder(job.output)).iterdir())) == RETAINED_VERSIONS


def test_batch_published_before_crash_is_not_double_counted(spark, tmp_path):
    text_in = LandingZone(spark, tmp_path, TEXT_LINES)
    text_in.land((0, "a b a"))
    job = text_in.run(start_word_count)
    for commit_file in Path(job.output, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    text_in.land((1, "a"))
    text_in.run(start_word_count)
    assert collect_sorted_rows(job.read(COUNT_UPDATES)) == [
        ("a", 2),
        ("a", 3),
        ("b", 1),
    ]


def test_restart_fails_when_checkpoint_is_missing(readings_in):
    readings_in.land((0, "s", 0, 1.0))
    checkpoint = Path(readings_in.run(start).output, "_checkpoint")
    checkpoint.rename(checkpoint.with_name("_elsewhere"))
    with pytest.raises(ValueError, match="lost its checkpoint"):
        readings_in.run(start)


def test_task_retries_do_not_create_duplicates(readings_in):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    def step(job, df):
        return record(job, job.cache(df.mapInArrow(fail_first_attempt, df.schema)))

    readings_in.land(*((n, "s", n, 1.0) for n in range(100)))
    expected = [(n,) for n in range(1, 101)]
    assert read_output_and_state(readings_in.run(start, step=step)) == (
        expected,
        expected,
    )


def test_running_job_deletes_only_its_own_expired_snapshots(spark, readings_in):
    readings_in.land((0, "s", 0, 1.0))
    job = readings_in.run(start)
    source = str(readings_in.source)
    other_run_snapshot = Path(SEEN_STORE.batch_folder(job.output, -1))
    other_run_snapshot.mkdir()
    with running(start(spark, source, job.output, every="50 milliseconds")) as query:
        for batch_id in range(1, RETAINED_VERSIONS + 3):
            readings_in.land((batch_id, "s", 0, 1.0))
            wait_until(lambda batch_id=batch_id: job.last_batch == batch_id)
        query.processAllAvailable()
    versions = sorted(
        path.name for path in Path(SEEN_STORE.folder(job.output)).iterdir()
    )
    assert versions == [other_run_snapshot.name, "batch=3", "batch=4", "batch=5"]
    assert job.read(SEEN_STORE).count() == 6


def test_non_replayable_source_starts_fresh_and_appends_to_existing_datasets(
    spark, tmp_path
):
    job = Job(spark, str(tmp_path / "output"))
    for reading_id in (1, 2):
        data_dir = write_table(
            tmp_path / str(reading_id),
            READINGS,
            [(reading_id, timestamp_at(0), "s", 0, 1.0)],
        )
        stream_df = READINGS.stream(spark, data_dir)
        with running(
            job.start(stream_df, record, "50 milliseconds", replayable=False)
        ) as query:
            query.processAllAvailable()
    assert read_output_and_state(job) == ([(1,), (2,)], [(1,), (2,)])
    with pytest.raises(ValueError, match="pass an interval"):
        job.start(stream_df, record, replayable=False)


def test_seed_and_finish_run_once_and_finished_job_cannot_restart(spark, readings_in):
    job = readings_in.job
    extra_df = spark.range(7, 8).toDF("reading_id")
    assert read_output_and_state(job) == ([], [])
    job.seed(lambda: {SEEN_STORE: extra_df})
    readings_in.land((0, "s", 0, 1.0))
    readings_in.run(start).seed(lambda: pytest.fail("seeded twice"))
    job.finish(lambda: {IDS_LOG: extra_df})
    job.finish(lambda: {IDS_LOG: extra_df.union(extra_df)})
    assert read_output_and_state(job) == ([(1,), (7,)], [(1,), (7,)])
    with pytest.raises(ValueError, match="has finished"):
        readings_in.run(start)


def test_backlog_is_split_by_max_batch_bytes(spark, readings_in):
    for seconds in range(3):
        readings_in.land((seconds, "s", 0, 1.0))
    with overridden(spark, {MAX_BATCH_BYTES_SETTING: 1}):
        job = readings_in.run(start)
    assert (job.next_batch, job.read(SEEN_STORE).count()) == (3, 3)


def test_replay_delivers_each_row_exactly_once_in_arrival_order(
    spark, odd_dir, splitting
):
    batches = []

    def capture_batch(job, df):
        batches.append(collect_sorted_rows(df, *READINGS.arrival))
        return record(job, df)

    with overridden(spark, {MAX_BATCH_BYTES_SETTING: 1}):
        replay(spark, start, odd_dir, READINGS, step=capture_batch)
    assert len(batches) == 3
    assert sum(batches, []) == collect_sorted_rows(
        READINGS.load(spark, odd_dir), *READINGS.arrival
    )


def test_scratch_folders_use_checkpoint_dir_and_are_deleted_when_scoped(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "lasting"))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "passing"))
        assert scoped_dir.parent == Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    assert unscoped_dir.exists() and not scoped_dir.exists()
