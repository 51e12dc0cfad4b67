"""A streaming job that commits its outputs and state together, exactly once.

A job turns each micro-batch into a set of writes to a hidden staging folder. Once they all succeed,
a single rename commits the batch, and its files are then published to the output folder. Readers,
including other jobs, therefore never see a file that a retry could rewrite. A job that stops before
the commit reprocesses the batch on restart; one that stops after it finishes publishing.
"""

import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frostline.session import overridden, run_concurrently
from frostline.sinks.console import print_configured_writes
from frostline.sinks.datasets import (
    BATCH_COL,
    KeyedStore,
    AppendLog,
    Sink,
    SnapshotStore,
)
from frostline.storage import SharedPath, cached, scratch_scope
from frostline.streaming.state_store import get_state_store_settings

Writes = dict[Sink | KeyedStore, DataFrame]
Step = Callable[["Job", DataFrame], Writes]

# Sentinel batch ids that sort before and after all of Spark's batch ids.
SEED_BATCH = -1
FINAL_BATCH = 10**12

# A store version stays readable until this many newer versions are published.
RETAINED_VERSIONS = 3

_START_LOCK = threading.Lock()

# Versions written by this process, by dataset. Only these are ever pruned.
_OWN_VERSIONS: dict[str, set[str]] = defaultdict(set)


class Job:
    """A streaming job's datasets and checkpoint, all stored under its ``output`` folder."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self._batch_resources = ExitStack()

    @property
    def last_batch(self) -> int | None:
        """The id of the latest published batch."""
        return max(self._path("_published").numbered_entries(BATCH_COL), default=None)

    @property
    def next_batch(self) -> int:
        """The id of the micro-batch that is running or will run next."""
        last_batch = self.last_batch
        return 0 if last_batch is None else last_batch + 1

    def read(self, dataset: AppendLog | SnapshotStore | KeyedStore) -> DataFrame:
        """Read a dataset as of the latest published batch."""
        last_batch = self.last_batch
        if last_batch is None:
            return dataset.empty(self.spark)
        return dataset.read(self.spark, self.output, last_batch)

    def look_up(self, store: KeyedStore, rows: DataFrame) -> DataFrame:
        """Return the stored state for the keys in ``rows``."""
        return store.read(self.spark, self.output, self.next_batch - 1, rows)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several writes until the current batch ends."""
        return self._batch_resources.enter_context(cached(rows))

    def seed(self, build_writes: Callable[[], Writes]) -> None:
        """Write the initial contents of a new job's datasets, unless it has published a batch."""
        self._release()
        if self.last_batch is None:
            self._publish(SEED_BATCH, build_writes())

    def start(
        self,
        stream: DataFrame,
        step: Step,
        every: str | None = None,
        *,
        mode: str = "append",
        replayable: bool = True,
        has_timers: bool = False,
    ) -> StreamingQuery:
        """Run ``step`` on each micro-batch, resuming from where the job last stopped.

        If ``every`` is a trigger interval such as ``"1 minute"``, the job runs until it is stopped.
        Otherwise it processes all available data and stops.

        A source that is not ``replayable``, such as a socket, has no offset to resume from. It gets
        a new checkpoint on every start, while the job's datasets are preserved.
        """
        if not (replayable or every):
            raise ValueError(
                "a live connection is never caught up with; pass an interval as every"
            )
        self._release()
        checkpoint, first_batch = self._checkpoint(replayable)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(
                lambda rows, batch: self._run(step, rows, first_batch + batch)
            )
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        is_stateful = has_timers or mode != "append"
        # A query copies the session config on start, so queries must start one at a time.
        with _START_LOCK:
            settings = (
                get_state_store_settings(self.spark, has_timers) if is_stateful else {}
            )
            with overridden(self.spark, settings):
                return writer.start()

    def finish(self, build_writes: Callable[[], Writes]) -> None:
        """Flush a stopped job's pending output once its input has permanently ended."""
        self._release()
        if self.last_batch != FINAL_BATCH:
            self._publish(FINAL_BATCH, build_writes())

    def _checkpoint(self, replayable: bool) -> tuple[str, int]:
        """Return the checkpoint location and the job's id for that checkpoint's first batch."""
        if self.last_batch == FINAL_BATCH:
            raise ValueError(
                f"the job in {self.output} has finished and cannot take more input"
            )
        checkpoint = f"{self.output}/_checkpoint"
        if not replayable:
            return f"{checkpoint}-{uuid.uuid4().hex}", self.next_batch
        if self.next_batch and not SharedPath(self.spark, checkpoint).exists():
            raise ValueError(f"the job in {self.output} has lost its checkpoint")
        return checkpoint, 0

    def _run(self, step: Step, rows: DataFrame, batch: int) -> None:
        expected = self.next_batch
        if batch == expected:
            with self._batch_resources, scratch_scope():
                self._publish(batch, step(self, rows))
        elif batch == expected - 1:
            # Published, but not checkpointed by Spark. Replay it for Spark's stateful operators.
            rows.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"{self.output} awaits batch {expected}, not its checkpoint's {batch}"
            )

    def _publish(self, batch: int, writes: Writes) -> None:
        staging = self._path(f"_staging-{uuid.uuid4().hex}")

        def write(sink: Sink | KeyedStore, rows: DataFrame) -> None:
            if isinstance(sink, KeyedStore):
                sink.revise(rows, self.output, staging.location, batch)
            else:
                sink.write(rows, staging.location, batch)

        staging.make_folder()
        try:
            run_concurrently(
                self.spark, [partial(write, *pair) for pair in writes.items()]
            )
            print_configured_writes(self.spark, writes)
        except Exception:
            staging.remove()
            raise
        staging.move_to(self._path(f"_committed/{BATCH_COL}={batch}"))
        self._release()
        self._prune(
            batch,
            [sink for sink in writes if isinstance(sink, SnapshotStore | KeyedStore)],
        )

    def _release(self) -> None:
        """Move a committed batch's files to the output. Its emptied folder marks it published."""
        for name in self._path("_committed").entries():
            committed = self._path(f"_committed/{name}")
            committed.move_contents_to(SharedPath(self.spark, self.output))
            committed.move_to(self._path(f"_published/{name}"))

    def _prune(self, batch: int, stores: list[SnapshotStore | KeyedStore]) -> None:
        retained = range(batch, batch - RETAINED_VERSIONS, -1)
        self._supersede(
            [f"{self.output}/_published/{BATCH_COL}={version}" for version in retained]
        )
        for store in stores:
            in_use = (
                store.folders_in_use(self.spark, self.output, version)
                for version in retained
            )
            self._supersede([folder for folders in in_use for folder in folders])

    def _supersede(self, in_use: list[str]) -> None:
        """Register ``in_use[0]`` as newly written and delete this process's unused versions."""
        own_versions = _OWN_VERSIONS[in_use[0].rpartition("/")[0]]
        own_versions.add(in_use[0])
        for expired in own_versions.difference(in_use):
            SharedPath(self.spark, expired).remove()
            own_versions.remove(expired)

    def _path(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.output}/{name}")


class QueryChain:
    """A chain of running queries, each feeding the next, that are awaited and stopped together."""

    def __init__(self, *queries: StreamingQuery):
        self._queries = queries

    def processAllAvailable(self) -> None:
        for query in self._queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait until any query stops or fails, then stop the others."""
        try:
            while not any(query.awaitTermination(1) for query in self._queries):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()


RunningQuery = StreamingQuery | QueryChain


def build_result_and_state_writes(
    job: Job, results: DataFrame, result_log: AppendLog, state_store: KeyedStore
) -> Writes:
    """Build writes that emit a resumed timeline's new rows and save each key's last as state."""
    results = job.cache(results.select(*result_log.columns, "is_new", "is_last"))
    return {
        result_log: results.filter("is_new"),
        state_store: results.filter("is_last"),
    }
