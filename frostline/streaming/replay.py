"""Replay stored feeds through a streaming job.

The feeds are split in arrival order into a caller-specified number of batches, regardless of size.
The job restarts from its checkpoint for each batch and processes it as a single micro-batch.
"""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import floor, spark_partition_id

from frostline.session import overridden, get_shuffle_partitions
from frostline.sources.tables import MAX_BATCH_BYTES_SETTING, Table
from frostline.storage import SharedPath, create_scratch_folder
from frostline.streaming.job import Job, RunningQuery

# Overrides the number of batches for every replay in a session.
BATCHES_SETTING = "spark.frostline.replayBatches"


def replay(
    spark: SparkSession,
    start: Callable[..., RunningQuery],
    data_dir: str,
    *feeds: Table,
    batches: int = 1,
    prefix: str = "",
    output: str | None = None,
    after_each: Callable[[], object] = lambda: None,
    **options: object,
) -> Job:
    """Replay full tables through ``start(spark, *sources, output, **options)`` until completion.

    Each source is a path with ``prefix`` prepended. ``after_each`` is called after every batch,
    including the last.
    """
    output = output or create_scratch_folder(spark, "job")
    num_batches = int(spark.conf.get(BATCHES_SETTING, str(batches)))
    for paths in _deliver_batches(spark, data_dir, feeds, num_batches):
        # Files within a batch are unordered, so they must be read in the same micro-batch.
        with overridden(spark, {MAX_BATCH_BYTES_SETTING: ""}):
            query = start(spark, *(prefix + path for path in paths), output, **options)
        query.awaitTermination()
        after_each()
    return Job(spark, output)


def _deliver_batches(
    spark: SparkSession, data_dir: str, feeds: Sequence[Table], num_batches: int
) -> Iterator[list[str]]:
    if num_batches <= 1:
        yield [feed.path(data_dir) for feed in feeds]
        return
    folders = [_split_feed(spark, data_dir, feed, num_batches) for feed in feeds]
    for batch_index in range(num_batches):
        for folder in folders:
            staged_path = SharedPath(spark, f"{folder}/waiting/slice={batch_index}")
            if staged_path.exists():
                staged_path.move_to(SharedPath(spark, f"{folder}/landed/{batch_index}"))
        yield [f"{folder}/landed" for folder in folders]


def _split_feed(
    spark: SparkSession, data_dir: str, feed: Table, num_batches: int
) -> str:
    folder = create_scratch_folder(spark, feed.name)
    files_per_slice = get_shuffle_partitions(spark)
    (
        feed.load(spark, data_dir)
        .repartitionByRange(num_batches * files_per_slice, *feed.arrival)
        .withColumn("slice", floor(spark_partition_id() / files_per_slice))
        .write.parquet(f"{folder}/waiting", partitionBy="slice")
    )
    SharedPath(spark, f"{folder}/landed").make_folder()
    return folder
