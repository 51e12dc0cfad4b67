"""Named datasets with declared schemas, stored under a job's output folder.

A batch job overwrites a :class:`Report` on every run. On every micro-batch, a streaming job appends
to an :class:`AppendLog` or updates a :class:`SnapshotStore` or a :class:`KeyedStore`. Each
micro-batch is written to its own immutable folder.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from frostline.operators.ranges import find_covering_ranges, overlaps
from frostline.storage import SharedPath

BATCH_COL = "batch"

# Flags a tombstone row, which records that its key was deleted from a keyed store.
TOMBSTONE_COL = "_removed"

_MIN_COMPACTION_INPUTS = 4


class Sink(Protocol):
    """A destination for a streaming job's micro-batches."""

    def write(self, rows: DataFrame, output: str, batch: int) -> None:
        """Write a micro-batch. After a failure, the same batch is retried with the same rows."""


@dataclass(frozen=True)
class Dataset:
    """A dataset stored in the folder ``name``. Only columns in the schema are written."""

    name: str
    schema: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def folder(self, output: str) -> str:
        return f"{output}/{self.name}"

    def empty(self, spark: SparkSession) -> DataFrame:
        null_struct = lit(None).cast(StructType.fromDDL(self.schema))
        return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)

    def _save(self, rows: DataFrame, path: str, **options: object) -> None:
        writer = rows.select(self.columns).write.options(
            partitionOverwriteMode="static", **options
        )
        writer.save(path, self.format, "overwrite", list(self.partition_by) or None)


class Report(Dataset):
    """The result of a batch job."""

    def replace(self, rows: DataFrame, output: str, **options: object) -> None:
        """Overwrite the output of any previous run."""
        self._save(rows, self.folder(output), **options)

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return spark.read.load(self.folder(output), self.format, self.schema).select(
            self.columns
        )


class MicroBatchDataset(Dataset):
    """A dataset with one folder per micro-batch."""

    def batch_folder(self, output: str, batch: int) -> str:
        return f"{self.folder(output)}/{BATCH_COL}={batch}"

    def write(self, rows: DataFrame, output: str, batch: int) -> None:
        self._save(rows, self.batch_folder(output, batch))


class AppendLog(MicroBatchDataset):
    """An append-only table, read as the union of all micro-batches."""

    def read(self, spark: SparkSession, output: str, max_batch: int) -> DataFrame:
        if not SharedPath(spark, self.folder(output)).exists():
            return self.empty(spark)
        rows = spark.read.load(
            self.folder(output), self.format, f"{self.schema}, {BATCH_COL} bigint"
        )
        return rows.filter(col(BATCH_COL) <= max_batch).select(self.columns)


class PartitionedLog(AppendLog):
    """A log partitioned by one ``partition_by`` column, then by batch, for partition pruning."""

    def write(self, rows: DataFrame, output: str, batch: int) -> None:
        rows = rows.select(*self.columns, lit(batch).alias(BATCH_COL))
        rebalanced = rows.hint("rebalance", *self.partition_by)
        rebalanced.write.save(
            self.folder(output), self.format, None, [*self.partition_by, BATCH_COL]
        )

    def read_slots(self, output: str, lookup: DataFrame) -> DataFrame:
        """Read the partitions that ``lookup`` references. They must be few enough to collect."""
        spark, folder, (partition_col,) = (
            lookup.sparkSession,
            self.folder(output),
            self.partition_by,
        )
        if partitions := set(SharedPath(spark, folder).numbered_entries(partition_col)):
            partitions &= {
                row[partition_col]
                for row in lookup.select(partition_col).distinct().collect()
            }
        if not partitions:
            return self.empty(spark)
        paths = [f"{folder}/{partition_col}={value}" for value in partitions]
        rows = spark.read.load(paths, self.format, self.schema, basePath=folder)
        return rows.select(self.columns)


class SnapshotStore(MicroBatchDataset):
    """A small or short-lived mutable table. Each micro-batch writes a full snapshot."""

    def read(self, spark: SparkSession, output: str, max_batch: int) -> DataFrame:
        if folders := self.folders_in_use(spark, output, max_batch):
            return spark.read.load(folders, self.format, self.schema)
        return self.empty(spark)

    def folders_in_use(
        self, spark: SparkSession, output: str, max_batch: int
    ) -> list[str]:
        versions = SharedPath(spark, self.folder(output)).numbered_entries(BATCH_COL)
        return [
            self.batch_folder(output, batch) for batch in versions if batch <= max_batch
        ][-1:]


@dataclass(frozen=True)
class KeyedStore(Dataset):
    """A merge-on-read table for growing state. Each micro-batch writes only the keys it changes.

    New rows replace all earlier rows with the same ``keys``, which must not be null. Each folder
    holds the delta for a range of batches. Small folders are compacted into the next write. A large
    one is compacted only once newer deltas reach its size, which limits write amplification.

    ``sorted_by`` names an integer key that increases over time. Files are sorted by it so that
    lookups can skip pages outside the requested ranges.
    """

    keys: tuple[str, ...] = ("sensor_id",)
    sorted_by: str | None = None

    def read(
        self,
        spark: SparkSession,
        output: str,
        max_batch: int,
        lookup: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``lookup`` on the key columns they share."""
        folders = self.folders_in_use(spark, output, max_batch)
        if not folders:
            return self.empty(spark)
        deltas = [self._load(spark, folder) for folder in folders]
        if lookup is not None:
            keys = lookup.select(
                [key for key in self.keys if key in lookup.columns]
            ).distinct()
            if self.sorted_by in keys.columns:
                ranges = find_covering_ranges(lookup, self.sorted_by)
                in_range = overlaps(self.sorted_by, self.sorted_by, ranges)
                deltas = [delta.filter(in_range) for delta in deltas]
            deltas = [delta.join(keys, keys.columns, "left_semi") for delta in deltas]
        return self._overlaid(deltas).filter(~col(TOMBSTONE_COL)).select(self.columns)

    def revise(self, rows: DataFrame, output: str, staging: str, batch: int) -> None:
        """Write a batch's upserts and deletes for the table in ``output`` to ``staging``."""
        spark, first_batch = rows.sparkSession, batch
        folders = self.folders_in_use(spark, output, batch - 1)
        sizes = [SharedPath(spark, folder).size() for folder in folders]
        eligible = (
            i
            for i in range(_MIN_COMPACTION_INPUTS - 1, len(sizes))
            if sizes[i] <= sum(sizes[:i])
        )
        to_compact = folders[: max(eligible, default=-1) + 1]
        is_deleted = (
            col(TOMBSTONE_COL).eqNullSafe(True)
            if TOMBSTONE_COL in rows.columns
            else lit(False)
        )
        rows = rows.select(*self.columns, is_deleted.alias(TOMBSTONE_COL))
        if to_compact:
            rows = self._overlaid(
                [rows, *(self._load(spark, folder) for folder in to_compact)]
            )
            first_batch = _parse_batch_range(to_compact[-1])[0]
        if to_compact == folders:
            rows = rows.filter(~col(TOMBSTONE_COL))
        if self.sorted_by:
            rows = rows.sortWithinPartitions(self.sorted_by)
        rows.write.save(
            f"{self.folder(staging)}/batches_{first_batch}_{batch}", self.format
        )

    def folders_in_use(
        self, spark: SparkSession, output: str, max_batch: int
    ) -> list[str]:
        """Return the fewest folders that cover all changes up to ``max_batch``, newest first."""
        names = SharedPath(spark, self.folder(output)).entries()
        in_use = []
        for name in sorted(names, key=lambda name: -_parse_batch_range(name)[1]):
            first_batch, last_batch = _parse_batch_range(name)
            if last_batch <= max_batch:
                in_use.append(f"{self.folder(output)}/{name}")
                max_batch = first_batch - 1
        return in_use

    def _load(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.load(
            folder, self.format, f"{self.schema}, {TOMBSTONE_COL} boolean"
        )

    def _overlaid(self, deltas: list[DataFrame]) -> DataFrame:
        """Merge deltas, given newest first, keeping each key's rows from its latest delta.

        The oldest delta is the base and is only filtered, never aggregated.
        """
        *recent, base = deltas
        if not recent:
            return base
        with_age = (
            delta.withColumn("_age", lit(age)) for age, delta in enumerate(recent)
        )
        changes = reduce(DataFrame.unionByName, with_age)
        min_ages = changes.groupBy(*self.keys).agg(F.min("_age").alias("_age"))
        latest = changes.join(min_ages, min_ages.columns, "left_semi").drop("_age")
        return base.join(min_ages, list(self.keys), "left_anti").unionByName(latest)


def _parse_batch_range(folder: str) -> tuple[int, int]:
    _, first_batch, last_batch = folder.rsplit("_", 2)
    return int(first_batch), int(last_batch)
