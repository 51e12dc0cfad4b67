"""Helpers for materializing intermediate tables in shared storage and partitioning their data."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from frostline.session import overridden, get_shuffle_partitions
from frostline.storage import SharedPath, create_scratch_folder

# A table's upstream shuffle files are no longer needed once it has been written.
_WRITE_CONF = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Rows can be megabytes in size, so check sizes often and keep row groups small enough to decode.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class ScratchTable:
    """A temporary table that survives executor loss.

    As a context manager, it returns the DataFrame and drops the table on exit.
    """

    rows: DataFrame
    folder: SharedPath

    def drop(self) -> None:
        self.folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info: object) -> None:
        self.drop()


def store(df: DataFrame, label: str) -> ScratchTable:
    """Materialize ``df`` as a scratch table that lasts until dropped or the application exits."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    with overridden(spark, _WRITE_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/rows")
    stored = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    return ScratchTable(stored, SharedPath(spark, folder))


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def num_partitions_for(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed for the target partition size, at least one."""
    return max(1, math.ceil(total_size / partition_size))


def group_round_robin(
    df: DataFrame, id_column: str, num_groups: int, *extra_keys: str
) -> GroupedData:
    """Group by an integer id and any extra keys, assigning ids to partitions round-robin.

    Hash partitioning would distribute a small number of ids unevenly.
    """
    num_partitions = min(num_groups, get_shuffle_partitions(df.sparkSession))
    assigned = df.withColumn("_task", pmod(id_column, lit(num_partitions)).cast("int"))
    return assigned.repartitionById(num_partitions, "_task").groupBy(
        "_task", id_column, *extra_keys
    )


def hash_partition_id(num_partitions: int | Column, *keys: Column | str) -> Column:
    """Return a zero-based partition id computed from the hash of ``keys``."""
    return pmod(xxhash64(*keys), lit(num_partitions))
