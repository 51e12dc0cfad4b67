"""Shared file system paths, and helpers for caching and materializing reused DataFrames."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from frostline.session import overridden

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_CACHE_SETTINGS = {
    # Compressing rows that are read only a few times costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce shuffle partitions; otherwise a small batch writes one file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_scoped_folders: ContextVar[list["SharedPath"]] = ContextVar("scoped_folders")


class SharedPath:
    """A file or folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of everything under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def entries(self) -> list[str]:
        """Return the names of non-hidden entries, or an empty list if the folder does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return [name for name in names if not name.startswith((".", "_"))]

    def numbered_entries(self, partition_col: str) -> list[int]:
        """Return the integer values of entries named ``partition_col=value``, sorted ascending."""
        name_parts = (name.partition("=") for name in self.entries())
        return sorted(
            int(value) for prefix, _, value in name_parts if prefix == partition_col
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.location)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def move_to(self, target: "SharedPath") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.location} to {target.location}")

    def move_contents_to(self, target: "SharedPath") -> None:
        """Move all entries to ``target``, merging existing folders. Safe to retry on failure."""
        for name in self.entries():
            src, dst = self._below(name), target._below(name)
            if self._files.isDirectory(dst._path):
                src.move_contents_to(dst)
            else:
                src.move_to(dst)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def _below(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self.location}/{name}")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    root = _get_scratch_root(spark).rstrip("/")
    folder = SharedPath(spark, f"{root}/frostline-{label}-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    _scoped_folders.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so long-running jobs don't accumulate them."""
    folders: list[SharedPath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows once to a scratch table, which survives executor loss, and read them back."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    with overridden(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="frostline-"))
    return sc.getCheckpointDir()
