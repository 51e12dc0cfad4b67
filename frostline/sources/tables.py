"""Parquet input tables. Timestamps have no time zone and are interpreted as UTC."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from frostline.storage import SharedPath

MAX_BATCH_BYTES_SETTING = "spark.frostline.maxBatchBytes"

_TARGET_BYTES_PER_CORE = 16 * 2**20


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive file stream reader with the configured batch size limit, if any."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    max_bytes = spark.conf.get(MAX_BATCH_BYTES_SETTING, None)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


@dataclass(frozen=True)
class Table:
    """A table's name, schema and, for a feed, the columns that define its arrival order."""

    name: str
    schema: str
    arrival: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def load_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table for costly per-row work, repartitioning if too small to use all cores."""
        rows = self.load(spark, data_dir)
        cores = spark.sparkContext.defaultParallelism
        is_small = (
            SharedPath(spark, self.path(data_dir)).size()
            < cores * _TARGET_BYTES_PER_CORE
        )
        return rows.repartition(cores) if is_small else rows

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a single file, or all files under a folder recursively."""
        return spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream rows from files as they arrive under a folder."""
        return create_file_stream_reader(spark).schema(self.schema).parquet(path)


READINGS = Table(
    "readings",
    "reading_id bigint, received_at timestamp_ntz, sensor_id string, ts bigint, temperature double",
    arrival=("received_at", "reading_id"),
)
READING_LINES = Table(
    "reading_lines",
    "line_id bigint, received_at timestamp_ntz, file_name string, line string",
    arrival=("received_at", "line_id"),
)
# A topic guarantees offset order within a partition, but no ordering across partitions.
TOPIC_RECORDS = Table(
    "topic_records",
    "partition_id bigint, record_offset bigint, appended_at timestamp_ntz, payload string",
    arrival=("record_offset", "partition_id"),
)
TEXT_LINES = Table(
    "text_lines",
    "line_id bigint, received_at timestamp_ntz, line string",
    arrival=("received_at", "line_id"),
)
MIXED_ELEMENTS = Table(
    "mixed_elements", "element_id bigint, literal string", arrival=("element_id",)
)

TEMPERATURES = Table("temperatures", "sensor string, temp double")
SENSOR_TEMPERATURE = Table("sensor_temperature", "sensor_id string, temperature string")
SENSOR_DOCUMENTS = Table(
    "sensor_documents", "doc_id bigint, sensor_id string, temperature string, ts string"
)
DOCUMENTS = Table("documents", "doc_id bigint, text string, lang string")
