"""Read topic records from ``kafka://host:port[,host:port]/topic`` or a log stored in Parquet.

A Kafka location requires Spark's Kafka connector on the classpath. Client settings and connector
options can be passed as a query string, as in ``?group.id=alerts&maxOffsetsPerTrigger=1000000``.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from frostline.functions.clocks import to_utc_ntz
from frostline.sources.tables import TOPIC_RECORDS

KAFKA_PREFIX = "kafka://"


def is_kafka_location(location: str) -> bool:
    return location.startswith(KAFKA_PREFIX)


def stream_records(spark: SparkSession, location: str) -> DataFrame:
    """Read a topic's records as a streaming DataFrame."""
    if not is_kafka_location(location):
        return TOPIC_RECORDS.stream(spark, location)
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**build_consumer_options(location))
        .load()
    )


def build_consumer_options(location: str) -> dict[str, str]:
    """Build Kafka source options. New consumers start at ``auto.offset.reset`` (default latest)."""
    topic, client_options = parse_kafka_location(location)
    starting_offsets = client_options.pop("kafka.auto.offset.reset", "latest")
    return {**client_options, "subscribe": topic, "startingOffsets": starting_offsets}


def parse_kafka_location(location: str) -> tuple[str, dict[str, str]]:
    """Parse a Kafka location into its topic and connector options."""
    address = urlsplit(location)
    topic = address.path.strip("/")
    if not (is_kafka_location(location) and address.netloc and topic):
        raise ValueError(f"expected {KAFKA_PREFIX}host:port/topic, got {location!r}")
    settings = {"bootstrap.servers": address.netloc, **dict(parse_qsl(address.query))}
    return topic, {f"kafka.{k}" if "." in k else k: v for k, v in settings.items()}


def from_kafka(kafka_rows: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the ``TOPIC_RECORDS`` schema."""
    return kafka_rows.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        to_utc_ntz(col("timestamp")).alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )
