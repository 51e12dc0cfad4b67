"""Publish messages to a Kafka topic. Requires Spark's Kafka connector on the classpath."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from frostline.sources.topics import parse_kafka_location


@dataclass(frozen=True)
class KafkaSink:
    """A sink at ``kafka://host:port/topic`` for messages relayed from another topic.

    Delivery is at-least-once: Spark has no transactional producer, so a retried batch is resent.
    Each record is keyed by its source partition and offset so that consumers can deduplicate.
    """

    location: str

    @property
    def options(self) -> dict[str, str]:
        topic, client_options = parse_kafka_location(self.location)
        return {**client_options, "topic": topic}

    def write(self, rows: DataFrame, output: str, batch: int) -> None:
        to_kafka(rows).write.format("kafka").options(**self.options).save()


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert relayed messages to the ``key`` and ``value`` columns the Kafka sink expects."""
    key = concat_ws(":", "partition_id", "record_offset")
    return messages.select(key.alias("key"), col("message").alias("value"))
