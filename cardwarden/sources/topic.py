"""Sources and sinks for the payment topic, backed by Kafka or by text files with one message per line."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

DEFAULT_TOPIC = "real-time-payments"
# Default rate limits that keep each micro-batch's key set small enough to broadcast when processing a backlog.
MESSAGES_PER_BATCH = 1_000_000
BYTES_PER_BATCH = 64 << 20

_MAX_TOPIC_PARTITIONS = 100_000


@dataclass(frozen=True)
class Sink:
    """Message sink configuration: a Spark format that accepts a ``value`` column, and its options."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def kafka(
        cls, bootstrap_servers: str, topic: str = DEFAULT_TOPIC, **options: str
    ) -> "Sink":
        return cls(
            "kafka",
            {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **options},
        )

    @classmethod
    def folder(cls, path: str) -> "Sink":
        return cls("text", {"path": path})


def read_payment_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    **options: str,
) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offsets. Requires Spark's Kafka connector.

    Spark allocates a rate-limited batch across partitions in proportion to their lag, not by timestamp. Two
    versions of a payment in different partitions can therefore arrive out of order across a batch boundary.
    """
    default_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
    }
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**{**default_options, **options})
        .load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_offset`` is unique in the topic and preserves per-partition order."""
    return records.select(
        (col("offset") * _MAX_TOPIC_PARTITIONS + col("partition")).alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("value").alias("payload"),
        "partition",
    )


def arrival_order(messages: DataFrame) -> Column:
    """Return the message sort key: ``msg_offset``, or (timestamp, partition, offset) for a partitioned topic."""
    offset = col("msg_offset")
    return (
        struct("sent_at", offset % _MAX_TOPIC_PARTITIONS, offset)
        if "partition" in messages.columns
        else offset
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``payload`` of every message published to the directory at ``path``."""
    return spark.read.text(path).select(col("value").cast("binary").alias("payload"))
