"""Message sources and sinks backed by a Kafka cluster or by directories of exported topics."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopboard.schemas import MESSAGE_LOG_SCHEMA
from hopboard.session import task_count
from hopboard.sinks.folders import BatchLog
from hopboard.sources.logs import stream_log, table_path

# Target number of messages per task in each micro-batch.
MESSAGES_PER_TASK = 2_000_000


class Topics(Protocol):
    """Interface for consuming from and producing to named topics."""

    def consume(self, topic: str) -> DataFrame:
        """Stream the topic from its earliest offset as ``MESSAGE_LOG_SCHEMA`` rows."""

    def produce(self, topic: str, records: DataFrame, batch_id: int) -> None:
        """Send a micro-batch of records, each with a ``key`` and a ``value``."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``MESSAGE_LOG_SCHEMA``.

    A record has one timestamp, which serves as both event and arrival time. Offsets are per partition,
    which is enough to order the changes for each key.
    """
    return records.select(
        col("offset").alias("log_offset"),
        col("timestamp").alias("ts"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("record_key"),
        col("value").alias("payload"),
    )


class KafkaTopics:
    """Kafka-backed topics. Requires the ``spark-sql-kafka`` package; retried batches may produce duplicates."""

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def consume(self, topic: str) -> DataFrame:
        defaults = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MESSAGES_PER_TASK * task_count(self._spark),
        }
        options = {**defaults, **self._options, "subscribe": topic}
        return from_kafka_records(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def produce(self, topic: str, records: DataFrame, batch_id: int) -> None:
        records.write.format("kafka").options(**self._options, topic=topic).save()


class FolderTopics:
    """Parquet-backed topics, read from an input directory and written exactly once to an output directory."""

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self._spark = spark
        self._inbound = input_dir
        self._outbound = output_dir

    def consume(self, topic: str) -> DataFrame:
        return stream_log(
            self._spark, table_path(self._inbound, topic), MESSAGE_LOG_SCHEMA
        )

    def produce(self, topic: str, records: DataFrame, batch_id: int) -> None:
        self.produced(topic).append(records, batch_id)

    def produced(self, topic: str) -> BatchLog:
        """Return the log of records produced to ``topic``."""
        return BatchLog(self._spark, table_path(self._outbound, topic))
