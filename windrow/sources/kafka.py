"""Kafka source and sink. Reading and writing require Spark's ``spark-sql-kafka-0-10`` package."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import timestamp_to_ntz
from windrow.schemas import END_OFFSETS_SCHEMA, RECORD_SCHEMA
from windrow.sources.tables import empty_table

STARTING_OFFSETS = ("earliest", "latest")


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the record schema. With ``LogAppendTime``, the timestamp is the arrival time."""
    return kafka_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        timestamp_to_ntz("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def to_kafka(records_df: DataFrame) -> DataFrame:
    """Map records to Kafka connector columns. Kafka assigns partitions, offsets and timestamps."""
    return records_df.select(
        "topic", F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


class KafkaTopics:
    """Topics on a Kafka cluster, given a comma-separated list of ``host:port`` brokers.

    ``properties`` holds additional Kafka client settings, such as ``security.protocol``.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        properties: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.properties = {**(properties or {}), "bootstrap.servers": brokers}

    def client_options(self) -> dict[str, str]:
        """Return the connector options passed through to the Kafka client for reads and writes."""
        return {f"kafka.{name}": value for name, value in self.properties.items()}

    def source_options(
        self,
        topics: Sequence[str],
        start: str = "earliest",
        max_batch_records: int | None = None,
    ) -> dict[str, str]:
        """Return the connector options for a subscription. ``start`` is ignored once a checkpoint exists."""
        if start not in STARTING_OFFSETS:
            raise ValueError(f"start must be one of {STARTING_OFFSETS}, not {start!r}")
        if not topics:
            raise ValueError("name at least one Kafka topic")
        options = self.client_options() | {
            "subscribe": ",".join(topics),
            "startingOffsets": start,
            # Split hot partitions into offset ranges so that multiple tasks can read them in parallel.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if max_batch_records is not None:
            options["maxOffsetsPerTrigger"] = str(max_batch_records)
        return options

    def read(self, topics: Sequence[str]) -> DataFrame:
        """Read all records currently retained in the topics."""
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.source_options(topics))
            .load()
        )

    def ends(self) -> DataFrame:
        """Return an empty end offsets DataFrame. Producers need none because the broker assigns offsets."""
        return empty_table(self.spark, END_OFFSETS_SCHEMA)

    def placed(self) -> DataFrame:
        """Return the records with producer-assigned offsets. Always empty because the broker assigns offsets."""
        return empty_table(self.spark, RECORD_SCHEMA)

    def stream(
        self,
        topics: Sequence[str],
        start: str = "earliest",
        max_batch_records: int | None = None,
    ) -> DataFrame:
        """Stream the topics from their earliest or latest offsets."""
        options = self.source_options(topics, start, max_batch_records)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def append(self, records_df: DataFrame) -> None:
        """Write records to their topics with at-least-once delivery."""
        to_kafka(records_df).write.format("kafka").options(
            **self.client_options()
        ).save()
