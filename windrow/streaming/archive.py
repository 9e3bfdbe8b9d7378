"""Durable, deduplicated copies of the topics, either raw or decoded.

Each batch appends only the offsets missing from the target. This makes writes idempotent and detects
duplicates of any age without unbounded streaming state. Duplicates share the same arrival time, so
each batch scans only the hourly partitions it touches.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.operators.decode import OK, decode_records
from windrow.operators.offsets import (
    deduplicate_in_log_order,
    filter_new_records,
    filter_not_in_bitmap,
)
from windrow.plans.counting import build_bitmap
from windrow.plans.lineage import staged
from windrow.schemas import PARTITION_KEY, POSITION_KEY, QUARANTINE_SCHEMA
from windrow.sources.tables import (
    append_rows,
    get_partition_paths,
    read_parquet_or_empty,
)
from windrow.sources.topics import (
    TOPIC_DIR,
    TopicFolder,
    escape_partition_value,
    topic_dir,
)
from windrow.streaming.base import MicroBatchJob

_POSITION_SCHEMA = "topic string, partition_id long, msg_offset long"
_MESSAGE_SCHEMA = f"{_POSITION_SCHEMA}, arrived_at timestamp_ntz, raw string, message long, uid string"
_MESSAGE_COLUMNS = [*POSITION_KEY, "arrived_at", "raw", "message", "uid"]
_SEEN_OFFSETS_SCHEMA = (
    "topic string, partition_id long, word long, bits long, batch long"
)
_PARTITION_COLUMNS = [TOPIC_DIR, "hour"]


class Mirror(MicroBatchJob):
    """Replicates records byte for byte into ``copy``, a topic folder that consumers can read.

    Each batch's offsets are stored in a bitmap partitioned by hour, so deduplication never scans the replica.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.copy = TopicFolder(spark, f"{folder}/topics")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_path = f"{self.folder}/seen"
        batch_bitmap = build_bitmap(
            batch_df.withColumn("hour", _arrival_hour()),
            [*PARTITION_KEY, "hour"],
            "msg_offset",
        )
        append_rows(
            batch_bitmap.withColumn("batch", F.lit(batch_id).cast("long")),
            seen_path,
            ["hour"],
        )
        if self.copy.last_label() != f"batch {batch_id}":
            hours = get_partition_paths(
                batch_df.select(_arrival_hour().alias("hour")).distinct()
            )
            seen_bitmaps = read_parquet_or_empty(
                self.spark,
                [f"{seen_path}/{hour}" for hour in hours],
                _SEEN_OFFSETS_SCHEMA,
            )
            grouped_words = seen_bitmaps.filter(F.col("batch") < batch_id).groupBy(
                *PARTITION_KEY, "word"
            )
            new_records = filter_not_in_bitmap(
                grouped_words.agg(F.bit_or("bits").alias("bits")), batch_df
            )
            self.copy.append(
                deduplicate_in_log_order(new_records), label=f"batch {batch_id}"
            )


class Archive(MicroBatchJob):
    """Writes valid records to a message table partitioned by topic and hour, and quarantines the rest by hour."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_path = f"{self.folder}/messages"
        quarantine_path = f"{self.folder}/quarantine"
        partition_cols = {TOPIC_DIR: topic_dir(F.col("topic")), "hour": _arrival_hour()}
        topic_hours = batch_df.select("topic", _arrival_hour().alias("hour")).distinct()
        partitions = get_partition_paths(
            topic_hours.select(
                escape_partition_value(partition_cols[TOPIC_DIR]).alias(TOPIC_DIR),
                "hour",
            )
        )
        paths = [f"{messages_path}/{partition}" for partition in partitions]
        paths += {
            f"{quarantine_path}/{partition.partition('/')[2]}"
            for partition in partitions
        }

        new_records = deduplicate_in_log_order(
            filter_new_records(
                read_parquet_or_empty(self.spark, paths, _POSITION_SCHEMA), batch_df
            )
        )
        with staged(new_records) as records:
            decoded = decode_records(records, "keep").withColumns(partition_cols)
            is_valid = F.col("status") == OK
            append_rows(
                decoded.filter(is_valid).select(*_MESSAGE_COLUMNS, *_PARTITION_COLUMNS),
                messages_path,
                _PARTITION_COLUMNS,
            )
            append_rows(
                decoded.filter(~is_valid).select(*QUARANTINE_SCHEMA.names, "hour"),
                quarantine_path,
                ["hour"],
            )

    def messages(self) -> DataFrame:
        """Read the message table."""
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/messages", _MESSAGE_SCHEMA
        ).select(*_MESSAGE_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Read the quarantine table, which holds each record's original bytes, position and status."""
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA
        ).select(*QUARANTINE_SCHEMA.names)


def _arrival_hour() -> Column:
    """Format the arrival hour as a partition value. Casting ``timestamp_ntz`` to string is time zone independent."""
    return F.replace(
        F.substring_index(F.col("arrived_at").cast("string"), ":", 1),
        F.lit(" "),
        F.lit("T"),
    )
