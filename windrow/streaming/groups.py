"""Named consumer groups, whose committed offsets let one process resume where another stopped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import utc_now
from windrow.operators.groups import (
    OFFSET_RESETS,
    TAIL,
    filter_from_offsets,
    get_latest_commits,
)
from windrow.plans.lineage import checkpoint_rows
from windrow.schemas import PARTITION_KEY, TABLE_SCHEMAS
from windrow.sources import folders
from windrow.sources.kafka import KafkaTopics
from windrow.sources.tables import append_rows, read_parquet_or_empty
from windrow.sources.topics import TopicFolder


class ConsumerGroup:
    """Stores a group's offsets in the table at ``commits_path``, which uses the ``offset_commits`` schema.

    For partitions with no valid commit, ``offset_reset`` starts at the ``smallest`` offset or after the ``largest``.
    Batches must arrive in offset order, so limit their size with a throttle rather than by bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        commits_path: str,
        name: str,
        offset_reset: str = "smallest",
    ):
        if offset_reset not in OFFSET_RESETS:
            raise ValueError(
                f"offset_reset must be one of {OFFSET_RESETS}, not {offset_reset!r}"
            )
        self.spark = spark
        self.commits_path = commits_path
        self.name = name
        self.offset_reset = offset_reset

    def commits(self) -> DataFrame:
        """Read a snapshot of the offset commits for all groups."""
        return read_parquet_or_empty(
            self.spark, self.commits_path, TABLE_SCHEMAS["offset_commits"]
        )

    def positions(self) -> DataFrame:
        """Return the group's latest ``committed_offset`` for each partition."""
        return get_latest_commits(
            self.commits().filter(F.col("group_name") == self.name)
        ).drop("group_name")

    def commit(self, batch_df: DataFrame) -> None:
        """Commit offsets past all records in the batch, including invalid ones."""
        self._save(
            batch_df.groupBy(*PARTITION_KEY).agg(
                (F.max("msg_offset") + 1).alias("next_offset")
            )
        )

    def resume(
        self, topics: TopicFolder, job_folder: str, topic_names: Sequence[str] = ()
    ) -> DataFrame:
        """Return a stream of the group's unread records. Fully consumed appends are not scanned again."""
        end_offsets = (
            topics.ends().filter(F.col("topic").isin(*topic_names))
            if topic_names
            else topics.ends()
        )
        committed_offset = F.when(
            F.col("committed_offset") <= F.col("end_offset"), F.col("committed_offset")
        )
        fallback_offset = (
            F.col("end_offset") if self.offset_reset == TAIL else F.lit(-(1 << 63))
        )
        offsets = end_offsets.join(self.positions(), PARTITION_KEY, "left")
        offsets = checkpoint_rows(
            offsets.withColumn(
                "next_offset", F.coalesce(committed_offset, fallback_offset)
            )
        )
        if self.offset_reset == TAIL:
            # Without this commit, the next consumer would reset to a later end offset and skip the records in between.
            self._save(offsets.filter(committed_offset.isNull()))

        start_offsets = offsets.select(*PARTITION_KEY, "next_offset")
        start = folders.read_or_create_text(
            self.spark,
            f"{job_folder}/start",
            lambda: topics.first_unread(start_offsets),
        )
        return filter_from_offsets(
            topics.stream(topic_names, start=start), start_offsets, PARTITION_KEY
        )

    def resume_on_kafka(
        self,
        kafka: KafkaTopics,
        topic_names: Sequence[str],
        max_batch_records: int | None,
    ) -> DataFrame:
        """Like :meth:`resume`, for Kafka. The connector needs start offsets for all partitions, which the commits may
        not cover, so a group with commits but no checkpoint reads from the earliest offsets and skips consumed records.
        """
        start_offsets = checkpoint_rows(
            self.positions().withColumnRenamed("committed_offset", "next_offset")
        )
        start = (
            "latest"
            if self.offset_reset == TAIL and start_offsets.isEmpty()
            else "earliest"
        )
        return filter_from_offsets(
            kafka.stream(topic_names, start, max_batch_records),
            start_offsets,
            PARTITION_KEY,
        )

    def _save(self, offsets: DataFrame) -> None:
        name = F.lit(self.name).alias("group_name")
        now = utc_now().alias("committed_at")
        # Write one row per partition to a single file, so the commit is atomic.
        append_rows(
            offsets.select(name, *PARTITION_KEY, "next_offset", now).repartition(1),
            self.commits_path,
        )
