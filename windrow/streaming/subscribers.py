"""Consume records for multiple consumer groups in a single pass, each from its own offsets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from windrow.functions.times import utc_now
from windrow.operators.decode import get_usable_messages
from windrow.operators.groups import filter_from_offsets, with_subscriptions_reached
from windrow.operators.offsets import get_offset_bounds
from windrow.operators.windows import (
    SUMMARY_FIELDS,
    summary_merge_aggregates,
    summarize_windows,
    build_window_reports,
)
from windrow.plans.joins import Lookup, join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.schemas import (
    PARTITION_KEY,
    READER_KEY,
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
    WINDOW_SECONDS,
)
from windrow.sources.batch_log import BatchLog
from windrow.sources.tables import read_parquet_or_empty
from windrow.streaming.base import MicroBatchJob, StreamJob
from windrow.streaming.replay import MAX_BATCH_BYTES, SLICE_COLUMN, replay

_DELIVERY_SCHEMA = StructType([StructField("group_name", StringType()), *RECORD_SCHEMA])


class TailSubscriptions:
    """Subscriptions that start at the latest offsets. Start offsets are persisted in ``folder`` across restarts."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "group_name string, topic string, partition_id long, next_offset long"
        self._starts = BatchLog(spark, f"{folder}/start_offsets", schema)

    def subscribe(self, subscriptions: DataFrame, end_offsets: DataFrame) -> None:
        """Start new subscriptions at each partition's current ``end_offset``. Existing ones are unchanged."""
        new_subscriptions = subscriptions.join(
            self.starts(), ["group_name", "topic"], "left_anti"
        )
        # An empty topic produces a row with a null partition, which still registers the subscription.
        start_offsets = new_subscriptions.join(
            end_offsets.withColumnRenamed("end_offset", "next_offset"), "topic", "left"
        )
        self._starts.commit((self._starts.last_batch() or 0) + 1, start_offsets)

    def starts(self) -> DataFrame:
        """Return each reader's ``next_offset``, with ``batch`` identifying the :meth:`subscribe` call that set it."""
        return self._starts.read_all()

    def deliveries(self, stream: DataFrame) -> DataFrame:
        """Fan out each record to every consumer group that receives it, adding ``group_name``."""
        start_offsets = self.starts().drop("batch")
        subscribed = join_lookup(
            stream, start_offsets.select("group_name", "topic").distinct(), ["topic"]
        )
        return filter_from_offsets(subscribed, start_offsets, READER_KEY)


def replay_from_tail(
    records: DataFrame, subscriptions: DataFrame, job: StreamJob
) -> None:
    """Replay captured records to a job whose subscriptions are created mid-stream.

    Each round advances every topic to its next subscription time, saves the start offsets, and restarts the
    job. The backlog before a topic's first subscription is never streamed: only its end offsets matter.
    """
    topic_window = Window.partitionBy("topic").orderBy("subscribed_at")
    ranked_subscriptions = checkpoint_rows(
        subscriptions.withColumn("turn", F.dense_rank().over(topic_window))
    )
    (max_rank,) = ranked_subscriptions.agg(F.zeroifnull(F.max("turn"))).first()
    sliced = with_subscriptions_reached(records, ranked_subscriptions, SLICE_COLUMN)
    backlog_bounds = checkpoint_rows(
        get_offset_bounds(sliced.filter(F.col(SLICE_COLUMN) == 0))
    )

    tail_subscriptions = TailSubscriptions(job.spark, job.folder)
    with replay(
        sliced.filter(F.col(SLICE_COLUMN) > 0), maxBytesPerTrigger=MAX_BATCH_BYTES
    ) as source:
        for rank in range(1, max_rank + 1):
            current_bounds = backlog_bounds.unionByName(
                get_offset_bounds(source.released())
            )
            end_offsets = current_bounds.groupBy(*PARTITION_KEY).agg(
                F.max("end_offset").alias("end_offset")
            )
            tail_subscriptions.subscribe(
                ranked_subscriptions.filter(F.col("turn") == rank), end_offsets
            )
            source.release(rank)
            job.drain(tail_subscriptions.deliveries(source.stream))


class DeliveryJob(StreamJob):
    """Stores the raw records that :class:`TailSubscriptions` delivers to each consumer group."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = stream.select(*_DELIVERY_SCHEMA.fieldNames()).writeStream.format(
            "parquet"
        )
        return {"delivered": writer.option("path", f"{self.folder}/delivered")}

    def delivered(self) -> DataFrame:
        """Return the rows delivered so far."""
        return read_parquet_or_empty(
            self.spark, f"{self.folder}/delivered", _DELIVERY_SCHEMA
        )


class GroupConsumer(MicroBatchJob):
    """Builds window reports per consumer group from the records at or above each reader's ``next_offset``.

    Offsets saved in ``folder`` take precedence over ``start_offsets``. Each batch commits its summaries before
    its offsets, so the committed offsets are never ahead of the reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start_offsets: DataFrame,
        window_seconds: int = WINDOW_SECONDS,
    ):
        super().__init__(spark, folder)
        self.window_seconds = window_seconds
        self._positions = _open_position_log(spark, folder)
        self._positions.commit(-1, start_offsets.withColumn("committed_at", utc_now()))
        self._starts = Lookup(self._positions.read(-1).drop("committed_at"))
        self._summaries = self._log(
            "summaries",
            f"group_name string, window_start timestamp_ntz, window_end timestamp_ntz, {SUMMARY_FIELDS}",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        unread = self._starts.join(batch, PARTITION_KEY).filter(
            F.col("msg_offset") >= F.col("next_offset")
        )
        summaries = summarize_windows(
            get_usable_messages(unread), ["group_name"], self.window_seconds
        )
        self._summaries.commit(batch_id, summaries)

        previous_offsets = self._positions.read(batch_id - 1).select(
            *READER_KEY, "next_offset"
        )
        candidate_offsets = previous_offsets.union(
            unread.select(*READER_KEY, F.col("msg_offset") + 1)
        )
        next_offsets = candidate_offsets.groupBy(*READER_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )
        self._positions.commit(
            batch_id, next_offsets.withColumn("committed_at", utc_now())
        )

    def reports(self) -> DataFrame:
        """Return one report per group and window, covering all records this job has consumed."""
        windows = self._summaries.read_all().groupBy(
            "group_name", "window_start", "window_end"
        )
        return build_window_reports(windows.agg(*summary_merge_aggregates()))


def read_saved_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reader's last offset saved in ``folder`` by :class:`GroupConsumer`, as ``offset_commits`` rows."""
    return _open_position_log(spark, folder).read_last()


def _open_position_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, f"{folder}/positions", TABLE_SCHEMAS["offset_commits"])
