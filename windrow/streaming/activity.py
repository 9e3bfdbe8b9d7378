"""Per-user aggregation and sessionization over a stream that may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from windrow.functions.times import epoch_micros, period_number, ntz_to_timestamp
from windrow.operators.decode import get_usable_messages
from windrow.schemas import ARRIVAL_ORDER
from windrow.sources.delta_table import DeltaTable
from windrow.streaming.base import MicroBatchJob, commit_stateful_batch

_USER_SCHEMA = (
    "uid string, messages long, first_seen timestamp_ntz, "
    "latest struct<arrived_at: timestamp_ntz, topic: string, partition_id: long, msg_offset: long, message: long>"
)
_SESSION_SCHEMA = (
    "uid string, session_start timestamp_ntz, session_end timestamp_ntz, messages long"
)


class UserTable(MicroBatchJob):
    """Upserts each user's message count and latest message, writing only the users present in each batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = DeltaTable(spark, f"{folder}/users", _USER_SCHEMA, _merge_by_user)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = get_usable_messages(batch_df).select(
            "uid",
            F.lit(1).alias("messages"),
            F.col("arrived_at").alias("first_seen"),
            F.struct(*ARRIVAL_ORDER, "message").alias("latest"),
        )
        self._table.add(batch_id, _merge_by_user(updates_df))

    def users(self) -> DataFrame:
        """Return the current activity summary for each user."""
        return self._table.read().select(
            "uid",
            "messages",
            "first_seen",
            F.col("latest.arrived_at").alias("last_seen"),
            F.col("latest.topic").alias("last_topic"),
            F.col("latest.message").alias("last_message"),
        )


def _merge_by_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid").agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("latest").alias("latest"),
    )


class SessionTracker(MicroBatchJob):
    """Groups each user's messages into sessions, which end after more than ``gap_seconds`` of inactivity.

    Without ``grace_seconds``, each batch stores partial sessions that are merged later, so a late message can
    still extend or bridge any sessions. With it, a session is written once, when the watermark closes it, and
    messages that arrive too late are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 60,
        grace_seconds: int | None = None,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.grace_seconds = grace_seconds
        self._stretches = DeltaTable(
            spark, f"{folder}/stretches", _SESSION_SCHEMA, self._joined
        )
        self._closed = self._log("sessions", _SESSION_SCHEMA)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        if self.grace_seconds is None:
            return super().writers(stream_df)
        sessions_df = (
            _to_single_message_sessions(stream_df)
            .withColumn("event_time", ntz_to_timestamp("session_start"))
            .withWatermark("event_time", f"{self.grace_seconds} seconds")
            .groupBy(
                "uid", F.session_window("event_time", f"{self.gap_seconds} seconds")
            )
            .agg(*_session_aggregates())
        )
        writer = sessions_df.writeStream.outputMode("append")
        return {
            "sessions": writer.foreachBatch(
                lambda rows, batch_id: commit_stateful_batch(
                    self._closed, batch_id, rows
                )
            )
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Messages in a gap-sized time bucket share a session, so pre-aggregate to one row per bucket to limit skew.
        bucket = period_number("session_start", self.gap_seconds)
        self._stretches.add(
            batch_id,
            _to_single_message_sessions(batch_df)
            .groupBy("uid", bucket)
            .agg(*_session_aggregates()),
        )

    def sessions(self) -> DataFrame:
        """Return all sessions so far, or only closed sessions if a grace period is set."""
        return (
            self._stretches.read()
            if self.grace_seconds is None
            else self._closed.read_all().drop("batch")
        )

    def _joined(self, partials_df: DataFrame) -> DataFrame:
        duration_micros = epoch_micros("session_end") - epoch_micros("session_start")
        timeout = F.make_interval(
            secs=duration_micros.cast("decimal(18,0)") / 1_000_000 + self.gap_seconds
        )
        sessions_df = partials_df.groupBy(
            "uid", F.session_window("session_start", timeout)
        ).agg(*_session_aggregates())
        return sessions_df.drop("session_window")


def _to_single_message_sessions(records_df: DataFrame) -> DataFrame:
    """Convert each usable message to a single-message session."""
    start, end = (
        F.col("arrived_at").alias(name) for name in ("session_start", "session_end")
    )
    return get_usable_messages(records_df).select(
        "uid", start, end, F.lit(1).alias("messages")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
    ]
