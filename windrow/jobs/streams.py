"""Streaming jobs that run over captured topics."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import period_start
from windrow.operators.groups import TAIL
from windrow.plans.counting import count_records
from windrow.plans.lineage import written
from windrow.schemas import BATCH_SECONDS, PARTITION_KEY, WINDOW_SECONDS
from windrow.sources.folders import prepare_output_folder, scratch_folder
from windrow.sources.tables import read_table
from windrow.streaming.activity import SessionTracker, UserTable
from windrow.streaming.archive import Archive, Mirror
from windrow.streaming.consumer import ReportConsumer
from windrow.streaming.lateness import LateRouter
from windrow.streaming.monitors import BatchMonitor, DeliveryMonitor, StallMonitor
from windrow.streaming.replay import (
    compute_slice_cutoffs,
    slice_by_offset,
    slice_by_time,
    replay_slices,
    replay_capture,
    replay,
)
from windrow.streaming.retries import RetryFilter
from windrow.streaming.subscribers import DeliveryJob, replay_from_tail
from windrow.streaming.throttle import Throttle

# Maximum records per second that a rate-limited consumer reads from one partition.
_PARTITION_RATE = 10_000


def stream_window_by_uid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update per-user window reports from the stream, including late records."""
    output_dir = prepare_output_folder(spark, "by-uid", output)
    consumer = ReportConsumer(
        spark, output_dir, keys=["uid"], grace_seconds=None, on_unusable="drop"
    )
    replay_capture(data_dir, consumer)
    return consumer.reports().select(
        "window_start", "uid", "processed_messages", "message_example", "processing_ms"
    )


def stream_window_sliding(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = BATCH_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update sliding window reports from the stream, including late records."""
    output_dir = prepare_output_folder(spark, "sliding", output)
    consumer = ReportConsumer(
        spark,
        output_dir,
        (),
        window_seconds,
        slide_seconds,
        grace_seconds=None,
        on_unusable="drop",
    )
    replay_capture(data_dir, consumer)
    return consumer.reports().select(
        "window_start", "window_end", "processed_messages", "message_example"
    )


def stream_topic_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mirror the topics byte for byte, writing each record exactly once, and return the copy."""
    mirror = Mirror(spark, prepare_output_folder(spark, "mirror", output))
    replay_capture(data_dir, mirror)
    return mirror.copy.read()


def stream_topic_tail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver raw records appended after subscription to each subscriber that starts at the latest offset."""
    delivery = DeliveryJob(spark, prepare_output_folder(spark, "tail", output))
    subscriptions = read_table(spark, data_dir, "subscriptions").filter(
        F.col("offset_reset") == TAIL
    )
    replay_from_tail(
        read_table(spark, data_dir, "topic_records"), subscriptions, delivery
    )
    return delivery.delivered().drop("msg_key")


def stream_rate_limited(
    spark: SparkSession,
    data_dir: str,
    cap: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Drain a backlog at no more than ``cap`` records per partition per batch, and list what each batch read.

    The default cap is 50,000 or a quarter of the largest partition (rounded up), whichever is smaller.
    """
    records = read_table(spark, data_dir, "topic_records")
    if cap is None:
        (max_partition_records,) = (
            count_records(records, PARTITION_KEY).agg(F.max("records")).first()
        )
        cap = min(
            _PARTITION_RATE * BATCH_SECONDS, math.ceil((max_partition_records or 1) / 4)
        )
    monitor = BatchMonitor(spark, prepare_output_folder(spark, "rate-limited", output))
    with scratch_folder(spark, "throttle") as throttle_dir:
        throttle = Throttle(spark, throttle_dir, cap)
        throttle.process(records, 0)
        monitor.drain(throttle.stream)
    return monitor.batches()


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topics into a message table and a quarantine table, and count both per topic and hour."""
    archive = Archive(spark, prepare_output_folder(spark, "archive", output))
    replay_slices(
        slice_by_offset(read_table(spark, data_dir, "topic_records")), archive
    )
    ingested = archive.messages().unionByName(
        archive.quarantined(), allowMissingColumns=True
    )
    return ingested.groupBy(
        "topic", period_start("arrived_at", 3600).alias("hour_start")
    ).agg(
        F.count("uid").alias("stored_messages"),
        F.count("status").alias("quarantined_records"),
        F.count_distinct("uid").alias("distinct_uids"),
    )


def stream_late_routing(
    spark: SparkSession,
    data_dir: str,
    grace_seconds: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Close windows after a grace period, route late records to ``late``, and count on-time and late records."""
    router = LateRouter(
        spark, prepare_output_folder(spark, "late-routing", output), grace_seconds
    )
    replay_slices(slice_by_offset(read_table(spark, data_dir, "topic_records")), router)
    return router.counts()


def stream_retry_dedup(
    spark: SparkSession,
    data_dir: str,
    retry_seconds: int = 120,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate producer retries, but keep messages whose sequence numbers are reused after a restart."""
    retry_filter = RetryFilter(
        spark, prepare_output_folder(spark, "retries", output), retry_seconds
    )
    replay_slices(
        slice_by_time(read_table(spark, data_dir, "topic_records")), retry_filter
    )
    return retry_filter.kept()


def stream_uid_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each user's message count and latest message."""
    table = UserTable(spark, prepare_output_folder(spark, "users", output))
    replay_capture(data_dir, table)
    return table.users()


def stream_uid_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 60, output: str | None = None
) -> DataFrame:
    """Group each user's messages into sessions separated by an inactivity gap."""
    tracker = SessionTracker(
        spark, prepare_output_folder(spark, "sessions", output), gap_seconds
    )
    replay_capture(data_dir, tracker)
    return tracker.sessions()


def stream_stall_alerts(
    spark: SparkSession,
    data_dir: str,
    silence_seconds: int = 60,
    output: str | None = None,
) -> DataFrame:
    """Alert on stalled partitions, which window reports miss because empty windows produce no output."""
    monitor = StallMonitor(
        spark, prepare_output_folder(spark, "stalls", output), silence_seconds
    )
    replay_slices(
        slice_by_time(
            read_table(spark, data_dir, "topic_records").select(
                *PARTITION_KEY, "arrived_at"
            )
        ),
        monitor,
    )
    return monitor.alerts()


def stream_delivery_timeouts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match the send log stream against the topic stream, and flag sends not delivered within one window."""
    monitor = DeliveryMonitor(spark, prepare_output_folder(spark, "timeouts", output))
    records = read_table(spark, data_dir, "topic_records")
    cutoffs = compute_slice_cutoffs(records)
    with (
        replay(
            slice_by_time(
                read_table(spark, data_dir, "outbound_messages"), cutoffs, "sent_at"
            )
        ) as sends,
        replay(slice_by_time(records, cutoffs)) as arrivals,
    ):
        for slice_index in range(len(cutoffs) + 1):
            sends.release(slice_index)
            arrivals.release(slice_index)
            monitor.drain(monitor.merged(sends.stream, arrivals.stream))
    return written(monitor.undelivered(), f"{monitor.folder}/undelivered")
