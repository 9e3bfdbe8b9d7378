"""Jobs that analyze partition offsets and consumer group progress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import groups, offsets, reads
from windrow.operators.retention import expire_records
from windrow.schemas import BATCH_SECONDS
from windrow.sources.folders import prepare_output_folder
from windrow.sources.tables import read_table, read_tables
from windrow.sources.topics import TopicFolder


def offset_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in a capture before replaying it."""
    return offsets.offset_holes(read_table(spark, data_dir, "topic_records"))


def batch_offset_ranges(
    spark: SparkSession, data_dir: str, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute each consumer batch's offset range per partition, so that any batch can be replayed."""
    return offsets.compute_batch_ranges(
        read_table(spark, data_dir, "topic_records"), batch_seconds
    )


def topic_range_replay(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-05-31 23:30:00",
    end: str = "2025-06-01 00:30:00",
) -> DataFrame:
    """Replay each partition between the offsets that correspond to the start and end timestamps."""
    return offsets.replay_range(
        read_table(spark, data_dir, "topic_records"), start, end
    ).drop("msg_key")


def lateness_by_delay(
    spark: SparkSession,
    data_dir: str,
    delays_seconds: Sequence[int] = (0, 5, 10, 30, 60, 300, 900),
) -> DataFrame:
    """Count the late records each candidate grace period would drop, to help choose when windows close."""
    return offsets.compute_lateness_by_grace(
        read_table(spark, data_dir, "topic_records"), delays_seconds
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag for every subscribed partition."""
    return groups.compute_consumer_lag(
        *read_tables(
            spark, data_dir, "topic_records", "subscriptions", "offset_commits"
        )
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag at every commit and flag offset rewinds."""
    return groups.compute_lag_history(
        *read_tables(spark, data_dir, "topic_records", "offset_commits")
    )


def consumer_outages(
    spark: SparkSession, data_dir: str, min_seconds: int = 60
) -> DataFrame:
    """List intervals in which a consumer group fetched nothing from a topic, including ongoing outages."""
    return groups.find_outages(read_table(spark, data_dir, "fetch_ranges"), min_seconds)


def commit_safety_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare commits with fetches to measure how much a consumer group would lose or reprocess after a crash."""
    return groups.assess_commit_safety(
        *read_tables(spark, data_dir, "offset_commits", "fetch_ranges")
    )


def consumer_read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each consumer group read once, reread, skipped or has not read yet."""
    return reads.audit_reads(
        *read_tables(spark, data_dir, "topic_records", "subscriptions", "fetch_ranges")
    )


def approx_read_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the latency from record arrival to first read by each consumer group."""
    return reads.compute_wait_quantiles(
        reads.compute_first_read_waits(
            *read_tables(spark, data_dir, "topic_records", "fetch_ranges")
        )
    )


def consumer_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a topic's consumer groups pairwise: the records both read, which read first, and the lead time."""
    return reads.head_to_head(
        *read_tables(spark, data_dir, "topic_records", "subscriptions", "fetch_ranges")
    )


def topic_store_retention(
    spark: SparkSession,
    data_dir: str,
    before: str = "2025-06-01 00:30:00",
    output: str | None = None,
) -> DataFrame:
    """Store the topics, expire old records that no consumer group still needs, and summarize each partition."""
    topics = TopicFolder(
        spark, f"{prepare_output_folder(spark, 'retention', output)}/topics"
    )
    topics.append(
        offsets.deduplicate_in_log_order(read_table(spark, data_dir, "topic_records"))
    )
    return expire_records(topics, read_table(spark, data_dir, "offset_commits"), before)
