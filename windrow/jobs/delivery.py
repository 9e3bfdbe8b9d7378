"""Jobs that audit message delivery, latency and ordering."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import delivery, quality
from windrow.operators.decode import decode_text
from windrow.operators.offsets import get_offset_bounds
from windrow.operators.produce import publish
from windrow.plans.lineage import written
from windrow.schemas import POSITION_KEY
from windrow.sources.folders import prepare_output_folder
from windrow.sources.tables import read_table, read_tables
from windrow.sources.topics import TopicFolder


def delivery_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sent, received, lost, duplicated and unlogged messages per topic."""
    return delivery.reconcile(
        *read_tables(spark, data_dir, "outbound_messages", "topic_records")
    )


def lost_number_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of message numbers that each producer run needs to resend."""
    return delivery.find_lost_ranges(
        *read_tables(spark, data_dir, "outbound_messages", "topic_records")
    )


def resend_lost_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Republish lost messages to backfill topics and return the published records.

    The original send time is used as the arrival time, so consumers assign them to the windows they are missing from.
    Offsets continue from the end of the capture, so both datasets can be read together.
    """
    folder = prepare_output_folder(spark, "resend", output)
    topics = TopicFolder(spark, f"{folder}/topics")
    sends, records = read_tables(spark, data_dir, "outbound_messages", "topic_records")
    topics.continue_after(get_offset_bounds(records))
    lost_sends = delivery.find_lost_sends(sends, records)
    publish(topics, written(lost_sends, f"{folder}/lost"), f"{folder}/without_uid")
    return decode_text(topics.read()).select(
        *POSITION_KEY, "arrived_at", "payload_text"
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact send-to-arrival latency percentiles per topic and minute."""
    latencies = delivery.compute_send_latencies(
        *read_tables(spark, data_dir, "outbound_messages", "topic_records")
    )
    return delivery.compute_latency_percentiles(latencies)


def sequence_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition's sequence numbers for restarts, gaps, duplicates and reordering."""
    return quality.classify_sequence_steps(read_table(spark, data_dir, "topic_records"))
