"""Retention and file compaction for stored topics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import utc_time
from windrow.functions.wire import byte_count
from windrow.operators.groups import get_latest_commits
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.sizing import estimate_row_bytes, repartition_by_range
from windrow.schemas import PARTITION_KEY, POSITION_KEY
from windrow.sources.topics import TopicFolder


def expire_records(
    topics: TopicFolder, commits: DataFrame, cutoff: datetime | str
) -> DataFrame:
    """Delete expired records from each partition and compact the rest into a few sorted files.

    A record expires if it and all lower offsets arrived before ``cutoff``, but is held back if it is at or above
    any consumer group's latest commit. Returns per-partition statistics on expired, held and retained records.
    """
    as_of = topics.last_append()
    records = topics.read()
    offset = F.col("msg_offset")
    recent_offsets = records.filter(F.col("arrived_at") >= utc_time(cutoff)).select(
        *PARTITION_KEY, offset.alias("old_until")
    )
    retention_bounds = (
        recent_offsets.unionByName(
            get_latest_commits(commits), allowMissingColumns=True
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("old_until").alias("old_until"),
            F.min("committed_offset").alias("needed_from"),
        )
    )
    records_with_bounds = join_lookup(records, retention_bounds, PARTITION_KEY, "left")
    is_past_retention = F.isnull("old_until") | (offset < F.col("old_until"))
    is_expired = is_past_retention & (
        F.isnull("needed_from") | (offset < F.col("needed_from"))
    )
    expiry_stats = checkpoint_rows(
        records_with_bounds.groupBy(*PARTITION_KEY).agg(
            F.count_if(is_expired).alias("expired_records"),
            F.sum(F.when(is_expired, byte_count("payload"))).alias("expired_bytes"),
            F.count_if(is_past_retention & ~is_expired).alias("held_records"),
            F.sum(F.when(~is_expired, estimate_row_bytes(records))).alias("kept_bytes"),
        )
    )
    (retained_bytes,) = expiry_stats.agg(F.zeroifnull(F.sum("kept_bytes"))).first()
    compacted = repartition_by_range(
        records_with_bounds.filter(~is_expired), POSITION_KEY, retained_bytes
    )
    topics.replace(compacted.sortWithinPartitions(*POSITION_KEY), as_of)

    retained_by_partition = topics.read().groupBy(*PARTITION_KEY)
    retained_stats = retained_by_partition.agg(
        F.count("*").alias("kept_records"), F.min(offset).alias("first_offset")
    )
    count_cols = ["expired_records", "expired_bytes", "held_records"]
    return (
        topics.ends()
        .join(expiry_stats, PARTITION_KEY, "left")
        .join(retained_stats, PARTITION_KEY, "left")
        .fillna(0, [*count_cols, "kept_records"])
        .select(
            *PARTITION_KEY, *count_cols, "end_offset", "kept_records", "first_offset"
        )
    )
