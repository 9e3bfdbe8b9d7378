"""Partition offset operations: bounds, timestamp lookups, gaps, batch ranges and lateness."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import period_start, seconds, utc_time
from windrow.plans.counting import (
    bit_index,
    build_bitmap,
    bits_below,
    explode_consecutive_runs,
    word_index,
)
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.ordered import max_before, sum_before, with_running_aggregates
from windrow.plans.sizing import estimate_row_bytes, repartition_by_range
from windrow.schemas import BATCH_SECONDS, PARTITION_KEY, POSITION_KEY, WINDOW_SECONDS

_DUPLICATE_SKEW_THRESHOLD = 10_000


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by log position."""
    return records.dropDuplicates(POSITION_KEY)


def measure_records(records: DataFrame) -> tuple[int, bool]:
    """Return the estimated in-memory size in bytes and whether duplicate skew could overload a single task."""
    word_stats = records.groupBy(*PARTITION_KEY, word_index(F.col("msg_offset"))).agg(
        F.count("*").alias("rows"), F.sum(estimate_row_bytes(records)).alias("bytes")
    )
    estimated_bytes, max_rows_per_word = word_stats.agg(
        F.zeroifnull(F.sum("bytes")), F.zeroifnull(F.max("rows"))
    ).first()
    return estimated_bytes, max_rows_per_word > _DUPLICATE_SKEW_THRESHOLD


def deduplicate_in_log_order(records: DataFrame) -> DataFrame:
    """Deduplicate records and range-partition them by log position into balanced, size-bounded tasks.

    Writing the result by topic produces a small number of sorted files. Both steps share one shuffle, unless
    the offsets show duplicate skew, in which case records are also deduplicated before repartitioning.
    """
    estimated_bytes, has_duplicate_skew = measure_records(records)
    if has_duplicate_skew:
        records = deduplicate_records(records)
    return deduplicate_records(
        repartition_by_range(records, POSITION_KEY, estimated_bytes)
    )


def filter_new_records(existing_records: DataFrame, records: DataFrame) -> DataFrame:
    """Keep records whose log position is not in ``existing_records``, using a bitmap lookup."""
    return filter_not_in_bitmap(
        build_bitmap(existing_records, PARTITION_KEY, "msg_offset"), records
    )


def filter_not_in_bitmap(bitmap: DataFrame, records: DataFrame) -> DataFrame:
    """Keep records whose offset is not set in their partition's ``bitmap``."""
    offset = F.col("msg_offset")
    joined = join_lookup(
        records.withColumn("word", word_index(offset)),
        bitmap,
        [*PARTITION_KEY, "word"],
        "left",
    )
    return joined.filter(F.getbit(F.zeroifnull("bits"), bit_index(offset)) == 0).select(
        *records.columns
    )


def with_record_index(records: DataFrame, output_col: str) -> DataFrame:
    """Add each record's zero-based dense rank by offset within its partition. Only the offset bitmap is sorted."""
    offset = F.col("msg_offset")
    bitmap = checkpoint_rows(build_bitmap(records, PARTITION_KEY, "msg_offset"))
    cumulative_counts = with_running_aggregates(
        bitmap,
        PARTITION_KEY,
        F.col("word"),
        {"before": sum_before(F.bit_count("bits"))},
    )
    joined = join_lookup(
        records.withColumn("word", word_index(offset)),
        cumulative_counts,
        [*PARTITION_KEY, "word"],
    )
    index = F.col("before") + F.bit_count(bits_below(F.col("bits"), offset))
    return joined.select(*records.columns, index.alias(output_col))


def with_payloads(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Join ``payload`` onto the distinct rows of ``positions`` without shuffling unmatched payloads."""
    return join_lookup(
        records.select(*POSITION_KEY, "payload"), positions, POSITION_KEY
    ).distinct()


def get_offset_bounds(records: DataFrame) -> DataFrame:
    """Return each partition's inclusive ``start_offset`` and exclusive ``end_offset``."""
    return records.groupBy(*PARTITION_KEY).agg(
        F.min("msg_offset").alias("start_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )


def with_cutoffs_reached(
    records: DataFrame, cutoff_times: Sequence[datetime | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the number of ``cutoff_times`` that the partition's log has reached at each record.

    A log reaches a time at the lowest offset with a timestamp at or after it, as in a broker's offset
    lookup by timestamp. All higher offsets are past the cutoff regardless of their own timestamps.
    """
    if not cutoff_times:
        return records.withColumn(output_col, F.lit(0))
    arrived_at = F.col("arrived_at")
    offset = F.col("msg_offset")
    timestamps = [utc_time(time) for time in cutoff_times]
    cutoff_aggs = {
        f"_cut{index}": F.min(F.when(arrived_at >= timestamp, offset))
        for index, timestamp in enumerate(timestamps)
    }
    cutoff_offsets = (
        records.filter(arrived_at >= F.array_min(F.array(*timestamps)))
        .groupBy(*PARTITION_KEY)
        .agg(
            *[
                min_offset.alias(cutoff_col)
                for cutoff_col, min_offset in cutoff_aggs.items()
            ]
        )
    )
    reached_count = sum(
        F.when(offset >= F.col(cutoff_col), 1).otherwise(0)
        for cutoff_col in cutoff_aggs
    )
    return (
        join_lookup(records, cutoff_offsets, PARTITION_KEY, "left")
        .withColumn(output_col, reached_count)
        .drop(*cutoff_aggs)
    )


def replay_range(
    records: DataFrame, start: datetime | str, end: datetime | str
) -> DataFrame:
    """Return deduplicated records between the cutoff offsets for ``start`` (inclusive) and ``end`` (exclusive)."""
    records_in_range = with_cutoffs_reached(records, [start, end], "_passed").filter(
        (F.col("_passed") == 1) & (utc_time(start) < utc_time(end))
    )
    # The offset range already implies this predicate, but it lets the scan skip later files.
    return deduplicate_records(
        records_in_range.filter(F.col("arrived_at") < utc_time(end)).drop("_passed")
    )


def offset_holes(records: DataFrame) -> DataFrame:
    """Find offset gaps within each partition, with the arrival times before and after each gap."""
    offset = F.col("msg_offset")
    previous_record = max_before(F.struct("msg_offset", "arrived_at"))
    first_missing = F.col("below.msg_offset") + 1
    return (
        with_running_aggregates(
            records.select(*POSITION_KEY, "arrived_at").distinct(),
            PARTITION_KEY,
            offset,
            {"below": previous_record},
        )
        .filter(first_missing < offset)
        .select(
            *PARTITION_KEY,
            first_missing.alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - first_missing).alias("missing_offsets"),
            F.col("below.arrived_at").alias("before_at"),
            F.col("arrived_at").alias("after_at"),
        )
    )


def compute_arrival_runs(records: DataFrame, resolution_seconds: int) -> DataFrame:
    """Run-length encode consecutive offsets that arrived in the same time bucket of ``resolution_seconds``.

    Each run has its first ``msg_offset``, its count of distinct ``records``, and the bucket start as
    ``arrived_at``. Higher-throughput partitions produce longer runs.
    """
    bucketed = records.withColumn(
        "arrived_at", period_start("arrived_at", resolution_seconds)
    )
    return explode_consecutive_runs(
        build_bitmap(bucketed, [*PARTITION_KEY, "arrived_at"], "msg_offset"),
        "msg_offset",
        "records",
    )


def with_high_watermark(runs: DataFrame) -> DataFrame:
    """Add ``high_water`` to arrival runs: the latest arrival time at any lower offset in the partition."""
    return with_running_aggregates(
        runs,
        PARTITION_KEY,
        F.col("msg_offset"),
        {"high_water": max_before(F.col("arrived_at"))},
    )


def compute_batch_ranges(
    records: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Compute each batch's offset range. A record is readable once it and all preceding records have arrived."""
    return (
        with_high_watermark(compute_arrival_runs(records, batch_seconds))
        .groupBy(
            *PARTITION_KEY, F.greatest("arrived_at", "high_water").alias("batch_start")
        )
        .agg(
            F.min("msg_offset").alias("from_offset"),
            F.max(F.col("msg_offset") + F.col("records")).alias("until_offset"),
            F.sum("records").alias("records"),
        )
    )


def with_lateness(runs: DataFrame, window_seconds: int) -> DataFrame:
    """Add ``window_start`` and ``overdue`` (the high watermark minus the window end) to arrival runs.

    The runs' resolution must divide the window length and every grace period that will be tested.
    """
    windowed = with_high_watermark(runs).withColumn(
        "window_start", period_start("arrived_at", window_seconds)
    )
    return windowed.withColumn(
        "overdue", F.col("high_water") - F.col("window_start") - seconds(window_seconds)
    )


def is_late(grace_seconds: int) -> Column:
    """Return whether a row from :func:`with_lateness` arrived after its window's grace period expired."""
    return F.coalesce(F.col("overdue") >= seconds(grace_seconds), F.lit(False))


def compute_lateness_by_grace(
    records: DataFrame,
    grace_periods_seconds: Sequence[int],
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Count the late records and affected windows for each topic and candidate grace period."""
    runs = compute_arrival_runs(
        records, math.gcd(window_seconds, *grace_periods_seconds)
    )
    total_records = F.sum("records")
    late_cols = {
        grace: f"late_{index}" for index, grace in enumerate(grace_periods_seconds)
    }
    late_counts = [
        F.sum(F.when(is_late(grace), F.col("records"))).alias(name)
        for grace, name in late_cols.items()
    ]
    grace_stats = [
        F.struct(
            F.lit(grace).cast("long").alias("delay_seconds"),
            total_records.alias("records"),
            F.zeroifnull(F.sum(name)).alias("late_records"),
            (F.zeroifnull(F.sum(name)) / total_records).alias("late_share"),
            F.count(name).alias("affected_windows"),
        )
        for grace, name in late_cols.items()
    ]
    return (
        with_lateness(runs, window_seconds)
        .groupBy("topic", "window_start")
        .agg(total_records.alias("records"), *late_counts)
        .groupBy("topic")
        .agg(F.array(*grace_stats).alias("outcomes"))
        .select("topic", F.inline("outcomes"))
    )
