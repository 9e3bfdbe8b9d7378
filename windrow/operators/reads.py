"""Match consumer fetches to the records they returned.

Fetches are never range-joined to records: an offset range can span billions of missing offsets, and any
number of ranges can cover one record. Instead, offsets are packed into a bitmap with cumulative
counts, and only the start and end offsets of each fetch are looked up in it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.numbers import percentile_rank
from windrow.functions.times import epoch_millis, millis_between, period_start
from windrow.functions.wire import decode_utf8
from windrow.operators.decode import get_usable_messages
from windrow.operators.offsets import measure_records, with_payloads
from windrow.plans.counting import (
    WORD_BITS,
    bit_index,
    count_set_bits,
    build_bitmap,
    bits_below,
    bits_from,
    lowest_set_bit,
    word_index,
)
from windrow.plans.joins import join_large, join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.ordered import min_after, sum_before, with_running_aggregates
from windrow.plans.ranges import split_into_aligned_ranges, expand_range
from windrow.plans.sizing import repartition_by_hash
from windrow.schemas import PARTITION_KEY, POSITION_KEY, READER_KEY, WINDOW_SECONDS

# Memory per (group, record) read, across the partial and final aggregates combined.
_BYTES_PER_READ = 256


def build_read_time_reports(
    records: DataFrame, fetches: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Build each group's window reports by fetch time. A record is counted once per fetch that returned it."""
    first_read = F.struct(
        "fetched_at",
        "fetch_id",
        *PARTITION_KEY,
        F.col("first_offset").alias("msg_offset"),
    )
    summaries = (
        _locate_fetch_bounds(
            fetches, _build_offset_bitmap(get_usable_messages(records), fetches)
        )
        .groupBy(
            "group_name",
            period_start("fetched_at", window_seconds).alias("window_start"),
        )
        .agg(
            F.sum(F.col("until_index") - F.col("from_index")).alias(
                "processed_messages"
            ),
            F.min(first_read).alias("first_read"),
        )
        .select("group_name", "window_start", "processed_messages", "first_read.*")
    )
    expected_ms = F.lit(window_seconds * 1000).cast("long")
    return with_payloads(summaries, records).select(
        "group_name",
        "window_start",
        "processed_messages",
        decode_utf8(F.col("payload")).alias("message_example"),
        (epoch_millis("window_start") + expected_ms - epoch_millis("fetched_at")).alias(
            "processing_ms"
        ),
        expected_ms.alias("expected_ms"),
    )


def audit_reads(
    records: DataFrame, subscriptions: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Count the records in each reader's partition that it read once, reread, skipped or has yet to read."""
    bitmap = _build_offset_bitmap(records, fetches)
    boundaries = checkpoint_rows(
        _locate_fetch_bounds(fetches, bitmap)
        .select(
            *READER_KEY,
            F.stack(F.lit(2), "from_index", F.lit(1), "until_index", F.lit(-1)).alias(
                "index", "step"
            ),
        )
        .groupBy(*READER_KEY, "index")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    index = F.col("index")
    depth_before = F.col("open_fetches")
    depth_after = depth_before + F.col("step")

    def count_read_at_least(min_reads: int) -> Column:
        # The total length of the intervals is the sum of their ends minus the sum of their starts.
        return F.sum(
            index
            * (
                (depth_before >= min_reads).cast("int")
                - (depth_after >= min_reads).cast("int")
            )
        )

    coverage = (
        with_running_aggregates(
            boundaries, READER_KEY, index, {"open_fetches": sum_before(F.col("step"))}
        )
        .groupBy(*READER_KEY)
        .agg(
            count_read_at_least(1).alias("read"),
            count_read_at_least(2).alias("read_again"),
            F.max(index).alias("reached"),
        )
    )
    return (
        bitmap.groupBy(*PARTITION_KEY)
        .agg(count_set_bits().alias("records"))
        .filter(F.col("records") > 0)
        .join(subscriptions, "topic")
        .join(coverage, READER_KEY, "left")
        .fillna(0, ["read", "read_again", "reached"])
        .select(
            *READER_KEY,
            (F.col("read") - F.col("read_again")).alias("read_once"),
            "read_again",
            (F.col("reached") - F.col("read")).alias("skipped"),
            (F.col("records") - F.col("reached")).alias("pending"),
        )
    )


def get_first_reads(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return ``arrived_at`` and the earliest ``fetched_at`` for each group and record it read.

    Overlapping fetches are first split into aligned ranges and deduplicated to limit join fan-out. The task
    count scales with the number of records and reads, which keeps memory per task bounded.
    """
    bitmap = _build_offset_bitmap(records, fetches)
    range_start = F.col("from_place")
    range_end = F.col("until_place")
    word_start = F.col("word_no") * WORD_BITS
    aligned_ranges = (
        split_into_aligned_ranges(
            _locate_fetch_bounds(fetches, bitmap),
            "from_place",
            "until_place",
            WORD_BITS,
        )
        .groupBy(*READER_KEY, "from_place", "until_place")
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    ranges_by_word = expand_range(
        aligned_ranges,
        word_index(range_start),
        word_index(range_end - 1) + 1,
        "word_no",
    ).join(
        bitmap.select(*PARTITION_KEY, "word_no", "word"), [*PARTITION_KEY, "word_no"]
    )
    offset = F.col("msg_offset")
    join_keys = ["word", *PARTITION_KEY]
    arrivals = records.select(
        *POSITION_KEY, "arrived_at", word_index(offset).alias("word")
    )
    estimated_bytes, has_duplicate_skew = measure_records(arrivals)
    estimated_bytes += _estimate_max_first_reads(fetches, bitmap) * _BYTES_PER_READ
    if has_duplicate_skew:
        arrivals = arrivals.distinct()
    return (
        join_large(
            repartition_by_hash(arrivals, join_keys, estimated_bytes),
            repartition_by_hash(ranges_by_word, join_keys, estimated_bytes),
            join_keys,
        )
        .filter((word_start + bit_index(offset)).between(range_start, range_end - 1))
        .groupBy(*READER_KEY, "word", "msg_offset")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.min("fetched_at").alias("fetched_at"),
        )
    )


def compute_first_read_waits(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute ``wait_ms``, the latency from arrival to first fetch, for each group and record it read."""
    wait_ms = millis_between("arrived_at", "fetched_at")
    return get_first_reads(records, fetches).select(
        *READER_KEY, "msg_offset", wait_ms.alias("wait_ms")
    )


def head_to_head(
    records: DataFrame, subscriptions: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Compare each pair of groups on a topic: records read by both or only one, which read first, and the median lead.

    Each record's readers are compared locally, so only counts per group pair and lead time are shuffled.
    The comparison runs in the tasks of :func:`get_first_reads`, whose count scales with the groups per record.
    """
    topic_groups = subscriptions.select("topic", "group_name")
    pair_keys = ["topic", "group_a", "group_b"]
    first_reads = get_first_reads(
        records, join_lookup(fetches, topic_groups, topic_groups.columns, "left_semi")
    )
    # Self-pairs give each group's total read count.
    lead_histogram = checkpoint_rows(
        first_reads.groupBy("word", *POSITION_KEY)
        .agg(F.collect_list(F.struct("group_name", "fetched_at")).alias("readers"))
        .withColumn("a", F.explode("readers"))
        .withColumn("b", F.explode("readers"))
        .filter(F.col("a.group_name") <= F.col("b.group_name"))
        .groupBy(
            "topic",
            F.col("a.group_name").alias("group_a"),
            F.col("b.group_name").alias("group_b"),
            millis_between("a.fetched_at", "b.fetched_at").alias("lead_ms"),
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("a.fetched_at") < F.col("b.fetched_at")).alias("a_first"),
            F.count_if(F.col("a.fetched_at") > F.col("b.fetched_at")).alias("b_first"),
        )
    )
    pair_totals = lead_histogram.groupBy(*pair_keys).agg(
        F.sum("records").alias("both_records"),
        *(F.sum(name).alias(name) for name in ("a_first", "b_first")),
    )
    cumulative_counts = with_running_aggregates(
        lead_histogram,
        pair_keys,
        F.col("lead_ms"),
        {"below": sum_before(F.col("records"))},
    )
    medians = (
        join_lookup(
            cumulative_counts.select(*pair_keys, "lead_ms", "below"),
            pair_totals,
            pair_keys,
        )
        .filter(F.col("below") < percentile_rank(F.col("both_records"), 50))
        .groupBy(*pair_totals.columns)
        .agg(F.max("lead_ms").alias("median_lead_ms"))
    )

    self_pairs = pair_totals.filter(F.col("group_a") == F.col("group_b")).select(
        "topic", "group_a", "both_records"
    )
    read_counts = topic_groups.join(
        self_pairs.toDF(*topic_groups.columns, "read"), topic_groups.columns, "left"
    )
    return (
        read_counts.toDF("topic", "group_a", "read_by_a")
        .join(read_counts.toDF("topic", "group_b", "read_by_b"), "topic")
        .filter(F.col("group_a") < F.col("group_b"))
        .join(medians, pair_keys, "left")
        .fillna(0, ["read_by_a", "read_by_b", "both_records", "a_first", "b_first"])
        .select(
            *pair_keys,
            "both_records",
            (F.col("read_by_a") - F.col("both_records")).alias("only_a_records"),
            (F.col("read_by_b") - F.col("both_records")).alias("only_b_records"),
            "a_first",
            "b_first",
            "median_lead_ms",
        )
    )


def compute_wait_quantiles(waits: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate wait quantiles per group and topic, with relative rank error at most 1 / ``accuracy``."""
    quantiles = F.percentile_approx("wait_ms", [0.5, 0.9, 0.99], accuracy)
    return waits.groupBy("group_name", "topic").agg(
        F.count("*").alias("records_read"),
        quantiles[0].alias("p50_ms"),
        quantiles[1].alias("p90_ms"),
        quantiles[2].alias("p99_ms"),
        F.max("wait_ms").alias("max_ms"),
    )


def _build_offset_bitmap(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Build each partition's offset bitmap, adding empty words for fetch bounds outside the populated words.

    Each word carries its index in the partition (``word_no``), the count of preceding records
    (``records_before``) and the offset of the first record after it (``next_record``).
    """
    bits = F.col("bits")
    boundary_words = F.explode(
        F.array(word_index(F.col("from_offset")), word_index(F.col("until_offset")))
    )
    bitmap = (
        build_bitmap(records, PARTITION_KEY, "msg_offset")
        .unionByName(
            fetches.select(
                *PARTITION_KEY, boundary_words.alias("word"), F.lit(0).alias("bits")
            )
        )
        .groupBy(*PARTITION_KEY, "word")
        .agg(F.bit_or(bits).alias("bits"))
    )
    running_aggs = {
        "word_no": sum_before(F.lit(1)),
        "records_before": sum_before(F.bit_count(bits)),
        "next_record": min_after(F.col("word") * WORD_BITS + lowest_set_bit(bits)),
    }
    return checkpoint_rows(
        with_running_aggregates(bitmap, PARTITION_KEY, F.col("word"), running_aggs)
    )


def _estimate_max_first_reads(fetches: DataFrame, bitmap: DataFrame) -> int:
    """Return an upper bound on total first reads, capping each reader's fetched offsets at its partition's record count."""
    range_length = F.col("until_offset").cast("decimal(20, 0)") - F.col("from_offset")
    fetched_counts = (
        fetches.filter(range_length > 0)
        .groupBy(*READER_KEY)
        .agg(F.sum(range_length).alias("offsets"))
    )
    record_counts = bitmap.groupBy(*PARTITION_KEY).agg(
        count_set_bits().alias("records")
    )
    (max_reads,) = (
        fetched_counts.join(record_counts, PARTITION_KEY)
        .agg(F.zeroifnull(F.sum(F.least("offsets", "records"))))
        .first()
    )
    return int(max_reads)


def _locate_fetch_bounds(fetches: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return non-empty fetches with the ``first_offset`` they returned and both bounds resolved against the bitmap.

    For each bound, ``_index`` is the number of records before it and ``_place`` is its bit position in the
    sparse bitmap, where large offset gaps take no space.
    """
    bits = F.col("bits")
    for bound in ("until", "from"):
        offset = F.col(f"{bound}_offset")
        bound_cols = {
            f"{bound}_index": F.col("records_before")
            + F.bit_count(bits_below(bits, offset)),
            f"{bound}_place": F.col("word_no") * WORD_BITS + bit_index(offset),
        }
        if bound == "from":
            next_offset_in_word = F.col("word") * WORD_BITS + lowest_set_bit(
                bits_from(bits, offset)
            )
            bound_cols["first_offset"] = F.coalesce(next_offset_in_word, "next_record")
        joined = fetches.withColumn("word", word_index(offset)).join(
            bitmap, ["word", *PARTITION_KEY]
        )
        fetches = joined.withColumns(bound_cols).select(*fetches.columns, *bound_cols)
    return fetches.filter(F.col("from_index") < F.col("until_index"))
