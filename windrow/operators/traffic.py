"""Traffic metrics by topic, partition and time. Payloads are not decoded, and duplicate rows are counted once."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.numbers import ceil_div, percentile_rank
from windrow.functions.times import from_period_number, millis_between, period_number
from windrow.functions.wire import byte_count
from windrow.plans.counting import build_bitmap, count_records
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows, written
from windrow.plans.ordered import (
    PERIOD_BLOCKS,
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
    with_trailing_window,
)
from windrow.schemas import BATCH_SECONDS, PARTITION_KEY, WINDOW_SECONDS
from windrow.sources.folders import scratch_folder


def count_records_per_period(
    records: DataFrame, keys: Sequence[str], period_seconds: int
) -> DataFrame:
    """Count ``records`` per key and non-empty ``period``. Periods are numbered from the epoch."""
    records_with_period = records.withColumn(
        "period", period_number("arrived_at", period_seconds)
    )
    return count_records(records_with_period, [*keys, "period"])


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Return each partition's record and byte counts, and its share of its topic and of all records."""
    records_per_word = F.bit_count("bits")
    record_count = F.col("records")
    partition_stats = checkpoint_rows(
        build_bitmap(
            records.withColumn("bytes", byte_count("payload")),
            [*PARTITION_KEY, "bytes"],
            "msg_offset",
        )
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum(records_per_word).alias("records"),
            F.sum(records_per_word * F.col("bytes")).alias("payload_bytes"),
        )
    )
    topic_stats = partition_stats.groupBy("topic").agg(
        F.sum(record_count).alias("in_topic"), F.avg(record_count).alias("topic_mean")
    )
    return partition_stats.join(topic_stats, "topic").select(
        *PARTITION_KEY,
        record_count,
        "payload_bytes",
        (record_count / F.col("in_topic")).alias("topic_share"),
        (record_count / partition_stats.agg(F.sum(record_count)).scalar()).alias(
            "overall_share"
        ),
        (record_count / F.col("topic_mean")).alias("skew_ratio"),
    )


def compute_throughput(
    records: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each topic's mean, p95 and peak records per second, over all windows in its lifetime.

    Empty windows are counted but never materialised. Non-empty windows are reduced to a histogram of record counts.
    """
    topic_window = Window.partitionBy("topic")
    higher_counts_window = topic_window.orderBy(F.desc("records")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_windows = F.col("total_windows")
    record_count = F.col("records")
    histogram = (
        count_records_per_period(records, ["topic"], window_seconds)
        .groupBy("topic", "records")
        .agg(
            F.count("*").alias("windows"),
            F.min("period").alias("earliest"),
            F.max("period").alias("latest"),
        )
        .withColumn(
            "total_windows",
            F.max("latest").over(topic_window)
            - F.min("earliest").over(topic_window)
            + 1,
        )
        .withColumn(
            "top_rank",
            total_windows - F.zeroifnull(F.sum("windows").over(higher_counts_window)),
        )
    )
    is_p95_bucket = percentile_rank(total_windows, 95).between(
        F.col("top_rank") - F.col("windows") + 1, F.col("top_rank")
    )
    return histogram.groupBy("topic", "total_windows").agg(
        (total_windows - F.sum("windows")).alias("empty_windows"),
        (
            F.sum(record_count * F.col("windows")) / (total_windows * window_seconds)
        ).alias("mean_rate"),
        (
            F.max(F.when(is_p95_bucket, record_count).otherwise(0)) / window_seconds
        ).alias("p95_rate"),
        (F.max(record_count) / window_seconds).alias("peak_rate"),
        from_period_number(F.max_by("earliest", record_count), window_seconds).alias(
            "peak_window_start"
        ),
    )


def detect_bursts(
    records: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    history_windows: int = 30,
    factor: int = 5,
    min_records: int = 10,
) -> DataFrame:
    """Return windows whose record count exceeds ``factor`` times the mean of the preceding ``history_windows``.

    Windows are skipped until their topic has that much history.
    """
    window_counts = checkpoint_rows(
        count_records_per_period(records, ["topic"], window_seconds)
    )
    record_count = F.col("records")
    trailing_sum = F.col("history")
    burst_candidates = with_trailing_window(
        window_counts,
        ["topic"],
        "period",
        history_windows,
        lambda window: {
            "history": F.zeroifnull(
                F.sum(record_count).over(window.rangeBetween(-history_windows, -1))
            )
        },
    ).filter(
        (record_count >= min_records)
        & (record_count * history_windows > trailing_sum * factor)
    )
    return (
        burst_candidates.join(
            window_counts.groupBy("topic").agg(F.min("period").alias("first_period")),
            "topic",
        )
        .filter(F.col("period") >= F.col("first_period") + history_windows)
        .select(
            "topic",
            from_period_number("period", window_seconds).alias("window_start"),
            record_count,
            (trailing_sum / history_windows).alias("baseline"),
        )
    )


def find_time_gaps(
    events: DataFrame, keys: Sequence[str], time_col: str, min_seconds: int
) -> DataFrame:
    """Find gaps of at least ``min_seconds`` between consecutive values of ``time_col`` within each key.

    No such gap fits inside a period of that length, so only each period's min and max timestamps are shuffled.
    """
    period_bounds = events.groupBy(
        *keys, period_number(time_col, min_seconds).alias("period")
    ).agg(F.min(time_col).alias("resumed_at"), F.max(time_col).alias("latest"))
    aggregates = {"silent_since": max_before(F.col("latest"))}
    return (
        with_running_aggregates(
            period_bounds, keys, F.col("period"), aggregates, block_bits=PERIOD_BLOCKS
        )
        .select(
            *keys,
            "silent_since",
            "resumed_at",
            millis_between("silent_since", "resumed_at").alias("silent_ms"),
        )
        .filter(F.col("silent_ms") >= min_seconds * 1000)
    )


def find_min_batch_caps(
    records: DataFrame, batch_seconds: int = BATCH_SECONDS, max_delay_batches: int = 2
) -> DataFrame:
    """Find each partition's lowest batch size cap that delays no record by more than ``max_delay_batches``.

    A cap is sufficient if no interval of n batches receives more than ``cap * (n + max_delay_batches)``
    records. Each iteration finds the most overloaded intervals under the current cap and raises it to the value
    they require (Dinkelbach's method). This never overshoots and converges in a few iterations.
    """
    with scratch_folder(records.sparkSession, "rate-caps") as scratch_dir:
        batches = written(
            count_records_per_period(records, PARTITION_KEY, batch_seconds),
            f"{scratch_dir}/batches",
        )
        aggregates = {"before": sum_before(F.col("records"))}
        running_totals = with_running_aggregates(
            batches,
            PARTITION_KEY,
            F.col("period"),
            aggregates,
            block_bits=PERIOD_BLOCKS,
        )
        running_totals = written(running_totals, f"{scratch_dir}/totals")

        caps = batches.groupBy(*PARTITION_KEY).agg(
            ceil_div(F.max("records"), max_delay_batches + 1).alias("min_cap")
        )
        converged = None
        for iteration in count():
            evaluated = written(
                _evaluate_caps(running_totals, caps, max_delay_batches),
                f"{scratch_dir}/trial-{iteration}",
            )
            is_sufficient = F.col("needed") <= F.col("min_cap")
            converged = (
                evaluated.filter(is_sufficient)
                if converged is None
                else converged.unionByName(evaluated.filter(is_sufficient))
            )
            caps = evaluated.filter(~is_sufficient).select(
                *PARTITION_KEY, F.col("needed").alias("min_cap")
            )
            if caps.isEmpty():
                return checkpoint_rows(
                    converged.select(
                        *PARTITION_KEY, "peak_batch_records", "min_cap", "max_backlog"
                    )
                )


def _evaluate_caps(
    batches: DataFrame, caps: DataFrame, max_delay_batches: int
) -> DataFrame:
    cap = F.col("min_cap")
    period = F.col("period")
    prior_records = F.col("before")
    # The queue was last empty where cumulative arrivals minus cumulative capacity was lowest.
    current_batch = F.struct(
        (prior_records - cap * period).alias("surplus"), period, prior_records
    )
    batches_with_caps = join_lookup(batches, caps, PARTITION_KEY)
    interval_start = F.least(F.col("earlier"), current_batch)
    interval_records = prior_records + F.col("records") - interval_start["before"]
    interval_length = period - interval_start["period"] + 1
    return (
        with_running_aggregates(
            batches_with_caps,
            PARTITION_KEY,
            period,
            {"earlier": min_before(current_batch)},
            block_bits=PERIOD_BLOCKS,
        )
        .groupBy(*PARTITION_KEY, "min_cap")
        .agg(
            F.max("records").alias("peak_batch_records"),
            F.max(
                ceil_div(interval_records, interval_length + max_delay_batches)
            ).alias("needed"),
            F.greatest(F.max(interval_records - cap * interval_length), F.lit(0)).alias(
                "max_backlog"
            ),
        )
    )
