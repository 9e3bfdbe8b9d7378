"""Reconcile the producers' send log with topic records. Messages are keyed by topic, message number and uid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.numbers import floor_div, percentile_rank
from windrow.functions.times import epoch_micros, period_number, period_start, seconds
from windrow.operators.decode import get_usable_messages
from windrow.plans.counting import build_bitmap, explode_consecutive_runs
from windrow.plans.joins import join_large, join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.ordered import (
    MICROSECOND_BLOCKS,
    min_after,
    sum_before,
    with_running_aggregates,
)
from windrow.schemas import MESSAGE_ID_KEY

# Tolerance for producer clock skew: how long before its send time a message may appear to arrive.
CLOCK_SKEW_SECONDS = 5


def filter_identifiable(df: DataFrame) -> DataFrame:
    """Keep the sends or messages that have both a message number and a uid, which are required for matching."""
    return df.filter(F.isnotnull("message") & F.isnotnull("uid"))


def reconcile(sends: DataFrame, records: DataFrame) -> DataFrame:
    """Count sent, received, lost, duplicated and unlogged messages for each topic in the send log."""
    valid_sends = filter_identifiable(sends).select(*MESSAGE_ID_KEY, "run_id")
    arrivals = _get_arrivals(sends, records).select(
        *MESSAGE_ID_KEY, "partition_id", "msg_offset"
    )
    sent, received = F.col("sends"), F.col("records")
    return (
        valid_sends.unionByName(arrivals, allowMissingColumns=True)
        .distinct()
        .groupBy(*MESSAGE_ID_KEY)
        .agg(F.count("run_id").alias("sends"), F.count("msg_offset").alias("records"))
        .groupBy("topic")
        .agg(
            F.sum(sent).alias("sent"),
            F.sum(received).alias("received"),
            F.sum(F.greatest(sent - received, F.lit(0))).alias("lost"),
            F.sum(
                F.when((sent > 0) & (received > sent), received - sent).otherwise(0)
            ).alias("duplicated"),
            F.sum(F.when(sent == 0, received).otherwise(0)).alias("unlogged"),
        )
    )


def find_lost_ranges(sends: DataFrame, records: DataFrame) -> DataFrame:
    """Return each run's ranges of consecutive message numbers that were logged but never arrived."""
    arrived_keys = (
        _get_arrivals(sends, records)
        .select(*MESSAGE_ID_KEY)
        .distinct()
        .withColumn("arrived", F.lit(True))
    )
    flagged_sends = join_large(
        filter_identifiable(sends).select("run_id", *MESSAGE_ID_KEY).distinct(),
        arrived_keys,
        MESSAGE_ID_KEY,
        "left",
    )
    bits = F.col("bits")
    message = F.col("message")
    length = F.col("length")
    arrived_bits = F.bit_or(F.when(F.col("arrived"), bits).otherwise(0))
    lost_bitmap = (
        build_bitmap(flagged_sends, ["run_id", "arrived"], "message")
        .groupBy("run_id", "word")
        .agg(F.bit_or(bits).bitwiseXOR(arrived_bits).alias("bits"))
    )
    # Gaps and islands: a range's start minus the count of earlier lost messages is equal for adjacent ranges.
    partial_ranges = checkpoint_rows(
        explode_consecutive_runs(lost_bitmap, "message", "length")
    )
    return (
        with_running_aggregates(
            partial_ranges, ["run_id"], message, {"lost_before": sum_before(length)}
        )
        .groupBy("run_id", (message - F.col("lost_before")).alias("lead"))
        .agg(
            F.min(message).alias("first_message"),
            F.max(message + (length - 1)).alias("last_message"),
            F.sum(length).alias("lost_messages"),
        )
        .drop("lead")
    )


def find_lost_sends(sends: DataFrame, records: DataFrame) -> DataFrame:
    """Return each run's first send of every message that has no matching usable record."""
    arrived_keys = _get_arrivals(sends, records).select(*MESSAGE_ID_KEY).distinct()
    return join_large(
        _get_first_sends(sends), arrived_keys, MESSAGE_ID_KEY, "left_anti"
    )


def find_unmatched_sends(
    sends: DataFrame, arrivals: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Return the distinct sends with no matching arrival between the send time (minus clock skew) and the timeout.

    Time is split into buckets as wide as that window, so each window covers the end of one bucket and the start
    of the next. Only the last arrival in the first bucket and the first arrival in the second need checking, so
    a send joins at most one row regardless of how many duplicates its message has.
    """
    bucket_seconds = CLOCK_SKEW_SECONDS + timeout_seconds
    arrived_at = F.col("arrived_at")
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    bucket = period_number(arrived_at, bucket_seconds)
    bucket_entries = F.stack(
        F.lit(2),
        bucket,
        arrived_at,
        null_timestamp,
        bucket - 1,
        null_timestamp,
        arrived_at,
    )
    bucket_bounds = (
        arrivals.select(
            *MESSAGE_ID_KEY, bucket_entries.alias("cell", "in_cell", "in_next")
        )
        .groupBy(*MESSAGE_ID_KEY, "cell")
        .agg(F.max("in_cell").alias("in_cell"), F.min("in_next").alias("in_next"))
    )
    window_start = F.col("sent_at") - seconds(CLOCK_SKEW_SECONDS)
    window_end = F.col("sent_at") + seconds(timeout_seconds)
    has_arrival = (F.col("in_cell") >= window_start) | (F.col("in_next") <= window_end)
    return (
        join_large(
            sends.distinct().withColumn(
                "cell", period_number(window_start, bucket_seconds)
            ),
            bucket_bounds,
            [*MESSAGE_ID_KEY, "cell"],
            "left",
        )
        .filter(~F.coalesce(has_arrival, F.lit(False)))
        .select(*sends.columns)
    )


def compute_send_latencies(
    sends: DataFrame, records: DataFrame, timeout_seconds: int = 600
) -> DataFrame:
    """Compute ``latency_ms`` from each run's first send of a message to its next arrival, if within the timeout.

    That is almost always the message's earliest arrival, which takes a single aggregation. Only sends that
    fall between arrivals, such as when runs share a uid, need a search of the message's timeline. This avoids
    a many-to-many join between sends and arrivals.
    """
    arrivals = _get_arrivals(sends, records).select(
        *MESSAGE_ID_KEY, epoch_micros("arrived_at").alias("time")
    )
    arrival_bounds = arrivals.groupBy(*MESSAGE_ID_KEY).agg(
        F.min("time").alias("arrival"), F.max("time").alias("last_arrival")
    )
    window_start = epoch_micros("sent_at") - CLOCK_SKEW_SECONDS * 1_000_000
    matched_df = checkpoint_rows(
        join_large(_get_first_sends(sends), arrival_bounds, MESSAGE_ID_KEY)
        .filter(F.col("last_arrival") >= window_start)
        .drop("last_arrival")
    )

    delivered_df = matched_df.filter(F.col("arrival") >= window_start)
    unresolved_df = matched_df.filter(F.col("arrival") < window_start).drop("arrival")
    if not unresolved_df.isEmpty():
        delivered_df = delivered_df.unionByName(
            _with_next_arrival(unresolved_df.withColumn("time", window_start), arrivals)
        )

    latency_micros = F.col("arrival") - epoch_micros("sent_at")
    on_time_df = delivered_df.filter(latency_micros <= timeout_seconds * 1_000_000)
    return on_time_df.select(
        "run_id",
        *MESSAGE_ID_KEY,
        "sent_at",
        floor_div(latency_micros, 1000).alias("latency_ms"),
    )


def compute_latency_percentiles(latencies: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per topic and send minute.

    Percentiles are derived from a histogram with 1 ms buckets, whose size depends on the maximum allowed latency
    rather than on message volume.
    """
    minute_window = Window.partitionBy("topic", "minute_start")
    histogram = (
        latencies.groupBy(
            "topic", period_start("sent_at", 60).alias("minute_start"), "latency_ms"
        )
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(minute_window.orderBy("latency_ms")),
                "all": F.sum("count").over(minute_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("so_far") >= percentile_rank(F.col("all"), percent)
        return F.min(F.when(reaches_rank, F.col("latency_ms"))).alias(f"p{percent}_ms")

    return histogram.groupBy("topic", "minute_start").agg(
        F.sum("count").alias("delivered"),
        percentile(50),
        percentile(99),
        F.max("latency_ms").alias("max_ms"),
    )


def _get_first_sends(sends: DataFrame) -> DataFrame:
    return (
        filter_identifiable(sends)
        .groupBy("run_id", *MESSAGE_ID_KEY)
        .agg(F.min("sent_at").alias("sent_at"))
    )


def _get_arrivals(sends: DataFrame, records: DataFrame) -> DataFrame:
    """Return the messages on topics that appear in the send log. Other topics are filtered out before decoding."""
    logged_topics = filter_identifiable(sends).select("topic").distinct()
    return filter_identifiable(
        get_usable_messages(join_lookup(records, logged_topics, ["topic"], "left_semi"))
    )


def _with_next_arrival(sends: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Replace each send's ``time`` with its message's first ``arrival`` at or after it (a forward as-of join)."""
    candidates = join_lookup(
        arrivals, sends.select(*MESSAGE_ID_KEY).distinct(), MESSAGE_ID_KEY, "left_semi"
    ).distinct()
    timeline = sends.unionByName(candidates, allowMissingColumns=True).withColumn(
        "is_arrival", F.isnull("run_id")
    )
    arrival_aggs = {"arrival": min_after(F.when(F.col("is_arrival"), F.col("time")))}
    next_arrival_df = with_running_aggregates(
        checkpoint_rows(timeline),
        MESSAGE_ID_KEY,
        F.col("time"),
        arrival_aggs,
        ["is_arrival"],
        MICROSECOND_BLOCKS,
    )
    return next_arrival_df.filter(~F.col("is_arrival")).drop("time", "is_arrival")
