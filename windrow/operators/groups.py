"""Consumer group resume offsets, lag, outages and commit safety."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import epoch_micros, millis_between
from windrow.operators.offsets import get_offset_bounds
from windrow.operators.traffic import find_time_gaps
from windrow.plans.counting import count_set_bits, build_bitmap
from windrow.plans.joins import Lookup, join_lookup
from windrow.plans.ordered import (
    MICROSECOND_BLOCKS,
    max_before,
    with_running_aggregates,
)
from windrow.schemas import PARTITION_KEY, READER_KEY

# The ``offset_reset`` policy that starts at the end of the log. Any other value starts at the earliest offset.
TAIL = "largest"
OFFSET_RESETS = ("smallest", TAIL)


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each reader's latest ``committed_offset``, breaking timestamp ties by highest offset."""
    latest_offset = F.max(F.struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy(*READER_KEY).agg(latest_offset.alias("committed_offset"))


def filter_from_offsets(
    records: DataFrame, start_offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep batch or streaming records at or after each key's ``next_offset``. Keys without one keep all records."""
    in_range = F.isnull("next_offset") | (F.col("msg_offset") >= F.col("next_offset"))
    return (
        join_lookup(records, start_offsets, keys, "left")
        .filter(in_range)
        .drop("next_offset")
    )


def build_scan_filter(start_offsets: DataFrame) -> Column:
    """Build a pushdown predicate that skips the topics and low offsets no reader in ``start_offsets`` needs."""
    min_offsets = start_offsets.groupBy("topic").agg(F.min("next_offset")).collect()
    predicates = [
        (F.col("topic") == topic) & (F.col("msg_offset") >= offset)
        for topic, offset in min_offsets
    ] or [F.lit(False)]
    # Combine predicates pairwise to keep the expression tree shallow when there are many topics.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def get_reader_positions(
    records: DataFrame, subscriptions: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return each subscribed partition's offset bounds, the group's latest commit and whether it is in range."""
    committed_offset = F.col("committed_offset")
    commit_state = (
        F.when(committed_offset.isNull(), "none")
        .when(
            committed_offset.between(F.col("start_offset"), F.col("end_offset")),
            "valid",
        )
        .otherwise("out_of_range")
    )
    readers = get_offset_bounds(records).join(subscriptions, "topic")
    return readers.join(get_latest_commits(commits), READER_KEY, "left").withColumn(
        "commit_state", commit_state
    )


def resolve_resume_offsets(
    records: DataFrame, subscriptions: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return each reader's ``end_offset`` and ``next_offset`` (its latest commit if valid, else per its reset policy)."""
    next_offset = (
        F.when(F.col("commit_state") == "valid", F.col("committed_offset"))
        .when(F.col("offset_reset") == TAIL, F.col("end_offset"))
        .otherwise(F.col("start_offset"))
    )
    positions = get_reader_positions(records, subscriptions, commits)
    return positions.select(*READER_KEY, "end_offset", next_offset.alias("next_offset"))


def with_subscriptions_reached(
    records: DataFrame, subscriptions: DataFrame, output_col: str
) -> DataFrame:
    """Add the number of the topic's distinct subscription times that the log has reached at each record.

    A log reaches a time at the lowest offset with a timestamp at or after it. Topics without a
    subscription are dropped.
    """
    subscription_times = subscriptions.select("topic", "subscribed_at").distinct()
    offset = F.col("msg_offset")
    cutoff_offsets = (
        join_lookup(records, subscription_times, ["topic"])
        .groupBy(*PARTITION_KEY, "subscribed_at")
        .agg(
            F.min(F.when(F.col("arrived_at") >= F.col("subscribed_at"), offset)).alias(
                "cut"
            )
        )
        .groupBy(*PARTITION_KEY)
        .agg(F.collect_list("cut").alias("cuts"))
    )
    reached_count = F.size(F.filter("cuts", lambda cutoff: cutoff <= offset))
    return (
        join_lookup(records, cutoff_offsets, PARTITION_KEY)
        .withColumn(output_col, reached_count)
        .drop("cuts")
    )


def find_outages(fetches: DataFrame, min_seconds: int) -> DataFrame:
    """Find gaps of at least ``min_seconds`` in a group's fetches from a topic.

    An ongoing outage has a null ``resumed_at`` and is measured up to the latest fetch of any group.
    """
    keys = ["group_name", "topic"]
    latest_fetch_time = fetches.agg(F.max("fetched_at")).scalar()
    last_fetches = fetches.groupBy(*keys).agg(F.max("fetched_at").alias("silent_since"))
    ongoing = last_fetches.withColumn(
        "silent_ms", millis_between("silent_since", latest_fetch_time)
    )
    ended = find_time_gaps(fetches, keys, "fetched_at", min_seconds)
    return ended.unionByName(
        ongoing.filter(F.col("silent_ms") >= min_seconds * 1000),
        allowMissingColumns=True,
    )


def compute_consumer_lag(
    records: DataFrame, subscriptions: DataFrame, commits: DataFrame
) -> DataFrame:
    """Compute each reader's uncommitted record count and the earliest arrival time among those records."""
    positions = Lookup(get_reader_positions(records, subscriptions, commits))
    uncommitted_records = positions.join(records, PARTITION_KEY).filter(
        F.col("msg_offset") >= F.coalesce("committed_offset", "start_offset")
    )
    lag = (
        build_bitmap(
            uncommitted_records,
            READER_KEY,
            "msg_offset",
            F.min("arrived_at").alias("oldest"),
        )
        .groupBy(*READER_KEY)
        .agg(
            count_set_bits().alias("lag_records"),
            F.min("oldest").alias("oldest_unread_at"),
        )
    )
    readers = positions.table.select(
        *READER_KEY, "committed_offset", "end_offset", "commit_state"
    )
    return readers.join(lag, READER_KEY, "left").fillna({"lag_records": 0})


def compute_lag_history(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the partition's end offset and the lag as of each commit, and flag offset rewinds."""
    time_micros = epoch_micros("time")
    previous_commit_agg = {"previous": max_before(F.struct("time", "next_offset"))}
    commit_history = with_running_aggregates(
        _get_commit_history(commits),
        READER_KEY,
        time_micros,
        previous_commit_agg,
        block_bits=MICROSECOND_BLOCKS,
    )

    # Union appends and commits into one timeline. On timestamp ties, appends (null group_name) sort first.
    appends = records.groupBy(*PARTITION_KEY, F.col("arrived_at").alias("time")).agg(
        (F.max("msg_offset") + 1).alias("appended_until")
    )
    timeline = with_running_aggregates(
        appends.unionByName(commit_history, allowMissingColumns=True),
        PARTITION_KEY,
        time_micros,
        {"end_offset": max_before(F.col("appended_until"))},
        ties=["group_name"],
        block_bits=MICROSECOND_BLOCKS,
    )

    end_offset = F.col("end_offset")
    next_offset = F.col("next_offset")
    return timeline.filter(F.isnotnull("group_name")).select(
        *READER_KEY,
        F.col("time").alias("committed_at"),
        next_offset,
        end_offset,
        (end_offset - F.least(end_offset, next_offset)).alias("lag_offsets"),
        F.coalesce(next_offset < F.col("previous.next_offset"), F.lit(False)).alias(
            "rewound"
        ),
    )


def assess_commit_safety(commits: DataFrame, fetches: DataFrame) -> DataFrame:
    """Measure, per reader, the data loss or reprocessing that a crash right after a commit would cause.

    A commit ahead of the group's fetch position would lose offsets, and one behind it would reprocess
    them. Commits before the first fetch cannot be assessed and are counted in ``unbacked_commits``.
    ``uncommitted_offsets`` is what a crash now would reprocess: everything fetched, if there are no commits.
    """
    commit_history = _get_commit_history(commits)
    fetch_ranges = (
        fetches.filter(F.col("from_offset") < F.col("until_offset"))
        .groupBy(*READER_KEY, F.col("fetched_at").alias("time"))
        .agg(
            F.min("from_offset").alias("from_offset"),
            F.max("until_offset").alias("until_offset"),
        )
    )
    # On timestamp ties, fetches (null next_offset) sort first.
    timeline = with_running_aggregates(
        fetch_ranges.unionByName(commit_history, allowMissingColumns=True),
        READER_KEY,
        epoch_micros("time"),
        {"read_until": max_before(F.col("until_offset"))},
        ties=["next_offset"],
        block_bits=MICROSECOND_BLOCKS,
    )
    offsets_ahead = F.col("next_offset") - F.col("read_until")
    last_commit = F.max_by(
        "next_offset", F.when(F.isnotnull("next_offset"), F.col("time"))
    )
    uncommitted_offsets = F.max("until_offset") - F.coalesce(
        last_commit, F.min("from_offset")
    )
    return timeline.groupBy(*READER_KEY).agg(
        F.count("next_offset").alias("commits"),
        (F.count("next_offset") - F.count(offsets_ahead)).alias("unbacked_commits"),
        F.count_if(offsets_ahead > 0).alias("commits_ahead"),
        F.greatest(F.max(offsets_ahead), F.lit(0)).alias("max_offsets_lost"),
        F.greatest(F.max(-offsets_ahead), F.lit(0)).alias("max_offsets_reread"),
        F.greatest(uncommitted_offsets, F.lit(0)).alias("uncommitted_offsets"),
    )


def _get_commit_history(commits: DataFrame) -> DataFrame:
    """Return the highest committed offset per reader and commit ``time``."""
    return commits.groupBy(*READER_KEY, F.col("committed_at").alias("time")).agg(
        F.max("next_offset").alias("next_offset")
    )
