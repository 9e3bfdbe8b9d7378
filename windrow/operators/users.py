"""User analytics: most active uids, distinct counts and producer pool membership."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.times import enclosing_periods, period_start
from windrow.operators.offsets import measure_records
from windrow.plans.components import connected_components
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import materialize_compressed, checkpoint_rows
from windrow.plans.ordered import with_trailing_window
from windrow.schemas import PARTITION_KEY, POSITION_KEY, WINDOW_SECONDS
from windrow.sources.folders import scratch_folder

# A sketch keeps the 2**13 lowest hashes (64 KB). It is exact up to that many uids, with about 1.1% error beyond.
_SKETCH_BITS = 13


def get_top_uids(
    messages: DataFrame, top_n: int = 3, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return each window's ``top_n`` uids by message count, with their share. Ties are broken by lowest uid.

    Spark applies the rank limit in each task before the shuffle, so no single task receives all of a window's uids.
    """
    uid_counts = messages.groupBy(
        period_start("arrived_at", window_seconds).alias("window_start"), "uid"
    ).agg(F.count("*").alias("messages"))
    rank = F.row_number().over(
        Window.partitionBy("window_start").orderBy(F.desc("messages"), "uid")
    )
    window_totals = uid_counts.groupBy("window_start").agg(
        F.sum("messages").alias("in_window")
    )
    return (
        uid_counts.withColumn("uid_rank", rank)
        .filter(F.col("uid_rank") <= top_n)
        .join(window_totals, "window_start")
        .select(
            "window_start",
            F.col("uid_rank").cast("long"),
            "uid",
            "messages",
            (F.col("messages") / F.col("in_window")).alias("window_share"),
        )
    )


def find_heavy_hitter_uids(messages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return every uid with at least ``min_share`` of a topic's messages, and none with less than half that share.

    Uses a fixed-size frequent-items sketch instead of exact counts per uid. Its error is below a tenth of
    ``min_share`` for any row order, so a threshold of ``0.75 * min_share`` separates the two groups.
    """
    num_candidates = int(2 / min_share)
    max_items_tracked = int(40 / min_share)
    return (
        messages.groupBy("topic")
        .agg(
            F.call_function(
                "approx_top_k",
                F.col("uid"),
                F.lit(num_candidates),
                F.lit(max_items_tracked),
            ).alias("frequent"),
            F.count("*").alias("topic_messages"),
        )
        .select(
            "topic",
            F.inline("frequent").alias("uid", "approx_messages"),
            "topic_messages",
        )
        .filter(F.col("approx_messages") >= F.col("topic_messages") * min_share * 0.75)
    )


def uid_sketches(messages: DataFrame) -> DataFrame:
    """Return the message count and a mergeable uid sketch per topic and minute.

    A theta sketch depends only on the set of uids, so row order and duplicates do not affect it.
    """
    # Hash first, because the sketch would ignore an empty-string uid.
    return messages.groupBy(
        "topic", period_start("arrived_at", 60).alias("minute_start")
    ).agg(
        F.count("*").alias("messages"),
        F.theta_sketch_agg(F.xxhash64("uid"), _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_uids(
    sketches: DataFrame, periods_seconds: Sequence[int]
) -> DataFrame:
    """Estimate distinct uids per topic and period by merging sketches. Period lengths must be whole minutes."""
    return (
        sketches.select(
            "*", F.inline(enclosing_periods("minute_start", periods_seconds))
        )
        .groupBy("topic", "period_seconds", "period_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", _SKETCH_BITS)).alias(
                "approx_uids"
            ),
        )
    )


def compute_pool_uniformity(sends: DataFrame) -> DataFrame:
    """Measure how uniformly each run's distinct messages are distributed over its uids, using Pearson's chi-square."""
    distinct_messages = (
        sends.filter(F.isnotnull("uid")).select("run_id", "message", "uid").distinct()
    )
    uid_counts = distinct_messages.groupBy("run_id", "uid").count()
    decimal_count = F.col("count").cast("decimal(14, 0)")
    num_messages = F.sum("count")
    num_uids = F.count("*")
    # The statistic is (k * sum of squares - n * n) / n. Integer arithmetic makes it exactly 0 for equal counts.
    numerator = F.sum(decimal_count * decimal_count) * num_uids - F.sum(
        decimal_count
    ) * F.sum(decimal_count)
    return uid_counts.groupBy("run_id").agg(
        num_messages.alias("messages"),
        num_uids.alias("distinct_uids"),
        F.min(F.struct(-F.col("count"), "uid"))["uid"].alias("top_uid"),
        (F.max("count") / num_messages).alias("top_share"),
        (numerator.cast("double") / num_messages).alias("chi_square"),
    )


def recover_pools(messages: DataFrame) -> DataFrame:
    """Group uids into pools by producer run, using each pool's lowest uid as its ID.

    Two uids share a run if their records have consecutive offsets and message numbers. A uid that appears in
    multiple topics belongs to no single run and is excluded. Records are shuffled once, and both records and
    edges use numeric node IDs in place of uids.
    """
    uid, node = F.col("uid"), F.col("node")
    with scratch_folder(messages.sparkSession, "pools") as scratch_dir:
        decoded = materialize_compressed(
            messages.select(*POSITION_KEY, "message", uid), f"{scratch_dir}/decoded"
        ).dropna(subset="uid")
        uid_nodes = checkpoint_rows(_assign_node_ids(decoded))
        components = connected_components(
            _build_successor_edges(_with_node_ids(decoded, uid_nodes))
        )

    members = uid_nodes.filter(F.isnotnull(node))
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", node)
    )
    pools = checkpoint_rows(
        labelled.groupBy("component").agg(
            F.min(uid).alias("pool_id"), F.count("*").alias("pool_uids")
        )
    )
    return labelled.join(pools, "component").select(
        "uid", "topic", "pool_id", "pool_uids"
    )


def _uid_hash() -> Column:
    """Return a non-negative hash of the uid."""
    return F.shiftrightunsigned(F.xxhash64("uid"), 1)


def _assign_node_ids(messages: DataFrame) -> DataFrame:
    """Return each uid with its topic and a unique ``node`` ID, which is null if the uid appears in multiple topics.

    The ID is the uid's hash. Uids with hash collisions get negative IDs instead.
    """
    has_collision = F.count("*").over(Window.partitionBy(_uid_hash())) > 1
    node_id = F.when(has_collision, -1 - F.monotonically_increasing_id()).otherwise(
        _uid_hash()
    )
    return (
        messages.select("uid", "topic")
        .distinct()
        .groupBy("uid")
        .agg(F.min("topic").alias("topic"), F.count("*").alias("topics"))
        .select("uid", "topic", F.when(F.col("topics") == 1, node_id).alias("node"))
    )


def _with_node_ids(messages: DataFrame, uid_nodes: DataFrame) -> DataFrame:
    """Map uids to ``node`` IDs and drop messages that cannot form an edge. Only non-hash IDs need a lookup."""
    overrides = uid_nodes.filter(~F.col("node").eqNullSafe(_uid_hash())).select(
        "uid", "node", F.lit(True).alias("listed")
    )
    node_id = F.when(F.col("listed"), F.col("node")).otherwise(_uid_hash())
    messages_with_nodes = join_lookup(messages, overrides, ["uid"], "left").select(
        *POSITION_KEY, "message", node_id.alias("node")
    )
    return messages_with_nodes.dropna(subset=["message", "node"])


def _build_successor_edges(messages: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) between records with consecutive offsets and message numbers.

    Among duplicates, only the first is linked to the preceding record.
    """
    size_bytes, has_many_duplicates = measure_records(messages)
    if has_many_duplicates:
        messages = messages.distinct()
    record = F.struct("msg_offset", "message", "node")
    pairs = with_trailing_window(
        messages,
        PARTITION_KEY,
        "msg_offset",
        1,
        lambda window: {"before": F.lag(record).over(window)},
        size_bytes,
    )
    for col_name in ("msg_offset", "message"):
        pairs = pairs.filter(
            F.try_add(F.col("before")[col_name], F.lit(1)) == F.col(col_name)
        )
    return pairs.select(F.col("before.node").alias("a"), F.col("node").alias("b"))
