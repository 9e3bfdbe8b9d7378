"""Tests that skew-resistant query plans match their naive equivalents."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import LONG_MAX, LONG_MIN, make_df, sorted_rows
from windrow.plans.components import connected_components
from windrow.plans.counting import build_bitmap, explode_consecutive_runs
from windrow.plans.joins import BROADCAST_LIMIT_SETTING, join_lookup, join_salted
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.ordered import (
    max_before,
    min_after,
    sum_before,
    with_row_index,
    with_running_aggregates,
    with_sort_position,
    with_trailing_window,
)
from windrow.plans.ranges import split_into_aligned_ranges, expand_range
from windrow.session import default_settings


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_running_aggregates_match_native_window_functions(spark):
    rng = Random(1)
    positions = {
        base + rng.randrange(-5, 5) * 30_000
        for base in (0, 2**40, -(2**62))
        for _ in range(20)
    }
    rows = [
        (key, position, tiebreaker, rng.choice([None, *range(9)]))
        for key in "ab"
        for position in [*positions, LONG_MIN, LONG_MAX]
        for tiebreaker in range(rng.randrange(3))
    ]
    df = make_df(spark, "key string, position long, tie long, value long", rows)
    value = F.col("value")
    aggregates = {
        "total": sum_before(value),
        "top": max_before(value),
        "next": min_after(F.col("position")),
    }

    window = Window.partitionBy("key").orderBy("position", "tie")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding)),
        F.max(value).over(preceding),
        F.min("position").over(following),
    )
    assert sorted_rows(
        with_running_aggregates(df, ["key"], F.col("position"), aggregates, ["tie"])
    ) == sorted_rows(expected)


def test_running_aggregates_distribute_hot_key_across_tasks(spark):
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        skewed_df = spark.range(0, 2**23, 2**8).withColumn("key", F.lit("hot"))
        ranked = with_running_aggregates(
            skewed_df, ["key"], F.col("id"), {"rank": sum_before(F.lit(1))}
        )
        assert (
            largest_task_share(ranked.filter(F.col("rank") * 2**8 == F.col("id"))) < 0.5
        )


def test_trailing_windows_span_block_boundaries(spark):
    df = spark.range(-9000, 17_000, 7).withColumn("key", F.col("id") % 2)
    actual = with_trailing_window(
        df,
        ["key"],
        "id",
        50,
        lambda window: {"sum": F.sum("id").over(window.rangeBetween(-50, -1))},
    )
    expected = df.withColumn(
        "sum",
        F.sum("id").over(Window.partitionBy("key").orderBy("id").rangeBetween(-50, -1)),
    )
    assert sorted_rows(actual) == sorted_rows(expected)


def test_row_index_with_many_duplicate_rows(spark):
    row_id = F.col("id")
    mostly_null = F.when(row_id % 3 == 0, row_id % 100)
    df = (
        spark.range(0, 3000, 1, 6)
        .withColumns({"key": row_id % 7 == 0, "value": mostly_null})
        .drop("id")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed = with_row_index(df, ["key"], ["value"], "index")
    expected = df.withColumn(
        "index", F.row_number().over(Window.partitionBy("key").orderBy("value")) - 1
    )
    assert sorted_rows(indexed) == sorted_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_above_broadcast_limit(spark, how):
    df = spark.range(0, 600, 1, 6).withColumn(
        "key", F.when(F.col("id") % 9 == 0, F.col("id") % 10).otherwise(0)
    )
    lookup_df = make_df(
        spark,
        "key long, name string",
        [(0, "hot"), (0, "twice"), (1, "cold"), (8, None), (99, "unused")],
    )
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        salted = join_lookup(df, lookup_df, ["key"], how)
    assert "_salt" in salted._jdf.queryExecution().optimizedPlan().toString()
    assert (
        sorted_rows(salted)
        == sorted_rows(join_lookup(df, lookup_df, ["key"], how))
        == sorted_rows(df.join(lookup_df, "key", how))
    )


def test_salted_join_distributes_hot_key_when_join_key_types_differ(spark):
    key = F.when(F.col("id") % 10 == 0, F.col("id")).when(F.col("id") % 10 > 1, 7)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 6000, 1, 24).withColumn("key", key.cast("int"))
    lookup_df = (
        session.range(3000)
        .union(session.range(2**40, 2**40 + 1))
        .selectExpr("id AS key", "-id AS value")
    )
    joined = checkpoint_rows(join_salted(df, lookup_df, ["key"], "left"))
    assert largest_task_share(joined.filter("key = 7")) < 0.3
    assert sorted_rows(joined) == sorted_rows(df.join(lookup_df, "key", "left"))


def test_sort_positions_increase_and_distribute_ties_across_tasks(spark):
    df = spark.range(0, 3000, 1, 6).select(
        F.when(F.col("id") % 30 == 0, -F.col("id")).alias("value")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_sort_position(df, ["value"], "place")
    positions, values = zip(*sorted_rows(result, "place", "value"))
    assert (
        list(values) == [None] * 2900 + list(range(-2970, 1, 30))
        and len(set(positions)) == 3000
    )
    assert largest_task_share(result) < 0.6


@pytest.mark.parametrize("sorted_by", [[], ["start"]])
def test_expand_range_distributes_large_range_across_tasks(spark, sorted_by):
    ranges = make_df(
        spark, "start long, until long", [(1, 1_000_001), (5, 5), (9, 2), (-2, 1)]
    )
    numbers = expand_range(ranges, F.col("start"), F.col("until"), "number", sorted_by)
    summary = numbers.groupBy("start").agg(
        F.count("*"), F.count_distinct("number"), F.min("number"), F.max("number")
    )
    assert sorted_rows(summary) == [
        (-2, 3, 3, -2, 0),
        (1, 1_000_000, 1_000_000, 1, 1_000_000),
    ]
    assert largest_task_share(numbers) < 0.5


def test_aligned_subranges_cover_range_exactly_with_bounded_count(spark):
    ranges = [(start, until) for start in range(70) for until in range(70)] + [
        (3, 2**50 + 1)
    ]
    df = make_df(
        spark,
        "id long, start long, until long",
        [(index, *bounds) for index, bounds in enumerate(ranges)],
    )
    subranges = sorted_rows(split_into_aligned_ranges(df, "start", "until", unit=4))

    covered_until = {
        index: start for index, (start, until) in enumerate(ranges) if start < until
    }
    for index, start, until in subranges:
        assert covered_until[index] == start < until
        covered_until[index] = until
    assert all(until == ranges[index][1] for index, until in covered_until.items())
    assert max(Counter(index for index, _, _ in subranges).values()) <= 100
    assert (
        len({(start, until) for _, start, until in subranges if start <= 33 < until})
        <= 10
    )


def test_bitmap_runs_reconstruct_distinct_values(spark):
    numbers = [*range(-70, 200), 255, 319, 320, LONG_MIN, LONG_MAX - 1, LONG_MAX]
    numbers += Random(2).choices(range(400, 900), k=400)
    bitmap_df = build_bitmap(make_df(spark, "number long", zip(numbers)), [], "number")
    runs = sorted_rows(explode_consecutive_runs(bitmap_df, "first", "length"))
    assert [first + step for first, length in runs for step in range(length)] == sorted(
        set(numbers)
    )
    assert (0, 64) in runs


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    edges = make_df(
        spark,
        "a long, b long",
        [*chain, *star, (2001, 2000), (2000, 2001), (3000, 3000)],
    )
    component_stats = (
        connected_components(edges)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert sorted_rows(component_stats.drop("component")) == [
        (0, 500, 501),
        (1000, 1199, 200),
        (2000, 2001, 2),
    ]
    assert connected_components(edges.limit(0)).isEmpty()
