"""Tests for edge cases and parallelism in consumer group audits."""

from functools import partial
from itertools import combinations

import pytest

from tests.builders import (
    time_at,
    make_df,
    run_with_small_tasks,
    make_record,
    records,
    sorted_rows,
)
from windrow.operators.groups import assess_commit_safety, find_outages
from windrow.operators.reads import (
    compute_first_read_waits,
    head_to_head,
    compute_wait_quantiles,
)


def make_fetches(spark, *rows: tuple):
    """Build fetch ranges for partition 0 of topic ``t`` from (group, start offset, end offset, second) tuples."""
    fetch_rows = [
        (n, group, "t", 0, start, until, time_at(second))
        for n, (group, start, until, second) in enumerate(rows)
    ]
    return make_df(spark, "fetch_ranges", fetch_rows)


def test_outage_stays_open_when_group_never_resumes(spark):
    fetches = make_fetches(
        spark,
        ("dead", 0, 1, 10),
        ("alive", 0, 1, 0),
        ("alive", 1, 2, 70),
        ("alive", 2, 3, 100),
    )
    assert sorted_rows(find_outages(fetches, min_seconds=60)) == [
        ("alive", "t", time_at(0), time_at(70), 70_000),
        ("dead", "t", time_at(10), None, 90_000),
    ]


def test_all_fetched_offsets_are_uncommitted_for_group_without_commits(spark):
    fetches = make_fetches(
        spark, ("careless", 5, 9, 0), ("careless", 9, 20, 1), ("careful", 5, 20, 0)
    )
    audit = assess_commit_safety(
        make_df(spark, "offset_commits", [("careful", "t", 0, 18, time_at(1))]), fetches
    )
    assert sorted_rows(audit, "group_name", "commits", "uncommitted_offsets") == [
        ("careful", 1, 2),
        ("careless", 0, 15),
    ]


def test_head_to_head_floors_lead_times_and_includes_groups_without_fetches(spark):
    records_df = records(spark, *[make_record(offset, 0) for offset in (0, 1, 1, 2, 3)])
    subscriptions = make_df(
        spark,
        "subscriptions",
        [(group, "t", "smallest", time_at(0)) for group in "abc"],
    )
    fetches = make_fetches(
        spark, ("a", 0, 3, 1), ("a", 0, 1, 9), ("b", 1, 2, 0.9995), ("b", 2, 9, 1)
    )
    assert sorted_rows(head_to_head(records_df, subscriptions, fetches)) == [
        ("t", "a", "b", 2, 1, 1, 0, 1, -1),
        ("t", "a", "c", 0, 3, 0, 0, 0, None),
        ("t", "b", "c", 0, 3, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("copies", [2, 10_001])
def test_read_wait_task_count_scales_with_read_volume(spark, copies):
    records_df = records(
        spark, *[make_record(offset, 0) for offset in [*range(4000), *[7] * copies]]
    )
    fetches = make_fetches(
        spark, ("a", 0, 3000, 1), ("a", 0, 2**62, 2), ("b", 0, 4000, 3)
    )
    rows, num_tasks = run_with_small_tasks(
        spark,
        80_000,
        lambda: compute_wait_quantiles(compute_first_read_waits(records_df, fetches)),
    )
    assert rows == [
        ("a", "t", 4000, 1000, 2000, 2000, 2000),
        ("b", "t", 4000, 3000, 3000, 3000, 3000),
    ]
    assert 30 <= num_tasks <= 50


def test_head_to_head_task_count_scales_with_group_count(spark):
    records_df = records(spark, *[make_record(offset, 0) for offset in range(2000)])
    task_counts = []
    for groups in ("ab", "abcdef"):
        subscriptions = make_df(
            spark,
            "subscriptions",
            [(group, "t", "smallest", time_at(0)) for group in groups],
        )
        fetches = make_fetches(
            spark, *[(group, 0, 2000, ord(group)) for group in groups]
        )
        rows, num_tasks = run_with_small_tasks(
            spark, 80_000, partial(head_to_head, records_df, subscriptions, fetches)
        )
        assert rows == [
            ("t", a, b, 2000, 0, 0, 2000, 0, (ord(b) - ord(a)) * 1000)
            for a, b in combinations(groups, 2)
        ]
        task_counts.append(num_tasks)
    assert task_counts[1] > 2 * task_counts[0] >= 30
