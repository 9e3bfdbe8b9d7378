"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest

from windrow.cli import table_jobs

JOBS = table_jobs()


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "message_decode",
        "message_encode",
        "message_roundtrip",
        "record_text_decode",
        "custom_schema_decode",
    ],
)
def test_row_level_jobs_avoid_python_udfs_and_shuffles(spark, small_dir, name):
    assert not re.search(
        "Exchange|Python|Pandas", final_plan(JOBS[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "window_count",
        "window_first_message",
        "window_by_uid",
        "window_sliding",
        "window_report_text",
    ],
)
def test_window_jobs_shuffle_once_after_a_partial_aggregate(spark, small_dir, name):
    plan = final_plan(JOBS[name](spark, small_dir))
    assert plan.count("Exchange") == 1
    assert re.search("partial_(count|min)", plan.split("Exchange")[1])


def test_dropping_invalid_records_does_not_reparse_json(spark, small_dir):
    plan = final_plan(JOBS["message_decode"](spark, small_dir))
    assert sum("from_json" in operator for operator in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "name",
    [
        "batch_offset_ranges",
        "lateness_by_delay",
        "sequence_step_audit",
        "window_top_uids",
    ],
)
def test_jobs_reusing_intermediate_results_scan_once(spark, small_dir, name):
    assert final_plan(JOBS[name](spark, small_dir)).count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    ["offset_holes", "batch_offset_ranges", "topic_throughput", "consumer_lag_history"],
)
def test_offset_jobs_do_not_read_payloads(spark, small_dir, name):
    assert "payload" not in final_plan(JOBS[name](spark, small_dir))


def test_top_users_are_limited_before_the_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        final_plan(JOBS["window_top_uids"](spark, small_dir)),
    )


def test_range_replay_pushes_filter_down_to_scan(spark, small_dir):
    assert "LessThan(arrived_at" in final_plan(
        JOBS["topic_range_replay"](spark, small_dir)
    )
