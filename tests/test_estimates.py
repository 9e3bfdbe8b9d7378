"""Tests for sketches, samples and models against exact results and held-out data."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.builders import time_at, make_df, make_record, records, sorted_rows
from tests.comparison import query_duckdb
from windrow.functions.times import utc_time
from windrow.jobs.benchmarks import bench_cost_model
from windrow.jobs.offsets import approx_read_wait_quantiles
from windrow.jobs.traffic import traffic_forecast
from windrow.jobs.users import approx_distinct_uids, approx_heavy_uids
from windrow.jobs.windows import window_message_sample
from windrow.operators.models import forecast_traffic, predict_costs
from windrow.operators.reads import compute_first_read_waits
from windrow.operators.samples import sample_windows
from windrow.operators.traffic import find_min_batch_caps
from windrow.operators.users import (
    estimate_distinct_uids,
    find_heavy_hitter_uids,
    uid_sketches,
)
from windrow.schemas import READER_KEY
from windrow.sources.tables import read_table, read_tables

READ_WAITS_SQL = """
    SELECT group_name, topic, partition_id, msg_offset,
           floor((epoch_us(min(fetched_at)) - epoch_us(min(arrived_at))) / 1000)::BIGINT
    FROM fetched GROUP BY ALL ORDER BY ALL
"""


def test_first_read_waits_match_naive_range_join(spark, rough_dir):
    waits = compute_first_read_waits(
        *read_tables(spark, rough_dir, "topic_records", "fetch_ranges")
    )
    assert sorted_rows(waits, *READER_KEY, "msg_offset", "wait_ms") == query_duckdb(
        READ_WAITS_SQL, rough_dir
    )


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    waits = defaultdict(list)
    for group, topic, _, _, wait in query_duckdb(READ_WAITS_SQL, medium_dir):
        waits[group, topic].append(wait)
    result = sorted_rows(approx_read_wait_quantiles(spark, medium_dir))
    assert len(result) == len(waits)
    for group, topic, count, *estimates, max_wait in result:
        sorted_waits = sorted(waits[group, topic])
        assert (count, max_wait) == (len(sorted_waits), sorted_waits[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_waits[max(low, 1) - 1]
                <= estimate
                <= sorted_waits[min(high, count) - 1]
            )


def test_distinct_uid_count_is_exact_at_low_cardinality(spark, rough_dir):
    exact_sql = """
        SELECT topic, length, time_bucket(to_seconds(length), arrived_at), count(*), count(DISTINCT uid)
        FROM (SELECT *, unnest([60, 3600]) AS length FROM usable) GROUP BY ALL ORDER BY ALL
    """
    assert sorted_rows(approx_distinct_uids(spark, rough_dir)) == query_duckdb(
        exact_sql, rough_dir
    )


def test_high_cardinality_sketch_has_bounded_size_and_ignores_duplicates(spark):
    minute = F.when(F.col("id") % 2 == 0, utc_time(time_at(0))).otherwise(
        utc_time(time_at(60))
    )
    messages = spark.range(200_000).withColumns(
        {"topic": F.lit("t"), "arrived_at": minute, "uid": F.hex("id")}
    )
    sketches = uid_sketches(messages)
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 70_000

    [(estimate,)] = sorted_rows(estimate_distinct_uids(sketches, [3600]), "approx_uids")
    assert estimate == pytest.approx(200_000, rel=0.05)
    sketches_with_duplicates = uid_sketches(messages.union(messages).repartition(5))
    assert sorted_rows(
        estimate_distinct_uids(sketches_with_duplicates, [3600]), "approx_uids"
    ) == [(estimate,)]


def test_heavy_hitter_estimates_are_within_error_bounds(spark, medium_dir):
    counts_sql = "SELECT topic, uid, count(*), sum(count(*)) OVER (PARTITION BY topic) FROM usable GROUP BY 1, 2"
    heavy_hitters = {
        (topic, uid): metrics
        for topic, uid, *metrics in sorted_rows(approx_heavy_uids(spark, medium_dir))
    }
    for topic, uid, count, total in query_duckdb(counts_sql, medium_dir):
        if (topic, uid) in heavy_hitters:
            estimate, topic_messages = heavy_hitters[topic, uid]
            assert (
                topic_messages == total
                and count >= total * 0.01
                and abs(estimate - count) <= total * 0.01
            )
        else:
            assert count < total * 0.02


@pytest.mark.parametrize("order", ["id", "-id", "hash(id)"])
def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark, order):
    row_id = F.col("id")
    uid = (
        F.when(row_id < 2000, "").when(row_id < 2999, "light").otherwise(F.hex(row_id))
    )
    messages = (
        spark.range(100_000)
        .orderBy(F.expr(order))
        .select(F.lit("t").alias("topic"), uid.alias("uid"))
    )
    [(_, heavy_hitter, estimate, total)] = sorted_rows(find_heavy_hitter_uids(messages))
    assert (heavy_hitter, total) == ("", 100_000) and abs(estimate - 2000) <= 200


def test_samples_are_complete_unbiased_and_deterministic(spark, medium_dir):
    ranks_sql = """
        SELECT topic, partition_id, msg_offset, window_start, raw, count(*) OVER (PARTITION BY window_start),
               row_number() OVER (PARTITION BY window_start ORDER BY arrival)
        FROM usable_once
    """
    candidates = {row[:3]: row[3:] for row in query_duckdb(ranks_sql, medium_dir)}
    samples = sorted_rows(window_message_sample(spark, medium_dir))

    window_sizes = {window: size for window, _, size, _ in candidates.values()}
    expected_keys = [
        (window, index + 1)
        for window in sorted(window_sizes)
        for index in range(min(5, window_sizes[window]))
    ]
    assert [row[:2] for row in samples] == expected_keys
    assert len({row[3:6] for row in samples}) == len(samples)
    assert all(candidates[row[3:6]][:3] == (row[0], row[6], row[2]) for row in samples)
    assert mean(
        (candidates[row[3:6]][3] - 0.5) / row[2] for row in samples
    ) == pytest.approx(0.5, abs=0.02)

    records_df = read_table(spark, medium_dir, "topic_records")
    assert (
        sorted_rows(sample_windows(records_df.union(records_df).repartition(5)))
        == samples
    )


def test_min_batch_cap_matches_brute_force_queue_simulation(spark):
    arrivals = [
        [9],
        [1],
        [6, 6, 6, 6, 6, 6, 0, 0, 20],
        [30, 0, 0, 0, 0, 25, 25, 0, 14],
        [4] * 40 + [11, 0, 11],
    ]

    def simulate_backlogs(batches, cap):
        backlog = 0
        for index, count in enumerate([*batches, 0, 0]):
            backlog = max(backlog + count - cap, 0)
            yield (
                backlog
                if backlog <= sum(batches[max(index - 1, 0) : index + 1])
                else math.inf
            )

    expected, rows = [], []
    for partition, batches in enumerate(arrivals):
        cap = next(
            cap
            for cap in range(1, 99)
            if max(simulate_backlogs(batches, cap)) < math.inf
        )
        expected.append(
            ("t", partition, max(batches), cap, max(simulate_backlogs(batches, cap)))
        )
        arrival_times = Counter(
            {index * 5: count for index, count in enumerate(batches)}
        ).elements()
        rows += [
            make_record(offset, seconds, partition=partition)
            for offset, seconds in enumerate(arrival_times)
        ]
    assert sorted_rows(find_min_batch_caps(records(spark, *rows))) == expected


def test_cost_model_halves_error_of_constant_cost_baseline(spark, medium_dir):
    reports_sql = """
        SELECT bench_id, line_no, processing_ms, processed_messages, started_at < '2025-05-17'
        FROM console_reports JOIN bench_runs USING (bench_id)
        WHERE processing_ms > 0 AND processed_messages > 0 ORDER BY ALL
    """
    reports = query_duckdb(reports_sql, medium_dir)
    training = [row for row in reports if row[4]]
    held_out = [row for row in reports if not row[4]]
    cost_per_message = sum(row[2] for row in training) / sum(row[3] for row in training)

    predictions = sorted_rows(bench_cost_model(spark, medium_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in held_out]
    error = median(
        abs(prediction / actual - 1) for _, _, actual, prediction in predictions
    )
    assert error < min(
        0.15,
        median(abs(row[3] * cost_per_message / row[2] - 1) for row in held_out) / 2,
    )


def cost_predictions(
    spark, threads_by_run: dict[int, int], reports: list[tuple]
) -> list[float]:
    """Train on runs with negative IDs and return predictions for the remaining runs."""
    runs = [
        (run_id, time_at(run_id), None, threads, 0, True, None)
        for run_id, threads in threads_by_run.items()
    ]
    reports_df = make_df(
        spark,
        "bench_id long, line_no long, processed_messages long, processing_ms long",
        reports,
    )
    return [
        row[-1]
        for row in sorted_rows(
            predict_costs(reports_df, make_df(spark, "bench_runs", runs), time_at(0))
        )
    ]


def test_cost_model_is_robust_to_long_outlier_run_and_ignores_held_out_labels(spark):
    threads = {run_id: 2 ** (run_id % 3) for run_id in range(-60, 1)}
    normal_reports = [
        (run_id, n, 2**n * 100, 2**n * 8 // threads[run_id])
        for run_id in range(-60, -1)
        for n in range(10)
    ]
    outlier_reports = [(-1, n, 2 ** (n % 10) * 100, 50) for n in range(3000)]
    [prediction] = cost_predictions(
        spark, threads, [*normal_reports, *outlier_reports, (0, 0, 12_800, 1)]
    )
    assert prediction == pytest.approx(1024, rel=0.2)
    assert cost_predictions(
        spark, threads, [*normal_reports, *outlier_reports, (0, 0, 12_800, 10**9)]
    ) == [prediction]


def test_cost_model_learns_from_a_single_run(spark):
    reports = [(-1, n, n * 1000, n * 10) for n in range(1, 9)] + [(1, 0, 4500, 1)]
    assert cost_predictions(spark, {-1: 3, 1: 7}, reports) == [
        pytest.approx(45, rel=0.05)
    ]


def test_forecast_outperforms_per_topic_training_mean(spark, medium_dir):
    training_means_sql = "SELECT topic, count(*) FILTER (arrived_at < '2025-06-01 00:30:00') / 90 FROM records_once GROUP BY 1"
    means = dict(query_duckdb(training_means_sql, medium_dir))
    forecast = sorted_rows(traffic_forecast(spark, medium_dir))
    assert len(forecast) == len(means) * 30
    error = mean(abs(prediction - actual) for _, _, actual, prediction in forecast)
    assert error < 0.8 * mean(
        abs(means[topic] - actual) for topic, _, actual, _ in forecast
    )


def test_forecast_does_not_use_future_data(spark, small_dir):
    records_df = read_table(spark, small_dir, "topic_records")
    burst_time = time_at(40 * 60)
    burst = [
        make_record(n, 40 * 60, topic=topic, partition=99)
        for topic in ("load-main", "new")
        for n in range(500)
    ]

    def collect_forecasts(source_df):
        forecast = forecast_traffic(source_df, time_at(30 * 60)).filter(
            "topic != 'new'"
        )
        return sorted_rows(forecast, "minute_start", "topic", "predicted_records")

    before = collect_forecasts(records_df)
    after = collect_forecasts(records_df.union(records(spark, *burst)))
    assert before != after
    assert [row for row in before if row[0] <= burst_time] == [
        row for row in after if row[0] <= burst_time
    ]


def test_predictions_are_null_without_training_data(spark, small_dir):
    early_cutoff = datetime(2000, 1, 1).isoformat()
    assert set(
        sorted_rows(bench_cost_model(spark, small_dir, early_cutoff), "predicted_ms")
    ) == {(None,)}
    assert set(
        sorted_rows(
            traffic_forecast(spark, small_dir, early_cutoff), "predicted_records"
        )
    ) == {(None,)}


def test_predictions_are_finite_and_non_negative_on_dirty_data(spark, rough_dir):
    for job in (bench_cost_model, traffic_forecast):
        predictions = [row[-1] for row in job(spark, rough_dir).collect()]
        assert predictions and all(0 <= value < math.inf for value in predictions)
