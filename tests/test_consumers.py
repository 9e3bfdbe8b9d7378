"""Test batch and streaming window reports from each kind of starting offset. Payloads are synthetic."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    time_at,
    feed,
    uncommit_last_batch,
    make_df,
    make_record,
    records,
    sorted_rows,
    wire_payload,
    write_tables,
)
from windrow.functions.report_text import LABELS, format_report
from windrow.jobs import benchmarks, consumers, streams
from windrow.operators.console import parse_reports
from windrow.operators.decode import decode_records, get_usable_messages
from windrow.operators.windows import summarize_windows, build_window_reports
from windrow.plans.joins import BROADCAST_LIMIT_SETTING
from windrow.schemas import READER_KEY
from windrow.session import default_settings
from windrow.sources.tables import read_table
from windrow.sources.topics import TopicFolder
from windrow.streaming.base import await_all
from windrow.streaming.benchmark import search_max_load, measure_sustained_rate
from windrow.streaming.consumer import ReportConsumer
from windrow.streaming.groups import ConsumerGroup
from windrow.streaming.replay import SLICE_COLUMN, replay_slices
from windrow.streaming.sinks import print_reports
from windrow.streaming.subscribers import (
    DeliveryJob,
    GroupConsumer,
    TailSubscriptions,
    read_saved_positions,
)

REPORT = """\
***************************************************************************
Processing time: 8500
Expected time: 10000
Processed messages: 2
Message example: {"message": 9, "uid":"u"}
Recovered json: {"message":9,"uid":"u"}
"""


def test_report_is_printed_and_round_trips_through_parser(spark, capsys):
    reports_df = build_window_reports(
        summarize_windows(
            decode_records(
                records(spark, make_record(0, 9.999999), make_record(8, 1.5009))
            )
        )
    )
    print_reports(reports_df)
    assert capsys.readouterr().out == REPORT

    lines_df = reports_df.select(
        F.posexplode(F.split(format_report(), "\n")).alias("line_no", "line_text")
    )
    assert sorted_rows(
        parse_reports(lines_df.withColumn("bench_id", F.lit(1))), *LABELS
    ) == sorted_rows(reports_df, *LABELS)


@pytest.mark.parametrize("tasks", [1, 3])
def test_timestamp_ties_are_broken_by_lowest_partition_and_offset(spark, tasks):
    tied_df = records(
        spark,
        make_record(0, 1, partition=1),
        make_record(7, 1),
        make_record(5, 1),
        make_record(2, 2),
    ).repartition(tasks)
    assert sorted_rows(
        summarize_windows(decode_records(tied_df)), "first_record.msg_offset"
    ) == [(5,)]


@pytest.mark.parametrize("options", [{"keys": ["uid"]}, {"slide_seconds": 5}])
def test_out_of_order_stream_matches_batch_result(spark, rough_dir, folder, options):
    records_df = read_table(spark, rough_dir, "topic_records")
    consumer = ReportConsumer(spark, folder, on_unusable="quarantine", **options)
    replay_slices(
        records_df.withColumn(SLICE_COLUMN, F.pmod(F.hash("msg_offset"), F.lit(2))),
        consumer,
    )

    expected_df = build_window_reports(
        summarize_windows(get_usable_messages(records_df), **options)
    )
    assert sorted_rows(consumer.reports()) == sorted_rows(expected_df)
    assert (
        consumer.quarantined().count()
        == records_df.count() - get_usable_messages(records_df).count()
    )


def test_watermark_closes_streaming_windows(spark, folder):
    topics = TopicFolder(spark, f"{folder}/topics")
    topics.append(
        records(spark, make_record(0, 1), make_record(1, 12), make_record(2, 24))
    )
    summaries_df = summarize_windows(
        decode_records(topics.stream()), ["uid"], grace_seconds=5
    )
    writer = summaries_df.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(availableNow=True)
    writer.start(f"{folder}/closed").awaitTermination()
    assert sorted_rows(
        spark.read.parquet(f"{folder}/closed"), "uid", "window_start"
    ) == [("u", time_at(0))]


def test_closed_windows_are_written_once_across_restarts(spark, folder):
    def run_consumer(*rows):
        consumer = ReportConsumer(spark, folder, grace_seconds=0)
        feed(consumer, *rows)
        return sorted_rows(
            consumer.issued(), "window_start", "processed_messages", "processing_ms"
        )

    closed_windows = [
        (time_at(0), 3, 10_000),
        (time_at(10), 1, 10_000),
        (time_at(30), 2, 9_000),
    ]
    assert (
        run_consumer(
            make_record(0, 0),
            make_record(1, 4),
            make_record(2, 9.999),
            make_record(3, 10),
        )
        == closed_windows[:1]
    )
    uncommit_last_batch(ReportConsumer(spark, folder))
    assert run_consumer(make_record(4, 35)) == closed_windows[:2]
    assert run_consumer(make_record(5, 3), make_record(6, 31)) == closed_windows[:2]
    assert run_consumer(make_record(7, 60)) == closed_windows

    report_files = set(Path(folder, "reports").rglob("*"))
    assert run_consumer() == closed_windows
    assert set(Path(folder, "reports").rglob("*")) == report_files


def test_each_window_is_printed_once_and_late_records_update_report_table(
    spark, folder, capsys
):
    consumer = ReportConsumer(spark, folder, sink=print_reports)
    for start in range(0, 20, 5):
        feed(
            consumer,
            *[make_record(second, second) for second in range(start, start + 5)],
        )
    feed(consumer, make_record(20, 3))
    consumer.finish()
    consumer.finish()

    count_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("Processed messages")
    ]
    assert count_lines == ["Processed messages: 10"] * 2
    assert sorted_rows(consumer.reports(), "window_start", "processed_messages") == [
        (time_at(0), 11),
        (time_at(10), 10),
    ]
    assert sorted_rows(spark.read.parquet(f"{folder}/open/batch=8"), "pane") == [
        (time_at(10),)
    ]


def test_reports_and_quarantine_share_single_read_that_skips_backlog(spark, folder):
    topics = TopicFolder(spark, f"{folder}/topics")
    consumer = ReportConsumer(spark, folder, on_unusable="quarantine")
    topics.append(records(spark, make_record(0, 0)))
    stream_df = topics.stream(["t"], start=topics.tail())

    def run_and_count_input_rows() -> int:
        with consumer.running(stream_df) as queries:
            await_all(queries)
            return sum(
                progress.numInputRows
                for query in queries
                for progress in query.recentProgress
            )

    assert run_and_count_input_rows() == 0
    malformed_record = make_record(2, 2, b"[]")
    topics.append(
        records(
            spark,
            make_record(1, 1),
            malformed_record,
            malformed_record,
            make_record(0, 0, topic="other"),
        )
    )
    assert run_and_count_input_rows() == 3
    assert sorted_rows(consumer.quarantined()) == [(*malformed_record, "malformed")] * 2


def test_strict_consumer_error_identifies_invalid_record(spark, folder):
    with pytest.raises(
        StreamingQueryException, match="topic t, partition 0, offset 1: empty"
    ):
        feed(ReportConsumer(spark, folder), make_record(0, 0), make_record(1, 1, None))
    assert not spark.streams.active


def test_follow_closes_idle_windows_and_consumes_new_records_until_failure(
    spark, folder
):
    topics = TopicFolder(spark, f"{folder}/topics")
    reported_counts = []
    pending_batches = [
        [make_record(1, 1), make_record(2, 1.5)],
        [make_record(3, 2, b"[]")],
    ]

    def publish_next_batch(reports_df):
        reported_counts.extend(sorted_rows(reports_df, "processed_messages"))
        topics.append(records(spark, *pending_batches.pop(0)))

    topics.append(records(spark, make_record(0, 0)))
    with pytest.raises(StreamingQueryException, match="offset 3: malformed"):
        ReportConsumer(spark, folder, window_seconds=1, sink=publish_next_batch).follow(
            topics.stream(), every_seconds=1
        )
    assert reported_counts == [(1,), (2,)]


def test_strict_run_reports_records_before_first_invalid_offset_per_partition(
    spark, tmp_path
):
    records_with_errors = [
        make_record(0, 1),
        make_record(1, 2, b"{}"),
        make_record(2, 3),
        make_record(3, 4, None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        topic_records=[*records_with_errors, make_record(7, 5, partition=1)],
    )
    stops_df = consumers.consume_strict_stop(spark, data_dir, output=f"{tmp_path}/out")
    assert sorted_rows(stops_df) == [
        ("t", 0, True, 1, "missing_uid", 1),
        ("t", 1, False, None, None, 1),
    ]
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/reports"),
        "window_start",
        "processed_messages",
    ) == [(time_at(0), 2)]


@pytest.mark.parametrize(
    "settings", [{}, {BROADCAST_LIMIT_SETTING: "0"}], ids=["broadcast", "salted"]
)
def test_tail_subscription_preserves_start_offsets_across_restart(
    spark, folder, settings
):
    topics = TopicFolder(spark, f"{folder}/topics")
    delivery_job = DeliveryJob(spark, folder)
    subscriptions_df = make_df(
        spark, "subscriptions", [("g", "t", "largest", time_at(10))]
    )
    for new_records in [make_record(0, 1), make_record(1, 2)], [
        make_record(2, 11),
        make_record(3, 4),
        make_record(0, 12, partition=1),
    ]:
        topics.append(records(spark, *new_records))
        with default_settings(spark, settings):
            tail = TailSubscriptions(spark, folder)
            tail.subscribe(subscriptions_df, topics.ends())
            delivery_job.drain(tail.deliveries(topics.stream()))
    assert sorted_rows(delivery_job.delivered(), "partition_id", "msg_offset") == [
        (0, 2),
        (0, 3),
        (1, 0),
    ]


def test_start_offsets_are_resolved_at_each_subscription_time(spark, tmp_path):
    subscriptions = [
        ("early", "t", "largest", time_at(2)),
        ("late", "t", "largest", time_at(4)),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        topic_records=[make_record(n, n) for n in range(6)],
        subscriptions=subscriptions,
    )
    assert (
        streams.stream_topic_tail(spark, data_dir, output=f"{tmp_path}/out").count()
        == 4 + 2
    )
    start_offsets_df = TailSubscriptions(spark, f"{tmp_path}/out").starts()
    assert sorted_rows(start_offsets_df, "batch", "group_name", "next_offset") == [
        (1, "early", 2),
        (2, "late", 4),
    ]


@pytest.mark.parametrize(
    ("subscribed", "counts"), [(-5, [(2,)]), (5, [])], ids=["before all", "after all"]
)
def test_subscription_outside_record_time_range(spark, tmp_path, subscribed, counts):
    subscription = "report-live", "t", "largest", time_at(subscribed)
    data_dir = write_tables(
        tmp_path,
        topic_records=[make_record(0, 1), make_record(1, 2)],
        subscriptions=[subscription],
    )
    assert (
        sorted_rows(
            consumers.consume_tail_report(spark, data_dir), "processed_messages"
        )
        == counts
    )


def test_action_callback_receives_reports_per_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        topic_records=[make_record(0, 1), make_record(1, 12), make_record(2, 25)],
        subscriptions=[("report-live", "t", "largest", time_at(10))],
    )

    def write_examples(reports):
        (tmp_path / f"{uuid.uuid4()}.json").write_text(
            json.dumps([report.message_example for report in reports])
        )

    consumers.consume_tail_report(spark, data_dir, action=write_examples)
    examples = [
        example
        for path in tmp_path.glob("*.json")
        for example in json.loads(path.read_text())
    ]
    assert sorted(examples) == [wire_payload(2).decode(), wire_payload(3).decode()]


def test_group_offsets_advance_independently_and_batch_replay_is_idempotent(
    spark, folder
):
    start_offsets_df = make_df(
        spark,
        "offset_commits",
        [("behind", "t", 0, 1, time_at(0)), ("ahead", "t", 0, 3, time_at(0))],
    )
    consumer = GroupConsumer(spark, folder, start_offsets_df)
    feed(consumer, make_record(0, 0), make_record(1, 1))
    assert sorted_rows(
        read_saved_positions(spark, folder), "group_name", "next_offset"
    ) == [("ahead", 3), ("behind", 2)]
    uncommit_last_batch(consumer)
    feed(consumer, make_record(2, 2), make_record(3, 3), make_record(4, 4, None))
    assert sorted_rows(
        read_saved_positions(spark, folder), "group_name", "next_offset"
    ) == [("ahead", 5), ("behind", 5)]
    assert sorted_rows(consumer.reports(), "group_name", "processed_messages") == [
        ("ahead", 1),
        ("behind", 3),
    ]


def test_group_consumer_handles_out_of_order_batches(spark, folder):
    consumer = GroupConsumer(
        spark, folder, make_df(spark, "offset_commits", [("g", "t", 0, 1, time_at(0))])
    )
    feed(consumer, make_record(3, 3))
    feed(consumer, make_record(0, 0), make_record(1, 1), make_record(3, 3))
    assert sorted_rows(consumer.reports(), "processed_messages", "message_example") == [
        (3, wire_payload(2).decode())
    ]
    assert sorted_rows(read_saved_positions(spark, folder), "next_offset") == [(4,)]


def test_rerun_from_saved_offsets_consumes_nothing(spark, rough_dir, folder):
    first_output = f"{folder}/first"
    second_output = f"{folder}/second"
    assert not consumers.consume_group_resume_report(
        spark, rough_dir, output=first_output
    ).isEmpty()
    assert consumers.consume_group_resume_report(
        spark, rough_dir, previous_output=first_output, output=second_output
    ).isEmpty()
    positions = [
        sorted_rows(read_saved_positions(spark, output), *READER_KEY, "next_offset")
        for output in (first_output, second_output)
    ]
    assert positions[0] == positions[1]


def test_group_starting_at_latest_offset_loses_no_records_between_members(
    spark, folder
):
    topics = TopicFolder(spark, f"{folder}/topics")
    group = ConsumerGroup(spark, f"{folder}/commits", "g", "largest")

    def run_new_member(name: str, *new_records: tuple) -> list[tuple]:
        topics.append(records(spark, *new_records))
        consumer = ReportConsumer(spark, f"{folder}/{name}", group=group)
        consumer.drain(group.resume(topics, consumer.folder))
        return sorted_rows(consumer.reports(), "processed_messages")

    assert run_new_member("first", make_record(0, 0), make_record(1, 1)) == []
    assert run_new_member("second", make_record(2, 2)) == [(1,)]
    assert sorted_rows(group.positions()) == [("t", 0, 3)]
    assert Path(folder, "second", "start").read_text().endswith("02")


def test_wall_clock_reports_sum_to_message_count_per_uid(spark, rough_dir):
    reports_df = consumers.consume_wall_clock_by_uid(spark, rough_dir, window_seconds=1)
    expected_df = (
        get_usable_messages(read_table(spark, rough_dir, "topic_records"))
        .groupBy("uid")
        .count()
    )
    assert sorted_rows(
        reports_df.groupBy("uid").sum("processed_messages")
    ) == sorted_rows(expected_df)
    assert reports_df.select("batch", "processing_ms").distinct().count() == 2


def test_wall_clock_consumer_assigns_every_message_to_a_window(spark, rough_dir):
    reports_df = consumers.consume_wall_clock_report(
        spark, rough_dir, windows=3, window_seconds=1
    )
    reports = reports_df.orderBy("batch").collect()
    usable_count = get_usable_messages(
        read_table(spark, rough_dir, "topic_records")
    ).count()
    assert sum(report.processed_messages for report in reports) == usable_count
    assert [report.expected_ms for report in reports] == [1000] * 3
    for report, next_report in zip(reports, reports[1:]):
        assert (
            0
            < report.processing_ms
            <= (next_report.window_start - report.window_start).total_seconds() * 1000
        )


@pytest.mark.parametrize("limit", [0.01, 3, 1e9])
def test_max_load_search_converges_within_tolerance_in_few_steps(limit):
    attempted_loads = []

    def measure_utilization(load: float) -> float:
        attempted_loads.append(load)
        return 0.05 + 0.95 * load / limit

    search_max_load(measure_utilization, load=1, tolerance=0.1, least_load=1e-6)
    lower_bound = max(load for load in attempted_loads if load <= limit)
    upper_bound = min(load for load in attempted_loads if load > limit)
    assert upper_bound / lower_bound <= 1.1 + 1e-9 and len(attempted_loads) <= 14


def test_max_load_search_stops_when_minimum_load_overruns():
    attempted_loads = []
    search_max_load(
        lambda load: attempted_loads.append(load) or 2.0,
        load=1,
        tolerance=0.5,
        least_load=0.1,
    )
    assert attempted_loads[-1] == 0.1


def test_benchmark_compares_processing_time_to_consumer_window(
    spark, tmp_path, monkeypatch
):
    # Mock start and end times for the warm-up, two 4 s windows and two 11 s windows.
    clock_readings = iter([0, 1, 10, 14, 20, 24, 100, 111, 200, 211])
    monkeypatch.setattr(
        "windrow.streaming.consumer.monotonic", lambda: next(clock_readings)
    )
    data_dir = write_tables(tmp_path, producer_plans=[(1, "t", 2, None, None)])
    steps_df = benchmarks.benchmark_sustained_rate(spark, data_dir, tolerance=15)
    assert sorted_rows(steps_df, "step", "processing_ms", "expected_ms", "kept_up") == [
        (0, 4_000, 10_000, True),
        (1, 11_000, 10_000, False),
    ]


def test_benchmark_increases_rate_until_consumer_overruns(spark, monkeypatch):
    # Mock start and end times for the warm-up and two benchmark steps.
    clock_readings = iter([0, 1, 10, 14, 100, 111])
    monkeypatch.setattr(
        "windrow.streaming.consumer.monotonic", lambda: next(clock_readings)
    )
    plans_df = make_df(spark, "producer_plans", [(1, "t", 101, None, None)])
    steps_df = measure_sustained_rate(
        plans_df, tolerance=15, window_seconds=10, windows_per_step=1
    )
    assert sorted_rows(
        steps_df,
        "offered_rate",
        "processing_ms",
        "kept_up",
        "highest_sustained_rate",
        "limit_reached",
    ) == [
        (10.0, 4_000, True, 10.0, True),
        (100.0, 11_000, False, 10.0, True),
    ]
