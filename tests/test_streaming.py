"""Tests for streaming job state across micro-batches, including replayed batches. Corrupt payloads are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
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
)
from windrow.operators.offsets import deduplicate_in_log_order
from windrow.sources.topics import TopicFolder
from windrow.streaming.activity import SessionTracker, UserTable
from windrow.streaming.archive import Archive, Mirror
from windrow.streaming.lateness import LateRouter
from windrow.streaming.monitors import BatchMonitor, DeliveryMonitor, StallMonitor
from windrow.streaming.retries import RetryFilter
from windrow.streaming.throttle import Throttle


def test_mirror_deduplicates_records_across_batches(spark, folder):
    mirror = Mirror(spark, folder)
    originals = [
        make_record(0, 0, b"\xff"),
        make_record(1, 5000, None),
        make_record(2, 9000, b"\xff"),
    ]
    feed(mirror, originals[0], originals[0])
    feed(mirror, originals[1])
    uncommit_last_batch(mirror)
    feed(mirror, originals[2], originals[0])
    assert sorted_rows(mirror.copy.read()) == originals


def test_heavily_duplicated_records_are_aggregated_before_sorting(spark):
    small_df = records(spark, make_record(0, 0), make_record(0, 0), make_record(1, 1))
    duplicated_df = small_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    ).drop("copy")
    for df, expected_shuffles in (small_df, 1), (duplicated_df, 2):
        deduplicated_df = deduplicate_in_log_order(df)
        assert (
            deduplicated_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == expected_shuffles
        )
        assert sorted_rows(deduplicated_df) == [make_record(0, 0), make_record(1, 1)]


def test_archive_partitions_by_topic_and_hour_and_ignores_replayed_batch(spark, folder):
    archive = Archive(spark, folder)
    feed(archive, make_record(0, -1), make_record(1, 1, b"[]"))
    uncommit_last_batch(archive)
    feed(archive, make_record(1, 1, b"[]"), make_record(2, 2))

    assert sorted_rows(archive.messages(), "msg_offset", "message", "uid") == [
        (0, 1, "u"),
        (2, 3, "u"),
    ]
    assert sorted_rows(archive.quarantined()) == [
        (*make_record(1, 1, b"[]"), "malformed")
    ]
    hours = sorted(
        entry.name for entry in Path(folder, "messages", "topic_dir=t").iterdir()
    )
    assert hours == ["hour=2025-05-31T23", "hour=2025-06-01T00"]


@pytest.mark.parametrize("kind", [Mirror, Archive, UserTable, SessionTracker])
def test_small_batch_does_not_read_or_rewrite_existing_files(spark, folder, kind):
    def list_data_files() -> set[Path]:
        return {
            file
            for file in Path(folder).rglob("part-*")
            if not {"input", "ends"} & set(file.parts)
        }

    job = kind(spark, folder)
    feed(
        job,
        *[
            make_record(n, n * 600, wire_payload(n, f"user-{n}") if n % 5 else b"[]")
            for n in range(30)
        ],
    )
    existing_files = list_data_files()
    for file in existing_files:
        # Corrupt the existing files so that the next batch fails if it reads any of them.
        file.write_bytes(b"spoilt")

    feed(job, make_record(30, 86_400))
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files() - existing_files
        )
        <= 3
    )


def test_late_records_are_detected_per_partition_and_stored_unchanged(spark, folder):
    router = LateRouter(spark, folder, grace_seconds=3)
    feed(
        router,
        make_record(0, 1),
        make_record(1, 13),
        make_record(0, 12.999999, partition=1),
    )
    uncommit_last_batch(router)
    feed(router, make_record(1, 2, partition=1))
    feed(
        router,
        make_record(1, 13),
        make_record(2, 9, b"\xff"),
        make_record(2, 9, b"\xff"),
        make_record(3, 10),
    )

    assert sorted_rows(router.counts()) == [
        ("t", time_at(0), 2, 1),
        ("t", time_at(10), 3, 0),
    ]
    assert sorted_rows(router.late_records()) == [make_record(2, 9, b"\xff")]


def test_late_router_raises_on_out_of_order_offsets(spark, folder):
    router = LateRouter(spark, folder)
    feed(router, make_record(5, 0))
    with pytest.raises(StreamingQueryException, match="offset 3 after 5"):
        feed(router, make_record(3, 0))


def test_dropped_retries_extend_deduplication_window_across_batches(spark, folder):
    retry_filter = RetryFilter(spark, folder)
    unnumbered = make_record(2, 120, wire_payload("null"))
    feed(
        retry_filter,
        make_record(0, 0, wire_payload(1)),
        make_record(1, 120, wire_payload(1)),
        unnumbered,
    )
    uncommit_last_batch(retry_filter)
    feed(
        retry_filter,
        unnumbered,
        make_record(3, 120, wire_payload("null")),
        make_record(4, 240, b'{"uid":"u","message":1}'),
    )
    feed(retry_filter, make_record(5, 360.000001, wire_payload(1)))

    assert sorted_rows(retry_filter.kept(), "msg_offset") == [(0,), (2,), (3,), (5,)]
    assert spark.read.parquet(f"{folder}/recent/batch=2").count() == 1


def test_late_message_is_counted_but_does_not_overwrite_latest(spark, folder):
    table = UserTable(spark, folder)
    feed(
        table,
        make_record(0, 50, wire_payload("null")),
        make_record(1, 20, wire_payload(1, "U")),
    )
    uncommit_last_batch(table)
    feed(table, make_record(2, 10, wire_payload(7), topic="other"))
    assert sorted_rows(table.users()) == [
        ("U", 1, time_at(20), time_at(20), "t", 1),
        ("u", 2, time_at(10), time_at(50), "t", None),
    ]


def test_late_message_merges_two_sessions(spark, folder):
    tracker = SessionTracker(spark, folder)
    feed(tracker, make_record(0, 0), make_record(1, 120), make_record(2, 180.000001))
    assert tracker.sessions().count() == 3
    uncommit_last_batch(tracker)
    feed(tracker, make_record(3, 60))
    assert sorted_rows(tracker.sessions()) == [
        ("u", time_at(0), time_at(120), 3),
        ("u", time_at(180.000001), time_at(180.000001), 1),
    ]


def test_only_closed_sessions_are_stored_with_grace_period(spark, folder):
    tracker = SessionTracker(spark, folder, grace_seconds=5)
    feed(tracker, make_record(0, 0), make_record(1, 30), make_record(2, 100))
    assert sorted_rows(tracker.sessions()) == [("u", time_at(0), time_at(30), 2)]


def test_stall_alert_opens_during_stall_and_closes_on_recovery(spark, folder):
    monitor = StallMonitor(spark, folder)
    feed(
        monitor,
        make_record(0, 0),
        make_record(0, 30, partition=1),
        make_record(1, 60, partition=1),
    )
    assert sorted_rows(monitor.alerts()) == [("t", 0, time_at(0), None, 60_000)]
    uncommit_last_batch(monitor)
    feed(monitor, make_record(1, 75.0009))
    assert sorted_rows(monitor.alerts()) == [
        ("t", 0, time_at(0), time_at(75.0009), 75_000)
    ]


def test_out_of_order_timestamp_does_not_trigger_stall_alert(spark, folder):
    monitor = StallMonitor(spark, folder)
    feed(monitor, *[make_record(offset, offset * 50) for offset in range(5)])
    feed(monitor, make_record(5, 20), make_record(6, 210))
    assert monitor.alerts().isEmpty()


@pytest.mark.parametrize(
    "order", ["SSRR", "RRSS"], ids=["sends ahead", "records ahead"]
)
def test_delivery_status_is_independent_of_stream_order(spark, folder, order):
    sends = [
        [(1, "t", 1, "u", time_at(0)), (1, "t", 2, "u", time_at(0))],
        [(1, "t", 3, "u", time_at(105)), (1, "t", 4, "u", time_at(106))],
    ]
    arrivals = [[make_record(0, 10), make_record(1, 10.000001)], [make_record(2, 100)]]
    topics = TopicFolder(spark, f"{folder}/topics")
    send_log = Path(folder, "sends")
    send_log.mkdir()
    monitor = DeliveryMonitor(spark, folder)
    send_stream = spark.readStream.schema(
        make_df(spark, "outbound_messages", []).schema
    ).parquet(str(send_log))

    for source in order:
        if source == "S":
            make_df(spark, "outbound_messages", sends.pop(0)).write.mode(
                "append"
            ).parquet(str(send_log))
        else:
            topics.append(records(spark, *arrivals.pop(0)))
        monitor.drain(monitor.merged(send_stream, topics.stream()))

    assert sorted_rows(monitor.undelivered(), "message") == [(2,), (4,)]
    assert sorted_rows(monitor.timed_out(), "message") == [(2,)]


def test_offset_gaps_and_duplicates_do_not_count_toward_rate_limit(spark, folder):
    backlog = records(
        spark,
        *[make_record(offset, 0) for offset in (0, 0, 9, 2**40, 2**40)],
        make_record(4, 0, partition=1),
    )
    monitor = BatchMonitor(spark, folder)
    throttle = Throttle(spark, f"{folder}/throttle", cap=2)
    for _ in range(2):
        throttle.process(backlog, 0)
    monitor.drain(throttle.stream)
    assert sorted_rows(monitor.batches()) == [
        (0, "t", 0, 0, 9, 2),
        (0, "t", 1, 4, 4, 1),
        (1, "t", 0, 2**40, 2**40, 1),
    ]


def test_segment_is_split_across_files_but_read_as_one_batch(spark, folder):
    multi_partition_rows = [
        make_record(offset, 0, partition=partition)
        for partition in range(30)
        for offset in range(2)
    ]
    monitor = BatchMonitor(spark, folder)
    throttle = Throttle(spark, f"{folder}/throttle", cap=2)
    throttle.process(
        records(
            spark,
            *multi_partition_rows,
            *[make_record(offset, 0) for offset in (2, 3, 4)],
        ),
        0,
    )
    files = Path(folder, "throttle/queue/load=0/segment=0").glob("part-*")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 60 and max(row_counts) <= 30
    monitor.drain(throttle.stream)
    first_batch = [(0, "t", partition, 0, 1, 2) for partition in range(30)]
    assert sorted(sorted_rows(monitor.batches())) == [
        *first_batch,
        (1, "t", 0, 2, 3, 2),
        (2, "t", 0, 4, 4, 1),
    ]


def test_rate_limit_is_enforced_after_restart_on_larger_cluster(
    spark, folder, monkeypatch
):
    monitor = BatchMonitor(spark, folder)
    Throttle(spark, f"{folder}/throttle", cap=1).process(
        records(spark, make_record(0, 0), make_record(1, 0)), 0
    )
    monkeypatch.setattr("windrow.streaming.throttle.task_count", lambda _: 7)
    throttle = Throttle(spark, f"{folder}/throttle", cap=1)
    throttle.process(records(spark, make_record(2, 0)), 1)
    with monitor.running(throttle.stream, every_seconds=0) as (query,):
        query.processAllAvailable()
    assert sorted_rows(monitor.batches(), "batch_no", "first_offset", "batch_rows") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_queue_without_saved_file_count_reads_one_file_per_batch(spark, folder):
    for offset in range(2):
        records(spark, make_record(offset, 0)).coalesce(1).write.parquet(
            f"{folder}/throttle/queue/load=0/segment={offset}"
        )
    monitor = BatchMonitor(spark, folder)
    monitor.drain(Throttle(spark, f"{folder}/throttle", cap=1).stream)
    assert sorted_rows(monitor.batches(), "batch_no", "batch_rows") == [(0, 1), (1, 1)]


def test_draining_topic_folder_respects_max_batch_bytes(spark, folder):
    topics = TopicFolder(spark, f"{folder}/topics")
    monitor = BatchMonitor(spark, folder)
    for offset in range(3):
        topics.append(records(spark, make_record(offset, 0)))
    monitor.drain(topics.stream(max_batch_bytes=1))
    assert sorted_rows(monitor.batches(), "batch_no", "first_offset", "batch_rows") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]
