"""Tests for topics, dumps, batch logs and merged tables."""

from datetime import timezone
from pathlib import Path
from time import monotonic, sleep
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    time_at,
    make_df,
    run_with_small_tasks,
    make_record,
    records,
    sorted_rows,
    wire_payload,
    write_tables,
)
from windrow.jobs.messages import topic_dump_reload
from windrow.operators.offsets import deduplicate_in_log_order
from windrow.operators.report_table import ReportTable
from windrow.operators.retention import expire_records
from windrow.schemas import RECORD_SCHEMA
from windrow.sources import folders
from windrow.sources.batch_log import BatchLog
from windrow.sources.delta_table import DeltaTable
from windrow.sources.kafka import KafkaTopics, from_kafka, to_kafka
from windrow.sources.topics import TopicFolder
from windrow.streaming.monitors import BatchMonitor


def test_topic_names_round_trip_through_folder_names(spark, folder):
    names = ["relay", "Relay", "", "a/b=c", "é ~*", "007", "__HIVE_DEFAULT_PARTITION__"]
    topics = TopicFolder(spark, f"{folder}/topics")
    assert topics.read().isEmpty()
    records_df = records(spark, *[make_record(0, 0, topic=name) for name in names])
    topics.append(records_df)

    assert sorted_rows(topics.read()) == sorted_rows(records_df)
    assert sorted_rows(topics.read(names[1:]), "topic") == sorted(
        (name,) for name in names[1:]
    )
    assert len(
        {entry.name.lower() for entry in Path(topics.path).glob("*/topic_dir=*")}
    ) == len(names)


def test_append_commits_records_and_end_offsets_atomically(spark, folder):
    records(spark, make_record(7, 0, b"left by a killed writer")).write.parquet(
        f"{folder}/_draft-0/topic_dir=t"
    )
    topics = TopicFolder(spark, folder)
    topics.append(records(spark, make_record(0, 1)))
    failing_df = (
        records(spark, make_record(1, 2), make_record(2, 3))
        .repartition(2)
        .filter("assert_true(msg_offset < 2) IS NULL")
    )
    with pytest.raises(Exception, match="msg_offset"):
        topics.append(failing_df)

    assert sorted_rows(topics.read()) == [make_record(0, 1)]
    assert sorted_rows(topics.ends()) == [("t", 0, 1)]
    assert not any("topic_dir" in path for path in topics.ends().inputFiles())


def test_append_writes_without_buffering_all_records(spark, folder):
    def yield_then_wait_for_file(batches):
        yield from batches
        deadline = monotonic() + 20
        while not any(Path(folder).rglob("part-*")):
            assert monotonic() < deadline, "the records are held back"
            sleep(0.05)

    rows = [make_record(offset, 0, topic="ab"[offset % 2]) for offset in range(30_000)]
    records_df = records(spark, *rows).coalesce(1)
    topics = TopicFolder(spark, folder)
    topics.append(records_df.mapInArrow(yield_then_wait_for_file, records_df.schema))
    assert sorted_rows(topics.read()) == sorted(rows)
    assert len(list(Path(folder).glob("*/topic_dir=*/part-*"))) == 2


def test_write_and_compaction_task_counts_scale_with_data_size(spark, folder):
    rows = [
        make_record(offset, offset, wire_payload(offset, "u" * 900))
        for offset in range(2000)
    ]
    topics = TopicFolder(spark, folder)
    commits = make_df(spark, "offset_commits", [])

    def append_and_read():
        topics.append(deduplicate_in_log_order(records(spark, *rows, *rows[:10])))
        return topics.read()

    stored_rows, num_tasks = run_with_small_tasks(spark, 50_000, append_and_read)
    assert stored_rows == rows and 36 <= num_tasks <= 45
    report, _ = run_with_small_tasks(
        spark, 50_000, lambda: expire_records(topics, commits, time_at(1000))
    )
    assert report == [
        ("t", 0, 1000, sum(len(row[-1]) for row in rows[:1000]), 0, 2000, 1000, 1000)
    ]
    assert sorted_rows(topics.read()) == rows[1000:]
    assert 18 <= len(topics.read().inputFiles()) <= 23


def test_file_compaction_does_not_duplicate_or_drop_records_for_consumers(
    spark, folder
):
    topics = TopicFolder(spark, f"{folder}/topics")
    monitor = BatchMonitor(spark, folder)
    stream = topics.stream()
    topics.append(records(spark, make_record(0, 0)))
    monitor.drain(stream)
    topics.replace(topics.read(), as_of=1)
    stale_df = topics.read()
    topics.append(records(spark, make_record(1, 1)))
    with pytest.raises(RuntimeError, match="another writer"):
        topics.replace(stale_df, as_of=2)
    monitor.drain(stream)
    assert sorted_rows(monitor.batches(), "first_offset", "batch_rows") == [
        (0, 1),
        (1, 1),
    ]


def test_dump_keeps_one_line_per_record_and_quarantines_rejects(spark, tmp_path):
    # Synthetic payloads: multiline, newline inside a string, truncated, blank and null.
    payloads = [
        b'{\r\n"uid":"a"}',
        b'{"message":-4,"uid":"b\nc"}',
        b'{"uid":\xff',
        b" \n",
        None,
    ]
    data_dir = write_tables(
        tmp_path / "in",
        topic_records=[make_record(n, 0, payload) for n, payload in enumerate(payloads)]
        * 2,
    )
    assert sorted_rows(
        topic_dump_reload(spark, data_dir, output=f"{tmp_path}/out")
    ) == [("t", 3, 2, 1, 2, -4, -4)]
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("t", '{"uid":�', "malformed")
    ]


def test_kafka_columns_map_to_records_and_back(spark):
    kafka_df = make_df(
        spark,
        "key binary, value binary, topic string, offset long",
        [(None, wire_payload(1), "t", 2**40)],
    )
    kafka_df = kafka_df.withColumns(
        {
            "partition": F.lit(3),
            "timestamp": F.lit(time_at(7).replace(tzinfo=timezone.utc)),
        }
    )
    records_df = from_kafka(kafka_df)
    assert records_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    assert sorted_rows(records_df) == [
        make_record(2**40, 7, wire_payload(1), partition=3)
    ]
    assert to_kafka(records_df).first().asDict() == {
        "topic": "t",
        "key": None,
        "value": wire_payload(1),
    }


def test_kafka_subscription_options(spark):
    kafka = KafkaTopics(spark, "broker.example:9092", {"security.protocol": "SSL"})
    assert kafka.source_options(["a", "b"], "latest", 50_000) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "50000",
    }
    for topics, starting_offsets in ([], "earliest"), (["a"], "middle"):
        with pytest.raises(ValueError):
            kafka.source_options(topics, starting_offsets)


def test_batch_log_ignores_duplicate_commits_and_failed_attempts(spark, folder):
    schema = "key string, value long"
    log = BatchLog(spark, folder, schema)
    assert log.read_all().isEmpty() and log.read_last().isEmpty()
    assert log.commit(0, make_df(spark, schema, [("a", 1), ("b", 1)]))
    assert not log.commit(0, make_df(spark, schema, [("a", 99)]))

    make_df(spark, schema, [("a", 98)]).write.parquet(
        f"{folder}/batch=10/attempt=0-broken"
    )
    assert log.last_batch() == 0
    assert log.commit(10, make_df(spark, schema, [("a", 2)]))
    assert sorted_rows(log.read_all()) == [("a", 1, 0), ("a", 2, 10), ("b", 1, 0)]
    assert sorted_rows(log.read_current(["key"])) == [("a", 2), ("b", 1)]


def test_batch_log_retention_deletes_only_batches_written_by_same_instance(
    spark, folder
):
    BatchLog(spark, folder, "id long", keep=2).commit(0, spark.range(1))
    log = BatchLog(spark, folder, "id long", keep=2)
    for batch_id in range(5):
        log.commit(batch_id, spark.range(1))
    assert sorted_rows(log.read_all(), "batch") == [(0,), (3,), (4,)]


def test_delta_table_compacts_deltas_by_level(spark, folder):
    table = DeltaTable(
        spark, folder, "id long", lambda df: df.agg(F.sum("id").alias("id")), fan_in=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 5):
        table.add(
            batch_id, spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1)
        )
    assert sorted_rows(table.read()) == [(111_111,)]
    assert len(table.read().inputFiles()) == 2
    with pytest.raises(ValueError, match="before batch 6"):
        table.add(7, spark.range(1))


def test_report_table_merge_is_idempotent_and_atomic(spark, folder, monkeypatch):
    table = ReportTable(spark, folder)
    table.merge(1, records(spark, make_record(0, 5), make_record(1, 7200)))
    before = sorted_rows(table.read())
    late_df = records(spark, make_record(2, 1), make_record(3, 15))

    def simulate_crash(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(folders, "make_marker", simulate_crash)
        table.merge(3, late_df)
    assert sorted_rows(table.read()) == before

    assert table.merge(3, late_df)
    assert not table.merge(3, late_df)
    assert sorted_rows(table.read()) == [
        ("t", time_at(0), 2, wire_payload(3).decode(), 1, 3),
        ("t", time_at(10), 1, wire_payload(4).decode(), 3, 3),
        ("t", time_at(7200), 1, wire_payload(2).decode(), 1, 1),
    ]
    assert sum("batch=1/" in path for path in table.read().inputFiles()) == 1
    with pytest.raises(ValueError, match="too late"):
        table.merge(2, late_df)


def test_scratch_folder_is_removed_and_non_empty_output_folder_is_rejected(
    spark, tmp_path
):
    with folders.scratch_folder(spark, "test") as scratch:
        assert scratch.startswith(folders.get_shared_root(spark)) and folders.exists(
            spark, scratch
        )
    assert not folders.exists(spark, scratch)

    (tmp_path / "precious").touch()
    with pytest.raises(FileExistsError):
        folders.prepare_output_folder(spark, "test", str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(unconfigured_spark)
