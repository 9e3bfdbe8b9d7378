"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from tests.builders import make_record, records, sorted_rows
from windrow.cli import build_parser, main, table_jobs
from windrow.operators.decode import decode_records
from windrow.sources.topics import TopicFolder
from windrow.streaming.monitors import BatchMonitor

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def windrow(capsys):
    def run(command: str) -> list[str]:
        main(command.split())
        return capsys.readouterr().out.splitlines()

    return run


def count_processed_messages(lines: list[str]) -> int:
    return sum(
        int(line.split(": ")[1])
        for line in lines
        if line.startswith("Processed messages: ")
    )


def test_produce_then_consume_from_earliest_offset(windrow, folder):
    topic_option = f"--topic-folder {folder}/topics"
    assert windrow(f"produce {topic_option} --topic load --end 25001 --step 10000") == [
        "Messages pushed: 10000",
        "Messages pushed: 20000",
        "Messages pushed: 25000",
    ]
    windrow(f"produce {topic_option} --topic other --end 5")
    assert (
        count_processed_messages(
            windrow(f"consume {topic_option} --topics load --window 60 --drain")
        )
        == 25_000
    )
    assert (
        count_processed_messages(
            windrow(f"consume {topic_option} --clock wall --by uid --drain")
        )
        == 25_004
    )


def test_producer_runs_on_different_topics_have_disjoint_uids(spark, windrow, folder):
    for topic in "ab":
        windrow(
            f"produce --topic-folder {folder} --topic {topic} --end 50 --pool-size 2"
        )
    assert (
        decode_records(TopicFolder(spark, folder).read())
        .select("uid")
        .distinct()
        .count()
        == 4
    )


def test_consume_from_latest_offset_and_resume(windrow, folder):
    topic_option = f"--topic-folder {folder}/topics"
    consume_command = (
        f"consume {topic_option} --start latest --output {folder}/out --drain"
    )
    windrow(f"produce {topic_option} --topic load --end 11")
    assert windrow(consume_command) == []
    windrow(f"produce {topic_option} --topic load --end 4")
    assert count_processed_messages(windrow(consume_command)) == 3


def test_produce_at_a_fixed_rate(spark, windrow, folder):
    lines = windrow(
        f"produce --topic-folder {folder} --topic load --end 9 --rate 5 --step 5"
    )
    assert lines == ["Messages pushed: 5", "Messages pushed: 8"]
    assert [
        count
        for _, count in sorted_rows(
            TopicFolder(spark, folder).read().groupBy("arrived_at").count()
        )
    ] == [5, 3]


def test_consumer_group_resumes_by_name_and_blocks_expiry_of_unread_records(
    spark, windrow, folder
):
    topics = TopicFolder(spark, folder)
    consume_command = f"consume --topic-folder {folder} --group readers --offset-reset smallest --drain"
    topics.append(records(spark, make_record(0, 0), make_record(1, 1)))
    assert count_processed_messages(windrow(consume_command)) == 2
    topics.append(records(spark, make_record(2, 2)))
    lines = windrow(f"expire --topic-folder {folder} --before 2030-01-01")
    assert sum(line.startswith("No longer needed") for line in lines) == 2
    assert sorted_rows(topics.read()) == [make_record(2, 2)]
    assert count_processed_messages(windrow(consume_command)) == 1


def test_max_rate_limits_every_micro_batch(spark, windrow, folder):
    TopicFolder(spark, f"{folder}/topics").append(
        records(spark, *[make_record(offset, 0) for offset in range(5)])
    )
    windrow(
        f"stream batches --topic-folder {folder}/topics --max-rate 2 --every 1 --output {folder}/out --drain"
    )
    assert sorted_rows(
        BatchMonitor(spark, f"{folder}/out").batches(), "batch_no", "batch_rows"
    ) == [(0, 2), (1, 2), (2, 1)]


def test_stream_mirror_copies_all_records(spark, windrow, folder):
    windrow(f"produce --topic-folder {folder}/topics --topic load --end 4")
    windrow(
        f"stream mirror --topic-folder {folder}/topics --output {folder}/out --drain"
    )
    source_df, mirrored_df = (
        TopicFolder(spark, f"{folder}/{path}").read()
        for path in ("topics", "out/topics")
    )
    assert sorted_rows(mirrored_df) == sorted_rows(source_df)


def test_run_accepts_job_specific_options(spark, windrow, rough_dir, folder):
    windrow(
        f"run lateness_by_delay --data {rough_dir} --delays-seconds 7 70 --result {folder}/result"
    )
    assert set(
        sorted_rows(spark.read.parquet(f"{folder}/result"), "delay_seconds")
    ) == {(7,), (70,)}


def test_parser_applies_defaults_and_rejects_invalid_arguments():
    parser = build_parser()
    args = parser.parse_args(
        "produce --brokers broker.example:9092 --topic load --client acks=all".split()
    )
    assert (args.end, args.pool_size, args.client) == (
        100_000_000,
        100,
        [("acks", "all")],
    )
    with pytest.raises(SystemExit):
        parser.parse_args("produce --topic-folder x --topic load --pool-size 0".split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in table_jobs() if f"| `{name}` |" not in readme] == []
