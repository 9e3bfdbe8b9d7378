"""Tests for running producer plans and publishing messages."""

import pytest

from tests.builders import time_at, make_df, sorted_rows
from windrow.jobs.delivery import resend_lost_messages
from windrow.operators.delivery import find_lost_ranges
from windrow.schemas import POSITION_KEY
from windrow.sources.tables import read_table
from windrow.sources.topics import TopicFolder
from windrow.streaming.producer import PacedProducer


class PartialWriteTopics(TopicFolder):
    def append(self, records):
        super().append(records.filter("msg_offset % 2 = 0"))
        raise OSError("interrupted")


def test_progress_is_reported_after_records_are_readable_and_before_next_batch(
    spark, folder
):
    topics = TopicFolder(spark, f"{folder}/topics")
    progress_events = []

    def record_progress(lines):
        progress_events.extend(
            (line, topics.read().count())
            for (line,) in sorted_rows(lines, "progress_line")
        )

    plans = make_df(spark, "producer_plans", [(1, "t", 8, None, None)])
    PacedProducer(
        spark, folder, plans, topics, step=3, on_progress=record_progress
    ).run(rows_per_batch=3, every_seconds=0)
    assert progress_events == [
        ("Messages pushed: 3", 3),
        ("Messages pushed: 6", 6),
        ("Messages pushed: 7", 7),
    ]


def test_resent_messages_fill_gaps_without_offset_collisions(spark, rough_dir, folder):
    assert not resend_lost_messages(spark, rough_dir, output=folder).isEmpty()
    captured_df = read_table(spark, rough_dir, "topic_records")
    resent_df = TopicFolder(spark, f"{folder}/topics").read()
    assert resent_df.join(captured_df, POSITION_KEY).isEmpty()
    assert find_lost_ranges(
        read_table(spark, rough_dir, "outbound_messages"), captured_df.union(resent_df)
    ).isEmpty()
