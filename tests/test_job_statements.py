"""Tests that jobs expressible in SQL return the same results as their SQL statements."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from windrow.cli import table_jobs
from windrow.jobs.sql import load_statement, statement_names
from windrow.sources.tables import read_table, table_path

JOBS = table_jobs()
# The batch and streaming versions of a report share one SQL statement.
STATEMENTS = {name: name for name in statement_names()} | {
    "stream_window_by_uid": "window_by_uid",
    "stream_window_sliding": "window_sliding",
    "topic_window_report": "consume_replay_report",
}


@pytest.mark.parametrize(
    ("layout", "name"),
    [
        ("one file", "stream_uid_sessions"),
        ("many files", "consume_replay_report"),
        ("many files", "stream_topic_replay"),
        ("many files", "stream_uid_state"),
        ("markers", "stream_window_by_uid"),
        ("day", "stream_window_sliding"),
        ("topic", "consume_group_resume_report"),
    ],
)
def test_captured_records_stream_in_multiple_batches_for_any_file_layout(
    spark, rough_dir, small_dir, tmp_path, layout, name
):
    # The tables in rough_dir include an empty topic name, which Spark cannot write as a partition value.
    source_dir = small_dir if layout == "topic" else rough_dir
    data_dir = source_dir if layout == "one file" else f"{tmp_path}/in"
    records_df = read_table(spark, source_dir, "topic_records")
    path = table_path(data_dir, "topic_records")
    if layout == "many files":
        records_df.repartition(9).write.parquet(path)
    elif layout == "markers":
        records_df.coalesce(1).write.parquet(path)
        for marker in ("_started", "_committed"):
            Path(path, marker).touch()
    elif layout != "one file":
        records_df.withColumn("day", F.to_date("arrived_at")).write.partitionBy(
            layout
        ).parquet(path)
    for table in ("subscriptions", "offset_commits") if data_dir != source_dir else ():
        Path(table_path(data_dir, table)).symlink_to(table_path(source_dir, table))

    result = JOBS[name](spark, data_dir, output=f"{tmp_path}/out")
    assert_matches_sql(result, load_statement(STATEMENTS[name]), source_dir)
    assert list(tmp_path.glob("out/checkpoints/*/commits/2"))
