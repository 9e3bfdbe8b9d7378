"""Jobs that consume captured topics from different starting offsets."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from windrow.operators.decode import decode_records
from windrow.operators.groups import (
    compute_consumer_lag,
    resolve_resume_offsets,
    build_scan_filter,
)
from windrow.operators.offsets import with_cutoffs_reached
from windrow.operators.quality import accepted_records, find_strict_failures
from windrow.operators.windows import summarize_windows, build_window_reports
from windrow.plans.lineage import checkpoint_rows
from windrow.schemas import PARTITION_KEY, WINDOW_SECONDS
from windrow.sources.folders import prepare_output_folder
from windrow.sources.tables import read_table, read_tables
from windrow.sources.topics import TopicFolder
from windrow.streaming.consumer import ReportConsumer, WallClockConsumer
from windrow.streaming.groups import ConsumerGroup
from windrow.streaming.replay import (
    compute_slice_cutoffs,
    slice_by_offset,
    slice_by_time,
    replay_slices,
    replay_capture,
    replay_live,
)
from windrow.streaming.sinks import for_each_partition, print_reports
from windrow.streaming.subscribers import (
    GroupConsumer,
    replay_from_tail,
    read_saved_positions,
)


def consume_replay_report(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Consume all topics from the earliest offsets and print each window's report once, including late records."""
    folder = prepare_output_folder(spark, "replay-report", output)
    # Captured files can contain any timestamps, so no window is complete until the last file is read.
    consumer = ReportConsumer(
        spark,
        folder,
        (),
        window_seconds,
        grace_seconds=None,
        on_unusable="quarantine",
        sink=print_reports,
    )
    replay_capture(data_dir, consumer)
    consumer.finish()
    return consumer.reports()


def consume_tail_report(
    spark: SparkSession,
    data_dir: str,
    group: str = "report-live",
    action: Callable[[Iterator[Row]], None] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report on records that arrived after a consumer group subscribed, skipping the backlog.

    ``action`` is called on the executors, once per partition of the reports for closed windows.
    """
    folder = prepare_output_folder(spark, "tail-report", output)
    consumer = ReportConsumer(
        spark,
        folder,
        on_unusable="quarantine",
        sink=action and for_each_partition(action),
    )
    subscriptions = read_table(spark, data_dir, "subscriptions").filter(
        F.col("group_name") == group
    )
    replay_from_tail(
        read_table(spark, data_dir, "topic_records"), subscriptions, consumer
    )
    consumer.finish()
    return consumer.reports()


def consume_group_resume_report(
    spark: SparkSession,
    data_dir: str,
    previous_output: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Resume each consumer group from its committed offsets, report on unread records, and save the new offsets.

    If ``previous_output`` is set, the offsets saved there by an earlier run are used instead of the commit table.
    """
    commits = (
        read_saved_positions(spark, previous_output)
        if previous_output
        else read_table(spark, data_dir, "offset_commits")
    )
    start_offsets = checkpoint_rows(
        resolve_resume_offsets(
            *read_tables(spark, data_dir, "topic_records", "subscriptions"), commits
        )
    )
    consumer = GroupConsumer(
        spark, prepare_output_folder(spark, "resume-report", output), start_offsets
    )
    replay_capture(
        data_dir,
        consumer,
        build_scan_filter(
            start_offsets.filter(F.col("next_offset") < F.col("end_offset"))
        ),
    )
    return consumer.reports().select(
        "group_name", "window_start", "processed_messages", "message_example"
    )


def consume_group_commits(
    spark: SparkSession,
    data_dir: str,
    group: str = "test",
    stop_at: str = "2025-06-01 00:00:05",
    output: str | None = None,
) -> DataFrame:
    """Run a consumer group until a cutoff time, then resume in a second run using only its committed offsets.

    Returns the consumed record counts, committed offset and remaining lag for each run and partition.
    """
    folder = prepare_output_folder(spark, "group-commits", output)
    topics = TopicFolder(spark, f"{folder}/topics")
    consumer_group = ConsumerGroup(spark, f"{folder}/commits", group)
    records = with_cutoffs_reached(
        read_table(spark, data_dir, "topic_records"), [stop_at], "stops_before"
    )
    subscriptions = (
        records.select("topic").distinct().withColumn("group_name", F.lit(group))
    )

    def run_consumer(run_no: int) -> DataFrame:
        topics.append(records.filter(F.col("stops_before") == run_no - 1))
        consumer = ReportConsumer(
            spark,
            f"{folder}/run-{run_no}",
            PARTITION_KEY,
            on_unusable="quarantine",
            group=consumer_group,
        )
        consumer.drain(consumer_group.resume(topics, consumer.folder))

        usable_counts = (
            consumer.reports()
            .groupBy(*PARTITION_KEY)
            .agg(F.sum("processed_messages").alias("usable"))
        )
        rejected_counts = (
            consumer.quarantined()
            .groupBy(*PARTITION_KEY)
            .agg(F.count("*").alias("rejected"))
        )
        lag = compute_consumer_lag(records, subscriptions, consumer_group.commits())
        return (
            lag.join(usable_counts, PARTITION_KEY, "left")
            .join(rejected_counts, PARTITION_KEY, "left")
            .withColumn("run", F.lit(run_no))
        )

    run_stats = run_consumer(1).unionByName(run_consumer(2))
    return run_stats.select(
        "group_name",
        F.col("run").cast("long").alias("run_no"),
        *PARTITION_KEY,
        "committed_offset",
        F.zeroifnull("usable").alias("processed_messages"),
        F.zeroifnull("rejected").alias("rejected_rows"),
        "lag_records",
    )


def consume_restart_report(
    spark: SparkSession,
    data_dir: str,
    stop_at: str = "2025-06-01 00:00:05",
    output: str | None = None,
) -> DataFrame:
    """Write each topic's closed windows to a table exactly once across a mid-window restart."""
    folder = prepare_output_folder(spark, "restart-report", output)
    consumer = ReportConsumer(
        spark, folder, keys=["topic"], grace_seconds=0, on_unusable="drop"
    )
    replay_slices(
        slice_by_time(read_table(spark, data_dir, "topic_records"), [stop_at]), consumer
    )
    return consumer.issued()


def consume_strict_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume each partition up to its first unusable record, and return the failure offset and reason.

    Window reports for the records accepted before the failure are written to ``reports`` in the output folder.
    """
    records = read_table(spark, data_dir, "topic_records")
    failures = checkpoint_rows(find_strict_failures(records))
    accepted = decode_records(accepted_records(records, failures), on_unusable="fail")
    build_window_reports(summarize_windows(accepted)).write.parquet(
        f"{prepare_output_folder(spark, 'strict', output)}/reports"
    )
    return failures


def consume_wall_clock_report(
    spark: SparkSession,
    data_dir: str,
    windows: int = 2,
    window_seconds: int = WINDOW_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Replay all records to a live consumer over wall-clock windows, and report the processing time per window."""
    return _run_wall_clock_consumer(
        spark, data_dir, (), windows, window_seconds, output
    )


def consume_wall_clock_by_uid(
    spark: SparkSession,
    data_dir: str,
    windows: int = 2,
    window_seconds: int = WINDOW_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Replay all records to a live consumer over wall-clock windows, and report per user and window."""
    return _run_wall_clock_consumer(
        spark, data_dir, ["uid"], windows, window_seconds, output
    )


def _run_wall_clock_consumer(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    windows: int,
    window_seconds: int,
    output: str | None,
) -> DataFrame:
    records = read_table(spark, data_dir, "topic_records")
    consumer = WallClockConsumer(
        spark,
        prepare_output_folder(spark, "wall-clock", output),
        keys,
        window_seconds,
        "drop",
    )
    replay_live(
        slice_by_offset(records, compute_slice_cutoffs(records, windows)),
        consumer,
        window_seconds,
    )
    return consumer.reports()
