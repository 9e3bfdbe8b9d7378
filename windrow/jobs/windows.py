"""Batch jobs that build window reports from captured topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.report_text import format_report
from windrow.operators.decode import get_usable_messages
from windrow.operators.offsets import with_cutoffs_reached
from windrow.operators.reads import build_read_time_reports
from windrow.operators.report_table import ReportTable
from windrow.operators.samples import sample_windows
from windrow.operators.windows import (
    count_windows,
    first_message,
    message_example,
    roll_up,
    summarize_windows,
    build_window_reports,
)
from windrow.schemas import BATCH_SECONDS, WINDOW_SECONDS
from windrow.sources.folders import prepare_output_folder, scratch_folder
from windrow.sources.tables import append_rows, read_parquet_or_empty, read_table


def topic_window_report(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute in one pass the final reports that a consumer would produce by replaying all topics."""
    return build_window_reports(
        summarize_windows(_read_messages(spark, data_dir), (), window_seconds)
    )


def window_count(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count rows and bytes per topic and window, without decoding payloads."""
    return count_windows(read_table(spark, data_dir, "topic_records"), window_seconds)


def window_first_message(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Find the message that arrived first in each window of each topic."""
    return summarize_windows(
        _read_messages(spark, data_dir), ["topic"], window_seconds
    ).select(
        "topic",
        "window_start",
        F.col("first_record.arrived_at").alias("first_seen"),
        "first_record.partition_id",
        "first_record.msg_offset",
        first_message()["message"].alias("first_message"),
        first_message()["uid"].alias("first_uid"),
        message_example(),
    )


def window_by_uid(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("uid",)
) -> DataFrame:
    """Build window reports per user, or by other grouping keys."""
    reports = build_window_reports(
        summarize_windows(_read_messages(spark, data_dir), keys)
    )
    return reports.select(
        "window_start", *keys, "processed_messages", "message_example", "processing_ms"
    )


def window_sliding(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Build sliding window reports, with a default slide of one batch interval."""
    summaries = summarize_windows(
        _read_messages(spark, data_dir), (), window_seconds, slide_seconds
    )
    return summaries.select(
        "window_start", "window_end", "processed_messages", message_example()
    )


def window_report_text(
    spark: SparkSession, data_dir: str, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Format each window's report as the six lines that a consumer prints."""
    return topic_window_report(spark, data_dir, window_seconds).select(
        "window_start", format_report().alias("report")
    )


def window_message_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample messages uniformly from each window, since the report shows only the first message."""
    return sample_windows(read_table(spark, data_dir, "topic_records"), size, seed)


def read_time_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each consumer group's reports windowed by read time, so that a backlog falls into one window."""
    return build_read_time_reports(
        read_table(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "fetch_ranges"),
    )


def report_rollup(
    spark: SparkSession,
    data_dir: str,
    periods_seconds: Sequence[int] = (WINDOW_SECONDS, 60, 3600),
) -> DataFrame:
    """Roll each topic's windows up to minutes and hours, keeping counts, peaks and first messages."""
    summaries = summarize_windows(_read_messages(spark, data_dir), ["topic"])
    return roll_up(summaries, ["topic"], periods_seconds).select(
        "topic",
        "period_seconds",
        "period_start",
        "processed_messages",
        "active_windows",
        "peak_window_messages",
        F.col("first_record.arrived_at").alias("first_seen"),
        message_example(),
    )


def report_table_merge(
    spark: SparkSession,
    data_dir: str,
    load_times: Sequence[str] = (
        "2025-05-31 23:30:05",
        "2025-06-01 00:00:05",
        "2025-06-01 00:30:05",
    ),
    output: str | None = None,
) -> DataFrame:
    """Merge incremental loads into a report table, splitting each partition where it reaches a load time."""
    table = ReportTable(
        spark, f"{prepare_output_folder(spark, 'report-table', output)}/reports"
    )
    records = with_cutoffs_reached(
        read_table(spark, data_dir, "topic_records"), load_times, "loads_before"
    )
    summaries = table.summarize(records, ["loads_before"])
    with scratch_folder(spark, "loads") as staging_dir:
        append_rows(summaries, staging_dir, ["loads_before"])
        for load_index in range(len(load_times) + 1):
            load = read_parquet_or_empty(
                spark,
                f"{staging_dir}/loads_before={load_index}",
                summaries.drop("loads_before").schema,
            )
            table.merge_summaries(load_index + 1, load)
    return table.read()


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_usable_messages(read_table(spark, data_dir, "topic_records"))
