"""Console and callback sinks for a micro-batch's reports and progress lines."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row

from windrow.functions.report_text import format_report

ReportSink = Callable[[DataFrame], None]


def print_reports(reports: DataFrame) -> None:
    """Print each report's six lines in window order, fetching one partition at a time."""
    for (text,) in (
        reports.orderBy("window_start").select(format_report()).toLocalIterator()
    ):
        print(text, flush=True)


def print_progress(lines: DataFrame) -> None:
    """Print the progress lines of a producer's batch, with each plan's total after its milestones."""
    for (text,) in (
        lines.orderBy("plan_id", "messages_pushed", "kind")
        .select("progress_line")
        .toLocalIterator()
    ):
        print(text, flush=True)


def for_each_partition(action: Callable[[Iterator[Row]], None]) -> ReportSink:
    """Return a sink that calls ``action`` on the executors, once for each partition of a batch's reports."""
    return lambda reports: reports.foreachPartition(action)
