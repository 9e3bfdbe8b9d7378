"""Parse and summarize benchmark results from console logs."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.functions.report_text import BANNER, LABELS
from windrow.plans.lineage import checkpoint_rows
from windrow.plans.ordered import sum_before, with_running_aggregates

_NUMERIC_FIELDS = ("processing_ms", "expected_ms", "processed_messages")


def parse_reports(lines: DataFrame) -> DataFrame:
    """Parse the complete reports from console lines, identifying each by the ``line_no`` of its banner.

    A line's label determines its offset from the banner. Grouping by the implied banner line number
    assembles the reports without sorting each run's output.
    """
    text, line_offset = F.col("text"), F.col("place")
    line_offset_expr = F.when(text == BANNER, 0)
    field_exprs = {}
    for offset, (name, label) in enumerate(LABELS.items(), start=1):
        line_offset_expr = line_offset_expr.when(text.startswith(label), offset)
        value = F.substr(text, F.lit(len(label) + 1))
        if name in _NUMERIC_FIELDS:
            value = F.when(value.rlike(r"\A[0-9]{1,12}\z"), value.try_cast("long"))
        field_exprs[name] = F.when(line_offset == offset, value)

    # Trimming a set of characters is slow, so only do it for the few lines with a carriage return.
    line = F.col("line_text")
    trimmed = F.when(line.contains("\r"), F.rtrim(line, F.lit(" \r"))).otherwise(
        F.rtrim(line)
    )
    return (
        lines.filter(
            reduce(
                or_, [line.startswith(prefix) for prefix in (BANNER, *LABELS.values())]
            )
        )
        .withColumn("text", trimmed)
        .withColumn("place", line_offset_expr)
        .withColumns(field_exprs)
        .groupBy("bench_id", F.try_subtract("line_no", line_offset).alias("line_no"))
        .agg(
            F.min(line_offset).alias("place"),
            *[F.max(name).alias(name) for name in field_exprs],
        )
        .filter(line_offset == 0)
        .drop("place")
        .dropna()
    )


def summarize_runs(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute each run's throughput, overrun count and longest streak of consecutive overruns."""
    # Gaps and islands: overruns in the same streak are preceded by the same number of on-time reports.
    streak_aggs = {"streak": sum_before((~_is_overrun()).cast("long"))}
    report_metrics = checkpoint_rows(
        reports.select("bench_id", "line_no", *_NUMERIC_FIELDS)
    )
    run_metrics = (
        with_running_aggregates(
            report_metrics, ["bench_id"], F.col("line_no"), streak_aggs
        )
        .groupBy("bench_id", "streak")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(_is_overrun()).alias("overruns"),
            *[F.sum(name).alias(name) for name in _NUMERIC_FIELDS],
        )
        .groupBy("bench_id")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("processed_messages").alias("messages"),
            F.sum("overruns").alias("overruns"),
            F.max("overruns").alias("longest_overrun_streak"),
            _messages_per_second(),
            F.try_divide(F.sum("processing_ms"), F.sum("expected_ms")).alias(
                "overrun_ratio"
            ),
        )
    )
    count_cols = ["reports", "messages", "overruns", "longest_overrun_streak"]
    return (
        runs.select("bench_id")
        .join(run_metrics, "bench_id", "left")
        .fillna(0, count_cols)
    )


def compare_settings(reports: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute throughput, overruns and speedup over the single-threaded baseline for each combination of settings."""
    run_metrics = reports.groupBy("bench_id").agg(
        F.count("*").alias("reports"),
        F.count_if(_is_overrun()).alias("overruns"),
        *[F.sum(name).alias(name) for name in _NUMERIC_FIELDS],
    )
    setting_cols = ["delay_factor", "backpressure", "rate_cap"]
    throughput = F.col("messages_per_second")
    baseline_throughput = F.max(F.when(F.col("threads") == 1, throughput)).over(
        Window.partitionBy(*setting_cols)
    )
    return (
        run_metrics.join(runs.withColumn("rate_cap", rate_cap()), "bench_id")
        .groupBy(*setting_cols, "threads")
        .agg(
            F.count("*").alias("runs"),
            F.sum("reports").alias("reports"),
            (F.sum("overruns") / F.sum("reports")).alias("overrun_share"),
            _messages_per_second(),
        )
        .withColumn("speedup", F.try_divide(throughput, baseline_throughput))
    )


def rate_cap() -> Column:
    """Return a run's ``max_rate`` as a string, or ``none`` if it has no rate limit."""
    return F.coalesce(F.col("max_rate").cast("string"), F.lit("none"))


def _is_overrun() -> Column:
    return F.col("processing_ms") > F.col("expected_ms")


def _messages_per_second() -> Column:
    return F.try_divide(
        F.sum("processed_messages") * 1000.0, F.sum("processing_ms")
    ).alias("messages_per_second")
