"""Jobs that run consumer benchmarks and analyze the output of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import console, models
from windrow.schemas import WINDOW_SECONDS
from windrow.sources.tables import read_table
from windrow.streaming.benchmark import measure_sustained_rate


def benchmark_sustained_rate(
    spark: SparkSession,
    data_dir: str,
    first_load: float = 1.0,
    tolerance: float = 0.5,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Run the producer and consumer at increasing rates to find the consumer's maximum sustained throughput.

    A load of 1 sends all planned messages within one window.
    """
    return measure_sustained_rate(
        read_table(spark, data_dir, "producer_plans"),
        first_load,
        tolerance,
        window_seconds,
    )


def console_report_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse benchmark console output into a typed table of reports."""
    return console.parse_reports(read_table(spark, data_dir, "console_lines"))


def bench_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's throughput, including whether and for how long it lagged."""
    return console.summarize_runs(
        console_report_parse(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


def bench_settings_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput and overruns across settings, including the speedup from additional threads."""
    return console.compare_settings(
        console_report_parse(spark, data_dir), read_table(spark, data_dir, "bench_runs")
    )


def bench_cost_model(
    spark: SparkSession, data_dir: str, train_before: str = "2025-05-17"
) -> DataFrame:
    """Train a model to predict window processing time from load and settings, and evaluate it on held-out runs."""
    runs = read_table(spark, data_dir, "bench_runs")
    return models.predict_costs(
        console_report_parse(spark, data_dir), runs, train_before
    )
