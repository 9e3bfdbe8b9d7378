"""Traffic volume jobs for consumer capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import models, traffic
from windrow.sources.tables import read_table


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew, which limits read parallelism."""
    return traffic.compute_partition_skew(read_table(spark, data_dir, "topic_records"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's mean, high-percentile and peak throughput, including empty windows."""
    return traffic.compute_throughput(read_table(spark, data_dir, "topic_records"))


def traffic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag windows in which a topic's traffic spikes far above its recent baseline."""
    return traffic.detect_bursts(read_table(spark, data_dir, "topic_records"))


def rate_cap_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest rate limit per partition at which every record is still read within one window."""
    return traffic.find_min_batch_caps(read_table(spark, data_dir, "topic_records"))


def traffic_forecast(
    spark: SparkSession, data_dir: str, train_before: str = "2025-06-01 00:30:00"
) -> DataFrame:
    """Train a model to forecast each topic's record count one minute ahead, and evaluate it on holdout data."""
    return models.forecast_traffic(
        read_table(spark, data_dir, "topic_records"), train_before
    )
