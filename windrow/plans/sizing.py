"""Repartitioning helpers that choose a partition count to bound per-task memory.

Adaptive query execution sizes partitions by compressed bytes. Offsets and messages compress so well that it would
give each task millions of rows to sort or aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.session import task_count

TASK_BYTES_SETTING = "spark.windrow.taskBytes"
_TASK_BYTES = 128 * 1024 * 1024
# Bytes per row for its header, padding, and sorter or hash table entry.
_ROW_OVERHEAD = 48


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size during a sort or aggregation. Assumes a flat schema."""
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(lengths, F.lit(_ROW_OVERHEAD + 8 * len(df.columns)).cast("long"))


def repartition_by_hash(
    df: DataFrame, keys: Sequence[str], total_bytes: int
) -> DataFrame:
    """Hash partition by ``keys`` for a stage that needs ``total_bytes`` of memory across all tasks."""
    num_partitions = _choose_num_partitions(df.sparkSession, total_bytes)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_by_range(
    df: DataFrame, sort_keys: Sequence[str], total_bytes: int
) -> DataFrame:
    """Range partition by ``sort_keys``, sizing partitions as in :func:`repartition_by_hash`."""
    num_partitions = _choose_num_partitions(df.sparkSession, total_bytes)
    return (
        df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else df.repartitionByRange(*sort_keys)
    )


def _choose_num_partitions(spark: SparkSession, total_bytes: int) -> int | None:
    """Return the partition count, or None if one task per core is enough.

    None leaves the choice to Spark, which uses fewer tasks and files for small tables.
    """
    num_partitions = -(
        -total_bytes // int(spark.conf.get(TASK_BYTES_SETTING, str(_TASK_BYTES)))
    )
    return (
        num_partitions
        if num_partitions
        > min(spark.sparkContext.defaultParallelism, task_count(spark))
        else None
    )
