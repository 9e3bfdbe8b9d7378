"""Join strategies that broadcast based on measured size and handle skewed keys such as topics or partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.plans.lineage import coalesce_to_cores, checkpoint_rows
from windrow.session import task_count

BROADCAST_LIMIT_SETTING = "spark.windrow.broadcastBytes"
_BROADCAST_LIMIT = 64 * 1024 * 1024
_SLOTS_PER_TASK = 16


class Lookup:
    """A lookup table that is checkpointed and sized once, for reuse in batch or streaming joins.

    If it fits within ``spark.windrow.broadcastBytes`` it is broadcast, which avoids shuffling the
    large side. Otherwise both sides are shuffled, with hot keys salted.
    """

    def __init__(self, table: DataFrame):
        self.table = checkpoint_rows(table)
        row_bytes = F.octet_length(F.to_json(F.struct("*")))
        self.row_count, size_bytes = (
            coalesce_to_cores(self.table)
            .agg(F.count("*"), F.zeroifnull(F.sum(row_bytes)))
            .first()
        )
        broadcast_limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT)
        )
        self._fits_broadcast = size_bytes <= int(broadcast_limit)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join with ``df`` on the left; ``how`` is inner, left, left_semi or left_anti."""
        if self._fits_broadcast:
            return df.join(F.broadcast(coalesce_to_cores(self.table)), list(on), how)
        return join_salted(df, self.table, on, how)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup` built from ``lookup_df``."""
    return Lookup(lookup_df).join(df, on, how)


def join_large(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with traffic, on nearly unique join keys.

    Spark estimates table size from file size. Offsets and uids compress so well that, without the hint,
    it would broadcast millions of rows.
    """
    return left.join(right.hint("merge"), list(on), how)


def join_salted(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables, salting any hot keys in ``left``, which is scanned twice.

    Rows are first counted in a few hash buckets per task, so the cost is independent of key cardinality. A bucket
    gets one salt per task's worth of rows. There are fewer hot buckets than tasks, and replicating them adds at
    most 1/16 to the keys of ``right``. Streams cannot be counted, so are not salted: join each micro-batch instead.
    """
    if left.isStreaming:
        return join_large(left, right, on, how)
    num_tasks = task_count(left.sparkSession)
    # Cast to the left side's key types, because equal values of different types hash differently.
    join_keys = [F.col(name).try_cast(dtype) for name, dtype in left.select(*on).dtypes]
    bucket = F.pmod(F.xxhash64(*join_keys), F.lit(_SLOTS_PER_TASK * num_tasks))
    bucket_counts = coalesce_to_cores(
        checkpoint_rows(
            left.groupBy(bucket.alias("_slot")).agg(F.count("*").alias("_rows"))
        )
    )
    total_rows, max_bucket_rows = bucket_counts.agg(
        F.zeroifnull(F.sum("_rows")), F.zeroifnull(F.max("_rows"))
    ).first()
    rows_per_task = max(1, total_rows // num_tasks)
    if max_bucket_rows <= rows_per_task:
        return join_large(left, right, on, how)

    num_salts = F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_salts")
    hot_buckets = F.broadcast(
        bucket_counts.filter(F.col("_rows") > rows_per_task).select("_slot", num_salts)
    )
    left, right = (
        side.join(hot_buckets, bucket == F.col("_slot"), "left").fillna({"_salts": 1})
        for side in (left, right)
    )
    # Salting by Spark partition ID spreads even exact duplicates, and is stable across task retries.
    salted = left.withColumn("_salt", F.spark_partition_id() % F.col("_salts")).drop(
        "_slot", "_salts"
    )
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_slot", "_salts")
    return join_large(salted, replicated, [*on, "_salt"], how).drop("_salt")
