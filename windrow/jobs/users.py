"""Jobs that analyze message activity by user."""

from pyspark.sql import DataFrame, SparkSession

from windrow.operators import users
from windrow.operators.decode import get_usable_messages
from windrow.plans.lineage import written
from windrow.sources.folders import prepare_output_folder
from windrow.sources.tables import read_table


def window_top_uids(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the top users by message count in each window."""
    return users.get_top_uids(
        get_usable_messages(read_table(spark, data_dir, "topic_records")), top
    )


def approx_heavy_uids(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find each topic's heavy-hitter users without keeping a count for every user."""
    return users.find_heavy_hitter_uids(
        get_usable_messages(read_table(spark, data_dir, "topic_records")), share
    )


def approx_distinct_uids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a user sketch per topic and minute, then estimate distinct users per minute and hour from them."""
    sketches = users.uid_sketches(
        get_usable_messages(read_table(spark, data_dir, "topic_records"))
    )
    stored_sketches = written(
        sketches, f"{prepare_output_folder(spark, 'uid-sketches', output)}/sketches"
    )
    return users.estimate_distinct_uids(stored_sketches, [60, 3600])


def uid_pool_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each producer run's messages are uniformly distributed across its users."""
    return users.compute_pool_uniformity(
        read_table(spark, data_dir, "outbound_messages")
    )


def producer_pool_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which users belong to the same producer run, using only topic records."""
    return users.recover_pools(
        get_usable_messages(read_table(spark, data_dir, "topic_records"))
    )
