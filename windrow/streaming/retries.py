"""Remove duplicate messages caused by producer retries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrow.functions.times import period_number, seconds
from windrow.operators.decode import get_usable_messages
from windrow.plans.lineage import staged
from windrow.schemas import MESSAGE_ID_KEY
from windrow.streaming.base import MicroBatchJob

# A record without a message number is never a duplicate, so its key includes its partition and offset.
_DEDUP_KEY = [*MESSAGE_ID_KEY, "unnumbered_at"]


class RetryFilter(MicroBatchJob):
    """Drops a message if its previous occurrence, kept or not, arrived at most ``retry_seconds`` earlier.

    After a longer gap, the message number is treated as reused by a restarted producer. Batches must be in
    arrival order. Each batch carries its last ``retry_seconds`` of messages forward as state, so batches of
    about that duration are much cheaper than short ones.
    """

    def __init__(self, spark: SparkSession, folder: str, retry_seconds: int = 120):
        super().__init__(spark, folder)
        self.retry_seconds = retry_seconds
        self._kept = self._log(
            "kept",
            "topic string, partition_id long, msg_offset long, arrived_at timestamp_ntz, message long, uid string",
        )
        self._recent = self._state(
            "recent",
            "topic string, message long, uid string, unnumbered_at string, arrived_at timestamp_ntz",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        fallback_key = F.when(
            F.isnull("message"), F.concat_ws(":", "partition_id", "msg_offset")
        )
        # Only the first occurrence in a period no longer than the retry interval can be kept, so a burst of duplicates
        # is reduced to one row per period before the shuffle. Rows from state have no offset and sort first.
        per_period = (
            get_usable_messages(batch)
            .withColumn("unnumbered_at", fallback_key)
            .unionByName(self._recent.read(batch_id - 1), allowMissingColumns=True)
            .groupBy(
                *_DEDUP_KEY,
                period_number("arrived_at", self.retry_seconds).alias("period")
            )
            .agg(
                F.min(F.struct("arrived_at", "partition_id", "msg_offset")).alias(
                    "earliest"
                ),
                F.max("arrived_at").alias("latest"),
            )
        )

        retry_interval = seconds(self.retry_seconds)
        previous_arrival = F.lag("latest").over(
            Window.partitionBy(*_DEDUP_KEY).orderBy("period")
        )
        with staged(per_period) as periods:
            deduplicated = (
                periods.select(
                    *MESSAGE_ID_KEY, "earliest.*", previous_arrival.alias("previous")
                )
                .filter(
                    F.isnull("previous")
                    | (F.col("arrived_at") > F.col("previous") + retry_interval)
                )
                .filter(F.isnotnull("msg_offset"))
            )
            recent = periods.filter(
                F.col("latest")
                >= periods.agg(F.max("latest")).scalar() - retry_interval
            )
            self._kept.commit(batch_id, deduplicated)
            self._recent.commit(
                batch_id, recent.withColumnRenamed("latest", "arrived_at")
            )

    def kept(self) -> DataFrame:
        """Return the decoded, deduplicated records from all batches so far."""
        return self._kept.read_all().drop("batch")
