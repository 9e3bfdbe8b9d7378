"""Stream monitors for batch statistics, stalled partitions and undelivered messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import millis_between, seconds, utc_time
from windrow.operators.decode import get_usable_messages
from windrow.operators.delivery import (
    CLOCK_SKEW_SECONDS,
    filter_identifiable,
    find_unmatched_sends,
)
from windrow.operators.traffic import find_time_gaps
from windrow.plans.joins import join_lookup
from windrow.schemas import MESSAGE_ID_KEY, PARTITION_KEY, TABLE_SCHEMAS, WINDOW_SECONDS
from windrow.streaming.base import MicroBatchJob


class BatchMonitor(MicroBatchJob):
    """Records the offset range and row count for each batch and partition."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._batches = self._log(
            "batches",
            "topic string, partition_id long, first_offset long, last_offset long, batch_rows long",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_stats = batch_df.groupBy(*PARTITION_KEY).agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("batch_rows"),
        )
        self._batches.commit(batch_id, partition_stats)

    def batches(self) -> DataFrame:
        """Return one row for each ``batch_no`` and partition that had records."""
        return self._batches.read_all().select(
            F.col("batch").alias("batch_no"), *self._batches.schema.fieldNames()
        )


class StallMonitor(MicroBatchJob):
    """Opens an alert when a partition is idle for ``silence_seconds`` and resolves it when traffic resumes.

    Idle time is measured against the latest arrival across all partitions. Only each partition's last arrival
    time is kept between batches, and records with earlier timestamps are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, silence_seconds: int = 60):
        super().__init__(spark, folder)
        self.silence_seconds = silence_seconds
        self._last_seen = self._state(
            "last_seen", "topic string, partition_id long, arrived_at timestamp_ntz"
        )
        self._alerts = self._log(
            "alerts",
            "topic string, partition_id long, silent_since timestamp_ntz, resumed_at timestamp_ntz, silent_ms long",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        arrived_at = F.col("arrived_at")
        last_seen = self._last_seen.read(batch_id - 1)
        arrivals = batch_df.select(*PARTITION_KEY, arrived_at).unionByName(last_seen)
        self._last_seen.commit(
            batch_id,
            arrivals.groupBy(*PARTITION_KEY).agg(F.max(arrived_at).alias("arrived_at")),
        )

        joined = join_lookup(
            arrivals,
            last_seen.withColumnRenamed("arrived_at", "seen"),
            PARTITION_KEY,
            "left",
        )
        recent_arrivals = joined.filter(
            F.isnull("seen") | (arrived_at >= F.col("seen"))
        )
        resolved_stalls = find_time_gaps(
            recent_arrivals, PARTITION_KEY, "arrived_at", self.silence_seconds
        )

        last_arrivals = self._last_seen.read(batch_id).withColumnRenamed(
            "arrived_at", "silent_since"
        )
        stream_time = last_arrivals.agg(F.max("silent_since")).scalar()
        active_stalls = last_arrivals.withColumn(
            "silent_ms", millis_between("silent_since", stream_time)
        ).filter(F.col("silent_ms") >= self.silence_seconds * 1000)
        self._alerts.commit(
            batch_id,
            resolved_stalls.unionByName(active_stalls, allowMissingColumns=True),
        )

    def alerts(self) -> DataFrame:
        """Return the latest state of each alert. ``resumed_at`` is null while the partition is stalled."""
        return self._alerts.read_current([*PARTITION_KEY, "silent_since"])


class DeliveryMonitor(MicroBatchJob):
    """Flags sent messages that do not arrive within ``timeout_seconds``.

    The input is two streams combined with :meth:`merged`. Either may lead the other by any amount, but each must
    be time-ordered across batches to within ``out_of_order_seconds``. A send stays pending until the record
    stream passes its deadline, and an arrival is kept in state until the send stream passes its timestamp.

    A stream-stream join would match every send of a message with every duplicate of it, and would never emit
    the sends still pending when the input ends.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_seconds: int = WINDOW_SECONDS,
        out_of_order_seconds: int = 0,
    ):
        super().__init__(spark, folder)
        self.timeout_seconds = timeout_seconds
        self.disorder_seconds = out_of_order_seconds
        self._unmatched = self._log(
            "unmatched", f"{TABLE_SCHEMAS['outbound_messages']}, timed_out boolean"
        )
        self._recent = self._state(
            "recent", "topic string, message long, uid string, arrived_at timestamp_ntz"
        )
        self._clocks = self._state(
            "clocks", "sent_at timestamp_ntz, arrived_at timestamp_ntz"
        )

    @staticmethod
    def merged(sends: DataFrame, records: DataFrame) -> DataFrame:
        """Union the send log and the records into one stream, so both share a checkpoint."""
        return sends.unionByName(records, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        timestamps = batch_df.select("sent_at", "arrived_at").unionByName(
            self._clocks.read(batch_id - 1)
        )
        self._clocks.commit(
            batch_id,
            timestamps.agg(*[F.max(name).alias(name) for name in timestamps.columns]),
        )
        max_sent_at, max_arrived_at = self._clocks.read(batch_id).first()

        pending_sends = (
            self._unmatched.read(batch_id - 1)
            .filter(~F.col("timed_out"))
            .drop("timed_out")
        )
        sends = (
            filter_identifiable(batch_df)
            .select(*pending_sends.columns)
            .unionByName(pending_sends)
        )
        records = batch_df.filter(F.isnotnull("arrived_at")).select(
            "topic", "arrived_at", "payload"
        )
        arrivals = filter_identifiable(get_usable_messages(records)).select(
            *MESSAGE_ID_KEY, "arrived_at"
        )
        arrivals = arrivals.unionByName(self._recent.read(batch_id - 1))

        is_timed_out = self._passed(max_arrived_at, "sent_at", self.timeout_seconds)
        unmatched_sends = find_unmatched_sends(sends, arrivals, self.timeout_seconds)
        self._unmatched.commit(
            batch_id, unmatched_sends.withColumn("timed_out", is_timed_out)
        )
        self._recent.commit(
            batch_id,
            arrivals.filter(
                ~self._passed(max_sent_at, "arrived_at", CLOCK_SKEW_SECONDS)
            ),
        )

    def timed_out(self) -> DataFrame:
        """Return the unmatched sends whose deadline has passed."""
        return (
            self._unmatched.read_all()
            .filter("timed_out")
            .drop("timed_out", "batch")
            .distinct()
        )

    def undelivered(self) -> DataFrame:
        """Return timed-out and pending sends. This is the final result if no more input arrives."""
        is_undelivered = F.col("timed_out") | (
            F.col("batch") == F.lit(self._unmatched.last_batch())
        )
        return (
            self._unmatched.read_all()
            .filter(is_undelivered)
            .drop("timed_out", "batch")
            .distinct()
        )

    def _passed(
        self, stream_time: datetime | None, time_col: str, margin_seconds: int
    ) -> Column:
        if stream_time is None:
            return F.lit(False)
        return F.col(time_col) < utc_time(stream_time) - seconds(
            margin_seconds + self.disorder_seconds
        )
