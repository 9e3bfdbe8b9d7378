"""Per-partition watermarking, with a side output for late records."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import period_start
from windrow.operators.offsets import (
    compute_arrival_runs,
    deduplicate_records,
    is_late,
    with_lateness,
)
from windrow.plans.joins import join_lookup
from windrow.schemas import PARTITION_KEY, RECORD_SCHEMA, WINDOW_SECONDS
from windrow.streaming.base import MicroBatchJob


class LateRouter(MicroBatchJob):
    """Counts on-time and late records and stores the late ones. Each partition must be read in offset order.

    A window closes in a partition once a record there arrives ``grace_seconds`` past its end. Spark's built-in
    watermark cannot do this: it is global across partitions, advances only between batches and drops late data.
    Between batches, this job keeps one high-water mark per partition: its maximum offset and arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace_seconds: int = 10,
        window_seconds: int = WINDOW_SECONDS,
    ):
        super().__init__(spark, folder)
        self.grace_seconds = grace_seconds
        self.window_seconds = window_seconds
        self._late = self._log("late", RECORD_SCHEMA)
        self._windows = self._log(
            "windows",
            "topic string, partition_id long, window_start timestamp_ntz, on_time_records long, "
            "late_records long, late_from long, msg_offset long, arrived_at timestamp_ntz",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        max_exprs = [F.max(name).alias(name) for name in ("msg_offset", "arrived_at")]
        watermarks = (
            self._windows.read(batch_id - 1).groupBy(*PARTITION_KEY).agg(*max_exprs)
        )
        new_records = _drop_boundary_duplicates(batch_df, watermarks)
        self._windows.commit(batch_id, self._judge(new_records, watermarks))

        # Closed windows never reopen, so a window's first late offset identifies all of its late records.
        closed_windows = (
            self._windows.read(batch_id)
            .select(*PARTITION_KEY, "window_start", "late_from")
            .dropna()
        )
        windowed = new_records.withColumn(
            "window_start", period_start("arrived_at", self.window_seconds)
        )
        late_records = join_lookup(
            windowed, closed_windows, [*PARTITION_KEY, "window_start"]
        ).filter("msg_offset >= late_from")
        self._late.commit(batch_id, deduplicate_records(late_records))

    def counts(self) -> DataFrame:
        """Return on-time and late record counts per topic and window."""
        windows = self._windows.read_all().groupBy("topic", "window_start")
        return windows.agg(
            *[F.sum(name).alias(name) for name in ("on_time_records", "late_records")]
        )

    def late_records(self) -> DataFrame:
        """Return the side output of late records, unchanged."""
        return self._late.read_all().drop("batch")

    def _judge(self, records: DataFrame, watermarks: DataFrame) -> DataFrame:
        # Each watermark is added as an empty run that represents all earlier batches.
        runs = compute_arrival_runs(
            records, math.gcd(self.window_seconds, self.grace_seconds)
        )
        runs = runs.unionByName(watermarks.withColumn("records", F.lit(0)))
        is_late_run = is_late(self.grace_seconds)
        offset = F.col("msg_offset")
        record_count = F.col("records")
        return (
            with_lateness(runs, self.window_seconds)
            .groupBy(*PARTITION_KEY, "window_start")
            .agg(
                F.sum(F.when(is_late_run, 0).otherwise(record_count)).alias(
                    "on_time_records"
                ),
                F.sum(F.when(is_late_run, record_count).otherwise(0)).alias(
                    "late_records"
                ),
                F.min(F.when(is_late_run, offset)).alias("late_from"),
                F.max(offset + F.greatest(record_count - 1, F.lit(0))).alias(
                    "msg_offset"
                ),
                F.max("arrived_at").alias("arrived_at"),
            )
        )


def _drop_boundary_duplicates(batch_df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Drop duplicates of each partition's last processed record. Any lower offset raises an error."""
    offset = F.col("msg_offset")
    last_offset = F.col("seen")
    error_message = F.format_string(
        "Topic %s, partition %d is out of order: offset %d after %d",
        *PARTITION_KEY,
        offset,
        last_offset
    )
    is_new = F.when(offset < last_offset, F.raise_error(error_message)).otherwise(
        ~offset.eqNullSafe(last_offset)
    )
    return join_lookup(
        batch_df,
        watermarks.select(*PARTITION_KEY, offset.alias("seen")),
        PARTITION_KEY,
        "left",
    ).filter(is_new)
