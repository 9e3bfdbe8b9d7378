"""Consumers that emit windowed reports based on arrival time or processing time."""

import math
from abc import abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from threading import RLock
from time import monotonic

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.times import period_start, seconds, utc_time
from windrow.operators.decode import OK, decode_records
from windrow.operators.windows import (
    summary_merge_aggregates,
    message_example,
    recovered_json,
    summary_aggregates,
    build_window_reports,
)
from windrow.plans.ranges import expand_range
from windrow.schemas import (
    POSITION_KEY,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
    WINDOW_SECONDS,
)
from windrow.sources.delta_table import DeltaTable
from windrow.sources.tables import empty_table
from windrow.streaming.base import MicroBatchJob
from windrow.streaming.groups import ConsumerGroup
from windrow.streaming.sinks import ReportSink

UNUSABLE_CHOICES = ("fail", "drop", "quarantine")


class Consumer(MicroBatchJob):
    """Base consumer that reads and decodes each batch once and stores a small partial aggregate.

    Reports are grouped by ``keys``, such as ``topic`` or ``uid``. ``on_unusable`` sets how invalid records are handled:
    ``fail``, ``drop`` or ``quarantine``. Output is stored exactly once, but ``sink`` may receive a batch's reports
    again after a failure. If ``group`` is set, its offsets are committed after each batch's output.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        on_unusable: str,
        sink: ReportSink | None,
        group: ConsumerGroup | None,
    ):
        super().__init__(spark, folder)
        if on_unusable not in UNUSABLE_CHOICES:
            raise ValueError(
                f"on_unusable must be one of {UNUSABLE_CHOICES}, not {on_unusable!r}"
            )
        self.keys = keys
        self.on_unusable = on_unusable
        self.sink = sink
        self.group = group

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report(batch_df, batch_id)
        if self.group:
            self.group.commit(batch_df)

    def quarantined(self) -> DataFrame:
        """Return the records quarantined so far, unchanged, with their status."""
        rejected = self._all_tallies().filter(F.isnotnull("rejected"))
        records = rejected.select(
            "first_record.*",
            "rejected.msg_key",
            "rejected.status",
            "processed_messages",
        )
        return expand_range(
            records, F.lit(0), F.col("processed_messages"), "copy"
        ).select(*QUARANTINE_SCHEMA.names)

    @abstractmethod
    def _report(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch's partial aggregates and emit any reports that are due."""

    @abstractmethod
    def _all_tallies(self) -> DataFrame:
        """Return all stored partial aggregates."""

    def _hand_over(self, reports: DataFrame) -> None:
        if self.sink and not reports.isEmpty():
            self.sink(reports)

    def _tally(self, records: DataFrame, *period_cols: Column) -> DataFrame:
        """Aggregate the valid records. Each quarantined record gets its own row, with ``rejected`` set."""
        decoded = decode_records(
            records, "keep" if self.on_unusable == "quarantine" else self.on_unusable
        )
        rejected_key = F.when(
            F.col("status") != OK, F.struct(*POSITION_KEY, "msg_key", "status")
        )
        aggregates = decoded.groupBy(
            *period_cols, *self.keys, rejected_key.alias("rejected")
        ).agg(*summary_aggregates())
        if self.on_unusable == "quarantine":
            return aggregates
        # Without quarantine, rejected_key is always null, and grouping by it would force a needless sort.
        summaries = (
            decoded.groupBy(*period_cols, *self.keys)
            .agg(*summary_aggregates())
            .filter(F.col("processed_messages") > 0)
        )
        return summaries.withColumn(
            "rejected", F.lit(None).cast(aggregates.schema["rejected"].dataType)
        )


class ReportConsumer(Consumer):
    """Aggregates by arrival-time window and emits each report once, when its window closes.

    A window closes when arrival time is ``grace_seconds`` past its end, or on :meth:`finish`. If ``grace_seconds``
    is None, only :meth:`finish` closes it, which suits bounded, unordered input. Late records are still counted
    in :meth:`reports`. Only open windows are carried over between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        window_seconds: int = WINDOW_SECONDS,
        slide_seconds: int | None = None,
        grace_seconds: int | None = 0,
        on_unusable: str = "fail",
        sink: ReportSink | None = None,
        group: ConsumerGroup | None = None,
    ):
        super().__init__(spark, folder, keys, on_unusable, sink, group)
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds or window_seconds
        self.grace_seconds = grace_seconds
        # Records are pre-aggregated into panes that evenly divide the window, slide and grace period.
        self._pane_seconds = math.gcd(
            window_seconds, self.slide_seconds, grace_seconds or 0
        )

        panes = self._panes(empty_table(spark, RECORD_SCHEMA))
        self._tallies = DeltaTable(
            spark, f"{folder}/tallies", panes.schema, self._merged
        )
        # Both logs reserve two commit IDs per batch: one for the batch and one for a subsequent finish() call.
        self._issued = self._log("reports", self._windows(panes).schema)
        self._open = self._state("open", panes.schema)
        self._closing = RLock()
        self._last_batch_at = monotonic()

    def finish(self) -> None:
        """Close all open windows at the end of the input."""
        with self._closing:
            batch_id = self._tallies.last_batch()
            if batch_id is not None and not self._open.has(2 * batch_id + 1):
                open_panes = (
                    self._tallies.read()
                    if self.grace_seconds is None
                    else self._open.read(2 * batch_id)
                )
                self._close(
                    2 * batch_id + 1, open_panes, lead_seconds=self.window_seconds
                )

    def reports(self) -> DataFrame:
        """Return the current report for every window, including open windows and late records."""
        return self._windows(self._tallies.read())

    def issued(self) -> DataFrame:
        """Return the reports for closed windows as originally emitted."""
        return self._issued.read_all().drop("batch")

    def _report(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._closing:
            self._tallies.add(batch_id, self._panes(batch_df))
            if self.grace_seconds is not None and not self._open.has(2 * batch_id):
                panes = self._tallies.delta(batch_id)
                last_commit_id = self._open.last_batch()
                open_panes = (
                    panes
                    if last_commit_id is None
                    else panes.unionByName(self._open.read(last_commit_id))
                )
                self._close(2 * batch_id, open_panes, lead_seconds=-self.grace_seconds)
            self._last_batch_at = monotonic()

    def _on_idle(self, every_seconds: float) -> None:
        """Close the remaining windows after an idle timeout, since no new records are advancing the watermark."""
        with self._closing:
            if (
                monotonic() - self._last_batch_at
                > self.window_seconds + (self.grace_seconds or 0) + every_seconds
            ):
                self.finish()
                self._last_batch_at = math.inf

    def _close(self, commit_id: int, panes: DataFrame, lead_seconds: int) -> None:
        """Close and emit the open windows that end at most ``lead_seconds`` after the start of the latest pane."""
        panes = panes.filter(F.isnull("rejected"))
        last_commit_id = self._open.last_batch()
        prev_watermark = (
            datetime.min
            if last_commit_id is None
            else datetime.fromisoformat(self._open.note(last_commit_id))
        )
        (latest_pane,) = panes.agg(F.max("pane")).first()
        watermark = (
            prev_watermark
            if latest_pane is None
            else max(prev_watermark, latest_pane + timedelta(seconds=lead_seconds))
        )
        if watermark > prev_watermark:
            end = F.col("window_end")
            self._issued.commit(
                commit_id,
                self._windows(panes).filter(
                    (end > utc_time(prev_watermark)) & (end <= utc_time(watermark))
                ),
            )
            self._hand_over(self._issued.read(commit_id))
        open_panes = panes.filter(
            F.col("pane") + seconds(self.window_seconds) > utc_time(watermark)
        )
        self._open.commit(
            commit_id, self._merged(open_panes), note=watermark.isoformat()
        )

    def _all_tallies(self) -> DataFrame:
        return self._tallies.read()

    def _panes(self, records: DataFrame) -> DataFrame:
        return self._tally(
            records.withColumn("pane", period_start("arrived_at", self._pane_seconds)),
            F.col("pane"),
        )

    def _merged(self, panes: DataFrame) -> DataFrame:
        return panes.groupBy("pane", *self.keys, "rejected").agg(
            *summary_merge_aggregates()
        )

    def _windows(self, panes: DataFrame) -> DataFrame:
        start = F.col("pane")
        if self._pane_seconds != self.window_seconds:
            start = F.window(
                start, f"{self.window_seconds} seconds", f"{self.slide_seconds} seconds"
            )["start"]
        valid_panes = panes.filter(F.isnull("rejected")).withColumn(
            "window_start", start
        )
        end = (F.col("window_start") + seconds(self.window_seconds)).alias("window_end")
        summaries = valid_panes.groupBy("window_start", *self.keys).agg(
            *summary_merge_aggregates()
        )
        return build_window_reports(
            summaries.select(
                *self.keys, "window_start", end, "processed_messages", "first_record"
            )
        )


class WallClockConsumer(Consumer):
    """Reports on each batch with its measured processing time. Use the window length as the trigger interval.

    If ``processing_ms`` exceeds ``expected_ms``, the consumer is falling behind. ``window_start`` is the time
    at which processing of the batch began. All keys in a batch share the same timings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        window_seconds: int = WINDOW_SECONDS,
        on_unusable: str = "fail",
        sink: ReportSink | None = None,
        group: ConsumerGroup | None = None,
    ):
        super().__init__(spark, folder, keys, on_unusable, sink, group)
        self.window_seconds = window_seconds
        self.batches_taken = 0
        aggregates = self._tally(empty_table(spark, RECORD_SCHEMA))
        self._tallies = self._log("tallies", aggregates.schema)
        self._issued = self._log(
            "reports", self._timed(aggregates, datetime.min, 0).schema
        )

    def reports(self) -> DataFrame:
        """Return one report for each ``batch`` and key that had messages."""
        return self._issued.read_all()

    def _report(self, batch_df: DataFrame, batch_id: int) -> None:
        self.batches_taken = batch_id + 1
        started_at = datetime.now(timezone.utc)
        timer_start = monotonic()
        self._tallies.commit(batch_id, self._tally(batch_df))
        elapsed_ms = int((monotonic() - timer_start) * 1000)

        self._issued.commit(
            batch_id, self._timed(self._tallies.read(batch_id), started_at, elapsed_ms)
        )
        self._hand_over(self._issued.read(batch_id))

    def _all_tallies(self) -> DataFrame:
        return self._tallies.read_all()

    def _timed(
        self, aggregates: DataFrame, started_at: datetime, elapsed_ms: int
    ) -> DataFrame:
        return aggregates.filter(F.isnull("rejected")).select(
            *self.keys,
            utc_time(started_at).alias("window_start"),
            F.lit(elapsed_ms).cast("long").alias("processing_ms"),
            F.lit(self.window_seconds * 1000).cast("long").alias("expected_ms"),
            "processed_messages",
            message_example(),
            recovered_json(),
        )
