"""Limit the number of records that each micro-batch reads from each partition."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.functions.numbers import floor_div
from windrow.operators.offsets import deduplicate_records, with_record_index
from windrow.schemas import POSITION_KEY, RECORD_COLUMNS, RECORD_SCHEMA
from windrow.session import task_count
from windrow.sources import folders
from windrow.sources.tables import splittable_writer
from windrow.streaming.base import MicroBatchJob, StreamJob

_CACHED_SEGMENTS = 1000


class Throttle(MicroBatchJob):
    """Buffers records at any input rate and emits each partition's next ``cap`` records per batch on ``stream``.

    The file source can only limit a batch by whole files, so records are deduplicated and queued in segments of at
    most ``cap`` records per partition. Every segment has the same file count, one per write task, and the source
    reads that many files per batch. The count is persisted with the queue, so it survives cluster changes.
    Segments are ordered by modification time, so the file system must support setting it.
    """

    def __init__(self, spark: SparkSession, folder: str, cap: int):
        super().__init__(spark, folder)
        if cap < 1:
            raise ValueError(f"cap must be at least 1, not {cap}")
        self.cap = cap
        self._queue = f"{folder}/queue"
        folders.make_folder(spark, self._queue)
        # A non-empty queue without a saved file count has one file per segment.
        default_file_count = (
            1 if folders.list_children(spark, self._queue) else task_count(spark)
        )
        self._files = int(
            folders.read_or_create_text(
                spark, f"{folder}/files-per-segment", lambda: str(default_file_count)
            )
        )
        # The source ends a batch at the end of its cached file listing, so that must fall on a segment boundary.
        source_options = {
            "maxFilesPerTrigger": self._files,
            "maxCachedFiles": self._files * _CACHED_SEGMENTS,
        }
        reader = spark.readStream.schema(RECORD_SCHEMA).options(
            **source_options, recursiveFileLookup=True
        )
        self.stream = reader.parquet(self._queue)

    def feed(
        self, job: StreamJob, records: DataFrame, trigger_seconds: float | None = None
    ) -> None:
        """Run a job on the throttled ``records`` stream every ``trigger_seconds``, or until drained if it is None."""
        if trigger_seconds is None:
            self.drain(records)
            job.drain(self.stream)
            return
        with self.running(records, trigger_seconds) as upstream:
            job.follow(self.stream, trigger_seconds, upstream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if folders.exists(self.spark, f"{self._queue}/load={batch_id}"):
            return
        indexed = deduplicate_records(with_record_index(batch, "index"))
        segments = indexed.select(
            *RECORD_COLUMNS, floor_div(F.col("index"), self.cap).alias("segment")
        )
        staging_dir = folders.ScratchFolder(self.spark, f"{self.folder}/draft-")
        # With only the position key, Spark would reuse the deduplication shuffle and might coalesce it to one task.
        repartitioned = segments.repartition(self._files, "segment", *POSITION_KEY)
        writer = splittable_writer(repartitioned).option("maxRecordsPerFile", 0)
        writer.parquet(staging_dir.path, mode="append", partitionBy="segment")

        # Space modification times a full second apart, since some file systems lack sub-second precision.
        mtime = max(int(time.time()), self._last_stamp(batch_id - 1))
        for segment_id in folders.list_partition_numbers(
            self.spark, staging_dir.path, "segment"
        ):
            mtime += 1
            for file in self._padded(f"{staging_dir.path}/segment={segment_id}"):
                folders.set_modification_time(self.spark, file, mtime * 1000)
        folders.write_text(self.spark, f"{staging_dir.path}/_LAST_STAMP", str(mtime))
        staging_dir.publish_as(f"{self._queue}/load={batch_id}")

    def _padded(self, segment_dir: str) -> list[str]:
        """Pad a segment with empty files, which the source counts but does not read, and return all its file paths."""
        files = folders.matches(self.spark, f"{segment_dir}/part-*")
        if len(files) > self._files:
            raise RuntimeError(
                f"{segment_dir} has {len(files)} files, but a batch takes {self._files}"
            )
        padding = [f"{segment_dir}/padding-{i}" for i in range(len(files), self._files)]
        for file in padding:
            folders.make_marker(self.spark, file)
        return files + padding

    def _last_stamp(self, batch_id: int) -> int:
        return (
            int(
                folders.read_text(
                    self.spark, f"{self._queue}/load={batch_id}/_LAST_STAMP"
                )
            )
            if batch_id >= 0
            else 0
        )
