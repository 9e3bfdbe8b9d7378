"""Replay stored rows as a stream, for backfills and for testing a job on captured traffic.

Order-independent jobs stream a capture in place. For jobs that need ordering or restarts, the capture is split
into numbered slices, written once, and exposed to Spark's file source one slice at a time.
Live topics need none of this: jobs read them directly.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.functions.times import utc_time
from windrow.operators.offsets import with_cutoffs_reached
from windrow.schemas import RECORD_COLUMNS
from windrow.sources import folders
from windrow.sources.tables import (
    read_table,
    splittable_writer,
    stream_table,
    table_path,
)
from windrow.streaming.base import StreamJob, await_condition, has_finished

SLICE_COLUMN = "slice"
DEFAULT_NUM_SLICES = 3
MAX_BATCH_BYTES = 64 << 30


def compute_slice_cutoffs(
    records: DataFrame, num_slices: int = DEFAULT_NUM_SLICES
) -> list[datetime]:
    """Return the arrival times that split records into ``num_slices`` slices of roughly equal size."""
    if num_slices < 2:
        return []
    quantiles = [i / num_slices for i in range(1, num_slices)]
    return (
        records.agg(F.percentile_approx("arrived_at", quantiles, 100)).first()[0] or []
    )


def slice_by_offset(
    records: DataFrame, cutoffs: Sequence[datetime | str] | None = None
) -> DataFrame:
    """Assign slices in offset order: each slice resumes every partition where the previous slice ended."""
    return with_cutoffs_reached(
        records,
        compute_slice_cutoffs(records) if cutoffs is None else cutoffs,
        SLICE_COLUMN,
    )


def slice_by_time(
    df: DataFrame,
    cutoffs: Sequence[datetime | str] | None = None,
    time_column: str = "arrived_at",
) -> DataFrame:
    """Assign slices by ``time_column``, so that the replay contains no late data."""
    cutoff_flags = [
        (F.col(time_column) >= utc_time(cutoff)).cast("int")
        for cutoff in (compute_slice_cutoffs(df) if cutoffs is None else cutoffs)
    ]
    return df.withColumn(SLICE_COLUMN, sum(cutoff_flags, F.lit(0)))


class Replay:
    """Stages sliced rows in a folder until each slice is released to ``stream``."""

    def __init__(self, sliced: DataFrame, folder: str, **source_options):
        self._spark = sliced.sparkSession
        self._held = f"{folder}/held"
        self._released = f"{folder}/released"
        splittable_writer(sliced).partitionBy(SLICE_COLUMN).parquet(self._held)
        folders.make_folder(self._spark, self._released)

        self.slices = folders.list_partition_numbers(
            self._spark, self._held, SLICE_COLUMN
        )
        reader = self._spark.readStream.schema(sliced.drop(SLICE_COLUMN).schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.options(**source_options).parquet(self._released)

    def release(self, slice_id: int) -> None:
        """Move a slice into the stream's source folder. Does nothing if the slice is empty."""
        if slice_id in self.slices:
            folders.move(
                self._spark,
                f"{self._held}/{SLICE_COLUMN}={slice_id}",
                f"{self._released}/{slice_id}",
            )

    def released(self) -> DataFrame:
        """Return the rows released so far as a batch DataFrame."""
        return self._spark.read.schema(self.stream.schema).parquet(
            self._released, recursiveFileLookup=True
        )


@contextmanager
def replay(sliced: DataFrame, **source_options) -> Iterator[Replay]:
    """Yield a :class:`Replay` whose files are deleted on exit."""
    with folders.scratch_folder(sliced.sparkSession, "replay") as folder:
        yield Replay(sliced, folder, **source_options)


def replay_slices(sliced: DataFrame, job: StreamJob) -> None:
    """Run a job with one micro-batch per slice, restarting it from its checkpoint between slices."""
    with replay(sliced) as source:
        for slice_id in source.slices:
            source.release(slice_id)
            job.drain(source.stream)


def replay_capture(
    data_dir: str, job: StreamJob, predicate: Column | None = None
) -> None:
    """Stream the captured records, optionally filtered by ``predicate``, to an order-independent job.

    A single query reads the files oldest first, in batches of a third of the capture, up to ``MAX_BATCH_BYTES``.
    The file source cannot split a file across batches, so oversized files are first rewritten as smaller ones.
    """
    spark, table = job.spark, "topic_records"

    def get_batch_bytes(folder: str) -> int:
        return min(
            folders.get_content_size(spark, table_path(folder, table))
            // DEFAULT_NUM_SLICES
            + 1,
            MAX_BATCH_BYTES,
        )

    max_bytes = get_batch_bytes(data_dir)
    fits_in_batch = F.col("_metadata.file_size") <= max_bytes
    predicate = F.lit(True) if predicate is None else predicate
    direct_stream = (
        stream_table(spark, data_dir, table, max_bytes)
        .filter(fits_in_batch & predicate)
        .select(*RECORD_COLUMNS)
    )
    oversized = read_table(spark, data_dir, table).filter(~fits_in_batch & predicate)
    with folders.scratch_folder(spark, "pieces") as split_dir:
        writer = splittable_writer(oversized).option(
            "maxRecordsPerFile", math.ceil(oversized.count() / DEFAULT_NUM_SLICES)
        )
        writer.parquet(table_path(split_dir, table))
        job.drain(
            direct_stream.union(
                stream_table(spark, split_dir, table, get_batch_bytes(split_dir))
            )
        )


def replay_live(sliced: DataFrame, job: StreamJob, trigger_seconds: int) -> None:
    """Run a job without restarts, processing one slice per processing-time trigger."""
    with replay(sliced) as source, ExitStack() as stack:
        queries = []
        for batch_id, slice_id in enumerate(source.slices):
            source.release(slice_id)
            queries = queries or stack.enter_context(
                job.running(source.stream, trigger_seconds)
            )
            for query in queries:
                # ``processAllAvailable`` would wait for an extra trigger to confirm that there is no more data.
                await_condition(query, partial(has_finished, query, batch_id))
