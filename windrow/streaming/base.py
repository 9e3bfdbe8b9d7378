"""Base classes and helpers for starting, draining and stopping streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from windrow.schemas import BATCH_SECONDS
from windrow.session import default_settings, task_count
from windrow.sources.batch_log import BatchLog

_STATE_VERSIONS = 5
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StreamJob(ABC):
    """A job that stores its output and checkpoints in one folder and resumes from it on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no trigger or checkpoint location set."""

    def drain(self, stream_df: DataFrame) -> None:
        """Process all currently available input, then stop."""
        with self.running(stream_df) as queries:
            await_all(queries)

    def follow(
        self,
        stream_df: DataFrame,
        every_seconds: float = BATCH_SECONDS,
        upstream: Sequence[StreamingQuery] = (),
    ) -> None:
        """Process input at a fixed trigger interval until the job is stopped, or it or an ``upstream`` query fails."""
        with self.running(stream_df, every_seconds) as queries:
            while queries := [
                query for query in queries if not query.awaitTermination(1)
            ]:
                for upstream_query in upstream:
                    if error := upstream_query.exception():
                        raise error
                if not any(
                    query.status["isDataAvailable"] for query in [*queries, *upstream]
                ):
                    self._on_idle(every_seconds)

    @contextmanager
    def running(
        self, stream_df: DataFrame, every_seconds: float | None = None
    ) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries and stop them on exit. Uses the ``availableNow`` trigger if no interval is given."""
        has_interval = every_seconds is not None
        trigger = (
            {"processingTime": f"{every_seconds:.3f} seconds"}
            if has_interval
            else {"availableNow": True}
        )
        settings = {
            "spark.sql.shuffle.partitions": str(task_count(self.spark)),
            # Keep state on disk with changelog checkpointing, so its size is not limited by the heap.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            # Merge sessions locally first, so a hot key shuffles sessions rather than individual rows.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        queries = []
        try:
            with default_settings(stream_df.sparkSession, settings):
                for name, writer in self.writers(stream_df).items():
                    checkpoint_path = f"{self.folder}/checkpoints/{name}"
                    queries.append(
                        writer.option("checkpointLocation", checkpoint_path)
                        .trigger(**trigger)
                        .start()
                    )
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _on_idle(self, every_seconds: float) -> None:
        """Hook called by :meth:`follow` about once a second while there is no input. No-op by default."""

    def _log(self, name: str, schema: StructType | str) -> BatchLog:
        """Return an append-only log for per-batch output."""
        return BatchLog(self.spark, f"{self.folder}/{name}", schema)

    def _state(self, name: str, schema: StructType | str) -> BatchLog:
        """Return a state table that each batch replaces. Recent versions are retained for retries and readers."""
        return BatchLog(
            self.spark, f"{self.folder}/{name}", schema, keep=_STATE_VERSIONS
        )


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch as a static DataFrame using ``foreachBatch``.

    Stateful operators route all rows for a key through one task. Jobs with keys as coarse as a topic partition
    therefore aggregate each batch in parallel and carry a small state table over to the next batch.
    """

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"batches": stream_df.writeStream.foreachBatch(self.process)}

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because the batch is replayed after a failure."""


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as one fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def await_condition(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    """Poll until ``condition`` returns true, raising if the query terminates first."""
    while not condition():
        if query.awaitTermination(0.1):
            raise RuntimeError("the query was stopped before its work was done")


def has_finished(query: StreamingQuery, batch_id: int) -> bool:
    """Return whether a running query has processed the given batch."""
    return any(
        progress.batchId >= batch_id and "addBatch" in progress.durationMs
        for progress in query.recentProgress
    )


def commit_stateful_batch(log: BatchLog, batch_id: int, batch_df: DataFrame) -> None:
    """Commit a stateful query's output. A replayed batch is still executed so that its state gets written."""
    if not log.commit(batch_id, batch_df):
        batch_df.write.format("noop").mode("append").save()
