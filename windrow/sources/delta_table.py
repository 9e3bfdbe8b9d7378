"""A keyed merge-on-read table that stores each batch as a delta."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.sources import folders
from windrow.sources.batch_log import BatchLog


class DeltaTable:
    """A table for sparse updates scattered across a key space, such as user IDs. Each batch writes only its own rows.

    ``merge`` reduces rows to one per key. Every ``fan_in`` deltas at a level are compacted into one at the next
    level. A reader therefore opens fewer than ``fan_in`` deltas per level regardless of the table's age, and each
    row is rewritten once per level. Compacted deltas written by this instance are eventually deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in
        self._logs: dict[int, BatchLog] = {}

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Add a batch idempotently and compact any full levels. Batch IDs must be consecutive, starting at 0."""
        if batch_id > 0 and not self._level(0).has(batch_id - 1):
            raise ValueError(
                f"batch {batch_id} cannot be added before batch {batch_id - 1}"
            )
        self._level(0).commit(batch_id, df)

        level, num_deltas = 0, batch_id + 1
        while num_deltas % self._fan_in == 0:
            log = self._level(level)
            deltas_df = log.read_folders(
                map(log.location, range(num_deltas - self._fan_in, num_deltas))
            )
            level = level + 1
            num_deltas = num_deltas // self._fan_in
            self._level(level).commit(num_deltas - 1, self._merge(deltas_df))

    def delta(self, batch_id: int) -> DataFrame:
        """Read the rows added by a recent batch."""
        return self._level(0).read(batch_id)

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return self._level(0).last_batch()

    def read(self) -> DataFrame:
        """Read the merged table as of the latest batch."""
        locations, next_batch_id = [], 0
        for level in reversed(
            folders.list_partition_numbers(self._spark, self._path, "level")
        ):
            batches_per_delta = self._fan_in**level
            for delta_id, location in sorted(self._level(level).locations().items()):
                if delta_id * batches_per_delta >= next_batch_id:
                    locations.append(location)
                    next_batch_id = (delta_id + 1) * batches_per_delta
        return self._merge(self._level(0).read_folders(locations))

    def _level(self, level: int) -> BatchLog:
        if level not in self._logs:
            self._logs[level] = BatchLog(
                self._spark,
                f"{self._path}/level={level}",
                self._schema,
                2 * self._fan_in,
            )
        return self._logs[level]
