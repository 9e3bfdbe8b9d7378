"""Idempotent Parquet sink keyed by batch ID."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from windrow.sources import folders
from windrow.sources.tables import append_rows, as_struct, empty_table

_COMMIT_MARKER = "_COMMITTED"
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(.*/batch=(-?\d+)/attempt=[^/]+)/{_COMMIT_MARKER}"
)


class BatchLog:
    """A commit log that provides exactly-once output for ``foreachBatch``.

    Each attempt writes to its own folder, ``batch=N/attempt=ID``, and becomes visible only once it has a
    commit marker. Replayed batches are skipped and failed attempts are never read, so nothing has to
    be overwritten or renamed. Only one writer at a time is supported.

    When each batch supersedes the previous one, set ``keep`` to retain only that many recent batches.
    Retention applies only to batches written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keep: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self._keep = keep
        self._written: list[folders.ScratchFolder] = []

    def commit(
        self,
        batch_id: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: str = "",
    ) -> bool:
        """Commit a batch with an optional note. Return False without writing if it is already committed."""
        if self.has(batch_id):
            return False
        attempt_dir = folders.ScratchFolder(
            self.spark, f"{self.path}/batch={batch_id}/attempt="
        )
        append_rows(
            df.select(*self.schema.fieldNames(), *partition_by),
            attempt_dir.path,
            partition_by,
        )
        if note:
            folders.write_text(self.spark, f"{attempt_dir.path}/_NOTE", note)
        folders.make_marker(self.spark, f"{attempt_dir.path}/{_COMMIT_MARKER}")

        if self._keep is not None:
            self._written.append(attempt_dir)
            if len(self._written) > self._keep:
                self._written.pop(0).remove()
        return True

    def has(self, batch_id: int) -> bool:
        """Return whether a batch is committed."""
        return self.location(batch_id) is not None

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return next(
            filter(
                self.has,
                reversed(
                    folders.list_partition_numbers(self.spark, self.path, "batch")
                ),
            ),
            None,
        )

    def location(self, batch_id: int) -> str | None:
        """Return the path of a batch, or None if it is not committed."""
        return self._committed(str(batch_id)).get(batch_id)

    def locations(self) -> dict[int, str]:
        """Return the paths of all committed batches, keyed by batch ID."""
        return self._committed("*")

    def note(self, batch_id: int) -> str:
        """Return the note committed with a batch."""
        return folders.read_text(self.spark, f"{self.location(batch_id)}/_NOTE")

    def read(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it is not committed."""
        return self.read_folders(self._committed(str(batch_id)).values())

    def read_folders(self, locations: Iterable[str]) -> DataFrame:
        """Read the given folders using the log's schema."""
        locations = list(locations)
        if not locations:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*locations)

    def read_last(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(self.last_batch() or 0)

    def read_all(self) -> DataFrame:
        """Read all committed batches, with the batch ID in a ``batch`` column."""
        schema = StructType([*self.schema, StructField("batch", LongType())])
        locations = list(self.locations().values())
        if not locations:
            return empty_table(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*locations)
        )
        return df.select(*schema.fieldNames())

    def read_current(self, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key, by batch ID."""
        value_cols = [name for name in self.schema.fieldNames() if name not in keys]
        latest_df = (
            self.read_all()
            .groupBy(*keys)
            .agg(F.max_by(F.struct(*value_cols), "batch").alias("newest"))
        )
        return latest_df.select(*keys, "newest.*")

    def _committed(self, batch_glob: str) -> dict[int, str]:
        markers = folders.matches(
            self.spark, f"{self.path}/batch={batch_glob}/attempt=*/{_COMMIT_MARKER}"
        )
        return {
            int(match[2]): match[1]
            for match in map(_COMMIT_MARKER_PATTERN.fullmatch, markers)
        }
