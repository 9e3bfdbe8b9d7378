"""A keyed Parquet table that supports upserts."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from windrow.plans.lineage import staged
from windrow.sources.batch_log import BatchLog


class SegmentedUpsertTable:
    """A copy-on-write table partitioned into segments. An upsert rewrites only the affected segments.

    ``segment`` derives a coarse integer partition value from a row's key, such as an hour or a hash bucket.
    ``merge`` reduces rows to one per key. Readers see the latest committed version of each
    segment, so upserts are atomic and an interrupted upsert has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        segment: Column,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self._versions = BatchLog(spark, path, schema)
        self._segment = segment
        self._merge = merge

    def upsert(self, version: int, updates_df: DataFrame) -> bool:
        """Upsert rows as the given version. Return False without writing if that version is already committed."""
        if self._versions.has(version):
            return False
        latest_version = self._versions.last_batch()
        if latest_version is not None and version < latest_version:
            raise ValueError(
                f"version {version} comes too late: the table is at version {latest_version}"
            )
        with staged(updates_df) as updates_df:
            # Collects only one ID per affected segment, regardless of the row count.
            segments = {
                segment
                for (segment,) in updates_df.select(self._segment).distinct().collect()
            }
            merged_df = self._merge(
                self.read(segments).unionByName(updates_df)
            ).withColumn("segment", self._segment)
            # Commit a segment-to-version manifest so that readers do not have to scan older versions.
            manifest_json = json.dumps(
                list((self._holders() | dict.fromkeys(segments, version)).items())
            )
            return self._versions.commit(
                version,
                merged_df.hint("rebalance", "segment"),
                ["segment"],
                manifest_json,
            )

    def read(self, segments: set[int] | None = None) -> DataFrame:
        """Read the latest version of the table, optionally limited to ``segments``."""
        manifest = self._holders()
        selected = manifest.keys() if segments is None else manifest.keys() & segments
        paths = {
            version: self._versions.location(version)
            for version in {manifest[segment] for segment in selected}
        }
        return self._versions.read_folders(
            f"{paths[manifest[segment]]}/segment={segment}" for segment in selected
        )

    def _holders(self) -> dict[int, int]:
        latest_version = self._versions.last_batch()
        return (
            {}
            if latest_version is None
            else dict(json.loads(self._versions.note(latest_version)))
        )
