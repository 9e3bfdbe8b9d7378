"""Parquet-backed topic storage."""

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.schemas import (
    END_OFFSETS_SCHEMA,
    PARTITION_KEY,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from windrow.session import default_settings
from windrow.sources import folders
from windrow.sources.tables import append_rows, empty_table

TOPIC_DIR = "topic_dir"

_DIGITS = 10
# One open writer per topic avoids a sort, which would buffer or spill records. Tasks still sort beyond this limit.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
# Parquet v2 delta-encodes offsets and timestamps. The block size bounds the memory used by each open writer.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(4 << 20),
}


def topic_dir(topic: Column) -> Column:
    """Encode a topic as an ASCII folder name, escaping uppercase letters for case-insensitive file systems."""
    encoded = F.url_encode(topic)
    escaped = F.when(F.lower(topic) == topic, encoded).otherwise(
        F.regexp_replace(encoded, "[A-Z]", "~$0")
    )
    # An empty name would be read back as null.
    return F.when(topic == "", "~").otherwise(escaped)


def topic_from_dir(name: Column) -> Column:
    """Decode a folder name produced by :func:`topic_dir` back to its topic."""
    return F.url_decode(F.replace(name, F.lit("~")))


def escape_partition_value(name: Column) -> Column:
    """Escape a name from :func:`topic_dir` the way Spark does in partition paths."""
    return F.replace(
        F.replace(name, F.lit("%"), F.lit("%25")), F.lit("*"), F.lit("%2A")
    )


class TopicFolder:
    """Append-only topics under one path, readable as a table or a stream. Only one writer at a time is supported.

    Each append is a versioned folder, ``append=N``, with a subfolder per topic and the end offsets of all partitions.
    It is staged in a hidden folder and committed atomically by renaming it. A ``base=N`` folder is a snapshot
    that supersedes all earlier versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._made: list[folders.ScratchFolder] = []

    def append(self, records_df: DataFrame, label: str = "") -> None:
        """Append records that already have offsets assigned. Existing files are never modified."""
        self._publish("append", self.last_append(), records_df, self.ends(), label)

    def last_label(self) -> str:
        """Return the latest append's label, which lets an interrupted writer check whether its write committed."""
        paths = [f"{self.path}/{name}/_log/label" for name in self._live()[-1:]]
        return "".join(
            folders.read_text(self.spark, path)
            for path in paths
            if folders.exists(self.spark, path)
        )

    def continue_after(self, end_offsets_df: DataFrame) -> None:
        """Advance partitions to the given ``end_offset`` values without writing any records."""
        ends_df = self.ends().unionByName(
            end_offsets_df.select(*PARTITION_KEY, "end_offset")
        )
        self._publish(
            "append",
            self.last_append(),
            empty_table(self.spark, RECORD_SCHEMA),
            ends_df,
            self.last_label(),
        )

    def replace(self, records_df: DataFrame, as_of: int) -> None:
        """Atomically overwrite all topics with ``records_df``, preserving the end offsets.

        ``as_of`` is the value of :meth:`last_append` before the records were read; any later commit fails the call.
        On success, earlier folders written by this instance are deleted. Older ones are only :meth:`superseded`.
        """
        self._publish("base", as_of, records_df, self.ends(), self.last_label())
        while len(self._made) > 1:
            self._made.pop(0).remove()

    def superseded(self) -> list[str]:
        """Return the folders that new readers no longer open and that can be deleted."""
        return [f"{self.path}/{name}" for name in self._entries()[: -len(self._live())]]

    def last_append(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max(map(_number, self._entries()), default=0)

    def ends(self) -> DataFrame:
        """Return each partition's exclusive ``end_offset`` from metadata, without scanning records."""
        active_dirs = self._live()
        return (
            self._ends_in(active_dirs[-1])
            if active_dirs
            else empty_table(self.spark, END_OFFSETS_SCHEMA)
        )

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read the current records of the given topics, or of all topics by default."""
        paths = folders.matches(self.spark, self._pattern(self.oldest(), topics))
        if not paths:
            return empty_table(self.spark, RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def placed(self) -> DataFrame:
        """Return the records with producer-assigned offsets, which for this source is every record."""
        return self.read()

    def stream(
        self,
        topics: Sequence[str] = (),
        max_batch_bytes: int | None = None,
        start: str | None = None,
    ) -> DataFrame:
        """Stream the topics. Files of other topics and files before ``start`` are never opened.

        ``start`` comes from :meth:`oldest` (the default), :meth:`tail` or :meth:`first_unread`, and must stay the
        same when resuming from a checkpoint. ``max_batch_bytes`` may split an append across batches in any order.
        """
        reader = self.spark.readStream.schema(RECORD_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self._pattern(start or self.oldest(), topics))

    def oldest(self) -> str:
        """Return the start position that includes all records."""
        return next(iter(self._live()), None) or self.tail()

    def tail(self) -> str:
        """Return the start position that includes only future appends."""
        return _format_folder_name("append", self.last_append() + 1)

    def first_unread(self, offsets_df: DataFrame) -> str:
        """Return the latest start position that includes all records at or after each partition's ``next_offset``."""

        def has_unread(name: str) -> bool:
            return (
                not self._ends_in(name)
                .join(offsets_df, PARTITION_KEY)
                .filter("end_offset > next_offset")
                .isEmpty()
            )

        active_dirs = self._live()
        candidates = [
            *active_dirs,
            _format_folder_name(
                "append", _number(active_dirs[-1]) + 1 if active_dirs else 1
            ),
        ]
        return candidates[bisect_left(active_dirs, True, key=has_unread)]

    def _publish(
        self,
        kind: str,
        read_version: int,
        records_df: DataFrame,
        ends_df: DataFrame,
        label: str,
    ) -> None:
        staging_dir = folders.ScratchFolder(self.spark, f"{self.path}/_draft-")
        try:
            output_df = records_df.select(
                *RECORD_COLUMNS, topic_dir(F.col("topic")).alias(TOPIC_DIR)
            )
            with default_settings(records_df.sparkSession, _CONCURRENT_WRITERS_CONF):
                append_rows(output_df, staging_dir.path, [TOPIC_DIR], _PARQUET_OPTIONS)
            staged_paths = folders.matches(
                self.spark, f"{staging_dir.path}/{TOPIC_DIR}=*"
            )
            if staged_paths:
                staged_df = self.spark.read.schema(RECORD_SCHEMA).parquet(*staged_paths)
                ends_df = ends_df.union(
                    staged_df.select(*PARTITION_KEY, F.try_add("msg_offset", F.lit(1)))
                )
            max_ends_df = ends_df.groupBy(*PARTITION_KEY).agg(
                F.max("end_offset").alias("end_offset")
            )
            max_ends_df.write.parquet(f"{staging_dir.path}/_log/ends")
            if label:
                folders.write_text(self.spark, f"{staging_dir.path}/_log/label", label)
            if self.last_append() != read_version:
                raise RuntimeError(
                    f"another writer has added to {self.path} in the meantime"
                )
            staging_dir.publish_as(
                f"{self.path}/{_format_folder_name(kind, read_version + 1)}"
            )
        except Exception:
            staging_dir.remove()
            raise
        self._made.append(staging_dir)

    def _ends_in(self, name: str) -> DataFrame:
        return self.spark.read.schema(END_OFFSETS_SCHEMA).parquet(
            f"{self.path}/{name}/_log/ends"
        )

    def _entries(self) -> list[str]:
        names = folders.list_children(self.spark, self.path)
        return sorted(
            (name for name in names if name.startswith(("append=", "base="))),
            key=_number,
        )

    def _live(self) -> list[str]:
        entries = self._entries()
        return entries[
            max(
                (
                    index
                    for index, name in enumerate(entries)
                    if name.startswith("base=")
                ),
                default=0,
            ) :
        ]

    def _pattern(self, start: str, topics: Sequence[str]) -> str:
        """Build a glob for ``start`` and all later appends. Later snapshots hold no new records and are excluded."""
        digits = start.partition("=")[2]
        later_globs = [
            f"append={digits[:i]}[{int(digit) + 1}-9]*"
            for i, digit in enumerate(digits)
            if digit != "9"
        ]
        pattern = f"{self.path}/{{{','.join([start, *later_globs])}}}"
        if not topics:
            return pattern
        names = (
            self.spark.range(1)
            .select(
                *(escape_partition_value(topic_dir(F.lit(topic))) for topic in topics)
            )
            .first()
        )
        return f"{pattern}/{TOPIC_DIR}={{{','.join(names)}}}"


def _format_folder_name(kind: str, version: int) -> str:
    return f"{kind}={version:0{_DIGITS}}"


def _number(name: str) -> int:
    return int(name.partition("=")[2])
