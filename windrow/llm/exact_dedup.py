"""Exact deduplication using an extendible hash index on shared storage.

The index stores each distinct text once, bucketed by hash key. One task processes each bucket: it scans the
entries in key order, chains texts that share a key and compares their bytes. Results are therefore correct
even when hashes collide. Incremental loads rewrite only the affected buckets.
"""

import hashlib
import math
import uuid
from collections.abc import Iterable, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.batches import Rows, drop_null_ids, map_rows, text_or_empty
from windrow.llm.hash_directory import (
    KEY_BITS,
    MAX_DEPTH,
    ROOT_BUCKET,
    Directory,
    local_depth,
    prefix_range,
)
from windrow.plans.joins import join_lookup
from windrow.plans.lineage import checkpoint_rows
from windrow.sources import folders
from windrow.sources.tables import empty_table

BUCKET_BYTES = 64 << 20

_ENTRY_SCHEMA = "key long, chain_length int, text binary, n_bytes long, keep_id long, group_size long"
_ENTRY_OVERHEAD = 64
_COMBINE_BYTES = 32 << 20
# Extra prefix bits used when measuring data size, beyond the depth that evenly filled buckets would need.
_SPARE_DEPTH = 2


def find_exact_duplicates(
    documents: DataFrame, index_dir: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign ``documents`` to duplicate groups using a new index. See :meth:`TextIndex.add`."""
    spark = documents.sparkSession
    return TextIndex(
        spark,
        folders.prepare_output_folder(spark, "text-index", index_dir),
        bucket_bytes,
    ).add(documents)


class TextIndex:
    """An index of the distinct texts across all loads, stored in a shared folder. Supports one writer at a time.

    A bucket is split when it would exceed ``bucket_bytes``, up to the maximum directory depth. Each bucket maps to
    one task and one file, and is never fully loaded into memory. Reducing ``key_bits`` lengthens the hash chains
    without affecting results; an index must always be reopened with the same value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = KEY_BITS,
    ):
        self._spark = spark
        self._path = path
        self._bucket_bytes = bucket_bytes
        self._key_bits = key_bits

    def add(self, documents: DataFrame) -> DataFrame:
        """Insert (``doc_id``, ``text``) rows and return each row's duplicate group across all loads so far.

        Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. The result
        has ``doc_id``, ``keep_id`` (the largest id in the group), ``group_size``, ``kept`` and the
        ``text_sha256`` of the normalized text. Every occurrence of a duplicate row is counted and returned.
        Texts are compared in full regardless of length. Rows with a null id are dropped, other columns are ignored,
        and empty input returns no rows.

        The new directory is committed last, so a failed load leaves the index unchanged.
        """
        texts = drop_null_ids(documents).select(
            "doc_id", text_or_empty().cast("binary").alias("text")
        )
        probes = checkpoint_rows(self._probes(texts, with_text=False).drop("text"))

        load_id_by_bucket = self.buckets()
        directory = Directory(load_id_by_bucket)
        incoming_bytes = _bytes_by_prefix(probes, directory.depth)
        affected_buckets = np.unique(directory.slots[incoming_bytes > 0]).tolist()
        stored_entries = self._entries(
            {bucket: load_id_by_bucket.pop(bucket) for bucket in affected_buckets}
        )
        target_buckets = self._make_room(
            directory, affected_buckets, probes, stored_entries, incoming_bytes.max()
        )

        load_id = f"load-{uuid.uuid4().hex}"
        if target_buckets:
            new_entries = texts.select(
                "text",
                F.col("doc_id").alias("keep_id"),
                F.lit(1).cast("long").alias("group_size"),
            )
            merged = self._merged(
                new_entries.unionByName(stored_entries.select(*new_entries.columns)),
                directory,
                target_buckets,
            )
            merged.write.partitionBy("bucket").parquet(
                f"{self._path}/{load_id}", compression="zstd"
            )
        nonempty_buckets = set(
            folders.list_partition_numbers(
                self._spark, f"{self._path}/{load_id}", "bucket"
            )
        )
        bucket_updates = {
            bucket: load_id if bucket in nonempty_buckets else None
            for bucket in target_buckets
        }
        self._save(load_id_by_bucket | bucket_updates)
        return self._classes(texts, probes, self._entries(bucket_updates))

    def buckets(self) -> dict[int, str | None]:
        """Map each bucket in the current directory to the load that last wrote it, or ``None`` if it is empty."""
        for version in reversed(self._versions()):
            path = f"{self._path}/directory/version={version}"
            if folders.exists(self._spark, f"{path}/_COMMITTED"):
                return dict(self._spark.read.parquet(path).collect())
        return {ROOT_BUCKET: None}

    def _versions(self) -> list[int]:
        return folders.list_partition_numbers(
            self._spark, f"{self._path}/directory", "version"
        )

    def _save(self, load_id_by_bucket: Mapping[int, str | None]) -> None:
        path = f"{self._path}/directory/version={max(self._versions(), default=0) + 1}"
        table = pa.table(
            {
                "bucket": pa.array(list(load_id_by_bucket), pa.int64()),
                "load": pa.array(load_id_by_bucket.values(), pa.string()),
            }
        )
        self._spark.createDataFrame(table).coalesce(1).write.parquet(path)
        folders.make_marker(self._spark, f"{path}/_COMMITTED")

    def _entries(self, load_id_by_bucket: Mapping[int, str | None]) -> DataFrame:
        paths = [
            f"{self._path}/{load_id}/bucket={bucket}"
            for bucket, load_id in load_id_by_bucket.items()
            if load_id
        ]
        if not paths:
            return empty_table(self._spark, _ENTRY_SCHEMA)
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)

    def _probes(self, texts: DataFrame, with_text: bool) -> DataFrame:
        build_probes = partial(
            _build_probe_rows, key_bits=self._key_bits, with_text=with_text
        )
        return map_rows(
            texts,
            build_probes,
            "doc_id long, key long, n_bytes long, text_sha256 binary, text binary",
        )

    def _make_room(
        self,
        directory: Directory,
        affected_buckets: list[int],
        probes: DataFrame,
        stored_entries: DataFrame,
        max_slot_bytes: int,
    ) -> list[int]:
        """Split the affected buckets based on their projected size, before any text is shuffled."""
        extra_depth = math.ceil(math.log2(1 + max_slot_bytes / self._bucket_bytes))
        depth = min(directory.depth + extra_depth + _SPARE_DEPTH, MAX_DEPTH)
        sizes = (
            probes.select("key", "n_bytes")
            .union(stored_entries.select("key", "n_bytes"))
            .distinct()
        )
        # Cap each text's size at half a bucket, since splitting cannot make an oversized text fit.
        sizes = sizes.withColumn(
            "n_bytes", F.least("n_bytes", F.lit(self._bucket_bytes // 2))
        )
        prefix_bytes = _bytes_by_prefix(sizes, depth)

        def should_split(bucket: int) -> bool:
            can_split = local_depth(bucket) < min(depth, self._key_bits)
            return (
                can_split
                and prefix_bytes[prefix_range(bucket, depth)].sum() > self._bucket_bytes
            )

        return directory.split_while(affected_buckets, should_split)

    def _merged(
        self, entries: DataFrame, directory: Directory, target_buckets: list[int]
    ) -> DataFrame:
        """Repartition entries by bucket and merge those with identical text."""
        broadcast_routing = self._spark.sparkContext.broadcast(
            (
                directory,
                {
                    bucket: partition_id
                    for partition_id, bucket in enumerate(target_buckets)
                },
            )
        )
        key_bits = self._key_bits

        def assign_partitions(rows: Rows) -> Rows:
            current_directory, partition_by_bucket = broadcast_routing.value
            for text, keep_id, group_size in _combine_duplicates(rows):
                key = _hash_key(text, key_bits)
                bucket = current_directory.bucket_of(key)
                yield partition_by_bucket[
                    bucket
                ], bucket, key, text, keep_id, group_size

        schema = "owner int, bucket long, key long, text binary, keep_id long, group_size long"
        sorted_entries = (
            map_rows(entries, assign_partitions, schema)
            .repartitionById(len(target_buckets), "owner")
            .sortWithinPartitions("key")
        )
        return map_rows(
            sorted_entries.drop("owner"),
            _build_hash_chains,
            f"bucket long, {_ENTRY_SCHEMA}",
        )

    def _classes(
        self, texts: DataFrame, probes: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Look up each row's duplicate group by hash key, comparing text bytes only for keys with collisions."""
        has_collision = F.col("chain_length") > 1
        candidates = entries.filter(has_collision | (F.col("group_size") > 1)).drop(
            "text", "n_bytes"
        )
        key_lookup = candidates.filter(~has_collision).unionByName(
            candidates.filter(has_collision).dropDuplicates(["key"])
        )
        resolved = join_lookup(probes, key_lookup, ["key"], "left").filter(
            ~has_collision.eqNullSafe(True)
        )
        if not candidates.filter(has_collision).isEmpty():
            colliding_entries = entries.filter(has_collision).drop("n_bytes")
            text_matches = join_lookup(
                self._probes(texts, with_text=True), colliding_entries, ["key", "text"]
            )
            resolved = resolved.unionByName(text_matches.drop("text"))

        keep_id = F.coalesce("keep_id", "doc_id")
        return resolved.select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            F.lower(F.hex("text_sha256")).alias("text_sha256"),
        )


def _hash_key(text: bytes, key_bits: int) -> int:
    return xxhash.xxh3_64_intdigest(text) >> (64 - key_bits) << (KEY_BITS - key_bits)


def _build_probe_rows(rows: Rows, key_bits: int, with_text: bool) -> Rows:
    for doc_id, text in rows:
        text = text.lower()
        digest = hashlib.sha256(text).digest()
        yield doc_id, _hash_key(text, key_bits), len(text) + _ENTRY_OVERHEAD, digest, (
            text if with_text else None
        )


def _bytes_by_prefix(sizes: DataFrame, depth: int) -> np.ndarray:
    prefix = F.shiftright("key", KEY_BITS - depth)
    prefixes, totals = sizes.groupBy(prefix).agg(F.sum("n_bytes")).toArrow().columns
    prefix_bytes = np.zeros(1 << depth, np.int64)
    prefix_bytes[prefixes.to_numpy()] = totals.to_numpy()
    return prefix_bytes


def _combine_duplicates(rows: Rows) -> Iterable[tuple[bytes, int, int]]:
    """Combine duplicates map-side before the shuffle, using bounded memory.

    When the buffer is full, the least frequent texts are evicted first, so a hot text is shuffled once per task.
    """
    buffer: dict[bytes, tuple[int, int]] = {}
    buffered_bytes = 0
    for text, keep_id, group_size in rows:
        text = text.lower()
        max_id, count = buffer.get(text, (keep_id, 0))
        buffer[text] = max(max_id, keep_id), count + group_size
        buffered_bytes += 0 if count else len(text) + _ENTRY_OVERHEAD
        if buffered_bytes > _COMBINE_BYTES:
            for evicted_text in sorted(
                buffer, key=lambda buffered_text: buffer[buffered_text][1]
            ):
                yield evicted_text, *buffer.pop(evicted_text)
                buffered_bytes -= len(evicted_text) + _ENTRY_OVERHEAD
                if buffered_bytes <= _COMBINE_BYTES // 4:
                    break
    yield from ((text, *entry) for text, entry in buffer.items())


def _build_hash_chains(rows: Rows) -> Rows:
    """Merge a partition's key-sorted entries into hash chains, keeping only one chain in memory at a time."""
    for (bucket, key), key_rows in groupby(rows, itemgetter(0, 1)):
        chain: list[list] = []
        for _, _, text, keep_id, group_size in key_rows:
            entry = next((entry for entry in chain if entry[0] == text), None)
            if entry is None:
                chain.append([text, keep_id, group_size])
            else:
                entry[1:] = max(entry[1], keep_id), entry[2] + group_size
        for text, keep_id, group_size in chain:
            yield bucket, key, len(chain), text, len(
                text
            ) + _ENTRY_OVERHEAD, keep_id, group_size
