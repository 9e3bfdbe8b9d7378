"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled comparison of fingerprints.

Fingerprints are sorted by population count and split into tiles. Tiles are compared pairwise by Hamming distance
(XOR and bit count), unless their population counts already differ by more than the radius.

That alone would be quadratic in corpus size, so fingerprints are first partitioned into cells of bounded size.
No matches are lost: two fingerprints within the radius agree on at least one of ``radius + 1`` disjoint bit sets.
"""

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from windrow.functions.numbers import shift_left
from windrow.llm.batches import Rows, drop_null_ids, map_rows, text_or_empty
from windrow.llm.linked_groups import linked_groups, union_sets
from windrow.llm.workers import prepare_python_workers
from windrow.plans.joins import Lookup, join_large, join_lookup
from windrow.plans.lineage import coalesce_to_cores, checkpoint_rows

CELL_SIZE = 8192
TILE_SIZE = 256

_BITS = 64
_SEED = 42
_CHUNK_BYTES = 1 << 20
_SPACE = re.compile(rb"\s")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are linked transitively when their Hamming distance is at most ``radius``. Null text or text with
    no words has fingerprint zero and is linked like any other. Duplicate rows are all returned.
    Text is never truncated, and a bit with a tied majority vote is zero. Rows with a null ID are dropped, other
    columns are ignored, and empty input returns no rows. ``cell_size`` does not affect the result.
    """
    fingerprints = checkpoint_rows(compute_fingerprints(documents, shingle_words))
    distinct_fingerprints = checkpoint_rows(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    components = linked_groups(
        find_similarity_edges(distinct_fingerprints, radius, cell_size)
    ).toDF("fingerprint", "component")

    members = checkpoint_rows(
        join_large(distinct_fingerprints, components, ["fingerprint"], "left")
        .filter(F.col("component").isNotNull() | (F.col("rows") > 1))
        .select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` of each document's full text, as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64
    of more than half the shingles, including duplicates. Text shorter than a shingle is treated as one shingle.
    """

    def fingerprint_rows(rows: Rows) -> Rows:
        return ((doc_id, _fingerprint(text, shingle_words)) for doc_id, text in rows)

    texts = drop_null_ids(documents).select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    )
    return map_rows(texts, fingerprint_rows, "doc_id long, fingerprint long")


def find_similarity_edges(
    distinct_fingerprints: DataFrame, radius: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all fingerprint pairs within the radius."""
    bucketed = _partition_fingerprints(distinct_fingerprints, radius, cell_size)
    num_cells = max(1, math.ceil(coalesce_to_cores(bucketed).count() / cell_size))
    cell_assignments = bucketed.select(
        "fingerprint",
        F.pmod(F.xxhash64("mask", "bits"), F.lit(num_cells)).alias("cell"),
    )

    def find_edges(cell: pa.Table) -> pa.Table:
        return _find_cell_edges(cell, radius)

    return (
        prepare_python_workers(cell_assignments)
        .groupBy("cell")
        .applyInArrow(find_edges, "a long, b long")
        .coalesce(num_cells)
    )


def tile_pairs(
    popcounts: np.ndarray, radius: int, tile_size: int = TILE_SIZE
) -> Iterator[tuple[slice, slice]]:
    """Yield the tile pairs that could contain two fingerprints within the radius. ``popcounts`` must be sorted."""
    for row_start in range(0, len(popcounts), tile_size):
        rows = slice(row_start, row_start + tile_size)
        for column_start in range(row_start, len(popcounts), tile_size):
            if int(popcounts[column_start]) - int(popcounts[rows][-1]) > radius:
                break
            yield rows, slice(column_start, column_start + tile_size)


def _find_cell_edges(cell: pa.Table, radius: int) -> pa.Table:
    """Compare a cell's fingerprints tile by tile, linking each to its component's root instead of to every match."""
    fingerprints = np.unique(cell["fingerprint"].to_numpy()).view(np.uint64)
    fingerprints = fingerprints[
        np.argsort(np.bitwise_count(fingerprints), kind="stable")
    ]
    roots = np.arange(len(fingerprints))
    for rows, columns in tile_pairs(np.bitwise_count(fingerprints), radius):
        distances = np.bitwise_count(
            fingerprints[rows, None] ^ fingerprints[None, columns]
        )
        row_indices, column_indices = np.divmod(
            np.flatnonzero(distances <= radius), distances.shape[1]
        )
        roots = union_sets(
            roots, row_indices + rows.start, column_indices + columns.start
        )
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {
            "a": fingerprints[non_roots].view(np.int64),
            "b": fingerprints[roots[non_roots]].view(np.int64),
        }
    )


def _partition_fingerprints(
    distinct_fingerprints: DataFrame, radius: int, cell_size: int
) -> DataFrame:
    """Bucket fingerprints by their ``bits`` under a ``mask``, splitting buckets larger than ``cell_size``.

    Large clusters of near-duplicates are split repeatedly on the bits where their members can still differ.
    """
    bucket_keys = ["mask", "bits"]
    refined_masks = _refine_masks(radius).alias("finer")
    bucketed = distinct_fingerprints.select(
        "fingerprint", *(F.lit(0).cast("long").alias(name) for name in bucket_keys)
    )
    if coalesce_to_cores(bucketed).count() <= cell_size:
        return bucketed

    (initial_masks,) = bucketed.select(refined_masks).first()
    finalized = bucketed.limit(0)
    pending = bucketed.withColumn("finer", F.lit(initial_masks).cast("array<long>"))
    while True:
        bucketed = pending.select("fingerprint", F.explode("finer").alias("mask"))
        bucketed = checkpoint_rows(
            bucketed.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        bucket_sizes = (
            bucketed.filter(_BITS - F.bit_count("mask") > radius)
            .groupBy(*bucket_keys)
            .count()
        )
        oversized = Lookup(
            bucket_sizes.filter(F.col("count") > cell_size).select(
                *bucket_keys, refined_masks
            )
        )
        if oversized.row_count == 0:
            return finalized.unionByName(bucketed)
        finalized = finalized.unionByName(
            oversized.join(bucketed, bucket_keys, "left_anti")
        )
        pending = oversized.join(bucketed, bucket_keys)


def _refine_masks(radius: int) -> Column:
    """Build ``radius + 1`` masks, each extending ``mask`` with a disjoint subset of the unmasked bits."""
    single_bits = F.transform(
        F.sequence(F.lit(0), F.lit(_BITS - 1)),
        lambda position: shift_left(F.lit(1), position),
    )
    unmasked_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0
    )

    def extend_mask(subset_index: Column) -> Column:
        subset_bits = F.filter(
            unmasked_bits, lambda _, index: index % (radius + 1) == subset_index
        )
        return F.aggregate(
            subset_bits, F.col("mask"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    for words in _chunk_words(text.lower(), shingle_words):
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _chunk_words(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield a text's words in bounded chunks that overlap so each shingle appears in exactly one chunk."""
    words, start, has_yielded = [], 0, False
    while start < len(text):
        space_match = _SPACE.search(text, start + _CHUNK_BYTES)
        end = space_match.end() if space_match else len(text)
        words += text[start:end].split()
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            has_yielded = True
        start = end
    if words and not has_yielded:
        yield words
