"""Pack training examples into sequences under simultaneous limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011). Token ids are
stored in the binary ``ids`` column as little-endian uint32 values, the layout a trainer memory-maps.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import (
    Batches,
    Rows,
    binary_array,
    drop_null_ids,
    map_batches,
    map_rows,
    text_or_empty,
    utf8_bytes,
)
from windrow.llm.bpe import encode_batches
from windrow.llm.vocabulary import Vocabulary

POOL_PIECES = 4096
_ID_BYTES = 4


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence. Each segment needs attention metadata, and each loss token needs logits."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    content: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize, split and pack (``doc_id``, ``text``) rows. Returns one row per piece, as in :func:`pack_pieces`.

    ``prompt`` names a column whose tokens are prepended to the text and excluded from the loss. ``content`` is an
    expression over a piece's ``ids`` that replaces them in the shuffle and the output.

    A null or empty text encodes to just ``eos_id``, and long texts are split without dropping tokens. Rows are
    not deduplicated. Ties between pieces that fit equally well are broken by shortest length, then lowest
    ``doc_id``. Rows with a null ``doc_id`` are dropped, other columns are ignored, and empty input returns no rows.
    """
    documents = drop_null_ids(documents)
    pieces = split_examples(
        tokenize_examples(documents, vocabulary, eos_id, prompt), limits
    )
    if content is not None:
        pieces = pieces.select(*pieces.drop("ids").columns, content)

    # Each token is at least one byte, which gives an upper bound on the piece count without tokenizing twice.
    num_bytes = sum(
        F.octet_length(text_or_empty(col_name))
        for col_name in (prompt, "text")
        if col_name
    )
    (max_pieces,) = documents.agg(
        F.sum(F.floor(num_bytes / min(limits.tokens, limits.loss_tokens)) + 1)
    ).first()
    return pack_pieces(pieces, limits, pools=math.ceil((max_pieces or 1) / pool_pieces))


def tokenize_examples(
    documents: DataFrame, vocabulary: Vocabulary, eos_id: int, prompt: str | None = None
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` ending in ``eos_id``, and the ``prompt_tokens`` count."""
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    texts = F.array(utf8_bytes(prompt) if prompt else F.lit(b""), utf8_bytes())

    def tokenize(batches: Batches) -> Batches:
        flattened_batches = (
            pa.record_batch(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), 2),
                    "text": batch["texts"].flatten(),
                }
            )
            for batch in batches
        )
        for batch in encode_batches(flattened_batches, broadcast_vocabulary.value):
            offsets = batch["ids"].offsets.to_numpy()
            starts = offsets[::2]
            ids = np.insert(batch["ids"].values.to_numpy(), starts[1:], eos_id).astype(
                "<u4"
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][::2],
                    "ids": binary_array(
                        (starts + np.arange(len(starts))) * _ID_BYTES,
                        ids.view(np.uint8),
                    ),
                    "prompt_tokens": (offsets[1::2] - starts[:-1]).astype(np.int64),
                }
            )

    texts_df = drop_null_ids(documents).select("doc_id", texts.alias("texts"))
    return map_batches(
        texts_df, tokenize, "doc_id long, ids binary, prompt_tokens long"
    )


def split_examples(examples: DataFrame, limits: SequenceLimits) -> DataFrame:
    """Split examples that exceed the sequence limits into pieces that fit, leaving the others intact.

    Each piece has ``doc_id``, ``start`` (its token offset within the example), ``length``, ``loss_tokens``,
    ``doc_tokens`` and ``ids``.
    """
    doc_tokens = (F.octet_length("ids") / _ID_BYTES).cast("long")
    prompt_tokens = F.col("prompt_tokens")
    start = F.col("start")
    stride = F.when(
        doc_tokens - prompt_tokens <= limits.loss_tokens, limits.tokens
    ).otherwise(min(limits.tokens, limits.loss_tokens))
    length = F.least(stride, doc_tokens - start)
    return examples.withColumn(
        "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, stride))
    ).select(
        "doc_id",
        "start",
        length.alias("length"),
        F.greatest(F.lit(0), start + length - F.greatest(start, prompt_tokens)).alias(
            "loss_tokens"
        ),
        doc_tokens.alias("doc_tokens"),
        F.substr("ids", start * _ID_BYTES + 1, length * _ID_BYTES).alias("ids"),
    )


def pack_pieces(pieces: DataFrame, limits: SequenceLimits, pools: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    Pieces are hash-partitioned into ``pools``, which mixes sources and spreads out long documents. Each pool
    is packed by one task. The result is deterministic regardless of input order or partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), F.lit(None).cast("long"))
    ).schema

    length_idx, loss_idx = map(pieces.columns.index, ("length", "loss_tokens"))

    def pack_pools(rows: Rows) -> Rows:
        for pool_id, pool_rows in groupby(rows, itemgetter(-1)):
            pool_rows = sorted(piece[:-1] for piece in pool_rows)
            demands = np.array(
                [(piece[length_idx], 1, piece[loss_idx]) for piece in pool_rows]
            )
            for row_idx, bin_idx, offset in pack_by_dot_product(
                demands, np.array(astuple(limits))
            ):
                yield *pool_rows[row_idx], bin_idx * pools + pool_id, offset

    pooled_df = pieces.withColumn(
        "_pool", F.pmod(F.xxhash64("doc_id", "start"), F.lit(pools))
    )
    return map_rows(
        pooled_df.repartition("_pool").sortWithinPartitions("_pool"), pack_pools, schema
    )


def pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (row index, bin index, offset in the first dimension) for every row of ``demands``.

    Bins are filled one at a time. Among the items that still fit, select the one whose demand has the largest
    dot product with the remaining capacity. Both vectors are normalized by ``capacity``, and each dimension is
    weighted by its mean demand. Identical items are packed in row order.
    """
    if (demands > capacity).any():
        raise ValueError(
            "a piece exceeds the limits of a sequence; cut the examples first"
        )
    unique_demands, demand_idx_by_row = np.unique(demands, axis=0, return_inverse=True)
    pending_rows = [[] for _ in unique_demands]
    for row_idx in reversed(range(len(demands))):
        pending_rows[demand_idx_by_row[row_idx]].append(row_idx)
    weighted_demands = np.ascontiguousarray(
        (unique_demands * demands.mean(axis=0) / capacity.astype(float) ** 3).T
    )
    required = unique_demands.T.copy()

    bin_idx, remaining = 0, capacity.copy()
    for _ in range(len(demands)):
        fits = (required <= remaining[:, None]).all(axis=0)
        if not fits.any():
            bin_idx = bin_idx + 1
            remaining = capacity.copy()
            fits = required[0] <= capacity[0]
        best_idx = np.where(fits, remaining @ weighted_demands, -1).argmax()
        yield pending_rows[best_idx].pop(), bin_idx, capacity[0] - remaining[0]
        remaining -= unique_demands[best_idx]
        if not pending_rows[best_idx]:
            required[0, best_idx] = capacity[0] + 1


def assemble_sequences(
    packed_pieces: DataFrame, limits: SequenceLimits, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and ordered ``segments``.

    Each segment defines attention boundaries, and its last ``loss_tokens`` tokens contribute to the loss.
    A sequence whose length is a power of two is not padded.
    """
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start")
    sequences_df = packed_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(segment.alias("segment"), "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids, limits.tokens * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        F.col("pieces.segment").alias("segments"),
    )
