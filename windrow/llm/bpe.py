"""Byte-level BPE encoding and decoding, without a shuffle.

Each task processes its partition in blocks. It deduplicates a block's words, applies the BPE merges to the
distinct words, and reassembles each document from the words' token ids.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import Batches, group_into_blocks, map_batches, utf8_bytes
from windrow.llm.merge_replay import apply_merges
from windrow.llm.vocabulary import Vocabulary
from windrow.llm.word_split import split_words

BLOCK_BYTES = 8 << 20


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each (``doc_id``, ``text``) row into a (``doc_id``, ``ids``) row, ignoring other columns.

    Duplicate rows and null document ids are preserved, and empty input gives empty output.
    Null or empty text produces no tokens. Text is never truncated, and special token strings are encoded
    as ordinary text. ``block_bytes`` trades task memory for speed and does not affect the token ids.
    ``with_decoded`` also applies :func:`decode` in the same task, to avoid serializing the ids twice.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Batches) -> Batches:
        encoded = encode_batches(batches, broadcast_vocab.value, block_bytes)
        return (
            _decode_batches(encoded, broadcast_vocab.value.tokens)
            if with_decoded
            else encoded
        )

    texts = documents.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    return map_batches(
        texts,
        encode_partition,
        "doc_id long, ids array<int>" + (", decoded binary" if with_decoded else ""),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` to bytes, adding or replacing the ``decoded`` column.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    encoded = encoded.drop("decoded")
    schema = encoded.withColumn("decoded", F.lit(None).cast("binary")).schema
    return map_batches(
        encoded,
        lambda batches: _decode_batches(batches, broadcast_tokens.value),
        schema,
    )


def encode_batches(
    batches: Batches, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Tokenize batches within a task, replacing the UTF-8 ``text`` column with ``ids``."""
    for block in group_into_blocks(batches, block_bytes):
        yield from _encode_block(block, vocabulary)
        pa.default_memory_pool().release_unused()


def _encode_block(block: list[pa.RecordBatch], vocabulary: Vocabulary) -> Batches:
    dict_arrays, doc_offsets_by_batch = [], []
    for batch in block:
        words, doc_offsets = split_words(batch["text"])
        dict_arrays.append(words.dictionary_encode())
        doc_offsets_by_batch.append(doc_offsets)
    dict_arrays = pa.chunked_array(dict_arrays).unify_dictionaries().chunks
    # Arrow's memory pool would otherwise retain the hash table memory, making it unavailable to NumPy.
    pa.default_memory_pool().release_unused()

    token_ids_by_word = apply_merges(dict_arrays[0].dictionary, vocabulary)
    for batch, words, doc_offsets in zip(
        block, dict_arrays, doc_offsets_by_batch, strict=True
    ):
        tokenized_words = token_ids_by_word.take(words.indices)
        ids = pa.ListArray.from_arrays(
            tokenized_words.offsets.take(doc_offsets), tokenized_words.values
        )
        yield batch.drop_columns("text").append_column("ids", ids)


def _decode_batches(batches: Batches, tokens: pa.BinaryArray) -> Batches:
    return (
        batch.append_column("decoded", _decode_ids(batch["ids"], tokens))
        for batch in batches
    )


def _decode_ids(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.Array:
    flat_ids = ids.values
    in_vocabulary = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens))
    )
    token_bytes = tokens.take(pc.if_else(in_vocabulary, flat_ids, None))
    decoded = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, token_bytes), b"")
    return pc.if_else(ids.is_valid(), decoded, None)
