"""Tests that packing places each token exactly once within the token, segment and loss-token limits.

The prompts and answers are synthetic.
"""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tests.builders import make_df, sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.tokenizer_libraries import tokenizers_encoder
from windrow.llm.jobs import sequence_packing
from windrow.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_by_dot_product,
    pack_texts,
)
from windrow.sources.tables import read_table

EOS_ID = 1


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def assert_within_limits(pieces, limits: SequenceLimits) -> int:
    """Assert that each sequence is contiguous and within ``limits``, and return the sequence count."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            sum(piece.length for piece in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return len(sequences)


def test_job_packs_every_token_once_with_low_padding(spark, medium_dir):
    rows = sorted_rows(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    tokens_by_doc = {
        doc_id: [*tokenizers_encoder()(text), EOS_ID] for doc_id, text in rows
    }
    pieces = sequence_packing(spark, medium_dir).orderBy("doc_id", "start").collect()

    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.99 * 2048 * assert_within_limits(
        pieces, SequenceLimits()
    )


def test_instruction_examples_are_packed_unsplit_within_limits_regardless_of_partitioning(
    spark, json_vocabulary
):
    rows = [(n, prose(n, 10 * (n % 5)), prose(-n, 10 * (n % 3))) for n in range(90)]
    examples_df = make_df(spark, "doc_id long, question string, text string", rows)
    limits = SequenceLimits(256, 4, 64)
    pieces, repartitioned_pieces = (
        pack_texts(
            df, json_vocabulary, EOS_ID, limits, prompt="question", pool_pieces=200
        ).collect()
        for df in (examples_df, examples_df.repartition(5))
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    assert_within_limits(pieces, limits)
    encode = tokenizers_encoder()
    assert sorted((piece.doc_id, piece.ids, piece.loss_tokens) for piece in pieces) == [
        (
            doc_id,
            as_bytes([*encode(question), *encode(answer), EOS_ID]),
            len(encode(answer)) + 1,
        )
        for doc_id, question, answer in rows
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(spark, json_vocabulary):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    limits = SequenceLimits(tokens=1000, segments=3, loss_tokens=512)
    pieces_df = pack_texts(
        with_conflicting_columns(documents(spark, texts), "offset", "sequence_id"),
        json_vocabulary,
        EOS_ID,
        limits,
    )

    segments_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pieces_df, limits, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        padding = (
            0
            if sequence.n_tokens.bit_count() == 1
            else limits.tokens - sequence.n_tokens
        )
        assert ids[sequence.n_tokens :] == [7] * padding
        for segment in sequence.segments:
            segments_by_doc[segment.doc_id][segment.start] = ids[
                segment.offset : segment.offset + segment.length
            ]
    for doc_id, text in enumerate(texts):
        reassembled = [
            token
            for start in sorted(segments_by_doc[doc_id])
            for token in segments_by_doc[doc_id][start]
        ]
        assert reassembled == [*tokenizers_encoder()(text or ""), EOS_ID]


def test_packs_duplicate_rows_and_drops_null_doc_ids(spark, json_vocabulary):
    docs = make_df(spark, "doc_id long, text string", [(5, "a"), (5, "a"), (None, "b")])
    assert sorted_rows(
        pack_texts(docs, json_vocabulary, EOS_ID), "doc_id", "offset"
    ) == [(5, 0), (5, 2)]


def test_dot_product_packing_pairs_complementary_items():
    # Packing by length alone would put both long prompts in one bin, leaving each long answer to need its own.
    demands = np.array([[50, 1, 5], [50, 1, 5], [45, 1, 40], [45, 1, 40]])
    bin_by_item = {
        item: bin_id
        for item, bin_id, _ in pack_by_dot_product(demands, np.array([100, 8, 50]))
    }
    assert bin_by_item == {0: 0, 2: 0, 1: 1, 3: 1}
    with pytest.raises(ValueError, match="exceeds"):
        list(pack_by_dot_product(demands, np.array([100, 8, 39])))
