"""Tests that BPE encoding matches the reference tokenizers and that decoding restores the text."""

import hashlib
import json
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.llm.tokenizer_libraries import by_ranks, tiktoken_encoder, tokenizers_encoder
from windrow.llm import bpe
from windrow.llm.jobs import bpe_round_trip
from windrow.llm.vocabulary import load_vocabulary, build_vocabulary_from_ranks
from windrow.sources.tables import read_table

FRAGMENTS = [
    *" \n\t\r 　\x1f'",
    "  ",
    "s",
    "t",
    "re",
    "ll",
    "S",
    "the",
    "é",
    "7",
    "½",
    "-",
    "...",
    "漢",
    "🙂",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=2)), max_size=12
).map("".join)


def encode_texts(texts, vocabulary, block_bytes=bpe.BLOCK_BYTES) -> list[list[int]]:
    batches = pa.table(
        {"text": pa.array([text.encode() for text in texts], pa.binary())}
    ).to_batches(3)
    return [
        ids
        for batch in bpe.encode_batches(batches, vocabulary, block_bytes)
        for ids in batch["ids"].to_pylist()
    ]


@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
def test_encoding_matches_reference_tokenizers(rank_vocabulary, json_vocabulary, texts):
    assert encode_texts(texts, rank_vocabulary) == list(map(tiktoken_encoder(), texts))
    assert encode_texts(texts, json_vocabulary) == list(
        map(tokenizers_encoder(), texts)
    )


@pytest.mark.parametrize("seed", range(8))
def test_merges_creating_lower_rank_pairs_match_reference(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    byte_tokens = [bytes([value]) for value in range(256)]
    ranks = {
        token: rank for rank, token in enumerate(byte_tokens + rng.sample(tokens, 45))
    }
    words = ["".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(300)]
    assert encode_texts(words, build_vocabulary_from_ranks(ranks)) == list(
        map(by_ranks(ranks), words)
    )


def test_long_words_match_reference_at_minimum_block_size(rank_vocabulary):
    texts = ["a" * 5001, "-" * 3000, " " * 2000 + "x", "漢字" * 1500, "ing" * 2000, ""]
    assert encode_texts(texts, rank_vocabulary, block_bytes=1) == list(
        map(tiktoken_encoder(), texts)
    )


def test_edge_case_rows_round_trip(spark, rank_vocabulary):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    docs = with_conflicting_columns(documents(spark, texts), "decoded")
    result_df = bpe.decode(
        bpe.encode(docs.union(docs.filter("doc_id = 3")), rank_vocabulary),
        rank_vocabulary,
    )
    expected = [
        (doc_id, tiktoken_encoder()(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert sorted_rows(result_df) == sorted([*expected, expected[3]])


def test_invalid_token_ids_decode_to_null(spark, rank_vocabulary):
    ids_df = spark.createDataFrame(
        list(enumerate([None, [], [None], [-1], [10**6], [64]])),
        "n int, ids array<int>",
    )
    assert [row[2] for row in sorted_rows(bpe.decode(ids_df, rank_vocabulary))] == [
        None,
        b"",
        None,
        None,
        None,
        b"a",
    ]


def test_job_returns_token_id_and_text_digests(spark, small_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = tiktoken_encoder()(text)
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        return doc_id, len(ids), *digests

    rows = sorted_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    assert sorted_rows(bpe_round_trip(spark, small_dir)) == [
        build_expected_row(*row) for row in rows
    ]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "words.json").write_text(
        json.dumps({"model": {"end_of_word_suffix": "</w>"}})
    )
    with pytest.raises(ValueError, match="only byte-level BPE"):
        load_vocabulary("words.json", str(tmp_path))
