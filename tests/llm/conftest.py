"""On-disk corpus and vocabulary fixtures shared across test modules."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, prose, write_corpus
from windrow.llm.jobs import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from windrow.llm.vocabulary import Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    revisit_threshold_texts = [
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        *[prose(3, 400)] * 3,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        EDGE_CASE_TEXTS + revisit_threshold_texts,
        [(0, None), (3, 0)],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(scope="session")
def rank_vocabulary() -> Vocabulary:
    return load_vocabulary(MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def json_vocabulary() -> Vocabulary:
    return load_vocabulary(PACKING_TOKENIZER)
