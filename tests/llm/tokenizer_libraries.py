"""Reference tokenizers whose token IDs the BPE merge replay must reproduce."""

import base64
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from windrow.llm.jobs import MULTILINGUAL_RANKS, PACKING_TOKENIZER
from windrow.llm.word_split import SPLIT_PATTERN

Encoder = Callable[[str], list[int]]


def by_ranks(ranks: dict[bytes, int]) -> Encoder:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@cache
def tiktoken_encoder() -> Encoder:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS).read_bytes().splitlines()
    )
    return by_ranks(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@cache
def tokenizers_encoder() -> Encoder:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
