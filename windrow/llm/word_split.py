"""Pre-tokenization for byte-level BPE: split a batch of texts into the words that merges apply to."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from windrow.llm.batches import binary_array, offsets_and_bytes

# Words are the matches of this pattern. Vectorized operations find them much faster than a regex engine.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def split_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split valid UTF-8 texts into a flat word array. Also return each text's start offset in it and the end offset."""
    offsets, content = offsets_and_bytes(texts)
    data = np.append(content, np.zeros(3, np.uint8))
    categories = _classify_bytes(data)
    continues_text = np.ones(len(data), bool)
    continues_text[offsets] = False

    is_start = ~continues_text
    is_start[1:] |= categories[1:] != categories[:-1]
    _split_trailing_whitespace(is_start, data, categories == _SPACE, continues_text)
    _split_contractions(is_start, data, continues_text)

    word_offsets = np.flatnonzero(is_start[: len(content) + 1])
    return binary_array(word_offsets, content), word_offsets.searchsorted(offsets)


@cache
def _classify_code_points() -> np.ndarray:
    """Return each code point's category, using the tokenizer libraries' Unicode version rather than Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    categories = np.full(len(code_points), _OTHER, np.uint8)
    for category, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        splitter = Split(Regex(pattern), "removed", invert=True)
        for plane, plane_categories in zip(
            code_points.reshape(-1, 1 << 16),
            categories.reshape(-1, 1 << 16),
            strict=True,
        ):
            for _, (start, end) in splitter.pre_tokenize_str(
                plane.tobytes().decode("utf-32-le")
            ):
                plane_categories[start:end] = category
    return categories


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the category of the character that each UTF-8 byte belongs to."""
    category_lookup = _classify_code_points()
    categories = category_lookup[data]
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        char_offsets = lead_offsets[widths == width]
        code_points = data[char_offsets].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            code_points = code_points << 6 | data[char_offsets + i] & 0x3F
        for i in range(width):
            categories[char_offsets + i] = category_lookup[code_points]
    return categories


def _split_trailing_whitespace(
    is_start: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    continues_text: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word, attaching it to the word if it is an ASCII space."""
    last_offsets = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & continues_text[1:]
    )
    is_ascii_space = data[last_offsets] == ord(" ")
    prefix_offsets = last_offsets[is_ascii_space]
    standalone_offsets = last_offsets[~is_ascii_space]
    is_start[prefix_offsets], is_start[prefix_offsets + 1] = True, False
    while (is_continuation_byte := data[standalone_offsets] & 0xC0 == 0x80).any():
        standalone_offsets -= is_continuation_byte
    is_start[standalone_offsets] = True


def _split_contractions(
    is_start: np.ndarray, data: np.ndarray, continues_text: np.ndarray
) -> None:
    apostrophe_offsets = np.flatnonzero((data == ord("'")) & is_start)
    for suffix in _CONTRACTIONS:
        matches = apostrophe_offsets
        for i, letter in enumerate(suffix, start=1):
            matches = matches[
                (data[matches + i] == letter) & continues_text[matches + i]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
