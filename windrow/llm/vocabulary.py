"""Byte-level BPE vocabularies, loaded from tiktoken and tokenizers files."""

import base64
import json
import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens indexed by id, and the merge rank of each token pair. Its size is independent of the corpus.

    ``merges`` holds (rank, left bytes, right bytes) tuples. With ``whole_words``, a word already in the vocabulary
    is encoded as that token without applying merges.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[int, bytes, bytes]],
        whole_words: bool,
    ):
        id_to_token = {token_id: token for token, token_id in ids.items()}
        # The id after the last token is an end-of-word sentinel that never merges.
        self.no_token = max(id_to_token) + 1
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(self.no_token)],
            pa.binary(),
        )
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.whole_words = whole_words

        encoded_merges = [
            (rank, ids[left], ids[right], ids[left + right])
            for rank, left, right in merges
        ]
        ranks, left_ids, right_ids, merged_ids = (
            np.array(encoded_merges, np.int32).reshape(-1, 4).T
        )
        self.merged_ids = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self.merged_ids[ranks] = merged_ids
        self.first_use = np.full(self.no_token, NO_MERGE, np.int32)
        np.minimum.at(
            self.first_use, np.concatenate([left_ids, right_ids]), np.tile(ranks, 2)
        )

        keys = self._pair_keys(left_ids, right_ids)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(NO_MERGE))
        self.byte_pair_ranks = self.ranks(
            self.byte_ids[:, None], self.byte_ids[None, :]
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if the pair does not merge."""
        keys = self._pair_keys(left_ids, right_ids)
        indices = self._keys.searchsorted(keys)
        indices[self._keys[indices] != keys] = -1
        return self._ranks[indices]

    def _pair_keys(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids * np.int64(self.no_token + 1) + right_ids


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file or a tokenizers ``.json`` file from ``directory`` (default ``$TOKENIZER_DIR``)."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as file:
        content = file.read()
    return (
        _parse_tokenizer_json(json.loads(content))
        if filename.endswith(".json")
        else _parse_tiktoken_ranks(content)
    )


def build_vocabulary_from_ranks(ranks: Mapping[bytes, int]) -> Vocabulary:
    """Build a vocabulary with ranks as token ids, and a merge for every pair that concatenates to a token."""
    merges = [
        (rank, token[:split_index], token[split_index:])
        for token, rank in ranks.items()
        for split_index in range(1, len(token))
        if token[:split_index] in ranks and token[split_index:] in ranks
    ]
    return Vocabulary(ranks, merges, whole_words=True)


def _parse_tiktoken_ranks(content: bytes) -> Vocabulary:
    entries = (line.split() for line in content.splitlines() if line)
    return build_vocabulary_from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def _parse_tokenizer_json(config: dict) -> Vocabulary:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or any(unsupported)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, dropout or word affixes is supported"
        )

    unicode_to_byte = _build_byte_level_mapping()

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    ids = {to_bytes(token): token_id for token, token_id in model["vocab"].items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (rank, to_bytes(left), to_bytes(right))
        for rank, (left, right) in enumerate(pairs)
    ]
    return Vocabulary(ids, merges, whole_words=model.get("ignore_merges", False))


def _build_byte_level_mapping() -> dict[int, int]:
    """Map the placeholder code points in tokenizer JSON files back to bytes.

    Visible bytes are stored as themselves. The others are assigned consecutive code points starting at U+0100.
    """
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=0x100))
