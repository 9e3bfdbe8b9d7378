"""Vectorized BPE merging over all the words in a corpus block.

Instead of encoding one word at a time, merges are applied across all words in rank order. An inverted index maps
each token pair to its positions, and a merge updates only the two adjacent pairs.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from windrow.llm.batches import offsets_and_bytes
from windrow.llm.vocabulary import NO_MERGE, Vocabulary


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode non-empty ``words`` as token ids, merging the lowest-ranked pair first and the leftmost on ties."""
    table = _WordTable(words, vocabulary)
    while table.index:
        table.merge(*table.index.pop_lowest())
    return table.ids()


class _PairIndex:
    """Inverted index from a token pair's merge rank to its start positions. Entries may be stale."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        is_mergeable = ranks != NO_MERGE
        entries = ranks[is_mergeable].astype(np.int64) << 32 | positions[is_mergeable]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        group_starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[group_starts].tolist(), group_starts, [*group_starts[1:], None]
        ):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


class _WordTable:
    """Words as doubly linked lists of tokens. Each token is stored at the position of its first byte."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._offsets, data = offsets_and_bytes(words)
        first_positions = self._offsets[:-1]
        last_positions = self._offsets[1:] - 1
        # An extra sentinel position holds no token and terminates every word's list at both ends.
        sentinel = len(data)
        positions = np.arange(sentinel + 1, dtype=np.int32)
        self._tokens = np.append(
            vocabulary.byte_ids[data], np.int32(vocabulary.no_token)
        )
        self._before = positions - 1
        self._after = positions + 1
        self._before[first_positions] = self._after[last_positions] = self._after[
            sentinel
        ] = sentinel
        self._ranks = np.full(sentinel + 1, NO_MERGE, np.int32)
        self._ranks[:-2] = vocabulary.byte_pair_ranks[data[:-1], data[1:]]
        self._ranks[last_positions] = NO_MERGE
        if vocabulary.whole_words:
            self._settle_whole_words(words)
        self.index = _PairIndex()
        self.index.add(self._ranks, positions)

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Apply one merge at ``positions``, skipping stale entries, and index the resulting pairs."""
        positions = positions[self._ranks[positions] == rank]
        if not len(positions):
            return
        positions.sort()
        merged_id = self._vocabulary.merged_ids[rank]
        left_pos = self._without_overlaps(positions)
        if self._vocabulary.first_use[merged_id] < rank:
            left_pos = self._until_overtaken(rank, left_pos, positions)

        right_pos = self._after[left_pos]
        self._tokens[left_pos], self._tokens[right_pos] = (
            merged_id,
            self._vocabulary.no_token,
        )
        self._ranks[right_pos] = NO_MERGE
        self._after[left_pos] = next_pos = self._after[right_pos]
        self._before[next_pos] = left_pos

        prev_pos = self._before[left_pos]
        affected = np.concatenate(
            [prev_pos[:1], prev_pos[1:][prev_pos[1:] != left_pos[:-1]], left_pos]
        )
        self._ranks[affected] = ranks = self._vocabulary.ranks(
            self._tokens[affected], self._tokens[self._after[affected]]
        )
        self.index.add(ranks, affected)

    def ids(self) -> pa.ListArray:
        """Return the current token ids of each word."""
        token_pos = np.flatnonzero(self._tokens != self._vocabulary.no_token)
        return pa.ListArray.from_arrays(
            token_pos.searchsorted(self._offsets).astype(np.int32),
            self._tokens[token_pos],
        )

    def _settle_whole_words(self, words: pa.Array) -> None:
        ids = (
            pc.index_in(words, value_set=self._vocabulary.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        whole_word_mask = np.append(np.repeat(ids >= 0, np.diff(self._offsets)), False)
        self._tokens[whole_word_mask], self._ranks[whole_word_mask] = (
            self._vocabulary.no_token,
            NO_MERGE,
        )
        self._tokens[self._offsets[:-1][ids >= 0]] = ids[ids >= 0]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs such as ``aaaaa``, keeping every other pair from the left."""
        overlaps_next = self._after[positions[:-1]] == positions[1:]
        if not overlaps_next.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps_next), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _until_overtaken(
        self, rank: int, left_pos: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the positions to merge now, requeuing the rest of a word once a merge creates a lower-ranked pair."""
        merged_id = self._vocabulary.merged_ids[rank]
        right_pos = self._after[left_pos]
        prev_pos = self._before[left_pos]
        prev_ids = self._tokens[prev_pos]
        prev_ids[1:][prev_pos[1:] == right_pos[:-1]] = merged_id
        next_ids = self._tokens[self._after[right_pos]]
        new_ranks = np.minimum(
            self._vocabulary.ranks(prev_ids, merged_id),
            self._vocabulary.ranks(merged_id, next_ids),
        )
        cutoffs = left_pos[new_ranks < rank]
        if not len(cutoffs):
            return left_pos

        word_ends = self._offsets[self._offsets.searchsorted(cutoffs, "right")]
        prev_cutoff_idx = cutoffs.searchsorted(positions) - 1
        deferred_pos = positions[
            (prev_cutoff_idx >= 0) & (positions < word_ends[prev_cutoff_idx])
        ]
        self.index.add(self._ranks[deferred_pos], deferred_pos)
        return np.setdiff1d(left_pos, deferred_pos, assume_unique=True)
