"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, 1979)."""

from collections.abc import Callable, Iterable

import numpy as np

KEY_BITS = 63
ROOT_BUCKET = 1
# Caps the directory at 2 MB so that it fits in every task's memory. At this depth, buckets grow instead of splitting.
MAX_DEPTH = 18


def local_depth(bucket: int) -> int:
    """Return the bit length of a bucket's key prefix. A bucket id is a leading 1 bit followed by that prefix."""
    return bucket.bit_length() - 1


def prefix_range(bucket: int, depth: int) -> slice:
    """Return the slice of ``depth``-bit key prefixes that map to a bucket."""
    extra_bits = depth - local_depth(bucket)
    start = (bucket << extra_bits) - (1 << depth)
    return slice(start, start + (1 << extra_bits))


class Directory:
    """Maps the leading ``depth`` bits of a key to its bucket. Its size scales with bucket count, not key count."""

    def __init__(self, buckets: Iterable[int]):
        buckets = list(buckets)
        self.depth = max(map(local_depth, buckets))
        self.slots = np.zeros(1 << self.depth, np.int64)
        for bucket in buckets:
            self.slots[prefix_range(bucket, self.depth)] = bucket

    def bucket_of(self, key: int) -> int:
        """Return the bucket whose key range contains ``key``."""
        return int(self.slots[key >> (KEY_BITS - self.depth)])

    def split(self, bucket: int) -> list[int]:
        """Split a bucket's key range in half, doubling the directory first if the bucket has only one slot."""
        if local_depth(bucket) == self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        children = [2 * bucket, 2 * bucket + 1]
        for child in children:
            self.slots[prefix_range(child, self.depth)] = child
        return children

    def split_while(
        self, buckets: Iterable[int], should_split: Callable[[int], bool]
    ) -> list[int]:
        """Repeatedly split ``buckets`` while ``should_split`` is true, and return the sorted leaf buckets."""
        pending, leaves = list(buckets), []
        while pending:
            bucket = pending.pop()
            if should_split(bucket):
                pending += self.split(bucket)
            else:
                leaves.append(bucket)
        return sorted(leaves)
