"""Merge sort of suffixes using polynomial hash comparisons, verified against the raw bytes."""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridloom.llm.ragged import parent_indices

# A prime small enough that products of two residues, and their differences, fit in 64 bits.
MODULUS = (1 << 31) - 1
VERIFIED_BYTES = 1 << 22


class HashedText:
    """Prefix hashes for comparing the first `depth` bytes of suffixes in O(log depth) steps."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        self.data, self.depth = data, depth
        self.powers = np.ones(1, np.int64)
        while len(self.powers) < len(data):
            next_powers = self.powers[: len(data) - len(self.powers)]
            next_powers = next_powers * pow(base, len(self.powers), MODULUS) % MODULUS
            self.powers = np.concatenate([self.powers, next_powers])
        self.prefixes = np.zeros(len(data) + 1, np.int64)
        self.prefixes[1:] = np.cumsum(data * self.powers % MODULUS) % MODULUS

    def _agree(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Return whether the `length`-byte substrings at `a` and `b` have equal hashes."""
        end_hashes = self.prefixes[length:]
        difference = (end_hashes[a] - self.prefixes[a]) * self.powers[b]
        difference -= (end_hashes[b] - self.prefixes[b]) * self.powers[a]
        return difference // MODULUS * MODULUS == difference

    def common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of suffixes `a` and `b`, capped at `depth`."""
        lengths = np.full(len(a), self.depth)
        mismatch_idx = np.flatnonzero(~self._agree(a, b, self.depth))
        a, b = a[mismatch_idx], b[mismatch_idx]
        matched = np.zeros(len(a), np.int64)
        remaining = self.depth
        while half := remaining // 2:
            matched += half * self._agree(a + matched, b + matched, half)
            remaining -= half
        lengths[mismatch_idx] = matched
        return lengths

    def in_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether suffix `a` is lexicographically less than or equal to suffix `b`."""
        compare_offset = np.minimum(self.common_length(a, b), self.depth - 1)
        return self.data[a + compare_offset] <= self.data[b + compare_offset]


def _merge_sort(
    text: HashedText, suffixes: np.ndarray, bucket_offsets: np.ndarray
) -> np.ndarray:
    """Sort each bucket with a bottom-up merge sort, vectorized across all buckets.

    Each suffix in a right run is positioned by binary search in the left run. The left run then
    fills the remaining positions.
    """
    suffixes = suffixes.copy()
    bucket_ids = parent_indices(bucket_offsets)
    sizes = np.diff(bucket_offsets)
    indices, width = np.arange(len(suffixes)), 1
    while len(indices := indices[sizes[bucket_ids[indices]] > width]):
        runs = suffixes[indices]
        bucket_pos = indices - bucket_offsets[bucket_ids[indices]]
        right = np.flatnonzero(bucket_pos & width)
        run_pos = bucket_pos[right] % width
        low = right - run_pos - width
        high = right - run_pos
        # Runs that are already in order, such as runs of equal suffixes, need only one comparison.
        run_starts = right[run_pos == 0]
        is_sorted = text.in_order(runs[run_starts - 1], runs[run_starts])[
            np.cumsum(run_pos == 0) - 1
        ]
        low[is_sorted] = high[is_sorted]
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_after_mid = text.in_order(runs[mid], runs[right[active]])
            low[active[is_after_mid]] = mid[is_after_mid] + 1
            high[active[~is_after_mid]] = mid[~is_after_mid]
        # The running maximum keeps the result a permutation even after a hash collision.
        merged_pos = np.maximum.accumulate(low) + run_pos
        suffixes[indices[merged_pos]] = runs[right]
        suffixes[np.delete(indices, merged_pos)] = np.delete(runs, right)
        width *= 2
    return suffixes


def _is_verified(
    text: HashedText, a: np.ndarray, b: np.ndarray, lengths: np.ndarray
) -> bool:
    """Check against the raw bytes that each suffix `a` <= `b` and that `lengths` are their LCPs."""
    windows = sliding_window_view(text.data, text.depth)
    chunk_size = VERIFIED_BYTES // text.depth + 1
    for start in range(0, len(a), chunk_size):
        chunk = slice(start, start + chunk_size)
        mismatches = windows[a[chunk]] != windows[b[chunk]]
        actual_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), text.depth
        )
        if not np.array_equal(actual_lengths, lengths[chunk]):
            return False
    compare_offset = np.minimum(lengths, text.depth - 1)
    return bool((text.data[a + compare_offset] <= text.data[b + compare_offset]).all())


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, bucket_offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of each bucket.

    Bucket `k` is `suffixes[bucket_offsets[k]:bucket_offsets[k + 1]]`. Suffixes are ordered by their
    first `depth` bytes and must be at least that long. The LCP array holds how many of those bytes
    a suffix shares with its predecessor, or 0 for the first suffix in a bucket. Both arrays are
    exact: if verification detects a hash collision, the sort is retried with a different base.
    """
    non_first_idx = np.delete(np.arange(len(suffixes)), bucket_offsets[:-1])
    lcp = np.zeros(len(suffixes), np.int64)
    for attempt in count():
        text = HashedText(
            data, depth, int(np.random.default_rng(attempt).integers(2, MODULUS))
        )
        suffix_array = _merge_sort(text, suffixes, bucket_offsets)
        adjacent_pairs = suffix_array[non_first_idx - 1], suffix_array[non_first_idx]
        lcp[non_first_idx] = text.common_length(*adjacent_pairs)
        if _is_verified(text, *adjacent_pairs, lcp[non_first_idx]):
            return suffix_array, lcp
