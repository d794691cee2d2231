"""Run-length grammar by recompression (Jeż, 2015) with longest common extension queries (I, 2017).

Block compression replaces each maximal run of one symbol with a new symbol. Pair compression
partitions the alphabet into left and right sets and replaces each adjacent left-right pair with a
new symbol. The two steps alternate until one symbol remains. Equal substrings have the same parse
except for a few boundary symbols per level, so comparing them takes a logarithmic number of steps.
"""

import numpy as np
import pyarrow as pa

from gridloom.llm.ragged import mix64, concat_ranges, run_offsets

FORWARD, BACKWARD = 0, 1


class Grammar:
    """Run-length grammar for a sequence of `letters` (terminal ids numbered from 0).

    The first and last letters must each occur only once.

    A symbol expands to `length` letters. It starts with `count` copies of `child[FORWARD]` and ends
    with `count` copies of `child[BACKWARD]`. `top[FORWARD]` holds the largest symbol in the parse
    that starts at each position, and `repeats[FORWARD]` the number of copies left in its block from
    that position. `top[BACKWARD]` and `repeats[BACKWARD]` do the same for symbols that end there.
    """

    def __init__(self, letters: np.ndarray) -> None:
        self.n_letters = self.n_symbols = int(letters.max()) + 1
        max_symbols = self.n_letters + len(letters)
        self.length, self.count = np.ones((2, max_symbols), np.int32)
        self.child = np.zeros((2, max_symbols), np.int32)
        self.top = np.array([letters, letters], np.int32)
        self.repeats = np.ones((2, len(letters)), np.int32)
        self._symbols = letters.astype(np.int64)
        self._starts = np.arange(len(letters))
        self.height = 0
        while len(self._symbols) > 1:
            self._compress_blocks()
            self._compress_pairs()
            self.height += 2

    def _compress_blocks(self) -> None:
        tail_idx = np.flatnonzero(self._symbols[1:] == self._symbols[:-1]) + 1
        if not len(tail_idx):
            return
        block_offsets = run_offsets(tail_idx - np.arange(len(tail_idx)))
        head_idx = tail_idx[block_offsets[:-1]] - 1
        tail_lengths = np.diff(block_offsets)
        n_before = concat_ranges(np.ones_like(head_idx), tail_lengths)
        boundaries = self._starts[tail_idx]
        self.repeats[FORWARD, boundaries] = (
            np.repeat(tail_lengths + 1, tail_lengths) - n_before
        )
        self.repeats[BACKWARD, boundaries - 1] = n_before
        run_symbols = self._symbols[head_idx]
        new_ids = self._new_symbols(run_symbols, tail_lengths)
        self.child[:, new_ids], self.count[new_ids] = run_symbols, tail_lengths + 1
        self._replace(
            head_idx, tail_idx, new_ids, self.length[run_symbols] * (tail_lengths + 1)
        )

    def _compress_pairs(self) -> None:
        is_left = mix64(self._symbols + (self.height << 32)).view(np.int64) < 0
        head_idx = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        left = self._symbols[head_idx]
        right = self._symbols[head_idx + 1]
        new_ids = self._new_symbols(left, right)
        self.child[FORWARD][new_ids], self.child[BACKWARD][new_ids] = left, right
        self._replace(
            head_idx, head_idx + 1, new_ids, self.length[left] + self.length[right]
        )

    def _new_symbols(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Allocate a new symbol id for each distinct `(a, b)` pair and return every pair's id."""
        encoded = pa.array(a << 32 | b).dictionary_encode()
        new_ids = encoded.indices.to_numpy().astype(np.int64) + self.n_symbols
        self.n_symbols += len(encoded.dictionary)
        return new_ids

    def _replace(
        self,
        head_idx: np.ndarray,
        tail_idx: np.ndarray,
        new_ids: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        starts = self._starts[head_idx]
        self.length[new_ids] = lengths
        self._symbols[head_idx] = self.top[FORWARD][starts] = new_ids
        self.top[BACKWARD][starts + lengths - 1] = new_ids
        keep_mask = np.ones(len(self._symbols), bool)
        keep_mask[tail_idx] = False
        keep_idx = np.flatnonzero(keep_mask)
        self._symbols, self._starts = self._symbols[keep_idx], self._starts[keep_idx]

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the longest common extension length in `direction` from positions `a` and `b`.

        The two positions must differ. Matching symbols are skipped without expansion, a whole run
        at a time. On a mismatch, the newer symbol is expanded.
        """
        top = self.top[direction]
        repeats = self.repeats[direction]
        child = self.child[direction]
        sign = 1 if direction == FORWARD else -1
        match_lengths = np.zeros(len(a), np.int64)
        active_queries = np.arange(len(a))
        positions = np.array([a, b])
        symbols = top[positions]
        counts = repeats[positions]
        while len(active_queries):
            is_equal = symbols[0] == symbols[1]
            newer_symbols = symbols.max(axis=0)
            equal_idx = np.flatnonzero(is_equal)
            expand_idx = np.flatnonzero(~is_equal & (newer_symbols >= self.n_letters))
            side = symbols[:, expand_idx].argmax(axis=0)
            rule = newer_symbols[expand_idx]
            symbols[side, expand_idx], counts[side, expand_idx] = (
                child[rule],
                self.count[rule],
            )
            advanced_queries = active_queries[equal_idx]
            match_lengths[advanced_queries] += (
                counts[:, equal_idx].min(axis=0) * self.length[newer_symbols[equal_idx]]
            )
            next_positions = (
                positions[:, advanced_queries] + sign * match_lengths[advanced_queries]
            )
            active_queries = np.concatenate(
                [active_queries[expand_idx], advanced_queries]
            )
            symbols = np.concatenate(
                [symbols[:, expand_idx], top[next_positions]], axis=1
            )
            counts = np.concatenate(
                [counts[:, expand_idx], repeats[next_positions]], axis=1
            )
        return match_lengths
