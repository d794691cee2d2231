"""Vectorized BPE merges over many words stored in one flat symbol array."""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from gridloom.llm import ragged
from gridloom.llm.piece_model import NORMAL, PieceModel

NO_MERGE = np.iinfo(np.int32).max
# The vectorized path merges one pair per word per iteration, so it is quadratic in word length.
MAX_FLAT_WORD_LENGTH = 512


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


class MergeTable:
    """BPE merge rules, mapping each pair of adjacent symbols to its rank and merged symbol.

    A symbol is a piece id, or `n_pieces` plus the code point for an out-of-vocabulary character.
    """

    def __init__(self, model: PieceModel) -> None:
        self.n_pieces = len(model.pieces)
        piece_ids = {
            text: i for i, text in enumerate(model.pieces) if model.kinds[i] == NORMAL
        }
        symbols = {
            char: self.n_pieces + ord(char) for text in piece_ids for char in text
        } | piece_ids
        self._letters = {
            ord(text): symbol for text, symbol in piece_ids.items() if len(text) == 1
        }
        merges = [
            (symbols[text[:split]], symbols[text[split:]], merged)
            for text, merged in piece_ids.items()
            for split in range(1, len(text))
            if text[:split] in symbols and text[split:] in symbols
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        piece_ranks = np.unique(np.negative(model.scores), return_inverse=True)[1]
        self._pairs = pd.Index(_pair_keys(left, right))
        # A failed lookup returns index -1, which selects the sentinel appended to each array.
        self._merged = np.append(merged, -1).astype(np.int32)
        self._ranks = np.append(piece_ranks[merged], NO_MERGE).astype(np.int64)
        char_bigrams = {
            (symbols[a], symbols[b])
            for text in piece_ids
            for a, b in zip(text, text[1:])
        }
        self._inner_pairs = pd.Index(
            _pair_keys(*np.array(list(char_bigrams), np.int32).reshape(-1, 2).T)
        )

    def symbols_of(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its symbol."""
        indices, unique_code_points = pd.factorize(code_points)
        symbols = [
            self._letters.get(code, self.n_pieces + code)
            for code in unique_code_points.tolist()
        ]
        return np.array(symbols, np.int32)[indices]

    def merge(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Apply merges within the words beginning at `starts`, lowest rank first, then leftmost.

        Returns each final symbol at the position of its first character, and -1 everywhere else.
        """
        # Also split between characters that are not adjacent in any piece: no merge can span them.
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = (
            self._inner_pairs.get_indexer(_pair_keys(symbols[:-1], symbols[1:])) < 0
        )
        is_start[starts] = True
        offsets = np.flatnonzero(is_start)
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = lengths > MAX_FLAT_WORD_LENGTH
        result = self._merge_flat(symbols, starts[~is_long], lengths[~is_long])
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            result[start:end] = self._merge_long(symbols[start:end].tolist())
        return result

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left, right))

    def _merge_flat(
        self, char_symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Repeatedly merge every word's best pair, dropping consumed symbols and finished words."""
        result = np.full(len(char_symbols), -1, np.int32)
        positions = ragged.concat_ranges(starts, lengths)
        symbols = char_symbols[positions]
        offsets = ragged.lengths_to_offsets(lengths)
        pairs = self._find(symbols, np.roll(symbols, -1))
        while len(symbols):
            pairs[offsets[1:] - 1] = -1
            sort_keys = (self._ranks[pairs] << 32) | np.arange(len(symbols))
            best = np.minimum.reduceat(sort_keys, offsets[:-1])
            has_merge = (best >> 32) != NO_MERGE
            merge_pos = best[has_merge] & 0xFFFFFFFF
            symbols[merge_pos] = self._merged[pairs[merge_pos]]

            is_active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]
            is_active[merge_pos + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            pairs = pairs[active]
            pos_in_word = merge_pos - offsets[:-1][has_merge]
            lengths = lengths[has_merge] - 1
            offsets = ragged.lengths_to_offsets(lengths)

            merge_pos = offsets[:-1] + pos_in_word
            changed = np.concatenate([merge_pos - 1, merge_pos])
            pairs[changed] = self._find(
                symbols[changed], symbols.take(changed + 1, mode="clip")
            )
        return result

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Apply the same merges to a single long word, using a heap of candidate pairs."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_candidate(pos: int) -> tuple[int, int, int] | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            rule = self._by_pair.get((symbols[pos] << 32) | symbols[next_pos[pos]])
            return rule and (rule[0], pos, rule[1])

        heap = sorted(filter(None, map(get_candidate, range(end))))
        while heap:
            _, pos, merged = entry = heapq.heappop(heap)
            if get_candidate(pos) == entry:
                symbols[pos], symbols[next_pos[pos]] = merged, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for candidate in filter(
                    None, (get_candidate(prev_pos[pos]), get_candidate(pos))
                ):
                    heapq.heappush(heap, candidate)
        return symbols
