"""Minimizers: keys for byte windows, shared by identical windows and by most adjacent ones.

A window's *anchor* is its leftmost fixed-length substring with the minimum hash, and that hash is
its *fingerprint* (Roberts et al., 2004). Both depend only on the window's bytes.
"""

from typing import NamedTuple

import numpy as np

from gridloom.llm.ragged import GOLDEN_GAMMA, concat_ranges, run_offsets

# Periodic text has an anchor in every period. Up to this many are merged into one run.
MAX_JOINED_ANCHORS = 64
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Stretches(NamedTuple):
    """Runs of consecutive windows with the same fingerprint. Positions index the flattened bytes."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    fingerprints: np.ndarray
    first_anchors: np.ndarray
    n_anchors: np.ndarray

    def joined(self) -> "Stretches":
        """Merge adjacent runs with the same text and fingerprint, up to `MAX_JOINED_ANCHORS` each."""
        runs = run_offsets(self.text, self.fingerprints)
        rank = concat_ranges(np.zeros(len(runs) - 1, np.int64), np.diff(runs))
        group_starts = np.flatnonzero(rank % MAX_JOINED_ANCHORS == 0)
        counts = np.diff(group_starts, append=len(rank))
        merged = Stretches(*(column[group_starts] for column in self))
        return merged._replace(
            ends=self.ends[group_starts + counts - 1], n_anchors=counts
        )


class Minimizers:
    """Finds the anchor of length `anchor_bytes` in every window of length `window_bytes`."""

    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        self.window_bytes = window_bytes
        self.anchor_bytes = anchor_bytes
        self._powers = self._inverses = self._places = np.empty(0, np.uint64)

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the rolling hash of every substring of length `anchor_bytes`."""
        if len(data) > len(self._powers):
            size = 2 * len(data)
            inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
            self._powers = np.cumprod(np.full(size, GOLDEN_GAMMA)) * GOLDEN_GAMMA
            self._inverses = np.cumprod(np.full(size, inverse))
            self._places = np.arange(size, dtype=np.uint64)
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor_bytes :] - prefix_sums[: -self.anchor_bytes]
        hashes *= self._inverses[: len(hashes)]
        return hashes

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> Stretches:
        """Return one run of windows per anchor. Every text must be at least one window long."""
        hashes = self._hashes(data)
        minima = hashes & ~_POSITION_MASK | self._places[: len(hashes)]
        covered = 1
        n_candidates = self.window_bytes - self.anchor_bytes + 1
        while step := min(covered, n_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        window_ends = offsets[1:] - self.window_bytes + 1
        is_boundary = np.ones(len(minima) + 1, bool)
        is_boundary[1:-1] = minima[1:] != minima[:-1]
        is_boundary[offsets[:-1]] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        valid_runs = np.flatnonzero(boundaries[:-1] < window_ends[text_indices])
        starts = boundaries[valid_runs]
        ends = boundaries[valid_runs + 1]
        anchors = (minima[starts] & _POSITION_MASK).view(np.int64)
        fingerprints = hashes[anchors].view(np.int64)
        return Stretches(
            text_indices[valid_runs],
            starts,
            ends,
            fingerprints,
            anchors,
            np.ones_like(anchors),
        )
