"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.ragged import (
    GOLDEN_GAMMA,
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word k is `data[starts[k]:ends[k]]`; text t contains words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        lengths = self.ends - self.starts
        words = binary_array(
            self.data[concat_ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )
        return words.cast(pa.string())


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_chunks = (lengths[long_spans] - 1) >> 3
    chunk_indices = concat_ranges(np.ones(len(long_spans), np.int64), n_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_chunks) + 8 * chunk_indices
    chunks = (
        uint64_view[chunk_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_chunks) - chunk_starts, 8)
        ]
    )
    chunk_hashes = mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_chunks)[:-1]
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def _find_word_spans(
    data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    padded = np.concatenate([[False], in_word, [False]])
    prev_in_word = padded[:-1]
    next_in_word = padded[1:]
    starts = np.flatnonzero(next_in_word & (~prev_in_word | is_text_boundary))
    ends = np.flatnonzero(prev_in_word & (~next_in_word | is_text_boundary))
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def split_on_whitespace(texts: pa.Array, fold_case: bool = True) -> WordSpans:
    """Split texts on ASCII whitespace (space and codes 9 to 13); `fold_case` lowercases A-Z."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts) if fold_case else texts)
    return _find_word_spans(data, offsets, (data != 32) & ((data < 9) | (data > 13)))


def split_on_punctuation(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split the UTF-8 bytes of lowercase texts into runs of letters and digits.

    Non-ASCII characters count as letters, except Latin-1 symbols and the General Punctuation block.
    """
    in_word = (
        (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
    )
    symbols = np.flatnonzero(data[:-1] == 0xC2)
    punct = np.flatnonzero(data[:-2] == 0xE2)
    punct = punct[data[punct + 1] <= 0x81]
    in_word[np.concatenate([symbols, symbols + 1, punct, punct + 1, punct + 2])] = False
    return _find_word_spans(data, offsets, in_word)
