"""Detect and collapse periodic word repetitions, as found in spam and degenerate model output.

A run of period q and length n contains n - q consecutive words that equal the word q positions
later. It is therefore enough to probe every (n - q)th word, where n is the minimum run length. This
gives a harmonic grid with O(log n) candidates per word across all periods. Each candidate is
extended in both directions with longest common extension queries on a recompression grammar.
Words are compared exactly rather than by hash. Texts are processed map-side, without a shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm import ragged
from gridloom.llm.frames import add_columns
from gridloom.llm.recompression import BACKWARD, FORWARD, Grammar
from gridloom.llm.words import WordSpans, split_on_whitespace

CANDIDATES_AT_ONCE = 1 << 19
RESULT = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"
SPACE = ord(" ")


def _range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask covering the given ranges, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _split_characters(texts: pa.Array) -> WordSpans:
    """Split texts into one word per code point, including whitespace."""
    data, offsets = ragged.flatten_bytes(texts)
    is_boundary = np.append(data >> 6 != 0b10, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return WordSpans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


def _letters(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode all texts into one symbol sequence and return it with each text's start.

    Every text is delimited on both sides by unique sentinels, so no extension crosses into another.
    """
    word_bytes = words.data[_range_mask(len(words.data), words.starts, words.ends)]
    strings = ragged.binary_array(
        word_bytes, ragged.lengths_to_offsets(words.ends - words.starts)
    )
    sentinels = np.arange(len(words.offsets))
    word_ids = strings.dictionary_encode().indices.to_numpy() + len(sentinels)
    return (
        np.insert(word_ids, words.offsets, sentinels),
        (words.offsets + sentinels + 1)[:-1],
    )


def _candidate_periods(
    text_starts: np.ndarray, text_lengths: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate positions and periods.

    Every run contains at least one candidate position along with the word one period after it.
    """
    n_periods = text_lengths // min_repeats
    text_index = np.repeat(np.arange(len(text_lengths)), n_periods)
    period = ragged.concat_ranges(np.ones_like(text_lengths), n_periods)
    step = np.maximum(min_words, min_repeats * period) - period
    counts = (text_lengths[text_index] - period) // step
    batch_offsets = ragged.run_offsets(
        ragged.lengths_to_offsets(counts)[:-1] // CANDIDATES_AT_ONCE
    )
    for batch in (slice(*bounds) for bounds in pairwise(batch_offsets)):
        n = counts[batch]
        multiples = ragged.concat_ranges(np.ones_like(n), n) * np.repeat(step[batch], n)
        yield np.repeat(text_starts[text_index[batch]] - 1, n) + multiples, np.repeat(
            period[batch], n
        )


def _find_runs(
    words: WordSpans, min_words: int, min_repeats: int
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start, length and period, sorted by text, start and period."""
    symbols, text_starts = _letters(words)
    grammar = Grammar(symbols)
    run_batches = [np.empty((0, 3), np.int64)]
    for position, period in _candidate_periods(
        text_starts, np.diff(words.offsets), min_words, min_repeats
    ):
        matches = np.flatnonzero(symbols[position] == symbols[position + period])
        position = position[matches]
        period = period[matches]
        n_before = grammar.common_extension(
            position - 1, position + period - 1, BACKWARD
        )
        n_after = grammar.common_extension(position + 1, position + period + 1, FORWARD)
        length = n_before + 1 + n_after + period
        is_run = length >= np.maximum(min_words, min_repeats * period)
        runs = np.stack([position - n_before, length, period], axis=1)[is_run]
        run_batches.append(runs[ragged.run_offsets(*runs.T)[:-1]])
    # The same span also matches at multiples of its smallest period, so keep only the smallest.
    runs = np.unique(np.concatenate(run_batches), axis=0)
    runs = runs[ragged.run_offsets(runs[:, 0], runs[:, 1])[:-1]]
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    text_index = np.searchsorted(text_starts, start, side="right") - 1
    return text_index, start - text_starts[text_index], length, period


def _remove_words(
    words: WordSpans, is_dropped: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    """Remove flagged words and their leading whitespace. A text's first word must not be flagged."""
    dropped = np.flatnonzero(is_dropped)
    starts = words.ends[dropped - 1]
    ends = words.ends[dropped]
    bytes_removed = ragged.lengths_to_offsets(ends - starts)[
        np.searchsorted(dropped, words.offsets)
    ]
    remaining_bytes = words.data[~_range_mask(len(words.data), starts, ends)]
    return ragged.binary_array(remaining_bytes, text_offsets - bytes_removed)


def _join_remaining_words(words: WordSpans, is_dropped: np.ndarray) -> pa.Array:
    """Rebuild each text by joining its remaining words with single spaces."""
    needs_space = np.ones(len(is_dropped) + 1, bool)
    needs_space[words.offsets] = False
    remaining = np.flatnonzero(~is_dropped)
    starts = words.starts[remaining] - needs_space[remaining]
    ends = words.ends[remaining]
    data = words.data[_range_mask(len(words.data), starts, ends)]
    offsets = ragged.lengths_to_offsets(ends - starts)
    data[offsets[:-1][needs_space[remaining]]] = SPACE
    return ragged.binary_array(data, offsets[np.searchsorted(remaining, words.offsets)])


def collapse_periodic_runs(
    docs: DataFrame,
    min_words: int = 6,
    min_repeats: int = 4,
    keep_layout: bool = True,
    by_character: bool = False,
) -> DataFrame:
    """Add the periodic `runs` in `text`, and `collapsed`, the text with each run cut to one period.

    Words are split on ASCII whitespace, compared case-sensitively and indexed from 0. A run is a
    maximal span in which words `period` positions apart are equal, where `period` is the smallest
    such distance. Its `length` must be at least `min_words` words and `min_repeats` periods. Runs
    may overlap and nest; they are sorted by `start`, then by period.

    A word is dropped if it falls after the first period of any run. With `keep_layout`, its leading
    whitespace is removed too and the rest of the text is unchanged. Otherwise, the remaining words
    are joined with single spaces.

    With `by_character`, every code point is treated as a word and the layout is always preserved.
    This detects repetition within words and in scripts without spaces. Raise `min_words` to avoid
    collapsing numbers and indentation.

    Each row is processed independently and without truncation, so duplicate rows are preserved and
    ids are ignored. A null text is treated as empty and has no runs. Existing `runs` and `collapsed`
    columns are overwritten; all other columns are preserved. Empty input produces empty output.
    """
    validate_int("min_words", min_words, 2)
    validate_int("min_repeats", min_repeats, 2)

    def collapse_batch(texts: pa.Array) -> list[pa.Array]:
        words = (
            _split_characters(texts)
            if by_character
            else split_on_whitespace(texts, fold_case=False)
        )
        text_index, start, length, period = _find_runs(words, min_words, min_repeats)
        runs = pa.StructArray.from_arrays(
            [start, length, period], ["start", "length", "period"]
        )
        global_start = words.offsets[text_index] + start
        size = len(words.starts) + 1
        drop_starts, drop_ends = (
            np.bincount(global_start + n, minlength=size) for n in (period, length)
        )
        is_dropped = np.cumsum(drop_starts - drop_ends)[:-1] > 0
        if keep_layout or by_character:
            collapsed = _remove_words(words, is_dropped, ragged.flatten_bytes(texts)[1])
        else:
            collapsed = _join_remaining_words(words, is_dropped)
        runs_per_text = ragged.list_array(
            np.searchsorted(text_index, np.arange(len(texts) + 1)), runs
        )
        return [runs_per_text, collapsed.cast(pa.binary()).view(pa.string())]

    return add_columns(docs, F.col("text").cast("string"), RESULT, collapse_batch)
