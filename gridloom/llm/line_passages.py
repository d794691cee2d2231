"""Word-level pass of line dedup, for repeated passages that start or end mid-line.

Line hashes miss these passages because the rest of the line differs, so the same winnowing is
applied to words. Every run of `min_words` words is a window, and its fingerprint is its minimum
phrase (n-gram) hash. Only positions whose fingerprint occurs in another document are expanded to
full windows. Identical windows are grouped rather than compared pairwise, and occurrences in later
documents are deleted.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm import ragged
from gridloom.llm.frames import join_skewed, let, limit_arrow_batches, with_join_hint
from gridloom.llm.line_copies import likely_origins
from gridloom.llm.words import split_on_whitespace
from gridloom.sources.scratch import ScratchScope, Stored, store

PHRASES_PER_WINDOW = 3


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values in log(width) steps; sub-ranges may overlap."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return ragged.mix64(first) + second


class _WordWindows:
    """Sliding windows of `width` words over a batch of texts, indexed by their first word."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.words = split_on_whitespace(texts)
        self.width = width
        self.text_of = ragged.parent_indices(self.words.offsets)
        self._hashes = self.words.hashes()
        phrase_words = max(width // PHRASES_PER_WINDOW, 1)
        self._phrases = _sliding_reduce(self._hashes, phrase_words, _combine_hashes)
        self._n_phrases = width - phrase_words + 1

    def usable(self) -> np.ndarray:
        """Return the indices of the windows that do not cross a text boundary."""
        starts = np.arange(len(self._hashes) - self.width + 1)
        return starts[self.text_of[starts] == self.text_of[starts + self.width - 1]]

    def reduced(self, windows: np.ndarray, combine: Callable) -> np.ndarray:
        """Reduce the phrase hashes of each window to a single value with `combine`."""
        return _sliding_reduce(self._phrases, self._n_phrases, combine)[windows].view(
            np.int64
        )

    def places(self, windows: np.ndarray) -> np.ndarray:
        """Return the word offset of each window within its text."""
        return (windows - self.words.offsets[self.text_of[windows]]).astype(np.int32)


def _map_texts(texts: DataFrame, batch_fn: Callable, columns_ddl: str) -> DataFrame:
    """Apply `batch_fn` to size-limited batches; its output schema is `doc_id` plus `columns_ddl`."""
    limit_arrow_batches(texts.sparkSession)
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {columns_ddl}"
    return texts.mapInArrow(
        lambda batches: map(batch_fn, ragged.slice_batches(batches, "text")), schema
    )


def _compute_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per run of `count` windows, starting at `first`, that share a `fingerprint`."""

    def winnow(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = _WordWindows(batch["text"], width)
        valid_windows = windows.usable()
        minima = windows.reduced(valid_windows, np.minimum)
        runs = ragged.run_offsets(minima, valid_windows - np.arange(len(valid_windows)))
        run_starts = valid_windows[runs[:-1]]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(windows.text_of[run_starts]),
                "fingerprint": minima[runs[:-1]],
                "first": windows.places(run_starts),
                "count": np.diff(runs).astype(np.int32),
            }
        )

    return _map_texts(texts, winnow, "fingerprint BIGINT, first INT, count INT")


def find_matches(texts: DataFrame, width: int) -> Stored:
    """Find each document's `matches`: runs of windows whose fingerprint is in another document."""
    texts = texts.select("doc_id", "text")
    with ScratchScope(texts.sparkSession) as scope:
        positions = store(_compute_fingerprints(texts, width), "phrase-minima").rows
        bounds = F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest")
        shared = positions.groupBy("fingerprint").agg(*bounds).where("origin != latest")
        shared = store(shared.drop("latest"), "shared-phrases")
        by_doc = join_skewed(positions, shared, "fingerprint", "doc_id").groupBy(
            "doc_id"
        )
        matches = by_doc.agg(
            F.collect_list(F.struct("first", "count")).alias("matches"),
            likely_origins("passage_origins"),
        )
        return scope.keep(
            store(matches, "phrase-matches", total=F.sum(F.size("matches")))
        )


def _expand_matches(texts: DataFrame, matches: Stored, width: int) -> DataFrame:
    """Return one row per matched window.

    Each row has the `content` hash, word offset (`place`) and byte range (`start`, `end`).
    Identical windows within a text share a `twin`: the word offset of one representative.
    """

    def expand_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows = _WordWindows(batch["text"], width)
        data, starts, ends, offsets = windows.words
        first, count = map(np.asarray, batch["matches"].flatten().flatten())
        match_rows = ragged.parent_indices(
            ragged.lengths_to_offsets(batch["matches"].value_lengths().to_numpy())
        )
        matched = ragged.concat_ranges(offsets[match_rows] + first, count)
        text_indices = windows.text_of[matched]
        byte_offsets = ragged.flatten_bytes(batch["text"])[1]
        end = ends[matched + width - 1]
        end += (end < byte_offsets[text_indices + 1]) & (
            data.take(end, mode="clip") == ord(" ")
        )
        content_hashes = windows.reduced(matched, _combine_hashes)
        positions = windows.places(matched)
        group_ids = pd.factorize(content_hashes + text_indices)[0]
        representatives = np.empty_like(positions)
        representatives[group_ids] = positions
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_indices),
                "content": content_hashes,
                "place": positions,
                "twin": representatives[group_ids],
                "start": (starts[matched] - byte_offsets[text_indices]).astype(
                    np.int32
                ),
                "end": (end - byte_offsets[text_indices]).astype(np.int32),
            }
        )

    doc_matches = with_join_hint(matches, matches.measures["total"]).select(
        "doc_id", "matches"
    )
    columns_ddl = "content BIGINT, place INT, twin INT, start INT, end INT"
    return _map_texts(
        texts.select("doc_id", "text").join(doc_matches, "doc_id"),
        expand_batch,
        columns_ddl,
    )


def _merged(windows: DataFrame, width: int) -> DataFrame:
    """Merge each document's overlapping or adjacent windows into spans (`starts` and `ends`)."""
    window_spec = Window.partitionBy("doc_id").orderBy("place")

    def has_gap(offset: int) -> Column:
        distance = F.abs(F.lead("place", offset).over(window_spec) - F.col("place"))
        return F.coalesce(distance > width, F.lit(True))

    boundaries = windows.select(
        "doc_id",
        F.when(has_gap(-1), F.col("start")).alias("starts"),
        F.when(has_gap(1), F.col("end")).alias("ends"),
    )
    aggregates = (
        F.sort_array(F.collect_list(name)).alias(name) for name in ("starts", "ends")
    )
    return (
        boundaries.dropna("all", subset=["starts", "ends"])
        .groupBy("doc_id")
        .agg(*aggregates)
    )


def _filter_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that also occur in an earlier document.

    Each content hash is aggregated into one marker row that flags its first document as the one to
    keep it. This avoids joining on the content hash, however many documents share it.
    """
    origins = (
        windows.where("place = twin")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc_id"), F.min_by("twin", "doc_id").alias("twin"))
    )
    combined = windows.unionByName(origins, allowMissingColumns=True).drop("content")
    is_kept = F.bool_or(F.isnull("place")).over(Window.partitionBy("doc_id", "twin"))
    return (
        combined.repartition("doc_id")
        .withColumn("is_kept", is_kept)
        .where("NOT is_kept")
    )


def _slice_text(text: Column, starts: Column, ends: Column) -> Column:
    """Return the substrings of `text` between the given byte offsets."""

    def slice_bytes(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    return let(text.cast("binary"), slice_bytes).cast("ARRAY<STRING>")


def remove_repeated_passages(docs: DataFrame, matches: Stored, width: int) -> DataFrame:
    """Move passages that occur in an earlier document from `text` to `passages` (null if none).

    `docs` must contain each document in `matches` exactly once. See `line_dedup` for the
    definition of a passage.
    """
    with ScratchScope(docs.sparkSession) as scope:
        windows = store(_expand_matches(docs, matches, width), "word-windows").rows
        spans = _merged(_filter_repeated_windows(windows), width)
        spans = spans.join(with_join_hint(matches).drop("matches"), "doc_id")
        spans = scope.keep(
            store(spans, "repeated-passages", total=F.sum(F.size("starts")))
        )
    text, starts, ends = map(F.col, ("text", "starts", "ends"))
    remaining = _slice_text(
        text, F.array_prepend(ends, 0), F.array_append(starts, F.octet_length(text))
    )
    deduped = docs.join(
        with_join_hint(spans, spans.measures["total"]), "doc_id", "left"
    ).withColumns(
        {
            "text": F.when(starts.isNull(), text).otherwise(
                F.array_join(remaining, "")
            ),
            "passages": F.when(starts.isNotNull(), _slice_text(text, starts, ends)),
        }
    )
    return deduped.drop("starts", "ends")
