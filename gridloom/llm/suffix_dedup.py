"""Exact substring deduplication of a corpus using a partitioned suffix array.

A suffix is *repeated* if another suffix has the same *window*, its first `min_bytes` bytes. Such
suffixes are adjacent in a suffix array (Lee et al., 2022). The full array is never materialized:

1. Equal windows have equal minimizers. Suffixes whose minimizer occurs only once are unique, so
   their bytes are never shuffled.
2. The remaining suffixes are bucketed by minimizer. Consecutive suffixes usually share a bucket and
   are shuffled together as one *passage*. Identical passages are deduplicated and carry a count.
3. Each bucket is sorted by `suffix_sort`. Oversized buckets are repartitioned by longer minimizers,
   and finally by whole windows.

Each step emits the unique suffixes and the remainder is repeated, which avoids joining back to the
occurrences of a frequent string. Sets of suffixes are stored as (`doc_id`, `start`, `end`) ranges.
With `keep_first`, the earliest suffix with each window is also treated as unique.
"""

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm import frames, ragged
from gridloom.llm.minimizers import Minimizers
from gridloom.llm.suffix_sort import sort_suffixes
from gridloom.sources.scratch import ScratchScope, Stored, store

# Long texts are processed in overlapping chunks of this many suffixes.
PIECE_SUFFIXES = 1 << 16
HASHED_BYTES, SORTED_BYTES = 1 << 17, 1 << 19
MAX_BUCKET_BYTES = 1 << 18
RANGE = "doc_id BIGINT, start BIGINT, end BIGINT"
PASSAGE = (
    "fingerprint BIGINT, doc_id BIGINT, start BIGINT, n_copies BIGINT, bytes BINARY"
)
SPANS = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def _split_into_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split the suffixes of `bytes` from `start` to `end` into passages of bounded size."""
    length_expr = f"least(end - piece, {PIECE_SUFFIXES}) + {min_bytes - 1}"
    chunks = texts.selectExpr(
        "*", f"explode(sequence(start, end - 1, {PIECE_SUFFIXES})) AS piece"
    )
    return chunks.selectExpr(
        "doc_id",
        "piece AS start",
        "1L AS n_copies",
        f"substr(bytes, piece + 1, {length_expr}) AS bytes",
    )


def _count_copies(
    rows: DataFrame, *keys: str, places: tuple[str, ...] = ("start",)
) -> DataFrame:
    """Sum `n_copies` per key. `doc_id` and the `places` columns are valid only if the sum is 1."""
    position_aggs = (F.min(name).alias(name) for name in ("doc_id", *places))
    return rows.groupBy(*keys).agg(F.sum("n_copies").alias("n_copies"), *position_aggs)


def _deduplicate_passages(
    passages: DataFrame, keep_first: bool, *keys: str
) -> DataFrame:
    """Aggregate passages as in `_count_copies`; with `keep_first`, keep the earliest position."""
    if not keep_first:
        return _count_copies(passages, *keys)
    first_position = F.min(F.struct("doc_id", "start")).alias("first")
    copy_counts = passages.groupBy(*keys).agg(
        F.sum("n_copies").alias("n_copies"), first_position
    )
    return copy_counts.select(*keys, "n_copies", "first.*")


def _filter_unique_minimizers(passages: DataFrame, minimizers: Minimizers) -> DataFrame:
    """Return the ranges of suffixes whose anchor fingerprint occurs exactly once."""

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_batches(batches, "bytes", HASHED_BYTES):
            data, offsets = ragged.flatten_bytes(batch["bytes"])
            segments = minimizers.stretches(data, offsets).joined()
            suffixes = _to_document_ranges(
                batch, offsets, segments.text, segments.starts, segments.ends
            )
            counts = {
                "fingerprint": segments.fingerprints,
                "n_copies": segments.n_anchors,
            }
            yield pa.record_batch(suffixes | counts)

    fingerprints = passages.mapInArrow(
        compute_fingerprints, f"{RANGE}, fingerprint BIGINT, n_copies BIGINT"
    )
    copy_counts = _count_copies(fingerprints, "fingerprint", places=("start", "end"))
    return copy_counts.filter("n_copies = 1").select("doc_id", "start", "end")


def _to_document_ranges(
    batch: pa.RecordBatch, offsets: np.ndarray, row_idx: np.ndarray, *bounds: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Convert start and end offsets in flattened passage bytes to document-relative ranges."""
    shift = (batch["start"].to_numpy() - offsets[:-1])[row_idx]
    start, end = (bound + shift for bound in bounds)
    return {"doc_id": batch["doc_id"].take(row_idx), "start": start, "end": end}


def _bucket_passages(
    passages: DataFrame, minimizers: Minimizers, keep_first: bool
) -> DataFrame:
    """Split passages so that all suffixes in each share a bucket, then deduplicate them."""

    def split_by_minimizer(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_batches(batches, "bytes", HASHED_BYTES):
            data, offsets = ragged.flatten_bytes(batch["bytes"])
            segments, raw_bytes = (
                minimizers.stretches(data, offsets).joined(),
                data.tobytes(),
            )
            doc_ranges = _to_document_ranges(
                batch, offsets, segments.text, segments.starts, segments.ends
            )
            bounds = zip(
                segments.starts.tolist(),
                (segments.ends + minimizers.window_bytes).tolist(),
            )
            yield pa.record_batch(
                {
                    "fingerprint": segments.fingerprints,
                    "doc_id": doc_ranges["doc_id"],
                    "start": doc_ranges["start"],
                    "n_copies": batch["n_copies"].take(segments.text),
                    "bytes": pa.array(
                        [raw_bytes[start : end - 1] for start, end in bounds],
                        pa.binary(),
                    ),
                }
            )

    return _deduplicate_passages(
        passages.mapInArrow(split_by_minimizer, PASSAGE),
        keep_first,
        "fingerprint",
        "bytes",
    )


def _earliest_suffixes(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    suffix_array: np.ndarray,
    is_run_start: np.ndarray,
) -> np.ndarray:
    """Return the earliest suffix, by `doc_id` and offset, in each run of equal windows."""
    row_idx = np.searchsorted(offsets, suffix_array, side="right") - 1
    doc_ranges = _to_document_ranges(
        batch, offsets, row_idx, suffix_array, suffix_array
    )
    order = np.lexsort(
        (doc_ranges["start"], doc_ranges["doc_id"].to_numpy(), np.cumsum(is_run_start))
    )
    return suffix_array[order[is_run_start]]


def _sort_buckets(
    passages: DataFrame, minimizers: Minimizers, keep_first: bool
) -> DataFrame:
    """Suffix-sort each bucket and return the ranges of unique suffixes.

    A suffix is unique if its passage has a single copy and no neighbor in the suffix array shares
    its window. With `keep_first`, the earliest suffix with each window is returned instead.
    """
    depth = minimizers.window_bytes

    def select_unique_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = ragged.slice_batches(batches, "bytes", SORTED_BYTES)
        for batch in ragged.rebatch_by_key(slices, "fingerprint"):
            data, offsets = ragged.flatten_bytes(batch["bytes"])
            segments = minimizers.stretches(data, offsets)
            sizes = segments.ends - segments.starts
            suffixes = ragged.concat_ranges(segments.starts, sizes)
            # Equal windows have the same anchor offset, so use it to subdivide each bucket.
            bucket_ids = ragged.parent_indices(
                ragged.run_offsets(batch["fingerprint"].to_numpy())
            )
            keys = (
                np.repeat(
                    bucket_ids[segments.text] * depth + segments.first_anchors, sizes
                )
                - suffixes
            )
            order = np.argsort(keys, kind="stable")
            bucket_offsets = ragged.run_offsets(keys[order])
            suffix_array, lcp = sort_suffixes(
                data, suffixes[order], bucket_offsets, depth
            )
            is_unique = np.zeros(len(data), bool)
            row_idx = np.repeat(segments.text, sizes)
            if keep_first:
                is_unique[
                    _earliest_suffixes(batch, offsets, suffix_array, lcp < depth)
                ] = True
                keep_mask = is_unique[suffixes]
            else:
                is_unique[suffix_array] = np.maximum(lcp, np.roll(lcp, -1)) < depth
                keep_mask = is_unique[suffixes] & (
                    batch["n_copies"].to_numpy()[row_idx] == 1
                )
            row_idx = row_idx[keep_mask]
            suffixes = suffixes[keep_mask]
            runs = ragged.run_offsets(row_idx, suffixes - np.arange(len(suffixes)))
            starts = suffixes[runs[:-1]]
            ends = suffixes[runs[1:] - 1] + 1
            yield pa.record_batch(
                _to_document_ranges(batch, offsets, row_idx[runs[:-1]], starts, ends)
            )

    partitioned = passages.repartition(
        frames.shuffle_partitions(passages), "fingerprint"
    )
    return partitioned.sortWithinPartitions("fingerprint").mapInArrow(
        select_unique_suffixes, RANGE
    )


def _find_unique_suffixes(
    passages: DataFrame, min_bytes: int, max_bucket_bytes: int, keep_first: bool
) -> DataFrame:
    """Return the ranges of suffixes that are unique within `passages`."""
    # More anchor candidates per window produce longer passages.
    max_candidates = min_bytes - min_bytes // 6
    results = []
    passages = _deduplicate_passages(passages, keep_first, "bytes")
    for n_candidates in (max_candidates, isqrt(max_candidates), 1):
        minimizers = Minimizers(min_bytes, min_bytes - n_candidates + 1)
        bucketed = store(
            _bucket_passages(passages, minimizers, keep_first), "passages"
        ).rows
        bucket_sizes = bucketed.groupBy("fingerprint").agg(
            F.sum(F.length("bytes")).alias("n_bytes")
        )
        is_oversized = (F.col("n_bytes") > max_bucket_bytes) & F.lit(n_candidates > 1)
        oversized = store(
            bucket_sizes.filter(is_oversized).select("fingerprint"), "crowded-buckets"
        )
        if oversized.n_rows:
            passages = frames.join_skewed(
                bucketed, oversized, "fingerprint", "bytes", "left_semi"
            )
            bucketed = frames.join_skewed(
                bucketed, oversized, "fingerprint", "bytes", "left_anti"
            )
        results.append(
            store(
                _sort_buckets(bucketed, minimizers, keep_first), "unique-suffixes"
            ).rows
        )
        if not oversized.n_rows:
            break
    return reduce(DataFrame.union, results)


def _subtract_ranges(ranges: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Subtract `exclusions` from the `ranges` containing them. Neither input may have overlaps."""
    boundaries = ranges.selectExpr(
        "doc_id",
        "stack(2, start, start, true, end, end, false) AS (start, end, is_first)",
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end", "is_first")
    return (
        boundaries.union(exclusions.selectExpr("doc_id", "start", "end", "false"))
        .withColumn("last_end", F.lag("end").over(doc_window))
        .filter("NOT is_first AND last_end < start")
        .selectExpr("doc_id", "last_end AS start", "start AS end")
    )


def _covered_byte_ranges(suffixes: DataFrame, min_bytes: int) -> DataFrame:
    """Merge the windows of `suffixes` into maximal byte ranges."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    return (
        suffixes.withColumn("end", F.col("end") + (min_bytes - 1))
        .withColumn("is_apart", F.lag("end").over(doc_window) < F.col("start"))
        .withColumn("span", F.count_if("is_apart").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def _collect_spans_by_document(ranges: DataFrame) -> Stored:
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    return store(
        ranges.groupBy("doc_id").agg(spans), "spans", n_spans=F.sum(F.size("spans"))
    )


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, max_bucket_bytes: int, keep_first: bool
) -> Stored:
    """Return `doc_id` and the `spans` of repeated bytes for each text that contains any."""
    texts = texts.selectExpr(
        "*", "0L AS start", f"length(bytes) - {min_bytes - 1}L AS end"
    )
    texts = texts.filter("end > 0")
    frames.limit_arrow_batches(texts.sparkSession)
    with ScratchScope(texts.sparkSession) as scope:
        # Anchors of this length rarely collide by chance.
        prefilter = Minimizers(min_bytes, (min_bytes + 1) // 2)
        known_unique = _filter_unique_minimizers(
            _split_into_passages(texts, min_bytes), prefilter
        )
        candidates = _collect_spans_by_document(_subtract_ranges(texts, known_unique))
        hinted_spans = frames.with_join_hint(candidates, candidates.measures["n_spans"])
        passages = texts.join(hinted_spans, "doc_id").select(
            "doc_id", "bytes", F.inline("spans")
        )
        passages = _split_into_passages(passages, min_bytes)
        unique = _find_unique_suffixes(
            passages, min_bytes, max_bucket_bytes, keep_first
        )
        repeated = _subtract_ranges(
            candidates.rows.select("doc_id", F.inline("spans")), unique
        )
        return scope.keep(
            _collect_spans_by_document(_covered_byte_ranges(repeated, min_bytes))
        )


def _slice_outside_spans(content: Column, spans: Column) -> Column:
    """Return the slices of `content` outside `spans`, as strings that may be invalid UTF-8."""

    def extract_slices(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
        ends = F.array_append(spans["start"], F.length(data).cast("bigint"))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        )

    return frames.let(content, extract_slices)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from each `text` every substring of `min_bytes` UTF-8 bytes that occurs elsewhere.

    Duplicates may be in the same text and may overlap, but a substring never spans two texts. By
    default all occurrences are removed, so no tie-breaking is needed. With `keep_first`, only later
    occurrences (ordered by `doc_id`, then offset) are removed, leaving one copy of each passage in
    the corpus. `max_bucket_bytes` limits how much is sorted at once and does not affect the result.

    Adds `removed_spans` (the maximal removed ranges, as byte offsets `start` and exclusive `end`),
    `kept_bytes`, and `kept_text` (in which partially removed characters become U+FFFD). Existing
    columns with these names are replaced; all other columns are preserved.

    Null text is treated as empty, texts shorter than `min_bytes` are unchanged, and long texts are
    never truncated. Rows with a null `doc_id` are dropped. Rows that share a `doc_id` are
    deduplicated by keeping the maximum text, while identical texts with different ids count as
    repeats of each other. Empty input produces empty output.
    """
    validate_int("min_bytes", min_bytes, 1)
    validate_int("max_bucket_bytes", max_bucket_bytes, 1)
    docs = docs.drop("removed_spans", "kept_bytes", "kept_text")
    docs = frames.deduplicate_by_id(docs, "doc_id", "text")
    content = F.expr("binary(nvl(string(text), ''))")
    texts = docs.select(F.col("doc_id").cast("bigint"), content.alias("bytes"))
    repeated_spans = _find_repeated_spans(
        texts, min_bytes, max_bucket_bytes, keep_first
    )
    hinted_spans = frames.with_join_hint(
        repeated_spans, repeated_spans.measures["n_spans"]
    ).toDF("doc_id", "removed_spans")
    spans = F.coalesce("removed_spans", F.array().cast(SPANS))
    kept_slices = _slice_outside_spans(content, spans)
    return docs.join(hinted_spans, "doc_id", "left").select(
        *map(frames.quoted, docs.columns),
        spans.alias("removed_spans"),
        F.concat_ws("", kept_slices).cast("binary").alias("kept_bytes"),
        F.concat_ws("", F.transform(kept_slices, F.make_valid_utf8)).alias("kept_text"),
    )
