"""Preserve edited copies during line dedup so near-duplicate removal can drop them entirely.

Removing the repeated lines and passages from such a copy would leave fragments that no longer
match any document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import join_salted, join_skewed
from gridloom.llm.minhash import MinHash, are_similar, with_shingles
from gridloom.llm.words import split_on_whitespace
from gridloom.sources.scratch import ScratchScope, materialize, store


def likely_origins(name: str) -> Column:
    """Aggregate the `origin` of a document's repeats into the ids it may have been copied from.

    The candidates are the most frequent origin and the latest one, since anything the original
    itself quotes comes from an even earlier document.
    """
    other_origin = F.nullif("origin", "doc_id")
    return F.array_compact(
        F.array(F.mode(other_origin, deterministic=True), F.max(other_origin))
    ).alias(name)


def _remove_cut_shingles(
    text: pa.Array,
    original_before: np.ndarray,
    original_after: np.ndarray,
    method: MinHash,
) -> pa.Array:
    """Remove from a single text the words that dedup also removed from its original.

    These are the words covered by a shingle in `original_before` but by none in `original_after`.
    """
    words = split_on_whitespace(text)
    shingles = method.shingles(words)[0]
    data = text.cast(pa.binary())[0].as_py()
    kernel = np.ones(len(words.starts) - len(shingles) + 1)
    was_shared, is_shared = (
        np.convolve(np.isin(shingles, shingle_set), kernel) > 0
        for shingle_set in (original_before, original_after)
    )
    keep_mask = is_shared | ~was_shared
    ends = np.append(words.starts[1:], len(data))
    parts = (
        data[start:end] for start, end in zip(words.starts[keep_mask], ends[keep_mask])
    )
    return pa.array([b"".join(parts)]).view(pa.string())


def _match_near_duplicates(pairs: DataFrame, method: MinHash) -> DataFrame:
    """Return the near-duplicate pairs, each with a text that also matches the deduped original."""
    threshold = method.exact_threshold()

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("ours", "had", "has")
            )
            texts_by_row = {}
            for row, (copy_shingles, original_before, original_after) in enumerate(
                zip(*shingle_columns)
            ):
                if not (
                    len(original_after)
                    and are_similar(copy_shingles, original_before, threshold)
                ):
                    continue
                text = batch["before"][row : row + 1]
                if not are_similar(original_after, copy_shingles, threshold):
                    (copy_shingles,) = method.shingle_sets(
                        text := _remove_cut_shingles(
                            text, original_before, original_after, method
                        )
                    )
                if are_similar(original_after, copy_shingles, threshold):
                    texts_by_row[row] = text
            if texts_by_row:
                matched = batch.select(["doc_id", "original"]).take(list(texts_by_row))
                yield matched.append_column(
                    "before", pa.concat_arrays(texts_by_row.values())
                )

    matched = pairs.mapInArrow(
        verify_pairs, pairs.select("doc_id", "original", "before").schema
    )
    return matched.withColumnRenamed("before", "spared")


def find_preserved_copies(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id` and the `spared` text of modified documents that copy one of their `origins`.

    In `docs`, `before` is the text before line dedup and `text` is the result. The preserved text
    is `before`, minus the content also removed from the original if that is needed for a match.
    Its full shingle set is verified against that of the deduplicated original, so near-duplicate
    removal will find the same link.
    """
    numerator, denominator = method.exact_threshold().as_integer_ratio()
    with ScratchScope(docs.sparkSession) as scope:
        modified = docs.filter(F.expr("text != before") & F.col("text").rlike(r"\S"))
        modified = with_shingles(
            modified.select("doc_id", "origins", "before"), method, ours="before"
        )
        exploded = modified.selectExpr(
            "* EXCEPT (origins)", "explode(origins) AS original"
        )
        copies = materialize(exploded, "cut-copies")
        originals = docs.selectExpr(
            "doc_id AS original", "before AS had", "text AS has"
        )
        originals = originals.join(
            copies.select("original").distinct(), "original", "left_semi"
        )
        originals = with_shingles(originals, method, had="had", has="has")
        sizes = F.size("ours").cast("bigint"), F.size("had").cast("bigint")
        may_be_similar = F.least(*sizes) * denominator >= F.greatest(*sizes) * numerator
        pairs = join_salted(copies, originals, "original", "doc_id").filter(
            may_be_similar
        )
        matched = store(_match_near_duplicates(pairs, method), "linked-copies")
        # Exclude originals that may be preserved too: their final text would differ from the
        # one that was compared.
        excluded_originals = matched.view(matched.rows.selectExpr("doc_id AS original"))
        confirmed = join_skewed(
            matched.rows, excluded_originals, "original", "doc_id", "left_anti"
        )
        preserved = confirmed.groupBy("doc_id").agg(
            F.min_by("spared", "original").alias("spared")
        )
        return scope.keep(store(preserved, "spared-copies")).rows
