"""Tokenization, feature extraction and weak token labelling for the toxicity tagger."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm import ragged
from gridloom.llm.crf import TokenSequences
from gridloom.llm.frames import join_skewed, with_join_hint
from gridloom.llm.words import WordSpans, hash_spans, split_on_punctuation
from gridloom.sources.scratch import ScratchScope, Stored, store

# Prefix lengths used as token features alongside the whole word, so inflections share features.
STEM_BYTES = (4, 5, 6, 7)
# A cue's toxic document rate must exceed `MIN_CUE_SHARE` by `CUE_CONFIDENCE` standard errors.
CUE_CONFIDENCE, MIN_CUE_SHARE = 2.0, 0.4
RERANK_ROUNDS = 2


def lower_case_words(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Lowercase and tokenize the texts, returning the word spans and each text's byte offset."""
    data, text_offsets = ragged.flatten_bytes(pc.utf8_lower(texts))
    return split_on_punctuation(data, text_offsets), text_offsets


def featurize(words: WordSpans) -> TokenSequences:
    """Compute the feature keys of the words, once per distinct word."""
    word_ids, hashes = pd.factorize(words.hashes())
    occurrence_idx = np.empty(len(hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_idx]
    ends = words.ends[occurrence_idx]
    stem_hashes = [
        hash_spans(words.data, starts, np.minimum(ends, starts + size))
        + np.uint64(size)
        for size in STEM_BYTES
    ]
    return TokenSequences(
        np.column_stack([hashes, *stem_hashes]).view(np.int64), word_ids, words.offsets
    )


def _holders(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the keys and the distinct (key index, text index) pairs for each feature template."""
    tokens = featurize(lower_case_words(texts)[0])
    text_idx = ragged.parent_indices(tokens.offsets)
    for template in tokens.features.T:
        key_idx, keys = pd.factorize(template)
        yield keys, *divmod(
            ragged.distinct(key_idx[tokens.kinds] * len(texts) + text_idx), len(texts)
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's total and toxic document frequency per batch."""
    for batch in ragged.slice_batches(batches, "text", 1 << 22):
        labels = batch["toxic"].to_numpy()
        for keys, key_idx, text_idx in _holders(batch["text"]):
            n_toxic = np.bincount(key_idx[labels[text_idx] == 1], minlength=len(keys))
            yield pa.record_batch(
                {"key": keys, "n": np.bincount(key_idx), "n_toxic": n_toxic}
            )


def _find_candidate_features(labelled: DataFrame) -> Stored:
    """Return the `key` and clean document count of each feature associated with toxic documents.

    A higher Wilson lower bound on the feature's toxic document rate gives a smaller `rank`.
    """
    z = CUE_CONFIDENCE
    lower_bound = f"(k + {z * z / 2}d - {z}d * sqrt(k / n * (n - k) + {z * z / 4}d)) / (n + {z * z}d)"
    candidates = (
        labelled.select("text", "toxic")
        .mapInArrow(_count_features, "key BIGINT, n BIGINT, n_toxic BIGINT")
        .groupBy("key")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("k"))
        .selectExpr("key", "n - k AS n_clean", f"{lower_bound} AS strength")
        .where(F.col("strength") > MIN_CUE_SHARE)
    )
    return store(
        candidates.selectExpr("key", "n_clean", "array(-strength) AS rank"), "suspects"
    )


def _explode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per distinct (text, feature) pair."""
    for batch in ragged.slice_batches(batches, "text"):
        for keys, key_idx, text_idx in _holders(batch["text"]):
            yield pa.record_batch(
                {"text_id": batch["text_id"].take(text_idx), "key": keys[key_idx]}
            )


def _rerank_candidates(text_candidates: DataFrame, candidates: Stored) -> Stored:
    """Rerank the candidates, counting each toxic text only toward its top-ranked candidate.

    `is_cue` marks candidates that are still associated with toxic documents. This rules out
    harmless words from a heavily duplicated toxic text. Ties keep their previous order.
    """
    ranks = candidates.view(candidates.rows.select("key", "rank"))
    votes = (
        join_skewed(text_candidates, ranks, "key", "text_id")
        .groupBy("text_id")
        .agg(F.min(F.struct("rank", "key")).key.alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("votes"))
    )
    with_votes = candidates.rows.join(votes.hint("shuffle_hash"), "key", "left").fillna(
        0, "votes"
    )
    ranked = with_votes.selectExpr(
        "key",
        "n_clean",
        f"array_prepend(rank, -votes / (votes + n_clean + {CUE_CONFIDENCE**2}d)) AS rank",
        f"votes > {MIN_CUE_SHARE}d * (votes + n_clean) AS is_cue",
    )
    return store(ranked, "ballot")


def _collect_evidence(labelled: DataFrame) -> Stored:
    """Collect each toxic text's candidate feature keys (`suspects`) and confirmed ones (`cues`)."""
    with ScratchScope(labelled.sparkSession) as scope:
        candidates, toxic_docs = _find_candidate_features(labelled), labelled.where(
            "toxic = 1"
        )
        features = toxic_docs.mapInArrow(
            _explode_features, "text_id BIGINT, key BIGINT"
        )
        text_candidates = join_skewed(
            features, candidates.view(candidates.rows.select("key")), "key", "text_id"
        )
        text_candidates = store(text_candidates, "held-suspects").rows
        for _ in range(RERANK_ROUNDS):
            candidates = _rerank_candidates(text_candidates, candidates)
        cue_key = F.when(F.col("is_cue"), F.col("key"))
        evidence = (
            join_skewed(text_candidates, candidates, "key", "text_id")
            .groupBy("text_id")
            .agg(
                F.collect_list("key").alias("suspects"),
                F.collect_list(cue_key).alias("cues"),
            )
        )
        total_keys = F.sum(F.size("suspects") + F.size("cues"))
        return scope.keep(store(evidence, "evidence", total=total_keys))


def _has_any_feature(tokens: TokenSequences, key_lists: pa.ListArray) -> np.ndarray:
    """Return a mask of the tokens that have a feature in any of `key_lists`."""
    is_listed = pd.Index(tokens.features.ravel()).isin(key_lists.flatten().to_numpy())
    return is_listed.reshape(tokens.features.shape).any(axis=1)[tokens.kinds]


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.slice_batches(batches, "text"):
        words = lower_case_words(batch["text"])[0]
        tokens = featurize(words)
        in_toxic_doc = np.repeat(batch["toxic"].to_numpy() == 1, np.diff(words.offsets))
        is_candidate, is_cue = in_toxic_doc & [
            _has_any_feature(tokens, batch[name]) for name in ("suspects", "cues")
        ]
        tags = pa.array(is_cue.astype(np.int32), mask=is_candidate & ~is_cue)
        columns = [
            ragged.list_array(words.offsets, values)
            for values in (words.strings(), tags)
        ]
        yield pa.record_batch(columns, ["tokens", "tags"])


def label_tokens(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive token-level labels from document-level labels (`doc_id`, `toxic`).

    Features are counted over all labelled documents. Every feature associated with toxic documents
    becomes a candidate, with no cap on their number, and those that survive reranking are cues. In
    a toxic document, a token is tagged 1 if it has a cue, null if it has only unconfirmed
    candidates, and 0 otherwise. All tokens in a clean document are tagged 0.

    Returns one row of `tokens` and `tags` per labelled document. Null ids and labels other than 0
    and 1 are ignored, an id with both labels is toxic, and a null text has no tokens. Labels are
    deduplicated, but each duplicate row in `docs` counts as another copy of its text.
    """
    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = docs.select("doc_id", "text").join(
        with_join_hint(store(doc_labels, "labels")), "doc_id"
    )
    labelled = labelled.selectExpr(
        "make_valid_utf8(text) AS text", "int(toxic) AS toxic"
    )
    labelled = labelled.withColumn("text_id", F.monotonically_increasing_id())
    labelled = store(labelled, "labelled-texts").rows
    evidence = _collect_evidence(labelled)
    evidence = with_join_hint(evidence, evidence.measures["total"])
    # Clean texts bypass the join so that they are never shuffled.
    toxic_docs = labelled.where("toxic = 1").join(evidence, "text_id", "left")
    all_docs = toxic_docs.unionByName(
        labelled.where("toxic = 0"), allowMissingColumns=True
    )
    return all_docs.mapInArrow(_label_batches, "tokens ARRAY<STRING>, tags ARRAY<INT>")
