"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

`train_tagger` fits the CRF to labelled tokens. If only document-level labels are available,
`toxic_tokens.label_tokens` derives the token labels. `score_toxicity` is map-only, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.arguments import validate_int
from gridloom.llm import crf, ragged
from gridloom.llm.frames import add_columns, unique_column_name
from gridloom.llm.toxic_tokens import (
    STEM_BYTES,
    featurize,
    label_tokens,
    lower_case_words,
)
from gridloom.llm.words import WordSpans
from gridloom.sources.scratch import ScratchScope, store

MAX_TOKENS, EXCERPT_TOKENS = 1_500_000, 16
WORD_PENALTY, STEM_PENALTY = 0.02, 0.1
# Token probabilities below this do not accumulate, so length alone cannot make a text toxic.
MIN_EVIDENCE = 0.1
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT, probability: DOUBLE>>"


def _sample_excerpts(sequences: DataFrame, max_per_class: int) -> pa.Table:
    """Sample up to `max_per_class` distinct excerpts with a toxic token, and likewise without one.

    Sampling is based on a content hash. `importance` is the inverse sampling probability.
    """
    excerpts_expr = f"""inline(transform(sequence(1, size(tokens), {EXCERPT_TOKENS}), start -> named_struct(
        'tokens', slice(tokens, start, {EXCERPT_TOKENS}),
        'tags', cast(slice(tags, start, {EXCERPT_TOKENS}) AS ARRAY<INT>)
    )))"""
    excerpts = (
        sequences.filter("size(tokens) > 0 AND size(tokens) = size(tags)")
        .selectExpr(excerpts_expr)
        .selectExpr("*", "array_contains(tags, 1) IS TRUE AS toxic")
        .selectExpr("*", "xxhash64(tokens, tags) / pow(2, 64) + 0.5 AS lot")
    )
    table = store(excerpts, "excerpts", toxic=F.count_if("toxic"))
    class_sizes = {
        True: table.measures["toxic"],
        False: table.n_rows - table.measures["toxic"],
    }
    samples = []
    for is_toxic, class_size in class_sizes.items():
        fraction = max_per_class / max(class_size, max_per_class)
        sampled = table.rows.filter(
            (F.col("toxic") == is_toxic) & (F.col("lot") <= fraction)
        )
        sampled = (
            sampled.distinct()
            .orderBy("lot")
            .limit(max_per_class)
            .select("tokens", "tags")
        )
        samples.append(sampled.withColumn("importance", F.lit(1 / fraction)).toArrow())
    return pa.concat_tables(samples)


def train_tagger(
    sequences: DataFrame, max_tokens: int = MAX_TOKENS, steps: int = 60
) -> crf.ChainModel:
    """Fit the tagger to rows of `tokens` (lowercase words) and `tags` (1 for toxic, else 0).

    Training uses a stratified sample of at most `max_tokens` tokens, drawn as short excerpts from
    across the texts. Up to half of that budget goes to excerpts with a toxic token, and importance
    weights restore the true class proportions. Tokens with a null tag are skipped, as are rows
    whose arrays are null or differ in length. A tagger trained on no toxic tokens detects nothing.
    """
    validate_int("max_tokens", max_tokens, 2 * EXCERPT_TOKENS)
    validate_int("steps", steps, 1)
    with ScratchScope(sequences.sparkSession):
        sample = _sample_excerpts(sequences, max_tokens // (2 * EXCERPT_TOKENS))
    token_lists = sample["tokens"].combine_chunks()
    tags = sample["tags"].combine_chunks().flatten()
    tagged_idx = np.flatnonzero(tags.is_valid().to_numpy(zero_copy_only=False))
    data, byte_offsets = ragged.flatten_bytes(token_lists.flatten())
    offsets = np.searchsorted(
        tagged_idx, ragged.lengths_to_offsets(token_lists.value_lengths().to_numpy())
    )
    return crf.fit(
        featurize(
            WordSpans(
                data, byte_offsets[tagged_idx], byte_offsets[tagged_idx + 1], offsets
            )
        ),
        (tags.drop_null().to_numpy() == 1).astype(float),
        np.repeat(sample["importance"].to_numpy(), np.diff(offsets)),
        np.array([WORD_PENALTY] + [STEM_PENALTY] * len(STEM_BYTES)),
        steps,
    )


def train_from_documents(
    docs: DataFrame, labels: DataFrame, max_tokens: int = MAX_TOKENS
) -> crf.ChainModel:
    """Fit the tagger to documents (`doc_id`, `text`) and their labels (`doc_id`, `toxic`).

    Runs `label_tokens` on all labelled documents, then `train_tagger` on up to `max_tokens` tokens.
    """
    with ScratchScope(docs.sparkSession):
        return train_tagger(label_tokens(docs, labels), max_tokens)


def _document_scores(
    marginals: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    max_prob = np.zeros(n_texts)
    all_clean_prob = np.ones(n_texts)
    np.maximum.at(max_prob, text_idx, marginals)
    evidence_idx = np.flatnonzero(marginals >= MIN_EVIDENCE)
    np.multiply.at(all_clean_prob, text_idx[evidence_idx], 1 - marginals[evidence_idx])
    return np.maximum(max_prob, 1 - all_clean_prob)


def _score_batch(
    texts: pa.Array, tagger: crf.ChainModel, span_threshold: float
) -> list[pa.Array]:
    words, text_offsets = lower_case_words(texts)
    marginals = tagger.marginals(featurize(words))
    text_idx = ragged.parent_indices(words.offsets)
    scores = _document_scores(marginals, text_idx, len(texts))
    toxic_idx = np.flatnonzero(marginals >= span_threshold)
    run_offsets = ragged.run_offsets(
        toxic_idx - np.arange(len(toxic_idx)), text_idx[toxic_idx]
    )
    first_token = toxic_idx[run_offsets[:-1]]
    last_token = toxic_idx[run_offsets[1:] - 1]
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)

    def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
        return byte_offset - np.searchsorted(continuation_offsets, byte_offset)

    text_start = to_char_offset(text_offsets[text_idx[first_token]])
    fields = {
        "start": to_char_offset(words.starts[first_token]) - text_start,
        "end": to_char_offset(words.ends[last_token]) - text_start,
        "probability": np.maximum.reduceat(marginals[toxic_idx], run_offsets[:-1]),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return [
        pa.array(scores),
        ragged.list_array(np.searchsorted(first_token, words.offsets), spans),
    ]


def score_toxicity(
    docs: DataFrame, tagger: crf.ChainModel, span_threshold: float = 0.3
) -> DataFrame:
    """Score each `text` and add `toxicity` and `toxic_spans`, replacing columns of those names.

    Forward-backward over the full text gives each token's marginal probability of being toxic.
    `toxicity` is the noisy-OR of the marginals that reach `MIN_EVIDENCE`, or the maximum marginal
    if none do. A span is a run of tokens whose marginals reach `span_threshold`. It holds character
    offsets for `text[start:end]` and the run's maximum `probability`.

    Null texts and texts without words have toxicity 0 and no spans. All other columns and all rows
    are preserved, including duplicates.
    """
    return add_columns(
        docs,
        F.make_valid_utf8("text"),
        f"toxicity DOUBLE, toxic_spans {SPANS_TYPE}",
        lambda texts: _score_batch(texts, tagger, span_threshold),
    )


def drop_toxic(docs: DataFrame, tagger: crf.ChainModel, threshold: float) -> DataFrame:
    """Return the rows whose toxicity is strictly below `threshold`, with the schema unchanged.

    Full texts are scored as in `score_toxicity`, so null and empty texts are kept, and duplicate
    rows are kept or dropped together. Empty input returns an empty DataFrame.
    """
    score_col = unique_column_name(docs, "toxicity")
    scored = add_columns(
        docs,
        F.make_valid_utf8("text"),
        f"{score_col} DOUBLE",
        lambda texts: _score_batch(texts, tagger, threshold)[:1],
    )
    return scored.filter(F.col(score_col) < threshold).drop(score_col)
